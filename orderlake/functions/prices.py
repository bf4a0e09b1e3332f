"""Column expressions for order sides, notional values and average prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import BUY, SELL


def is_sell() -> Column:
    """Check whether a row is a sell order."""
    return F.expr(f"bid = {SELL}")


def is_buy() -> Column:
    """Check whether a row is a buy order."""
    return F.expr(f"bid = {BUY}")


def has_side() -> Column:
    """Check whether a row is a buy or sell order. Feeds can also contain other ``bid`` values."""
    return F.expr(f"bid IN ({SELL}, {BUY})")


def is_valid_offer(volume_col: str = "volume") -> Column:
    """Check whether an order is tradable: it has a valid side, a positive price and a positive volume."""
    return has_side() & F.expr(f"price > 0 AND {volume_col} > 0")


def is_valid_report() -> Column:
    """Check whether a report describes a valid offer or one that has just been filled."""
    return has_side() & F.expr("price > 0 AND vol_remain >= 0")


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def best_price_sort_key(price_col: str = "price") -> Column:
    """Negate buy prices so that an ascending sort puts the best offer first on both sides."""
    return F.expr(f"if(bid = {BUY}, -{price_col}, {price_col})")


def best_price(price_col: str = "price") -> Column:
    """Aggregate to the lowest sell price or the highest buy price. Requires grouping by ``bid``."""
    return F.expr(f"if(bid = {BUY}, max({price_col}), min({price_col}))")


def notional_value(volume_col: str = "volume", price_col: str = "price") -> Column:
    """Return price times volume. The result is exact for decimal prices."""
    return F.expr(f"{price_col} * {volume_col}")


def volume_weighted_price(total_value: Column, total_volume: Column) -> Column:
    """Divide total value by total volume, returning null if the volume is zero.

    Values are summed exactly and divided once, so that the result does not depend on row order.
    """
    return F.try_divide(total_value.cast("DOUBLE"), total_volume)

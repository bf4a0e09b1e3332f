"""Price and volume aggregations per market.

Sums, minimums and maximums ignore nulls. Zero and negative values are included, as is the volume of
orders with a null price.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.prices import (
    has_side,
    is_valid_offer,
    all_not_null,
    volume_weighted_price,
    notional_value,
)
from orderlake.schemas import (
    BUY,
    ITEM_SIDE_KEYS,
    MARKET_KEYS,
    SELL,
    SUMMARY_COLUMNS,
    TOTALS_COLUMNS,
)

SIDES = {"buy": BUY, "sell": SELL}


def market_summary(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the weighted average, minimum and maximum price and the volume for both sides of each market.

    One-sided markets are excluded. Both sides are computed in a single aggregation, so the orders are
    scanned once and no join is needed. Columns in ``within`` are added to the grouping keys.
    """
    return _summarize_two_sided_markets(
        _filter_known_market_and_side(orders).withColumns(_order_as_totals()), within
    )


def summarize_side_totals(totals: DataFrame) -> DataFrame:
    """Compute the ``market_summary`` from pre-aggregated ``side_totals``."""
    return _summarize_two_sided_markets(totals, ())


def side_totals(orders: DataFrame) -> DataFrame:
    """Compute totals per market and side, including one-sided markets."""
    return compute_totals(_filter_known_market_and_side(orders), [*MARKET_KEYS, "bid"])


def compute_totals(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the order count, price range, volume and notional value per key."""
    return combine_totals(orders.withColumns(_order_as_totals()), keys)


def combine_totals(partial_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``compute_totals`` rows into one per key, as if their orders had been aggregated together."""
    return partial_totals.groupBy(*keys).agg(*_combine_totals_exprs())


def with_average_price(totals: DataFrame) -> DataFrame:
    """Add the volume-weighted ``avg_price`` to the output of ``compute_totals``."""
    return totals.withColumn(
        "avg_price", volume_weighted_price(F.col("total_value"), F.col("total_volume"))
    )


def rollup_by_area(orders: DataFrame) -> DataFrame:
    """Aggregate each item's offers per system, per region and overall, with the level in ``area_level``."""
    # The grouping sets triple their input, so roll up the much smaller system totals instead of the orders.
    system_totals = side_totals(orders.filter(is_valid_offer()))
    levels = [[*MARKET_KEYS, "bid"], ["region_id", *ITEM_SIDE_KEYS], ITEM_SIDE_KEYS]
    rollup = with_average_price(
        system_totals.groupingSets(levels, *MARKET_KEYS, "bid").agg(
            *_combine_totals_exprs()
        )
    )
    level = (
        F.when(all_not_null("system_id"), "system")
        .when(all_not_null("region_id"), "region")
        .otherwise("all")
    )
    measures = ["order_count", "total_volume", "min_price", "max_price", "avg_price"]
    return rollup.select(level.alias("area_level"), *MARKET_KEYS, "bid", *measures)


def with_names(
    summary: DataFrame, regions: DataFrame, systems: DataFrame, types: DataFrame
) -> DataFrame:
    """Add region, system and item names from the upstream reference tables. Unknown ids get a null name."""
    return (
        summary.join(regions.select("region_id", "region_name"), "region_id", "left")
        .join(systems.select("system_id", "system_name"), "system_id", "left")
        .join(types.select("type_id", "type_name"), "type_id", "left")
        .select(*summary.columns, "region_name", "system_name", "type_name")
    )


def _filter_known_market_and_side(orders: DataFrame) -> DataFrame:
    return orders.filter(all_not_null(*MARKET_KEYS) & has_side())


def _order_as_totals() -> dict[str, Column]:
    return {
        "order_count": F.lit(1),
        "min_price": F.col("price"),
        "max_price": F.col("price"),
        "total_volume": F.col("volume"),
        "total_value": notional_value(),
    }


def _combine_totals_exprs() -> list[Column]:
    agg_functions = {"min_price": F.min, "max_price": F.max}
    return [agg_functions.get(name, F.sum)(name).alias(name) for name in TOTALS_COLUMNS]


def _summarize_two_sided_markets(
    partial_totals: DataFrame, within: Sequence[str]
) -> DataFrame:
    statistics = [
        column for side, bid in SIDES.items() for column in _side_statistics(side, bid)
    ]
    has_both_sides = (F.min("bid") != F.max("bid")).alias("both_sides")
    markets = partial_totals.groupBy(*within, *MARKET_KEYS).agg(
        *statistics, has_both_sides
    )
    return markets.filter("both_sides").select(*within, *SUMMARY_COLUMNS)


def _side_statistics(side: str, bid: int) -> list[Column]:
    side_filter = F.col("bid") == bid
    min_price, max_price, volume, value = (
        F.when(side_filter, F.col(name))
        for name in ("min_price", "max_price", "total_volume", "total_value")
    )
    return [
        volume_weighted_price(F.sum(value), F.sum(volume)).alias(f"avg_{side}"),
        F.min(min_price).cast("DOUBLE").alias(f"min_{side}"),
        F.max(max_price).cast("DOUBLE").alias(f"max_{side}"),
        F.sum(volume).alias(f"{side}_volume"),
    ]

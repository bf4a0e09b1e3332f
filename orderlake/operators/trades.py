"""Find arbitrage opportunities, where an item's ask price is below a bid for it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.prices import (
    best_price_sort_key,
    is_buy,
    is_sell,
    notional_value,
)
from orderlake.functions.times import floor_div
from orderlake.operators.books import get_best_quotes, filter_valid_offers
from orderlake.operators.joins import null_safe_join, repartitioned_join
from orderlake.operators.ordered import detect_hot_keys, with_running_totals
from orderlake.schemas import (
    MARKET_KEYS,
    MONEY,
    PRICE,
    REGIONAL_BOOK_KEYS,
    REGIONAL_SIDE_KEYS,
)
from orderlake.sources.scratch import materialize


def find_best_systems(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the best ``price`` and its ``system_id`` per key and side, breaking ties by lowest id."""
    best = F.min(F.struct(best_price_sort_key(), "system_id", "price")).alias("best")
    return (
        quotes.groupBy(*keys, "bid")
        .agg(best)
        .select(*keys, "bid", "best.system_id", "best.price")
    )


def find_best_regional_trades(orders: DataFrame) -> DataFrame:
    """Find the most profitable pair of distinct systems to buy and sell in, per region and item.

    The best pair is always among the top two systems on each side, so only those are compared.
    """
    rank = F.row_number().over(
        Window.partitionBy(REGIONAL_SIDE_KEYS).orderBy(
            best_price_sort_key(), "system_id"
        )
    )
    top_quotes = (
        get_best_quotes(orders, MARKET_KEYS)
        .withColumn("rank", rank)
        .filter("rank <= 2")
    )
    quote = F.struct("system_id", "price", "volume")
    books = top_quotes.groupBy(REGIONAL_BOOK_KEYS).agg(
        *(
            F.max(F.when(side_filter & (F.col("rank") == rank_no), quote)).alias(
                f"{side}_{rank_no}"
            )
            for side, side_filter in (("sell", is_sell()), ("buy", is_buy()))
            for rank_no in (1, 2)
        )
    )
    best = F.least(
        _trade_struct("sell_1", "buy_1"),
        _trade_struct("sell_1", "buy_2"),
        _trade_struct("sell_2", "buy_1"),
    )
    trades = books.select(*REGIONAL_BOOK_KEYS, best.alias("best")).select(
        *REGIONAL_BOOK_KEYS, "best.*"
    )
    profitable = trades.filter("unit_profit > 0").drop("unit_loss")
    return profitable.withColumn(
        "profit", notional_value("units", "unit_profit").cast(MONEY)
    )


def find_profitable_hauls(
    quotes: DataFrame, book_keys: Sequence[str], location: str, tile_size: int = 64
) -> DataFrame:
    """Return each order book's profitable hauls with their ``from_<location>``, ``to_<location>`` and ``profit``.

    ``quotes`` is the output of ``get_best_quotes`` by book and location. To avoid a cross join of locations, each
    book's bids are ranked by price and split into tiles, and each ask is joined only to tiles with a higher bid.
    The work therefore scales with the number of profitable hauls, and widely traded items span many tasks.
    """
    price_desc_window = Window.partitionBy(*book_keys).orderBy(
        F.desc("price"), "bid", location
    )
    running_bid_count = F.count_if(is_buy()).over(price_desc_window)
    ranked = quotes.withColumn(
        "tile", floor_div(running_bid_count - 1, tile_size)
    ).filter("tile >= 0")
    quote = F.struct(location, "price", "volume")
    higher_bid_tiles = F.explode(F.sequence(F.lit(0), "tile")).alias("tile")
    asks = ranked.filter(is_sell()).select(
        *book_keys, higher_bid_tiles, quote.alias("sell")
    )
    bids = ranked.filter(is_buy()).select(*book_keys, "tile", quote.alias("buy"))
    margin = F.col("buy.price") - F.col("sell.price")
    hauls = (
        repartitioned_join(asks, bids, [*book_keys, "tile"])
        .filter(margin > 0)
        .filter(f"sell.{location} != buy.{location}")
    )
    return hauls.select(
        *book_keys,
        F.col(f"sell.{location}").alias(f"from_{location}"),
        F.col(f"buy.{location}").alias(f"to_{location}"),
        (margin * F.least("sell.volume", "buy.volume")).cast(MONEY).alias("profit"),
    )


def summarize_cross_region_trades(orders: DataFrame) -> DataFrame:
    """Compute the total haul profit and the most profitable item per source and destination region."""
    hauls = find_profitable_hauls(
        get_best_quotes(orders, REGIONAL_BOOK_KEYS), ["type_id"], "region_id"
    )
    return hauls.groupBy("from_region_id", "to_region_id").agg(
        F.count("*").alias("item_count"),
        F.sum("profit").alias("total_profit"),
        F.min_by("type_id", F.struct(-F.col("profit"), "type_id")).alias(
            "best_type_id"
        ),
        F.max("profit").alias("best_profit"),
    )


def find_best_routes(orders: DataFrame, max_legs: int = 5) -> DataFrame:
    """Find the profit and first stop of each system's best intra-region route, for leg limits 1 to ``max_legs``.

    Uses dynamic programming instead of enumerating routes. The best route of up to n legs is one leg plus the
    best route of up to n - 1 legs from its destination, so each additional leg costs one join.
    """
    hauls = find_profitable_hauls(
        get_best_quotes(orders, MARKET_KEYS), REGIONAL_BOOK_KEYS, "system_id"
    )
    leg_keys = ["region_id", "from_system_id", "to_system_id"]
    legs = materialize(hauls.groupBy(leg_keys).agg(F.max("profit").alias("profit")))

    routes = [_best_first_legs(legs)]
    while len(routes) < max_legs:
        onward_routes = routes[-1].selectExpr(
            "region_id", "system_id AS to_system_id", "profit AS onward"
        )
        extended = null_safe_join(
            legs, onward_routes, ["region_id", "to_system_id"], "left"
        )
        total_profit = F.col("profit") + F.coalesce("onward", F.lit(0))
        routes.append(_best_first_legs(extended.withColumn("profit", total_profit)))
    labelled_routes = (
        best_routes.select(
            "region_id",
            "system_id",
            F.lit(leg_limit).alias("max_legs"),
            "profit",
            "next_system_id",
        )
        for leg_limit, best_routes in enumerate(routes, start=1)
    )
    return reduce(DataFrame.unionByName, labelled_routes)


def compute_matched_depth(orders: DataFrame) -> DataFrame:
    """Compute per region and item the totals from matching the lowest asks to the highest bids while profitable.

    Orders are never paired explicitly. A unit of supply is matched if and only if the demand at higher prices
    exceeds the supply ahead of it, and vice versa for a unit of demand, so running totals over the price
    levels determine the matched volume at each level.
    """
    volume = F.col("volume")
    levels = filter_valid_offers(orders).groupBy(*REGIONAL_BOOK_KEYS, "price")
    levels = levels.agg(
        F.sum(F.when(is_sell(), volume).otherwise(0)).alias("supply"),
        F.sum(F.when(is_buy(), volume).otherwise(0)).alias("demand"),
    )
    is_hot_key = detect_hot_keys(orders, REGIONAL_BOOK_KEYS)
    cumulative = with_running_totals(
        levels, REGIONAL_BOOK_KEYS, F.col("price"), ["supply", "demand"], is_hot_key
    )
    supply_below = F.col("cum_supply") - F.col("supply")
    demand_above = F.col("group_demand") - F.col("cum_demand")
    matched = cumulative.withColumns(
        {
            "bought": F.greatest(
                F.lit(0), F.least("supply", demand_above - supply_below)
            ),
            "sold": F.greatest(
                F.lit(0), F.least("demand", supply_below - demand_above)
            ),
        }
    )
    cost = F.sum(notional_value("bought"))
    revenue = F.sum(notional_value("sold"))
    return (
        matched.filter("bought > 0 OR sold > 0")
        .groupBy(REGIONAL_BOOK_KEYS)
        .agg(
            F.sum("bought").alias("units"),
            cost.alias("cost"),
            revenue.alias("revenue"),
            (revenue - cost).alias("profit"),
        )
    )


def find_unsupplied_markets(orders: DataFrame) -> DataFrame:
    """Find markets with buyers but no sellers, each with the cheapest source in its region, if any."""
    markets = filter_valid_offers(orders).groupBy(MARKET_KEYS)
    markets = materialize(
        markets.agg(
            F.max(F.when(is_buy(), F.col("price"))).alias("max_buy"),
            F.sum(F.when(is_buy(), F.col("volume"))).alias("buy_volume"),
            F.min(F.when(is_sell(), F.col("price"))).alias("min_sell"),
        )
    )
    has_sellers = F.col("min_sell").isNotNull()
    cheapest = F.min(F.struct("min_sell", "system_id")).alias("source")
    sources = markets.filter(has_sellers).groupBy(REGIONAL_BOOK_KEYS).agg(cheapest)
    return null_safe_join(
        markets.filter(~has_sellers), sources, REGIONAL_BOOK_KEYS, "left"
    ).select(
        *MARKET_KEYS,
        "max_buy",
        "buy_volume",
        F.col("source.system_id").alias("source_system_id"),
        F.col("source.min_sell").alias("source_price"),
        (F.col("max_buy") - F.col("source.min_sell")).cast(PRICE).alias("unit_profit"),
    )


def _trade_struct(sell_col: str, buy_col: str) -> Column:
    """Build a trade struct that sorts by highest unit profit first, or null if both quotes are in the same system."""
    seller, buyer = F.col(sell_col), F.col(buy_col)
    trade = F.struct(
        (seller["price"] - buyer["price"]).alias("unit_loss"),
        seller["system_id"].alias("from_system_id"),
        buyer["system_id"].alias("to_system_id"),
        seller["price"].alias("cost_price"),
        buyer["price"].alias("resale_price"),
        (buyer["price"] - seller["price"]).cast(PRICE).alias("unit_profit"),
        F.least(seller["volume"], buyer["volume"]).alias("units"),
    )
    return F.when(seller["system_id"] != buyer["system_id"], trade)


def _best_first_legs(legs: DataFrame) -> DataFrame:
    best = F.min(
        F.struct((-F.col("profit")).alias("loss"), "to_system_id", "profit")
    ).alias("best")
    best_by_origin = legs.groupBy(
        "region_id", F.col("from_system_id").alias("system_id")
    ).agg(best)
    return best_by_origin.selectExpr(
        "region_id", "system_id", "best.profit", "best.to_system_id AS next_system_id"
    )

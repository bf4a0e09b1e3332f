"""Order book depth: price levels, fill costs, percentiles and outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.prices import (
    best_price_sort_key,
    best_price,
    is_buy,
    is_valid_offer,
    is_sell,
    all_not_null,
    volume_weighted_price,
    notional_value,
)
from orderlake.operators.joins import null_safe_join
from orderlake.operators.ordered import (
    detect_hot_keys,
    with_running_totals,
    weighted_percentiles,
)
from orderlake.schemas import (
    ITEM_SIDE_KEYS,
    MARKET_KEYS,
    MONEY,
    PRICE,
    REGIONAL_SIDE_KEYS,
)
from orderlake.sources.scratch import materialize

PRICE_BAND_PERCENTS = {"p05": 5, "p50": 50, "p95": 95}


def filter_valid_offers(orders: DataFrame) -> DataFrame:
    """Return tradable orders: those with non-null market keys, a valid side, and positive price and volume."""
    return orders.filter(is_valid_offer() & all_not_null(*MARKET_KEYS))


def aggregate_price_levels(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate valid offers into an ``order_count`` and total ``volume`` per key and price."""
    levels = filter_valid_offers(orders).groupBy(*keys, "price")
    return levels.agg(
        F.count("*").alias("order_count"), F.sum("volume").alias("volume")
    )


def get_best_quotes(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the best ``price`` and the ``volume`` available at that price per key and side."""
    sides = aggregate_price_levels(orders, [*keys, "bid"]).groupBy(*keys, "bid")
    return sides.agg(
        best_price().alias("price"),
        F.min_by("volume", best_price_sort_key()).alias("volume"),
    )


def compute_spreads(orders: DataFrame) -> DataFrame:
    """Return each two-sided market's bid-ask ``spread`` and its ratio to the best sell price (``margin``).

    A negative spread indicates a crossed book, where the best bid exceeds the best ask.
    """
    best_prices = filter_valid_offers(orders).groupBy(MARKET_KEYS)
    best_prices = best_prices.agg(
        F.max(F.when(is_buy(), F.col("price"))).alias("best_buy"),
        F.min(F.when(is_sell(), F.col("price"))).alias("best_sell"),
    )
    spread = (F.col("best_sell") - F.col("best_buy")).cast(PRICE)
    margin = spread.cast("DOUBLE") / F.col("best_sell")
    return best_prices.filter(all_not_null("best_buy", "best_sell")).withColumns(
        {"spread": spread, "margin": margin}
    )


def compute_market_depth(orders: DataFrame) -> DataFrame:
    """Return each market side's price levels, numbered from the best price, with cumulative volume and value."""
    side_keys = [*MARKET_KEYS, "bid"]
    levels = aggregate_price_levels(orders, side_keys).withColumns(
        {"levels": F.lit(1), "value": notional_value().cast(MONEY)}
    )
    hot_keys = detect_hot_keys(orders, side_keys)
    return with_running_totals(
        levels,
        side_keys,
        best_price_sort_key(),
        ["levels", "volume", "value"],
        hot_keys,
    ).select(
        *side_keys,
        F.col("cum_levels").cast("INT").alias("level_no"),
        "price",
        "order_count",
        F.col("volume").alias("level_volume"),
        "cum_volume",
        "cum_value",
    )


def compute_fill_costs(
    orders: DataFrame, quantities: Sequence[int] = (10, 1_000, 100_000)
) -> DataFrame:
    """Compute the cost of immediately filling each quantity against each regional book side, best price first."""
    levels = aggregate_price_levels(orders, REGIONAL_SIDE_KEYS).drop("order_count")
    depth = with_running_totals(
        levels,
        REGIONAL_SIDE_KEYS,
        best_price_sort_key(),
        ["volume"],
        detect_hot_keys(orders, REGIONAL_SIDE_KEYS),
    )
    remaining_quantity = F.col("quantity") - (F.col("cum_volume") - F.col("volume"))
    fills = (
        depth.withColumn(
            "quantity", F.explode(F.lit(sorted(set(quantities))).cast("ARRAY<BIGINT>"))
        )
        .withColumn("units", F.least("volume", remaining_quantity))
        .filter("units > 0")
    )
    filled_units = F.sum("units")
    total_value = F.sum(notional_value("units"))
    return fills.groupBy(*REGIONAL_SIDE_KEYS, "quantity").agg(
        filled_units.alias("filled_units"),
        total_value.alias("total_value"),
        volume_weighted_price(total_value, filled_units).alias("avg_price"),
        F.max_by("price", best_price_sort_key()).alias("worst_price"),
    )


def compute_volume_weighted_percentiles(
    orders: DataFrame, percents: Mapping[str, int] = PRICE_BAND_PERCENTS
) -> DataFrame:
    """Return volume-weighted price percentiles per item and side."""
    levels = aggregate_price_levels(orders, ITEM_SIDE_KEYS).drop("order_count")
    return weighted_percentiles(
        levels,
        ITEM_SIDE_KEYS,
        "price",
        "volume",
        percents,
        detect_hot_keys(orders, ITEM_SIDE_KEYS),
    )


def find_price_outliers(
    orders: DataFrame, deviations: int = 10, min_orders: int = 5
) -> DataFrame:
    """Return offers more than ``deviations`` median absolute deviations (MADs) from their item and side's median price.

    Medians are used because the scams being detected would distort the mean and standard deviation.
    """
    distance = F.abs(F.col("price") - F.col("median_price")).cast(PRICE)
    levels = materialize(aggregate_price_levels(orders, ITEM_SIDE_KEYS).drop("volume"))
    hot_keys = detect_hot_keys(levels, ITEM_SIDE_KEYS)
    medians = weighted_percentiles(
        levels, ITEM_SIDE_KEYS, "price", "order_count", {"median_price": 50}, hot_keys
    )
    medians = materialize(medians.filter(F.col("total_order_count") >= min_orders))

    group_keys = [*ITEM_SIDE_KEYS, "median_price"]
    distances = null_safe_join(levels, medians, ITEM_SIDE_KEYS).groupBy(
        *group_keys, distance.alias("distance")
    )
    distances = distances.agg(F.sum("order_count").alias("order_count"))
    mads = weighted_percentiles(
        distances,
        group_keys,
        "distance",
        "order_count",
        {"median_deviation": 50},
        hot_keys,
    )
    return (
        filter_valid_offers(orders)
        .join(materialize(mads.filter("median_deviation > 0")), ITEM_SIDE_KEYS)
        .filter(distance > deviations * F.col("median_deviation"))
        .select("id", *ITEM_SIDE_KEYS, "price", "median_price", "median_deviation")
    )


def get_top_stations(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each region's ``top_n`` stations by total offer value, with their share of the region's value."""
    station_keys = ["region_id", "station_id"]
    stations = materialize(
        filter_valid_offers(orders)
        .filter(all_not_null("station_id"))
        .groupBy(station_keys)
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("type_id").alias("item_count"),
            F.sum(notional_value()).alias("order_value"),
        )
    )
    regions = stations.groupBy("region_id").agg(
        F.sum("order_value").cast("DOUBLE").alias("region_value")
    )
    # Spark also applies the rank limit before the shuffle, so a region's task gets at most `top_n` rows per partition.
    rank = F.row_number().over(
        Window.partitionBy("region_id").orderBy(F.desc("order_value"), "station_id")
    )
    ranked = stations.withColumn("rank_no", rank).filter(F.col("rank_no") <= top_n)
    return ranked.join(regions, "region_id").select(
        "region_id",
        "rank_no",
        "station_id",
        "order_count",
        "item_count",
        "order_value",
        (F.col("order_value") / F.col("region_value")).alias("value_share"),
    )

"""Approximate aggregations using mergeable sketches, whose size does not depend on the input row count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.prices import is_valid_offer, all_not_null
from orderlake.functions.times import day_of
from orderlake.operators.books import PRICE_BAND_PERCENTS
from orderlake.schemas import ITEM_SIDE_KEYS, PRICE


def estimate_price_quantiles(
    reports: DataFrame,
    percents: Mapping[str, int] = PRICE_BAND_PERCENTS,
    sketch_size: int = 2_000,
) -> DataFrame:
    """Compute the exact report count and approximate price quantiles per item and side.

    At the default size, the KLL sketch has a rank error below 0.2 percent. It stores integer cents, so every
    estimate is a price that was actually reported.
    """
    valid_reports = reports.filter(
        is_valid_offer("vol_remain") & all_not_null("type_id")
    )
    deduplicated = valid_reports.select(
        "report_id",
        *ITEM_SIDE_KEYS,
        (F.col("price") * 100).cast("BIGINT").alias("cents"),
    ).distinct()
    sketches = deduplicated.groupBy(ITEM_SIDE_KEYS).agg(
        F.count("*").alias("report_count"),
        F.kll_sketch_agg_bigint("cents", sketch_size).alias("sketch"),
    )
    cents = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(pct / 100))
        for name, pct in percents.items()
    }
    prices = [
        (value.cast("DECIMAL(18)") / 100).cast(PRICE).alias(name)
        for name, value in cents.items()
    ]
    return sketches.select(*ITEM_SIDE_KEYS, "report_count", *prices)


def build_daily_order_sketches(reports: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of order ids per region and day.

    The default precision uses at most 16 KB per sketch and has a standard error of 0.8 percent.
    """
    valid_reports = reports.filter(all_not_null("region_id", "order_id", "reported_at"))
    by_region_day = valid_reports.groupBy(
        "region_id", day_of(F.col("reported_at")).alias("report_day")
    )
    return by_region_day.agg(F.hll_sketch_agg("order_id", precision).alias("sketch"))


def merge_order_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per region and day."""
    return sketches.groupBy("region_id", "report_day").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_rolling_order_counts(sketches: DataFrame) -> DataFrame:
    """Estimate each region's daily and trailing 7-day distinct order counts from daily sketches."""
    exploded = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    is_same_day = F.col("age") == 0
    rolling_counts = exploded.groupBy(
        "region_id", F.date_add("report_day", "age").alias("report_day")
    ).agg(
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(is_same_day, F.col("sketch")), True)
        ).alias("orders_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("orders_7d"),
        F.bool_or(is_same_day).alias("has_reports"),
    )
    return rolling_counts.filter("has_reports").drop("has_reports")

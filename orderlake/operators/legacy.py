"""Checks for migrating from the legacy table format.

That format stores prices as 4-byte floats, so large prices a cent apart become equal, and its summary has
the buy and sell volume columns swapped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.dedup import deduplicate
from orderlake.operators.summary import market_summary
from orderlake.schemas import CONTENT_KEYS, SUMMARY_COLUMNS

PRICE_STATISTICS = [
    name for name, data_type in SUMMARY_COLUMNS.items() if data_type == "DOUBLE"
]


def build_legacy_summary(staged: DataFrame) -> DataFrame:
    """Summarize staged orders exactly as the legacy format does."""
    # Cast back to double so that sums use double precision.
    reduced_precision = staged.withColumn(
        "price", F.col("price").cast("FLOAT").cast("DOUBLE")
    )
    return market_summary(deduplicate(reduced_precision)).withColumns(
        {
            **{name: F.col(name).cast("FLOAT") for name in PRICE_STATISTICS},
            "buy_volume": F.col("sell_volume"),
            "sell_volume": F.col("buy_volume"),
        }
    )


def find_float_collisions(staged: DataFrame) -> DataFrame:
    """Find groups of orders that differ only in exact price and would become duplicates with 4-byte float prices."""
    non_price_keys = [name for name in CONTENT_KEYS if name != "price"]
    # Below 2^17, adjacent floats are less than a cent apart, so distinct prices cannot collide.
    candidates = staged.filter((F.col("price") >= 2**17) | (F.col("price") <= -(2**17)))
    groups = deduplicate(candidates).groupBy(
        *non_price_keys, F.col("price").cast("FLOAT").alias("float_price")
    )
    collisions = groups.agg(
        F.max("id").alias("kept_id"),
        F.count("*").alias("price_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).filter("price_count > 1")
    return collisions.select(
        "kept_id", *non_price_keys, "price_count", "min_price", "max_price"
    )

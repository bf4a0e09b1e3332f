"""Order deduplication and its audit metrics.

Deduplication is an aggregation, so any number of duplicates are combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.prices import all_not_null
from orderlake.operators.ordered import detect_hot_keys, with_group_aggregates
from orderlake.schemas import CONTENT_KEYS, REPORT_CONTENT_KEYS


def group_by_content(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per content key, with its highest ``id`` and its row count as ``copies``.

    Orders with a null system belong to no book and are dropped. ``within`` adds grouping columns to separate loads.
    """
    groups = orders.filter(all_not_null("system_id")).groupBy(*CONTENT_KEYS, *within)
    content_counts = groups.agg(F.max("id").alias("id"), F.count("*").alias("copies"))
    return content_counts.select("id", *CONTENT_KEYS, *within, "copies")


def deduplicate(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate orders by content key, keeping the highest id."""
    return group_by_content(orders, within).drop("copies")


def repeated_contents(orders: DataFrame) -> DataFrame:
    """Return the duplicated content keys, each with the id that deduplication keeps."""
    return (
        group_by_content(orders).filter("copies > 1").withColumnRenamed("id", "kept_id")
    )


def single_contents(orders: DataFrame) -> DataFrame:
    """Return the orders whose content key occurs exactly once."""
    return group_by_content(orders).filter("copies = 1").drop("copies")


def map_to_surviving_ids(orders: DataFrame) -> DataFrame:
    """Map each order's ``id`` to the ``kept_id`` that deduplication keeps for its content key."""
    valid_orders = orders.filter(all_not_null("system_id"))
    is_hot_key = detect_hot_keys(orders, CONTENT_KEYS)
    return with_group_aggregates(
        valid_orders, CONTENT_KEYS, {"kept_id": F.max("id")}, is_hot_key
    ).select("id", "kept_id")


def audit_by_system(orders: DataFrame) -> DataFrame:
    """Count the rows that deduplication reads, keeps and removes per system."""
    rows_in, rows_kept = F.sum("copies"), F.count("*")
    return (
        group_by_content(orders)
        .groupBy("system_id")
        .agg(
            rows_in.alias("rows_in"),
            rows_kept.alias("rows_kept"),
            (rows_in - rows_kept).alias("rows_removed"),
            F.count_if(F.col("copies") == 1).alias("single_contents"),
            F.count_if(F.col("copies") > 1).alias("repeated_contents"),
        )
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest full row per key by ``order_by``, with nulls sorting first. Also supports streaming."""
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("latest")
    )
    return latest.select(
        *keys, *(f"latest.{name}" for name in df.columns if name not in keys)
    )


def compare_dedup_rules(reports: DataFrame) -> DataFrame:
    """Compare deduplication by content key with deduplication by order id, per system.

    ``shared_contents`` counts content keys that merge different orders. ``changing_orders`` counts orders
    that appear under several content keys.
    """
    order_contents = (
        reports.filter(all_not_null("system_id", "order_id"))
        .groupBy("order_id", *REPORT_CONTENT_KEYS)
        .agg(F.count_distinct("report_id").alias("reports"))
    )
    content_keys = REPORT_CONTENT_KEYS
    order_keys = ["system_id", "order_id"]
    groups = order_contents.groupingSets(
        [content_keys, order_keys], "order_id", *content_keys
    ).agg(F.sum("reports").alias("reports"), F.count("*").alias("partners"))
    is_order_group = F.col("order_id").isNotNull()
    is_one_to_many = F.col("partners") > 1
    return groups.groupBy("system_id").agg(
        F.sum(F.when(is_order_group, F.col("reports"))).alias("report_count"),
        F.count_if(~is_order_group).alias("by_content"),
        F.count_if(is_order_group).alias("by_order"),
        F.count_if(~is_order_group & is_one_to_many).alias("shared_contents"),
        F.count_if(is_order_group & is_one_to_many).alias("changing_orders"),
    )

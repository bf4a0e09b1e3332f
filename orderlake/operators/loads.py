"""Compare and merge two loads of orders. Ids are assigned per load, so rows can only be matched by content key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.prices import best_price, all_not_null
from orderlake.operators.books import filter_valid_offers
from orderlake.schemas import CONTENT_KEYS, MARKET_KEYS

_ID_LIMIT = 2**63


def match_contents(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each content key in either load with its highest ``stored_id`` and ``staged_id``, null if absent.

    A single aggregation over the union replaces deduplicating each load and joining the results.
    """
    combined = stored.selectExpr(*CONTENT_KEYS, "id AS stored_id").unionByName(
        staged.selectExpr(*CONTENT_KEYS, "id AS staged_id"), allowMissingColumns=True
    )
    content_groups = combined.filter(all_not_null("system_id")).groupBy(CONTENT_KEYS)
    return content_groups.agg(
        F.max("stored_id").alias("stored_id"), F.max("staged_id").alias("staged_id")
    )


def merge_loads(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge two loads by content key, adding an ``id`` and a ``merge_action``. Stored orders keep their ids."""
    # Sort within partitions so that generated ids are deterministic across task retries.
    matched = match_contents(stored, staged).sortWithinPartitions("staged_id")
    numbered = matched.withColumn("number", F.monotonically_increasing_id() + 1)
    order_id = F.coalesce("stored_id", _allocate_id(stored, F.col("number")))
    action = (
        F.when(~all_not_null("stored_id"), "inserted")
        .when(all_not_null("staged_id"), "matched")
        .otherwise("retained")
    )
    return numbered.select(
        order_id.alias("id"), *matched.columns, action.alias("merge_action")
    )


def compare_loads(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the market sides whose offers differ between two loads, with old and new volume and best price."""
    in_stored = all_not_null("stored_id")
    in_staged = all_not_null("staged_id")
    matched = match_contents(
        filter_valid_offers(stored), filter_valid_offers(staged)
    ).withColumns(
        {
            "old_price": F.when(in_stored, F.col("price")),
            "new_price": F.when(in_staged, F.col("price")),
        }
    )
    sides = matched.groupBy(*MARKET_KEYS, "bid").agg(
        F.count_if(~in_stored).alias("added"),
        F.count_if(~in_staged).alias("removed"),
        F.count_if(in_stored & in_staged).alias("unchanged"),
        F.sum(F.when(in_stored, F.col("volume")).otherwise(0)).alias("old_volume"),
        F.sum(F.when(in_staged, F.col("volume")).otherwise(0)).alias("new_volume"),
        best_price("old_price").alias("old_best"),
        best_price("new_price").alias("new_best"),
    )
    return sides.filter("added > 0 OR removed > 0")


def _allocate_id(stored: DataFrame, offset: Column) -> Column:
    """Allocate an id at ``offset`` above the highest stored id, or within a large unused range if headroom is low."""
    # Grouping by the id's most significant byte collects at most 256 rows to the driver.
    id_ranges = (
        stored.groupBy(F.shiftright("id", 56)).agg(F.min("id"), F.max("id")).collect()
    )
    _, starts, ends = zip(*sorted(id_ranges or [(0, 0, 0)]))
    gaps = list(zip([-_ID_LIMIT, *ends], [*starts, _ID_LIMIT - 1]))
    lower_bound, upper_bound = (
        gaps[-1]
        if gaps[-1][0] < _ID_LIMIT // 2
        else max(gaps, key=lambda gap: gap[1] - gap[0])
    )
    return F.when(lower_bound + offset < upper_bound, lower_bound + offset).otherwise(
        F.raise_error("no unused order ids are left")
    )

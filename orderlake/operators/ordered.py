"""Skew-aware window operations for groups that may be too large for one task.

A window partitioned by a key sorts each whole group in one task. That is the cheapest plan for regular
keys, so they use it here. Groups with *hot keys* are instead split into consecutive ranges that are processed
in parallel and exchange only one or two rows each. Both plans give exactly the same result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.times import SECONDS_PER_MINUTE, floor_div, time_bucket
from orderlake.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    shuffle_partitions,
)

# A group smaller than this is never worth splitting.
MIN_HOT_KEY_ROWS = 1_000

# Expected sample size for a key at the hot key threshold; 200 rows give an estimation error of about 7 percent.
_SAMPLES_PER_HOT_KEY = 200


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching the keys that have more than half of one shuffle partition's rows.

    Group sizes are estimated from a sample of the key columns, so ``df`` should be cheap to scan. The estimate
    only selects the plan for each group: no rows are dropped, and a wrong estimate only affects performance.
    """
    max_hot_keys = _max_hot_keys(df)
    row_threshold = max(df.count() / max_hot_keys, MIN_HOT_KEY_ROWS)
    key_hash = f"xxhash64({', '.join(keys)})"
    sample = df.select(*keys).sample(_SAMPLES_PER_HOT_KEY / row_threshold, seed=0)
    sizes = (
        sample.groupBy(F.expr(key_hash).alias("group"))
        .count()
        .filter(F.col("count") > _SAMPLES_PER_HOT_KEY)
    )
    hot_hashes = [
        f"{row.group}L" for row in sizes.orderBy(F.desc("count")).take(max_hot_keys)
    ]
    # A literal lets the optimiser prune the hot key branch of the plan entirely.
    return (
        F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})")
        if hot_hashes
        else F.lit(False)
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    crowded: Column,
) -> DataFrame:
    """Add group-level aggregates to each row.

    Rows with hot keys are not shuffled: ``detect_hot_keys`` selects few enough keys for their aggregates to
    be broadcast.
    """
    window = Window.partitionBy(*keys)
    regular_rows = df.filter(~crowded).withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    hot_rows = df.filter(crowded)
    hot_aggs = hot_rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return regular_rows.unionByName(
        null_safe_join(hot_rows, broadcast_if_small(_max_hot_keys(df))(hot_aggs), keys)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    crowded: Column,
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the group's preceding row by time, null for the first row.

    Timestamps must be unique within a group. Hot keys are partitioned by minute, and only the first and last
    rows of each minute are shuffled to a single task.
    """
    lagged = F.lag(F.struct(*value_cols))
    previous_in_group = lagged.over(Window.partitionBy(*keys).orderBy(time_col))
    regular_rows = df.filter(~crowded).withColumn("previous", previous_in_group)

    minute_window = Window.partitionBy(*keys, "minute").orderBy(time_col)
    hot_rows = df.filter(crowded).withColumn(
        "minute", time_bucket(F.col(time_col), SECONDS_PER_MINUTE)
    )
    hot_rows = hot_rows.select(
        *df.columns,
        lagged.over(minute_window).alias("previous"),
        F.lead(time_col).over(minute_window).alias("next_time"),
    )
    within_minutes = hot_rows.filter("previous IS NOT NULL").drop("next_time")
    across_minutes = (
        hot_rows.filter("previous IS NULL OR next_time IS NULL")
        .withColumn("carried", previous_in_group)
        .filter("previous IS NULL")
        .selectExpr(*df.columns, "carried AS previous")
    )
    return regular_rows.unionByName(within_minutes).unionByName(across_minutes)


def with_row_number_and_end_time(
    df: DataFrame, keys: Sequence[str], time_col: str, crowded: Column
) -> DataFrame:
    """Add ``number``, the 1-based row number within the group by time, and ``end``, the next row's timestamp.

    Timestamps must be unique within a group. Hot keys are numbered per minute, and the minutes are then
    combined using only their row counts and first timestamps.
    """
    group_window = Window.partitionBy(*keys).orderBy(time_col)
    regular_rows = df.filter(~crowded).withColumns(
        {
            "number": F.row_number().over(group_window),
            "end": F.lead(time_col).over(group_window),
        }
    )

    minute_keys = [*keys, "minute"]
    by_minute = Window.partitionBy(*keys).orderBy("minute")
    in_minute = Window.partitionBy(minute_keys).orderBy(time_col)
    bucketed = df.filter(crowded).withColumn(
        "minute", time_bucket(F.col(time_col), SECONDS_PER_MINUTE)
    )
    minute_stats = bucketed.groupBy(minute_keys).agg(
        F.count("*").alias("rows"), F.min(time_col).alias("first_time")
    )
    minute_stats = minute_stats.select(
        *minute_keys,
        (F.sum("rows").over(by_minute) - F.col("rows")).alias("earlier_rows"),
        F.lead("first_time").over(by_minute).alias("next_minute_time"),
    )
    hot_rows = bucketed.join(minute_stats, minute_keys).select(
        *df.columns,
        (F.col("earlier_rows") + F.row_number().over(in_minute)).alias("number"),
        F.coalesce(F.lead(time_col).over(in_minute), "next_minute_time").alias("end"),
    )
    return regular_rows.unionByName(hot_rows)


def with_running_totals(
    levels: DataFrame,
    keys: Sequence[str],
    position: Column,
    measures: Sequence[str],
    crowded: Column,
) -> DataFrame:
    """For each measure ``m``, add ``cum_m``, its cumulative sum by position, and ``group_m``, its group total.

    ``levels`` must have one row per key and numeric position, none of them null. Hot keys are bucketed by the
    square root of the position, so both the rows per bucket and the buckets per group are roughly the square
    root of the position range, regardless of data volume.
    """
    regular_rows = _with_window_sums(levels.filter(~crowded), keys, position, measures)

    bucket = F.floor(F.signum(position) * F.sqrt(F.abs(position.cast("DOUBLE"))))
    bucketed = levels.filter(crowded).withColumn("band", bucket)
    bucket_keys = [*keys, "band"]
    bucket_totals = bucketed.groupBy(bucket_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = _with_window_sums(
        bucket_totals, keys, F.col("band"), measures
    ).selectExpr(
        *bucket_keys,
        *(f"cum_{name} - {name} AS earlier_{name}" for name in measures),
        *(f"group_{name} AS whole_{name}" for name in measures),
    )
    hot_rows = _with_window_sums(
        bucketed.join(offsets, bucket_keys), bucket_keys, position, measures
    ).selectExpr(
        *levels.columns,
        *(f"earlier_{name} + cum_{name} AS cum_{name}" for name in measures),
        *(f"whole_{name} AS group_{name}" for name in measures),
    )
    return regular_rows.unionByName(hot_rows)


def weighted_percentiles(
    levels: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percents: Mapping[str, int],
    crowded: Column,
) -> DataFrame:
    """Compute ``total_<weight_col>`` and the named weighted percentiles for each group.

    Each percentile is the lowest value whose cumulative weight reaches that percentage of the total.
    The result is exact and not interpolated; with row counts as weights, the 50th percentile is the lower median.
    ``levels`` has the same requirements as in ``with_running_totals``.
    """
    total_weight = F.col(f"group_{weight_col}")
    percentiles = [
        F.min(
            F.when(
                F.col(f"cum_{weight_col}") >= _percent_of(total_weight, percent),
                F.col(value_col),
            )
        ).alias(name)
        for name, percent in percents.items()
    ]
    cumulative = with_running_totals(
        levels, keys, F.col(value_col), [weight_col], crowded
    )
    return cumulative.groupBy(*keys).agg(
        F.max(total_weight).alias(f"total_{weight_col}"), *percentiles
    )


def lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, crowded: Column
) -> DataFrame:
    """Compute ``total_rows`` and the exact lower ``median`` of a non-null column for each group."""
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    return weighted_percentiles(
        value_counts, keys, value_col, "rows", {"median": 50}, crowded
    )


def _max_hot_keys(df: DataFrame) -> int:
    return 2 * shuffle_partitions(df)


def _with_window_sums(
    df: DataFrame, keys: Sequence[str], position: Column, measures: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("position")
    frames = {
        "cum": window.rowsBetween(Window.unboundedPreceding, 0),
        "group": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = {
        f"{prefix}_{name}": F.sum(name).over(frame)
        for prefix, frame in frames.items()
        for name in measures
    }
    return df.withColumn("position", position).withColumns(sums).drop("position")


def _percent_of(total: Column, percent: int) -> Column:
    # Equivalent to ceil(total * percent / 100), rearranged to avoid overflow.
    return floor_div(total, 100) * percent + floor_div(total % 100 * percent + 99, 100)

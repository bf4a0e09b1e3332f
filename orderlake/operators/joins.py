"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 100 MB in memory for rows with a few numeric columns.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(max_rows: int) -> Callable[[DataFrame], DataFrame]:
    """Choose the join strategy for a narrow table known to have at most ``max_rows`` rows.

    The returned function adds a broadcast hint if ``max_rows`` is within the limit, and otherwise leaves the
    table to be shuffled. All of the library's broadcast hints go through this function.
    """
    return F.broadcast if max_rows <= BROADCAST_ROW_LIMIT else lambda df: df


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, using null-safe equality.

    Also use this to join an aggregate back to its source rows. A plain join would reuse the aggregate's
    partitioning, and adaptive query execution splits a skewed partition only if both sides come directly from
    a shuffle. Null-safe keys hash differently, which forces that shuffle on both sides.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def repartitioned_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a high-fanout inner join across all shuffle partitions.

    Because the inputs are small, Spark would otherwise broadcast one side and run the join in only a few tasks.
    """
    num_partitions = shuffle_partitions(left)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), list(keys)
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))

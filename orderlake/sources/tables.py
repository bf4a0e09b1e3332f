"""Table definitions: schema, partitioning and sort order."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.search import bucket_index, integers
from orderlake.functions.times import day_of
from orderlake.schemas import ColumnTypes

# Per-column min/max statistics for one partition, and for each partition directory of a table.
Bounds = dict[str, list[int]]
FolderBounds = dict[str, Bounds]

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

# Bounds represent null as the minimum BIGINT value.
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class ValuePartitioning:
    """One partition per value of the column ``name``, which ``derive`` computes from the column ``source``."""

    name: str
    data_type: str
    source: str
    derive: Callable[[Column], Column]

    def distribute(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance by it for writing."""
        # Unlike a plain repartition, a rebalance splits skewed partitions.
        return df.withColumn(self.name, self.derive(F.col(self.source))).hint(
            "rebalance", self.name
        )

    def measure(self, read_output: Callable[[], DataFrame]) -> FolderBounds:
        """Return no bounds, since the directory names are enough for partition pruning."""
        return {}

    def holding(self, partitions: FolderBounds, keys_df: DataFrame) -> list[str]:
        """Return the partitions that may contain the given keys."""
        if self.source not in keys_df.columns:
            return list(partitions)
        partition_expr = F.coalesce(
            self.derive(F.col(self.source)).cast("STRING"), F.lit(_NULL_FOLDER)
        )
        # Safe to collect: one small row per partition.
        partition_values = {
            row[0] for row in keys_df.select(partition_expr).distinct().collect()
        }
        return [
            path for path in partitions if path.rpartition("=")[2] in partition_values
        ]


@dataclass(frozen=True)
class RangePartitioning:
    """Range partitioning on integer ``columns``, with min/max bounds tracked for each partition.

    Spark sizes the ranges like shuffle partitions, so their number grows with the table. A typical value of the
    first column spans one or two partitions, while a skewed value is split by the remaining columns.
    """

    columns: tuple[str, ...]
    name: ClassVar[str] = "range"
    data_type: ClassVar[str] = "INT"

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition by range for writing and add the partition column."""
        return df.repartitionByRange(*self.columns).withColumn(
            self.name, F.spark_partition_id()
        )

    def measure(self, read_output: Callable[[], DataFrame]) -> FolderBounds:
        """Compute the min/max bounds of each newly written partition."""
        min_max_exprs = (
            F.array(F.min(_ordinal(name)), F.max(_ordinal(name)))
            for name in self.columns
        )
        stats = read_output().groupBy(self.name).agg(*min_max_exprs).collect()
        return {
            f"{self.name}={partition_id}": dict(zip(self.columns, bounds))
            for partition_id, *bounds in stats
        }

    def holding(self, partitions: FolderBounds, keys_df: DataFrame) -> list[str]:
        """Return the partitions whose bounds contain a key value for every range column present in ``keys_df``."""
        splits = {
            name: sorted(
                {
                    split
                    for bounds in partitions.values()
                    for split in (bounds[name][0], bounds[name][1] + 1)
                }
            )
            for name in self.columns
            if name in keys_df.columns
        }
        if not splits:
            return list(partitions)
        # Bucket the keys by split point and collect only the bucket indexes: at most two per partition and column.
        bucket_exprs = (
            bucket_index(
                _ordinal(name), integers(filter(_HIGHEST.__ge__, splits[name]))
            )
            for name in splits
        )
        key_buckets = dict(
            zip(
                splits,
                map(sorted, keys_df.agg(*map(F.collect_set, bucket_exprs)).first()),
            )
        )

        def has_key(name: str, min_max: list[int]) -> bool:
            first_bucket, last_bucket = (
                bisect_right(splits[name], bound) for bound in min_max
            )
            return bisect_left(key_buckets[name], first_bucket) < bisect_right(
                key_buckets[name], last_bucket
            )

        return [
            path
            for path, bounds in partitions.items()
            if all(has_key(name, bounds[name]) for name in splits)
        ]


def partition_by_value(column: str, data_type: str) -> ValuePartitioning:
    """Partition by the values of a low-cardinality column."""
    return ValuePartitioning(column, data_type, column, lambda value: value)


def partition_by_day(timestamp_col: str) -> ValuePartitioning:
    """Partition by the date of a timestamp column, so that recent changes do not rewrite older partitions."""
    return ValuePartitioning(f"{timestamp_col}_day", "DATE", timestamp_col, day_of)


def partition_by_range(*columns: str) -> RangePartitioning:
    """Partition by key range, so that a lookup or merge by key scans few partitions."""
    return RangePartitioning(columns)


def may_contain(bounds: Bounds, values: Mapping[str, int]) -> bool:
    """Return whether a partition with these bounds may contain a row with the given column values."""
    return all(
        low <= values.get(name, low) <= high for name, (low, high) in bounds.items()
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table definition. Partitioning and sorted files enable data skipping in place of indexes.

    A ``sparse`` table keeps only a small fraction of its input rows, so it is rebalanced to avoid small files.
    """

    name: str
    columns: ColumnTypes
    layout: ValuePartitioning | RangePartitioning | None = None
    sort_by: tuple[str, ...] = ()
    sparse: bool = False

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` by name and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory in this table's layout, sorting by any range columns first."""
        df, partition_cols = self.conform(df), []
        if self.layout:
            df = self.layout.distribute(df)
            partition_cols = [self.layout.name]
        elif self.sparse:
            df = df.hint("rebalance")
        if (
            sort_cols := (
                self.layout.columns
                if isinstance(self.layout, RangePartitioning)
                else ()
            )
            + self.sort_by
        ):
            df = df.sortWithinPartitions(*partition_cols, *sort_cols)
        df.write.partitionBy(*partition_cols).parquet(path)


def _ordinal(name: str) -> Column:
    return F.coalesce(F.col(name).cast("BIGINT"), F.lit(_LOWEST))

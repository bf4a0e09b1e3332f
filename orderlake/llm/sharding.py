"""Hilbert curve sharding on multiple metadata columns, using only DataFrame functions.

Each column is quantised into equal-frequency buckets, rows are sorted by the Hilbert index of their grid cell,
and the sorted rows are split into shards. A contiguous range of the curve has a small bounding box, so a filter
on any of the columns can skip most shards using min/max statistics.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.search import bucket_index, integers
from orderlake.llm.tasks import lean_staging, unique_column_name
from orderlake.operators.joins import broadcast_if_small, shuffle_partitions
from orderlake.sources.scratch import Stage, materialize

_MAX_DIMENSIONS = 6

# Size of the document id, counted for each row in addition to its text.
_ID_BYTES = 8


def stored_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus its id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("BIGINT") + _ID_BYTES


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight: Column | None = None,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the gapless zero-based position within the shard.

    Shard row counts differ by at most one. Given a positive integer ``weight``, such as ``stored_size()``, shards
    are instead balanced by total weight, to within one row's weight. Dimensions may have any orderable type, and
    nulls sort first. Rows within a cell are ordered by ``ties``, so a skewed cell can be split across shards.
    Duplicate rows each get their own slot. Existing columns with the output names are replaced. Some shards are
    empty if there are fewer rows than shards.
    """
    if (
        not 1 <= len(dimensions) <= _MAX_DIMENSIONS
        or bits * len(dimensions) > 62
        or shards < 1
    ):
        raise ValueError(
            f"give 1 to {_MAX_DIMENSIONS} dimensions, at most 62 bits in all, and at least one shard"
        )
    row_id_col, row_num_col, offset_col, weight_col = (
        unique_column_name(df, prefix)
        for prefix in ("serial", "number", "before", "amount")
    )
    with lean_staging(df.sparkSession) as stage:
        coordinates = [
            bucket_index(
                F.col(name), _compute_quantile_boundaries(df, name, 1 << bits, stage)
            )
            for name in dimensions
        ]
        indexed_df = df.withColumn(
            weight_col, F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
        )
        indexed_df = indexed_df.withColumn(
            "curve_index", hilbert_index(coordinates, bits)
        )
        # A unique row id lets even identical rows be split across partitions. Staging keeps the ids stable.
        indexed_df = stage(
            indexed_df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        indexed_df, total = _compute_running_totals(
            indexed_df,
            ["curve_index", *ties, row_id_col],
            weight_col,
            row_num_col,
            offset_col,
            stage,
        )
        # Assign each row to the shard that contains the midpoint of its cumulative weight range.
        shard_expr = f"(2 * CAST({offset_col} AS DECIMAL(20)) + {weight_col}) * {shards:d} DIV {2 * max(total, 1)}"
        indexed_df = indexed_df.withColumn(
            "shard", F.expr(shard_expr).cast("INT")
        ).drop("slot", row_id_col)
        shard_starts = indexed_df.groupBy("shard").agg(F.min(row_num_col).alias("slot"))
        joined_df = indexed_df.join(broadcast_if_small(shards)(shard_starts), "shard")
        return materialize(
            joined_df.withColumn("slot", F.col(row_num_col) - F.col("slot")).drop(
                row_num_col, offset_col, weight_col
            )
        )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write one Parquet file per shard, sorted by slot, to a new directory."""
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each shard's ``row_count`` and its ``min_<dimension>`` and ``max_<dimension>`` for data skipping."""
    bounds = (
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("row_count"), *bounds)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates have ``bits`` bits each."""
    num_corners = 1 << len(coordinates)
    transitions = integers(_build_hilbert_transitions(len(coordinates))).cast(
        "ARRAY<INT>"
    )

    def encode_point(point: Column) -> Column:
        def apply_transition(state: Column, level: Column) -> Column:
            corner = sum(
                F.getbit(point[axis], level).cast("INT") * (1 << axis)
                for axis in range(len(coordinates))
            )
            transition = F.get(transitions, state["frame"] + corner)
            index = state["index"] * num_corners + transition % num_corners
            return F.struct(
                (transition - transition % num_corners).alias("frame"),
                index.alias("index"),
            )

        initial_state = F.expr("named_struct('frame', 0, 'index', 0L)").cast(
            "STRUCT<frame: INT, index: BIGINT>"
        )
        return F.aggregate(
            F.sequence(F.lit(bits - 1), F.lit(0)), initial_state, apply_transition
        )["index"]

    return F.transform(F.array(F.array(*coordinates)), encode_point)[0]


def _build_hilbert_transitions(num_dims: int) -> list[int]:
    """Build the Hilbert curve's state transition table, following Hamilton, "Compact Hilbert Indices" (2006).

    A state (``frame``) encodes an entry corner and an axis. The value at ``frame * num_corners + corner`` is
    ``next_frame * num_corners + step``, where ``next_frame`` is the state inside that corner's subcube and
    ``step`` is the corner's position in the traversal order.
    """
    num_corners = 1 << num_dims
    gray_codes = [step ^ step >> 1 for step in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        shift %= num_dims
        return (corner << shift | corner >> num_dims - shift) % num_corners

    transitions = []
    for frame in range(num_corners * num_dims):
        entry, axis = divmod(frame, num_dims)
        for corner in range(num_corners):
            step = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
            odd_step = (step - 1) | 1
            subcube_entry, direction = (
                (gray_codes[odd_step - 1], (odd_step ^ odd_step + 1).bit_length() - 1)
                if step
                else (0, 0)
            )
            next_frame = (entry ^ rotate_left(subcube_entry, axis + 1)) * num_dims + (
                axis + direction + 1
            ) % num_dims
            transitions.append(next_frame * num_corners + step)
    return transitions


def _compute_quantile_boundaries(
    df: DataFrame, col_name: str, num_buckets: int, stage: Stage
) -> Column:
    """Compute the lower bound of every bucket except the first, using exact value counts.

    A frequent value that spans several buckets is assigned to the middle one, leaving the earlier ones empty.
    """
    counts = df.groupBy(F.col(col_name).alias("value")).count()
    counts, total = _compute_running_totals(
        counts, ["value"], "count", "number", "before", stage
    )
    bucket = F.floor(
        (F.col("before") + F.col("count") / 2) * num_buckets / max(total, 1)
    ).cast("INT")
    bucket_minimums = (
        counts.filter("value IS NOT NULL").groupBy(bucket).agg(F.min("value")).collect()
    )
    boundaries = []
    for bucket_id, value in sorted(bucket_minimums, key=lambda row: row[0]):
        boundaries += [F.lit(value)] * (bucket_id - len(boundaries))
    return F.array(*boundaries).cast(
        f"ARRAY<{counts.schema['value'].dataType.simpleString()}>"
    )


def _compute_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    weight_col: str,
    row_num_col: str,
    offset_col: str,
    stage: Stage,
) -> tuple[DataFrame, int]:
    """Add a global row number and an exclusive prefix sum of ``weight_col``; return the result and the total weight.

    ``order_by`` must have no ties. Range partitions are summed in parallel, and only their totals are collected.
    """
    partition_col = unique_column_name(df, "piece")
    partitioned_df = df.repartitionByRange(shuffle_partitions(df), *order_by)
    partitioned_df = stage(
        partitioned_df.withColumn(partition_col, F.spark_partition_id())
    )
    totals = {
        row[0]: row[1:]
        for row in partitioned_df.groupBy(partition_col)
        .agg(F.count("*"), F.sum(weight_col))
        .collect()
    }
    counts, sums = zip(
        *(
            totals.get(partition_id, (0, 0))
            for partition_id in range(max(totals, default=0) + 1)
        )
    )

    def get_partition_offset(values: Sequence[int]) -> Column:
        return F.get(integers(accumulate(values, initial=0)), F.col(partition_col))

    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        row_num_col: get_partition_offset(counts) + F.row_number().over(window) - 1,
        offset_col: get_partition_offset(sums)
        + F.sum(weight_col).over(window)
        - F.col(weight_col),
    }
    return partitioned_df.withColumns(running_totals).drop(partition_col), sum(sums)

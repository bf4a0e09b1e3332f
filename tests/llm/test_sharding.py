from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries, sharding
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def assert_contiguous_and_balanced(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    ) and set(slots_by_shard) <= set(range(num_shards))
    row_counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(row_counts) - min(row_counts) <= 1


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    cells_df = spark.createDataFrame(list(product(range(1 << bits), repeat=dimensions)))
    curve = collect_sorted_rows(
        cells_df.select(
            sharding.hilbert_index([F.col(name) for name in cells_df.columns], bits),
            "*",
        )
    )
    assert [row[0] for row in curve] == list(range(len(curve)))
    assert all(
        sum(abs(a - b) for a, b in zip(cell[1:], next_cell[1:])) == 1
        for cell, next_cell in pairwise(curve)
    )


def test_filter_on_either_dimension_skips_most_shard_files(spark, tmp_path):
    column_exprs = [
        "id AS doc_id",
        "exp(id % 80 / 4) AS x",
        "format_string('s%02d', id DIV 80) AS y",
    ]
    input_df = spark.range(6_400).selectExpr(*column_exprs)
    sharded_df = sharding.assign_shards(input_df, ["x", "y"], shards=16)
    assert_contiguous_and_balanced(sharded_df, 16)
    curve_indices = [
        row[2]
        for row in collect_sorted_rows(sharded_df, "shard", "slot", "curve_index")
    ]
    assert curve_indices == sorted(curve_indices)
    bounds_df = sharding.compute_shard_bounds(sharded_df, ["x", "y"])
    assert bounds_df.filter("10 BETWEEN min_x AND max_x").count() == 4
    assert bounds_df.filter("'s70' BETWEEN min_y AND max_y").count() == 4

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(spark.read.parquet(str(tmp_path / "shards")).inputFiles()) == 16


def test_shards_stay_balanced_with_nulls_duplicates_and_skew(spark):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, None)] * 40]
    ).withColumn("slot", F.lit(None).cast("DATE"))
    sharded_df = sharding.assign_shards(docs_df, ["text", "slot", "doc_id"], shards=7)
    assert_contiguous_and_balanced(sharded_df, 7)
    assert collect_sorted_rows(
        sharded_df, "doc_id", "text", "count", "value"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "count", "value")
    assert sharding.assign_shards(docs_df.limit(0), ["text"], shards=3).collect() == []


def test_weighted_shards_are_balanced_within_one_row(spark):
    docs_df = documents(spark, [(doc_id, "é" * (doc_id % 50)) for doc_id in range(600)])
    sharded_df = sharding.assign_shards(
        docs_df, ["text"], shards=5, weight=sharding.stored_size()
    )
    shard_sizes = Counter()
    for shard, text in collect_sorted_rows(sharded_df, "shard", "text"):
        shard_sizes[shard] += len(text.encode()) + 8
    assert all(
        abs(size - shard_sizes.total() / 5) <= 106 for size in shard_sizes.values()
    )


def test_hilbert_shards_query_is_independent_of_partitioning(
    spark, small_data, configure
):
    baseline_df = queries.hilbert_shards(spark, small_data)
    assert_contiguous_and_balanced(baseline_df, queries.NUM_SHARDS)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted_rows(
        queries.hilbert_shards(spark, small_data)
    ) == collect_sorted_rows(baseline_df)

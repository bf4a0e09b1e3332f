"""Tests for physical plan properties that matter at scale: shuffles, pushdown, skew handling and join strategy."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from orderlake.operators import crossing
from orderlake.operators.joins import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    null_safe_join,
)
from orderlake.queries import (
    books,
    dedup,
    dumps,
    history,
    lookups,
    quality,
    summaries,
    trades,
)
from tests.builders import at, reports


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (dumps.dump_line_fields, 0),
        (dumps.dump_load_audit, 1),
        (dedup.deduplicate_orders, 1),
        (dedup.latest_report_per_order, 1),
        (summaries.side_summary, 1),
        (summaries.profit_view, 2),
        (summaries.regional_rollup, 2),
        (books.order_book_depth, 2),
        (books.fill_cost, 2),
        (books.weighted_price_percentiles, 2),
        (trades.executable_arbitrage, 2),
        # One shuffle each for price levels, systems, the top two per side, and grouping those four rows by order book.
        (trades.regional_best_trades, 4),
        (history.undercut_events, 2),
        (history.inferred_trades, 3),
    ],
)
def test_plan_has_single_scan_bounded_shuffles_and_no_joins_or_python_udfs(
    spark, medium_data, query, shuffles
):
    plan = get_final_plan(query(spark, medium_data))
    assert plan.count("FileScan") == 1
    assert plan.count(" Exchange ") <= shuffles
    assert not re.search("Join|Cartesian|Python", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(summaries.sell_summary(spark, small_data))
    assert "EqualTo(bid,0)" in plan and "station_id" not in plan


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (lookups.system_orders_lookup, "system_id"),
        (lookups.summary_lookup_region_item, "region_id"),
    ],
)
def test_lookups_use_partition_pruning_and_predicate_pushdown(
    spark, medium_data, configure, query, column
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    result_df = query(spark, medium_data)
    assert f"EqualTo({column}," in get_final_plan(result_df)
    files = [Path(urlparse(file).path) for file in result_df.inputFiles()]
    (lookup_key,) = {row[column] for row in result_df.collect()}
    assert all(
        lookup_key in pq.ParquetFile(file).read()[column].to_pylist() for file in files
    )
    assert len(files) < len(list(files[0].parents[1].glob("range=*")))


def test_skewed_order_book_time_bucket_is_partitioned_by_price_band_and_leg(spark):
    quotes = (
        {"bid": n % 2, "price": 1 + n % 701, "reported_at": at(seconds=n % 300)}
        for n in range(3_000)
    )
    plan = get_final_plan(
        crossing.crossed_quotes(
            reports(spark, *quotes).checkpoint(), within_seconds=600
        )
    )
    assert all(
        re.search(rf"Exchange hashpartitioning\([^)]*{bucket_col}#", plan)
        for bucket_col in ("band", "leg")
    )


@pytest.mark.parametrize(
    ("query", "piece"),
    [
        (books.order_book_depth, "band"),
        (books.fill_cost, "band"),
        (books.weighted_price_percentiles, "band"),
        (trades.executable_arbitrage, "band"),
        (history.inferred_trades, "minute"),
        (history.undercut_events, "minute"),
        (history.order_lifecycles, "minute"),
    ],
)
def test_hot_key_is_partitioned_by_bucket_column(spark, awkward_data, query, piece):
    assert re.search(
        rf"Exchange hashpartitioning\([^)]*{piece}#",
        get_final_plan(query(spark, awkward_data)),
    )


def test_aqe_splits_skewed_partition_when_joining_back_aggregate(spark, configure):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 997), 5) AS key"
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    assert "skew=true" in get_final_plan(
        null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.orders_reference_check,
        quality.price_outliers,
        trades.cross_region_trades,
    ],
)
def test_joins_require_no_broadcast_or_cartesian_product(
    spark, small_data, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian", get_final_plan(query(spark, small_data))
    )


def test_broadcast_hint_applies_only_within_row_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for max_rows, expect_broadcast in (
        (BROADCAST_ROW_LIMIT, True),
        (BROADCAST_ROW_LIMIT + 1, False),
    ):
        joined_df = spark.range(100).join(
            broadcast_if_small(max_rows)(spark.range(10)), "id"
        )
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == expect_broadcast

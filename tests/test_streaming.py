"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

from collections import defaultdict
from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.plans import refresh
from orderlake.queries import dumps, shared_sql, streams
from orderlake.schemas import DUMP_LINE_COLUMNS, to_ddl
from orderlake.sources.dataset import read_input
from orderlake.sources.warehouse import Snapshot, Transaction
from orderlake.streaming import alerts, orders, summaries
from orderlake.streaming.inbox import replay, read_parquet_stream, read_text_stream
from tests import builders
from tests.builders import at, reports, collect_sorted_rows
from tests.comparison import assert_matches_sql


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends reports (with new IDs by default) to an inbox and runs a job with availableNow."""
    inbox_dir = str(tmp_path / "inbox")
    report_ids = count(1)

    def append_and_run(job, *batch):
        batch_df = reports(
            spark, *({"report_id": next(report_ids), **row} for row in batch)
        )
        batch_df.coalesce(1).write.mode("append").parquet(inbox_dir)
        job.start(
            read_parquet_stream(spark, inbox_dir, job.input_columns),
            warehouse,
            availableNow=True,
        ).awaitTermination()

    return append_and_run


@pytest.fixture
def scanned_ranges(configure, monkeypatch):
    """Force eight range partitions even for small tables, and record which partitions of each table are scanned."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranges_by_table = defaultdict(set)
    original_scan = Snapshot._scan

    def scan_spy(snapshot, table, folders):
        ranges_by_table[table].update(
            folder for folder in folders if "range=" in folder
        )
        return original_scan(snapshot, table, folders)

    monkeypatch.setattr(Snapshot, "_scan", scan_spy)
    return ranges_by_table


def run_batch(job, warehouse, batch_df, batch_id=0):
    job.commit_batch(warehouse, job.changes(batch_df), batch_id)


def dump_lines(spark, *systems_and_prices):
    # The dump lines are synthetic.
    rows = [
        (line_no, "dump.csv", None, line_no, f"1,1,{system_id},100,34,0,{price},1,1")
        for line_no, (system_id, price) in enumerate(systems_and_prices, start=2)
    ]
    return spark.createDataFrame(rows, to_ddl(DUMP_LINE_COLUMNS))


@pytest.mark.parametrize(
    "name",
    [
        "profit_view",
        "order_upsert",
        "hourly_prices",
        "bargain_alerts",
        "crossed_quotes",
        "coverage_spans",
    ],
)
def test_results_are_independent_of_arrival_order(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(
        streams,
        "replay",
        lambda job, df, _, target: replay(job, df, F.rand(7), target, batches=2),
    )
    query = getattr(streams, f"stream_{name}")
    sql = getattr(streams, f"STREAM_{name.upper()}_SQL")
    assert_matches_sql(query(spark, awkward_data), awkward_data, sql)


def test_duplicate_out_of_order_lines_are_loaded_or_rejected_exactly_once(
    spark, warehouse, awkward_data
):
    lines_df = read_input(spark, awkward_data, "dump_lines")
    replay(orders.dump_ingest(), lines_df.unionByName(lines_df), F.rand(7), warehouse)
    stored_df = warehouse.read(catalog.ORDERS)
    assert_matches_sql(stored_df.drop("id"), awkward_data, shared_sql.DUMP_CONTENTS)
    assert stored_df.select("id").distinct().count() == stored_df.count()
    assert_matches_sql(
        warehouse.read(catalog.DUMP_REJECTS), awkward_data, dumps.DUMP_REJECTS_SQL
    )


def test_dump_file_ingest_merges_into_orders_from_batch_refresh(
    spark, warehouse, tmp_path, configure
):
    def write_dump(path, prices):
        # The dump lines are synthetic. The first is skipped as a header even though it is a valid record.
        path.write_text(
            "".join(f"1,1,10,100,34,0,{price},1,1\n" for price in [999, *prices])
        )

    configure({"spark.sql.files.maxPartitionBytes": "200"})
    write_dump(tmp_path / "first.csv", range(10))
    refresh.run(
        spark,
        ["market"],
        refresh.Locations(warehouse.root, str(tmp_path / "first.csv")),
    )
    initial_rows = collect_sorted_rows(warehouse.read(catalog.ORDERS))

    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for file_name, prices in (
        ("a.csv", [*range(5, 30), "free"]),
        ("b.csv", [*range(20, 40), 39]),
    ):
        write_dump(inbox_dir / file_name, prices)
        orders.dump_file_ingest().start(
            read_text_stream(spark, str(inbox_dir)), warehouse, availableNow=True
        ).awaitTermination()
    merged_df = warehouse.read(catalog.ORDERS)
    assert collect_sorted_rows(merged_df, "price") == [(price,) for price in range(40)]
    assert (
        set(initial_rows) <= set(collect_sorted_rows(merged_df))
        and len(set(collect_sorted_rows(merged_df, "id"))) == 40
    )
    assert collect_sorted_rows(
        warehouse.read(catalog.DUMP_REJECTS), "line_no", "field_name"
    ) == [(27, "price")]
    assert collect_sorted_rows(warehouse.read(catalog.DUMP_AUDIT), "rows_read") == [
        (10,),
        (21,),
        (26,),
    ]


@pytest.mark.parametrize("stored_id", [2, 2**63 - 1])
def test_dump_ingest_assigns_unused_ids_to_new_orders(spark, warehouse, stored_id):
    warehouse.replace(
        catalog.ORDERS, builders.orders(spark, {"id": stored_id}, {"id": 3, "price": 6})
    )
    run_batch(
        orders.dump_ingest(),
        warehouse,
        dump_lines(spark, *((10, price) for price in (7, 8, 5, 8))),
    )
    stored_rows = collect_sorted_rows(warehouse.read(catalog.ORDERS), "price", "id")
    assert stored_rows[:2] == [(5, stored_id), (6, 3)] and [
        price for price, _ in stored_rows
    ] == [5, 6, 7, 8]
    assert len({order_id for _, order_id in stored_rows}) == 4


def test_small_dump_batch_scans_one_orders_partition(spark, warehouse, scanned_ranges):
    warehouse.replace(
        catalog.ORDERS,
        builders.orders(spark, *({"system_id": system_id} for system_id in range(80))),
    )
    run_batch(orders.dump_ingest(), warehouse, dump_lines(spark, (33, 5), (33, 6)))
    assert len(scanned_ranges[catalog.ORDERS]) == 1
    assert (
        warehouse.read(catalog.ORDERS).count() == 81
        and warehouse.snapshot().superseded_folders() == []
    )


def test_small_upsert_is_immediately_visible_and_rewrites_one_partition(
    warehouse, deliver, scanned_ranges
):
    deliver(orders.order_upsert(), *({"order_id": order_id} for order_id in range(80)))
    deliver(orders.order_upsert(), {"order_id": 33, "vol_remain": 0}, {"order_id": 500})
    assert (
        len(scanned_ranges[catalog.CURRENT_ORDERS])
        == len(warehouse.snapshot().superseded_folders())
        == 1
    )
    stored_rows = collect_sorted_rows(
        warehouse.read(catalog.CURRENT_ORDERS), "order_id"
    )
    assert stored_rows == [
        (order_id,) for order_id in [*range(80), 500] if order_id != 33
    ]


def test_single_new_order_rewrites_one_summary_partition(
    spark, warehouse, scanned_ranges
):
    order_rows = (
        {"system_id": system_id, "bid": bid}
        for system_id in range(80)
        for bid in (0, 1)
    )
    run_batch(
        summaries.market_summary(), warehouse, builders.orders(spark, *order_rows)
    )
    run_batch(
        summaries.market_summary(),
        warehouse,
        builders.orders(spark, {"system_id": 33, "volume": 4}),
        1,
    )
    assert (
        len(scanned_ranges[catalog.SUMMARY])
        == len(scanned_ranges[catalog.SIDE_TOTALS])
        == 1
    )
    assert len(warehouse.snapshot().superseded_folders()) == 2
    volumes = collect_sorted_rows(
        warehouse.read(catalog.SUMMARY), "system_id", "sell_volume"
    )
    assert volumes == [
        (system_id, 5 if system_id == 33 else 1) for system_id in range(80)
    ]


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "-1"], ids=["buyers broadcast", "buyers shuffled"]
)
def test_bargain_alert_is_emitted_once_when_offer_first_qualifies(
    spark, warehouse, deliver, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    for best_buy in (5, 6, 7):
        job = alerts.bargain_alerts(
            builders.orders(spark, {"bid": 1, "price": best_buy})
        )
        deliver(job, {"price": 4}, {"price": 5}, {"price": 5})
    assert collect_sorted_rows(
        warehouse.read(catalog.BARGAIN_ALERTS), "price", "best_buy"
    ) == [(4, 5), (5, 6)]


def test_filled_order_is_reinserted_only_by_newer_report(warehouse, deliver):
    def upsert_and_get_volumes(day, volume):
        deliver(
            orders.order_upsert(), {"reported_at": at(days=day), "vol_remain": volume}
        )
        return collect_sorted_rows(warehouse.read(catalog.CURRENT_ORDERS), "vol_remain")

    assert upsert_and_get_volumes(day=0, volume=9) == [(9,)]
    assert upsert_and_get_volumes(day=2, volume=0) == []
    assert upsert_and_get_volumes(day=1, volume=5) == []
    assert upsert_and_get_volumes(day=3, volume=4) == [(4,)]


def test_late_report_merges_two_coverage_spans(warehouse, deliver):
    deliver(summaries.coverage_spans(), {}, {"reported_at": at(hours=2)})
    assert warehouse.read(catalog.COVERAGE_SPANS).count() == 2
    deliver(summaries.coverage_spans(), {"reported_at": at(hours=1)})
    assert collect_sorted_rows(warehouse.read(catalog.COVERAGE_SPANS)) == [
        (10, at(), at(hours=2), 3)
    ]


def test_quotes_match_across_midnight_and_batches(warehouse, deliver):
    deliver(
        alerts.crossed_quotes(), {"bid": 1, "price": 9, "reported_at": at(minutes=-1)}
    )
    deliver(alerts.crossed_quotes(), {"reported_at": at(minutes=9)})
    deliver(
        alerts.crossed_quotes(), {"bid": 1, "price": 8, "reported_at": at(minutes=19)}
    )
    assert collect_sorted_rows(
        warehouse.read(catalog.CROSSED_QUOTES), "report_id", "match_count", "best_buy"
    ) == [(2, 2, 9)]


def test_job_with_committed_batches_raises_if_checkpoint_is_missing(warehouse, deliver):
    with warehouse.transaction() as transaction:
        transaction.stream_batches["hourly_prices"] = 3
    with pytest.raises(FileNotFoundError, match="is gone"):
        deliver(summaries.hourly_prices(), {})


def test_batch_failing_before_commit_is_applied_on_restart(warehouse, deliver):
    job = summaries.hourly_prices()

    def write_then_fail(transaction, changes_df):
        job.apply(transaction, changes_df)
        raise OSError("lost before the commit")

    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        deliver(replace(job, apply=write_then_fail), {})
    assert warehouse.read(catalog.HOURLY_PRICES).isEmpty()
    deliver(job, {})
    assert collect_sorted_rows(
        warehouse.read(catalog.HOURLY_PRICES), "order_count"
    ) == [(2,)]


def test_batch_failing_after_commit_is_not_applied_twice(
    warehouse, deliver, monkeypatch
):
    original_commit = Transaction.commit

    def commit_then_fail(transaction):
        original_commit(transaction)
        if transaction.stream_batches:
            raise OSError("lost after the commit")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost after the commit"
    ):
        patch.setattr(Transaction, "commit", commit_then_fail)
        deliver(summaries.hourly_prices(), {})
    deliver(summaries.hourly_prices(), {}, {"report_id": 1})
    assert collect_sorted_rows(
        warehouse.read(catalog.HOURLY_PRICES), "order_count"
    ) == [(2,)]

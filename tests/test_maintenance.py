"""Tests that table maintenance jobs are idempotent and modify only the affected data."""

from datetime import date

import pytest

from orderlake import catalog
from orderlake.operators.summary import market_summary
from orderlake.plans import market, views
from orderlake.plans.reports import update_order_versions
from orderlake.queries import static_data
from orderlake.schemas import DUMP_LINE_COLUMNS, to_ddl
from tests.builders import at, orders, reports, collect_sorted_rows
from tests.comparison import assert_matches_sql


def apply(warehouse, job, *args):
    with warehouse.transaction() as transaction:
        job(transaction, *args)


def create_static_df(spark, *rows):
    return spark.createDataFrame(
        list(rows), "table_name STRING, id BIGINT, region_id BIGINT, name STRING"
    )


@pytest.mark.parametrize(
    "stored_ids", [[5], [2**63 - 1], [-(2**63)], [-(2**63), 7, 2**63 - 1]]
)
def test_merge_load_is_idempotent(spark, warehouse, stored_ids):
    warehouse.replace(
        catalog.ORDERS, orders(spark, *({"id": stored_id} for stored_id in stored_ids))
    )
    batch_df = orders(spark, {}, {"price": 6}, {"price": 6}, {"price": None})
    apply(warehouse, market.merge_load, batch_df)
    merged_rows = collect_sorted_rows(warehouse.read(catalog.ORDERS))
    assert len({row[0] for row in merged_rows} - set(stored_ids)) == 2
    apply(warehouse, market.merge_load, batch_df)
    assert collect_sorted_rows(warehouse.read(catalog.ORDERS)) == merged_rows


def test_refresh_systems_deletes_stale_markets(spark, warehouse):
    existing_orders = [
        {"system_id": system, "bid": bid} for system in (10, 11) for bid in (0, 1)
    ]
    warehouse.replace(catalog.SUMMARY, market_summary(orders(spark, *existing_orders)))
    for _ in range(2):
        apply(warehouse, views.refresh_systems, orders(spark, {"region_id": None}))
        assert collect_sorted_rows(warehouse.read(catalog.SUMMARY), "system_id") == [
            (11,)
        ]


def test_reload_overwrites_daily_partition_even_when_result_is_empty(spark, warehouse):
    def create_lines_df(*days_and_bids):
        rows = [
            (
                line_no,
                "dump.csv",
                date(2024, 3, day),
                line_no,
                f"1,1,10,100,34,{bid},5,1,1",
            )
            for line_no, (day, bid) in enumerate(days_and_bids, start=2)
        ]
        return spark.createDataFrame(rows, to_ddl(DUMP_LINE_COLUMNS))

    apply(
        warehouse,
        views.load_days,
        create_lines_df((1, 0), (1, 1), (2, 0), (2, 1), (2, "x")),
    )
    first_day_files = [
        file
        for file in warehouse.read(catalog.DAILY_SUMMARY).inputFiles()
        if "2024-03-01" in file
    ]
    assert warehouse.read(catalog.DAILY_REJECTS).count() == 1
    apply(warehouse, views.load_days, create_lines_df((2, 0)))
    assert warehouse.read(catalog.DAILY_SUMMARY).inputFiles() == first_day_files != []
    assert warehouse.read(catalog.DAILY_REJECTS).isEmpty()


def test_late_arriving_reports_split_and_correct_versions(spark, warehouse):
    def update_and_collect_versions(*batch):
        apply(warehouse, update_order_versions, reports(spark, *batch))
        return collect_sorted_rows(
            warehouse.read(catalog.ORDER_VERSIONS), "version_no", "price", "valid_to"
        )

    assert update_and_collect_versions({}, {"reported_at": at(days=2)}) == [
        (1, 5, None)
    ]
    assert update_and_collect_versions(
        {"report_id": 3, "reported_at": at(days=1), "price": 4}
    ) == [
        (1, 5, at(days=1)),
        (2, 4, at(days=2)),
        (3, 5, None),
    ]
    assert update_and_collect_versions({"report_id": 4, "reported_at": at(days=1)}) == [
        (1, 5, None)
    ]


def test_late_arriving_report_rewrites_only_one_order_versions_file(
    spark, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    apply(
        warehouse,
        update_order_versions,
        reports(spark, *({"order_id": order_id} for order_id in range(80))),
    )
    files_before = set(warehouse.read(catalog.ORDER_VERSIONS).inputFiles())
    late_report_df = reports(
        spark, {"report_id": 99, "order_id": 33, "price": 4, "reported_at": at(days=-9)}
    )
    assert (
        len(
            warehouse.snapshot()
            .read_matching(catalog.ORDER_SIGHTINGS, late_report_df.select("order_id"))
            .inputFiles()
        )
        == 1
    )
    apply(warehouse, update_order_versions, late_report_df)
    versions_df = warehouse.read(catalog.ORDER_VERSIONS)
    assert (
        len(files_before) == 8
        and len(files_before - set(versions_df.inputFiles())) == 1
        and versions_df.count() == 81
    )


def test_upstream_refresh_ignores_script_export_line_limits(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(
        static_data, "HANDOUT_LINE_LIMITS", {"regions": 2, "systems": 2, "types": 2}
    )
    assert static_data.static_script_export(spark, small_data).count() == 6
    refreshed_df = static_data.static_refresh_from_upstream(spark, small_data)
    assert_matches_sql(
        refreshed_df, small_data, static_data.STATIC_REFRESH_FROM_UPSTREAM_SQL
    )

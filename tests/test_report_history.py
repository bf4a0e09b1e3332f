"""Tests for the report history tables. All dump lines, including the corrupted ones, are synthetic."""

from datetime import date, datetime

from orderlake import catalog
from orderlake.operators.history import find_clock_skewed_uploaders
from orderlake.plans import reports as jobs
from orderlake.schemas import DUMP_LINE_COLUMNS, to_ddl
from tests.builders import at, reports, collect_sorted_rows

ORDER = "1,10,100,34,0,5.00"
REPORTED_AT = datetime(2024, 3, 10, 2, 30)
VALID_LINE = (
    f'3000000000,{ORDER},1,9,10,2024-02-29 00:00:00,"90 d, 0 h",77,{REPORTED_AT}'
)


def load_day(spark, warehouse, day, lines):
    rows = [
        (line_id, f"{day}.csv", date(2024, 3, day), line_id + 1, line)
        for line_id, line in lines.items()
    ]
    with warehouse.transaction() as transaction:
        jobs.append_dump_days(
            transaction, spark.createDataFrame(rows, to_ddl(DUMP_LINE_COLUMNS))
        )


def test_daily_load_appends_only_new_reports_and_nulls_invalid_extra_fields(
    spark, warehouse
):
    load_day(
        spark,
        warehouse,
        11,
        {
            11: VALID_LINE,
            12: VALID_LINE.replace(",77,", ',"76.5",'),
            13: f"x,{ORDER},,9",
        },
    )
    existing_files = set(warehouse.read(catalog.DUMP_HISTORY).inputFiles())
    invalid_fields_line = f'1e19,{ORDER},3000000000,9,NaN,2023-02-29 00:00:00,"90 d, 1 h",,2024-03-09 24:00:00'
    boundary_values_line = f'{2**63 - 1},{ORDER},-1.5,9,1e1,1899-12-31 23:59:59,"007 d, 0 h",{2**63},{REPORTED_AT}'
    for _ in range(2):
        load_day(
            spark,
            warehouse,
            12,
            {
                1: VALID_LINE,
                2: invalid_fields_line,
                3: boundary_values_line,
                4: "cut,off",
            },
        )
        history_df = warehouse.read(catalog.DUMP_HISTORY)
        assert collect_sorted_rows(
            history_df.drop(
                "region_id", "system_id", "station_id", "type_id", "bid", "price"
            )
        ) == [
            (3, 2**63 - 1, -2, 9, 10, None, 7, None, REPORTED_AT, date(2024, 3, 12)),
            (
                11,
                3_000_000_000,
                1,
                9,
                10,
                datetime(2024, 2, 29),
                90,
                77,
                REPORTED_AT,
                date(2024, 3, 11),
            ),
            (13, None, None, 9, None, None, None, None, None, date(2024, 3, 11)),
        ]
        assert existing_files < set(history_df.inputFiles())
        assert collect_sorted_rows(
            warehouse.read(catalog.DAILY_REJECTS), "line_id", "reason"
        ) == [(4, "too_few_fields")]


def test_uploader_retraction_reverts_or_deletes_orders_idempotently(spark, warehouse):
    clock_skewed_fields = {"reporter_id": 1, "reported_at": at(hours=1)}
    reports_df = reports(
        spark,
        {"order_id": 1, **clock_skewed_fields},
        {"order_id": 2, **clock_skewed_fields},
        {"order_id": 2, "reported_at": None},
        {"order_id": 3, "reporter_id": 1},
        {"order_id": 3, "reporter_id": 2},
        *[{"report_id": 6, "order_id": None, **clock_skewed_fields, "reporter_id": 2}]
        * 2,
        {"order_id": None, **clock_skewed_fields},
    )
    with warehouse.transaction() as transaction:
        jobs.store_history(transaction, reports_df)
    snapshots = [warehouse.snapshot()]
    clock_skewed_df = find_clock_skewed_uploaders(
        warehouse.read(catalog.REPORT_HISTORY)
    )
    assert collect_sorted_rows(clock_skewed_df) == [(1,)]
    for uploaders_df in (clock_skewed_df.limit(0), clock_skewed_df, clock_skewed_df):
        with warehouse.transaction() as transaction:
            jobs.retract_uploaders(transaction, uploaders_df)
        snapshots.append(warehouse.snapshot())

    outcomes_df = jobs.compute_retraction_outcomes(snapshots[0], snapshots[-1]).drop(
        "price", "vol_remain", "reported_at"
    )
    assert collect_sorted_rows(outcomes_df) == [
        (1, "deleted", 1, None, 1, 0),
        (2, "reverted", 2, 3, 1, 1),
        (3, "kept", 5, 5, 1, 1),
    ]
    assert collect_sorted_rows(warehouse.read(catalog.REPORT_HISTORY), "report_id") == [
        (3,),
        (5,),
        (6,),
    ]
    for table in (catalog.REPORT_HISTORY, catalog.LATEST_REPORTS):
        initial_files, noop_files, first_run_files, rerun_files = (
            set(snapshot.read(table).inputFiles()) for snapshot in snapshots
        )
        assert initial_files == noop_files != first_run_files == rerun_files

"""End-to-end tests for the refresh pipeline. The dump and SQL scripts, including malformed records, are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake import catalog, cli
from orderlake.operators import dumps
from orderlake.plans import market, refresh, views
from orderlake.sources.archive import restored_dumps
from orderlake.sources.dataset import read_input
from orderlake.sources.scratch import scratch_root
from orderlake.sources.warehouse import MissingTableError
from tests.builders import orders, collect_sorted_rows

DUMP_CSV = """order,region,system,station,type,bid,price,minvol,volremain,note
101,1,10,100,34,0,5.00,1,100,replaced by the next line
102,1,10,100,34,0,5.00,5,100,same content under another order id
103,1,10,101,34,0,8.00,1,50,second station in the same market
104,1,10,100,34,1,4.00,1,10,buy
"105","1","10","100","34","1","2.00","1","30","quoted, with a comma"
106,1,10,100,35,0,9.00,1,7

107,1,11,110,34,1,3.00,1,5,buy-only market
108,2,20,200,34,0,6.00,1,0,zero volume
109,2,20,200,34,1,7.00,1,4,buy
110,2,20,200,34,2,1.00,1,9,neither side
113,2,20
114,2,20,200,34,0,abc,1,3,bad price
"""

STATIC_SQL_SCRIPTS = {
    "regions": [
        "VALUES(1,'North Reach')",
        "VALUES(1,'Second Name')",
        f"VALUES(2,'{'x' * 65}')",
        "VALUES(2,NULL)",
    ],
    "systems": ["VALUES(10,1,'4E-210')", "VALUES(NULL,1,'Nowhere')"],
    "types": [r"VALUES(35,'Miner\'s Lamp')", "VALUES(36,'Crate'); DROP TABLE types"],
}

EXPECTED_SUMMARY = [
    (34, 1, 10, 2.5, 2.0, 4.0, 6.0, 5.0, 8.0, 40, 150),
    (34, 2, 20, 7.0, 7.0, 7.0, None, 6.0, 6.0, 4, 0),
]


@pytest.fixture
def locations(tmp_path, warehouse):
    (tmp_path / "dump.csv").write_text(DUMP_CSV)
    for table, lines in STATIC_SQL_SCRIPTS.items():
        (tmp_path / f"{table}.sql").write_text(
            "".join(f"INSERT INTO {table} {line}\n" for line in lines)
        )
    script_paths = {
        table: str(tmp_path / f"{table}.sql") for table in STATIC_SQL_SCRIPTS
    }
    return refresh.Locations(warehouse.root, str(tmp_path / "dump.csv"), script_paths)


@pytest.mark.parametrize(
    ("words", "stages"),
    [
        ("all", ["static", "market", "views"]),
        ("views static views", ["static", "views"]),
        ("market Static nonsense", ["market"]),
        ("all help", []),
        ("", []),
    ],
)
def test_selects_stages_from_cli_arguments(words, stages):
    assert refresh.select_stages(words.split()) == stages


def test_missing_inputs_raise_before_any_write(spark, warehouse, locations):
    script_paths = {
        **locations.scripts,
        "types": locations.scripts["types"] + ".absent",
    }
    with pytest.raises(FileNotFoundError, match="types script.*dumps"):
        refresh.run(
            spark, ["all"], replace(locations, dumps=None, scripts=script_paths)
        )
    assert not Path(warehouse.root).exists()


def test_views_stage_requires_orders_table(spark, locations):
    with pytest.raises(MissingTableError, match="run market first"):
        refresh.run(spark, ["views"], locations)


def test_views_stage_reads_orders_from_catalog_table(spark, warehouse, locations):
    orders(spark, {}, {"bid": 1, "price": 4}).write.saveAsTable(
        "default.outside_orders"
    )
    refresh.run(spark, ["views"], replace(locations, orders="default.outside_orders"))
    assert collect_sorted_rows(
        warehouse.read(catalog.SUMMARY), "max_buy", "min_sell"
    ) == [(4.0, 5.0)]


def test_views_stage_reads_only_current_orders_snapshot_from_warehouse_path(
    spark, warehouse, locations
):
    path_args = ["--warehouse", warehouse.root, "--dumps", locations.dumps]
    assert cli.main(["market", *path_args]) == cli.main(["market", *path_args]) == 0
    assert cli.main(["views", *path_args, "--orders", f"{warehouse.root}/orders/"]) == 0
    assert collect_sorted_rows(warehouse.read(catalog.SUMMARY)) == EXPECTED_SUMMARY


def test_rejects_and_audit_of_restored_dumps_reference_source_files(
    spark, warehouse, small_data
):
    lines_df = read_input(spark, small_data, "dump_lines")
    with restored_dumps(lines_df) as dump_dir:
        refresh.run(spark, ["market"], refresh.Locations(warehouse.root, dump_dir))
    source_file = F.url_decode(
        F.url_decode(F.regexp_extract("file_name", "file_name=([^/]*)", 1))
    )
    for table, build_expected in (
        (catalog.DUMP_REJECTS, dumps.rejected_lines),
        (catalog.DUMP_AUDIT, dumps.load_audit),
    ):
        stored_df = (
            warehouse.read(table).withColumn("file_name", source_file).drop("line_id")
        )
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            build_expected(dumps.parse_lines(lines_df)).drop("line_id")
        )


def test_header_only_dump_produces_empty_tables(spark, warehouse, locations):
    Path(locations.dumps).write_text(DUMP_CSV.splitlines()[1])
    refresh.run(spark, ["market", "views"], locations)
    assert (
        warehouse.read(catalog.ORDERS).isEmpty()
        and warehouse.read(catalog.SUMMARY).isEmpty()
    )


def test_failed_stage_aborts_refresh_and_rerun_succeeds(
    spark, warehouse, locations, tmp_path
):
    warehouse.replace(catalog.ORDERS, orders(spark, {"id": 77}))
    (tmp_path / "damaged.csv.gz").write_text("not compressed at all")
    completed_stages = []
    with pytest.raises(refresh.RefreshError, match="market stage failed"):
        corrupt_locations = replace(locations, dumps=str(tmp_path / "*.csv*"))
        refresh.run(
            spark,
            ["all"],
            corrupt_locations,
            check=lambda stage, _: completed_stages.append(stage),
        )
    assert completed_stages == ["static"]
    assert collect_sorted_rows(warehouse.read(catalog.ORDERS), "id") == [(77,)]
    assert not warehouse.snapshot().exists(catalog.REGIONS)

    refresh.run(spark, ["all"], locations)
    assert collect_sorted_rows(warehouse.read(catalog.SUMMARY)) == EXPECTED_SUMMARY
    assert list(Path(scratch_root(spark)).glob("staging-*")) == []


def test_dump_exceeding_reject_limit_is_not_committed(spark, warehouse, locations):
    with pytest.raises(refresh.RefreshError, match="2 of 12 lines were rejected"):
        refresh.run(spark, ["market"], locations, refresh.make_reject_limit_check(0.1))
    assert not warehouse.snapshot().exists(catalog.ORDERS)
    refresh.run(spark, ["market"], locations, refresh.make_reject_limit_check(0.2))
    assert warehouse.snapshot().exists(catalog.ORDERS)

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from orderlake.schemas import to_ddl
from orderlake.sources import scratch
from orderlake.sources.tables import Table, partition_by_range, partition_by_value
from orderlake.sources.warehouse import MissingTableError
from tests.builders import collect_sorted_rows

COLUMNS = {"key": "BIGINT", "area": "BIGINT", "note": "STRING"}
UNPARTITIONED_TABLE = Table("plain", COLUMNS)
VALUE_PARTITIONED_TABLE = Table(
    "by_area", COLUMNS, partition_by_value("area", "BIGINT")
)
RANGE_PARTITIONED_TABLE = Table("by_key", COLUMNS, partition_by_range("key", "area"))

parametrize_layouts = pytest.mark.parametrize(
    "table",
    [UNPARTITIONED_TABLE, VALUE_PARTITIONED_TABLE, RANGE_PARTITIONED_TABLE],
    ids=lambda table: table.name,
)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), "key INT, area INT, note STRING")


@parametrize_layouts
def test_tables_keep_their_declared_schema_even_when_empty(spark, warehouse, table):
    for rows in ([(None, None, "a"), (1, -2, "b")], []):
        warehouse.replace(table, frame(spark, *rows).select("note", "area", "key"))
        stored_df = warehouse.read(table)
        assert stored_df.dtypes == [
            ("key", "bigint"),
            ("area", "bigint"),
            ("note", "string"),
        ]
        assert collect_sorted_rows(stored_df) == rows


@parametrize_layouts
def test_merge_inserts_updates_moves_and_deletes(spark, warehouse, table):
    warehouse.replace(
        table,
        frame(
            spark, (1, 1, "stays"), (2, 1, "moves"), (3, None, "goes"), (4, 2, "stays")
        ),
    )
    with warehouse.transaction() as transaction:
        keys_df = spark.range(2, 4).toDF("key")
        transaction.merge(
            table, frame(spark, (2, 2, "moved"), (5, 3, "new")), replacing=keys_df
        )
    assert collect_sorted_rows(warehouse.read(table)) == [
        (1, 1, "stays"),
        (2, 2, "moved"),
        (4, 2, "stays"),
        (5, 3, "new"),
    ]


def test_merge_does_not_rewrite_unaffected_partitions(spark, warehouse):
    warehouse.replace(
        VALUE_PARTITIONED_TABLE, frame(spark, (1, 1, "old"), (2, 2, "old"))
    )
    files_before = set(warehouse.read(VALUE_PARTITIONED_TABLE).inputFiles())
    with warehouse.transaction() as transaction:
        transaction.merge(
            VALUE_PARTITIONED_TABLE,
            frame(spark, (1, 1, "new")),
            replacing=frame(spark, (1, 1, "old")),
        )
    (retained_file,) = files_before & set(
        warehouse.read(VALUE_PARTITIONED_TABLE).inputFiles()
    )
    assert "area=2" in retained_file
    (superseded_dir,) = warehouse.snapshot().superseded_folders()
    assert (
        all(superseded_dir in file for file in files_before - {retained_file})
        and superseded_dir not in retained_file
    )


def test_hot_key_is_split_across_sorted_files(spark, warehouse, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 50, id % 100) AS key", "id AS area", "'' AS note"
    )
    warehouse.replace(RANGE_PARTITIONED_TABLE, skewed_df)
    keys_per_file = [
        pq.read_table(urlparse(file).path)["key"].to_pylist()
        for file in warehouse.read(RANGE_PARTITIONED_TABLE).inputFiles()
    ]
    assert all(
        keys == sorted(keys) and keys.count(50) < 1_500 for keys in keys_per_file
    )
    assert (
        warehouse.snapshot().look_up(RANGE_PARTITIONED_TABLE, key=50).count() == 3_060
    )
    assert all(
        1
        <= len(
            warehouse.snapshot().look_up(RANGE_PARTITIONED_TABLE, key=key).inputFiles()
        )
        <= 2
        for key in range(0, 100, 7)
    )


def test_range_partition_count_grows_with_table_size(spark, warehouse, configure):
    configure({"spark.sql.shuffle.partitions": "40"})

    def write_and_count_partitions(row_count):
        warehouse.replace(
            RANGE_PARTITIONED_TABLE,
            spark.range(row_count).selectExpr(
                "id AS key", "xxhash64(id) AS area", "'' AS note"
            ),
        )
        return len(warehouse.read(RANGE_PARTITIONED_TABLE).inputFiles())

    assert (
        1
        == write_and_count_partitions(100)
        < write_and_count_partitions(20_000)
        < write_and_count_partitions(100_000)
    )


def test_range_pruning_handles_boundary_null_and_max_bigint_keys(spark, warehouse):
    key_ranges = [[None, 3], [7, 7], [10, 20], [2**63 - 1]]
    with warehouse.transaction() as transaction:
        for keys in key_ranges:
            transaction.append(
                RANGE_PARTITIONED_TABLE,
                spark.createDataFrame([(key, 1, "") for key in keys], to_ddl(COLUMNS)),
            )
    for keys, expected_file_count in (
        ([None], 1),
        ([3, 10], 2),
        ([4, 6, 8, 21], 0),
        ([7, 15], 2),
        ([20, 2**63 - 1], 2),
    ):
        result_df = warehouse.snapshot().read_matching(
            RANGE_PARTITIONED_TABLE, spark.createDataFrame(zip(keys), "key BIGINT")
        )
        assert collect_sorted_rows(result_df, "key") == [
            (key,) for stored_keys in key_ranges for key in stored_keys if key in keys
        ]
        assert len(result_df.inputFiles()) == expected_file_count


@parametrize_layouts
def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, warehouse, table):
    for note in ("old", "new"):
        warehouse.replace(table, frame(spark, (1, 1, note)))
    for reader in (
        spark.read,
        spark.read.schema(to_ddl(COLUMNS)),
        spark.read.option("recursiveFileLookup", True),
    ):
        with pytest.raises(Exception, match="THROUGH-ITS-WAREHOUSE"):
            reader.parquet(f"{warehouse.root}/{table.name}").collect()


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    with warehouse.transaction() as transaction:
        for key in range(3):
            transaction.append(VALUE_PARTITIONED_TABLE, frame(spark, (key, 1, "a")))
        assert len(transaction.read(VALUE_PARTITIONED_TABLE).inputFiles()) == 3
        transaction.compact(VALUE_PARTITIONED_TABLE)
    assert len(warehouse.read(VALUE_PARTITIONED_TABLE).inputFiles()) == 1
    assert collect_sorted_rows(warehouse.read(VALUE_PARTITIONED_TABLE), "key") == [
        (0,),
        (1,),
        (2,),
    ]


def test_failed_transaction_rolls_back_without_orphan_files(spark, warehouse):
    warehouse.replace(UNPARTITIONED_TABLE, frame(spark, (1, 1, "old")))
    with pytest.raises(
        Exception, match="broken"
    ), warehouse.transaction() as transaction:
        transaction.replace(UNPARTITIONED_TABLE, frame(spark, (1, 1, "new")))
        transaction.append(
            UNPARTITIONED_TABLE,
            spark.sql("SELECT 1 AS key, 1 AS area, raise_error('broken') AS note"),
        )
    assert collect_sorted_rows(warehouse.read(UNPARTITIONED_TABLE)) == [(1, 1, "old")]
    assert warehouse.snapshot().superseded_folders() == []


def test_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.replace(UNPARTITIONED_TABLE, frame(spark, (1, 1, "old")))
    snapshot_df = warehouse.read(UNPARTITIONED_TABLE)
    warehouse.replace(UNPARTITIONED_TABLE, frame(spark, (1, 1, "new")))
    assert collect_sorted_rows(snapshot_df, "note") == [("old",)]
    (superseded_dir,) = warehouse.snapshot().superseded_folders()
    assert all(superseded_dir in file for file in snapshot_df.inputFiles())


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as slower_transaction:
        slower_transaction.replace(UNPARTITIONED_TABLE, frame(spark, (1, 1, "slower")))
        warehouse.replace(UNPARTITIONED_TABLE, frame(spark, (1, 1, "faster")))
    assert collect_sorted_rows(warehouse.read(UNPARTITIONED_TABLE), "note") == [
        ("faster",)
    ]
    assert warehouse.snapshot().superseded_folders() == []


def test_reading_missing_table_raises_clear_error(warehouse):
    with pytest.raises(MissingTableError, match="no plain table"):
        warehouse.read(UNPARTITIONED_TABLE)


def test_staging_uses_checkpoint_dir_and_cleans_up_only_staged_tables(spark):
    materialized_df = scratch.materialize(spark.range(3))
    with scratch.staging(spark) as stage:
        staged_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_file.exists() and staged_file.is_relative_to(
            spark.conf.get(scratch.CHECKPOINT_SETTING)
        )
    assert not staged_file.parent.exists()
    assert materialized_df.count() == 3

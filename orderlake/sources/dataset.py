"""Input table readers. A dataset is a directory with one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import (
    DUMP_LINE_COLUMNS,
    ORDER_COLUMNS,
    REPORT_COLUMNS,
    SCRIPT_LINE_COLUMNS,
    ColumnTypes,
    to_ddl,
)

INPUT_TABLES = {
    "dump_lines": DUMP_LINE_COLUMNS,
    "script_lines": SCRIPT_LINE_COLUMNS,
    "orders_raw": ORDER_COLUMNS,
    "stored_orders": ORDER_COLUMNS,
    "order_reports": REPORT_COLUMNS,
    "upstream_regions": {"region_id": "BIGINT", "region_name": "STRING"},
    "upstream_systems": {
        "system_id": "BIGINT",
        "region_id": "BIGINT",
        "system_name": "STRING",
    },
    "upstream_types": {
        "type_id": "BIGINT",
        "type_name": "STRING",
        "market_group_id": "BIGINT",
    },
}


def read_table(
    spark: SparkSession, name_or_path: str, columns: ColumnTypes
) -> DataFrame:
    """Read the given columns from a Parquet path, or from a Spark catalog table if ``name_or_path`` has no slash."""
    if "/" in name_or_path:
        return spark.read.schema(to_ddl(columns)).parquet(name_or_path)
    return spark.table(name_or_path).select(*columns)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_table(
        spark, f"{data_dir}/{table_name}.parquet", INPUT_TABLES[table_name]
    )


def read_upstream(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the upstream regions, systems and types tables, in that order."""
    return (
        read_input(spark, data_dir, "upstream_regions"),
        read_input(spark, data_dir, "upstream_systems"),
        read_input(spark, data_dir, "upstream_types"),
    )

"""Queries that parse and load CSV order dumps."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import catalog
from orderlake.operators import dumps
from orderlake.plans import market, refresh, reports
from orderlake.queries import shared_sql as sql
from orderlake.schemas import DUMP_REPORT_FIELDS
from orderlake.sources.archive import restored_dumps
from orderlake.sources.dataset import read_input
from orderlake.sources.text_files import read_lines
from orderlake.sources.warehouse import Warehouse


def dump_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine named fields from each data line as unvalidated strings."""
    return dumps.extract_line_fields(read_input(spark, data_dir, "dump_lines"))


_NAMED_FIELDS = ", ".join(
    f"if(open_quote, NULL, fields[{position}]) AS {name}"
    for position, name in enumerate(dumps.DUMP_FIELDS, 1)
)
DUMP_LINE_FIELDS_SQL = f"SELECT line_id, {_NAMED_FIELDS} FROM ({sql.DUMP_FIELDS})"


def dump_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nine named fields from dump files, skipping each file's header line."""
    with restored_dumps(read_input(spark, data_dir, "dump_lines")) as dump_dir:
        return dumps.extract_line_fields(read_lines(spark, dump_dir)).drop("line_id")


DUMP_SCAN_SQL = f"SELECT {_NAMED_FIELDS} FROM ({sql.DUMP_FIELDS})"


def orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the market stage on dump files and return the orders, deduplicated by content key and assigned new ids."""
    warehouse = Warehouse.scratch(spark)
    with restored_dumps(read_input(spark, data_dir, "dump_lines")) as dump_dir:
        refresh.run(
            spark, ["market"], refresh.Locations(warehouse.root, dumps=dump_dir)
        )
    return warehouse.read(catalog.ORDERS)


# Alias named after the refresh stage that the query runs.
market_load = orders_load


def dump_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reports in two batches (earlier days, then the latest day) and return the dump history table."""
    warehouse = Warehouse.scratch(spark)
    for batch in dumps.split_by_latest_day(read_input(spark, data_dir, "dump_lines")):
        with warehouse.transaction() as transaction:
            reports.append_dump_days(transaction, batch)
    return warehouse.read(catalog.DUMP_HISTORY)


def _field_sql(position: int, pattern: str, data_type: str) -> str:
    field = f"fields[{position}]"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast(trim({field}) AS {data_type}) END"


_TIMESTAMP_PATTERN = r"(19|[2-9]\d)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
DUMP_HISTORY_LOAD_SQL = f"""
FROM (
    SELECT line_id AS report_id, {_field_sql(1, sql.NUMBER_PATTERN, "BIGINT")} AS order_id,
           region_id, system_id, station_id, type_id, bid, price, {_field_sql(8, sql.NUMBER_PATTERN, "INT")} AS min_volume,
           volume AS vol_remain, {_field_sql(10, sql.NUMBER_PATTERN, "INT")} AS vol_entered,
           {_field_sql(11, _TIMESTAMP_PATTERN, "TIMESTAMP")} AS issued_at,
           try_cast(regexp_extract(fields[12], '^([0-9]{{1,9}}) d, 0 h$', 1) AS INT) AS duration_days,
           {_field_sql(13, sql.NUMBER_PATTERN, "BIGINT")} AS reporter_id, {_field_sql(14, _TIMESTAMP_PATTERN, "TIMESTAMP")} AS reported_at,
           dump_day
    FROM ({sql.PARSED_DUMP}) WHERE fault IS NULL
) QUALIFY row_number() OVER (PARTITION BY {", ".join(DUMP_REPORT_FIELDS)} ORDER BY dump_day, report_id) = 1
"""


def dump_staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append dump lines in two batches (earlier days, then the latest day) and return the staging table."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        transaction.create(catalog.STAGED_ORDERS)
    for batch in dumps.split_by_latest_day(read_input(spark, data_dir, "dump_lines")):
        with warehouse.transaction() as transaction:
            market.stage_lines(transaction, batch)
    return warehouse.read(catalog.STAGED_ORDERS)


DUMP_STAGING_APPEND_SQL = f"SELECT * EXCLUDE dump_day FROM ({sql.ACCEPTED_DUMP})"


def dump_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid lines and their rejection reasons to the rejects table, and return it."""
    rejects = dumps.rejected_lines(
        dumps.parse_lines(read_input(spark, data_dir, "dump_lines"))
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(catalog.DUMP_REJECTS, rejects)
    return warehouse.read(catalog.DUMP_REJECTS)


DUMP_REJECTS_SQL = f"""
SELECT line_id, file_name, line_no, fault[1] AS reason, fault[2] AS field_name, line
FROM ({sql.PARSED_DUMP}) WHERE fault IS NOT NULL
"""


def dump_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the read, accepted, rejected and blank lines per dump file."""
    return dumps.load_audit(
        dumps.parse_lines(read_input(spark, data_dir, "dump_lines"))
    )


DUMP_LOAD_AUDIT_SQL = f"""
SELECT lines.file_name, count(parsed.line_id) AS rows_read, rows_read - count(fault) AS rows_accepted,
       count(fault) AS rows_rejected, count(*) FILTER (lines.line_no != 1) - rows_read AS blank_lines
FROM dump_lines lines LEFT JOIN ({sql.PARSED_DUMP}) parsed USING (line_id) GROUP BY lines.file_name
"""

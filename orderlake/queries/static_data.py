"""Queries for the static region, system and item dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import catalog
from orderlake.operators import static_data
from orderlake.plans import refresh, static
from orderlake.queries import shared_sql as sql
from orderlake.sources.archive import restored_scripts
from orderlake.sources.dataset import read_input, read_upstream
from orderlake.sources.scratch import scratch_folder
from orderlake.sources.warehouse import Warehouse

# Maximum lines per script exported for distribution. These limits do not apply to a refresh from upstream.
HANDOUT_LINE_LIMITS = {
    "regions": 10_000_000,
    "systems": 10_000_000,
    "types": 1_000_000_000,
}

_UPSTREAM_ROWS = """
SELECT 'regions' AS table_name, region_id AS id, NULL::BIGINT AS region_id, region_name AS name FROM upstream_regions
UNION ALL SELECT 'systems', system_id, region_id, system_name FROM upstream_systems
UNION ALL SELECT 'types', type_id, NULL, type_name FROM upstream_types WHERE market_group_id IS NOT NULL
"""
_IDS_FIT = "try_cast(id AS INT) IS NOT NULL AND try_cast(coalesce(region_id, 0) AS INT) IS NOT NULL"
_VALID = (
    f"{_IDS_FIT} AND length(coalesce(name, '')) <= if(table_name = 'types', 128, 64)"
)
_PRINTABLE = r"NOT regexp_matches(name, '[\r\n]') AND (table_name != 'systems' OR region_id IS NOT NULL)"


def static_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the static stage on the INSERT scripts and return the three loaded tables."""
    with restored_scripts(read_input(spark, data_dir, "script_lines")) as scripts:
        warehouse = _load_static_warehouse(spark, scripts)
    return static.read_static(warehouse.snapshot())


STATIC_LOAD_SQL = sql.LOADED_SCRIPTS


def static_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return script lines that are malformed or violate a key or name length constraint."""
    parsed = static_data.parse_statements(read_input(spark, data_dir, "script_lines"))
    return static_data.refused_lines(parsed).select(
        "script_name", "line_no", "problem", "id"
    )


STATIC_CONSTRAINT_REPORT_SQL = f"""
SELECT script_name, line_no, problem, if(problem IN ('name_too_long', 'duplicate_id'), id, NULL) AS id
FROM ({sql.CHECKED_SCRIPTS}) WHERE problem IS NOT NULL
"""


def extract_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the upstream regions, systems and marketable items onto the static table columns."""
    return static_data.upstream_rows(*read_upstream(spark, data_dir))


EXTRACT_DIMENSIONS_SQL = _UPSTREAM_ROWS


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upstream rows that violate static table constraints and need fixing before a release is loaded."""
    return static_data.check_rows(extract_dimensions(spark, data_dir)).filter(
        "problem IS NOT NULL"
    )


CHECK_CONSTRAINTS_SQL = f"""
SELECT *, if({_IDS_FIT}, 'name_too_long', 'out_of_range') AS problem FROM ({_UPSTREAM_ROWS}) WHERE NOT ({_VALID})
"""


def static_script_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the upstream tables as INSERT scripts and read the lines back from the files."""
    exported_lines = static.scan_scripts(
        spark, _export_upstream_scripts(spark, data_dir, HANDOUT_LINE_LIMITS)
    )
    return exported_lines.selectExpr(
        "script_name", "CAST(regexp_substr(line, '-?[0-9]+') AS BIGINT) AS id", "line"
    )


STATIC_SCRIPT_EXPORT_SQL = rf"""
SELECT table_name AS script_name, id, format(
    'INSERT INTO {{}} VALUES({{}},''{{}}'')',
    table_name, concat_ws(',', id, region_id), replace(replace(name, '\', '\\'), '''', '\''')
) AS line
FROM ({_UPSTREAM_ROWS}) WHERE {_PRINTABLE}
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY id) <= if(table_name = 'types', 1e9, 1e7)
"""


def static_refresh_from_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the upstream release as scripts, load them and return the three static tables."""
    return static.read_static(
        _load_static_warehouse(
            spark, _export_upstream_scripts(spark, data_dir)
        ).snapshot()
    )


STATIC_REFRESH_FROM_UPSTREAM_SQL = (
    f"SELECT * FROM ({_UPSTREAM_ROWS}) WHERE {_VALID} AND {_PRINTABLE}"
)


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the upstream release into the tables loaded from scripts and return each row with its merge action."""
    with restored_scripts(read_input(spark, data_dir, "script_lines")) as scripts:
        warehouse = _load_static_warehouse(spark, scripts)
    with warehouse.transaction() as transaction:
        static.upsert_release(transaction, extract_dimensions(spark, data_dir))
    return warehouse.read(catalog.STATIC_CHANGES)


DIMENSION_UPSERT_SQL = f"""
SELECT table_name, id, if(newer.id IS NULL, older.region_id, newer.region_id) AS region_id,
       if(newer.id IS NULL, older.name, newer.name) AS name, older.name AS old_name,
       CASE WHEN older.id IS NULL THEN 'inserted' WHEN newer.id IS NULL THEN 'retained'
            WHEN older.name IS DISTINCT FROM newer.name OR older.region_id IS DISTINCT FROM newer.region_id
            THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM ({sql.LOADED_SCRIPTS}) older FULL JOIN (FROM ({_UPSTREAM_ROWS}) WHERE {_VALID}) newer USING (table_name, id)
"""


def _export_upstream_scripts(
    spark: SparkSession, data_dir: str, limits: dict[str, int] | None = None
) -> dict[str, str]:
    export_dir = scratch_folder(spark, "export")
    static.export_scripts(extract_dimensions(spark, data_dir), export_dir, limits)
    return static.find_scripts(spark, export_dir)


def _load_static_warehouse(spark: SparkSession, scripts: dict[str, str]) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    refresh.run(spark, ["static"], refresh.Locations(warehouse.root, scripts=scripts))
    return warehouse

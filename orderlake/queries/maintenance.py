"""Queries that update warehouse tables incrementally."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.operators.dumps import split_by_latest_day
from orderlake.operators.history import find_clock_skewed_uploaders
from orderlake.operators.joins import null_safe_join
from orderlake.operators.summary import market_summary
from orderlake.plans import market, reports, views
from orderlake.queries import shared_sql as sql
from orderlake.sources.dataset import read_input
from orderlake.sources.scratch import materialize
from orderlake.sources.warehouse import Warehouse


def orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged orders into the stored orders by content key and return the merged table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(catalog.ORDERS, read_input(spark, data_dir, "stored_orders"))
    with warehouse.transaction() as transaction:
        market.merge_load(transaction, read_input(spark, data_dir, "orders_raw"))
    return warehouse.read(catalog.MERGED_ORDERS)


# Omits the final id, since an inserted order may be assigned any unused id.
MERGED_CONTENTS_SQL = f"""
SELECT {sql.CONTENT}, max(stored) AS stored_id, max(staged) AS staged_id,
       CASE WHEN stored_id IS NULL THEN 'inserted' WHEN staged_id IS NULL THEN 'retained' ELSE 'matched' END
       AS merge_action
FROM (SELECT *, id AS stored FROM stored_orders UNION ALL BY NAME SELECT *, id AS staged FROM orders_raw)
WHERE system_id IS NOT NULL GROUP BY {sql.CONTENT}
"""


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the systems present in the staged orders and return the summary with refreshed rows flagged."""
    staged = read_input(spark, data_dir, "orders_raw")
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        catalog.SUMMARY, market_summary(read_input(spark, data_dir, "stored_orders"))
    )
    with warehouse.transaction() as transaction:
        views.refresh_systems(transaction, staged)
    affected_systems = views.get_active_systems(staged).withColumn(
        "covered", F.lit(True)
    )
    flagged_summary = null_safe_join(
        warehouse.read(catalog.SUMMARY), affected_systems, ["system_id"], "left"
    )
    return flagged_summary.selectExpr(
        *catalog.SUMMARY.columns, "covered IS NOT NULL AS refreshed"
    )


SUMMARY_INCREMENTAL_REFRESH_SQL = f"""
SELECT *, true AS refreshed FROM ({sql.STAGED_SUMMARY})
UNION ALL SELECT *, false FROM ({sql.STORED_SUMMARY}) ANTI JOIN orders_raw USING (system_id)
"""


def daily_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all dump days, reload the latest day and return the daily summary table."""
    lines = read_input(spark, data_dir, "dump_lines")
    _, latest_day_lines = split_by_latest_day(lines)
    warehouse = Warehouse.scratch(spark)
    for batch in (lines, latest_day_lines):
        with warehouse.transaction() as transaction:
            views.load_days(transaction, batch)
    return warehouse.read(catalog.DAILY_SUMMARY)


DAILY_SUMMARY_BACKFILL_SQL = sql.build_summary_sql(
    f"SELECT DISTINCT * EXCLUDE id FROM ({sql.ACCEPTED_DUMP})", "dump_day,"
)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time reports, merge late-arriving reports and return each order's SCD Type 2 version history."""
    order_reports = read_input(spark, data_dir, "order_reports")
    is_late = F.col("received_at") - F.col("reported_at") > F.lit(timedelta(hours=1))
    warehouse = Warehouse.scratch(spark)
    for batch in (order_reports.filter(~is_late), order_reports.filter(is_late)):
        with warehouse.transaction() as transaction:
            reports.update_order_versions(transaction, batch)
    return warehouse.read(catalog.ORDER_VERSIONS)


ORDER_VERSION_HISTORY_SQL = """
WITH counted AS (
    SELECT * FROM order_reports WHERE order_id IS NOT NULL AND reported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, reported_at ORDER BY report_id DESC) = 1
), changes AS (
    SELECT * FROM counted WINDOW life AS (PARTITION BY order_id ORDER BY reported_at)
    QUALIFY row_number() OVER life = 1
        OR price IS DISTINCT FROM lag(price) OVER life OR vol_remain IS DISTINCT FROM lag(vol_remain) OVER life
)
SELECT order_id, (row_number() OVER versions)::INT AS version_no, price, vol_remain,
       reported_at AS valid_from, lead(reported_at) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY order_id ORDER BY reported_at)
"""


def uploader_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract reports from uploaders with forward clock skew and return the outcome for each stored order."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        reports.store_history(transaction, read_input(spark, data_dir, "order_reports"))
    before = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        reports.retract_uploaders(
            transaction,
            materialize(
                find_clock_skewed_uploaders(before.read(catalog.REPORT_HISTORY))
            ),
        )
    return reports.compute_retraction_outcomes(before, warehouse.snapshot())


UPLOADER_RETRACTION_SQL = f"""
WITH judged AS (
    SELECT *, reporter_id IS NOT NULL
        AND avg(if(received_at < reported_at, 1, 0)) OVER (PARTITION BY reporter_id) > 0.5 AS withdrawn,
        row_number() OVER (PARTITION BY order_id ORDER BY reported_at NULLS FIRST, report_id) AS place
    FROM ({sql.DISTINCT_REPORTS})
), counted AS (
    SELECT order_id, arg_max(report_id, place) AS old_report_id, max(place) FILTER (NOT withdrawn) AS place,
           count(*) FILTER (withdrawn) AS reports_removed, count(*) FILTER (NOT withdrawn) AS reports_left
    FROM judged WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id,
       CASE WHEN reports_left = 0 THEN 'deleted' WHEN report_id = old_report_id THEN 'kept' ELSE 'reverted' END
       AS outcome, old_report_id, report_id, price, vol_remain, reported_at, reports_removed, reports_left
FROM counted LEFT JOIN judged USING (order_id, place)
"""

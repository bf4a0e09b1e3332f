"""Order deduplication queries."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import dedup, history, legacy
from orderlake.queries import shared_sql as sql
from orderlake.sources.dataset import read_input


def deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged orders by content key, keeping the row with the highest id."""
    return dedup.deduplicate(read_input(spark, data_dir, "orders_raw"))


DEDUPLICATE_ORDERS_SQL = f"""
SELECT * FROM orders_raw WHERE system_id IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY {sql.CONTENT})
"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated content keys in the staged orders, each with its row count and surviving id."""
    return dedup.repeated_contents(read_input(spark, data_dir, "orders_raw"))


DUPLICATE_GROUPS_SQL = f"SELECT id AS kept_id, {sql.CONTENT}, copies FROM ({sql.CONTENT_GROUPS}) WHERE copies > 1"


def singleton_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders whose content key occurs exactly once."""
    return dedup.single_contents(read_input(spark, data_dir, "orders_raw"))


SINGLETON_GROUPS_SQL = (
    f"SELECT id, {sql.CONTENT} FROM ({sql.CONTENT_GROUPS}) WHERE copies = 1"
)


def survivor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged order id to the id that survives deduplication, for remapping foreign keys."""
    return dedup.map_to_surviving_ids(read_input(spark, data_dir, "orders_raw"))


SURVIVOR_IDS_SQL = f"""
SELECT id, max(id) OVER (PARTITION BY {sql.CONTENT}) AS kept_id FROM orders_raw WHERE system_id IS NOT NULL
"""


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows staged, kept and removed by deduplication, per system."""
    return dedup.audit_by_system(read_input(spark, data_dir, "orders_raw"))


DEDUP_AUDIT_SQL = f"""
SELECT system_id, sum(copies)::BIGINT AS rows_in, count(*) AS rows_kept, sum(copies - 1)::BIGINT AS rows_removed,
       count(*) FILTER (copies = 1) AS single_contents, count(*) FILTER (copies > 1) AS repeated_contents
FROM ({sql.CONTENT_GROUPS}) GROUP BY system_id
"""


def latest_report_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of each order's latest report, deduplicating by order id instead of content key."""
    return history.latest_reports(read_input(spark, data_dir, "order_reports"))


LATEST_REPORT_PER_ORDER_SQL = """
SELECT order_id, * EXCLUDE order_id FROM order_reports WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1
"""


def dedup_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per system, how often content-based deduplication merges distinct orders or overcounts an order."""
    return dedup.compare_dedup_rules(read_input(spark, data_dir, "order_reports"))


DEDUP_RULE_COMPARISON_SQL = f"""
SELECT system_id, count(*) AS report_count, count(DISTINCT content) AS by_content,
       count(DISTINCT order_id) AS by_order, count(DISTINCT content) FILTER (orders > 1) AS shared_contents,
       count(DISTINCT order_id) FILTER (contents > 1) AS changing_orders
FROM (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY content) AS orders,
           count(DISTINCT content) OVER (PARTITION BY system_id, order_id) AS contents
    FROM (
        SELECT system_id, order_id, dense_rank() OVER (ORDER BY {sql.CONTENT}) AS content
        FROM (SELECT *, vol_remain AS volume FROM ({sql.DISTINCT_REPORTS}))
        WHERE system_id IS NOT NULL AND order_id IS NOT NULL
    )
) GROUP BY system_id
"""


def float_price_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct staged orders that would collide if prices were stored as 32-bit floats."""
    return legacy.find_float_collisions(read_input(spark, data_dir, "orders_raw"))


FLOAT_PRICE_COLLISIONS_SQL = """
SELECT max(id) AS kept_id, region_id, system_id, station_id, type_id, bid, volume,
       count(DISTINCT price) AS price_count, min(price) AS min_price, max(price) AS max_price
FROM orders_raw WHERE system_id IS NOT NULL
GROUP BY region_id, system_id, station_id, type_id, bid, volume, price::VARCHAR::FLOAT HAVING price_count > 1
"""

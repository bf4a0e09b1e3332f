"""Price and volume summaries per market."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import catalog
from orderlake.functions.prices import is_buy, is_sell
from orderlake.operators import books, legacy, summary
from orderlake.operators.dedup import deduplicate
from orderlake.plans.views import get_active_systems
from orderlake.queries import shared_sql as sql
from orderlake.sources.dataset import read_input, read_upstream
from orderlake.sources.warehouse import Warehouse


def profit_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize buy and sell prices and volumes per two-sided market from the deduplicated staged orders."""
    return summary.market_summary(
        deduplicate(read_input(spark, data_dir, "orders_raw"))
    )


PROFIT_VIEW_SQL = sql.STAGED_SUMMARY


def legacy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market summary in the legacy format (4-byte float prices, swapped volumes) to verify a migration."""
    return legacy.build_legacy_summary(read_input(spark, data_dir, "orders_raw"))


LEGACY_SUMMARY_SQL = f"""
WITH sides AS (
    SELECT region_id, system_id, type_id, bid, min(price) AS low, max(price) AS high, sum(volume)::BIGINT AS units,
           (sum(price::DOUBLE * volume) / nullif(sum(volume), 0))::FLOAT AS mean
    FROM (SELECT DISTINCT * EXCLUDE id REPLACE (price::VARCHAR::FLOAT AS price) FROM orders_raw) GROUP BY ALL
)
SELECT type_id, region_id, system_id, buy.mean AS avg_buy, buy.low AS min_buy, buy.high AS max_buy,
       sell.mean AS avg_sell, sell.low AS min_sell, sell.high AS max_sell,
       sell.units AS buy_volume, buy.units AS sell_volume
FROM sides buy JOIN sides sell USING (region_id, system_id, type_id) WHERE buy.bid = 1 AND sell.bid = 0
"""


def side_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored orders per market and side, including one-sided markets."""
    return summary.with_average_price(
        summary.side_totals(read_input(spark, data_dir, "stored_orders"))
    )


SIDE_SUMMARY_SQL = sql.build_side_totals_sql("FROM stored_orders")


def sell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored sell orders per market. The side filter is pushed down to the table scan."""
    return side_summary(spark, data_dir).filter(is_sell()).drop("bid")


SELL_SUMMARY_SQL = f"SELECT * EXCLUDE bid FROM ({SIDE_SUMMARY_SQL}) WHERE bid = 0"


def buy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored buy orders per market. The side filter is pushed down to the table scan."""
    return side_summary(spark, data_dir).filter(is_buy()).drop("bid")


BUY_SUMMARY_SQL = f"SELECT * EXCLUDE bid FROM ({SIDE_SUMMARY_SQL}) WHERE bid = 1"


def active_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct systems in the staged load, which a partial refresh would replace."""
    return get_active_systems(read_input(spark, data_dir, "orders_raw"))


ACTIVE_SYSTEMS_SQL = (
    "SELECT DISTINCT system_id FROM orders_raw WHERE system_id IS NOT NULL"
)


def market_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bid-ask spread and local trading margin of each two-sided market."""
    return books.compute_spreads(read_input(spark, data_dir, "stored_orders"))


MARKET_SPREADS_SQL = f"""
SELECT *, (best_sell - best_buy)::DECIMAL(18,2) AS spread, spread::DOUBLE / best_sell::DOUBLE AS margin
FROM (
    SELECT region_id, system_id, type_id, max(price) FILTER (bid = 1) AS best_buy,
           min(price) FILTER (bid = 0) AS best_sell
    FROM ({sql.OFFERS}) GROUP BY ALL
) WHERE spread IS NOT NULL
"""


def named_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the market summary with region, system and item names, then store it and read it back."""
    markets = summary.market_summary(read_input(spark, data_dir, "stored_orders"))
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        catalog.NAMED_SUMMARY,
        summary.with_names(markets, *read_upstream(spark, data_dir)),
    )
    return warehouse.read(catalog.NAMED_SUMMARY)


NAMED_SUMMARY_SQL = f"""
SELECT summary.*, region_name, system_name, type_name FROM ({sql.STORED_SUMMARY}) summary
LEFT JOIN upstream_regions USING (region_id)
LEFT JOIN upstream_systems USING (system_id)
LEFT JOIN upstream_types USING (type_id)
"""


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each item's offers to system, region and overall totals."""
    return summary.rollup_by_area(read_input(spark, data_dir, "stored_orders"))


REGIONAL_ROLLUP_SQL = f"""
SELECT CASE grouping(region_id, system_id) WHEN 0 THEN 'system' WHEN 1 THEN 'region' ELSE 'all' END AS area_level,
       region_id, system_id, type_id, bid, count(*) AS order_count, sum(volume)::BIGINT AS total_volume,
       min(price) AS min_price, max(price) AS max_price, sum({sql.VALUE})::DOUBLE / total_volume AS avg_price
FROM ({sql.OFFERS}) GROUP BY type_id, bid, ROLLUP (region_id, system_id)
"""

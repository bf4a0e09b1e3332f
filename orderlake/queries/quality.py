"""Data quality checks for order loads and the report feed."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import books, loads, quality
from orderlake.queries import shared_sql as sql
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.dataset import read_input, read_upstream


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the staged load with counts and min/max values."""
    return quality.profile_columns(read_input(spark, data_dir, "orders_raw"))


STAGING_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name} = 0) AS zero_count, count(*) FILTER ({name} < 0) AS negative_count,
           count(DISTINCT {name}) AS distinct_count,
           min({name})::DECIMAL(21,2) AS min_value, max({name})::DECIMAL(21,2) AS max_value
    FROM orders_raw
    """ for name in ORDER_COLUMNS)


def load_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market sides that differ between the staged and stored loads."""
    return loads.compare_loads(
        read_input(spark, data_dir, "stored_orders"),
        read_input(spark, data_dir, "orders_raw"),
    )


LOAD_COMPARISON_SQL = f"""
WITH contents AS (
    SELECT {sql.CONTENT}, bool_or(stored) AS was, bool_or(NOT stored) AS now
    FROM (SELECT *, true AS stored FROM stored_orders UNION ALL SELECT *, false FROM orders_raw)
    WHERE bid IN (0, 1) AND price > 0 AND volume > 0 AND {sql.KNOWN_MARKET} GROUP BY ALL
)
SELECT region_id, system_id, type_id, bid, count(*) FILTER (NOT was) AS added,
       count(*) FILTER (NOT now) AS removed, count(*) FILTER (was AND now) AS unchanged,
       sum(if(was, volume, 0))::BIGINT AS old_volume, sum(if(now, volume, 0))::BIGINT AS new_volume,
       abs(min({sql.BEST_FIRST}) FILTER (was)) AS old_best, abs(min({sql.BEST_FIRST}) FILTER (now)) AS new_best
FROM contents GROUP BY ALL HAVING added + removed > 0
"""


def orders_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders whose region, system or item conflicts with the upstream static data."""
    staged = read_input(spark, data_dir, "orders_raw")
    return quality.find_static_data_conflicts(staged, *read_upstream(spark, data_dir))


ORDERS_REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT id, '{problem}' AS problem, o.region_id, o.system_id, o.type_id FROM orders_raw o {join_clause}"
    for problem, join_clause in {
        "unknown_region": "ANTI JOIN upstream_regions USING (region_id)",
        "unknown_system": "ANTI JOIN upstream_systems USING (system_id)",
        "unknown_type": "ANTI JOIN upstream_types USING (type_id)",
        "region_mismatch": "JOIN upstream_systems u USING (system_id) WHERE o.region_id != u.region_id",
        "unmarketable_type": "JOIN upstream_types USING (type_id) WHERE market_group_id IS NULL",
    }.items()
)


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged station's most frequent location and the count of its orders reported elsewhere."""
    return quality.build_station_directory(read_input(spark, data_dir, "orders_raw"))


STATION_DIRECTORY_SQL = f"""
SELECT station_id, region_id, system_id, (sum(n) OVER station)::BIGINT AS order_count,
       count(*) OVER station AS place_count, order_count - n AS stray_orders
FROM (
    SELECT station_id, region_id, system_id, count(*) AS n FROM ({sql.CONTENT_GROUPS})
    WHERE station_id IS NOT NULL AND region_id IS NOT NULL GROUP BY ALL
) WINDOW station AS (PARTITION BY station_id)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY n DESC, region_id, system_id) = 1
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored offers priced over ten median absolute deviations from the median for their item and side."""
    return books.find_price_outliers(read_input(spark, data_dir, "stored_orders"))


PRICE_OUTLIERS_SQL = f"""
SELECT id, type_id, bid, price, median_price,
       (quantile_disc(abs(price - median_price), 0.5) OVER side)::DECIMAL(18,2) AS median_deviation
FROM (SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY type_id, bid) AS median_price FROM ({sql.OFFERS}))
WINDOW side AS (PARTITION BY type_id, bid)
QUALIFY count(*) OVER side >= 5 AND median_deviation > 0
    AND abs(price - median_price) > 10 * median_deviation::DECIMAL(38,2)
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery lag and duplicate deliveries per reporter."""
    return quality.summarize_delivery_lags(read_input(spark, data_dir, "order_reports"))


FEED_LATENESS_SQL = """
SELECT reporter_id, sum(copies)::BIGINT AS deliveries, count(*) AS report_count,
       count(*) FILTER (lag > 3600) AS late_count, count(*) FILTER (lag < 0) AS early_count,
       quantile_disc(lag, 0.5) AS median_lag, max(lag) AS max_lag
FROM (
    SELECT report_id, reporter_id, floor((epoch_us(received_at) - epoch_us(reported_at)) / 1e6)::BIGINT AS lag,
           count(*) AS copies
    FROM order_reports WHERE reporter_id IS NOT NULL GROUP BY ALL
) GROUP BY reporter_id
"""

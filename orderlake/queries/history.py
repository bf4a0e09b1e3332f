"""Order history and price time series queries over the report feed."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import catalog
from orderlake.operators import graphs, history, price_series, sketches
from orderlake.plans.reports import update_order_sketches
from orderlake.queries import shared_sql as sql
from orderlake.sources.dataset import read_input
from orderlake.sources.warehouse import Warehouse

_EXPIRY_MICROS = "epoch_us(issued_at) + duration_days::HUGEINT * 86400000000"


def daily_open_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day snapshots of the regional order books."""
    return history.build_daily_order_books(read_input(spark, data_dir, "order_reports"))


DAILY_OPEN_BOOK_SQL = f"""
WITH used AS (FROM order_reports WHERE order_id IS NOT NULL AND reported_at IS NOT NULL), states AS (
    FROM used JOIN (SELECT DISTINCT reported_at::DATE AS book_day FROM used) ON reported_at::DATE <= book_day
    QUALIFY row_number() OVER (PARTITION BY order_id, book_day ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT book_day, region_id, type_id, bid, count(*) AS order_count, sum(vol_remain)::BIGINT AS total_volume,
       {sql.BEST_PRICE} AS best_price
FROM states
WHERE bid IN (0, 1) AND price > 0 AND vol_remain > 0 AND region_id IS NOT NULL AND type_id IS NOT NULL
    AND coalesce({_EXPIRY_MICROS} > epoch_us((book_day + 1)::TIMESTAMP), true)
GROUP BY book_day, region_id, type_id, bid
"""


def daily_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC candles per region, item and side, with a seven-day moving average of the close."""
    return history.compute_daily_candles(read_input(spark, data_dir, "order_reports"))


DAILY_PRICE_CANDLES_SQL = f"""
WITH quotes AS (
    SELECT region_id, type_id, bid, reported_at, {sql.BEST_PRICE} AS best FROM ({sql.REPORTED_OFFERS})
    WHERE region_id IS NOT NULL AND reported_at IS NOT NULL GROUP BY region_id, type_id, bid, reported_at
), days AS (
    SELECT region_id, type_id, bid, reported_at::DATE AS price_day, count(*) AS quote_count,
           first(best ORDER BY reported_at) AS open_price, max(best) AS high_price, min(best) AS low_price,
           last(best ORDER BY reported_at) AS close_price
    FROM quotes GROUP BY ALL
)
SELECT *, lag(close_price) OVER series AS prev_close,
       avg(close_price) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS avg_close_7d
FROM days WINDOW series AS (PARTITION BY region_id, type_id, bid ORDER BY price_day)
"""


def inferred_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily turnover per region, item and side from decreases in remaining volume."""
    return history.compute_daily_turnover(read_input(spark, data_dir, "order_reports"))


INFERRED_TRADES_SQL = """
WITH counted AS (
    FROM order_reports WHERE bid IN (0, 1) AND price > 0 AND vol_remain >= 0 AND order_id IS NOT NULL
        AND region_id IS NOT NULL AND type_id IS NOT NULL AND reported_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, reported_at ORDER BY report_id DESC) = 1
), steps AS (
    SELECT *, lag(vol_remain) OVER life - vol_remain AS sold, lag(price) OVER life AS sold_at
    FROM counted WINDOW life AS (PARTITION BY order_id ORDER BY reported_at)
)
SELECT reported_at::DATE AS trade_day, region_id, type_id, bid, count(*) AS trade_count,
       sum(sold)::BIGINT AS units, sum(sold_at::DECIMAL(38,2) * sold) AS turnover,
       turnover::DOUBLE / units AS avg_price
FROM steps WHERE sold > 0 GROUP BY trade_day, region_id, type_id, bid
"""


def order_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each order's lifecycle: first and last report times, price change count and outcome."""
    return history.summarize_lifecycles(read_input(spark, data_dir, "order_reports"))


ORDER_LIFECYCLES_SQL = f"""
WITH steps AS (
    SELECT *, price != lag(price) OVER (PARTITION BY order_id ORDER BY reported_at, report_id) AS repriced
    FROM ({sql.DISTINCT_REPORTS})
    WHERE order_id IS NOT NULL AND reported_at IS NOT NULL AND price IS NOT NULL AND vol_remain IS NOT NULL
)
SELECT order_id, count(*) OVER life AS report_count, first(reported_at) OVER life AS first_seen,
       reported_at AS last_seen, first(price) OVER life AS first_price, price AS last_price,
       count(*) FILTER (repriced) OVER life AS price_changes,
       greatest((first(vol_remain) OVER life)::BIGINT - vol_remain, 0) AS units_filled,
       CASE WHEN vol_remain = 0 THEN 'filled'
            WHEN {_EXPIRY_MICROS} <= epoch_us(max(reported_at) OVER ()) THEN 'expired' ELSE 'open' END AS outcome
FROM steps WINDOW life AS (PARTITION BY order_id ORDER BY reported_at, report_id)
QUALIFY lead(report_id) OVER life IS NULL
"""


def undercut_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events where a different order improved on the previous best price at a station."""
    return history.find_undercuts(read_input(spark, data_dir, "order_reports"))


UNDERCUT_EVENTS_SQL = f"""
WITH leaders AS (
    FROM ({sql.REPORTED_OFFERS}) WHERE order_id IS NOT NULL AND station_id IS NOT NULL AND reported_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, type_id, bid, reported_at ORDER BY {sql.BEST_FIRST}, order_id
    ) = 1
)
SELECT station_id, type_id, bid, reported_at, order_id, price, lag(order_id) OVER book AS prev_order_id,
       lag(price) OVER book AS prev_price, lag(reported_at) OVER book AS prev_reported_at
FROM leaders WINDOW book AS (PARTITION BY station_id, type_id, bid ORDER BY reported_at)
QUALIFY order_id != prev_order_id AND if(bid = 1, price > prev_price, price < prev_price)
"""


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders into connected components linked by identical content, to track relistings."""
    return graphs.find_relisting_groups(read_input(spark, data_dir, "order_reports"))


LINKED_ORDER_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.order_id AS one, b.order_id AS other
    FROM order_reports a JOIN order_reports b USING (region_id, system_id, station_id, type_id, bid, price, vol_remain)
    WHERE a.order_id != b.order_id
), reached AS (
    SELECT DISTINCT order_id, order_id AS member FROM order_reports WHERE order_id IS NOT NULL
    UNION SELECT order_id, other FROM reached JOIN links ON one = member
)
SELECT order_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY order_id
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per item and side over the entire feed."""
    return sketches.estimate_price_quantiles(
        read_input(spark, data_dir, "order_reports")
    )


SORTED_PRICES_SQL = f"SELECT (type_id, bid), list(price ORDER BY price) FROM ({sql.REPORTED_OFFERS}) GROUP BY ALL"


def approx_rolling_active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct order counts per region, using only stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        update_order_sketches(transaction, read_input(spark, data_dir, "order_reports"))
    return sketches.estimate_rolling_order_counts(
        warehouse.read(catalog.ORDER_SKETCHES)
    )


EXACT_ACTIVE_ORDERS_SQL = """
WITH seen AS (
    SELECT DISTINCT region_id, order_id, reported_at::DATE AS day FROM order_reports WHERE order_id IS NOT NULL
)
SELECT days.region_id, days.day, count(*) FILTER (seen.day = days.day), count(DISTINCT order_id)
FROM (SELECT DISTINCT region_id, day FROM seen) days
JOIN seen ON seen.region_id = days.region_id AND seen.day BETWEEN days.day - 6 AND days.day
GROUP BY ALL ORDER BY ALL
"""


def group_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index per item group, plus an overall index with a null ``group_id``."""
    groups = read_input(spark, data_dir, "upstream_types").selectExpr(
        "type_id", "market_group_id AS group_id"
    )
    return price_series.compute_chained_index(
        price_series.compute_daily_prices(read_input(spark, data_dir, "order_reports")),
        groups,
    )


_DAILY_PRICES_SQL = f"""
SELECT type_id, reported_at::DATE AS day, quantile_disc(price, 0.5)::DECIMAL(38,2) AS price
FROM ({sql.REPORTED_OFFERS}) WHERE bid = 0 AND reported_at IS NOT NULL GROUP BY ALL
"""
GROUP_PRICE_INDEX_SQL = f"""
WITH prices AS (
    SELECT unnest([market_group_id, NULL]) AS group_id, type_id, day, price
    FROM ({_DAILY_PRICES_SQL}) JOIN upstream_types USING (type_id) WHERE market_group_id IS NOT NULL
), calendar AS (
    SELECT group_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS index_day
    FROM prices GROUP BY group_id
), ratios AS (
    SELECT later.group_id AS basket, later.day, later.price::DOUBLE / earlier.price::DOUBLE AS ratio
    FROM prices later JOIN prices earlier ON later.group_id IS NOT DISTINCT FROM earlier.group_id
        AND later.type_id = earlier.type_id AND later.day = earlier.day + 1
    WHERE later.price <= 3 * earlier.price AND earlier.price <= 3 * later.price
), factors AS (
    SELECT group_id, index_day, count(ratio) AS matched_items, coalesce(geomean(ratio), 1) AS day_factor
    FROM calendar LEFT JOIN ratios ON basket IS NOT DISTINCT FROM group_id AND day = index_day
    GROUP BY group_id, index_day
)
SELECT *, 100 * product(day_factor) OVER (PARTITION BY group_id ORDER BY index_day) AS price_index FROM factors
"""


def price_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's five most correlated items by daily log return."""
    return price_series.find_top_correlated_items(
        price_series.compute_daily_prices(read_input(spark, data_dir, "order_reports"))
    )


PRICE_COMOVEMENT_SQL = f"""
WITH prices AS ({_DAILY_PRICES_SQL}), changes AS (
    SELECT later.type_id, later.day, ln(later.price::DOUBLE / earlier.price::DOUBLE) AS change
    FROM prices later JOIN prices earlier ON later.type_id = earlier.type_id AND later.day = earlier.day + 1
), pairs AS (
    SELECT own.type_id, other.type_id AS other_type_id, count(*) AS shared_days,
           corr(own.change, other.change) AS correlation
    FROM changes own JOIN changes other ON own.day = other.day AND own.type_id != other.type_id GROUP BY ALL
    HAVING shared_days >= 7 AND least(stddev_pop(own.change), stddev_pop(other.change)) > 1e-6
)
SELECT type_id,
       (row_number() OVER (PARTITION BY type_id ORDER BY round(correlation, 9) DESC, other_type_id))::INT AS rank_no,
       other_type_id, shared_days, correlation
FROM pairs QUALIFY rank_no <= 5
"""

"""Queries that replay a stored table through a streaming job, with a restart, and return the output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.functions.times import epoch_micros
from orderlake.operators.dumps import split_by_latest_day
from orderlake.queries import shared_sql as sql
from orderlake.sources.archive import restore_dumps
from orderlake.sources.dataset import read_input
from orderlake.sources.scratch import temporary_folder
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import alerts, orders, summaries
from orderlake.streaming.inbox import replay, read_text_stream
from orderlake.streaming.job import StreamJob


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dump lines and return the deduplicated orders table."""
    warehouse = Warehouse.scratch(spark)
    replay(
        orders.dump_ingest(),
        read_input(spark, data_dir, "dump_lines"),
        F.col("line_id"),
        warehouse,
    )
    return warehouse.read(catalog.ORDERS)


# Lines are replayed in ID order, so the first line in each group of duplicates has the lowest ID.
STREAM_DUMP_INGEST_SQL = (
    f"SELECT min(id) AS id, {sql.CONTENT} FROM ({sql.ACCEPTED_DUMP}) GROUP BY ALL"
)


def stream_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated orders from raw CSV files: earlier days first, then the latest day after a restart."""
    warehouse = Warehouse.scratch(spark)
    with temporary_folder(spark, "inbox") as inbox_dir:
        for batch_index, lines in enumerate(
            split_by_latest_day(read_input(spark, data_dir, "dump_lines"))
        ):
            restore_dumps(lines, f"{inbox_dir}/{batch_index}")
            orders.dump_file_ingest().start(
                read_text_stream(spark, inbox_dir), warehouse, availableNow=True
            ).awaitTermination()
    return warehouse.read(catalog.ORDERS)


def stream_profit_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged orders and return the stored market summary."""
    warehouse = Warehouse.scratch(spark)
    replay(
        summaries.market_summary(),
        read_input(spark, data_dir, "orders_raw"),
        F.col("id"),
        warehouse,
    )
    return warehouse.read(catalog.SUMMARY)


STREAM_PROFIT_VIEW_SQL = sql.STAGED_SUMMARY


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reports and return the current orders table."""
    return _replay_reports(spark, data_dir, orders.order_upsert()).read(
        catalog.CURRENT_ORDERS
    )


STREAM_ORDER_UPSERT_SQL = f"""
SELECT {", ".join(catalog.CURRENT_ORDERS.columns)}
FROM order_reports WHERE order_id IS NOT NULL AND reported_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reported_at DESC, report_id DESC) = 1 AND vol_remain > 0
"""


def stream_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reports and return price statistics per hour, region, item and side."""
    warehouse = _replay_reports(spark, data_dir, summaries.hourly_prices())
    hourly_prices = warehouse.read(catalog.HOURLY_PRICES)
    return hourly_prices.withColumnRenamed("order_count", "report_count").drop(
        "total_value"
    )


STREAM_HOURLY_PRICES_SQL = f"""
SELECT date_trunc('hour', reported_at) AS hour_start, region_id, type_id, bid, count(*) AS report_count,
       min(price) AS min_price, max(price) AS max_price, sum(volume)::BIGINT AS total_volume,
       sum({sql.VALUE})::DOUBLE / sum(volume) AS avg_price
FROM ({sql.REPORTED_OFFERS}) WHERE region_id IS NOT NULL AND reported_at IS NOT NULL GROUP BY ALL
"""


def stream_bargain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per streamed sell order and price below the best stored buy price in its region."""
    job = alerts.bargain_alerts(read_input(spark, data_dir, "stored_orders"))
    return _replay_reports(spark, data_dir, job).read(catalog.BARGAIN_ALERTS)


STREAM_BARGAIN_ALERTS_SQL = f"""
SELECT DISTINCT order_id, region_id, type_id, price, best_buy, buyer_system_id,
       (best_buy - price)::DECIMAL(18,2) AS unit_profit
FROM ({sql.REPORTED_OFFERS}) JOIN (
    SELECT region_id, type_id, max(price) AS best_buy,
           first(system_id ORDER BY price DESC, system_id) AS buyer_system_id
    FROM ({sql.OFFERS}) WHERE bid = 1 GROUP BY ALL
) USING (region_id, type_id)
WHERE bid = 0 AND order_id IS NOT NULL AND price < best_buy
"""


def stream_crossed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed sell reports crossed by a higher-priced buy report in the same region within ten minutes."""
    warehouse = _replay_reports(spark, data_dir, alerts.crossed_quotes())
    return warehouse.read(catalog.CROSSED_QUOTES).drop("reported_at")


STREAM_CROSSED_QUOTES_SQL = f"""
WITH quotes AS ({sql.REPORTED_OFFERS})
SELECT sell.report_id, region_id, type_id, sell.price, count(*) AS match_count, max(buy.price) AS best_buy,
       first(buy.report_id ORDER BY buy.price DESC, buy.report_id) AS buy_report_id
FROM quotes sell JOIN quotes buy USING (region_id, type_id)
WHERE sell.bid = 0 AND buy.bid = 1 AND buy.price > sell.price
    AND abs(epoch_us(buy.reported_at) - epoch_us(sell.reported_at)) <= 600000000
GROUP BY ALL
"""


def stream_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reports and sessionize them into per-system coverage spans with gaps of at most one hour."""
    return _replay_reports(spark, data_dir, summaries.coverage_spans()).read(
        catalog.COVERAGE_SPANS
    )


STREAM_COVERAGE_SPANS_SQL = f"""
WITH gaps AS (
    SELECT *, reported_at - lag(reported_at) OVER (PARTITION BY system_id ORDER BY reported_at) AS gap
    FROM ({sql.DISTINCT_REPORTS}) WHERE system_id IS NOT NULL AND reported_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1 HOUR) OVER (PARTITION BY system_id ORDER BY reported_at) AS span
    FROM gaps
)
SELECT system_id, min(reported_at) AS span_start, max(reported_at) AS span_end, count(*) AS report_count
FROM numbered GROUP BY system_id, span
"""


def _replay_reports(spark: SparkSession, data_dir: str, job: StreamJob) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    replay(
        job,
        read_input(spark, data_dir, "order_reports"),
        epoch_micros(F.col("received_at")),
        warehouse,
    )
    return warehouse

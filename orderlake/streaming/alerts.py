"""Streaming jobs that detect sell orders priced below a buy order. Warehouse tables are their only state."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.functions.prices import is_buy, is_valid_offer, is_sell, all_not_null
from orderlake.functions.times import SECONDS_PER_HOUR, time_bucket
from orderlake.operators import crossing
from orderlake.operators.books import filter_valid_offers
from orderlake.operators.trades import find_best_systems
from orderlake.schemas import REGIONAL_BOOK_KEYS, REPORT_COLUMNS, select_columns
from orderlake.sources.scratch import materialize, staging
from orderlake.sources.warehouse import Transaction
from orderlake.streaming.job import StreamJob


def bargain_alerts(orders_df: DataFrame) -> StreamJob:
    """Build a job that alerts once per sell order and price reported below the region's best stored buy price.

    Reports are compared with a static snapshot of buyers taken when the job is built. After a restart with
    different buyers, an offer that newly qualifies raises an alert the next time it is reported.
    """
    best_buyers_df = find_best_systems(
        filter_valid_offers(orders_df).filter(is_buy()), REGIONAL_BOOK_KEYS
    )
    buyers_df = materialize(
        best_buyers_df.selectExpr(
            *REGIONAL_BOOK_KEYS, "price AS best_buy", "system_id AS buyer_system_id"
        )
    )
    table = catalog.BARGAIN_ALERTS
    alert_keys = ["order_id", *REGIONAL_BOOK_KEYS, "price"]

    def select_valid_sells(reports_df: DataFrame) -> DataFrame:
        return reports_df.filter(
            is_sell() & is_valid_offer("vol_remain") & all_not_null(*alert_keys)
        ).select(alert_keys)

    def find_bargains(sells_df: DataFrame) -> DataFrame:
        return (
            sells_df.distinct()
            .join(buyers_df, REGIONAL_BOOK_KEYS)
            .filter("price < best_buy")
        )

    def apply_batch(transaction: Transaction, sells_df: DataFrame) -> None:
        with staging(transaction.spark) as stage:
            alerts_df = transaction.absent(
                table, stage(find_bargains(sells_df)), alert_keys
            )
            transaction.append(
                table,
                alerts_df.withColumn("unit_profit", F.col("best_buy") - F.col("price")),
            )

    return StreamJob(
        "bargain_alerts",
        select_columns(REPORT_COLUMNS, *alert_keys, "bid", "vol_remain"),
        [table],
        select_valid_sells,
        apply_batch,
    )


def crossed_quotes(within_seconds: int = 600) -> StreamJob:
    """Build a job that matches each sell report to higher-priced buy reports within ``within_seconds`` of it.

    Each micro-batch recomputes matches only for sells close in time to a new quote, using the stored quotes of
    the affected hours and order books.
    """
    event_time = F.col("reported_at")
    time_margin = F.lit(timedelta(seconds=3 * within_seconds))

    def select_valid_quotes(reports_df: DataFrame) -> DataFrame:
        quotes_df = reports_df.filter(
            is_valid_offer("vol_remain") & all_not_null(*crossing.QUOTE_COLUMNS)
        )
        return quotes_df.select(
            time_bucket(event_time, SECONDS_PER_HOUR).alias("hour"),
            *crossing.QUOTE_COLUMNS
        )

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        # The margin is three time buckets: a sell in the bucket adjacent to a new quote can be up to two bucket
        # widths from it, and its matching buys one more.
        hours = F.sequence(
            time_bucket(event_time - time_margin, SECONDS_PER_HOUR),
            time_bucket(event_time + time_margin, SECONDS_PER_HOUR),
        )
        with staging(transaction.spark) as stage:
            affected_keys_df = stage(
                batch_df.select(
                    F.explode(hours).alias("hour"), *REGIONAL_BOOK_KEYS
                ).distinct()
            )
            existing_df = transaction.read_matching(
                catalog.QUOTES, affected_keys_df
            ).withColumn("is_new", F.lit(False))
            quotes_df = existing_df.unionByName(
                batch_df.withColumn("is_new", F.lit(True))
            )
            candidates_df = stage(
                crossing.find_crossing_candidates(
                    quotes_df, within_seconds, F.col("is_new")
                )
            )
            matches_df = stage(crossing.crossed_quotes(candidates_df, within_seconds))
            transaction.merge(
                catalog.CROSSED_QUOTES,
                matches_df,
                replacing=matches_df.select("report_id"),
            )
        transaction.append(catalog.QUOTES, batch_df)

    input_columns = select_columns(
        REPORT_COLUMNS, *crossing.QUOTE_COLUMNS, "vol_remain"
    )
    return StreamJob(
        "crossed_quotes",
        input_columns,
        [catalog.QUOTES, catalog.CROSSED_QUOTES],
        select_valid_quotes,
        apply_batch,
    )

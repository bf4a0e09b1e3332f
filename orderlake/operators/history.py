"""Order and price history derived from the order report feed.

Reports are first reduced to one row per key and timestamp, which also removes duplicate deliveries. Hot keys
are then split, except where a group has one row per day or hour and so is bounded by the date range.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import times
from orderlake.functions.prices import (
    best_price_sort_key,
    best_price,
    is_valid_offer,
    is_valid_report,
    all_not_null,
    volume_weighted_price,
    notional_value,
)
from orderlake.operators.dedup import get_latest_per_key
from orderlake.operators.ordered import (
    detect_hot_keys,
    with_row_number_and_end_time,
    with_previous,
)
from orderlake.schemas import REGIONAL_SIDE_KEYS

OBSERVATION_COLUMNS = ["order_id", "reported_at", "report_id", "price", "vol_remain"]

_DAY_MICROS = times.SECONDS_PER_DAY * times.MICROS_PER_SECOND


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest full report for each order, breaking timestamp ties by highest report id."""
    return get_latest_per_key(
        reports.filter(all_not_null("order_id")),
        ["order_id"],
        ["reported_at", "report_id"],
    )


def find_clock_skewed_uploaders(reports: DataFrame) -> DataFrame:
    """Return each ``reporter_id`` with more than half of its distinct reports received before their ``reported_at``."""
    future_dated_count = F.count_if(F.col("received_at") < F.col("reported_at"))
    uploaders = reports.filter(all_not_null("reporter_id")).groupBy("reporter_id")
    return (
        uploaders.agg((2 * future_dated_count > F.count("*")).alias("is_fast"))
        .filter("is_fast")
        .select("reporter_id")
    )


def deduplicate_observations(reports: DataFrame) -> DataFrame:
    """Keep one report per order and timestamp. The highest report id supersedes the others."""
    observation_keys = ["order_id", "reported_at"]
    return get_latest_per_key(
        reports.filter(all_not_null(*observation_keys)), observation_keys, ["report_id"]
    )


def order_versions(reports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order's price and remaining volume, with versions numbered from 1."""
    tracked_columns = ["price", "vol_remain"]
    is_hot_key = detect_hot_keys(reports, ["order_id"])
    observations = with_previous(
        deduplicate_observations(reports.select(OBSERVATION_COLUMNS)),
        ["order_id"],
        "reported_at",
        tracked_columns,
        is_hot_key,
    )
    changes = observations.filter(
        ~F.col("previous").eqNullSafe(F.struct(*tracked_columns))
    )
    return with_row_number_and_end_time(
        changes, ["order_id"], "reported_at", is_hot_key
    ).selectExpr(
        "order_id",
        "CAST(number AS INT) AS version_no",
        *tracked_columns,
        "reported_at AS valid_from",
        "end AS valid_to",
    )


def build_daily_order_books(reports: DataFrame) -> DataFrame:
    """Build end-of-day snapshots of the regional order books for each day that has reports.

    An order's last reported state is valid until its next report or its expiry. Orders with the same validity
    interval are aggregated before the interval is exploded into days.
    """
    dated_reports = reports.filter(all_not_null("order_id", "reported_at"))
    dated_reports = dated_reports.withColumn(
        "day", F.unix_date(times.day_of(F.col("reported_at")))
    )
    report_days = (
        dated_reports.select("day").distinct().agg(F.collect_list("day")).scalar()
    )

    last_full_day = (times.floor_div(times.expiry_micros() - 1, _DAY_MICROS) - 1).alias(
        "last_full_day"
    )
    states = dated_reports.select(
        *OBSERVATION_COLUMNS, *REGIONAL_SIDE_KEYS, "day", last_full_day
    )
    states = get_latest_per_key(
        states, ["order_id", "day"], ["reported_at", "report_id"]
    )
    next_report_day = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    interval_totals = (
        states.withColumn("last_day", F.least("last_full_day", next_report_day - 1))
        .filter(is_valid_offer("vol_remain") & all_not_null("region_id", "type_id"))
        .groupBy(
            *REGIONAL_SIDE_KEYS,
            "day",
            F.least("last_day", F.array_max(report_days)).alias("last_day"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum("vol_remain").alias("volume"),
            best_price().alias("price"),
        )
    )
    covered_days = F.filter(
        "calendar", lambda day: day.between(F.col("day"), F.col("last_day"))
    )
    daily = interval_totals.withColumn("calendar", report_days).withColumn(
        "covered_day", F.explode(covered_days)
    )
    return daily.groupBy(
        F.date_from_unix_date("covered_day").alias("book_day"), *REGIONAL_SIDE_KEYS
    ).agg(
        F.sum("orders").alias("order_count"),
        F.sum("volume").alias("total_volume"),
        best_price().alias("best_price"),
    )


def compute_daily_candles(reports: DataFrame) -> DataFrame:
    """Compute daily OHLC candles of the best price per regional book side, with a 7-day moving average of the close."""
    valid_reports = reports.filter(
        is_valid_offer("vol_remain")
        & all_not_null("region_id", "type_id", "reported_at")
    )
    quotes = valid_reports.groupBy(*REGIONAL_SIDE_KEYS, "reported_at").agg(
        best_price().alias("price")
    )
    candles = quotes.groupBy(
        *REGIONAL_SIDE_KEYS, times.day_of(F.col("reported_at")).alias("price_day")
    ).agg(
        F.count("*").alias("quote_count"),
        F.min_by("price", "reported_at").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "reported_at").alias("close_price"),
    )
    day_window = Window.partitionBy(REGIONAL_SIDE_KEYS).orderBy("day_no")
    week_window = day_window.rangeBetween(-6, 0)
    trailing_metrics = {
        "prev_close": F.lag("close_price").over(day_window),
        "avg_close_7d": volume_weighted_price(
            F.sum("close_price").over(week_window), F.count("*").over(week_window)
        ),
    }
    return (
        candles.withColumn("day_no", F.unix_date("price_day"))
        .withColumns(trailing_metrics)
        .drop("day_no")
    )


def compute_daily_turnover(reports: DataFrame) -> DataFrame:
    """Infer daily turnover per regional book side from decreases in remaining volume, valued at the previous price."""
    valid_reports = reports.filter(
        is_valid_report() & all_not_null("region_id", "type_id")
    ).select(*OBSERVATION_COLUMNS, *REGIONAL_SIDE_KEYS)
    is_hot_key = detect_hot_keys(reports, ["order_id"])
    observations = with_previous(
        deduplicate_observations(valid_reports),
        ["order_id"],
        "reported_at",
        ["price", "vol_remain"],
        is_hot_key,
    )
    trades = observations.withColumn(
        "units", F.col("previous.vol_remain") - F.col("vol_remain")
    ).filter("units > 0")
    units = F.sum("units")
    turnover = F.sum(notional_value("units", "previous.price"))
    return trades.groupBy(
        times.day_of(F.col("reported_at")).alias("trade_day"), *REGIONAL_SIDE_KEYS
    ).agg(
        F.count("*").alias("trade_count"),
        units.alias("units"),
        turnover.alias("turnover"),
        volume_weighted_price(turnover, units).alias("avg_price"),
    )


def find_undercuts(reports: DataFrame) -> DataFrame:
    """Find the events where a different order becomes a station's best quote with a strictly better price."""
    book_keys = ["station_id", "type_id", "bid"]
    valid_reports = reports.filter(
        is_valid_offer("vol_remain")
        & all_not_null("order_id", "station_id", "type_id", "reported_at")
    )
    best_quote = F.min(F.struct(best_price_sort_key(), "order_id", "price")).alias(
        "leader"
    )
    best_quotes = valid_reports.groupBy(*book_keys, "reported_at").agg(best_quote)
    best_quotes = best_quotes.select(
        *book_keys, "reported_at", "leader.order_id", "leader.price"
    )
    lag_columns = ["order_id", "price", "reported_at"]
    return (
        with_previous(
            best_quotes,
            book_keys,
            "reported_at",
            lag_columns,
            detect_hot_keys(reports, book_keys),
        )
        .filter(F.col("order_id") != F.col("previous.order_id"))
        .filter(best_price_sort_key() < best_price_sort_key("previous.price"))
        .select(
            *best_quotes.columns,
            *(F.col(f"previous.{name}").alias(f"prev_{name}") for name in lag_columns),
        )
    )


def summarize_lifecycles(reports: DataFrame, run_length: int = 4096) -> DataFrame:
    """Summarize each order's lifecycle in one row: first and last seen times, price changes and outcome.

    Reports for a hot order are aggregated in stages: into runs of at most ``run_length``, then by minute,
    then by order, so that no single task processes all of them.
    """
    valid_reports = reports.filter(
        all_not_null("order_id", "reported_at", "price", "vol_remain")
    )
    report = F.struct(
        "reported_at",
        "report_id",
        "price",
        "vol_remain",
        times.expiry_micros().alias("expiry"),
    )
    runs = (
        valid_reports.select("order_id", report.alias("report"))
        .distinct()
        .selectExpr(
            "order_id",
            "1 AS report_count",
            "report AS first",
            "report AS last",
            "0 AS price_changes",
        )
    )
    is_hot_key = detect_hot_keys(reports, ["order_id"])
    bucket_columns = {
        "minute": times.time_bucket(
            F.col("first.reported_at"), times.SECONDS_PER_MINUTE
        ),
        "run": F.struct(
            "first.reported_at", times.floor_div(F.col("first.report_id"), run_length)
        ),
    }
    hot_key_runs = runs.filter(is_hot_key).withColumns(bucket_columns)
    for keys in (["order_id", "minute", "run"], ["order_id", "minute"], ["order_id"]):
        hot_key_runs = _merge_runs(hot_key_runs, keys)
    lifecycles = _merge_runs(runs.filter(~is_hot_key), ["order_id"]).unionByName(
        hot_key_runs
    )

    feed_end = valid_reports.agg(times.epoch_micros(F.max("reported_at"))).scalar()
    units_filled = F.col("first.vol_remain").cast("BIGINT") - F.col("last.vol_remain")
    outcome = F.when(F.col("last.vol_remain") == 0, "filled").when(
        F.col("last.expiry") <= feed_end, "expired"
    )
    return lifecycles.select(
        "order_id",
        "report_count",
        F.col("first.reported_at").alias("first_seen"),
        F.col("last.reported_at").alias("last_seen"),
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
        "price_changes",
        F.greatest(units_filled, F.lit(0)).alias("units_filled"),
        outcome.otherwise("open").alias("outcome"),
    )


def build_partial_coverage_spans(reports: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate distinct reports into one span per system and time bucket. Buckets are too short to contain a gap."""
    buckets = reports.groupBy(
        "system_id", times.time_bucket(F.col("reported_at"), gap_seconds).alias("slot")
    )
    return buckets.agg(
        F.min("reported_at").alias("span_start"),
        F.max("reported_at").alias("span_end"),
        F.count("*").alias("report_count"),
    ).drop("slot")


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each system's spans that overlap or are at most ``gap_seconds`` apart."""
    span_window = Window.partitionBy("system_id").orderBy("span_start", "span_end")
    covered_until = F.max("span_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = F.col("span_start") - covered_until > F.lit(
        timedelta(seconds=gap_seconds)
    )
    numbered = spans.withColumn("after_gap", is_after_gap).withColumn(
        "span_no", F.count_if("after_gap").over(span_window)
    )
    return (
        numbered.groupBy("system_id", "span_no")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            F.sum("report_count").alias("report_count"),
        )
        .drop("span_no")
    )


def _merge_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    run_window = Window.partitionBy(*keys).orderBy(
        "first.reported_at", "first.report_id"
    )
    flagged_runs = runs.withColumn(
        "changes_at_start", F.lag("last.price").over(run_window) != F.col("first.price")
    )
    return flagged_runs.groupBy(*keys).agg(
        F.sum("report_count").alias("report_count"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        (F.sum("price_changes") + F.count_if("changes_at_start")).alias(
            "price_changes"
        ),
    )

"""Streaming jobs that incrementally update the summary tables.

Streaming state is used only for deduplication. Each micro-batch of new rows is aggregated and merged into
the matching stored totals, so no row is aggregated twice.
"""

from datetime import timedelta
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.functions.prices import has_side, is_valid_offer, all_not_null
from orderlake.functions.times import SECONDS_PER_HOUR, hour_start
from orderlake.operators import history, summary
from orderlake.schemas import (
    CONTENT_KEYS,
    CONTENT_COLUMNS,
    MARKET_KEYS,
    REGIONAL_SIDE_KEYS,
    REPORT_COLUMNS,
    select_columns,
)
from orderlake.sources.parallel import run_in_parallel
from orderlake.sources.scratch import staging
from orderlake.sources.warehouse import Transaction
from orderlake.streaming.job import StreamJob, deduplicate_stream


def market_summary() -> StreamJob:
    """Build a job that updates the two-sided market summary and its underlying per-side totals from staged orders."""

    def deduplicate_orders(orders_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            orders_df.filter(all_not_null(*MARKET_KEYS) & has_side()), CONTENT_KEYS
        )

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        existing_df = transaction.read_matching(
            catalog.SIDE_TOTALS, batch_df.select(MARKET_KEYS).distinct()
        )
        with staging(transaction.spark) as stage:
            totals_df = stage(
                summary.combine_totals(
                    summary.side_totals(batch_df).unionByName(existing_df),
                    [*MARKET_KEYS, "bid"],
                )
            )
            updates = {
                catalog.SIDE_TOTALS: totals_df,
                catalog.SUMMARY: summary.summarize_side_totals(totals_df),
            }
            run_in_parallel(
                transaction.spark,
                transaction.merge,
                updates,
                updates.values(),
                repeat(totals_df.select(MARKET_KEYS)),
            )

    return StreamJob(
        "market_summary",
        CONTENT_COLUMNS,
        [catalog.SUMMARY, catalog.SIDE_TOTALS],
        deduplicate_orders,
        apply_batch,
    )


def hourly_prices() -> StreamJob:
    """Build a job that aggregates order reports, including late ones, into hourly price statistics per regional book side."""
    table = catalog.HOURLY_PRICES
    group_keys = ["hour_start", *REGIONAL_SIDE_KEYS]

    def deduplicate_reports(reports_df: DataFrame) -> DataFrame:
        valid_df = reports_df.filter(
            is_valid_offer("vol_remain")
            & all_not_null("region_id", "type_id", "reported_at")
        )
        hourly_df = valid_df.withColumns(
            {
                "hour_start": hour_start(F.col("reported_at")),
                "volume": F.col("vol_remain"),
            }
        )
        return deduplicate_stream(
            hourly_df, ["report_id", *group_keys, "price", "volume"]
        )

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.combine(
            table,
            summary.compute_totals(batch_df, group_keys),
            lambda df: summary.with_average_price(
                summary.combine_totals(df, group_keys)
            ),
        )

    input_columns = select_columns(
        REPORT_COLUMNS,
        "report_id",
        *REGIONAL_SIDE_KEYS,
        "price",
        "vol_remain",
        "reported_at"
    )
    return StreamJob(
        "hourly_prices", input_columns, [table], deduplicate_reports, apply_batch
    )


def coverage_spans(gap_seconds: int = SECONDS_PER_HOUR) -> StreamJob:
    """Build a job that sessionizes each system's order reports into spans, split at gaps longer than ``gap_seconds``."""
    table = catalog.COVERAGE_SPANS
    dedup_keys = ["report_id", "system_id", "reported_at"]

    def deduplicate_reports(reports_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            reports_df.filter(all_not_null(*dedup_keys)), dedup_keys
        )

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        partial_spans_df = history.build_partial_coverage_spans(batch_df, gap_seconds)
        # Spans that ended more than gap_seconds before the batch's earliest report are unaffected.
        cutoff = batch_df.agg(
            F.min("reported_at") - F.lit(timedelta(seconds=gap_seconds))
        ).scalar()
        recent_spans_df = transaction.read(table).filter(F.col("span_end") >= cutoff)
        transaction.combine(
            table,
            partial_spans_df,
            lambda df: history.merge_spans(df, gap_seconds),
            reach=recent_spans_df,
        )

    return StreamJob(
        "coverage_spans",
        select_columns(REPORT_COLUMNS, *dedup_keys),
        [table],
        deduplicate_reports,
        apply_batch,
    )

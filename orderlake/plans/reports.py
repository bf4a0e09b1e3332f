"""Jobs that incrementally merge batches of order reports into warehouse tables, including out-of-order batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.operators import dumps, history
from orderlake.operators.sketches import (
    build_daily_order_sketches,
    merge_order_sketches,
)
from orderlake.schemas import DUMP_REPORT_FIELDS
from orderlake.sources.scratch import staging
from orderlake.sources.warehouse import Snapshot, Transaction


def update_order_versions(transaction: Transaction, reports: DataFrame) -> None:
    """Add reports to the version history, recomputing versions only for the affected orders.

    A late-arriving report can split an existing version, and the start of the remaining interval depends on
    reports that caused no change on arrival. The underlying observations are therefore stored as well.
    """
    reports = reports.select(history.OBSERVATION_COLUMNS)
    is_first_load = not transaction.exists(catalog.ORDER_SIGHTINGS)
    transaction.append(
        catalog.ORDER_SIGHTINGS, history.deduplicate_observations(reports)
    )

    if is_first_load:
        transaction.replace(
            catalog.ORDER_VERSIONS,
            history.order_versions(transaction.read(catalog.ORDER_SIGHTINGS)),
        )
        return
    with staging(transaction.spark) as stage:
        affected_ids = stage(reports.select("order_id").distinct())
        observations = stage(
            transaction.read_matching(catalog.ORDER_SIGHTINGS, affected_ids)
        )
        transaction.merge(
            catalog.ORDER_VERSIONS,
            history.order_versions(observations),
            replacing=affected_ids,
        )


def update_order_sketches(transaction: Transaction, reports: DataFrame) -> None:
    """Merge reports into the daily sketches of active orders. The update is idempotent."""
    transaction.combine(
        catalog.ORDER_SKETCHES,
        build_daily_order_sketches(reports),
        merge_order_sketches,
    )


def append_dump_days(transaction: Transaction, lines: DataFrame) -> None:
    """Append new reports from complete days of dump lines to the dump history, and quarantine invalid lines.

    Existing reports are never updated, so load days in chronological order. Reloading a day is idempotent.
    """
    with staging(transaction.spark) as stage:
        parsed = stage(dumps.parse_lines(lines))
        reports = dumps.extract_distinct_reports(parsed)
        if transaction.exists(catalog.DUMP_HISTORY):
            reports = transaction.absent(
                catalog.DUMP_HISTORY, stage(reports), DUMP_REPORT_FIELDS
            )
        transaction.append(catalog.DUMP_HISTORY, reports)
        rejects = dumps.rejected_lines(parsed, "dump_day")
        transaction.merge(
            catalog.DAILY_REJECTS, rejects, replacing=parsed.select("dump_day")
        )


def store_history(transaction: Transaction, reports: DataFrame) -> None:
    """Overwrite the report history with deduplicated reports, and rebuild the latest report per order."""
    with staging(transaction.spark) as stage:
        transaction.replace(catalog.REPORT_HISTORY, stage(reports.distinct()))
        latest = stage(history.latest_reports(transaction.read(catalog.REPORT_HISTORY)))
        transaction.replace(catalog.LATEST_REPORTS, latest)


def retract_uploaders(transaction: Transaction, uploaders: DataFrame) -> None:
    """Delete reports whose ``reporter_id`` is in ``uploaders`` from the history, and update the latest reports.

    Only range partitions that may contain those reports are rewritten, and only orders that lose their latest
    report are recomputed. Reports with a null ``reporter_id`` are retained. The retraction is idempotent.
    """
    with staging(transaction.spark) as stage:
        stored_reports = transaction.read(catalog.REPORT_HISTORY)
        retracted_keys = stage(
            stored_reports.join(uploaders, "reporter_id", "left_semi").select(
                "order_id", "report_id"
            )
        )
        if retracted_keys.isEmpty():
            return
        transaction.merge(
            catalog.REPORT_HISTORY, stored_reports.limit(0), replacing=retracted_keys
        )
        affected_ids = stage(
            transaction.read_matching(catalog.LATEST_REPORTS, retracted_keys).select(
                "order_id"
            )
        )
        new_latest = stage(
            history.latest_reports(
                transaction.read_matching(catalog.REPORT_HISTORY, affected_ids)
            )
        )
        transaction.merge(catalog.LATEST_REPORTS, new_latest, replacing=affected_ids)


def compute_retraction_outcomes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Classify each order in ``before`` as kept, reverted or deleted, with its state after the retraction."""

    def read_latest_with_counts(snapshot: Snapshot) -> DataFrame:
        counts = snapshot.read(catalog.REPORT_HISTORY).groupBy("order_id").count()
        return snapshot.read(catalog.LATEST_REPORTS).join(counts, "order_id")

    old_orders = read_latest_with_counts(before).selectExpr(
        "order_id", "report_id AS old_report_id", "count AS old_count"
    )
    remaining_count = F.coalesce("count", F.lit(0))
    outcome = F.when(remaining_count == 0, "deleted").when(
        F.col("report_id") != F.col("old_report_id"), "reverted"
    )
    return old_orders.join(read_latest_with_counts(after), "order_id", "left").select(
        "order_id",
        outcome.otherwise("kept").alias("outcome"),
        *["old_report_id", "report_id", "price", "vol_remain", "reported_at"],
        (F.col("old_count") - remaining_count).alias("reports_removed"),
        remaining_count.alias("reports_left"),
    )

"""Estimate the time to an order's first trade with the Kaplan-Meier estimator.

Most orders drop out of the feed before a trade is observed. Excluding them would bias wait times downwards, so
they are right-censored at their last report.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import times
from orderlake.functions.prices import has_side, all_not_null
from orderlake.operators.joins import null_safe_join

_SIDE_KEYS = ["region_id", "bid"]


def compute_wait_times(reports: DataFrame) -> DataFrame:
    """Return each order's initial region and side, ``has_traded`` flag and ``wait_hours``, rounded up.

    The wait ends at the first later report below the initial volume, or otherwise at the last report. Orders with
    no initial volume or only one report timestamp are excluded. Duplicate reports do not affect the result.
    """
    valid_reports = reports.filter(
        has_side()
        & (F.col("vol_remain") >= 0)
        & all_not_null("order_id", "region_id", "reported_at")
    )
    first_report = F.min(
        F.struct("reported_at", "report_id", "vol_remain", *_SIDE_KEYS)
    ).alias("first")
    initial_states = (
        valid_reports.groupBy("order_id")
        .agg(first_report)
        .filter("first.vol_remain > 0")
    )
    later_reports = null_safe_join(
        valid_reports.select("order_id", "reported_at", "vol_remain"),
        initial_states,
        ["order_id"],
    )
    later_reports = later_reports.filter("reported_at > first.reported_at")

    elapsed_micros = times.epoch_micros(F.col("reported_at")) - times.epoch_micros(
        F.col("first.reported_at")
    )
    elapsed_hours = -times.floor_div(
        -elapsed_micros, times.SECONDS_PER_HOUR * times.MICROS_PER_SECOND
    )
    hours_to_trade = F.min(
        F.when(F.col("vol_remain") < F.col("first.vol_remain"), elapsed_hours)
    )
    return later_reports.groupBy("order_id", "first.region_id", "first.bid").agg(
        hours_to_trade.isNotNull().alias("has_traded"),
        F.coalesce(hours_to_trade, F.max(elapsed_hours)).alias("wait_hours"),
    )


def estimate_survival_curves(wait_times: DataFrame) -> DataFrame:
    """Return at-risk, traded and censored counts and the estimated untraded share per region, side and wait time.

    A curve has at most one row per hour of the feed, so the feed's time span bounds each window partition's size.
    """
    event_counts = wait_times.groupBy(*_SIDE_KEYS, "wait_hours").agg(
        F.count_if("has_traded").alias("traded"),
        F.count_if(~F.col("has_traded")).alias("censored"),
    )
    side_window = Window.partitionBy(_SIDE_KEYS)
    at_risk = F.sum(F.col("traded") + F.col("censored")).over(
        side_window.orderBy(F.desc("wait_hours"))
    )
    survival = F.product((F.col("at_risk") - F.col("traded")) / F.col("at_risk")).over(
        side_window.orderBy("wait_hours")
    )
    risk_table = event_counts.select(
        *_SIDE_KEYS, "wait_hours", at_risk.alias("at_risk"), "traded", "censored"
    )
    return risk_table.withColumn("untraded_share", survival)

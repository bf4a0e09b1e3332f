"""Detect anomalous orders and market days that suggest market manipulation.

An order's baseline log price is its item's median, plus the item's movement on that day across all
markets, plus the typical premium of its market side. Each component is a median, so the baseline is robust
to the manipulation being detected. Findings are candidates for manual review:

* ``bait_offer``: an order priced implausibly in the counterparty's favour.
* ``price_trap``: an order priced so unfavourably that it would only be accepted by mistake.
* ``price_push``: a day on which most orders on a market side move together, away from all other markets.
* ``cornering``: a day on which most of a market's typical supply is bought, across several orders and far
  in excess of its typical turnover.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.prices import is_buy, is_sell, is_valid_report, all_not_null
from orderlake.functions.times import day_of
from orderlake.operators.dedup import get_latest_per_key
from orderlake.operators.history import OBSERVATION_COLUMNS
from orderlake.operators.joins import null_safe_join
from orderlake.schemas import MARKET_KEYS
from orderlake.sources.scratch import Stage, materialize, staging

_SIDE_KEYS = [*MARKET_KEYS, "bid"]

# Converts the median absolute deviation (MAD) of normally distributed values to their standard deviation.
_MAD_TO_DEVIATION = 1.4826


@dataclass(frozen=True)
class Thresholds:
    """Anomaly detection thresholds and minimum sample sizes for baselines."""

    order_deviations: float = 6.0
    order_ratio: float = 2.0
    push_deviations: float = 4.0
    push_ratio: float = 1.3
    cornered_share: float = 0.7
    cornered_turnover: float = 5.0
    min_orders: int = 3
    min_days: int = 4
    min_deviation: float = 0.03


def detect_manipulation(
    reports: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per ``finding``, market side and ``report_day``, and per order for bait offers and price traps.

    ``observed`` and ``expected`` are prices, except for cornering, where they are units bought. ``score``
    is the size of the anomaly as a multiple of its threshold, so it is at least 1.
    """
    with staging(reports.sparkSession) as stage:
        orders = materialize(
            _with_price_residuals(
                stage(_get_daily_order_states(reports)), thresholds, stage
            )
        )
    return (
        _detect_outlier_orders(orders, thresholds)
        .unionByName(_detect_price_pushes(orders, thresholds))
        .unionByName(_detect_cornering(orders, thresholds))
    )


def _get_daily_order_states(reports: DataFrame) -> DataFrame:
    """Return each order's latest report per day, with the units filled (``taken``) since its previous reported day."""
    valid_reports = reports.filter(
        is_valid_report() & all_not_null("order_id", "reported_at", *MARKET_KEYS)
    )
    dated = valid_reports.select(
        *OBSERVATION_COLUMNS,
        *_SIDE_KEYS,
        day_of(F.col("reported_at")).alias("report_day"),
    )
    states = get_latest_per_key(
        dated, ["order_id", "report_day"], ["reported_at", "report_id"]
    )
    volume_decrease = F.lag("vol_remain").over(
        Window.partitionBy("order_id").orderBy("report_day")
    ) - F.col("vol_remain")
    return states.withColumn("taken", F.greatest(volume_decrease, F.lit(0))).drop(
        "reported_at", "report_id"
    )


def _with_price_residuals(
    states: DataFrame, thresholds: Thresholds, stage: Stage
) -> DataFrame:
    """Add each state's log price ``residual`` and its item's typical ``deviation``. Drop items with too few orders."""

    def compute_baselines(
        df: DataFrame, keys: Sequence[str], value: Column, sample_keys: Sequence[str]
    ) -> DataFrame:
        # Average per sample key first, so a frequently reported order or one large market cannot dominate a baseline.
        samples = df.groupBy(*keys, *sample_keys).agg(F.avg(value).alias("vote"))
        median = F.percentile_approx("vote", 0.5, 1_000)
        medians = samples.groupBy(*keys).agg(
            median.alias("norm"), F.count("*").alias("votes")
        )
        return stage(
            medians.filter(F.col("votes") >= thresholds.min_orders).drop("votes")
        )

    def subtract_baseline(
        df: DataFrame, baselines: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        joined = null_safe_join(df, baselines, keys, how)
        return joined.withColumn(
            "residual", F.expr("residual - coalesce(norm, 0)")
        ).drop("norm")

    residual = F.col("residual")
    item_day_keys = ["type_id", "report_day"]
    df = states.withColumn("residual", F.log("price"))
    df = subtract_baseline(
        df,
        compute_baselines(df, ["type_id"], residual, ["order_id"]),
        ["type_id"],
        "inner",
    )
    df = subtract_baseline(
        df,
        compute_baselines(df, item_day_keys, residual, ["system_id"]),
        item_day_keys,
        "left",
    )
    # Discard extreme premiums so that scams cannot set a market's baseline by outnumbering legitimate orders.
    premiums = compute_baselines(df, _SIDE_KEYS, residual, ["order_id"]).filter(
        F.abs("norm") < math.log(thresholds.order_ratio)
    )
    df = subtract_baseline(df, premiums, _SIDE_KEYS, "left")
    deviation = F.greatest(
        _MAD_TO_DEVIATION * F.col("norm"), F.lit(thresholds.min_deviation)
    )
    item_mads = compute_baselines(df, ["type_id"], F.abs(residual), ["order_id"])
    return df.join(item_mads, "type_id").withColumn("deviation", deviation).drop("norm")


def _detect_outlier_orders(orders: DataFrame, thresholds: Thresholds) -> DataFrame:
    finding_type = F.when((F.col("residual") > 0) == is_buy(), "bait_offer").otherwise(
        "price_trap"
    )
    score = _price_score(thresholds.order_deviations, thresholds.order_ratio)
    return _to_price_findings(
        orders.filter("vol_remain > 0"), finding_type, F.col("order_id"), score
    )


def _detect_price_pushes(orders: DataFrame, thresholds: Thresholds) -> DataFrame:
    score = _price_score(thresholds.push_deviations, thresholds.push_ratio)
    direction = F.when(score >= 1, F.signum("residual")).alias("direction")
    by_direction = orders.filter("vol_remain > 0").groupBy(
        *_SIDE_KEYS, "report_day", "deviation", direction
    )
    by_direction = by_direction.agg(
        F.avg("residual").alias("residual"),
        F.exp(F.avg(F.log("price"))).alias("price"),
        F.count("*").alias("orders"),
    )
    by_direction = by_direction.withColumn(
        "all_orders",
        F.sum("orders").over(Window.partitionBy(*_SIDE_KEYS, "report_day")),
    )
    majority_groups = by_direction.filter(
        (F.col("orders") >= thresholds.min_orders)
        & (2 * F.col("orders") > F.col("all_orders"))
    )
    return _to_price_findings(majority_groups, F.lit("price_push"), F.lit(None), score)


def _detect_cornering(orders: DataFrame, thresholds: Thresholds) -> DataFrame:
    daily_totals = orders.filter(is_sell()).groupBy(*_SIDE_KEYS, "report_day")
    daily_totals = daily_totals.agg(
        F.sum("taken").alias("taken"),
        (F.sum("taken") + F.sum("vol_remain")).alias("supply"),
        F.count_if(F.col("taken") > 0).alias("orders_hit"),
    )
    side_window = Window.partitionBy(_SIDE_KEYS)
    with_baselines = daily_totals.withColumns(
        {
            "days": F.count("*").over(side_window),
            "usual_supply": F.median("supply").over(side_window),
            "usual_taken": F.median("taken").over(side_window),
        }
    )
    volume_threshold = F.greatest(
        thresholds.cornered_share * F.greatest("supply", "usual_supply"),
        thresholds.cornered_turnover * F.col("usual_taken"),
    )
    candidates = with_baselines.filter(
        (F.col("days") >= thresholds.min_days)
        & (F.col("orders_hit") >= thresholds.min_orders)
    )
    score = F.try_divide(F.col("taken"), volume_threshold)
    return _to_findings(
        candidates,
        F.lit("cornering"),
        F.lit(None),
        F.col("taken"),
        F.col("usual_taken"),
        score,
    )


def _price_score(deviations: float, ratio: float) -> Column:
    return F.abs("residual") / F.greatest(
        deviations * F.col("deviation"), F.lit(math.log(ratio))
    )


def _to_price_findings(
    df: DataFrame, finding_type: Column, order_id: Column, score: Column
) -> DataFrame:
    return _to_findings(
        df,
        finding_type,
        order_id,
        F.col("price"),
        F.col("price") / F.exp("residual"),
        score,
    )


def _to_findings(
    df: DataFrame,
    finding_type: Column,
    order_id: Column,
    observed: Column,
    expected: Column,
    score: Column,
) -> DataFrame:
    return df.select(
        finding_type.alias("finding"),
        *_SIDE_KEYS,
        "report_day",
        order_id.cast("BIGINT").alias("order_id"),
        observed.cast("DOUBLE").alias("observed"),
        expected.alias("expected"),
        score.alias("score"),
    ).filter("score >= 1")

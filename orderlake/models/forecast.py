"""Forecast each item's next daily sell price.

A forecast blends the last price with a trend line fitted to all earlier log prices. The trend's discount factor
and blend weight are selected for each day using the errors on all preceding days, so no data leaks into a
forecast from its own day or later.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlake.functions.prices import is_valid_offer, is_sell, all_not_null
from orderlake.functions.times import day_of
from orderlake.operators.joins import null_safe_join
from orderlake.operators.ordered import detect_hot_keys, lower_medians
from orderlake.sources.scratch import materialize

# Hyperparameter grid: the fraction of its weight that a price retains per day, and the trend's blend weight.
DAILY_DISCOUNT_FACTORS = [0.6, 0.8, 0.9, 1.0]
TREND_WEIGHTS = [0.0, 0.25, 0.5, 0.75, 1.0]

# Report count at which a day gets half of the maximum weight.
HALF_WEIGHT_REPORTS = 3
# Ridge penalty, in squared days, that shrinks the slope when points are few or close together.
SLOPE_PENALTY = 40.0
# Log price differences above this threshold are treated as typos or scams.
LOG_JUMP_THRESHOLD = math.log(4.5)

# Number of log price bands per jump threshold. A trend is fitted to the bands within one threshold of its anchor.
_BANDS_PER_JUMP = 2
# Discounted sums are rescaled after this many days to keep the weights from overflowing.
_EPOCH_DAYS = 365


def compute_daily_prices(reports: DataFrame) -> DataFrame:
    """Return the median ``price`` and the count of distinct sell reports per item and ``price_day``."""
    item_day_keys = ["type_id", "price_day"]
    dated = reports.withColumn("price_day", day_of(F.col("reported_at")))
    sells = dated.filter(
        is_sell() & is_valid_offer("vol_remain") & all_not_null(*item_day_keys)
    )
    deduplicated = sells.select("report_id", *item_day_keys, "price").distinct()
    medians = lower_medians(
        deduplicated, item_day_keys, "price", detect_hot_keys(dated, item_day_keys)
    )
    return medians.withColumnsRenamed({"total_rows": "reports", "median": "price"})


def backtest(prices: DataFrame, days: int = 7) -> DataFrame:
    """Return forecast, actual and previous prices for the last ``days`` days of ``compute_daily_prices`` output."""
    prices = materialize(prices)
    first_test_day = prices.agg(F.date_sub(F.max("price_day"), days - 1)).scalar()
    test_forecasts = _compute_forecasts(prices).filter(
        F.col("price_day") >= first_test_day
    )
    return test_forecasts.withColumnRenamed("price", "actual_price")


def forecast_next_day(prices: DataFrame) -> DataFrame:
    """Forecast each item's price for the day after the latest date in the ``compute_daily_prices`` output."""
    prices = materialize(prices)
    next_day = prices.agg(F.date_add(F.max("price_day"), 1)).scalar()
    future_rows = prices.select("type_id").distinct().withColumn("price_day", next_day)
    return (
        _compute_forecasts(prices.unionByName(future_rows, allowMissingColumns=True))
        .filter("price IS NULL")
        .drop("price")
    )


def _compute_forecasts(prices: DataFrame) -> DataFrame:
    candidates = materialize(_fit_trend_lines(prices)).withColumn(
        "share", F.explode(F.lit(TREND_WEIGHTS))
    )
    last_log = F.log("previous_price")
    blended_log = F.col("anchor") + F.col("share") * F.col("trend_step")
    # Outlier prices often stay listed, so clamp the forecast to within one jump threshold of the last price.
    candidates = candidates.withColumn(
        "forecast",
        F.greatest(
            last_log - LOG_JUMP_THRESHOLD,
            F.least(blended_log, last_log + LOG_JUMP_THRESHOLD),
        ),
    )

    param_columns = ["share", "discount"]
    errors = candidates.groupBy("price_day", *param_columns)
    errors = errors.agg(F.sum(F.abs(F.col("forecast") - F.log("price"))).alias("error"))
    prior_days_window = (
        Window.partitionBy(param_columns)
        .orderBy("price_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Cast to decimal so that floating-point summation order does not affect tie-breaking.
    cumulative_errors = errors.withColumn(
        "past_error", F.sum("error").over(prior_days_window).cast("DECIMAL(30,6)")
    )
    best_params = cumulative_errors.groupBy("price_day").agg(
        F.min(F.struct("past_error", *param_columns)).alias("best")
    )
    best_forecasts = null_safe_join(
        candidates,
        best_params.select("price_day", "best.*"),
        ["price_day", *param_columns],
    )
    return best_forecasts.select(
        "type_id",
        "price_day",
        "price",
        "previous_price",
        F.exp("forecast").alias("forecast_price"),
    )


def _fit_trend_lines(prices: DataFrame) -> DataFrame:
    """Return the ``anchor`` log price and its offset to the trend line (``trend_step``) per item, day and discount."""
    item_window = Window.partitionBy("type_id").orderBy("price_day")
    day = F.unix_date("price_day")
    daily_points = prices.withColumns(
        {
            "x": (day - F.min(day).over(item_window)).cast("DOUBLE"),
            "y": F.log("price"),
            "previous_price": F.lag("price").over(item_window),
            "previous_day": F.lag(day).over(item_window),
            "anchor": _anchor(item_window),
        }
    )
    # Each day contributes to the fits of the bands near its price, and is forecast from the fit of its anchor's band.
    price_band, anchor_band = (
        F.floor(F.col(name) * _BANDS_PER_JUMP / LOG_JUMP_THRESHOLD)
        for name in ("y", "anchor")
    )
    nearby_bands = F.array(
        *(
            price_band + offset
            for offset in range(-_BANDS_PER_JUMP, _BANDS_PER_JUMP + 1)
        )
    )
    series = daily_points.withColumn(
        "band", F.explode(F.array_union(nearby_bands, F.array(anchor_band)))
    )
    series = series.withColumn("discount", F.explode(F.lit(DAILY_DISCOUNT_FACTORS)))

    x, y = F.col("x"), F.col("y")
    weight = F.when(
        F.array_contains(nearby_bands, F.col("band")),
        F.col("reports") / (F.col("reports") + HALF_WEIGHT_REPORTS),
    )
    factors = {"total": 1, "sum_x": x, "sum_y": y, "sum_xx": x * x, "sum_xy": x * y}
    terms = {name: weight * factor for name, factor in factors.items()}
    total_weight, sum_x, sum_y, sum_xx, sum_xy = map(F.col, terms)
    mean_x = F.try_divide(sum_x, total_weight)
    mean_y = F.try_divide(sum_y, total_weight)
    slope = (sum_xy - sum_x * mean_y) / (sum_xx - sum_x * mean_x + SLOPE_PENALTY)
    trend_step = F.coalesce(
        mean_y + slope * (x - mean_x) - F.col("anchor"), F.lit(0.0)
    ).alias("trend_step")
    trend_lines = _with_discounted_sums(
        series, ["type_id", "band", "discount"], terms
    ).filter(F.col("band") == anchor_band)
    return trend_lines.select(
        "type_id",
        "price_day",
        "price",
        "previous_price",
        "anchor",
        "discount",
        trend_step,
    )


def _with_discounted_sums(
    series: DataFrame, keys: list[str], terms: Mapping[str, Column]
) -> DataFrame:
    """Add the sum of each term over all earlier days, discounted to the row's ``previous_day``.

    These are running sums of terms that are scaled to the start of their epoch, plus a total for each past epoch.
    """
    day = F.unix_date("price_day")
    series = series.withColumn("epoch", day - F.pmod(day, F.lit(_EPOCH_DAYS)))
    sums = {
        name: F.sum(term * F.pow("discount", F.col("epoch") - day))
        for name, term in terms.items()
    }
    epoch_window = Window.partitionBy(*keys, "epoch")
    prior_days_window = epoch_window.orderBy("price_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_epochs_window = (
        Window.partitionBy(keys)
        .orderBy("epoch")
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def sum_terms_over(window: WindowSpec) -> Column:
        return F.struct(
            "epoch", *(total.over(window).alias(name) for name, total in sums.items())
        )

    def sum_discounted_parts(name: str) -> Column:
        scaled = f"part.{name} * pow(discount, previous_day - part.epoch)"
        return F.expr(
            f"aggregate(parts, 0D, (so_far, part) -> so_far + coalesce({scaled}, 0))"
        )

    series = series.withColumns(
        {
            "running": sum_terms_over(prior_days_window),
            "whole": sum_terms_over(epoch_window),
        }
    )
    series = series.withColumn(
        "parts",
        F.array_append(
            F.collect_set("whole").over(prior_epochs_window), F.col("running")
        ),
    )
    return series.withColumns({name: sum_discounted_parts(name) for name in terms})


def _anchor(item_window: WindowSpec) -> Column:
    """Return the last log price, or the weighted median of all earlier ones if the last is an isolated outlier."""
    log_price = F.log("price")
    prior_days_window = item_window.rowsBetween(Window.unboundedPreceding, -1)
    last = F.lag(log_price).over(item_window)
    second_last = F.lag(log_price, 2).over(item_window)
    # An odd total weight prevents the median from interpolating between two prices.
    weight = 2 * F.coalesce("reports", F.lit(0)) + (
        F.row_number().over(item_window) == 1
    ).cast("INT")
    median = F.percentile(log_price, 0.5, weight).over(prior_days_window)
    return F.when(
        (F.abs(last - second_last) > LOG_JUMP_THRESHOLD)
        & (F.abs(last - median) > LOG_JUMP_THRESHOLD),
        median,
    ).otherwise(last)

"""Estimation and prediction queries. Most predictions use holdout data so that they can be evaluated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.prices import all_not_null
from orderlake.models import (
    assortment,
    fair_price,
    forecast,
    manipulation,
    order_fill,
    order_price,
    price_levels,
    waiting_times,
)
from orderlake.operators.books import filter_valid_offers
from orderlake.queries import shared_sql as sql
from orderlake.sources.dataset import read_input
from orderlake.sources.scratch import materialize

HOLDOUT_MODULUS = 5


def clipped_fair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a fair price per item and side by sigma clipping offers until no outliers remain."""
    return fair_price.sigma_clip_prices(read_input(spark, data_dir, "stored_orders"))


def system_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each system's relative price level, controlling for its item mix."""
    return price_levels.estimate_system_price_levels(
        read_input(spark, data_dir, "stored_orders")
    )


def order_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual prices for a 20% holdout of the stored offers, training on the rest."""
    offers = filter_valid_offers(read_input(spark, data_dir, "stored_orders"))
    model = order_price.fit_price_model(offers.filter(~_is_held_out("id")))
    return model.predict(offers.filter(_is_held_out("id"))).select(
        "id", "type_id", "price", "predicted_price"
    )


def daily_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's forecast and actual daily sell price for the last week of the feed."""
    return forecast.backtest(
        forecast.compute_daily_prices(read_input(spark, data_dir, "order_reports"))
    )


# Covers every output column except the forecast.
LAST_WEEK_PRICES_SQL = f"""
SELECT type_id, reported_at::DATE AS price_day, quantile_disc(price, 0.5) AS actual_price,
       lag(actual_price) OVER (PARTITION BY type_id ORDER BY price_day) AS previous_price
FROM ({sql.REPORTED_OFFERS}) WHERE bid = 0 AND reported_at IS NOT NULL GROUP BY type_id, price_day
QUALIFY previous_price IS NOT NULL AND price_day >= max(price_day) OVER () - 6
"""


def price_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each item's sell price for the day after the feed ends, using the backtested method."""
    return forecast.forecast_next_day(
        forecast.compute_daily_prices(read_input(spark, data_dir, "order_reports"))
    )


def order_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted fill probability and observed outcome for a 20% holdout of the orders."""
    first_reports = order_fill.label_first_reports(
        read_input(spark, data_dir, "order_reports")
    )
    return order_fill.predict_fill_probabilities(
        first_reports, _is_held_out("order_id")
    ).filter(all_not_null("traded"))


# Covers every output column except the probability.
HELD_OUT_TRADES_SQL = f"""
WITH used AS (
    FROM order_reports WHERE bid IN (0, 1) AND price > 0 AND vol_remain >= 0 AND type_id IS NOT NULL
        AND reported_at IS NOT NULL AND order_id % {HOLDOUT_MODULUS} = 0
), firsts AS (FROM used QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reported_at, report_id) = 1)
SELECT order_id, bool_or(used.vol_remain < firsts.vol_remain) AS traded
FROM firsts JOIN used USING (order_id) WHERE used.reported_at > firsts.reported_at GROUP BY order_id
"""


def manipulation_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suspected bait or trap orders, and market days with suspected price pushes or cornering."""
    return manipulation.detect_manipulation(
        read_input(spark, data_dir, "order_reports")
    )


def time_to_first_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier curves of time to first trade per region and side, accounting for censored orders."""
    return waiting_times.estimate_survival_curves(
        waiting_times.compute_wait_times(read_input(spark, data_dir, "order_reports"))
    )


TIME_TO_FIRST_TRADE_SQL = """
WITH used AS (
    FROM order_reports WHERE bid IN (0, 1) AND vol_remain >= 0
        AND order_id IS NOT NULL AND region_id IS NOT NULL AND reported_at IS NOT NULL
), firsts AS (
    FROM used QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reported_at, report_id) = 1
), waits AS (
    SELECT firsts.region_id, firsts.bid, min(used.reported_at) FILTER (used.vol_remain < firsts.vol_remain) AS trade,
           epoch_us(coalesce(trade, max(used.reported_at))) - epoch_us(firsts.reported_at) AS micros
    FROM firsts JOIN used USING (order_id) WHERE used.reported_at > firsts.reported_at AND firsts.vol_remain > 0
    GROUP BY order_id, firsts.region_id, firsts.bid, firsts.reported_at
), steps AS (
    SELECT region_id, bid, wait_hours,
           (sum(count(*)) OVER (PARTITION BY region_id, bid ORDER BY wait_hours DESC))::BIGINT AS at_risk,
           count(trade) AS traded, count(*) - count(trade) AS censored
    FROM (SELECT *, (micros + 3599999999) // 3600000000 AS wait_hours FROM waits) GROUP BY region_id, bid, wait_hours
)
SELECT *, product(1 - traded / at_risk) OVER (PARTITION BY region_id, bid ORDER BY wait_hours) AS untraded_share
FROM steps
"""


def stock_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new items per system from the training listings; ``hit`` flags a match in the holdout set."""
    listings = materialize(
        assortment.get_listings(read_input(spark, data_dir, "stored_orders"))
    )
    is_held_out = _is_held_out("first_id")
    recommendations = assortment.recommend(listings.filter(~is_held_out))
    scored = recommendations.join(
        listings.filter(is_held_out), assortment.LISTING_KEYS, "left"
    )
    return scored.select(
        *recommendations.columns, all_not_null("first_id").alias("hit")
    )


def _is_held_out(id_column: str) -> Column:
    return F.col(id_column) % HOLDOUT_MODULUS == 0

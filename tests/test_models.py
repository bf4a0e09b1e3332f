import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean, median_low, pstdev

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake.models import fair_price, forecast, manipulation, order_fill, order_price
from orderlake.queries import models, shared_sql
from orderlake.sources.dataset import read_input
from tests.builders import at, orders, reports, collect_sorted_rows
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def mean_absolute_log_error(pairs):
    return fmean(
        abs(math.log(predicted) - math.log(actual)) for predicted, actual in pairs
    )


def clip_group_reference(offers):
    retained, rounds = offers, 0
    while len({price for price, _ in retained}) > 1:
        log_prices = [math.log(price) for price, _ in retained]
        mean, threshold = fmean(log_prices), 2.7 * pstdev(log_prices)
        inliers = [
            offer
            for offer, log_price in zip(retained, log_prices)
            if abs(log_price - mean) <= threshold
        ]
        if len(inliers) == len(retained):
            break
        retained, rounds = inliers, rounds + 1
    mean_price = float(sum(price * volume for price, volume in retained)) / sum(
        volume for _, volume in retained
    )
    return (
        len(offers),
        len(retained),
        rounds,
        min(retained)[0],
        max(retained)[0],
        mean_price,
    )


def test_sigma_clipping_matches_per_group_reference(spark, data_dir):
    groups = group_by_key(
        run_sql(
            data_dir,
            f"SELECT (type_id, bid), (price, volume) FROM ({shared_sql.OFFERS})",
        )
    )
    expected = [(*key, *clip_group_reference(offers)) for key, offers in groups.items()]
    assert_same_rows(models.clipped_fair_price(spark, data_dir), expected)
    aggregation_path_df = fair_price.sigma_clip_prices(
        read_input(spark, data_dir, "stored_orders"), levels_per_task=5
    )
    assert_same_rows(aggregation_path_df, expected)


@pytest.mark.parametrize("levels_per_task", [0, 100])
def test_sigma_clipping_iterates_until_convergence(spark, levels_per_task):
    prices = ["1000000.00"] * 40 + [
        f"{1_000_000 + 4**step / 100:.2f}" for step in range(11)
    ]
    result_df = fair_price.sigma_clip_prices(
        orders(spark, *({"price": price} for price in prices)), 2.7, levels_per_task
    )
    assert collect_sorted_rows(
        result_df, "order_count", "kept_count", "rounds", "fair_price"
    ) == [(51, 40, 11, 1e6)]


def test_price_levels_match_alternating_least_squares_reference(spark, data_dir):
    asks = run_sql(
        data_dir,
        f"""SELECT system_id, type_id, ln(min(price)::DOUBLE) FROM ({shared_sql.OFFERS}) WHERE bid = 0
        GROUP BY system_id, type_id QUALIFY count(*) OVER (PARTITION BY type_id) > 1""",
    )

    def mean_by_key(pairs):
        return {key: fmean(values) for key, values in group_by_key(pairs).items()}

    system_effects = defaultdict(float)
    for _ in range(20):
        item_effects = mean_by_key(
            (item, log_price - system_effects[system])
            for system, item, log_price in asks
        )
        system_effects = mean_by_key(
            (system, log_price - item_effects[item]) for system, item, log_price in asks
        )
    counts = Counter(system for system, *_ in asks)
    mean_effect = fmean(system_effects.values())
    expected = [
        (system, counts[system], math.exp(effect - mean_effect))
        for system, effect in system_effects.items()
    ]
    assert_same_rows(
        models.system_price_levels(spark, data_dir), expected, tolerance=1e-10
    )


def test_price_model_beats_item_median_baseline_on_holdout(spark, medium_data):
    offers = run_sql(
        medium_data, f"SELECT id, type_id, price FROM ({shared_sql.OFFERS})"
    )
    train_prices = group_by_key(
        (type_id, price) for order_id, type_id, price in offers if order_id % 5
    )
    predictions = models.order_price_model(spark, medium_data).collect()
    assert sorted(row[:3] for row in predictions) == sorted(
        offer for offer in offers if offer[0] % 5 == 0
    )
    known_item_rows = [row for row in predictions if row.type_id in train_prices]
    baseline = mean_absolute_log_error(
        (median_low(train_prices[row.type_id]), row.price) for row in known_item_rows
    )
    assert (
        mean_absolute_log_error(
            (row.predicted_price, row.price) for row in known_item_rows
        )
        < 0.7 * baseline
    )


def test_price_model_handles_unseen_items_and_ignores_asking_prices(spark):
    model = order_price.fit_price_model(
        orders(spark, {"price": 10}, {"type_id": 2, "price": 1_000})
    )
    test_df = orders(
        spark,
        {"price": 1},
        {"price": 999},
        {"type_id": 3, "region_id": 9, "system_id": 9},
    )
    assert_same_rows(
        model.predict(test_df).select("id", "predicted_price"),
        [(1, 10.0), (2, 10.0), (3, 100.0)],
    )


def test_forecast_covers_last_week_with_positive_prices(spark, data_dir):
    forecast_df = models.daily_price_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_price"), data_dir, models.LAST_WEEK_PRICES_SQL
    )
    assert all(0 < row.forecast_price < math.inf for row in forecast_df.collect())


def test_forecast_beats_naive_baseline(spark, large_data):
    forecasts = models.daily_price_forecast(spark, large_data).collect()
    baseline = mean_absolute_log_error(
        (row.previous_price, row.actual_price) for row in forecasts
    )
    assert (
        mean_absolute_log_error(
            (row.forecast_price, row.actual_price) for row in forecasts
        )
        < baseline
    )


def test_forecast_error_stays_near_naive_baseline_on_limited_data(spark, medium_data):
    forecasts = models.daily_price_forecast(spark, medium_data).collect()
    baseline = mean_absolute_log_error(
        (row.previous_price, row.actual_price) for row in forecasts
    )
    assert (
        mean_absolute_log_error(
            (row.forecast_price, row.actual_price) for row in forecasts
        )
        <= 1.05 * baseline
    )


def test_trend_lines_use_all_prior_prices_in_multi_year_history(spark):
    days = np.array([*range(0, 3_000, 11), *range(3_000, 3_400)])
    log_prices = 3 + days / 9_000 + 0.1 * np.sin(days)
    counts = 1 + days % 5
    rows = [
        (1, at(days=int(day)).date(), math.exp(y), int(n))
        for day, y, n in zip(days, log_prices, counts)
    ]
    prices_df = spark.createDataFrame(
        rows, "type_id BIGINT, price_day DATE, price DOUBLE, reports BIGINT"
    )
    trend_lines = collect_sorted_rows(
        forecast._fit_trend_lines(prices_df), "price_day", "discount", "trend_step"
    )
    assert len(trend_lines) == (len(days) - 1) * len(forecast.DAILY_DISCOUNT_FACTORS)
    for price_day, discount, trend_step in trend_lines:
        x = days - (price_day - at().date()).days
        x, y, n = x[x < 0], log_prices[x < 0], counts[x < 0]
        weights = discount ** (x[-1] - x) * n / (n + forecast.HALF_WEIGHT_REPORTS)
        mean_x = np.average(x, weights=weights)
        mean_y = np.average(y, weights=weights)
        slope = (
            weights
            @ ((x - mean_x) * y)
            / (weights @ (x - mean_x) ** 2 + forecast.SLOPE_PENALTY)
        )
        assert trend_step == pytest.approx(mean_y - slope * mean_x - y[-1], abs=1e-8)


def test_backtest_has_no_lookahead_bias(spark, medium_data):
    prices_df = forecast.compute_daily_prices(
        read_input(spark, medium_data, "order_reports")
    )
    day = prices_df.agg(F.max("price_day")).first()[0] - timedelta(days=3)
    backtest_df = forecast.backtest(prices_df).where(F.col("price_day") == day)
    expected = dict(
        collect_sorted_rows(
            forecast.forecast_next_day(prices_df.where(F.col("price_day") < day)),
            "type_id",
            "forecast_price",
        )
    )
    actual = collect_sorted_rows(backtest_df, "type_id", "forecast_price")
    assert actual and all(
        price == pytest.approx(expected[type_id], rel=1e-9) for type_id, price in actual
    )


def test_fill_model_labels_every_holdout_order_with_later_report(spark, data_dir):
    predictions_df = models.order_fill_model(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("probability"), data_dir, models.HELD_OUT_TRADES_SQL
    )
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())


def test_fill_model_roc_auc_exceeds_threshold(spark, large_data):
    predictions_pdf = pd.DataFrame(
        collect_sorted_rows(models.order_fill_model(spark, large_data)),
        columns=["id", "traded", "chance"],
    )
    mean_rank = predictions_pdf.chance.rank()[predictions_pdf.traded].mean()
    traded_count = predictions_pdf.traded.sum()
    assert (mean_rank - (traded_count + 1) / 2) / (
        len(predictions_pdf) - traded_count
    ) > 0.7


def test_fill_model_has_no_holdout_label_leakage(spark, small_data):
    reports_df = read_input(spark, small_data, "order_reports")
    is_holdout = F.col("order_id") % 5 == 0
    labeled_df = order_fill.label_first_reports(reports_df)
    masked_df = labeled_df.withColumn("traded", F.when(~is_holdout, F.col("traded")))
    expected = collect_sorted_rows(
        order_fill.predict_fill_probabilities(labeled_df, is_holdout),
        "order_id",
        "probability",
    )
    assert_same_rows(
        order_fill.predict_fill_probabilities(masked_df, is_holdout).drop("traded"),
        expected,
        tolerance=1e-6,
    )


def test_detects_injected_manipulation_and_ignores_market_wide_price_rise(spark):
    rng, report_rows = random.Random(4), []
    for day in range(10):
        for order_id in range(40):
            system_id = order_id // 5
            price = (
                100
                * (1.8 if day >= 8 else 1)
                * (1 + system_id / 20)
                * rng.uniform(0.98, 1.02)
            )
            price *= (
                1.7
                if (system_id, day) == (2, 4)
                else {(1, 3): 0.1, (6, 5): 100}.get((order_id, day), 1)
            )
            volume = 5 if system_id == 3 and day >= 7 else 1_000 - 10 * day
            base_fields = {
                "order_id": order_id,
                "system_id": system_id,
                "reported_at": at(days=day),
            }
            report_rows.append({**base_fields, "price": price, "vol_remain": volume})
    findings_df = manipulation.detect_manipulation(
        reports(spark, *report_rows)
    ).withColumn("day", F.dayofmonth("report_day") - 1)
    assert collect_sorted_rows(
        findings_df, "finding", "system_id", "day", "order_id"
    ) == [
        ("bait_offer", 0, 3, 1),
        ("cornering", 3, 7, None),
        ("price_push", 2, 4, None),
        ("price_trap", 1, 5, 6),
    ]


def test_manipulation_findings_are_rare_and_unique(spark, data_dir):
    findings = models.manipulation_detection(spark, data_dir).collect()
    assert (
        0 < len(findings) < 0.05 * read_input(spark, data_dir, "order_reports").count()
    )
    assert len({row[:7] for row in findings}) == len(findings)

"""Tests for price indexes, item correlations and wait times against hand-calculated values."""

import pytest

from orderlake.models import waiting_times
from orderlake.operators import price_series
from orderlake.queries.history import PRICE_COMOVEMENT_SQL
from orderlake.sources.dataset import read_input
from tests.builders import at, reports, collect_sorted_rows
from tests.comparison import assert_matches_sql


def create_daily_prices_df(spark, prices_by_item):
    """Build daily prices from one report per item per day, skipping days without a price."""
    report_rows = [
        {"type_id": type_id, "price": price, "reported_at": at(days=day)}
        for type_id, prices in prices_by_item.items()
        for day, price in enumerate(prices)
        if price
    ]
    return price_series.compute_daily_prices(reports(spark, *report_rows))


def test_daily_price_is_lower_median_of_distinct_sell_offers(spark):
    duplicates = [{"report_id": 99, "price": 9}] * 3
    reports_df = reports(
        spark,
        {"price": 1},
        {"price": 2},
        {"price": 8},
        *duplicates,
        {"price": 9, "bid": 1},
    )
    assert collect_sorted_rows(
        price_series.compute_daily_prices(reports_df), "price", "price_before"
    ) == [(2, None)]


def test_chained_index_uses_matched_items_and_forward_fills_gaps(spark):
    prices_df = create_daily_prices_df(
        spark, {1: [1, 3, None, 5], 2: [3, 4], 3: [1, 3.01], 4: [1, 2]}
    )
    groups_df = spark.createDataFrame(
        [(1, 7), (2, 7), (3, 8), (4, None)], "type_id BIGINT, group_id BIGINT"
    )
    index_rows = collect_sorted_rows(
        price_series.compute_chained_index(prices_df, groups_df)
    )
    doubling_index = [(0, 1, 100), (2, 2, 200), (0, 1, 200), (0, 1, 200)]
    assert [row[0] for row in index_rows] == [None] * 4 + [7] * 4 + [8] * 2
    assert [row[2:] for row in index_rows] == [
        pytest.approx(row) for row in doubling_index * 2 + [(0, 1, 100)] * 2
    ]


def test_correlations_require_seven_returns_with_nonzero_variance_and_break_ties_by_id(
    spark,
):
    alternating = [1, 2] * 4
    constant_growth = [2**day for day in range(8)]
    series = {
        1: alternating,
        2: [7, 14] * 4,
        3: [3, 6] * 4,
        4: alternating[::-1],
        5: constant_growth,
        6: alternating[:7],
    }
    correlations = collect_sorted_rows(
        price_series.find_top_correlated_items(create_daily_prices_df(spark, series))
    )
    assert {row[0] for row in correlations} == {1, 2, 3, 4}
    assert [row[1:] for row in correlations if row[0] == 1] == [
        pytest.approx(row) for row in [(1, 2, 7, 1), (2, 3, 7, 1), (3, 4, 7, -1)]
    ]


def test_blockwise_correlations_match_all_pairs_reference(spark, medium_data):
    prices_df = price_series.compute_daily_prices(
        read_input(spark, medium_data, "order_reports")
    )
    assert_matches_sql(
        price_series.find_top_correlated_items(prices_df, block_items=8),
        medium_data,
        PRICE_COMOVEMENT_SQL,
    )


def test_untraded_orders_are_right_censored_at_last_report(spark):
    reports_df = reports(
        spark,
        *({"order_id": order_id} for order_id in (1, 2, 3, 4, 5)),
        {"order_id": 1, "vol_remain": 9, "reported_at": at(hours=1), "region_id": 2},
        {"order_id": 1, "vol_remain": 8, "reported_at": at(hours=9)},
        {"order_id": 2, "vol_remain": 11, "reported_at": at(hours=1, microseconds=1)},
        {"order_id": 3, "vol_remain": 0, "reported_at": at(hours=2)},
        {"order_id": 4, "vol_remain": 1, "reported_at": at(hours=5)},
        {"order_id": 5, "vol_remain": 1},
        {"order_id": 6, "vol_remain": 0},
        {"order_id": 6, "vol_remain": 0, "reported_at": at(hours=1)},
    )
    assert collect_sorted_rows(
        waiting_times.estimate_survival_curves(
            waiting_times.compute_wait_times(reports_df.union(reports_df))
        )
    ) == [
        (1, 0, 1, 4, 1, 0, 0.75),
        (1, 0, 2, 3, 1, 1, pytest.approx(0.5)),
        (1, 0, 5, 1, 1, 0, 0.0),
    ]

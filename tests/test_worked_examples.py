"""Edge-case tests for each query, with hand-computed expected results."""

from decimal import Decimal

import pytest

from orderlake.queries import books, history, quality, trades
from tests.builders import at, orders, reports, collect_sorted_rows


def day(offset):
    return at(days=offset).date()


@pytest.fixture
def on_orders(spark, tmp_path):
    def run_query(query, *rows):
        orders(spark, *rows).coalesce(1).write.parquet(
            str(tmp_path / "stored_orders.parquet")
        )
        return query(spark, str(tmp_path))

    return run_query


@pytest.fixture
def on_reports(spark, tmp_path):
    def run_query(query, *rows):
        reports(spark, *rows).coalesce(1).write.parquet(
            str(tmp_path / "order_reports.parquet")
        )
        return query(spark, str(tmp_path))

    return run_query


def test_daily_open_book_excludes_orders_expiring_at_midnight(on_reports):
    book_df = on_reports(
        history.daily_open_book,
        {
            "order_id": 1,
            "price": 3,
            "vol_remain": 1,
            "issued_at": at(),
            "duration_days": 2,
        },
        {
            "order_id": 2,
            "price": 4,
            "vol_remain": 20,
            "issued_at": at(microseconds=1),
            "duration_days": 2,
        },
        {"order_id": 3, "price": 5, "vol_remain": 300},
        {"order_id": 4, "price": 6, "vol_remain": 4_000, "reported_at": at(days=1)},
        {"order_id": 4, "price": 6, "vol_remain": 0, "reported_at": at(days=3)},
    )
    assert collect_sorted_rows(
        book_df, "book_day", "order_count", "total_volume", "best_price"
    ) == [
        (day(0), 3, 321, 3),
        (day(1), 3, 4_320, 4),
        (day(3), 1, 300, 5),
    ]


def test_seven_day_moving_average_skips_gaps_and_looks_back_six_days(on_reports):
    prices = [(0, 9), (0, 4), (0.25, 7), (0.5, 1), (0.75, 2), (6, 10), (7, 20), (20, 8)]
    candles_df = on_reports(
        history.daily_price_candles,
        *({"reported_at": at(days=d), "price": p} for d, p in prices),
    )
    assert collect_sorted_rows(candles_df.drop("region_id", "type_id", "bid")) == [
        (day(0), 4, 4, 7, 1, 2, None, 2.0),
        (day(6), 1, 10, 10, 10, 10, 2, 6.0),
        (day(7), 1, 20, 20, 20, 20, 10, 15.0),
        (day(20), 1, 8, 8, 8, 8, 20, 8.0),
    ]


def test_volume_decrease_infers_trade_at_earlier_price_on_later_day(on_reports):
    observations = [(0, 5, 10), (24, 9, 1), (24, 6, 7), (25, 8, 9), (26, 99, 0)]
    rows = (
        {"reported_at": at(hours=hour), "price": price, "vol_remain": vol_remain}
        for hour, price, vol_remain in observations
    )
    trades_df = on_reports(history.inferred_trades, *rows)
    assert collect_sorted_rows(
        trades_df, "trade_day", "trade_count", "units", "turnover", "avg_price"
    ) == [(day(1), 2, 12, 87, 7.25)]


def test_order_expiring_at_global_max_report_time_is_expired(on_reports):
    lifecycles_df = on_reports(
        history.order_lifecycles,
        {"price": 5},
        {"price": 4},
        {
            "price": 5,
            "vol_remain": 0,
            "reported_at": at(days=1),
            "issued_at": at(),
            "duration_days": 1,
        },
        {"order_id": 2, "issued_at": at(), "duration_days": 1},
        {"order_id": 3, "price": 7},
        {
            "order_id": 3,
            "price": 7,
            "vol_remain": 15,
            "issued_at": at(seconds=1),
            "duration_days": 1,
        },
    )
    assert collect_sorted_rows(lifecycles_df) == [
        (1, 3, at(), at(days=1), 5, 5, 2, 10, "filled"),
        (2, 1, at(), at(), 5, 5, 0, 0, "expired"),
        (3, 2, at(), at(), 7, 7, 0, 0, "open"),
    ]


def test_undercut_requires_different_order_at_strictly_better_price(on_reports):
    observations = [
        (0, 0, 1, 9),
        (0, 1, 1, 8),
        (0, 2, 2, 8),
        (0, 900, 4, 7),
        (0, 900, 3, 7),
        (1, 0, 5, 2),
        (1, 1, 6, 3),
    ]
    rows = (
        {"bid": bid, "reported_at": at(hours=hour), "order_id": order_id, "price": p}
        for bid, hour, order_id, p in observations
    )
    assert collect_sorted_rows(
        on_reports(history.undercut_events, *rows).drop("station_id", "type_id")
    ) == [
        (0, at(hours=900), 3, 7, 2, 8, at(hours=2)),
        (1, at(hours=1), 6, 3, 5, 2, at()),
    ]


def test_fill_cost_handles_exact_fills_partial_fills_and_insufficient_depth(on_orders):
    sells = [{"price": 2, "volume": 10}, {"price": 3, "volume": 1_990, "system_id": 11}]
    buys = [{"bid": 1, "price": 1, "volume": 14}, {"bid": 1, "price": 1.5, "volume": 6}]
    assert collect_sorted_rows(
        on_orders(books.fill_cost, *sells, *buys).drop("region_id", "type_id")
    ) == [
        (0, 10, 10, 20, 2.0, 2),
        (0, 1_000, 1_000, 2_990, 2.99, 3),
        (0, 100_000, 2_000, 5_990, 2.995, 3),
        (1, 10, 10, 13, 1.3, 1),
        (1, 1_000, 20, 23, 1.15, 1),
        (1, 100_000, 20, 23, 1.15, 1),
    ]


def test_outliers_exceed_ten_deviations_from_lower_median(on_orders):
    varied_price_rows = [
        {"price": price} for price in (90, 99, 100, 100, 101, 102, 110, 110.01)
    ]
    small_sample_rows = [{"type_id": 35, "price": price} for price in (1, 2, 3, 900)]
    zero_mad_rows = [{"type_id": 36, "price": price} for price in (5, 5, 5, 5, 900)]
    outliers_df = on_orders(
        quality.price_outliers, *varied_price_rows, *small_sample_rows, *zero_mad_rows
    )
    assert collect_sorted_rows(outliers_df) == [(8, 34, 0, Decimal("110.01"), 100, 1)]


def test_lag_of_exactly_one_hour_is_not_late(on_reports):
    rows = (
        {"reporter_id": 1, "received_at": at(seconds=lag)}
        for lag in (-0.5, 7, 3_600.9, 3_601)
    )
    duplicate_row = {"report_id": 4, "reporter_id": 1, "received_at": at(seconds=3_601)}
    lateness_df = on_reports(
        quality.feed_lateness,
        *rows,
        duplicate_row,
        {"reporter_id": 2, "reported_at": None},
        {},
    )
    assert collect_sorted_rows(lateness_df) == [
        (1, 5, 4, 1, 1, 7, 3_601),
        (2, 1, 1, 0, 0, None, None),
    ]


def test_supply_gaps_source_within_region_and_break_ties_by_lowest_system_id(on_orders):
    gaps_df = on_orders(
        trades.supply_gaps,
        {"bid": 1, "price": 4, "volume": 2},
        {"bid": 1, "price": 3, "volume": 5},
        {"price": 1, "volume": 0},
        *({"system_id": system, "bid": bid} for system in (12, 11) for bid in (0, 1)),
        {"region_id": 2, "system_id": 20, "bid": 1},
    )
    assert collect_sorted_rows(gaps_df) == [
        (1, 10, 34, 4, 7, 11, 5, -1),
        (2, 20, 34, 5, 1, None, None, None),
    ]


def test_multi_leg_routes_allow_less_profitable_first_leg_and_cycles(on_orders):
    legs = [(1, 3, 7), (1, 2, 2), (2, 1, 5)]
    rows = []
    for type_id, (src, dst, profit) in enumerate(legs):
        rows.append({"type_id": type_id, "system_id": src, "price": 10, "volume": 9})
        rows.append(
            {"type_id": type_id, "system_id": dst, "price": 10 + profit, "bid": 1}
        )
    assert collect_sorted_rows(
        on_orders(trades.multi_leg_trade_routes, *rows).drop("region_id")
    ) == [
        *[(1, 1, 7, 3), (1, 2, 7, 2), (1, 3, 14, 2), (1, 4, 14, 2), (1, 5, 21, 2)],
        *[(2, 1, 5, 1), (2, 2, 12, 1), (2, 3, 12, 1), (2, 4, 19, 1), (2, 5, 19, 1)],
    ]

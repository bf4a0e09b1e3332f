import random
from datetime import datetime, timedelta

import pytest

from orderlake.operators import crossing, trades
from orderlake.operators.books import get_best_quotes
from tests.builders import at, orders, reports, collect_sorted_rows


def test_best_trade_requires_distinct_systems(spark):
    orders_df = orders(
        spark,
        {"system_id": 1, "price": 1},
        {"system_id": 1, "bid": 1, "price": 20, "volume": 4},
        {"system_id": 2, "price": 3, "volume": 9},
        {"system_id": 3, "bid": 1, "price": 15},
    )
    result_df = trades.find_best_regional_trades(orders_df)
    assert collect_sorted_rows(
        result_df, "from_system_id", "to_system_id", "unit_profit", "profit"
    ) == [(2, 1, 17, 68)]


def test_matched_depth_stops_when_bid_equals_ask(spark):
    sells = [{"price": price, "volume": 10} for price in (1, 2, 3)]
    buys = [{"bid": 1, "price": 9, "volume": 15}, {"bid": 1, "price": 2, "volume": 99}]
    result_df = trades.compute_matched_depth(orders(spark, *sells, *buys))
    assert collect_sorted_rows(result_df, "units", "cost", "revenue", "profit") == [
        (15, 20, 135, 115)
    ]


@pytest.mark.parametrize("tile_size", [1, 7, 1_000])
def test_tiled_join_returns_each_profitable_haul_once(spark, tile_size):
    rng = random.Random(tile_size)
    prices = {
        (system, bid): rng.randint(1, 12) for system in range(40) for bid in (0, 1)
    }
    order_rows = [
        {"system_id": system, "bid": bid, "price": price}
        for (system, bid), price in prices.items()
    ]
    quotes_df = get_best_quotes(orders(spark, *order_rows), ["type_id", "system_id"])
    margins = [
        (a, b, prices[b, 1] - prices[a, 0])
        for a in range(40)
        for b in range(40)
        if a != b
    ]
    result_df = trades.find_profitable_hauls(
        quotes_df, ["type_id"], "system_id", tile_size
    )
    assert collect_sorted_rows(
        result_df, "from_system_id", "to_system_id", "profit"
    ) == [m for m in margins if m[2] > 0]


@pytest.mark.parametrize("crowd", [0, 1_600], ids=["even", "half in one slot"])
def test_crossed_quotes_match_brute_force(spark, crowd):
    rng = random.Random(5)
    # A one-second range gives time buckets of 2,000,001 microseconds; these timestamps fall on and near the boundaries.
    first_boundary_us = (
        (datetime(1970, 1, 1) - at()) // timedelta(microseconds=1) % 2_000_001
    )
    offsets = [
        rng.randrange(8) * 10**6 + rng.randint(-2, 5) for _ in range(max(crowd, 600))
    ]
    offsets += [2_000_001 + 500 * rng.randrange(4_000) for _ in range(crowd)]
    quotes = [
        {
            "report_id": report_id,
            "bid": rng.randint(0, 1),
            "price": rng.randint(1, 70),
            "reported_at": at(microseconds=first_boundary_us + offset),
        }
        for report_id, offset in enumerate(offsets)
    ]
    expected = []
    for sell in (quote for quote in quotes if quote["bid"] == 0):
        matches = sorted(
            (-buy["price"], buy["report_id"])
            for buy in quotes
            if buy["bid"] == 1
            and buy["price"] > sell["price"]
            and abs(buy["reported_at"] - sell["reported_at"]).total_seconds() <= 1
        )
        if matches:
            expected.append(
                (sell["report_id"], len(matches), -matches[0][0], matches[0][1])
            )
    result_df = crossing.crossed_quotes(
        reports(spark, *quotes).checkpoint(), within_seconds=1
    )
    assert (
        collect_sorted_rows(
            result_df, "report_id", "match_count", "best_buy", "buy_report_id"
        )
        == expected
    )

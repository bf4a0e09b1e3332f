import pytest
from pyspark.sql import functions as F

from orderlake.operators.dedup import deduplicate
from orderlake.operators.legacy import find_float_collisions, build_legacy_summary
from orderlake.operators.summary import (
    market_summary,
    side_totals,
    summarize_side_totals,
)
from orderlake.sources.dataset import read_input
from tests.builders import orders, collect_sorted_rows


@pytest.fixture
def staged(spark, awkward_data):
    return read_input(spark, awkward_data, "orders_raw")


def test_deduplicate_is_idempotent(staged):
    assert collect_sorted_rows(deduplicate(deduplicate(staged))) == collect_sorted_rows(
        deduplicate(staged)
    )


def test_summary_is_independent_of_duplicates_row_order_and_partitioning(staged):
    duplicates_df = staged.withColumn("id", F.col("id") + 1_000_000)
    shuffled_df = duplicates_df.unionByName(staged).repartition(13)
    assert collect_sorted_rows(
        market_summary(deduplicate(shuffled_df))
    ) == collect_sorted_rows(market_summary(deduplicate(staged)))


def test_summary_from_side_totals_matches_market_summary(staged):
    assert collect_sorted_rows(
        summarize_side_totals(side_totals(staged))
    ) == collect_sorted_rows(market_summary(staged))


def test_market_with_zero_volume_side_is_retained_with_null_average(spark):
    summary_df = market_summary(orders(spark, {"volume": 0}, {"bid": 1, "price": 4}))
    assert collect_sorted_rows(
        summary_df, "avg_sell", "min_sell", "sell_volume", "avg_buy"
    ) == [(None, 5.0, 0, 4.0)]


def test_invalid_bid_flags_are_excluded_from_both_sides(spark):
    assert market_summary(
        orders(spark, {}, {"bid": 2}, {"bid": -1}, {"bid": None})
    ).isEmpty()


def test_system_in_two_regions_forms_two_markets(spark):
    order_rows = [
        {"region_id": region_id, "bid": bid}
        for region_id in (1, 2, None)
        for bid in (0, 1)
    ]
    assert collect_sorted_rows(
        market_summary(orders(spark, *order_rows)), "region_id"
    ) == [(1,), (2,)]


def test_volume_totals_can_exceed_int32(spark):
    orders_df = orders(
        spark,
        {"volume": 2_000_000_000},
        {"volume": 2_000_000_000, "price": 7},
        {"bid": 1},
    )
    assert collect_sorted_rows(
        market_summary(orders_df), "sell_volume", "avg_sell"
    ) == [(4_000_000_000, 6.0)]


def test_legacy_format_merges_float_collisions_and_swaps_volumes(spark):
    staged_df = orders(
        spark, {"price": "131072.01"}, {"price": "131072.02"}, {"bid": 1, "volume": 40}
    )
    assert collect_sorted_rows(
        market_summary(deduplicate(staged_df)), "buy_volume", "sell_volume"
    ) == [(40, 2)]
    assert collect_sorted_rows(
        build_legacy_summary(staged_df), "buy_volume", "sell_volume"
    ) == [(1, 40)]
    assert collect_sorted_rows(
        find_float_collisions(staged_df), "kept_id", "price_count"
    ) == [(2, 2)]

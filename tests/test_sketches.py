from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from orderlake import catalog
from orderlake.operators import sketches
from orderlake.plans.reports import update_order_sketches
from orderlake.queries import history
from tests.builders import at, reports, collect_sorted_rows
from tests.comparison import run_sql


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, data_dir):
    prices_by_key = dict(run_sql(data_dir, history.SORTED_PRICES_SQL))
    quantile_rows = history.approx_price_quantiles(spark, data_dir).collect()
    assert sorted((row.type_id, row.bid) for row in quantile_rows) == sorted(
        prices_by_key
    )
    for row in quantile_rows:
        prices = prices_by_key[row.type_id, row.bid]
        assert row.report_count == len(prices) and row.p05 <= row.p50 <= row.p95
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            lower_rank = bisect_left(prices, estimate)
            upper_rank = bisect_right(prices, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.01) * len(prices) and upper_rank >= (
                quantile - 0.01
            ) * len(prices)


def test_quantiles_stay_accurate_for_large_group_of_high_prices(spark):
    base_price = Decimal("9000000000000000.01")
    row_count = 500_000
    reports_df = spark.range(row_count).selectExpr(
        "id AS report_id",
        "1 AS type_id",
        "0 AS bid",
        "1 AS vol_remain",
        f"CAST({base_price} + id AS DECIMAL(18,2)) price",
    )
    (row,) = sketches.estimate_price_quantiles(reports_df).collect()
    for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
        assert (estimate - base_price) % 1 == 0
        assert float(estimate - base_price) / row_count == pytest.approx(
            quantile, abs=0.005
        )


def test_rolling_counts_are_within_five_percent(spark, data_dir):
    actual_rows = collect_sorted_rows(
        history.approx_rolling_active_orders(spark, data_dir)
    )
    for actual, expected in zip(
        actual_rows, run_sql(data_dir, history.EXACT_ACTIVE_ORDERS_SQL), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_sketch_updates_handle_late_and_duplicate_reports(spark, warehouse):
    first_batch = [{"order_id": 1}, {"order_id": 1, "reported_at": at(days=6)}]
    for batch in (
        first_batch,
        [*first_batch, {"order_id": 2}, {"order_id": 3, "reported_at": at(days=7)}],
    ):
        with warehouse.transaction() as transaction:
            update_order_sketches(transaction, reports(spark, *batch))
    counts_df = sketches.estimate_rolling_order_counts(
        warehouse.read(catalog.ORDER_SKETCHES)
    )
    assert [row[2:] for row in collect_sorted_rows(counts_df)] == [
        (2, 2),
        (1, 2),
        (1, 2),
    ]

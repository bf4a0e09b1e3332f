"""Tests that ordered operators return the same results with and without hot-key bucketing."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from orderlake.operators import ordered
from tests.builders import at, collect_sorted_rows

_rng = random.Random(3)
ROWS = sorted(
    (key, position, at(seconds=3 * position), _rng.randint(1, 9))
    for key, size in enumerate([1, 2, 40, 400])
    for position in _rng.sample(range(-500, 1_500), size)
)
GROUPS = [list(rows) for _, rows in groupby(ROWS, key=lambda row: row[0])]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        ROWS, "key INT, place INT, time TIMESTAMP_NTZ, weight INT"
    )


@pytest.fixture(params=["false", "true", "key % 2 = 1"])
def crowded(request, spark):
    return F.expr(request.param)


def test_group_aggregates(rows, crowded):
    result_df = ordered.with_group_aggregates(
        rows, ["key"], {"first": F.min("place")}, crowded
    )
    expected = [(row[0], row[1], group[0][1]) for group in GROUPS for row in group]
    assert collect_sorted_rows(result_df, "key", "place", "first") == expected


def test_previous_row(rows, crowded):
    result_df = ordered.with_previous(rows, ["key"], "time", ["place"], crowded)
    expected = [
        (row[0], row[1], prev_row and prev_row[1])
        for group in GROUPS
        for prev_row, row in zip([None, *group], group)
    ]
    assert collect_sorted_rows(result_df, "key", "place", "previous.place") == expected


def test_row_number_and_end_time(rows, crowded):
    result_df = ordered.with_row_number_and_end_time(rows, ["key"], "time", crowded)
    expected = [
        (row[0], row[1], row_number, next_row and next_row[2])
        for group in GROUPS
        for row_number, (row, next_row) in enumerate(
            zip(group, [*group[1:], None]), start=1
        )
    ]
    assert collect_sorted_rows(result_df, "key", "place", "number", "end") == expected


def test_running_totals(rows, crowded):
    result_df = ordered.with_running_totals(
        rows, ["key"], F.col("place"), ["weight"], crowded
    )
    expected = [
        (row[0], row[1], running_total, sum(group_row[3] for group_row in group))
        for group in GROUPS
        for row, running_total in zip(group, accumulate(row[3] for row in group))
    ]
    assert (
        collect_sorted_rows(result_df, "key", "place", "cum_weight", "group_weight")
        == expected
    )


def test_weighted_percentiles(rows, crowded):
    percentiles = {"low": 5, "middle": 50, "top": 100}
    result_df = ordered.weighted_percentiles(
        rows, ["key"], "place", "weight", percentiles, crowded
    )
    expected = []
    for group in GROUPS:
        samples = [position for _, position, _, weight in group for _ in range(weight)]
        percentile_values = [
            samples[-(-len(samples) * percentile // 100) - 1]
            for percentile in percentiles.values()
        ]
        expected.append((group[0][0], len(samples), *percentile_values))
    assert collect_sorted_rows(result_df) == expected


def test_detect_hot_keys_flags_only_skewed_keys(spark):
    skewed_df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key")
    assert collect_sorted_rows(
        skewed_df.filter(ordered.detect_hot_keys(skewed_df, ["key"])).distinct()
    ) == [(-1,)]
    uniform_df = skewed_df.filter("key >= 0")
    assert uniform_df.filter(ordered.detect_hot_keys(uniform_df, ["key"])).isEmpty()

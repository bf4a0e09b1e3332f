"""Tests for item recommendations, using held-out listings and a small synthetic dataset."""

from collections import Counter, defaultdict

import pytest

from orderlake.models import assortment
from orderlake.queries.models import stock_recommendations
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql

LISTINGS_SQL = """
SELECT system_id, type_id, min(id) % 5 = 0 FROM stored_orders
WHERE bid = 0 AND system_id IS NOT NULL AND type_id IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("dataset", ["medium_data", "large_data"])
def test_recommendations_beat_popularity_baseline_on_held_out_listings(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    listings = run_sql(data_dir, LISTINGS_SQL)
    held_out = {(system, item) for system, item, is_held_out in listings if is_held_out}
    training = {(system, item) for system, item, _ in listings} - held_out
    seller_counts = Counter(item for _, item in training)
    systems = {system for system, _ in training}
    items_by_popularity = sorted(
        seller_counts, key=lambda item: (-seller_counts[item], item)
    )
    baseline = set()
    for system in systems:
        baseline.update(
            [
                (system, item)
                for item in items_by_popularity
                if (system, item) not in training
            ][:10]
        )

    ranks_by_system = defaultdict(list)
    recommendations = set()
    for system, item, rank_no, is_hit in (
        stock_recommendations(spark, data_dir).orderBy("rank_no").collect()
    ):
        assert (
            item in seller_counts
            and (system, item) not in training
            and is_hit == ((system, item) in held_out)
        )
        ranks_by_system[system].append(rank_no)
        recommendations.add((system, item))
    assert ranks_by_system == dict.fromkeys(systems, list(range(1, 11))) and len(
        recommendations
    ) == 10 * len(systems)
    assert len(recommendations & held_out) >= 1.3 * len(baseline & held_out)


def test_recommends_items_from_similar_systems_and_skips_fully_stocked_systems(spark):
    target_system = 2**40
    fully_stocked_system = -1
    ores = [1, 2, 3, 2**50]
    ships = [11, 12, 13, 14]
    items_by_system = {target_system: ores[:3], fully_stocked_system: ores + ships} | {
        system: ores if system < 8 else ships for system in range(20)
    }
    rows = [
        (system, item) for system, items in items_by_system.items() for item in items
    ]
    listings_df = spark.createDataFrame(rows, "system_id BIGINT, type_id BIGINT")
    recommendations = collect_sorted_rows(
        assortment.recommend(listings_df), "system_id", "rank_no", "type_id"
    )
    top_item, *other_items = (
        item for system, _, item in recommendations if system == target_system
    )
    assert top_item == ores[3] and sorted(other_items) == ships
    assert fully_stocked_system not in {system for system, _, _ in recommendations}

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderlake.operators import graphs, similarity
from orderlake.queries import books, shared_sql, trades
from tests.builders import orders, reports, collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_long_chains_form_single_components(spark):
    shuffled_nodes = random.Random(2).sample(range(1_000, 1_300), 300)
    chains = [list(range(300)), shuffled_nodes]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "high BIGINT, low BIGINT")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_reports_with_null_content_fields_do_not_link_orders(spark):
    reports_df = reports(
        spark,
        {"order_id": 1},
        {"order_id": 2},
        {"order_id": 2, "price": 6},
        {"order_id": 3, "price": 6},
        {"order_id": 3, "station_id": None},
        {"order_id": 4, "station_id": None},
    )
    assert collect_sorted_rows(graphs.find_relisting_groups(reports_df)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
    ]


def test_trade_flow_rank_matches_dense_matrix_pagerank(spark, data_dir):
    offers = run_sql(
        data_dir, f"SELECT system_id, type_id, bid, price FROM ({shared_sql.OFFERS})"
    )
    systems = sorted({system for system, *_ in offers})
    bids = sorted(
        (item, price, -system) for system, item, bid, price in offers if bid == 1
    )
    best_bids = {item: (-negated_system, price) for item, price, negated_system in bids}
    profitable_listings = {
        (s, item)
        for s, item, bid, price in offers
        if bid == 0 and price < best_bids.get(item, (0, 0))[1]
    }
    weights = np.zeros((len(systems), len(systems)))
    for (source, target), count in Counter(
        (system, best_bids[item][0]) for system, item in profitable_listings
    ).items():
        weights[systems.index(source), systems.index(target)] = count * (
            source != target
        )

    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(systems), 1 / len(systems))
    for _ in range(20):
        scores = 0.15 / len(systems) + 0.85 * scores @ transition_matrix
    expected = zip(
        systems, (weights > 0).sum(axis=0), (weights > 0).sum(axis=1), scores
    )
    assert_same_rows(
        trades.trade_flow_rank(spark, data_dir), list(expected), tolerance=1e-10
    )


def test_isolated_systems_get_uniform_pagerank(spark):
    ranks_df = graphs.rank_haul_destinations(
        orders(spark, {"system_id": 1}, {"system_id": 2}), passes=2
    )
    assert_same_rows(ranks_df, [(1, 0, 0, 0.5), (2, 0, 0, 0.5)])


def test_similar_systems_has_high_recall_and_no_false_positives(spark, data_dir):
    expected_pairs = set(run_sql(data_dir, books.ALL_SIMILAR_PAIRS_SQL))
    actual_pairs = collect_sorted_rows(books.similar_systems(spark, data_dir))
    assert expected_pairs and set(actual_pairs) <= expected_pairs
    assert len(actual_pairs) == len(set(actual_pairs)) >= 0.97 * len(expected_pairs)


def test_large_groups_of_duplicate_and_near_duplicate_item_sets_are_paired_once(spark):
    common_items = {item * 10_000 for item in range(-5, 5)}
    item_sets = {
        system: common_items | ({1 + system % 9} if system % 2 else set())
        for system in range(40)
    }
    undersized_item_sets = {99: common_items - {0}}
    sell_orders = [
        {"system_id": system, "type_id": item}
        for system, items in (item_sets | undersized_item_sets).items()
        for item in items
    ]
    expected = [
        (
            a,
            b,
            len(item_sets[a] & item_sets[b]),
            len(item_sets[a] & item_sets[b]) / len(item_sets[a] | item_sets[b]),
        )
        for a, b in combinations(item_sets, 2)
    ]
    assert (
        collect_sorted_rows(
            similarity.find_similar_systems(orders(spark, *sell_orders), tile_size=4)
        )
        == expected
    )

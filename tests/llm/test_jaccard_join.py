import random

import pytest

from orderlake.llm import linking
from orderlake.llm.components import find_connected_components
from orderlake.llm.jaccard_join import JaccardJoin, choose_size_boundary
from orderlake.sources.scratch import materialize
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    all_similar_pairs,
    documents,
    replace_random_words,
    label_connected_components,
    build_near_duplicate_corpus,
    generate_text,
    shingles,
)


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(boundary=0),
        JaccardJoin(boundary=12),
        JaccardJoin(width=3, percent=55),
    ],
    ids=["by cost", "all heavy", "mixed", "loose"],
)
def test_components_match_brute_force(spark, join):
    texts = build_near_duplicate_corpus(seed=join.boundary or join.percent)
    labels = label_connected_components(
        len(texts), all_similar_pairs(texts, join.percent, join.width)
    )
    expected = [
        (doc_id, len(shingles(text, join.width)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(join.components(documents(spark, enumerate(texts))))
        == expected
    )


@pytest.mark.parametrize(
    "boundary", [0, 6, 128], ids=["all heavy", "mixed", "all light"]
)
def test_finds_all_links_between_distinct_shingle_sets(spark, boundary):
    texts = build_near_duplicate_corpus(seed=boundary)
    shingle_sets = [shingles(text) for text in texts]
    expected = [
        (high, low, jaccard)
        for (high, low), jaccard in all_similar_pairs(texts).items()
        if shingle_sets.index(shingle_sets[low]) == low
        and shingle_sets.index(shingle_sets[high]) in (low, high)
    ]
    assert collect_sorted_rows(
        JaccardJoin(boundary=boundary).links(documents(spark, enumerate(texts)))
    ) == sorted(expected)


def test_threshold_is_inclusive_and_edge_case_rows_have_defined_components(spark):
    four_shingles = "a b c d e f g h"
    five_shingles = "a b c d e f g h i"
    three_shingles = "a b c d e f g"
    rows = [
        (5, four_shingles),
        (5, four_shingles),
        (3, five_shingles),
        (1, three_shingles),
        (None, four_shingles),
        (None, "alone"),
        (7, None),
        (7, None),
        (8, ""),
    ]
    docs_df = documents(spark, rows)
    assert collect_sorted_rows(JaccardJoin().components(docs_df)) == [
        *[(None, 1, None), (None, 4, 3), (1, 3, 1), (3, 5, 3), (5, 4, 3), (5, 4, 3)],
        *[(7, 0, 7), (7, 0, 7), (8, 0, 8)],
    ]
    deduped_df = JaccardJoin().deduplicate(docs_df)
    assert deduped_df.schema == docs_df.schema
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "alone"),
        (1, three_shingles),
        (3, five_shingles),
        (7, None),
        (8, ""),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    original_verify = linking.verified
    pair_counts = []
    base = generate_text(rng, 150)
    texts = [
        replace_random_words(rng, base, 1) if i % 3 == 0 else generate_text(rng, 40)
        for i in range(1_800)
    ]

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(linking, "verified", count_and_verify)
    components_df = JaccardJoin().components(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (i, i if i % 3 else 0) for i in range(1_800)
    ]
    assert sum(pair_counts) < 5 * 600


@pytest.mark.parametrize(
    "edges_per_task", [200, 10**6], ids=["several tasks", "one task"]
)
def test_components_are_independent_of_edge_partitioning(spark, edges_per_task):
    rng = random.Random(2)
    path_nodes = rng.sample(range(900), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((rng.randrange(900), rng.randrange(900)) for _ in range(400)),
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "high BIGINT, low BIGINT"),
        500,
        materialize,
        edges_per_task,
    )
    assert collect_sorted_rows(roots_df) == [
        (node, root)
        for node, root in enumerate(label_connected_components(900, edges))
        if node != root
    ]


def test_size_boundary_is_at_subset_enumeration_cost_crossover(spark):
    def compute_boundary(*frequency_lists):
        return choose_size_boundary(
            spark.createDataFrame(
                [(freqs,) for freqs in frequency_lists], "holders ARRAY<BIGINT>"
            )
        )

    assert compute_boundary([2, 2], [2] * 6) == 2
    assert compute_boundary([2, 2], [2] * 5 + [900], [2] * 40) == 6
    assert compute_boundary([900] * 6) == 0


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_two_element_subsets():
    with pytest.raises(ValueError, match="over 50"):
        JaccardJoin(percent=50)

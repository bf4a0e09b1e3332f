import math

import numpy as np
import pytest

from orderlake.llm import multi_index, queries
from tests.builders import collect_sorted_rows


def make_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )
    return vectors_df.selectExpr(
        "*", "0 AS vector", "0 AS cell", "0 AS shard"
    ).checkpoint()


def brute_force_knn(matrix, query_ids, k):
    rankings = {
        i: np.lexsort((np.arange(len(matrix)), -(matrix * matrix[i]).sum(axis=1)))
        for i in query_ids
    }
    return [
        (i, rank, vec_id)
        for i in query_ids
        for rank, vec_id in enumerate(rankings[i][rankings[i] != i][:k], 1)
    ]


def recall(result_df, expected):
    return len(
        set(collect_sorted_rows(result_df, "query_id", "vec_id"))
        & {(query_id, vec_id) for query_id, _, vec_id in expected}
    ) / len(expected)


def test_nearest_first_orders_all_cells_by_summed_distance():
    rng = np.random.default_rng(1)
    cells = multi_index.Cells(
        (rng.normal(size=(9, 4)), rng.normal(size=(9, 3))), np.ones(81)
    )
    query = rng.normal(size=7)
    assert (
        list(cells.nearest_first(query))
        == np.add.outer(*cells.half_distances(query)).argsort(axis=None).tolist()
    )


def test_full_budget_search_is_exact_on_skewed_data(spark):
    matrix = np.random.default_rng(2).normal(size=(600, 9))
    matrix[::3] = 2 * matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = multi_index.build(vectors_df, shard_rows=40)
    assert (
        max(count for _, count in index.entries.groupBy("shard").count().collect()) < 80
    )
    result_df = index.search(vectors_df.filter("vec_id < 100"), 5, index.size)
    assert collect_sorted_rows(
        result_df, "query_id", "rank", "vec_id"
    ) == brute_force_knn(matrix, range(100), 5)


def test_small_budget_meets_recall_target_on_clustered_vectors_with_varying_norms(
    spark,
):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(30, 16))[rng.integers(30, size=8_000)] + 0.2 * rng.normal(
        size=(8_000, 16)
    )
    matrix *= rng.uniform(0.5, 2, (8_000, 1))
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = multi_index.build(vectors_df, max_training_rows=2_000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    budget = index.budget_for(queries_df, 10, max_trials=100)
    assert index.size == 8_000 and budget < 2_000
    assert (
        recall(
            index.search(queries_df, 10, budget),
            brute_force_knn(matrix, range(0, 8_000, 20), 10),
        )
        >= 0.9
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (2, [-1.0, 5.0]), (1, [-1.0, 2.0])]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 1.0])]
    )
    result_df = multi_index.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (1, 2)"), 20, budget=1
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 1, -1.0), (0, 2, 2, -1.0)]


def test_empty_index_returns_no_results(spark):
    index = multi_index.build(make_vectors_df(spark, []))
    queries_df = make_vectors_df(spark, [(1, [1.0])])
    assert index.search(queries_df, 3, index.budget_for(queries_df, 3)).collect() == []


def test_nearest_embeddings_query_meets_recall_target_with_exact_scores(
    spark, large_data
):
    embedding_rows = collect_sorted_rows(
        queries.read_corpus_table(spark, large_data, "embeddings"),
        "vec_id",
        "embedding",
    )
    matrix = np.array([vector for _, vector in embedding_rows])
    result_df = queries.nearest_embeddings(spark, large_data).checkpoint()
    expected = brute_force_knn(matrix, range(0, len(matrix), 20), 20)
    assert result_df.count() == len(expected) and recall(result_df, expected) >= 0.9
    assert all(
        row.score == pytest.approx(matrix[row.query_id] @ matrix[row.vec_id], 1e-13)
        for row in result_df.collect()
    )

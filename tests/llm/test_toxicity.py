"""The insults in these tests are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries, toxicity
from orderlake.llm.block_max import BlockMaxIndex
from orderlake.llm.ragged import Ragged, lengths_to_offsets
from orderlake.llm.words import Words
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)

INSULTS = ["zorgle", "yuxnik", "qwaddle", "jixpot", "xyrrup"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def texts():
    """Return 600 texts, every fifth one toxic, followed by 30 toxic near-duplicates."""
    rng = random.Random(5)
    insults = [
        " ".join(rng.choices(INSULTS, k=rng.randint(1, 4))) if i % 5 == 0 else ""
        for i in range(600)
    ]
    texts = [
        f"{generate_text(rng, 40)} {insult} {generate_text(rng, 40)}"
        for insult in insults
    ]
    base_text = f"{generate_text(rng, 200)} harmless bystander zorgle"
    return texts + [
        f"{replace_random_words(rng, base_text, 1)} yuxnik" for _ in range(30)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 600))
        for doc_id in range(200, len(texts))
    ]
    labels_df = make_labels_df(
        spark, [*label_rows, *label_rows[:50], (None, 1), (1, None), (2, 7), (10**6, 1)]
    )
    return toxicity.fit(
        documents(spark, [*enumerate(texts), (None, None), (201, texts[201])]),
        labels_df,
        neighbours=7,
    )


@pytest.mark.parametrize("block_size", [1, 16, 4_096])
def test_block_max_index_matches_brute_force_search(block_size):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (900, 30)) / 4 * (rng.random((900, 30)) < 0.1)
    rows, terms = matrix.nonzero()
    index = BlockMaxIndex(
        Ragged(terms, lengths_to_offsets((matrix > 0).sum(axis=1))),
        matrix[rows, terms],
        30,
        block_size,
    )
    for query in matrix[:100]:
        scores = matrix @ query
        expected_rows = sorted(
            np.flatnonzero(scores), key=lambda row: (-scores[row], row)
        )[:10]
        actual_rows, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], 10
        )
        assert (
            actual_rows.tolist() == expected_rows
            and actual_scores.tolist() == scores[expected_rows].tolist()
        )


def test_block_max_index_prunes_low_scoring_blocks(monkeypatch):
    index = BlockMaxIndex(
        Ragged(np.zeros(6_400, int), np.arange(6_401)), np.linspace(0.1, 1, 6_400), 1
    )
    original_score_blocks = index._score_blocks
    scanned_blocks = []
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scanned_blocks.extend(args[2]) or original_score_blocks(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        6_399,
        6_398,
        6_397,
    ]
    assert len(scanned_blocks) <= 4


def test_classifies_unlabelled_documents_and_reports_toxic_terms(spark, texts, model):
    for row in model.score(documents(spark, enumerate(texts[:200]))).collect():
        assert (row.score >= 0.5) == (row.doc_id % 5 == 0)
        assert row.telling_words == sorted(set(row.text.split()) & set(INSULTS))


def test_neighbours_are_ranked_by_cosine_similarity_with_corpus_wide_tf_idf(
    spark, texts, model
):
    search = model.search.value
    term_ids = search.vocabulary.find(Words.without_punctuation(pa.array(texts)))[0]
    term_counts = [Counter(term_ids.values[span].tolist()) for span in term_ids.spans()]
    doc_frequencies = Counter(term for counts in term_counts for term in counts)
    # The training corpus has two rows in addition to `texts`.
    idf = {
        term: 1 + math.log((1 + len(texts) + 2) / (1 + count))
        for term, count in doc_frequencies.items()
    }

    def cosine_similarity(*doc_ids):
        a, b = (
            {
                term: (1 + math.log(n)) * idf[term]
                for term, n in term_counts[doc_id].items()
            }
            for doc_id in doc_ids
        )
        return (
            sum(a[term] * b.get(term, 0) for term in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )

    for row in model.score(documents(spark, [*enumerate(texts)][:200:5])).collect():
        expected = sorted(
            (
                cosine_similarity(row.doc_id, example_id)
                for example_id in search.doc_ids
            ),
            reverse=True,
        )[:7]
        assert [neighbour.cosine for neighbour in row.neighbours] == pytest.approx(
            expected
        )
        assert [
            cosine_similarity(row.doc_id, neighbour.doc_id)
            for neighbour in row.neighbours
        ] == pytest.approx(expected)


def test_neighbour_vote_increases_with_matched_term_count(spark):
    neighbours = [(True, 0.5), (False, 1.0)]
    rows = [([], []), (neighbours, INSULTS[:1]), (neighbours, INSULTS[:4])]
    neighbours_df = spark.createDataFrame(
        rows, "near ARRAY<STRUCT<toxic: BOOLEAN, cosine: DOUBLE>>, words ARRAY<STRING>"
    )
    votes = collect_sorted_rows(
        neighbours_df.select(toxicity.vote(F.col("near"), F.col("words")))
    )
    assert [vote for (vote,) in votes] == pytest.approx([0, 1 / 9, 1 / 3])


def test_scores_edge_case_texts_and_drops_only_toxic_rows(spark, model):
    long_toxic_text = generate_text(random.Random(6), 200_000) + " ZORGLES!!"
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "harmless bystander"),
            (99, long_toxic_text),
        ]
        * 2,
    )
    scored_df = model.score(docs_df.withColumn("score", F.lit("old")))
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (doc_id == 99)
        for doc_id, score in collect_sorted_rows(scored_df, "doc_id", "score")
    )
    assert collect_sorted_rows(model.keep_clean(docs_df)) == collect_sorted_rows(
        docs_df.filter("NOT doc_id <=> 99")
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "zorgle"), (2, None)]], ids=["no documents", "no toxic label"]
)
def test_scores_are_near_zero_without_toxic_examples(spark, rows):
    docs_df = documents(spark, rows)
    scores = collect_sorted_rows(
        toxicity.fit(docs_df, make_labels_df(spark, [(1, 0)])).score(docs_df), "score"
    )
    assert len(scores) == len(rows) and all(score < 1e-6 for (score,) in scores)


def test_fit_respects_max_examples_and_max_terms(spark, texts):
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    )
    model = toxicity.fit(
        documents(spark, enumerate(texts)), labels_df, max_examples=300, max_terms=6
    )
    assert 0 < len(model.search.value.doc_ids) < 80 and len(model.search.value.idf) == 6


@pytest.mark.parametrize("dataset", ["medium_data", "large_data"])
def test_held_out_predictions_meet_f1_and_calibration_thresholds(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    scores, y_pred, y_true = np.array(
        held_out_df.select("score", "predicted", "toxic").collect()
    ).T
    assert 2 * (y_pred * y_true).sum() / (y_pred.sum() + y_true.sum()) >= 0.6
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.05)

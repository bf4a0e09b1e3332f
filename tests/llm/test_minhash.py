import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm.minhash import MinHash, signature_to_hex, estimate_jaccard
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    all_similar_pairs,
    documents,
    replace_random_words,
    label_connected_components,
    build_near_duplicate_corpus,
    generate_text,
    shingles,
)


def test_estimate_jaccard_approximates_exact_similarity(spark):
    rng = random.Random(2)
    pairs = [
        (text := generate_text(rng, 300), replace_random_words(rng, text, num_edits))
        for num_edits in range(0, 120, 2)
    ]
    pairs_df = spark.createDataFrame(pairs, "text STRING, other STRING")
    signatures_df = MinHash().sign(MinHash().sign(pairs_df), "other", "second")
    estimates = signatures_df.select(
        "text", "other", estimate_jaccard(F.col("signature"), F.col("second"))
    ).collect()
    errors = [
        estimate - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b, estimate in estimates
    ]
    assert max(map(abs, errors)) < 0.15
    assert sum(errors) / len(errors) == pytest.approx(0, abs=0.02)


def test_signature_depends_only_on_full_text(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 150_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} {generate_text(rng, 50_000)}"]
    docs_df = documents(
        spark, [*enumerate(texts), *reversed([*enumerate(texts)])]
    ).withColumn("signature", F.lit(0))
    signatures = dict(
        collect_sorted_rows(
            MinHash()
            .sign(docs_df)
            .select("doc_id", signature_to_hex(F.col("signature")))
            .distinct()
        )
    )
    assert MinHash().sign(docs_df).select(
        "doc_id", "signature"
    ).distinct().count() == len(texts)
    assert signatures[0] == signatures[1] == signatures[2] == "7fffffff" * 128
    assert len(set(signatures.values())) == len(texts) - 2


def test_links_have_full_precision_and_high_recall_and_determine_classes(spark):
    texts = build_near_duplicate_corpus(seed=4)
    docs_df = documents(spark, enumerate(texts))
    true_pairs = all_similar_pairs(texts)
    links = {
        (high, low): jaccard
        for high, low, jaccard in MinHash().links(docs_df).collect()
    }
    assert links.items() <= true_pairs.items()
    shingle_sets = [shingles(text) for text in texts]
    canonical_pairs = [
        pair
        for pair in true_pairs
        if all(shingle_sets.index(shingle_sets[i]) == i for i in pair)
    ]
    assert sum(pair in links for pair in canonical_pairs) >= 0.98 * len(canonical_pairs)
    assert collect_sorted_rows(MinHash().classes(docs_df)) == list(
        enumerate(label_connected_components(len(texts), links))
    )


def test_edge_case_rows_have_defined_classes(spark):
    docs_df = documents(
        spark, [(4, "a b"), (4, "a b"), (None, "A  b"), (9, "a b"), (2, None), (1, "")]
    )
    assert collect_sorted_rows(MinHash().classes(docs_df)) == [
        (None, 4),
        (1, 1),
        (2, 2),
        (4, 4),
        (4, 4),
        (9, 4),
    ]
    assert MinHash().classes(docs_df.limit(0)).collect() == []

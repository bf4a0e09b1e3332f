import json
import math
import random
import weakref
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import packing, queries
from orderlake.llm.ragged import Ragged
from orderlake.llm.word_tokenizer import WordTokenizer
from orderlake.llm.words import Words
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return queries.get_tokenizer_path("word_bpe_49k.json")


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def assert_complete_and_contiguous(pieces_df, rows, tokenizer_path, window_size):
    """Assert that every token is packed exactly once with no gaps, and return the token count of each window."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    actual = Counter()
    window_lengths = defaultdict(int)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        assert (
            piece.offset == window_lengths[piece.sequence_id]
            and piece.length == len(decode_token_ids(piece.ids)) > 0
        )
        window_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(decode_token_ids(piece.ids), piece.start)
        )
    assert actual == expected and max(window_lengths.values()) <= window_size
    return list(window_lengths.values())


def test_packs_each_token_once_and_only_last_window_is_partial(spark, vocabulary):
    rng = random.Random(7)
    extra_edge_cases = [
        "It's <|endoftext|>x ΟΔΟΣ e\u0301 \u0301 İ 1234\u2028'll\x85a",
        generate_text(rng, 20_000),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *extra_edge_cases,
                *(generate_text(rng, rng.randint(1, 90)) for _ in range(300)),
            ]
        ),
        (None, "no id"),
    ]
    docs_df = documents(spark, [*rows, *rows[:5]])
    pieces_df = packing.pack_documents(
        docs_df, vocabulary, window=128, end_id=1, shard_bytes=100_000
    ).checkpoint()
    window_lengths = assert_complete_and_contiguous(
        pieces_df, [*rows, *rows[:5]], vocabulary, 128
    )
    assert sum(length < 128 for length in window_lengths) == 1
    assert collect_sorted_rows(
        packing.pack_documents(
            docs_df.repartition(5), vocabulary, 128, 1, shard_bytes=100_000
        )
    ) == collect_sorted_rows(pieces_df)


def test_heavily_duplicated_row_is_packed_in_bounded_shards(
    spark, vocabulary, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rows = [(1, "the same row")] * 500
    pieces_df = packing.pack_documents(
        documents(spark, rows), vocabulary, window=4_096, end_id=1, shard_bytes=10_000
    )
    assert assert_complete_and_contiguous(pieces_df, rows, vocabulary, 4_096) == [2_000]
    batches = pa.table({"text": [text for _, text in rows]}).to_batches(20)
    shard_sizes = [
        len(shard) for shard in packing._split_into_shards(iter(batches), 10_000)
    ]
    assert sum(shard_sizes) == 500 and max(shard_sizes) < 40


def reference_bm25_scores(texts):
    """Return a BM25 matrix in which row ``i`` scores every text using ``texts[i]`` as the query."""
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(word for counts in term_freqs for word in counts)
    avg_doc_length = sum(map(Counter.total, term_freqs)) / len(texts)

    def bm25(query, doc):
        length_norm = 1.2 * (0.25 + 0.75 * doc.total() / avg_doc_length)
        idf = {
            word: math.log(
                1 + (len(texts) + 0.5 - doc_freqs[word]) / (doc_freqs[word] + 0.5)
            )
            for word in query
        }
        return sum(
            idf[word] * 2.2 * doc[word] / (doc[word] + length_norm) for word in query
        )

    return np.array([[bm25(query, doc) for doc in term_freqs] for query in term_freqs])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [
        " ".join(
            f"w{int(rng.paretovariate(0.7)) % 90}" for _ in range(rng.randint(0, 40))
        )
        for _ in range(200)
    ]


def test_index_scores_match_reference_bm25_with_corpus_wide_statistics(spark, texts):
    terms = Words.without_punctuation(pa.array(texts)).hashes().tally()[0]
    positions, hashes = pd.factorize(terms.values.view(np.int64))
    statistics = packing.compute_corpus_statistics(documents(spark, enumerate(texts)))
    index = packing.Bm25Index(pa.array(texts[:80]), statistics, pd.Index(hashes))
    assert index.scores(Ragged(positions, terms.offsets)) == pytest.approx(
        reference_bm25_scores(texts)[:, :80], rel=1e-4
    )


def test_texts_with_low_vocabulary_overlap_are_scored_exactly_with_few_multiplications(
    spark,
):
    rng = random.Random(10)
    vocabularies = [[f"{letter}{number}" for number in range(150)] for letter in "xyz"]
    texts = [
        " ".join(["shared", *rng.choices(vocabularies[i % 3], k=rng.randint(1, 400))])
        for i in range(90)
    ]
    texts += [f"{texts[0]} {texts[1]}", "alone", ""]
    terms = Words.without_punctuation(pa.array(texts)).hashes().tally()[0]
    positions, hashes = pd.factorize(terms.values.view(np.int64))
    statistics = packing.compute_corpus_statistics(documents(spark, enumerate(texts)))
    index = packing.Bm25Index(pa.array(texts), statistics, pd.Index(hashes))
    query_terms = Ragged(positions, terms.offsets)
    with patch.object(np, "matmul", side_effect=np.matmul) as matmul_spy:
        scores = index.scores(query_terms)
    assert scores == pytest.approx(reference_bm25_scores(texts), rel=1e-5)
    multiplications = sum(
        call.args[0].size * call.args[1].shape[1] for call in matmul_spy.call_args_list
    )
    assert 0 < multiplications < scores.size * len(hashes) / 4
    with patch.multiple(
        packing, _DENSE_TERMS=20, _TILE_PAIRS=200, _KIND_VOCABULARIES=2
    ):
        assert index.scores(query_terms).tolist() == scores.tolist()


def assert_greedy_bm25_order(pieces_df, texts):
    scores = reference_bm25_scores(texts)
    unused_mask = np.ones(len(texts), bool)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        if piece.offset:
            best_score = pytest.approx(
                scores[piece.seed_id, unused_mask].max(), rel=1e-5
            )
            assert (
                scores[piece.seed_id, piece.doc_id] == best_score
                and piece.relevance == best_score
            )
        unused_mask[piece.doc_id] = piece.start + piece.length < piece.doc_tokens
    assert not unused_mask.any()


def test_seeds_get_top_scoring_unused_neighbours_across_shards(
    spark, vocabulary, texts
):
    docs_df = documents(spark, enumerate(texts))
    pieces_df = packing.pack_documents(
        docs_df, vocabulary, window=128, end_id=1, shard_bytes=2_000
    ).checkpoint()
    assert_greedy_bm25_order(pieces_df, texts)
    assert collect_sorted_rows(
        packing.pack_documents(docs_df, vocabulary, window=128, end_id=1)
    ) == collect_sorted_rows(pieces_df)


def test_seed_is_requeried_when_candidates_are_exhausted(
    spark, vocabulary, texts, monkeypatch
):
    monkeypatch.setattr(packing, "_PASS_CANDIDATES", 200)
    monkeypatch.setattr(packing, "_LEAST_DEPTH", 2)
    rows = list(enumerate(texts[:40]))
    pieces_df = packing.pack_documents(
        documents(spark, rows), vocabulary, window=256, end_id=1, shard_bytes=1_000
    ).checkpoint()
    assert_greedy_bm25_order(pieces_df, texts[:40])
    assert (
        sum(
            length < 256
            for length in assert_complete_and_contiguous(
                pieces_df, rows, vocabulary, 256
            )
        )
        == 1
    )


def test_packing_passes_do_not_reindex_or_collect_full_rankings(
    spark, vocabulary, texts, monkeypatch
):
    monkeypatch.setattr(packing, "_PASS_TOKENS", 200)
    docs_df = documents(spark, enumerate(texts[:20]))
    dataframe_cls = type(docs_df)
    with (
        patch.object(
            dataframe_cls,
            "mapInArrow",
            autospec=True,
            side_effect=dataframe_cls.mapInArrow,
        ) as map_spy,
        patch.object(
            dataframe_cls, "collect", autospec=True, side_effect=dataframe_cls.collect
        ) as collect_spy,
        patch.object(
            packing.WindowPacker,
            "fill",
            autospec=True,
            side_effect=packing.WindowPacker.fill,
        ) as fill_spy,
    ):
        pieces_df = packing.pack_documents(docs_df, vocabulary, window=64, end_id=1)
    assert fill_spy.call_count > 1 and not collect_spy.called
    # The text column is scanned once each for the corpus statistics, the index and the output pieces.
    assert sum("text" in call.args[0].columns for call in map_spy.call_args_list) == 3
    assert_greedy_bm25_order(pieces_df, texts[:20])


def test_search_returns_exact_top_k_when_neighbours_are_skewed_to_one_task(
    spark, texts
):
    texts = [
        *(f"{text} x y z" + " x" * i for i, text in enumerate(texts[:50])),
        *texts[50:],
        *texts,
    ]
    docs_df = spark.range(400, numPartitions=8).select(
        F.col("id").alias("row"), F.lit(texts)[F.col("id")].alias("text")
    )
    seeds = np.array([70, 3, 120, 9])
    statistics = packing.compute_corpus_statistics(docs_df)
    index = packing._index(docs_df, np.arange(400), 4_000)
    query_args = packing._build_queries(docs_df, seeds)
    with patch.object(packing, "_gather", side_effect=packing._gather) as gather_spy:
        rankings = packing._search(
            index, statistics, np.ones(400, bool), seeds, *query_args, depth=50
        )
    assert [call.args[-1] for call in gather_spy.call_args_list] == [28, 50]
    for seed, expected in zip(seeds, reference_bm25_scores(texts)[seeds]):
        doc_indices, scores = packing._decode_sort_keys(rankings[seed], seed, 400)
        assert scores == pytest.approx(np.sort(expected)[::-1][:50], rel=1e-5)
        assert (
            scores == pytest.approx(expected[doc_indices], rel=1e-5)
            and len(set(doc_indices)) == 50
        )


def test_top_k_pruning_matches_full_sort():
    rng = np.random.default_rng(3)
    seeds = np.arange(0, 900, 30)
    doc_indices = rng.permutation(900)
    # Many of these scores become ties after rounding.
    scores = rng.integers(0, 6, (900, 30)) * (1 + rng.uniform(-1e-9, 1e-9, (900, 30)))
    collector = packing.TopKCollector(seeds, 900, depth=20)
    for start in range(0, 900, 25):
        collector.add(doc_indices[start : start + 25], scores[start : start + 25])
    expected = np.sort(
        packing._encode_sort_keys(doc_indices[:, None], scores, seeds, 900).T
    )[:, -20:]
    assert np.sort(collector.keys()).tolist() == expected.tolist()


def test_search_task_releases_unused_arrow_memory():
    statistics = packing.CorpusStatistics(np.ones(packing._TERM_SLOTS, np.float32), 1.0)
    query_args = np.array([7]), Ragged(np.array([0]), np.array([0, 1]))
    with patch.object(pa, "default_memory_pool") as mock_pool:
        keys = packing._rank_documents(
            iter([]), statistics, np.ones(2, bool), np.array([0]), *query_args, depth=2
        )
    assert mock_pool.return_value.release_unused.called and keys.tolist() == [[-1, -1]]


def test_tokenizer_and_word_cache_are_freed_immediately_when_unreferenced(vocabulary):
    tokenizer = WordTokenizer.from_file(vocabulary)
    tokenizer.encode(pa.array(["some words"]), end_id=1)
    tokenizer_ref = weakref.ref(tokenizer)
    del tokenizer
    assert tokenizer_ref() is None


def test_packs_corpus_without_words(spark, vocabulary):
    rows = [(1, None), (2, ""), (3, " ?! ")]
    pieces_df = packing.pack_documents(
        documents(spark, rows), vocabulary, window=16, end_id=1
    )
    assert len(assert_complete_and_contiguous(pieces_df, rows, vocabulary, 16)) == 1


def test_windows_are_filled_with_documents_matching_seed_topic(spark, vocabulary):
    rng = random.Random(9)
    topics = [
        "cat dog bird fish",
        "red blue green pink",
        "one two three four",
        "car bus van ship",
    ]
    docs_df = documents(
        spark,
        [(i, " ".join(rng.choices(topics[i % 4].split(), k=9))) for i in range(400)],
    )
    neighbours = (
        packing.pack_documents(docs_df, vocabulary, window=64, end_id=1)
        .where("relevance IS NOT NULL")
        .collect()
    )
    assert sum(
        piece.doc_id % 4 == piece.seed_id % 4 for piece in neighbours
    ) > 0.9 * len(neighbours)


def test_build_sequences_concatenates_pieces_into_padded_windows(spark, vocabulary):
    pieces_df = packing.pack_documents(
        documents(spark, [(4, "a a a a a")]), vocabulary, window=4, end_id=1
    )
    windows = [
        (decode_token_ids(row[1]), *row[2:])
        for row in collect_sorted_rows(
            packing.build_sequences(pieces_df, window=4, pad_id=300)
        )
    ]
    assert windows == [([320] * 4, [4], [4]), ([320, 1, 300, 300], [4], [2])]
    assert (
        packing.pack_documents(
            documents(spark, []), vocabulary, window=4, end_id=1
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "changes", [{}, {"normalizer": None}], ids=["lower case", "case kept"]
)
def test_fast_paths_match_reference_tokenizer(vocabulary, tmp_path, changes):
    with open(vocabulary, encoding="utf-8") as file:
        (tmp_path / "changed.json").write_text(json.dumps(json.load(file) | changes))
    rng = random.Random(18)
    path = str(tmp_path / "changed.json")
    fragments = [
        *map(chr, range(0x100)),
        *"  ..,!'aAsJ\u030c\u0338İΣ" * 9,
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    tokenizer = WordTokenizer.from_file(path)
    reference = Tokenizer.from_file(path)
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert (
        tokenizer.folds == (not changes)
        and tokenizer.encode(pa.array(texts), 1).to_arrow().to_pylist() == expected
    )


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="encodes white space"):
        WordTokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))


def test_training_pieces_query_packs_all_documents_with_low_padding(
    spark, small_data, vocabulary
):
    rows = collect_sorted_rows(
        queries.read_corpus_table(spark, small_data, "documents"), "doc_id", "text"
    )
    pieces_df = queries.training_pieces(
        queries.read_corpus_table(spark, small_data, "documents")
    ).checkpoint()
    window_lengths = assert_complete_and_contiguous(pieces_df, rows, vocabulary, 2_048)
    assert sum(window_lengths) > 0.98 * 2_048 * len(window_lengths)
    assert all(
        piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces_df.collect()
    )
    assert collect_sorted_rows(
        queries.packed_pieces(spark, small_data)
    ) == collect_sorted_rows(pieces_df.drop("ids"))

import hashlib
import random
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.byte_bpe import ByteBpe, Codec, read_ranks
from orderlake.llm.pieces import SPLIT_PATTERN, newer_characters
from orderlake.llm.transducer import Merges, Transducer, IncrementalUtf8Decoder
from orderlake.llm.word_memo import WordCache
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def codecs(request):
    ranks = read_ranks(queries.get_tokenizer_path(f"{request.param}.tiktoken"))
    return Codec(Merges(ranks)), make_tiktoken_encoding(ranks)


fragments = st.sampled_from(
    [*" \n\t\xa0\x1c\u2003a'sé0=-😀中", "  ", "'ll", "the", "<|endoftext|>"]
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(fragments | st.text("abehnrst")).map("".join), min_size=1, max_size=4
    )
)
def test_token_ids_match_tiktoken_and_round_trip(codecs, texts):
    codec, reference = codecs
    ids = codec.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_pretokenization_matches_tiktoken_across_unicode_scripts(codecs):
    codec, reference = codecs
    code_points = [
        *range(0x3100),
        *range(0x3100, sys.maxunicode, 23),
        *sorted(map(ord, newer_characters())),
    ]
    characters = (
        chr(code_point)
        for code_point in code_points
        if unicodedata.category(chr(code_point)) != "Cs"
    )
    text = "".join(f"{character}'s {character}  " for character in characters)
    assert codec.encode(pa.array([text])).to_pylist() == [
        reference.encode_ordinary(text)
    ]


@pytest.mark.parametrize("alphabet", ["a", "=", "-", "ab", "aehnrst"])
def test_transducer_lookahead_is_bounded_despite_state_eviction(codecs, alphabet):
    codec, reference = codecs
    text = "".join(random.Random(15).choices(alphabet, k=6_000))
    byte_iter = iter(text.encode())
    ids = []
    emitted_bytes = 0
    for token in Transducer(codec.merges, max_arcs=500).encode(byte_iter):
        assert len(text) - byte_iter.__length_hint__() - emitted_bytes < 300
        emitted_bytes += len(reference.decode_single_token_bytes(token))
        ids.append(token)
    assert ids == reference.encode_ordinary(text)


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = {**SINGLE_BYTE_RANKS, b"abc": 256}
    assert Codec(Merges(ranks)).encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [256],
        [97, 98, 99, 100],
    ]
    with pytest.raises(ValueError, match="rank after"):
        Merges({**ranks, b"bc": 257})


@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"),
            max_size=5,
        ).map(bytes)
    )
)
def test_incremental_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = IncrementalUtf8Decoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_decode_stream_emits_character_on_its_final_token():
    token_batches = (np.array([byte]) for byte in "a😀".encode() + b"\xc3")
    assert list(Codec(Merges(SINGLE_BYTE_RANKS)).decode_stream(token_batches)) == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "\ufffd",
    ]


def test_word_cache_encodes_each_word_once_until_full():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words)
        or [[len(word)] * len(word) for word in words],
        max_bytes=200,
    )
    for words in (["ab", "c", "ab"], ["c", "x" * 99, "ab"], ["c", "c", "c"]):
        ids = cache.join_ids(pa.array(words), np.array([0, 0, 3])).to_pylist()
        assert ids == [[], [len(word) for word in words for _ in word]]
    assert misses == ["ab", "c", "x" * 99, "c"]


def test_edge_case_rows_round_trip(spark):
    tokenizer = ByteBpe.from_file(
        spark, queries.get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(16), 200_000)]),
        (None, "again"),
        (None, "again"),
    ]
    docs_df = documents(spark, rows).withColumn("ids", F.lit("old"))
    for result_df in (
        tokenizer.decode(tokenizer.encode(docs_df)),
        tokenizer.round_trip(docs_df),
    ):
        assert result_df.filter("decoded = coalesce(text, '')").count() == len(rows)
    assert tokenizer.round_trip(docs_df.limit(0)).collect() == []
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([64, -1, None, 10**6],)], "ids ARRAY<INT>"
    )
    assert collect_sorted_rows(tokenizer.decode(invalid_ids_df), "decoded") == [
        ("",),
        ("a" + "\ufffd" * 3,),
    ]


def test_token_round_trip_query_digests_match_tiktoken(spark, small_data):
    reference = make_tiktoken_encoding(
        read_ranks(queries.get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_corpus_table(spark, small_data, "documents"), "doc_id", "text"
    ):
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(payload.encode()).hexdigest()
            for payload in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.token_round_trip(spark, small_data)) == expected

"""Byte-level BPE encoding and decoding of document columns, with tiktoken-compatible token ids."""

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import pieces
from orderlake.llm.tasks import (
    map_batches,
    prepare_workers,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from orderlake.llm.transducer import Merges, Transducer, IncrementalUtf8Decoder
from orderlake.llm.word_memo import WordCache
from orderlake.llm.words import SPACE, utf8_bytes

_IDS_PER_STEP = 4_096
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Codec:
    """Executor-side BPE encoder and decoder. The transducer and word cache are populated lazily."""

    merges: Merges
    symbols: frozenset[str] = field(default_factory=pieces.newer_characters)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. The input must not contain nulls."""
        data, offsets = utf8_bytes(texts)
        split_points = _find_safe_split_points(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        )
        return self._memo.join_ids(words, np.searchsorted(split_points, offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        texts = []
        for row in id_lists:
            ids = row.values.fill_null(-1).to_numpy() if row.is_valid else ()
            chunks = (
                ids[start : start + _IDS_PER_STEP]
                for start in range(0, len(ids), _IDS_PER_STEP)
            )
            texts.append("".join(self.decode_stream(chunks)))
        return pa.array(texts, pa.string())

    def decode_stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the decoded text for each chunk of token ids, then flush any incomplete UTF-8 sequence."""
        decoder = IncrementalUtf8Decoder()
        unknown_id = len(self._spellings) - 1
        for ids in chunks:
            tokens = self._spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
            yield decoder.feed(utf8_bytes(tokens)[0].tobytes())
        yield decoder.finish()

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens = {rank: token for token, rank in self.merges.ranks.items()}
        return pa.array(
            [tokens.get(rank, _REPLACEMENT_BYTES) for rank in range(max(tokens) + 2)],
            pa.large_binary(),
        )

    @cached_property
    def _memo(self) -> WordCache:
        transducer = Transducer(self.merges)
        ranks = self.merges.ranks

        def encode_word(word: str) -> list[int]:
            ids = []
            for piece in map(str.encode, pieces.split(word, self.symbols)):
                ids.extend(
                    (ranks[piece],) if piece in ranks else transducer.encode(piece)
                )
            return ids

        return WordCache(lambda words: [encode_word(word) for word in words])


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer whose vocabulary is broadcast to all executors.

    All transformations are row-wise and need no shuffle. Duplicate rows are preserved, empty input gives empty
    output, and existing output columns are overwritten. Texts are encoded in linear time, without truncation.
    """

    codec: Broadcast

    @classmethod
    def from_file(cls, spark: SparkSession, ranks_file: str) -> "ByteBpe":
        """Build a tokenizer from a rank file with one Base64-encoded token and its rank per line."""
        prepare_workers(spark)
        return cls(spark.sparkContext.broadcast(Codec(Merges(read_ranks(ranks_file)))))

    def encode(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "ids"
    ) -> DataFrame:
        """Add a column of token ids. Null is treated as empty, and special tokens are encoded as ordinary text."""
        codec = self.codec
        ids = map_batches(
            docs.sparkSession,
            sanitize_text(text_col),
            lambda texts: codec.value.encode(texts),
            "ARRAY<INT>",
        )
        return docs.withColumn(output_col, ids)

    def decode(
        self, docs: DataFrame, ids_col: str = "ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add a column of decoded text. Null is treated as empty; unknown ids and malformed bytes become U+FFFD."""
        codec = self.codec
        texts = map_batches(
            docs.sparkSession,
            F.col(ids_col),
            lambda id_lists: codec.value.decode(id_lists),
            "STRING",
        )
        return docs.withColumn(output_col, texts)

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``ids`` and ``decoded`` in a single Python pass. Equivalent to ``encode`` followed by ``decode``."""
        codec = self.codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            return to_struct_array(ids=ids, decoded=codec.value.decode(ids))

        return_type = "STRUCT<ids: ARRAY<INT>, decoded: STRING>"
        result = map_batches(
            docs.sparkSession, sanitize_text(text_col), encode_and_decode, return_type
        )
        return with_struct_fields(docs, result, ["ids", "decoded"])


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a rank file into a token-to-rank mapping."""
    lines = map(bytes.split, filter(None, Path(ranks_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets that no pre-token can span: text boundaries and spaces that follow a visible character.

    Only printable ASCII and two-byte characters from U+00C0 count as visible. Missing a split point is harmless.
    """
    is_visible = (data > SPACE) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_visible[:-1] & (data[1:] == SPACE)
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)

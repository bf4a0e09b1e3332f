"""Vectorized word splitting, shingling and hashing for batches of texts, without per-word Python objects."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

SPACE = 0x20

_CHUNK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)
_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
)


class Words:
    """The space-delimited words of a batch of texts stored in one contiguous byte buffer."""

    def __init__(self, data: bytearray, text_offsets: np.ndarray):
        self._data = data
        # Sliding-window view of the eight bytes starting at each position.
        self._chunks = np.ndarray(
            len(data) - _CHUNK_BYTES + 1, "<u8", data, strides=(1,)
        )
        in_word = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._sizes = boundaries[1::2] - self._starts
        self._offsets = np.searchsorted(self._starts, text_offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and lowercase ASCII letters."""
        data, offsets = _pad_with_spaces(texts)
        return cls(data.translate(_ASCII_NORMALIZATION_TABLE), offsets)

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Lowercase texts and split on non-alphanumeric ASCII, Latin-1 symbols and the General Punctuation block."""
        data, offsets = _pad_with_spaces(pc.utf8_lower(texts))
        data = data.translate(_ASCII_SYMBOLS_TO_SPACES)
        view = np.frombuffer(data, np.uint8)
        latin1_starts = np.flatnonzero(view == 0xC2)
        punct_starts = np.flatnonzero(view == 0xE2)
        view[punct_starts[view[punct_starts + 1] == 0x80, None] + np.arange(3)] = SPACE
        view[latin1_starts[:, None] + np.arange(2)] = SPACE
        return cls(data, offsets)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, grouped by text."""
        hashes = mix64(
            self._load(self._starts, self._sizes)
            + self._sizes.view(np.uint64) * _GOLDEN
        )
        long_idx = np.flatnonzero(self._sizes > _CHUNK_BYTES)
        counts = (self._sizes[long_idx] - 1) // _CHUNK_BYTES
        offsets = _CHUNK_BYTES * concat_ranges(np.ones_like(counts), counts)
        chunks = self._load(
            self._starts[long_idx].repeat(counts) + offsets,
            self._sizes[long_idx].repeat(counts) - offsets,
        )
        tail_hashes = Ragged(
            mix64(mix64(chunks) + offsets.view(np.uint64)), lengths_to_offsets(counts)
        )
        hashes[long_idx] = mix64(hashes[long_idx] + tail_hashes.sums())
        return Ragged(hashes, self._offsets)

    def with_stems(self, stem_sizes: Sequence[int]) -> tuple[Ragged, np.ndarray]:
        """Return each text's word hashes and integer-encoded stems, plus the source word index of each feature.

        A stem is a proper prefix of a word, at most eight bytes long.
        """
        sizes = np.array([0, *stem_sizes])
        features = self._chunks[self._starts][:, None] & _LOW_BYTE_MASKS[sizes]
        features[:, 0] = self.hashes().values
        indices = np.flatnonzero(self._sizes[:, None] > sizes)
        return Ragged(features.ravel().view(np.int64), self._offsets * len(sizes)).keep(
            indices
        ), indices // len(sizes)

    def spell(self, word_index: int) -> str:
        """Return the word at a batch-wide index as a string."""
        start = self._starts[word_index]
        return self._data[start : start + self._sizes[word_index]].decode()

    def _load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._chunks[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles of ``shingle_size`` words as 64-bit hashes in ascending order.

    A shorter text yields a single shingle of all its words. A text with no words yields no shingles.
    """
    word_hashes = Words.between_spaces(texts).hashes()
    padding = np.where(
        word_hashes.lengths > 0, np.maximum(shingle_size - word_hashes.lengths, 0), 0
    )
    padded = np.insert(word_hashes.values, word_hashes.offsets[1:].repeat(padding), 0)
    rolling_hashes = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for position in range(shingle_size):
        rolling_hashes *= _GOLDEN
        rolling_hashes ^= padded[position : position + len(rolling_hashes)]
    lengths = word_hashes.lengths + padding
    counts = np.maximum(lengths - shingle_size + 1, 0)
    shingles = mix64(
        rolling_hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]
    )
    return Ragged(shingles.view(np.int64), lengths_to_offsets(counts)).tally()[0]


def hash_sets(sets: Ragged) -> np.ndarray:
    """Return a 64-bit fingerprint for each set of hashes. Equal sets have the same fingerprint."""
    return (
        Ragged(mix64(sets.values.view(np.uint64)), sets.offsets).sums().view(np.int64)
    )


def _pad_with_spaces(texts: pa.Array) -> tuple[bytearray, np.ndarray]:
    """Concatenate texts with a space before each and one chunk of trailing spaces. Return the buffer and offsets."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), " ")
    )
    padded = bytearray(data)
    padded.extend(b" " * _CHUNK_BYTES)
    return padded, offsets

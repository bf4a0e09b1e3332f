"""Apply a ``tokenizers`` definition to a large corpus, using a word cache to avoid encoding every text in full."""

import re
import string
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderlake.llm.ragged import Ragged
from orderlake.llm.word_memo import WordCache, concat_selected_lists

# A plain word consists of Latin-1 letters, optionally followed by these punctuation marks.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&)*,.:;?]'

_PLAIN_LETTERS = re.compile(f"[{''.join(filter(str.islower, _LETTERS))}]+")

_PROBE_TEXT = " ".join(
    [
        "One two,\n\t3  it's",
        _LETTERS + _PUNCTUATION,
        *_LETTERS,
        *(f"End{mark}" for mark in _PUNCTUATION),
    ]
)


@dataclass(frozen=True)
class WordTokenizer:
    """Wraps a tokenizer that discards whitespace, so each distinct word needs to be encoded only once.

    ``folds`` means the tokenizer also lowercases and splits off punctuation. All variants of a plain word then
    share one cache entry, which is encoded directly by the tokenizer's model.
    """

    definition: str
    folds: bool

    @classmethod
    def from_file(cls, path: str) -> "WordTokenizer":
        """Load a definition and try out which shortcuts it allows. One that encodes white space is refused."""
        definition = Path(path).read_text(encoding="utf-8")
        for normalizes in (True, False):
            candidate = cls(definition, normalizes)
            ids = candidate.encode(pa.array([_PROBE_TEXT]), end_id=0).values[:-1]
            if (
                ids.tolist()
                == candidate._tokenizer.encode(
                    _PROBE_TEXT, add_special_tokens=False
                ).ids
            ):
                return cls(definition, normalizes)
        raise ValueError(
            f"{path} encodes white space; packing needs a tokenizer that drops it"
        )

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return the token ids of each text, followed by ``end_id``."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = words.values.dictionary_encode()
        parts = pc.ascii_split_whitespace(
            _normalize_words(encoded.dictionary) if self.folds else encoded.dictionary
        )
        word_ids = self._memo.join_ids(parts.values, parts.offsets.to_numpy())
        ids = concat_selected_lists(word_ids, encoded.indices, words.offsets.to_numpy())
        offsets = ids.offsets.to_numpy()
        return Ragged(
            np.insert(ids.values.to_numpy(), offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _memo(self) -> WordCache:
        # Avoid capturing self: the reference cycle would keep this object and its cache alive in a reused worker.
        tokenizer = self._tokenizer
        model = self._tokenizer.model
        normalizes = self.folds
        pre_tokenizer = tokenizer.pre_tokenizer
        char_map = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
            if pre_tokenizer
        }

        def encode_word(word: str) -> list[int]:
            if normalizes and _PLAIN_LETTERS.fullmatch(word):
                return [token.id for token in model.tokenize(word.translate(char_map))]
            return tokenizer.encode(word, add_special_tokens=False).ids

        return WordCache(lambda words: [encode_word(word) for word in words])


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and insert a space before their trailing punctuation. Leave other words unchanged."""
    letters = pc.ascii_rtrim(words, _PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_plain = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
    return pc.if_else(
        is_plain,
        pc.binary_join_element_wise(pc.utf8_lower(letters), suffixes, " "),
        words,
    )

"""Pre-tokenize text into the pieces that byte-level BPE encodes independently.

Letter and number categories depend on the Unicode version, and the regex package may use a newer version than
tiktoken. tiktoken is therefore probed once for the characters it recognizes; it never processes documents.
"""

import sys
from functools import cache
from itertools import chain

import regex
import tiktoken

# Pre-tokenization pattern expected by the public BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_LETTER_OR_NUMBER = r"[\p{L}\p{N}]"


@cache
def newer_characters() -> frozenset[str]:
    """Return the characters that the regex package classifies as letters or numbers but tiktoken as unassigned."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # An encoding drops any text that its pattern does not match.
    encoding = tiktoken.Encoding(
        "sieve",
        pat_str=_LETTER_OR_NUMBER,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    known_chars = encoding.decode(encoding.encode_ordinary(all_chars))
    return frozenset(regex.findall(_LETTER_OR_NUMBER, all_chars)).difference(
        known_chars
    )


def split(text: str, symbols: frozenset[str]) -> list[str]:
    """Pre-tokenize text, treating characters in ``symbols`` as neither letters nor numbers."""
    if text.isascii() or symbols.isdisjoint(text):
        return _SPLIT_REGEX.findall(text)
    masked = "".join("#" if char in symbols else char for char in text)
    return [
        text[match.start() : match.end()] for match in _SPLIT_REGEX.finditer(masked)
    ]

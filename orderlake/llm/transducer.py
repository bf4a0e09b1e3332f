"""Byte-pair encoding as a finite-state transducer, and UTF-8 decoding as a state machine.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent token pair
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). A nondeterministic transducer
can therefore guess token boundaries and validate each token against the previous one. The determinized transducer
tracks all candidate tokenizations and emits their common prefix, with a lookahead bounded by the vocabulary.
It is far too large to precompute, so states and arcs are built lazily.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from os.path import commonprefix

# Well-formed UTF-8 (Unicode, table 3-7): lead byte ranges and the valid range of each continuation byte.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: ranges for lead_bytes, ranges in _UTF8_SEQUENCES for byte in lead_bytes
}


class Merges:
    """A BPE merge table, built from a ranked vocabulary, that maps each token to the pair it is merged from."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank every single byte")
        self.ranks = dict(ranks)
        self.parts = {
            token: parts
            for token in ranks
            if len(token) > 1 and (parts := self._last_merge(token))
        }
        if any(
            self._made_at(part) > ranks[token]
            for token, parts in self.parts.items()
            for part in parts
        ):
            raise ValueError(
                "every token must rank after the two that it is merged from"
            )
        self.beginnings = {
            token[:size] for token in self.parts for size in range(2, len(token) + 1)
        }

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether encoding the concatenation of two tokens yields the same two tokens.

        Undoes their merges in reverse rank order, checking at each step that no merge across the token boundary
        would have taken priority. Ties in rank go to the leftmost merge.
        """
        rank_limit = math.inf
        while self.ranks.get(left + right, math.inf) >= rank_limit:
            left_rank = self._made_at(left)
            right_rank = self._made_at(right)
            if left_rank > right_rank:
                rank_limit, left = left_rank, self.parts[left][1]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self.parts[right][0]
            else:
                return True
        return False

    def _made_at(self, token: bytes) -> int:
        return self.ranks[token] if len(token) > 1 else -1

    def _last_merge(self, token: bytes) -> tuple[bytes, ...] | None:
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, index = min(
                (self.ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            if rank == math.inf:
                return None
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return tuple(parts)


class Transducer:
    """A deterministic BPE transducer. Each state is the bytes read but not yet emitted, initially empty.

    The state cache is cleared when it would exceed ``max_arcs`` arcs, which affects speed but not the output.
    """

    def __init__(self, merges: Merges, max_arcs: int = 400_000):
        self._merges, self._max_arcs = merges, max_arcs
        self._arcs: list[dict[bytes, tuple[bytes, tuple[int, ...]]]] = [
            {} for _ in range(256)
        ]
        self._forget()

    def encode(self, data: Iterable[int]) -> Iterator[int]:
        """Encode a byte stream, yielding each token id as soon as further input cannot change it."""
        arcs, state = self._arcs, b""
        for byte in data:
            state, emitted = arcs[byte].get(state) or self._add_arc(state, byte)
            if emitted:
                yield from emitted
        yield from map(self._merges.ranks.get, self._ending(state))

    def _add_arc(self, state: bytes, byte: int) -> tuple[bytes, tuple[int, ...]]:
        if self._arc_count >= self._max_arcs:
            self._forget()
        # The token containing the new byte can start at that byte or at any pending suffix that is a token prefix.
        pending = state + bytes([byte])
        starts = (
            i for i in range(len(state)) if pending[i:] in self._merges.beginnings
        )
        common_tokens = commonprefix(
            [self._ending(state), *(self._ending(pending[:i]) for i in starts)]
        )
        arc = pending[sum(map(len, common_tokens)) :], tuple(
            map(self._merges.ranks.get, common_tokens)
        )
        self._arcs[byte][state] = arc
        self._arc_count += 1
        return arc

    def _ending(self, state: bytes) -> tuple[bytes, ...]:
        """Return the tokens to emit if the input ends in this state."""
        cache, merges = self._endings, self._merges
        cached_length = len(state)
        while state[:cached_length] not in cache:
            cached_length -= 1
        for end in range(cached_length + 1, len(state) + 1):
            for start in range(end):
                token = state[start:end]
                prefix = cache[state[:start]]
                if (
                    len(token) == 1
                    or token in merges.parts
                    and (not prefix or merges.stay_apart(prefix[-1], token))
                ):
                    cache[state[:end]] = (*prefix, token)
                    break
        return cache[state]

    def _forget(self) -> None:
        for arcs in self._arcs:
            arcs.clear()
        self._endings: dict[bytes, tuple[bytes, ...]] = {b"": ()}
        self._arc_count = 0


class IncrementalUtf8Decoder:
    """A streaming UTF-8 decoder that buffers only the bytes of an incomplete character.

    The output matches decoding the whole input, regardless of chunk boundaries. Malformed sequences become U+FFFD.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode a chunk and return the characters it completes."""
        data = self._held + data
        # UTF-8 is self-synchronizing, so the last three bytes determine the state.
        expected, pending_count = (), 0
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected = expected[1:]
                pending_count = pending_count + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                pending_count = 1
        boundary = len(data) - pending_count if expected else len(data)
        self._held = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream. An incomplete character becomes U+FFFD."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")

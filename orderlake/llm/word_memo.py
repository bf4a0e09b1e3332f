"""Cache token ids by word so that a task encodes each distinct word only once."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ID_LIST_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 4_096


class WordCache:
    """An exact-match cache backed by Arrow arrays, much smaller than a dict. Cleared once it exceeds ``max_bytes``."""

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int = 64 << 20,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def join_ids(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given a flat array of ``words`` and the text boundary ``offsets``."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        slots = self._slots(dict_encoded.dictionary)
        return concat_selected_lists(
            self._ids.take(slots), dict_encoded.indices, offsets
        )

    def _slots(self, distinct_words: pa.Array) -> np.ndarray:
        match_indices = pc.index_in(self._words, value_set=distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(slots < 0)
        slots[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = distinct_words.take(miss_indices)
        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(pa.array(self._encode(batch), _ID_LIST_TYPE) for batch in batches),
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return slots

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _ID_LIST_TYPE)


def concat_selected_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them in groups delimited by ``offsets`` into ``indices``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)

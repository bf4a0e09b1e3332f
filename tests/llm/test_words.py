import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm.logistic import fit_logistic, sigmoid
from orderlake.llm.tasks import SLICE_BYTES, iter_text_slices
from orderlake.llm.words import Words, hash_sets, build_shingle_sets
from tests.llm.corpus import shingles

text_fragment_strategy = st.sampled_from(
    ["a", "A", "É", "é", "\x00", "abcdefgh", " ", "\n", "\x0b", "\xa0"]
)
nullable_text_strategy = st.none() | st.lists(text_fragment_strategy).map("".join)


@given(st.lists(nullable_text_strategy, max_size=6), st.integers(1, 5))
def test_shingle_hashing_preserves_set_overlap_and_equality(batch, shingle_size):
    hashed_shingles = build_shingle_sets(
        pa.array(["skipped", *batch], pa.string())[1:], shingle_size
    )
    actual = [
        set(hashed_shingles.values[span].tolist()) for span in hashed_shingles.spans()
    ]
    set_hashes = hash_sets(hashed_shingles)
    expected = [shingles(text, shingle_size) for text in batch]
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]
    assert [[a == b for a in set_hashes] for b in set_hashes] == [
        [a == b for a in expected] for b in expected
    ]


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(Words.between_spaces(pa.array(words)).hashes().values)) == 100


def test_tokenization_ignores_punctuation_and_case():
    words = Words.without_punctuation(pa.array(["ÉTÉ!! «été» “Été”—x_1", None]))
    assert [words.spell(i) for i in range(5)] == ["été", "été", "été", "x", "1"]
    assert words.hashes().lengths.tolist() == [5, 0]


def test_large_batches_are_sliced_without_splitting_texts():
    batch = pa.array(["x" * (SLICE_BYTES // 3), None] * 8 + ["y" * 3 * SLICE_BYTES])
    slices = list(iter_text_slices(batch))
    assert len(slices) > 2 and pa.concat_arrays(slices) == batch


def test_logistic_regression_recovers_known_weights():
    features = np.column_stack([np.ones(9), np.linspace(-2, 2, 9)])
    trial_counts = np.full(9, 1e9)
    weights = fit_logistic(
        features,
        trial_counts * sigmoid(features @ [-1, 3]),
        trial_counts,
        np.array([8, -8]),
        ridge=1,
    )
    assert np.allclose(weights, [-1, 3], atol=1e-4)

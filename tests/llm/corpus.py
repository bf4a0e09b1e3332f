"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "naïve 😀 𝔘nicode\u00a0text\x00\x1c end ",
    "x" * 5_000,
    "a b " * 9,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key size set_id root row_key row_key_0 fields_0 evidence_0 shard count value toxic cell".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text in which short words repeat often and long words rarely do."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to expose column name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(
        3
    )
    return docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    ).checkpoint()


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def all_similar_pairs(
    texts: list[str | None], threshold_pct: int = 80, width: int = 5
) -> dict[tuple[int, int], float]:
    """Return Jaccard similarities at or above the threshold, keyed by (higher index, lower index)."""
    sets = [shingles(text, width) for text in texts]
    return {
        (high, low): len(sets[low] & sets[high]) / len(sets[low] | sets[high])
        for low, high in combinations(range(len(sets)), 2)
        if sets[low]
        and 100 * len(sets[low] & sets[high])
        >= threshold_pct * len(sets[low] | sets[high])
    }


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def build_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Build a shuffled corpus for deduplication tests.

    Includes exact duplicates, near-duplicates on both sides of the threshold, a chain of overlapping texts,
    shared passages and very short texts.
    """
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 60) for _ in range(20)),
    ]
    for length in (9, 14, 30, 70, 150, 400):
        base = generate_text(rng, length)
        texts += [
            base,
            base.upper().replace("Ñ", "ñ").replace("É", "é"),
            f"{base} more",
            f"and {base} more",
        ]
        texts += [
            replace_random_words(rng, base, rng.randint(1, length // 35 + 1))
            for _ in range(12)
        ]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    shared_passage = generate_text(rng, 60)
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(4, 30))}" for _ in range(50)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 40))) for _ in range(80)]
    rng.shuffle(texts)
    return texts

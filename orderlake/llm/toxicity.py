"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

Toxicity depends on a few words, and cosine similarity over all words would retrieve examples by topic instead.
As is usual for k-NN text classifiers, supervised feature selection restricts the vocabulary to predictive terms.
Search over those terms is exact and uses TF-IDF cosine similarity, with document frequencies from the full corpus.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.block_max import BlockMaxIndex
from orderlake.llm.logistic import Calibration
from orderlake.llm.minhash import MinHash
from orderlake.llm.ragged import Ragged, lengths_to_offsets
from orderlake.llm.tasks import (
    lean_staging,
    map_texts,
    to_struct_array,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from orderlake.llm.words import Words
from orderlake.operators.joins import broadcast_if_small, null_safe_join
from orderlake.sources.scratch import Stage

# Terms are whole words plus their prefixes of these lengths, so that inflected forms and compounds share terms.
_STEM_BYTES = range(4, 9)

# Minimum number of examples and minimum toxicity odds ratio for a term to be selected.
_FEWEST_EXAMPLES, _LEAST_ODDS_RATIO = 3, 4.0

# Examples that share an LSH band are near duplicates and add no information beyond the first.
_DEDUP_MINHASH = MinHash(permutations=32, band_size=4)


@dataclass(frozen=True)
class Vocabulary:
    """The term hashes that define the vector space. A term's index is its dimension."""

    terms: np.ndarray

    def find(self, words: Words) -> tuple[Ragged, np.ndarray]:
        """Return the dimension of each term occurrence, grouped by text, and the index of its source word."""
        terms, word_indices = words.with_stems(_STEM_BYTES)
        dimensions = self._lookup.get_indexer(terms.values)
        match_indices = np.flatnonzero(dimensions >= 0)
        return (
            Ragged(dimensions, terms.offsets).keep(match_indices),
            word_indices[match_indices],
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return each text's sparse term frequency vector as distinct ``dimensions`` and their ``counts``."""
        dimensions, counts = self.find(Words.without_punctuation(texts))[0].tally()
        return to_struct_array(
            dimensions=dimensions.to_arrow(),
            counts=Ragged(counts, dimensions.offsets).to_arrow(),
        )

    @cached_property
    def _lookup(self) -> pd.Index:
        return pd.Index(self.terms)


@dataclass(frozen=True)
class ExampleSearch:
    """An index of labelled examples for nearest-neighbour search inside a Spark task."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    is_toxic: np.ndarray

    def evidence(self, texts: pa.Array, k: int) -> pa.Array:
        """Return each text's k nearest ``neighbours`` and its words that match the vocabulary (``telling_words``)."""
        words = Words.without_punctuation(texts)
        term_matches, word_indices = self.vocabulary.find(words)
        dimensions, counts = term_matches.tally()
        weights = compute_normalized_tfidf(dimensions, counts, self.idf)
        empty_result = np.empty(0, np.int64), np.empty(0)
        results = [
            (
                self.index.nearest(dimensions.values[span], weights[span], k)
                if span.stop > span.start
                else empty_result
            )
            for span in dimensions.spans()
        ]
        example_indices, cosines = (
            np.concatenate(parts) for parts in zip(empty_result, *results)
        )
        neighbours = pa.ListArray.from_arrays(
            lengths_to_offsets([len(scores) for _, scores in results]),
            to_struct_array(
                doc_id=self.doc_ids[example_indices],
                toxic=self.is_toxic[example_indices],
                cosine=cosines,
            ),
        )
        matched_words = [
            sorted({words.spell(i) for i in set(word_indices[span].tolist())})
            for span in term_matches.spans()
        ]
        return to_struct_array(
            neighbours=neighbours,
            telling_words=pa.array(matched_words, pa.list_(pa.string())),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that uses only a text's words as features. Create one with ``fit``."""

    search: Broadcast
    neighbours: int
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, with ``neighbours`` and ``telling_words`` as evidence.

        Every row is scored on its full text, and existing columns with these names are replaced. A text with no
        vocabulary terms, such as a null or empty one, has no neighbours and gets the calibrated score for such
        examples. Ties between equally similar examples are broken deterministically.
        """
        evidence = _compute_evidence(docs, self.search, self.neighbours)
        docs = with_struct_fields(docs, evidence, ["neighbours", "telling_words"])
        return docs.withColumn(
            "score",
            self.calibration.probability(
                vote(F.col("neighbours"), F.col("telling_words"))
            ),
        )

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        evidence_col = unique_column_name(docs, "evidence")
        evidence_df = docs.withColumn(
            evidence_col, _compute_evidence(docs, self.search, self.neighbours)
        )
        vote_share = vote(
            F.col(evidence_col)["neighbours"], F.col(evidence_col)["telling_words"]
        )
        return evidence_df.where(
            self.calibration.probability(vote_share) < threshold
        ).drop(evidence_col)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    false_discovery_rate: float = 0.05,
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Uses at most ``max_examples`` labelled documents, sampled by hash, and at most ``max_terms`` terms. Together
    these bound the size of the index broadcast to each executor. Null labels and ids are ignored, and an id with
    conflicting labels is treated as toxic. With no toxic examples, every score is close to zero.
    """
    spark = docs.sparkSession
    with lean_staging(spark) as stage:
        examples = _drop_near_duplicates(
            stage(_sample_examples(docs, labels, max_examples)), max_examples, stage
        )
        vocabulary = Vocabulary(
            _select_significant_terms(examples, max_terms, false_discovery_rate, stage)
        )
        return_type = "STRUCT<dimensions: ARRAY<BIGINT>, counts: ARRAY<BIGINT>>"
        term_counts = map_texts(
            spark, sanitize_text(), vocabulary.count, return_type
        ).alias("counted")
        idf = _compute_idf(docs, term_counts["dimensions"], len(vocabulary.terms))
        vectors = examples.select("doc_id", "toxic", "key", term_counts).select(
            "doc_id", "toxic", "key", "counted.*"
        )
        search = spark.sparkContext.broadcast(
            _index_examples(stage(vectors), vocabulary, idf, max_examples)
        )

        # Calibrate on leave-one-out votes so that each example is scored like an unseen text.
        evidence_df = examples.select(
            "doc_id",
            "toxic",
            _compute_evidence(examples, search, neighbours + 1).alias("found"),
        )
        other_neighbours = F.slice(
            F.filter("found.neighbours", lambda x: x["doc_id"] != F.col("doc_id")),
            1,
            neighbours,
        )
        vote_share = vote(other_neighbours, F.col("found.telling_words"))
        return ToxicityModel(
            search, neighbours, Calibration.fit(evidence_df, vote_share, F.col("toxic"))
        )


def vote(neighbours: Column, matched_words: Column) -> Column:
    """Return the toxic share of the votes, weighted by squared cosine and smoothed with one full non-toxic vote.

    Cosine similarity cannot distinguish one isolated word from several with the same stem, so toxic votes are
    multiplied by the number of distinct matched words.
    """

    def sum_weights(voters: Column) -> Column:
        return F.aggregate(
            voters, F.lit(0.0), lambda acc, x: acc + x["cosine"] * x["cosine"]
        )

    toxic_weight = F.size(matched_words) * sum_weights(
        F.filter(neighbours, lambda x: x["toxic"])
    )
    return toxic_weight / (
        1 + toxic_weight + sum_weights(F.filter(neighbours, lambda x: ~x["toxic"]))
    )


def compute_normalized_tfidf(
    dimensions: Ragged, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Compute the TF-IDF weights ``(1 + ln count) * idf``, scaled to unit L2 norm per row."""
    weights = (1 + np.log(counts)) * idf[dimensions.values]
    row_indices = dimensions.owners
    return weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]


def _distinct_terms(texts: pa.Array) -> pa.Array:
    return (
        Words.without_punctuation(texts)
        .with_stems(_STEM_BYTES)[0]
        .tally()[0]
        .to_arrow()
    )


def _compute_evidence(docs: DataFrame, search: Broadcast, k: int) -> Column:
    neighbour_type = "STRUCT<doc_id: BIGINT, toxic: BOOLEAN, cosine: DOUBLE>"
    return_type = (
        f"STRUCT<neighbours: ARRAY<{neighbour_type}>, telling_words: ARRAY<STRING>>"
    )
    return map_texts(
        docs.sparkSession,
        sanitize_text(),
        lambda texts: search.value.evidence(texts, k),
        return_type,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("INT")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(max_examples)(sampled_labels), "doc_id"
    )
    return examples.withColumn("key", F.xxhash64("text", "toxic"))


def _drop_near_duplicates(
    examples: DataFrame, max_examples: int, stage: Stage
) -> DataFrame:
    """Keep one example per group of same-label near duplicates, whose rare words would otherwise look significant."""
    bands = _DEDUP_MINHASH.sign(examples).select(
        "key",
        "doc_id",
        "toxic",
        F.explode(_DEDUP_MINHASH.band_keys(F.col("signature"))).alias("band"),
    )
    bands = stage(bands)
    band_min_keys = bands.groupBy("band", "toxic").agg(F.min("key").alias("first_key"))
    candidates = null_safe_join(bands, band_min_keys, ["band", "toxic"]).groupBy("key")
    candidates = candidates.agg(
        F.min("doc_id").alias("doc_id"), F.min("first_key").alias("first_key")
    )
    representatives = (
        candidates.where("key = first_key")
        .select("key", "doc_id")
        .orderBy("key")
        .limit(max_examples)
    )
    examples = examples.join(
        broadcast_if_small(max_examples)(representatives),
        ["key", "doc_id"],
        "left_semi",
    )
    return stage(examples.dropDuplicates(["key"]))


def _select_significant_terms(
    examples: DataFrame, max_terms: int, false_discovery_rate: float, stage: Stage
) -> np.ndarray:
    """Select terms significantly overrepresented in toxic examples, using the Benjamini-Hochberg procedure."""
    num_examples, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    if num_toxic in (0, num_examples):
        return np.empty(0, np.int64)
    terms = map_texts(
        examples.sparkSession, sanitize_text(), _distinct_terms, "ARRAY<BIGINT>"
    )
    term_stats = examples.select("toxic", F.explode(terms).alias("term")).groupBy(
        "term"
    )
    term_stats = term_stats.agg(
        F.count("*").alias("holders"),
        (F.count_if("toxic") / F.count("*")).alias("share"),
    )
    candidates = stage(term_stats.where(F.col("holders") >= _FEWEST_EXAMPLES))

    toxic_rate = F.col("share")
    base_rate = num_toxic / num_examples
    kl_divergence = toxic_rate * F.log(toxic_rate / base_rate) + F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    # By the Chernoff bound, exp(-surprise) is an upper bound on the p-value of a term's toxic rate.
    enriched_terms = candidates.where(
        toxic_rate * (1 - base_rate) >= _LEAST_ODDS_RATIO * base_rate * (1 - toxic_rate)
    )
    enriched_terms = enriched_terms.select(
        "term", (F.col("holders") * kl_divergence).alias("surprise")
    )
    ranked = enriched_terms.orderBy(F.desc("surprise"), "term").take(max_terms)
    num_tests = candidates.count()
    significant_ranks = (
        rank
        for rank, row in enumerate(ranked, 1)
        if row.surprise >= math.log(num_tests / (rank * false_discovery_rate))
    )
    return np.array(
        [row.term for row in ranked[: max(significant_ranks, default=0)]], np.int64
    )


def _compute_idf(docs: DataFrame, dimensions: Column, num_terms: int) -> np.ndarray:
    doc_freqs = np.zeros(num_terms)
    for dimension, count in (
        docs.select(F.explode(dimensions).alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_freqs[dimension] = count
    return 1 + np.log((1 + docs.count()) / (1 + doc_freqs))


def _index_examples(
    vectors: DataFrame, vocabulary: Vocabulary, idf: np.ndarray, max_examples: int
) -> ExampleSearch:
    # Sort so that examples with the same terms share blocks, which tightens the block-max bounds.
    table = (
        vectors.where("size(dimensions) > 0")
        .orderBy("dimensions", "key")
        .limit(max_examples)
        .toArrow()
    )
    lengths = pc.list_value_length(table["dimensions"]).to_numpy()
    dimensions = Ragged(
        pc.list_flatten(table["dimensions"]).to_numpy(), lengths_to_offsets(lengths)
    )
    weights = compute_normalized_tfidf(
        dimensions, pc.list_flatten(table["counts"]).to_numpy(), idf
    )
    index = BlockMaxIndex(dimensions, weights, len(idf))
    return ExampleSearch(
        vocabulary, idf, index, table["doc_id"].to_numpy(), table["toxic"].to_numpy()
    )

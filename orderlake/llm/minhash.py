"""MinHash document signatures and near-duplicate detection with locality-sensitive hashing (LSH)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import linking
from orderlake.llm.ragged import Ragged
from orderlake.llm.tasks import lean_staging, map_texts, to_struct_array
from orderlake.llm.words import mix64, hash_sets, build_shingle_sets
from orderlake.operators.joins import null_safe_join
from orderlake.sources.scratch import Stage, materialize

# Signature values have 31 bits; the maximum value is also the sentinel for an empty set.
_VALUE_BITS = 31
_EMPTY_MINHASH = (1 << _VALUE_BITS) - 1

# Candidates are prefiltered with a 1-bit MinHash sketch: its length and its tolerance in standard deviations.
_SKETCH_BITS, _SKETCH_DEVIATIONS = 128, 4

# Number of 64-bit words in the parity bitmap, a second prefilter in which each shingle flips one bit.
_PARITY_WORDS = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with ``permutations`` hashes over ``width``-word shingles, split into bands of ``band_size``.

    Shingling matches ``JaccardJoin`` and covers the full text, regardless of length. Null texts and texts with
    no words share one signature but never match as near-duplicates. With the defaults, a pair at the 80
    ``percent`` threshold shares a band with 99.8% probability. Empty input produces an empty result.
    """

    width: int = 5
    permutations: int = 128
    band_size: int = 6
    percent: int = 80
    seed: int = 0

    def sign(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "signature"
    ) -> DataFrame:
        """Add the signature of ``text_col`` as ``output_col``, replacing any existing column of that name."""
        return docs.withColumn(
            output_col,
            map_texts(docs.sparkSession, F.col(text_col), self._sign, "ARRAY<INT>"),
        )

    def band_keys(self, signature: Column) -> Column:
        """Hash each band of a signature. Similar texts are likely to share at least one band key."""
        starts = range(1, self.permutations - self.band_size + 2, self.band_size)
        return F.array(
            *(
                F.xxhash64(F.lit(start), F.slice(signature, start, self.band_size))
                for start in starts
            )
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the minimum id in its near-duplicate cluster.

        Duplicate rows are preserved. Rows with a null id are clustered normally but never supply the
        ``class_id``. Columns other than ``doc_id`` and ``text`` are ignored.
        """
        with lean_staging(docs.sparkSession) as stage:
            members, sets, entries = self._index(docs, stage)
            clusters = linking.cluster_sets(
                entries, sets, self.percent, self._support(), stage
            )
            return materialize(
                linking.with_min_doc_ids(members, clusters, "class_id").select(
                    "doc_id", "class_id"
                )
            )

    def links(self, docs: DataFrame) -> DataFrame:
        """Return the verified pairs that share a band, in the same format as ``JaccardJoin.links``."""
        with lean_staging(docs.sparkSession) as stage:
            members, sets, entries = self._index(docs, stage)
            return linking.to_document_pairs(
                linking.find_verified_pairs(
                    entries, sets, self.percent, self._support()
                ),
                members,
            )

    def _minima(self, sets: Ragged) -> np.ndarray:
        """Compute signatures from the high bits of ``a * x + b`` modulo 2 ** 64, a universal hash for 32-bit ``x``."""
        seeds = np.arange(1, 2 * self.permutations + 1, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        keys = sets.values.view(np.uint64) >> 32
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        permuted = np.empty_like(keys)
        min_hashes = np.empty((self.permutations, len(starts)), np.uint64)
        for row, (multiplier, increment) in zip(
            min_hashes, mix64(mix64(seeds)).reshape(-1, 2)
        ):
            np.multiply(keys, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.full((len(sets), self.permutations), _EMPTY_MINHASH, np.int32)
        signatures[non_empty] = min_hashes.T >> (64 - _VALUE_BITS)
        return signatures

    def _sign(self, texts: pa.Array) -> pa.Array:
        return _to_list_array(self._minima(build_shingle_sets(texts, self.width)))

    def _outline(self, texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, self.width)
        signatures = self._minima(sets)
        sketch_bits = np.zeros((len(sets), _SKETCH_BITS), bool)
        sketch_bits[:, : self.permutations] = signatures[:, :_SKETCH_BITS] & 1
        front, back = np.packbits(sketch_bits, axis=1).view(np.int64).T
        return to_struct_array(
            set_id=hash_sets(sets),
            size=sets.lengths,
            front=front,
            back=back,
            signature=_to_list_array(signatures),
        )

    def _index(
        self, docs: DataFrame, stage: Stage
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the document-to-set mapping, the sets that share a band, and their LSH bucket entries."""
        return_type = "STRUCT<set_id: BIGINT, size: BIGINT, front: BIGINT, back: BIGINT, signature: ARRAY<INT>>"
        fingerprint = map_texts(
            docs.sparkSession, F.col("text"), self._outline, return_type
        )
        hashed_docs = docs.select(
            "doc_id", linking.row_key().alias("row_key"), fingerprint.alias("outline")
        )
        hashed_docs = hashed_docs.select("doc_id", "row_key", "outline.*")
        hashed_docs = stage(
            hashed_docs.withColumn("bands", self.band_keys(F.col("signature"))).drop(
                "signature"
            )
        )

        non_empty = hashed_docs.filter("size > 0")
        bands = non_empty.select("set_id", F.explode("bands").alias("bucket"))
        shared_buckets = (
            bands.groupBy("bucket")
            .agg(F.expr("min(set_id) < max(set_id) AS is_shared"))
            .filter("is_shared")
        )
        collisions = null_safe_join(bands, shared_buckets, ["bucket"], "left_semi")
        collisions = collisions.groupBy("set_id").agg(
            F.collect_set("bucket").alias("buckets")
        )
        agg_exprs = (
            F.min(name).alias(name) for name in ("row_key", "size", "front", "back")
        )
        candidates = stage(
            collisions.join(non_empty.groupBy("set_id").agg(*agg_exprs), "set_id")
        )

        sets = stage(
            linking.load_shingle_sets(docs, candidates, self.width)
        ).withColumn("size", F.size("shingles"))
        # A set with too many singleton shingles cannot reach the similarity threshold. Pruning it early avoids
        # pairing documents that only share a passage.
        eligible = candidates.join(_build_set_profiles(sets), "set_id")
        eligible = stage(
            eligible.filter(f"100 * (size - oddness) >= {self.percent:d} * size")
        )
        entries = eligible.withColumn("bucket", F.explode("buckets")).drop(
            "buckets", "row_key"
        )
        return hashed_docs.select("doc_id", "set_id", "size"), sets, entries

    def _support(self) -> Column:
        """Return a support of 1 for a shared band if the pair passes the sketch and parity filters.

        Each differing parity bit implies a shingle in only one of the two sets, so the parity filter has no
        false negatives.
        """
        num_bits = min(self.permutations, _SKETCH_BITS)
        mismatch_prob = (100 - self.percent) / 200
        max_mismatches = (
            num_bits * mismatch_prob
            + _SKETCH_DEVIATIONS
            * (num_bits * mismatch_prob * (1 - mismatch_prob)) ** 0.5
        )
        passes_sketch = (
            F.expr(
                "bit_count(one.front ^ other.front) + bit_count(one.back ^ other.back)"
            )
            <= max_mismatches
        )
        hamming_sql = " + ".join(
            f"bit_count(one.parity[{word}] ^ other.parity[{word}])"
            for word in range(_PARITY_WORDS)
        )
        passes_parity = F.expr(
            f"({hamming_sql}) * {100 + self.percent} <= (one.size + other.size) * {100 - self.percent}"
        )
        return F.when(passes_sketch & passes_parity, 1)


def estimate_jaccard(signature: Column, other: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
    return F.size(
        F.array_remove(F.zip_with(signature, other, lambda a, b: a == b), False)
    ) / F.size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hexadecimal string with eight digits per value."""
    return F.lower(
        F.array_join(
            F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0")), ""
        )
    )


def _build_set_profiles(sets: DataFrame) -> DataFrame:
    """Compute each set's ``parity`` bitmap and singleton shingle count (``oddness``)."""
    parity_bits = sets.select("set_id", F.explode("shingles").alias("shingle"))
    parity_bits = parity_bits.selectExpr(
        "set_id",
        f"pmod(shingle >> 6, {_PARITY_WORDS}) AS word",
        "1L << int(shingle & 63) AS bit",
    )
    parity_words = (
        F.expr(f"bit_xor(if(word = {word}, bit, 0))") for word in range(_PARITY_WORDS)
    )
    combined = parity_bits.unionByName(
        linking.find_singleton_shingles(sets, "shingles"), allowMissingColumns=True
    )
    return combined.groupBy("set_id").agg(
        F.array(*parity_words).alias("parity"),
        F.expr("count_if(word IS NULL) AS oddness"),
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()

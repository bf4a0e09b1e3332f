"""Pack lexically similar documents into fixed-length training windows.

A seed document starts a window and queries a corpus-wide BM25 index with all of its terms. The highest-scoring
unpacked documents fill the window. The remainder of the document that overflows gets priority as a later seed, so
only the final window needs padding.

The sharded index is written once. Each pass queries every shard with a batch of seeds, then processes the merged
rankings sequentially. A seed whose candidates were consumed by other seeds is retried in a later pass, so a window
never takes a document while a higher-scoring one is still available.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from orderlake.llm.tasks import (
    lean_staging,
    map_texts,
    map_batches,
    prepare_workers,
    iter_text_slices,
    sanitize_text,
)
from orderlake.llm.word_tokenizer import WordTokenizer
from orderlake.llm.words import Words
from orderlake.operators.joins import broadcast_if_small, shuffle_partitions
from orderlake.session import overriding
from orderlake.sources.scratch import materialize, staging

ID_BYTES = 4

# Standard BM25 parameters k1 and b.
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75

# Number of hash buckets for document frequencies. Bounds memory regardless of vocabulary size.
_TERM_SLOTS = 1 << 18

# Terms shared by more than this fraction of a cluster's document-query pairs use dense matrix multiplication,
# subject to these limits on matrix cells and terms.
_DENSE_SHARE = 1 / 40
_DENSE_CELLS = 1 << 24
_DENSE_TERMS = 1 << 12

# Texts are clustered by nearest vocabulary (at most this many) and by whether they have this many common terms.
_KIND_VOCABULARIES, _LONG_TERMS = 6, 128

# Weights are quantized to this step so that their sums are exact and independent of shard boundaries.
_WEIGHT_STEP = 2.0**-24

# Approximate per-pass limits on total candidates and seed tokens. Remaining seeds are deferred to the next pass.
_PASS_CANDIDATES, _PASS_TOKENS = 1 << 22, 1 << 23
_LEAST_DEPTH = 256

# Approximate document-query pairs scored per tile, and the query batch size for matrix products and top-k pruning.
_TILE_PAIRS, _QUERY_RUN = 1 << 19, 1 << 10

# Approximate candidates per ranking merge group, and the number of buffered placements that triggers a flush.
_MERGED_CANDIDATES = 1 << 16
_HELD_PLACES = 1 << 15

# Each index row holds an entire shard, so keep reader batches small.
_WIDE_ROWS = {"spark.sql.parquet.columnarReaderBatchSize": "2"}

_LOW_HALF = 0xFFFFFFFF

_PIECE_COLUMNS = """
    doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT,
    seed_id BIGINT, relevance DOUBLE, ids BINARY
"""


class Piece(NamedTuple):
    """A document slice placed in a window, with the seed that retrieved it and its score for that seed."""

    doc: int
    start: int
    length: int
    window: int
    offset: int
    seed: int
    relevance: float | None


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-level statistics for BM25 scoring."""

    idf: np.ndarray
    mean_words: float


class ShardTerms(NamedTuple):
    """Term frequencies for one shard, with terms dictionary-encoded as ``codes`` into ``hashes``.

    ``sizes`` and ``words`` hold each text's distinct term count and total word count.
    """

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "ShardTerms":
        """Split texts into terms and compute term frequencies."""
        terms, counts, sizes, words = map(
            np.concatenate,
            zip(*map(_compute_term_frequencies, iter_text_slices(texts))),
        )
        codes, hashes = pd.factorize(terms.view(np.int64))
        return cls(hashes, _downcast(codes), _downcast(counts), sizes, words)

    def keep(self, mask: np.ndarray) -> "ShardTerms":
        """Filter texts by a boolean mask."""
        term_mask = mask.repeat(self.sizes)
        return ShardTerms(
            self.hashes,
            self.codes[term_mask],
            self.counts[term_mask],
            self.sizes[mask],
            self.words[mask],
        )


class InvertedQueryIndex:
    """An inverted index from terms to queries, used to match each posting to all of its queries at once."""

    def __init__(self, query_ids: np.ndarray, lengths: np.ndarray):
        # Store each list as a binary value so it is copied in bulk rather than element by element.
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * query_ids.itemsize),
            pa.py_buffer(query_ids),
        ]
        self._lists = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        self._lengths = _downcast(lengths)
        self._type = query_ids.dtype

    def matches(
        self, terms: Ragged, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each document, yield parallel arrays of matching query ids and the weights of the matched terms."""
        matched = np.flatnonzero(self._lengths[terms.values])
        terms = terms.keep(matched)
        weights = weights[matched]
        lengths = self._lengths[terms.values].astype(np.int64)
        bounds = lengths_to_offsets(lengths)[terms.offsets]
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(bounds[:-1] // _TILE_PAIRS)) + 1, len(terms)]
        ):
            offsets = terms.offsets[start : end + 1]
            ends = bounds[start : end + 1] - bounds[start]
            query_lists = self._lists.take(terms.values[offsets[0] : offsets[-1]])
            query_ids = Ragged(
                np.frombuffer(query_lists.buffers()[2], self._type, ends[-1]), ends
            )
            for span, (first, last) in zip(
                query_ids.spans(), pairwise(offsets.tolist())
            ):
                yield query_ids.values[span].astype(np.intp), weights[
                    first:last
                ].repeat(lengths[first:last])


class QueryBlock:
    """A batch of queries scored together. ``order`` maps each score column to its query.

    Texts are clustered by vocabulary and length; ``kind`` is the cluster id. Terms that a document cluster often
    shares with a query cluster are scored by dense matrix multiplication, and the rest through inverted indexes.
    Clustering affects only performance, never the scores.
    """

    def __init__(self, queries: Ragged, vocab_size: int):
        top_terms = np.argsort(-np.bincount(queries.values, minlength=vocab_size))
        top_terms = top_terms[: min(_DENSE_CELLS // len(queries), _DENSE_TERMS)]
        self._common = np.full(vocab_size, -1, np.int16)
        self._common[top_terms] = np.arange(len(top_terms))
        common, idx = self._common_terms(queries)
        self._vocabularies = _vocabularies(common, len(top_terms))
        clusters = self._kinds(common)
        self.order = np.argsort(clusters, kind="stable")
        cluster_offsets = lengths_to_offsets(np.bincount(clusters))
        self._columns = Ragged(
            self.order,
            np.union1d(cluster_offsets, np.arange(0, len(queries), _QUERY_RUN)),
        )

        columns = _downcast(np.argsort(self.order)).repeat(queries.lengths)
        rare = np.delete(queries.values, idx)
        self._rare = InvertedQueryIndex(
            _sort_queries_by_term(rare, np.delete(columns, idx)),
            np.bincount(rare, minlength=vocab_size),
        )
        self._askers = _sort_queries_by_term(common.values, columns[idx])
        self._asked = np.zeros((len(top_terms), len(queries)), np.uint8)
        self._asked[common.values, columns[idx]] = 1
        self._counts = np.column_stack(
            [self._asked[:, span].sum(1, np.int32) for span in self._columns.spans()]
        )
        self._splits = {}

    def scores(
        self, terms: Ragged, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Score documents from their weighted terms, yielding document positions and scores one tile at a time."""
        clusters = self._kinds(self._common_terms(terms)[0])
        for kind in np.unique(clusters).tolist():
            docs = np.flatnonzero(clusters == kind)
            lengths = terms.lengths[docs]
            postings = concat_ranges(terms.offsets[docs], lengths)
            yield from self._tiles(
                kind,
                docs,
                Ragged(terms.values[postings], lengths_to_offsets(lengths)),
                weights[postings],
            )

    def _tiles(
        self, kind: int, docs: np.ndarray, terms: Ragged, weights: np.ndarray
    ) -> Iterator[tuple]:
        """Yield score tiles for one document cluster. Its first batch determines the cached dense/sparse split."""
        common, idx = self._common_terms(terms)
        if kind not in self._splits:
            self._splits[kind] = self._split(
                np.bincount(common.values, minlength=len(self._asked)) / len(docs)
            )
        (dense_terms, sparse_index), doc_indices, common_weights = (
            self._splits[kind],
            common.owners,
            weights[idx],
        )
        matches = zip(
            self._rare.matches(terms, weights),
            sparse_index.matches(common, common_weights),
        )
        num_tiles = -(-len(docs) // (_TILE_PAIRS // max(self._asked.shape) + 1))
        for start, end in pairwise(np.arange(num_tiles + 1) * len(docs) // num_tiles):
            matrix = np.zeros((len(self._asked), end - start))
            span = slice(*common.offsets[[start, end]])
            matrix[common.values[span], doc_indices[span] - start] = common_weights[
                span
            ]
            scores = np.empty((end - start, len(self.order)))
            for dense, columns in zip(dense_terms, self._columns.spans()):
                np.matmul(
                    matrix[dense].T,
                    self._asked[dense, columns].astype(np.float64),
                    out=scores[:, columns],
                )
            for row, (rare_matches, sparse_matches) in zip(scores, matches):
                np.add.at(row, *rare_matches)
                np.add.at(row, *sparse_matches)
            yield docs[start:end], scores

    def _split(
        self, doc_fractions: np.ndarray
    ) -> tuple[list[np.ndarray], InvertedQueryIndex]:
        """Return dense terms per query group and an inverted index of the rest, by relative document frequency."""
        is_sparse = (
            doc_fractions[:, None] * self._counts
            <= _DENSE_SHARE * self._columns.lengths
        )
        query_ids = self._askers[is_sparse.repeat(self._counts.ravel())]
        return list(map(np.flatnonzero, ~is_sparse.T)), InvertedQueryIndex(
            query_ids, (self._counts * is_sparse).sum(axis=1)
        )

    def _common_terms(self, terms: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the common terms, re-encoded as common-term ids, and their original positions."""
        common_ids = self._common[terms.values]
        idx = np.flatnonzero(common_ids >= 0)
        return Ragged(common_ids, terms.offsets).keep(idx), idx

    def _kinds(self, common: Ragged) -> np.ndarray:
        overlaps = [
            _count_term_overlaps(common, term_mask) for term_mask in self._vocabularies
        ]
        return np.argmax(overlaps, axis=0) + len(self._vocabularies) * (
            common.lengths >= _LONG_TERMS
        )


class Bm25Index:
    """One shard's BM25-weighted postings for a vocabulary of distinct term hashes. Queries hold indices into it."""

    def __init__(
        self,
        texts: pa.Array | ShardTerms,
        stats: CorpusStatistics,
        vocabulary: pd.Index,
    ):
        shard = texts if isinstance(texts, ShardTerms) else ShardTerms.of(texts)
        terms = Ragged(
            vocabulary.get_indexer(shard.hashes).take(shard.codes),
            lengths_to_offsets(shard.sizes),
        )
        in_vocab = np.flatnonzero(terms.values >= 0)
        terms = terms.keep(in_vocab)
        term_freqs = shard.counts[in_vocab].astype(np.float64)
        length_norm = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * shard.words / stats.mean_words
        )
        weights = (stats.idf[_slots(shard.hashes)] * (_SATURATION + 1)).take(
            shard.codes[in_vocab]
        ) * term_freqs
        weights /= term_freqs + length_norm.repeat(terms.lengths)
        self._terms = terms
        self._weights = np.ceil(weights / _WEIGHT_STEP) * _WEIGHT_STEP
        self._term_count = len(vocabulary)

    def tiles(self, queries: QueryBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document positions and BM25 scores in bounded-size tiles, in the query block's column order."""
        return queries.scores(self._terms, self._weights)

    def scores(self, queries: Ragged) -> np.ndarray:
        """Return the BM25 score matrix, with one row per query and one column per document."""
        block = QueryBlock(queries, self._term_count)
        scores = np.empty((len(queries), len(self._terms)))
        for docs, tile in self.tiles(block):
            scores[block.order, docs[:, None]] = tile
        return scores


class TopKCollector:
    """Collects the top ``depth`` documents per seed. A score below the seed's threshold costs one comparison."""

    def __init__(self, seeds: np.ndarray, num_docs: int, depth: int):
        self._seeds = seeds
        self._count = num_docs
        self._depth = depth
        self._keys = np.full(
            (
                len(seeds),
                depth + depth // 2 + min(_TILE_PAIRS // len(seeds) + 1, num_docs),
            ),
            -1,
        )
        self._filled = np.zeros(len(seeds), np.int64)
        self._floors = np.zeros(len(seeds))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Add candidates from one score tile."""
        hits = np.flatnonzero(scores >= self._floors)
        rows = hits // len(self._seeds)
        columns = hits - rows * len(self._seeds)
        keys = _encode_sort_keys(
            docs[rows], scores.reshape(-1)[hits], self._seeds[columns], self._count
        )
        hit_counts = np.bincount(columns, minlength=len(self._seeds))
        free_slots = concat_ranges(
            np.arange(len(self._seeds)) * self._keys.shape[1] + self._filled, hit_counts
        )
        self._keys.reshape(-1)[free_slots] = keys[
            np.argsort(_downcast(columns), kind="stable")
        ]
        self._filled += hit_counts
        self._trim(np.flatnonzero(self._filled > self._depth + self._depth // 2))

    def keys(self) -> np.ndarray:
        """Return an unordered row of sort keys per seed, padded with -1 if there are too few documents."""
        self._trim(np.flatnonzero(self._filled > self._depth))
        return self._keys[:, : self._depth]

    def _trim(self, crowded: np.ndarray) -> None:
        for start in range(0, len(crowded), _QUERY_RUN):
            rows = crowded[start : start + _QUERY_RUN]
            width = self._filled[rows].max()
            keys = self._keys[rows, :width]
            keys.partition(-self._depth, axis=1)
            self._keys[rows, : self._depth] = keys[:, -self._depth :]
            self._keys[rows, self._depth : width] = -1
            self._filled[rows] = self._depth
            # Keys store rounded scores, so a score just below the minimum may still tie with it.
            self._floors[rows] = np.nextafter(
                _decode_scores(keys[:, -self._depth]), np.float32(0)
            )


class WindowPacker:
    """Packs documents into windows by token count. ``left`` tracks each document's remaining tokens."""

    def __init__(self, token_counts: np.ndarray, window: int):
        self.left = token_counts.copy()
        self._sizes, self._window = token_counts, window
        self._laid, self._depth = 0, _LEAST_DEPTH

    def next_seeds(self) -> tuple[np.ndarray, int]:
        """Return the next pass's seeds, partially packed documents first, and the retrieval depth per seed."""
        pending = np.flatnonzero(self.left)
        seeds = pending[
            np.argsort(self.left[pending] == self._sizes[pending], kind="stable")
        ]
        seeds = seeds[: max(_PASS_CANDIDATES // self._depth, 1)]
        seeds = seeds[: np.searchsorted(self._sizes[seeds].cumsum(), _PASS_TOKENS) + 1]
        self._depth = min(
            max(self._depth, _PASS_CANDIDATES // len(seeds)), len(pending)
        )
        return seeds, self._depth

    def fill(self, rankings: dict[int, np.ndarray]) -> Iterator[Piece]:
        """Fill a window for each seed that has tokens remaining and enough unpacked tokens among its candidates."""
        num_pending = np.count_nonzero(self.left)
        num_filled = 0
        num_deferred = 0
        unprocessed = dict(rankings)
        for seed in rankings:
            while seed in unprocessed and self.left[seed]:
                docs, scores = _decode_sort_keys(
                    unprocessed.pop(seed), seed, len(self.left)
                )
                available = np.flatnonzero((self.left[docs] > 0) & (docs != seed))
                offsets = lengths_to_offsets(self.left[docs[available]])
                capacity = -self.left[seed] % self._window
                if offsets[-1] < capacity and len(docs) < num_pending:
                    num_deferred += 1
                    break
                num_filled += 1
                while self.left[seed]:
                    yield self._lay(seed, seed, None)
                selected = available[offsets[:-1] < capacity]
                last_doc = seed
                for last_doc, score in zip(
                    docs[selected].tolist(), scores[selected].tolist()
                ):
                    yield self._lay(last_doc, seed, score)
                seed = last_doc
                while self.left[seed] >= self._window:
                    yield self._lay(seed, seed, None)
        if num_deferred > num_filled:
            self._depth *= 2
        elif 8 * num_deferred < num_filled:
            self._depth = max(self._depth // 2, _LEAST_DEPTH)

    def _lay(self, doc: int, seed: int, relevance: float | None) -> Piece:
        sequence_id, offset = divmod(self._laid, self._window)
        remaining = self.left.item(doc)
        length = min(remaining, self._window - offset)
        self.left[doc] -= length
        self._laid += length
        return Piece(
            doc,
            self._sizes.item(doc) - remaining,
            length,
            sequence_id,
            offset,
            seed,
            relevance,
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int,
    end_id: int,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split the token ids into pieces that fill windows.

    Each piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, and is placed at
    ``offset`` in window ``sequence_id``. ``ids`` stores them as little-endian 32-bit integers. ``relevance`` is the
    BM25 score for the window's ``seed_id``, or null for the seed itself. Every token belongs to exactly one piece.

    Null text is treated as empty and yields only the end id. Long documents fill whole windows before their remainder
    is packed. Duplicate rows and rows with a null id are packed normally. Ties are broken by a row hash, so the result
    is independent of input order. Other columns are ignored, and empty input produces no pieces.

    ``shard_bytes`` limits how much text a task indexes at once and does not affect the result. The search is exact,
    so its cost is quadratic in corpus size. The driver holds a few numbers per document in memory.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(WordTokenizer.from_file(tokenizer_path))
    texts = docs.select(F.col("doc_id").cast("BIGINT"), sanitize_text().alias("text"))
    token_count = map_batches(
        spark,
        F.col("text"),
        lambda batch: _count_tokens(batch, tokenizer.value),
        "BIGINT",
    )
    texts = texts.repartition(shuffle_partitions(docs)).withColumn(
        "doc_tokens", token_count
    )
    with lean_staging(spark):
        texts = materialize(texts.withColumn("row", F.monotonically_increasing_id()))
    stats = compute_corpus_statistics(texts)

    # A document's index is its position in this table.
    doc_metadata = texts.select(
        "row", "doc_id", "doc_tokens", F.xxhash64("doc_id", "text").alias("draw")
    ).toArrow()
    doc_metadata = doc_metadata.sort_by("draw").drop_columns("draw")
    placements = _plan_layout(texts, stats, doc_metadata, window, shard_bytes)
    if not placements:
        return spark.createDataFrame([], _PIECE_COLUMNS)

    def slice_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _slice_pieces(shard, tokenizer.value, end_id)
            for shard in _split_into_shards(batches, shard_bytes)
        )

    by_row = (
        reduce(DataFrame.union, placements)
        .groupBy("row")
        .agg(F.collect_list(F.struct("*")).alias("places"))
    )
    return texts.join(by_row, "row").mapInArrow(slice_partition, _PIECE_COLUMNS)


def build_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into padded windows with columns ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, ID_BYTES * window, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    windows = pieces.groupBy("sequence_id").agg(parts)
    return windows.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.expr("parts.length AS lengths"),
    )


def compute_corpus_statistics(docs: DataFrame) -> CorpusStatistics:
    """Compute inverse document frequencies and mean document length over the full text of all documents."""
    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        _count_terms, "slot BIGINT, count BIGINT"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_TERM_SLOTS + 2, np.int64)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    num_docs, num_words = counts[_TERM_SLOTS:].tolist()
    doc_freqs = np.minimum(counts[:_TERM_SLOTS], num_docs)
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)
    return CorpusStatistics(idf, max(num_words, 1) / max(num_docs, 1))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one partition's document frequencies, with document and word totals in the last two slots."""
    counts = np.zeros(_TERM_SLOTS + 2, np.int64)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            words = Words.without_punctuation(texts).hashes()
            np.add.at(counts, _slots(words.tally()[0].values), 1)
            counts[_TERM_SLOTS:] += len(texts), len(words.values)
    slots = np.flatnonzero(counts)
    yield pa.record_batch([slots, counts[slots]], names=["slot", "count"])


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_TERM_SLOTS - 1)


def _compute_term_frequencies(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each text's distinct terms and frequencies (flattened), distinct term count and word count."""
    words = Words.without_punctuation(texts).hashes()
    terms, counts = words.tally()
    return terms.values, counts, terms.lengths, words.lengths


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _sort_queries_by_term(terms: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
    return np.sort(terms.astype(np.int64) << 32 | query_ids).astype(query_ids.dtype)


def _count_term_overlaps(texts: Ragged, term_mask: np.ndarray) -> np.ndarray:
    return Ragged(term_mask.astype(np.int32).take(texts.values), texts.offsets).sums()


def _vocabularies(texts: Ragged, vocab_size: int) -> list[np.ndarray]:
    """Return term masks for a few text clusters with little overlap, such as one per language."""
    masks, unassigned = [], np.argsort(texts.lengths)
    while len(masks) < _KIND_VOCABULARIES and len(unassigned) > len(texts) // 50:
        # Use the 90th percentile by length, since the longest texts are the most likely to mix vocabularies.
        pivot = unassigned[len(unassigned) * 9 // 10]
        pivot_terms = np.bincount(
            texts.values[texts.offsets[pivot] : texts.offsets[pivot + 1]],
            minlength=vocab_size,
        )
        similar = 3 * _count_term_overlaps(texts, pivot_terms) >= texts.lengths
        masks.append(
            50
            * np.bincount(
                texts.values[similar.repeat(texts.lengths)], minlength=vocab_size
            )
            > similar.sum()
        )
        unassigned = unassigned[
            (2 * _count_term_overlaps(texts, masks[-1]) < texts.lengths)[unassigned]
        ]
    return masks


def _count_tokens(texts: pa.Array, tokenizer: WordTokenizer) -> pa.Array:
    return pa.array(tokenizer.encode(texts, end_id=0).lengths, pa.int64())


def _plan_layout(
    texts: DataFrame,
    stats: CorpusStatistics,
    doc_metadata: pa.Table,
    window: int,
    shard_bytes: int,
) -> list[DataFrame]:
    """Return DataFrames that together hold the placement of every piece."""
    spark = texts.sparkSession
    placements = []
    buffer = []
    row_ids = doc_metadata["row"].to_numpy()
    packer = WindowPacker(doc_metadata["doc_tokens"].to_numpy(), window)
    with staging(spark) as stage:
        index = stage(_index(texts, row_ids, shard_bytes)).coalesce(
            spark.sparkContext.defaultParallelism
        )
        while packer.left.any():
            seeds, depth = packer.next_seeds()
            rankings = _search(
                index,
                stats,
                packer.left > 0,
                seeds,
                *_build_queries(texts, row_ids[seeds]),
                depth,
            )
            if pieces := list(packer.fill(rankings)):
                buffer.append(_build_placement_table(pieces, doc_metadata))
            del rankings, pieces
            if sum(map(len, buffer)) >= _HELD_PLACES or not packer.left.any():
                placements.append(
                    materialize(
                        spark.createDataFrame(pa.concat_tables(buffer)).coalesce(1)
                    )
                )
                buffer = []
    return placements


def _index(texts: DataFrame, row_ids: np.ndarray, shard_bytes: int) -> DataFrame:
    """Build the index with one row per shard, holding its serialized document indices and terms."""
    row_lookup = texts.sparkSession.sparkContext.broadcast(pd.Index(row_ids))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _split_into_shards(batches, shard_bytes):
            buffer = io.BytesIO()
            for array in (
                row_lookup.value.get_indexer(shard["row"].to_numpy()),
                *ShardTerms.of(shard["text"]),
            ):
                np.save(buffer, array)
            yield pa.record_batch({"shard": [buffer.getvalue()]})

    return texts.select("row", "text").mapInArrow(build_shards, "shard BINARY")


def _read_index(
    batches: Iterator[pa.RecordBatch], is_pending: np.ndarray
) -> Iterator[tuple[np.ndarray, ShardTerms]]:
    """Deserialize each shard and yield the indices and terms of documents that are not yet fully packed."""
    for batch in batches:
        for shard in batch["shard"]:
            buffer = io.BytesIO(shard.as_py())
            docs = np.load(buffer)
            if (mask := is_pending[docs]).any():
                yield docs[mask], ShardTerms(
                    *(np.load(buffer) for _ in ShardTerms._fields)
                ).keep(mask)


def _search(
    index: DataFrame,
    stats: CorpusStatistics,
    is_pending: np.ndarray,
    seeds: np.ndarray,
    hashes: np.ndarray,
    queries: Ragged,
    depth: int,
) -> dict[int, np.ndarray]:
    """Return the sort keys of each seed's top ``depth`` pending documents across all shards, in descending order.

    Each task first returns slightly more than twice its even share of ``depth``. Seeds whose results may have been
    truncated by that quota are queried again at full depth.
    """
    quota = min(2 * depth // index.rdd.getNumPartitions() + 16, depth)
    rankings = _gather(index, (stats, is_pending, seeds, hashes, queries), depth, quota)
    if truncated := [idx for idx, keys in rankings.items() if len(keys) < depth]:
        lengths = queries.lengths[truncated]
        queries = Ragged(
            queries.values[concat_ranges(queries.offsets[truncated], lengths)],
            lengths_to_offsets(lengths),
        )
        full_rankings = _gather(
            index, (stats, is_pending, seeds[truncated], hashes, queries), depth, depth
        )
        rankings |= {truncated[idx]: keys for idx, keys in full_rankings.items()}
    return {seed: rankings[idx] for idx, seed in enumerate(seeds.tolist())}


def _gather(
    index: DataFrame, request: tuple, depth: int, quota: int
) -> dict[int, np.ndarray]:
    """Merge each task's top ``quota`` keys into rankings keyed by seed position.

    Each ranking holds only the prefix of the global top ``depth`` that is guaranteed to be exact.
    """
    spark = index.sparkSession
    group_size = _MERGED_CANDIDATES // depth + 1
    broadcast_request = spark.sparkContext.broadcast(request)

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_keys = _rank_documents(batches, *broadcast_request.value, quota)
        for start in range(0, len(top_keys), group_size):
            yield pa.record_batch(
                {
                    "position": [start],
                    "keys": [top_keys[start : start + group_size].tobytes()],
                }
            )

    def merge_rankings(group: pa.Table) -> pa.Table:
        parts = [
            np.frombuffer(keys, np.int64).reshape(-1, quota)
            for keys in group["keys"].to_pylist()
        ]
        # Any key that a task omitted ranks below the lowest key it returned.
        thresholds = np.max([part.min(axis=1) for part in parts], axis=0, initial=0)
        top_keys = np.sort(np.hstack(parts))[:, ::-1][:, :depth]
        exact_keys = [
            keys[keys >= threshold].tobytes()
            for keys, threshold in zip(top_keys, thresholds)
        ]
        return pa.table(
            {
                "position": group["position"][0].as_py() + np.arange(len(top_keys)),
                "keys": exact_keys,
            }
        )

    schema = "position BIGINT, keys BINARY"
    ranked = index.mapInArrow(rank_partition, schema).repartition(
        spark.sparkContext.defaultParallelism, "position"
    )
    with overriding(spark, _WIDE_ROWS), lean_staging(spark) as stage:
        merged = stage(ranked.groupBy("position").applyInArrow(merge_rankings, schema))
        # Fetch one partition at a time so the JVM never holds a copy of all rankings.
        rankings = {
            idx: np.frombuffer(keys, np.int64) for idx, keys in merged.toLocalIterator()
        }
    broadcast_request.destroy()
    return rankings


def _build_queries(texts: DataFrame, row_ids: np.ndarray) -> tuple[np.ndarray, Ragged]:
    """Return the given rows' vocabulary of term hashes and each row's distinct terms as indices into it."""
    spark = texts.sparkSession
    row_ids_df = broadcast_if_small(len(row_ids))(
        spark.createDataFrame(pa.table({"row": row_ids}))
    )
    terms = map_texts(spark, F.col("text"), _distinct_terms, "BINARY")
    seeds_df = texts.join(row_ids_df, "row").coalesce(
        spark.sparkContext.defaultParallelism
    )
    with staging(spark) as stage:
        terms_by_row = dict(
            stage(seeds_df.select("row", terms.alias("terms"))).toLocalIterator()
        )
    term_lists = [
        np.frombuffer(terms_by_row[row_id], np.int64) for row_id in row_ids.tolist()
    ]
    codes, hashes = pd.factorize(np.concatenate(term_lists), size_hint=len(term_lists))
    return hashes, Ragged(
        codes.astype(np.int32), lengths_to_offsets(list(map(len, term_lists)))
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    terms = Words.without_punctuation(texts).hashes().tally()[0]
    return pa.array(
        [terms.values[span].tobytes() for span in terms.spans()], pa.binary()
    )


def _rank_documents(
    batches: Iterator[pa.RecordBatch],
    stats: CorpusStatistics,
    is_pending: np.ndarray,
    seeds: np.ndarray,
    hashes: np.ndarray,
    queries: Ragged,
    depth: int,
) -> np.ndarray:
    """Return the sort keys of each seed's top ``depth`` pending documents in one partition."""
    # A reused worker's Arrow pool retains memory freed after tokenization. Release it so NumPy can use it.
    pa.default_memory_pool().release_unused()
    vocabulary = pd.Index(hashes)
    block = QueryBlock(queries, len(vocabulary))
    collector = TopKCollector(seeds[block.order], len(is_pending), depth)
    for docs, shard in _read_index(batches, is_pending):
        for positions, scores in Bm25Index(shard, stats, vocabulary).tiles(block):
            collector.add(docs[positions], scores)
    return collector.keys()[np.argsort(block.order)]


def _encode_sort_keys(
    docs: np.ndarray, scores: np.ndarray, seeds: np.ndarray, num_docs: int
) -> np.ndarray:
    """Encode scores and document indices as int64 keys that sort by score.

    Ties favour the next document after the seed, so duplicate seeds do not all compete for the same candidates.
    """
    tiebreaker = seeds - docs
    tiebreaker += num_docs * (tiebreaker < 0)
    return scores.astype(np.float32).view(np.int32).astype(np.int64) << 32 | tiebreaker


def _decode_sort_keys(
    keys: np.ndarray, seed: int, num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    return (seed - (keys & _LOW_HALF)) % num_docs, _decode_scores(keys)


def _decode_scores(keys: np.ndarray) -> np.ndarray:
    return (keys >> 32).astype(np.int32).view(np.float32)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards of about ``shard_bytes``. A per-row overhead bounds the row count for short texts."""
    buffer, total_bytes = [], 0
    for batch in filter(len, batches):
        byte_offsets = total_bytes + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + 256
        )
        start, total_bytes = 0, byte_offsets[-1]
        for end in np.flatnonzero(np.diff(byte_offsets // shard_bytes)) + 1:
            yield pa.concat_batches([*buffer, batch[start:end]])
            buffer, start = [], end
        if start < len(batch):
            buffer.append(batch[start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _build_placement_table(pieces: list[Piece], doc_metadata: pa.Table) -> pa.Table:
    *int_columns, relevance = zip(*pieces)
    doc, start, length, sequence_id, offset, seed = np.array(int_columns, np.int64)
    return pa.table(
        {
            "row": doc_metadata["row"].take(doc),
            "start": start,
            "length": length,
            "sequence_id": sequence_id,
            "offset": offset,
            "seed_id": doc_metadata["doc_id"].take(seed),
            "relevance": pa.array(relevance, pa.float64()),
        }
    )


def _slice_pieces(
    batch: pa.RecordBatch, tokenizer: WordTokenizer, end_id: int
) -> pa.RecordBatch:
    ids = tokenizer.encode(batch["text"], end_id)
    placements = pc.list_flatten(batch["places"])
    doc_indices = pc.list_parent_indices(batch["places"]).to_numpy()
    starts = (ids.offsets[doc_indices] + placements.field("start").to_numpy()).tolist()
    values = ids.values.astype("<u4")
    lengths = placements.field("length").to_pylist()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            **{name: placements.field(name) for name in ("start", "length")},
            "doc_tokens": ids.lengths[doc_indices],
            **{
                name: placements.field(name)
                for name in ("sequence_id", "offset", "seed_id", "relevance")
            },
            "ids": pa.array(
                [
                    values[start : start + length].tobytes()
                    for start, length in zip(starts, lengths)
                ]
            ),
        }
    )

"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors that are quantised with separate codebooks, and the pair of centroids
identifies its cell. The distance from a query to a cell is the sum of the two subvector distances (negative
inner products), so a heap can enumerate cells nearest first without sorting them all. Entries in the probed
cells are then reranked using the original vectors. Cells are laid out contiguously and partitioned into
equal-sized shards, which splits skewed cells, and each shard processes its queries in blocks.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from orderlake.llm.tasks import map_batches
from orderlake.operators.joins import broadcast_if_small, shuffle_partitions
from orderlake.sources.scratch import materialize

_ENTRIES_PER_CELL = 32
_MAX_CENTROIDS = 1_000
_KMEANS_ITERATIONS = 12

# Rows per chunk for matrix multiplication and probe generation.
_STRIDE = 256

_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, cell BIGINT"


@dataclass(frozen=True)
class Cells:
    """The two codebooks and the number of entries in each cell (pair of centroids)."""

    codebooks: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray

    def half_distances(self, query: np.ndarray) -> list[np.ndarray]:
        """Return the distances from each query subvector to the centroids in its codebook."""
        return [
            -(codebook @ subvector)
            for codebook, subvector in zip(self.codebooks, _split_subvectors(query))
        ]

    def nearest_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending total distance. Each rank pair is pushed once its predecessor is popped."""
        distances = self.half_distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )

    def visit(self, query: np.ndarray, budget: int) -> np.ndarray:
        """Return the sorted ids of the nearest cells that together hold at least ``budget`` entries."""
        visited = []
        for cell in self.nearest_first(query):
            if size := self.sizes.item(cell):
                visited.append(cell)
                budget -= size
                if budget <= 0:
                    break
        return np.sort(np.array(visited, np.int64))


@dataclass(frozen=True)
class MultiIndex:
    """An index of all valid vectors by ``cell`` and ``shard``. Create one with ``build``."""

    entries: DataFrame
    cells: Broadcast
    dimension: int
    shard_rows: int

    @property
    def size(self) -> int:
        """The number of vectors indexed."""
        return int(self.cells.value.sizes.sum())

    def search(self, queries: DataFrame, k: int, budget: int) -> DataFrame:
        """Return each query's top k as ``query_id, rank, vec_id, score``, scanning at least ``budget`` entries.

        Queries are cleaned as in ``build``. Results exclude the query's own id and include all other vectors if
        there are fewer than k. Ties go to the smaller id. A budget of ``size`` makes the search exact.
        """
        return self._best(_prepare_vectors(queries, self.dimension), k, budget).select(
            "query_id", "rank", "vec_id", "score"
        )

    def budget_for(
        self, queries: DataFrame, k: int, recall: float = 0.96, max_trials: int = 256
    ) -> int:
        """Estimate the smallest budget that reaches ``recall``, using exact search on up to ``max_trials`` queries."""
        sample = materialize(
            _prepare_vectors(queries, self.dimension)
            .orderBy(F.xxhash64("vec_id"))
            .limit(max_trials)
        )
        ground_truth = dict(
            self._best(sample, k, self.size)
            .groupBy("query_id")
            .agg(F.collect_list("cell"))
            .collect()
        )
        cells, required_budgets = self.cells.value, []
        for query_id, vector in sample.collect():
            distances = np.add.outer(*cells.half_distances(np.array(vector))).ravel()
            for cell in ground_truth.get(query_id, []):
                required_budgets.append(
                    cells.sizes[distances <= distances[cell]].sum()
                    - cells.sizes[cell]
                    + 1
                )
        return (
            int(np.quantile(required_budgets, recall, method="higher"))
            if required_budgets
            else self.size
        )

    def _best(self, queries: DataFrame, k: int, budget: int) -> DataFrame:
        cells = self.cells
        shard_rows = self.shard_rows
        tile_keys = ("shard", "block")
        probes = queries.repartition(shuffle_partitions(queries)).mapInArrow(
            lambda batches: _generate_probes(
                batches, cells.value, shard_rows, max(budget, k + 1)
            ),
            "query_id BIGINT, query ARRAY<DOUBLE>, shard BIGINT, cells ARRAY<BIGINT>",
        )
        probes = materialize(probes)
        block_counts = materialize(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / shard_rows).alias("blocks")
            )
        )

        def partition_by_tile(df: DataFrame, block_expr: str) -> DataFrame:
            df = df.join(
                broadcast_if_small(self.size // shard_rows + 1)(block_counts), "shard"
            )
            # Tiles are small but compute-heavy, so they must not be coalesced into fewer tasks.
            return (
                df.withColumn("block", F.expr(block_expr))
                .drop("blocks")
                .repartition(shuffle_partitions(df), *tile_keys)
            )

        probe_tiles = partition_by_tile(
            probes, "pmod(xxhash64(query_id), blocks)"
        ).groupBy(*tile_keys)
        entry_tiles = partition_by_tile(
            self.entries, "explode(sequence(0L, blocks - 1))"
        ).groupBy(*tile_keys)
        matches = probe_tiles.cogroup(entry_tiles).applyInArrow(
            lambda left, right: _rerank(left, right, k), _MATCH_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )


def build(
    vectors: DataFrame, max_training_rows: int = 20_000, shard_rows: int = 8_192
) -> MultiIndex:
    """Index all ``vec_id, embedding`` rows, training the codebooks on at most ``max_training_rows`` of them.

    Rows with a null id are dropped, as are vectors that are null, all zeros, not of the most common length, or
    contain a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored, and empty input produces an index that returns no matches.
    """
    spark = vectors.sparkSession
    length_counts = (
        _filter_valid_vectors(vectors).groupBy(F.size("vector").alias("length")).count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    dimension, row_count = most_common or (1, 0)
    valid_vectors = _prepare_vectors(vectors, dimension)
    sample = (
        valid_vectors.orderBy(F.xxhash64("vec_id")).limit(max_training_rows).toArrow()
    )
    num_centroids = min(
        math.isqrt(row_count // _ENTRIES_PER_CELL) + 1,
        _MAX_CENTROIDS,
        max(len(sample), 1),
    )
    codebooks = tuple(
        _fit_kmeans(subvectors, num_centroids)
        for subvectors in _split_subvectors(_to_matrix(sample["vector"], dimension))
    )

    def assign_cells(batch: pa.Array) -> pa.Array:
        row, column = map(
            _nearest_centroids,
            _split_subvectors(_to_matrix(batch, dimension)),
            codebooks,
        )
        return pa.array(row * num_centroids + column)

    entries = materialize(
        valid_vectors.withColumn(
            "cell", map_batches(spark, F.col("vector"), assign_cells, "BIGINT")
        )
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(num_centroids**2, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    layout = pa.table(
        {
            "cell": np.arange(len(sizes)),
            "start": lengths_to_offsets(sizes)[:-1],
            "size": sizes,
        }
    )
    entries = entries.join(
        broadcast_if_small(len(sizes))(spark.createDataFrame(layout)), "cell"
    ).selectExpr(
        "vec_id",
        "vector",
        "cell",
        f"(start + pmod(xxhash64(vec_id), size)) DIV {shard_rows:d} AS shard",
    )
    return MultiIndex(
        entries,
        spark.sparkContext.broadcast(Cells(codebooks, sizes)),
        dimension,
        shard_rows,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed_vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _prepare_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(F.size("vector") == dimension)
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), dimension)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // _STRIDE + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    if not len(points):
        return np.zeros((num_centroids, points.shape[1]))
    unique_points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = unique_points[np.arange(num_centroids) % len(unique_points)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(labels, minlength=num_centroids)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _generate_probes(
    batches: Iterator[pa.RecordBatch], cells: Cells, shard_rows: int, budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per query and probed shard, listing the cells to scan in that shard."""
    cell_offsets = lengths_to_offsets(cells.sizes)
    first_shards = cell_offsets[:-1] // shard_rows
    shard_counts = (cell_offsets[1:] - 1) // shard_rows - first_shards + 1
    for batch in batches:
        for chunk in (
            batch[start : start + _STRIDE] for start in range(0, len(batch), _STRIDE)
        ):
            cells_per_query = [
                cells.visit(query, budget) for query in _to_matrix(chunk["vector"], -1)
            ]
            cell_ids = np.concatenate(cells_per_query)
            query_indices = (
                np.arange(len(chunk))
                .repeat([len(query_cells) for query_cells in cells_per_query])
                .repeat(shard_counts[cell_ids])
            )
            shard_ids = concat_ranges(first_shards[cell_ids], shard_counts[cell_ids])
            probe_starts = np.flatnonzero(
                np.diff(query_indices, prepend=-1) | np.diff(shard_ids, prepend=-1)
            )
            probe_cells = Ragged(
                cell_ids.repeat(shard_counts[cell_ids]),
                np.append(probe_starts, len(shard_ids)),
            )
            columns = [
                *chunk.take(query_indices[probe_starts]).columns,
                shard_ids[probe_starts],
                probe_cells.to_arrow(),
            ]
            yield pa.record_batch(
                columns, names=["query_id", "query", "shard", "cells"]
            )


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return the top k entries in one shard for each query in one block, scanning only its probed cells."""
    empty = np.empty(0, np.int64)
    matches = [(empty, empty, np.empty(0), empty)]
    if len(probes) and len(entries):
        entries = entries.sort_by("cell")
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = _to_matrix(entries["vector"], -1)
        queries = _to_matrix(probes["query"], -1)
        for query_id, query, probe_cells in zip(
            probes["query_id"].to_numpy(), queries, probes["cells"]
        ):
            starts, ends = (
                np.searchsorted(cells, probe_cells.values.to_numpy(), side)
                for side in ("left", "right")
            )
            rows = concat_ranges(starts, ends - starts)
            rows = rows[ids[rows] != query_id]
            # Unlike a BLAS product, einsum sums every row in the same order, so identical vectors tie exactly.
            scores = np.einsum("ij,j->i", vectors[rows], query)
            candidates = (
                np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                if len(rows) > k
                else np.arange(len(rows))
            )
            top_k = candidates[
                np.lexsort((ids[rows[candidates]], -scores[candidates]))[:k]
            ]
            matches.append(
                (
                    np.full(len(top_k), query_id),
                    ids[rows[top_k]],
                    scores[top_k],
                    cells[rows[top_k]],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        names=["query_id", "vec_id", "score", "cell"],
    )

"""Connected components for sparse near-duplicate graphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.tasks import prepare_workers
from orderlake.operators.graphs import connected_components
from orderlake.sources.scratch import Stage


def find_connected_components(
    edges: DataFrame, max_edges: int, stage: Stage, edges_per_task: int = 2_000_000
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the lowest id in its component, given ``high, low`` edges.

    ``max_edges`` is an upper bound on the edge count. Edges are partitioned evenly and contracted to star graphs in
    memory. The iterative shuffles only merge stars across partitions and are skipped for a single partition.
    """
    prepare_workers(edges.sparkSession)
    num_partitions = max_edges // edges_per_task + 1
    star_edges = (
        edges.select("high", "low")
        .repartition(num_partitions)
        .mapInArrow(_contract_edges, "high BIGINT, low BIGINT")
    )
    return (
        connected_components(star_edges)
        if num_partitions > 1
        else stage(star_edges.toDF("node", "root"))
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges to star graphs using vectorised union-find with path compression."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
    )

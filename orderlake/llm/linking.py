"""Cluster shingle sets by exact Jaccard similarity, starting from buckets of candidates.

Clusters are the connected components of the similarity graph, where identical sets share one node, identified
by ``set_id``. Comparing sets that are already connected cannot change a cluster, so the members of each bucket
are first compared with a single pivot. This connects large groups of near-duplicates in linear time. Only
members that remain in different clusters are then paired exhaustively.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import find_connected_components
from orderlake.llm.tasks import map_texts
from orderlake.llm.words import build_shingle_sets
from orderlake.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    repartitioned_join,
)
from orderlake.sources.scratch import Stage, materialize

# Pivot rounds stop once at most this many candidate pairs remain per bucket entry.
_PAIRS_PER_ENTRY = 16

# Approximate number of members per tile when a bucket is split for pair generation.
_TILE_MEMBERS = 256


def row_key() -> Column:
    """Return a hash of id and text that identifies a document even if its id is null or not unique."""
    return F.xxhash64("doc_id", "text")


def load_shingle_sets(docs: DataFrame, set_keys: DataFrame, width: int) -> DataFrame:
    """Compute ``shingles`` for each ``set_id`` in ``set_keys`` from the document matching its ``row_key``."""
    set_keys = broadcast_if_small(set_keys.count())(
        set_keys.select("row_key", "set_id")
    )
    texts = (
        docs.select(row_key().alias("row_key"), "text")
        .join(set_keys, "row_key")
        .dropDuplicates(["set_id"])
    )
    shingles = map_texts(
        docs.sparkSession,
        F.col("text"),
        lambda batch: build_shingle_sets(batch, width).to_arrow(),
        "ARRAY<BIGINT>",
    )
    return texts.select("set_id", shingles.alias("shingles"))


def find_singleton_shingles(sets: DataFrame, shingles_col: str) -> DataFrame:
    """Return one ``set_id`` row for each shingle in ``shingles_col`` that occurs in only one set."""
    occurrences = sets.select(
        "set_id", F.explode(shingles_col).alias("shingle")
    ).groupBy("shingle")
    occurrences = occurrences.agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("last_id")
    )
    return occurrences.filter("set_id = last_id").select("set_id")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``high, low`` pairs whose exact ``jaccard`` similarity meets the ``percent`` threshold.

    ``sets`` has ``set_id``, ``size`` and ``shingles`` columns. ``shingles`` may omit singleton shingles.
    """
    for side in ("high", "low"):
        pairs = pairs.join(
            sets.selectExpr(
                f"set_id AS {side}", f"size AS {side}_size", f"shingles AS {side}_set"
            ),
            side,
        )
    # explode() makes Spark compute the intersection once instead of once per reference in the filter.
    overlap = F.explode(
        F.array(F.size(F.array_intersect("high_set", "low_set")).cast("BIGINT"))
    )
    pairs = pairs.select(
        "high", "low", F.expr("high_size + low_size AS sizes"), overlap.alias("overlap")
    )
    similar_pairs = pairs.filter(f"100 * overlap >= {percent:d} * (sizes - overlap)")
    return similar_pairs.selectExpr(
        "high", "low", "overlap / (sizes - overlap) AS jaccard"
    )


def find_verified_pairs(
    entries: DataFrame, sets: DataFrame, percent: int, support: Column
) -> DataFrame:
    """Return all candidate pairs that pass verification. See ``cluster_sets`` for the arguments."""
    singleton_clusters = entries.withColumn("root", F.col("set_id"))
    return verified(
        _generate_cross_cluster_pairs(
            _filter_multi_cluster_buckets(singleton_clusters), support
        ),
        sets,
        percent,
    )


def cluster_sets(
    entries: DataFrame, sets: DataFrame, percent: int, support: Column, stage: Stage
) -> DataFrame:
    """Map each linked ``set_id`` to the ``root`` of its cluster. Roots have no row of their own.

    ``entries`` has one row per ``bucket`` and ``set_id``; the lowest ``oddness`` is preferred as the pivot.
    ``support`` scores the co-occurrence of two entries, ``one`` and ``other``, in a bucket. A pair is a
    candidate for verification if its support across all buckets sums to at least 1.
    """
    entries = entries.withColumn("root", F.col("set_id"))
    entry_count = entries.count()
    pivot_sort_key = F.shiftleft(
        F.col("oddness").cast("BIGINT"), 32
    ) + F.shiftrightunsigned("set_id", 32)
    clusters, pending_pair_counts = entries.select("set_id", "root").limit(0), []

    def merge_clusters(pairs: DataFrame, max_pairs: int) -> DataFrame:
        edges = verified(pairs, sets, percent).select("high", "low").union(clusters)
        return find_connected_components(
            edges, max_pairs + clusters.count(), stage
        ).toDF("set_id", "root")

    for iteration in count():
        clusters = merge_clusters(
            _generate_pivot_pairs(entries, pivot_sort_key), entry_count
        )
        entries = stage(
            _filter_multi_cluster_buckets(
                _with_roots(entries.drop("root", "majority", "members"), clusters)
            )
        )
        pending_pair_counts.append(
            entries.filter("root != majority").agg(F.sum("members")).first()[0] or 0
        )
        has_stalled = (
            len(pending_pair_counts) > 2
            and 2 * pending_pair_counts[-1] > pending_pair_counts[-3]
        )
        if pending_pair_counts[-1] <= _PAIRS_PER_ENTRY * entry_count or has_stalled:
            break
        pivot_sort_key = F.xxhash64("set_id", F.lit(iteration))
    return (
        merge_clusters(
            _generate_cross_cluster_pairs(entries, support), pending_pair_counts[-1]
        )
        if pending_pair_counts[-1]
        else clusters
    )


def with_min_doc_ids(members: DataFrame, clusters: DataFrame, name: str) -> DataFrame:
    """Add each cluster's minimum ``doc_id`` to ``doc_id, set_id, size`` rows. Empty sets are not clustered."""
    clustered = _with_roots(members, clusters)
    min_doc_ids = (
        clustered.filter("size > 0").groupBy("root").agg(F.min("doc_id").alias(name))
    )
    return null_safe_join(clustered, min_doc_ids, ["root"], "left").withColumn(
        name, F.coalesce(name, "doc_id")
    )


def to_document_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Convert set pairs to ``doc_id, other_id, jaccard`` rows, where ``other_id`` is the lower id.

    Each set is represented by its minimum ``doc_id``. Other documents with the same set are paired only with
    that representative.
    """
    members = members.filter("size > 0").select("doc_id", "set_id")
    representatives = members.groupBy("set_id").agg(F.min("doc_id").alias("other_id"))
    duplicates = (
        null_safe_join(members, representatives, ["set_id"])
        .filter("doc_id != other_id")
        .select("doc_id", "other_id")
    )
    for side in ("high", "low"):
        set_pairs = null_safe_join(
            set_pairs, representatives.toDF(side, f"{side}_id"), [side]
        )
    doc_pairs = set_pairs.filter(
        "high_id IS NOT NULL AND low_id IS NOT NULL"
    ).selectExpr(
        "greatest(high_id, low_id) AS doc_id",
        "least(high_id, low_id) AS other_id",
        "jaccard",
    )
    return materialize(
        doc_pairs.unionByName(duplicates.distinct().withColumn("jaccard", F.lit(1.0)))
    )


def _generate_pivot_pairs(entries: DataFrame, pivot_sort_key: Column) -> DataFrame:
    pivots = entries.groupBy("bucket").agg(
        F.min_by("set_id", pivot_sort_key).alias("pivot"),
        F.min_by("root", pivot_sort_key).alias("pivot_root"),
    )
    candidates = null_safe_join(entries, pivots, ["bucket"]).filter(
        "root != pivot_root"
    )
    # Put the pivot first so that the skewed join runs while rows are still narrow.
    return candidates.selectExpr("pivot AS high", "set_id AS low").distinct()


def _with_roots(df: DataFrame, clusters: DataFrame) -> DataFrame:
    clusters = broadcast_if_small(clusters.count())(clusters)
    return df.join(clusters, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )


def _filter_multi_cluster_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries of multi-cluster buckets, adding bucket size (``members``) and largest cluster (``majority``)."""
    cluster_sizes = entries.groupBy("bucket", "root").count()
    # Break ties by root so that the result is deterministic across task retries.
    majority = F.expr(
        "max_by(root, shiftleft(count, 24) + shiftrightunsigned(root, 40)) AS majority"
    )
    buckets = cluster_sizes.groupBy("bucket").agg(
        majority, F.sum("count").alias("members"), F.count("*").alias("groups")
    )
    return null_safe_join(
        entries, buckets.filter("groups > 1").drop("groups"), ["bucket"]
    )


def _generate_cross_cluster_pairs(entries: DataFrame, support: Column) -> DataFrame:
    """Return cross-cluster pairs with enough support. At least one side is outside the majority cluster."""
    num_tiles = F.ceil(F.col("members") / _TILE_MEMBERS)
    all_entries = entries.select(
        "bucket",
        F.pmod("set_id", num_tiles).alias("tile"),
        F.struct("*").alias("other"),
    )
    minority_entries = entries.filter("root != majority").select(
        "bucket",
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
        F.struct(*entries.columns).alias("one"),
    )
    cooccurrences = repartitioned_join(
        minority_entries, all_entries, ["bucket", "tile"]
    )
    cooccurrences = cooccurrences.filter(
        "other.root = other.majority OR one.root < other.root"
    ).filter(support > 0)
    pairs = cooccurrences.groupBy(
        F.greatest("one.set_id", "other.set_id").alias("high"),
        F.least("one.set_id", "other.set_id").alias("low"),
    )
    return (
        pairs.agg(F.sum(support).alias("support"))
        .filter("support >= 1")
        .drop("support")
    )

"""Find systems that sell similar item sets without an all-pairs comparison.

MinHash LSH generates candidate pairs, which are verified against the actual item sets. Every returned value is
therefore exact, and a pair right at the threshold is missed only with the configured probability. Systems with
identical item sets form a ``family``, which is searched once and identified by its lowest system id.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.prices import is_sell, all_not_null
from orderlake.functions.times import floor_div
from orderlake.operators.joins import null_safe_join, repartitioned_join
from orderlake.sources.scratch import materialize

HASHES_PER_BAND = 4
ITEMS_PER_CHUNK = 16_384


def find_similar_systems(
    orders: DataFrame,
    threshold: float = 0.5,
    min_items: int = 10,
    false_negative_rate: float = 0.002,
    tile_size: int = 256,
) -> DataFrame:
    """Return pairs ``system_a < system_b`` whose items for sale have a Jaccard ``similarity`` >= ``threshold``."""
    system_items = orders.filter(is_sell() & all_not_null("system_id", "type_id"))
    system_items = materialize(system_items.select("system_id", "type_id").distinct())
    members = materialize(_group_identical_item_sets(system_items, min_items))
    item_sets = system_items.join(
        members.filter("system_id = family"), "system_id"
    ).select("family", "size", "type_id")

    band_miss_probability = 1 - threshold**HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(false_negative_rate, band_miss_probability))
        if band_miss_probability
        else 1
    )
    candidates = _generate_candidate_pairs(
        materialize(_compute_lsh_buckets(item_sets, num_bands)), tile_size
    )
    size_filter = (
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
    )
    similarity = F.expr("shared_items / (size_a + size_b - shared_items)")
    pairs = _with_shared_item_counts(
        candidates.filter(size_filter).distinct(), item_sets
    ).filter(similarity >= threshold)

    for side in ("a", "b"):
        family_members = members.selectExpr(f"family AS {side}", "system_id")
        pairs = (
            pairs.join(family_members, side)
            .withColumn(side, F.col("system_id"))
            .drop("system_id")
        )
    identical_pairs = _generate_candidate_pairs(
        members.selectExpr("family AS bucket", "system_id AS member", "size"), tile_size
    )
    return pairs.unionByName(
        identical_pairs.withColumn("shared_items", F.col("size_a"))
    ).select(
        F.least("a", "b").alias("system_a"),
        F.greatest("a", "b").alias("system_b"),
        "shared_items",
        similarity.alias("similarity"),
    )


def _group_identical_item_sets(system_items: DataFrame, min_items: int) -> DataFrame:
    """Return the item set ``size`` and ``family`` (matched by 128-bit hash) of systems with at least ``min_items``."""
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64("type_id", F.lit(seed))) for seed in (0, 1))
    )
    systems = system_items.groupBy("system_id").agg(
        F.count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    systems = systems.filter(F.col("size") >= min_items)
    families = systems.groupBy("size", "fingerprint").agg(
        F.min("system_id").alias("family")
    )
    return null_safe_join(systems, families, ["size", "fingerprint"]).drop(
        "fingerprint"
    )


def _compute_lsh_buckets(item_sets: DataFrame, num_bands: int) -> DataFrame:
    """Compute one LSH ``bucket`` per family and band by hashing the band's MinHash values."""
    banded = item_sets.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
    )
    minhashes = [
        F.min(F.xxhash64("type_id", "band", F.lit(seed)))
        for seed in range(HASHES_PER_BAND)
    ]
    buckets = banded.groupBy("family", "size", "band").agg(
        F.xxhash64(*minhashes).alias("bucket")
    )
    return buckets.selectExpr("bucket", "family AS member", "size")


def _generate_candidate_pairs(buckets: DataFrame, tile_size: int) -> DataFrame:
    """Return member pairs ``a < b`` that share a bucket. Large buckets are salted into tiles to avoid join skew."""
    bucket_sizes = buckets.groupBy("bucket").count().filter("count > 1")
    members = null_safe_join(buckets, bucket_sizes, ["bucket"]).withColumn(
        "tiles", F.ceil(F.col("count") / tile_size)
    )
    salted = members.selectExpr(
        "bucket",
        "pmod(xxhash64(member), tiles) AS tile",
        "member AS a",
        "size AS size_a",
    )
    exploded = members.selectExpr(
        "bucket",
        "explode(sequence(0, tiles - 1)) AS tile",
        "member AS b",
        "size AS size_b",
    )
    return (
        repartitioned_join(salted, exploded, ["bucket", "tile"])
        .filter("a < b")
        .drop("bucket", "tile")
    )


def _with_shared_item_counts(candidates: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Add ``shared_items``, the size of the item set intersection, to each pair of families."""
    # Item sets are chunked by item id so that row size stays bounded as the catalogue grows.
    chunks = item_sets.groupBy(
        "family", floor_div(F.col("type_id"), ITEMS_PER_CHUNK).alias("chunk")
    )
    chunks = chunks.agg(F.collect_list("type_id").alias("items"))
    with_a = null_safe_join(
        candidates, chunks.selectExpr("family AS a", "chunk", "items AS items_a"), ["a"]
    )
    with_both = null_safe_join(
        with_a,
        chunks.selectExpr("family AS b", "chunk", "items AS items_b"),
        ["b", "chunk"],
    )
    intersection_size = F.sum(F.size(F.array_intersect("items_a", "items_b")))
    return with_both.groupBy(candidates.columns).agg(
        intersection_size.alias("shared_items")
    )

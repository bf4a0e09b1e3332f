"""Exact Jaccard self-join on word shingles, using the size-aware heavy-light method.

With shingles sorted globally by ascending frequency, two similar sets share at least two shingles in their
*prefixes* (roughly the first fifth of each, stored in the ``head`` column). This reduces the similarity join to
an overlap join, solved as in Deng, Tao and Li ("Overlap Set Similarity Joins with Theoretical Guarantees", 2018):
light prefixes are joined on their two-element subsets, while heavy prefixes scan the inverted list of each of
their shingles and count overlaps. The size boundary between light and heavy minimises the estimated cost.

Shingles and sets are compared by 64-bit hashes. There are no other approximations or caps.
"""

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import linking
from orderlake.llm.ragged import concat_ranges
from orderlake.llm.tasks import (
    lean_staging,
    map_texts,
    to_struct_array,
    unique_column_name,
)
from orderlake.llm.words import hash_sets, build_shingle_sets
from orderlake.operators.joins import broadcast_if_small, null_safe_join
from orderlake.sources.scratch import Stage, materialize

# The prefilter extends each prefix beyond the required length by this margin, which prunes many more sets.
_PREFILTER_MARGIN_PERCENT = 6

# Larger prefixes have too many subsets to fit in one row, so they are treated as heavy regardless of cost.
_MAX_LIGHT_PREFIX_SIZE = 128

_PAIR_SUBSETS_SQL = """
    flatten(transform(head, (first, at) -> transform(slice(head, at + 2, size(head)), next -> xxhash64(first, next))))
"""


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width`` words forms one
    shingle; a null or blank text has no shingles and never matches. Texts are not truncated.
    The input requires ``doc_id`` and ``text``; other columns are ignored, and empty input gives empty output.
    ``boundary`` overrides the cost-based choice of the maximum light prefix size; it does not affect results.
    """

    width: int = 5
    percent: int = 80
    boundary: int | None = None

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError(
                "percent must be over 50, so that similar sets share two shingles, and at most 100"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

        Duplicate rows are preserved. Rows with a null id are matched normally but never supply the component id.
        """
        with lean_staging(docs.sparkSession) as stage:
            return materialize(
                self._grouped(docs, stage).selectExpr(
                    "doc_id", "size AS n_shingles", "component_id"
                )
            )

    def links(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, other_id, jaccard`` for each similar pair of distinct sets and each duplicate of a set.

        Each set is represented by its lowest document id; rows with a null id are excluded. Near duplicates match
        pairwise, so the output can be far larger than the input. Prefer ``components`` if only clusters are needed.
        """
        with lean_staging(docs.sparkSession) as stage:
            members, sets, entries = self._index(docs, stage)
            return linking.to_document_pairs(
                linking.find_verified_pairs(entries, sets, self.percent, _support()),
                members,
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the lowest id in each component, with all its columns. Exact duplicates are kept once."""
        key_col = unique_column_name(docs, "row_key")
        with lean_staging(docs.sparkSession) as stage:
            clustered = stage(self._grouped(docs, stage))
            group_key = (
                F.when(F.col("size") > 0, F.col("root"))
                .otherwise(F.col("row_key"))
                .alias("group")
            )
            min_id_rows = (
                clustered.filter("doc_id <=> component_id")
                .groupBy(group_key, "row_key")
                .count()
            )
            canonical = min_id_rows.groupBy("group").agg(
                F.min("row_key").alias(key_col), F.min_by("count", "row_key").alias("n")
            )
            canonical = materialize(canonical)
        keyed_docs = docs.withColumn(key_col, linking.row_key())

        def select_canonical_rows(condition: str) -> DataFrame:
            keys = canonical.filter(condition).select(key_col)
            return keyed_docs.join(
                broadcast_if_small(keys.count())(keys), key_col, "left_semi"
            )

        return (
            select_canonical_rows("n = 1")
            .unionByName(select_canonical_rows("n > 1").dropDuplicates([key_col]))
            .drop(key_col)
        )

    def _grouped(self, docs: DataFrame, stage: Stage) -> DataFrame:
        members, sets, entries = self._index(docs, stage)
        clusters = linking.cluster_sets(entries, sets, self.percent, _support(), stage)
        return linking.with_min_doc_ids(members, clusters, "component_id")

    def _index(
        self, docs: DataFrame, stage: Stage
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Build the row-to-set mapping, the candidate sets, and the bucket entries used to pair them."""
        return_type = "STRUCT<set_id: BIGINT, size: BIGINT, lowest: ARRAY<BIGINT>>"
        signature = map_texts(
            docs.sparkSession, F.col("text"), self._outline, return_type
        )
        signatures = docs.select(
            "doc_id", linking.row_key().alias("row_key"), signature.alias("outline")
        )
        signatures = stage(signatures.select("doc_id", "row_key", "outline.*"))
        sets = stage(
            linking.load_shingle_sets(docs, stage(self._screen(signatures)), self.width)
        )
        sets = stage(self._rarest_first(sets))
        boundary = (
            choose_size_boundary(sets) if self.boundary is None else self.boundary
        )
        return (
            signatures.drop("lowest"),
            sets,
            stage(self._bucket_entries(sets, boundary)),
        )

    def _outline(self, texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, self.width)
        sizes = sets.lengths
        prefix_lengths = (
            sizes
            - (sizes * self.percent + 99) // 100
            + (sizes * _PREFILTER_MARGIN_PERCENT + 99) // 100
        )
        lowest_hashes = sets.keep(concat_ranges(sets.offsets[:-1], prefix_lengths))
        return to_struct_array(
            set_id=hash_sets(sets), size=sizes, lowest=lowest_hashes.to_arrow()
        )

    def _screen(self, signatures: DataFrame) -> DataFrame:
        """Prefilter candidate sets by their lowest hashes, so that most shingles are never shuffled.

        If the signatures of two similar sets each hold ``m`` more hashes than the set may have unshared, both
        contain the ``m`` lowest common hashes. The threshold is the margin of the smallest set that could match.
        """
        singletons = linking.find_singleton_shingles(signatures, "lowest").withColumn(
            "unshared", F.lit(1)
        )
        prefix_sizes = signatures.filter("size > 0").select(
            "set_id", "row_key", "size", F.size("lowest").alias("shown")
        )
        sets = prefix_sizes.unionByName(singletons, allowMissingColumns=True).groupBy(
            "set_id"
        )
        sets = sets.agg(
            F.min("row_key").alias("row_key"),
            F.max("size").alias("size"),
            (F.max("shown") - F.count("unshared")).alias("shared"),
        )
        return sets.filter(
            f"shared >= {_ceil_percent_sql(_ceil_percent_sql('size', self.percent), _PREFILTER_MARGIN_PERCENT)}"
        )

    def _rarest_first(self, sets: DataFrame) -> DataFrame:
        """Return each set's ``size``, shared ``shingles``, prefix (``head``) and prefix frequencies (``holders``)."""
        set_shingles = sets.select(
            "set_id", F.size("shingles").alias("size"), "shingles"
        )
        set_shingles = set_shingles.select(
            "set_id", "size", F.explode("shingles").alias("shingle")
        )
        frequencies = (
            set_shingles.groupBy("shingle")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        ranked = null_safe_join(set_shingles, frequencies, ["shingle"]).groupBy(
            "set_id", F.expr("CAST(size AS BIGINT) AS size")
        )
        ranked = ranked.agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked")
        )
        slack_sql = (
            f"CAST(size(ranked) - {_ceil_percent_sql('size', self.percent)} AS INT)"
        )
        return ranked.filter(f"{slack_sql} >= 0").selectExpr(
            "set_id",
            "size",
            "ranked.shingle AS shingles",
            f"slice(ranked.shingle, 1, {slack_sql} + 2) AS head",
            f"slice(ranked.holders, 1, {slack_sql} + 2) AS holders",
        )

    def _bucket_entries(self, sets: DataFrame, boundary: int) -> DataFrame:
        """Index all prefixes by shingle for heavy prefixes to scan, and light prefixes by two-element subset.

        ``reach`` is the size of the largest set that could still match using the shingles from this position on.
        """
        prefixes = sets.selectExpr(
            "*", "size(shingles) AS shared", "size - size(shingles) AS oddness"
        )
        common_cols = ("set_id", "size", "oddness")

        def max_match_size_sql(overlap_sql: str) -> str:
            return f"CAST({overlap_sql} AS BIGINT) * {100 + self.percent} DIV {self.percent} - size AS reach"

        postings = prefixes.selectExpr(
            *common_cols, "shared", f"size(head) > {boundary:d} AS scans", "head"
        )
        postings = postings.selectExpr(
            *common_cols, "shared", "scans", "posexplode(head) AS (at, bucket)"
        ).selectExpr(
            "bucket",
            *common_cols,
            max_match_size_sql("shared - greatest(at - 1, 0)"),
            "scans",
            "0.5D AS weight",
        )
        subset_entries = prefixes.filter(F.size("head") <= boundary).selectExpr(
            f"explode({_PAIR_SUBSETS_SQL}) AS bucket",
            *common_cols,
            max_match_size_sql("shared"),
            "true AS scans",
            "1D AS weight",
        )
        entries = postings.unionByName(subset_entries)
        buckets = entries.groupBy("bucket").agg(
            F.min("size").alias("smallest"),
            F.expr("count(*) > 1 AND bool_or(scans) AS has_pairs"),
        )
        entries = null_safe_join(entries, buckets.filter("has_pairs"), ["bucket"])
        return entries.filter("reach >= smallest").drop("smallest", "has_pairs")


def choose_size_boundary(sets: DataFrame) -> int:
    """Choose the light prefix size limit with the lowest cost, given ascending shingle frequencies in ``holders``.

    A scan costs the sum of the prefix's shingle frequencies. A subset costs the number of sets that contain it,
    estimated as the frequency of its rarer shingle because shingles from the same passage tend to co-occur.
    """
    scan_cost_sql = "aggregate(holders, 0D, (total, n) -> total + n)"
    subset_cost_sql = "aggregate(transform(holders, (n, at) -> n * (size(holders) - at - 1)), 0D, (total, n) -> total + n)"
    by_prefix_size = sets.filter(F.size("holders") <= _MAX_LIGHT_PREFIX_SIZE).groupBy(
        F.size("holders")
    )
    savings = sorted(
        by_prefix_size.agg(
            F.expr(f"sum({scan_cost_sql} - {subset_cost_sql})")
        ).collect()
    )
    totals = dict(
        zip(
            [0, *(size for size, _ in savings)],
            accumulate((saving for _, saving in savings), initial=0.0),
        )
    )
    return max(totals, key=totals.get)


def _support() -> Column:
    """Return a bucket match's weight. A candidate pair needs one shared subset or two shared inverted lists."""
    can_match = F.expr(
        "(one.scans OR other.scans) AND one.size <= other.reach AND other.size <= one.reach"
    )
    return F.when(can_match, F.col("one.weight"))


def _ceil_percent_sql(value_sql: str, percent: int) -> str:
    return f"(({value_sql} * {percent:d} + 99) DIV 100)"

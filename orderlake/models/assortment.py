"""Recommend new items for each system to sell, using collaborative filtering on listings.

The model is an implicit-feedback matrix factorization (Hu, Koren and Volinsky, 2008), fitted with MLlib's
alternating least squares (ALS). Training time is linear in the number of listings, whereas counting item
co-occurrences would be quadratic in the listings of a trade hub.
"""

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.prices import is_sell, all_not_null
from orderlake.operators.ordered import with_running_totals
from orderlake.sources.scratch import materialize, staging

LISTING_KEYS = ["system_id", "type_id"]

_LISTINGS_PER_BLOCK = 500_000


def get_listings(orders: DataFrame) -> DataFrame:
    """Return one row per (system, item) pair with sell orders, with the lowest sell order id as ``first_id``."""
    return (
        orders.filter(is_sell() & all_not_null(*LISTING_KEYS))
        .groupBy(LISTING_KEYS)
        .agg(F.min("id").alias("first_id"))
    )


def recommend(
    listings: DataFrame,
    top_k: int = 10,
    num_factors: int = 16,
    alpha: float = 5.0,
    reg_param: float = 1.0,
) -> DataFrame:
    """Recommend up to ``top_k`` items per system that are listed only in other systems. Listings must be distinct.

    ``rank_no`` starts at 1 for the highest score. An observed listing has ``1 + alpha`` times the weight of an
    unobserved one, and ``reg_param`` is the regularization strength. Empty input returns an empty DataFrame.
    """
    with staging(listings.sparkSession) as stage:
        listings = stage(listings.select(LISTING_KEYS))
        num_rows = listings.count()
        if not num_rows:
            return listings.sparkSession.createDataFrame(
                [], "system_id BIGINT, type_id BIGINT, rank_no INT"
            )
        dense_ids = stage(_assign_dense_ids(listings))
        systems = dense_ids.filter("kind = 'system_id'").selectExpr(
            "id AS system_id", "number AS user"
        )
        items = dense_ids.filter("kind = 'type_id'").selectExpr(
            "id AS type_id", "number AS item"
        )
        interactions = stage(
            listings.join(systems, "system_id")
            .join(items, "type_id")
            .select("user", "item")
        )

        als = ALS(
            rank=num_factors,
            implicitPrefs=True,
            alpha=alpha,
            regParam=reg_param,
            seed=0,
        )
        model = als.setNumBlocks(2 + num_rows // _LISTINGS_PER_BLOCK).fit(
            interactions.withColumn("rating", F.lit(1.0))
        )
        candidates = _generate_candidates(model, interactions, top_k).join(
            interactions, ["user", "item"], "left_anti"
        )
        rank_window = Window.partitionBy("user").orderBy(F.desc("rating"), "item")
        top_items = candidates.withColumn(
            "rank_no", F.row_number().over(rank_window)
        ).filter(F.col("rank_no") <= top_k)
        return materialize(
            top_items.join(systems, "user")
            .join(items, "item")
            .select(*LISTING_KEYS, "rank_no")
        )


def _assign_dense_ids(listings: DataFrame) -> DataFrame:
    """Assign systems and items separate dense ids from 1, in id order, because MLlib supports only 32-bit ids."""
    ids = (
        listings.unpivot([], LISTING_KEYS, "kind", "id")
        .distinct()
        .withColumn("ids", F.lit(1))
    )
    indexed = with_running_totals(
        ids, ["kind"], F.col("id"), ["ids"], crowded=F.lit(True)
    )
    return indexed.selectExpr("kind", "id", "CAST(cum_ids AS INT) AS number")


def _generate_candidates(
    model: ALSModel, interactions: DataFrame, top_k: int
) -> DataFrame:
    """Return enough top-scoring items per system to leave ``top_k`` after excluding those it already sells.

    Candidate list sizes are rounded up to powers of four. This keeps the number of buckets small and prevents
    a trade hub from inflating the lists of other systems.
    """
    list_size = F.pow(4, F.floor(F.log2(F.count("*") + top_k) / 2) + 1).cast("INT")
    systems = interactions.groupBy("user").agg(list_size.alias("length"))
    list_sizes = [row.length for row in systems.select("length").distinct().collect()]
    candidate_dfs = (
        model.recommendForUserSubset(systems.filter(F.col("length") == size), size)
        for size in list_sizes
    )
    return reduce(DataFrame.unionByName, candidate_dfs).select(
        "user", F.inline("recommendations")
    )

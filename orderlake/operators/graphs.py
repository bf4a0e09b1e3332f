"""Graph algorithms over orders linked by shared content and systems linked by profitable hauls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.prices import best_price, is_buy, is_sell, all_not_null
from orderlake.operators.books import filter_valid_offers
from orderlake.operators.iteration import iterate
from orderlake.operators.joins import null_safe_join
from orderlake.operators.ordered import detect_hot_keys, with_group_aggregates
from orderlake.operators.trades import find_best_systems
from orderlake.schemas import REPORT_CONTENT_KEYS
from orderlake.sources.scratch import materialize, staging


def find_relisting_groups(reports: DataFrame) -> DataFrame:
    """Group orders transitively by shared content, returning each order with its group's lowest id and size."""
    valid_reports = reports.filter(all_not_null("order_id"))
    order_contents = (
        valid_reports.filter(all_not_null(*REPORT_CONTENT_KEYS))
        .select("order_id", *REPORT_CONTENT_KEYS)
        .distinct()
    )
    # Linking each order to the lowest order id for its content key connects them all with one edge each.
    is_hot_key = detect_hot_keys(reports, REPORT_CONTENT_KEYS)
    edges = with_group_aggregates(
        order_contents, REPORT_CONTENT_KEYS, {"low": F.min("order_id")}, is_hot_key
    )
    members = connected_components(
        edges.selectExpr("order_id AS high", "low").filter("high > low")
    )

    members = members.selectExpr("node AS order_id", "root AS group_id")
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    grouped = null_safe_join(members, sizes, ["group_id"]).unionByName(
        sizes.withColumn("order_id", F.col("group_id"))
    )
    orders = (
        valid_reports.select("order_id").distinct().join(grouped, "order_id", "left")
    )
    return orders.selectExpr(
        "order_id",
        "coalesce(group_id, order_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the lowest node in its component. Edges must satisfy ``high > low``.

    Roots have no row of their own. Uses the alternating large-star/small-star algorithm (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), which needs about log n iterations even for a
    path graph. Neighbours are only aggregated, never collected into a list.
    """
    with staging(edges.sparkSession) as stage:
        edges = stage(
            edges.select("high", "low").distinct().withColumn("moved", F.lit(True))
        )
        while not edges.filter("moved").isEmpty():
            edges = stage(_small_star(_large_star(edges)))
        return materialize(edges.selectExpr("high AS node", "low AS root"))


def rank_haul_destinations(
    orders: DataFrame, passes: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each system's PageRank ``score``, linking it to the best buyer of each item it sells below that bid."""
    with staging(orders.sparkSession) as stage:
        quotes = stage(
            filter_valid_offers(orders)
            .groupBy("system_id", "type_id", "bid")
            .agg(best_price().alias("price"))
        )
        buyers = find_best_systems(quotes.filter(is_buy()), ["type_id"])
        buyers = buyers.selectExpr(
            "type_id", "system_id AS target", "price AS resale_price"
        )
        hauls = null_safe_join(quotes.filter(is_sell()), buyers, ["type_id"])
        hauls = hauls.filter("price < resale_price AND system_id != target")
        edges = stage(
            hauls.groupBy(F.col("system_id").alias("source"), "target").agg(
                F.count("*").alias("weight")
            )
        )
        nodes = quotes.selectExpr("system_id AS node").distinct()
        return page_rank(nodes, edges, passes, damping).withColumnRenamed(
            "node", "system_id"
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, passes: int, damping: float
) -> DataFrame:
    """Compute ``in_links``, ``out_links`` and the PageRank ``score`` per ``node`` from ``source, target, weight`` edges.

    Dangling nodes distribute their score across all nodes. The score common to every node is stored in one extra
    row with a null node, so each iteration is a single join and sum and needs no total from the previous one.
    """
    with staging(nodes.sparkSession) as stage:
        nodes = stage(_with_degrees(nodes, edges))
        uniform_probability = 1 / max(nodes.count(), 1)
        transitions = stage(_build_transitions(nodes, edges, uniform_probability))
        teleport = F.when(
            F.col("target").isNull(), (1 - damping) * uniform_probability
        ).otherwise(0.0)
        updated_rank = (
            teleport + damping * F.sum(F.col("amount") * F.col("share"))
        ).alias("amount")

        def propagate_ranks(ranks: DataFrame) -> DataFrame:
            next_ranks = (
                null_safe_join(transitions, ranks, ["source"])
                .groupBy("target")
                .agg(updated_rank)
            )
            return next_ranks.withColumnRenamed("target", "source")

        initial_ranks = transitions.filter("source IS NULL AND target IS NULL").select(
            "source", F.lit(uniform_probability).alias("amount")
        )
        ranks = iterate(initial_ranks, propagate_ranks, passes, stage)
        base_score = ranks.filter("source IS NULL").select("amount").scalar()
        score = (base_score + F.coalesce("amount", F.lit(0.0))).alias("score")
        scored = nodes.join(ranks.withColumnRenamed("source", "node"), "node", "left")
        return materialize(scored.select("node", "in_links", "out_links", score))


def _with_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    out_degrees = edges.groupBy(F.col("source").alias("node"))
    out_degrees = out_degrees.agg(
        F.count("*").alias("out_links"), F.sum("weight").alias("out_weight")
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("in_links")
    )
    return (
        nodes.join(in_degrees, "node", "left")
        .join(out_degrees, "node", "left")
        .fillna(0)
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, uniform_probability: float
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``source`` to each ``target``. Null means all nodes."""
    sources = nodes.withColumnRenamed("node", "source")
    edge_transitions = edges.join(sources, "source").selectExpr(
        "source", "target", "weight / out_weight AS share"
    )
    dangling_transitions = sources.select(
        "source",
        F.when(F.col("out_links") == 0, uniform_probability)
        .otherwise(0.0)
        .alias("share"),
    )
    node_transitions = edge_transitions.unionByName(
        dangling_transitions, allowMissingColumns=True
    )
    base_transitions = node_transitions.groupBy("target").agg(
        F.sum("share").alias("share")
    )
    return node_transitions.unionByName(base_transitions, allowMissingColumns=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the lowest of that node's lower neighbours, if it has any."""
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", "low")
    )
    return null_safe_join(edges, parents, ["low"], "left").selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to the lowest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    relinked = null_safe_join(edges, min_neighbours, ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))

"""Estimate a price index for each system, controlling for the mix of items it sells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.prices import is_sell
from orderlake.operators.books import filter_valid_offers
from orderlake.operators.iteration import iterate
from orderlake.operators.joins import null_safe_join
from orderlake.sources.scratch import materialize, staging


def estimate_system_price_levels(
    orders: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Return each system's ``price_level``, normalized to a geometric mean of 1, and the ``item_count`` used.

    The log of a system's lowest sell price for an item is decomposed into item and system fixed effects
    by alternating means. Items sold in only one system carry no information about its effect and are excluded.
    """
    with staging(orders.sparkSession) as stage:
        asks = (
            filter_valid_offers(orders)
            .filter(is_sell())
            .groupBy("system_id", "type_id")
        )
        asks = stage(asks.agg(F.log(F.min("price")).alias("log_price")))
        shared_items = asks.groupBy("type_id").count().filter("count > 1")
        asks = stage(null_safe_join(asks, shared_items, ["type_id"], "left_semi"))
        agg_exprs = [
            F.expr("avg(log_price - effect) AS effect"),
            F.count("*").alias("item_count"),
        ]

        def update_effects(system_effects: DataFrame) -> DataFrame:
            item_effects = (
                null_safe_join(asks, system_effects, ["system_id"])
                .groupBy("type_id")
                .agg(*agg_exprs)
            )
            return (
                null_safe_join(asks, item_effects, ["type_id"])
                .groupBy("system_id")
                .agg(*agg_exprs)
            )

        initial_effects = (
            asks.select("system_id").distinct().withColumn("effect", F.lit(0.0))
        )
        system_effects = iterate(initial_effects, update_effects, num_iterations, stage)
        price_level = F.exp(
            F.col("effect") - system_effects.agg(F.avg("effect")).scalar()
        )
        return materialize(
            system_effects.select(
                "system_id", "item_count", price_level.alias("price_level")
            )
        )

"""Predict an order's price from its item, location, side and size.

The log price is modelled as the item's median plus a sum of effects. Each effect is fitted to the residuals of
the previous ones and shrunk towards zero when based on few orders. The model is stored as DataFrames, so it
scales to any number of items and locations. Unseen key values have an effect of zero.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import null_safe_join
from orderlake.operators.ordered import detect_hot_keys, lower_medians
from orderlake.schemas import ITEM_SIDE_KEYS, MARKET_KEYS, REGIONAL_BOOK_KEYS
from orderlake.sources.scratch import materialize, staging

# Grouping keys for each effect, from coarse to fine.
EFFECT_KEYS = (
    ["bid", "size_class"],
    ["region_id"],
    ["system_id"],
    ["type_id"],
    ITEM_SIDE_KEYS,
    REGIONAL_BOOK_KEYS,
)


@dataclass(frozen=True)
class PriceModel:
    """A fitted model: each item's ``base`` log price and one ``effect`` table per entry in ``EFFECT_KEYS``."""

    items: DataFrame
    effects: list[DataFrame]

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add a positive, finite ``predicted_price``. The orders' actual prices are not used."""
        mean_base = self.items.agg(F.avg("base")).scalar()
        scored = orders.join(self.items, "type_id", "left").withColumns(
            {
                "size_class": _size_class(),
                "estimate": F.coalesce("base", mean_base, F.lit(0.0)),
            }
        )
        for keys, effect in zip(EFFECT_KEYS, self.effects):
            scored = _add_effect(scored, effect, keys)
        return scored.select(
            *orders.columns, F.exp("estimate").alias("predicted_price")
        )


def fit_price_model(
    offers: DataFrame, prior_orders: float = 2.0, outlier_ratio: float = 3.0
) -> PriceModel:
    """Fit the model, excluding offers that differ from their item's median by more than a factor of ``outlier_ratio``.

    Each effect is smoothed with ``prior_orders`` pseudo-observations of zero effect.
    """
    medians = lower_medians(
        offers, ["type_id"], "price", detect_hot_keys(offers, ["type_id"])
    )
    items = materialize(medians.select("type_id", F.log("median").alias("base")))
    premiums = null_safe_join(offers, items, ["type_id"]).withColumn(
        "premium", F.log("price") - F.col("base")
    )
    inliers = premiums.filter(F.abs("premium") <= math.log(outlier_ratio))
    residual_sum = F.sum(F.col("orders") * (F.col("premium") - F.col("estimate")))

    effects = []
    with staging(offers.sparkSession) as stage:
        groups = inliers.groupBy(*MARKET_KEYS, "bid", _size_class().alias("size_class"))
        groups = stage(
            groups.agg(F.count("*").alias("orders"), F.avg("premium").alias("premium"))
        )
        groups = groups.withColumn("estimate", F.lit(0.0))
        for keys in EFFECT_KEYS:
            effect = (residual_sum / (F.sum("orders") + prior_orders)).alias("effect")
            effects.append(materialize(groups.groupBy(keys).agg(effect)))
            groups = _add_effect(groups, effects[-1], keys)
    return PriceModel(items, effects)


def _add_effect(df: DataFrame, effect: DataFrame, keys: list[str]) -> DataFrame:
    estimate = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
    return (
        null_safe_join(df, effect, keys, "left")
        .withColumn("estimate", estimate)
        .drop("effect")
    )


def _size_class() -> Column:
    return F.floor(F.log10("volume"))

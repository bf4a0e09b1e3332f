"""Daily sell prices per item, with the price indices and return correlations derived from them.

The feed is first aggregated to one row per item and day, so downstream steps scale with the number of items
and days rather than the number of reports.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.prices import is_valid_offer, is_sell, all_not_null
from orderlake.functions.times import day_of
from orderlake.operators.joins import shuffle_partitions
from orderlake.operators.ordered import detect_hot_keys, lower_medians
from orderlake.sources.scratch import materialize

# Return series with a standard deviation at or below this are treated as constant.
_FLAT = 1e-6

# Correlations that are equal when rounded to this many decimals are treated as ties.
_TIE_DECIMALS = 9

_PARTNER_SCHEMA = "type_id BIGINT, other_type_id BIGINT, shared_days BIGINT, correlation DOUBLE, rounded DOUBLE"


def compute_daily_prices(reports: DataFrame) -> DataFrame:
    """Compute the lower median sell ``price`` per item and ``day``, with the previous day's as ``price_before``."""
    offers = reports.where(
        is_sell()
        & is_valid_offer("vol_remain")
        & all_not_null("type_id", "reported_at")
    )
    offers = offers.select(
        "report_id", "type_id", day_of(F.col("reported_at")).alias("day"), "price"
    )
    group_keys = ["type_id", "day"]
    medians = lower_medians(
        offers.distinct(), group_keys, "price", detect_hot_keys(offers, group_keys)
    )
    window = Window.partitionBy("type_id").orderBy("day")
    previous_price = F.when(
        F.date_diff("day", F.lag("day").over(window)) == 1, F.lag("median").over(window)
    )
    return medians.select(
        *group_keys,
        F.col("median").alias("price"),
        previous_price.alias("price_before"),
    )


def compute_chained_index(
    prices: DataFrame, item_groups: DataFrame, max_ratio: int = 3
) -> DataFrame:
    """Compute a daily chained price index (base 100) per ``group_id``, plus an overall index with a null ``group_id``.

    ``item_groups`` maps ``type_id`` to ``group_id``. Each day's factor is the geometric mean of the price ratios of
    items priced on both that day and the previous day, so items entering or leaving do not move the index. Ratios
    above ``max_ratio`` or below its reciprocal are excluded as data errors.
    """
    is_matched = F.expr(
        f"price <= {max_ratio} * price_before AND price_before <= {max_ratio} * price"
    )
    group_prices = prices.join(item_groups.where(all_not_null("group_id")), "type_id")
    returns = group_prices.withColumn("change", F.when(is_matched, _log_return()))
    daily_returns = returns.groupingSets(
        [["group_id", "day"], ["day"]], "group_id", "day"
    ).agg(
        F.count("change").alias("items"),
        F.coalesce(F.avg("change"), F.lit(0.0)).alias("change"),
    )
    window = Window.partitionBy("group_id").orderBy("day")
    intervals = daily_returns.withColumns(
        {
            "price_index": 100 * F.exp(F.sum("change").over(window)),
            "last_day": F.coalesce(F.date_sub(F.lead("day").over(window), 1), "day"),
        }
    )
    return intervals.withColumn(
        "index_day", F.explode(F.sequence("day", "last_day"))
    ).selectExpr(
        "group_id",
        "index_day",
        "if(index_day = day, items, 0) AS matched_items",
        "if(index_day = day, exp(change), 1D) AS day_factor",
        "price_index",
    )


def find_top_correlated_items(
    prices: DataFrame, top_k: int = 5, min_days: int = 7, block_items: int = 512
) -> DataFrame:
    """For each item, find the ``top_k`` other items with the highest Pearson correlation of daily log returns.

    A pair is compared over the days on which both items have a return. It needs at least ``min_days`` such days,
    and neither series may be constant over them. Ties are broken by lowest id. The search is exact: items are hashed
    into blocks of about ``block_items``, and each task compares two blocks and emits only each item's local top k.
    """
    returns = prices.where(all_not_null("price_before")).select(
        "type_id", "day", _log_return().alias("change")
    )
    returns = returns.withColumn(
        "days", F.count("*").over(Window.partitionBy("type_id"))
    )
    returns = materialize(returns.where(F.col("days") >= min_days).drop("days"))
    num_blocks = max(
        math.ceil(returns.select("type_id").distinct().count() / block_items), 1
    )

    # Nested so that it is serialized by value and executors do not need this library installed.
    def find_top_k_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        matrix = tile.pivot(
            index=["type_id", "block", "other_block"], columns="day", values="change"
        ).sort_index()
        ids, own_blocks, other_blocks = (
            matrix.index.get_level_values(level).to_numpy() for level in range(3)
        )
        present = matrix.notna().to_numpy()
        values = matrix.fillna(0).to_numpy()
        rows = []
        for i, type_id in enumerate(ids):
            overlaps = (present & present[i]).sum(axis=1)
            candidates = np.flatnonzero(
                (own_blocks == other_blocks[i])
                & (ids != type_id)
                & (overlaps >= min_days)
            )
            overlap_mask = present[candidates] & present[i]
            num_days = overlaps[candidates]
            # Centre each pair on its overlapping days to avoid the precision loss of raw sums of squares.
            pair = np.stack(
                [overlap_mask * values[i], overlap_mask * values[candidates]]
            )
            pair = overlap_mask * (
                pair - pair.sum(axis=2, keepdims=True) / num_days[:, None]
            )
            stddevs = np.sqrt((pair**2).sum(axis=2) / num_days)
            varying = np.flatnonzero((stddevs > _FLAT).all(axis=0))
            covariance = (pair[0] * pair[1]).sum(axis=1) / num_days
            correlation = np.clip(
                covariance[varying] / stddevs.prod(axis=0)[varying], -1, 1
            )
            rounded = correlation.round(_TIE_DECIMALS)
            for j in np.argsort(-rounded, kind="stable")[:top_k]:
                rows.append(
                    (
                        type_id,
                        ids[candidates[varying[j]]],
                        num_days[varying[j]],
                        correlation[j],
                        rounded[j],
                    )
                )
        return pd.DataFrame(
            rows,
            columns=[
                "type_id",
                "other_type_id",
                "shared_days",
                "correlation",
                "rounded",
            ],
        )

    tiles = (
        returns.withColumn("block", F.pmod(F.xxhash64("type_id"), F.lit(num_blocks)))
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .withColumn(
            "tile",
            F.least("block", "other_block") * num_blocks
            + F.greatest("block", "other_block"),
        )
        .repartition(shuffle_partitions(returns), "tile")
    )
    rank_window = Window.partitionBy("type_id").orderBy(
        F.desc("rounded"), "other_type_id"
    )
    return (
        tiles.groupBy("tile")
        .applyInPandas(find_top_k_in_tile, _PARTNER_SCHEMA)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_k)
        .select("type_id", "rank_no", "other_type_id", "shared_days", "correlation")
    )


def _log_return() -> Column:
    return F.log(F.col("price").cast("DOUBLE") / F.col("price_before").cast("DOUBLE"))

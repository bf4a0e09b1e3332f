"""Estimate a fair price per item and side by sigma clipping log prices.

The retained offers in a group always form a contiguous price range, which each iteration narrows. Groups with
few enough price levels run all iterations in a single task. Larger groups run one aggregation per iteration.
Log prices are centred on a *pivot* price near the median to avoid losing precision when they are squared.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.prices import volume_weighted_price, notional_value
from orderlake.operators.books import aggregate_price_levels
from orderlake.operators.iteration import iterate
from orderlake.operators.joins import broadcast_if_small, null_safe_join
from orderlake.schemas import ITEM_SIDE_KEYS, PRICE, to_ddl
from orderlake.sources.scratch import Stage, materialize, staging

_RANGE_COLUMNS = {
    "type_id": "BIGINT",
    "bid": "INT",
    "min_price": PRICE,
    "max_price": PRICE,
    "removals": "INT",
}

_LEVELS_PER_BATCH = 25_000
_CONVERGENCE_CHECK_INTERVAL = 4

# Retain prices exactly at the clipping threshold, even if floating-point error puts them slightly beyond it.
_TOLERANCE = 1 + 1e-12


def sigma_clip_prices(
    orders: DataFrame, deviations: float = 2.7, levels_per_task: int = 250_000
) -> DataFrame:
    """Remove outlier offers until convergence and summarize the remaining offers per item and side."""
    sigma_threshold = deviations * _TOLERANCE
    levels = materialize(
        aggregate_price_levels(orders, ITEM_SIDE_KEYS).withColumn(
            "float_price", F.col("price").cast("DOUBLE")
        )
    )
    with staging(orders.sparkSession) as stage:
        large_groups = stage(
            levels.groupBy(ITEM_SIDE_KEYS)
            .count()
            .filter(F.col("count") > levels_per_task)
        )
        num_batches = levels.count() // _LEVELS_PER_BATCH + 1
        ranges = _clip_in_single_task(
            levels.join(large_groups, ITEM_SIDE_KEYS, "left_anti"),
            sigma_threshold,
            num_batches,
        )
        if not large_groups.isEmpty():
            large_group_levels = stage(
                levels.join(large_groups, ITEM_SIDE_KEYS, "left_semi")
            )
            ranges = ranges.unionByName(
                _clip_by_aggregation(large_group_levels, sigma_threshold, stage)
            )
        ranges = materialize(ranges)

    def sum_in_range(measure: Column) -> Column:
        return F.sum(F.when(F.expr("price BETWEEN min_price AND max_price"), measure))

    groups = null_safe_join(levels, ranges, ITEM_SIDE_KEYS).groupBy(*_RANGE_COLUMNS)
    prices = groups.agg(
        F.sum("order_count").alias("order_count"),
        sum_in_range(F.col("order_count")).alias("kept_count"),
        volume_weighted_price(
            sum_in_range(notional_value()), sum_in_range(F.col("volume"))
        ).alias("fair_price"),
    )
    return prices.selectExpr(
        *ITEM_SIDE_KEYS,
        "order_count",
        "kept_count",
        "removals AS rounds",
        "min_price",
        "max_price",
        "fair_price",
    )


def _clip_in_single_task(
    levels: DataFrame, sigma_threshold: float, num_batches: int
) -> DataFrame:
    """Hash whole groups into batches and sigma-clip each batch in memory."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def clip_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by(
            [(name, "ascending") for name in (*ITEM_SIDE_KEYS, "price")]
        )
        item, side, prices, order_counts = (
            batch[name].to_numpy()
            for name in (*ITEM_SIDE_KEYS, "float_price", "order_count")
        )
        group_ids = np.cumsum(
            np.r_[False, (item[1:] != item[:-1]) | (side[1:] != side[:-1])]
        )
        group_sizes = np.bincount(group_ids)
        log_prices = np.log(
            prices / prices[np.cumsum(group_sizes) - 1 - group_sizes // 2][group_ids]
        )

        weights = order_counts.astype(float)
        clip_rounds = np.zeros(len(group_sizes), np.int32)
        while True:
            total_weights = np.bincount(group_ids, weights)
            distances = np.abs(
                log_prices
                - (np.bincount(group_ids, weights * log_prices) / total_weights)[
                    group_ids
                ]
            )
            max_distances = sigma_threshold * np.sqrt(
                np.bincount(group_ids, weights * distances**2) / total_weights
            )
            is_outlier = (weights > 0) & (distances > max_distances[group_ids])
            if not is_outlier.any():
                break
            weights[is_outlier] = 0
            clip_rounds[np.unique(group_ids[is_outlier])] += 1

        inlier_indices = np.flatnonzero(weights)
        group_ends = np.cumsum(np.bincount(group_ids[inlier_indices]))
        min_rows = batch.take(inlier_indices[np.r_[0, group_ends[:-1]]])
        max_rows = batch.take(inlier_indices[group_ends - 1])
        values = [
            min_rows["type_id"],
            min_rows["bid"],
            min_rows["price"],
            max_rows["price"],
            clip_rounds,
        ]
        return pa.table(values, names=list(_RANGE_COLUMNS))

    batched = levels.drop("volume").withColumn(
        "batch", F.pmod(F.xxhash64(*ITEM_SIDE_KEYS), F.lit(num_batches))
    )
    return batched.groupBy("batch").applyInArrow(clip_batch, to_ddl(_RANGE_COLUMNS))


def _clip_by_aggregation(
    levels: DataFrame, sigma_threshold: float, stage: Stage
) -> DataFrame:
    pivots = levels.groupBy(ITEM_SIDE_KEYS).agg(
        F.percentile_approx("float_price", 0.5, 100).alias("pivot")
    )
    active = stage(
        pivots.withColumns(
            {"low": F.lit(-math.inf), "high": F.lit(math.inf), "removals": F.lit(0)}
        )
    )
    maybe_broadcast = broadcast_if_small(active.count())

    order_count = F.col("order_count")
    log_price = F.col("log")
    mean = F.sum(order_count * log_price) / F.sum(order_count)
    min_log = F.min(log_price)
    max_log = F.max(log_price)
    variance = (
        F.sum(order_count * log_price * log_price) / F.sum(order_count) - mean * mean
    )
    max_distance = F.when(
        (min_log < max_log) & (variance > 0), sigma_threshold * F.sqrt(variance)
    )
    lower_bound = F.greatest(min_log, mean - max_distance)
    upper_bound = F.least(max_log, mean + max_distance)
    agg_exprs = [
        lower_bound.alias("low"),
        upper_bound.alias("high"),
        ((lower_bound == min_log) & (upper_bound == max_log)).alias("settled"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]

    def narrow_ranges(ranges: DataFrame) -> DataFrame:
        log_prices = null_safe_join(
            levels, maybe_broadcast(ranges), ITEM_SIDE_KEYS
        ).selectExpr("*", "ln(float_price / pivot) AS log")
        groups = log_prices.filter("log BETWEEN low AND high").groupBy(
            *ITEM_SIDE_KEYS, "pivot", "removals"
        )
        return groups.agg(*agg_exprs).withColumn(
            "removals", F.expr("if(settled, removals, removals + 1)")
        )

    converged = []
    while not active.isEmpty():
        ranges = iterate(active, narrow_ranges, _CONVERGENCE_CHECK_INTERVAL, stage)
        converged.append(ranges.filter("settled").select(*_RANGE_COLUMNS))
        active = ranges.filter("NOT settled")
    return reduce(DataFrame.unionByName, converged)

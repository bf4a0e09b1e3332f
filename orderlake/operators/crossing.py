"""Count higher-priced buy reports near each sell report in time, without a pairwise join.

A range join would emit every (sell, buy) pair of a busy order book. Instead, each sell's count is derived
from running totals, which takes O(n log n) work for a book with n reports in one time bucket:

1. Time is bucketed by the full length of a sell's range, so the range covers the tail of one bucket and the
   head of the next. Tails are swept backward and heads forward. In either direction, a sell matches the buys
   that precede its range boundary in sweep order.
2. Prices are ranked within each sweep. A buy outbids a sell if and only if the highest bit in which their
   ranks differ is set in the buy's rank. Grouping by that bit and the bits above it gives groups in which
   every buy outbids every sell, and each matching pair appears in exactly one group.

Sweeps too large for one task are split into price ranges for ranking and time segments for running totals.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlake.functions.prices import is_buy, is_sell
from orderlake.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    time_bucket,
)
from orderlake.operators.joins import null_safe_join
from orderlake.operators.ordered import detect_hot_keys, with_running_totals
from orderlake.schemas import REGIONAL_BOOK_KEYS

QUOTE_COLUMNS = ["report_id", *REGIONAL_BOOK_KEYS, "bid", "price", "reported_at"]

_LEVEL_KEYS = [*REGIONAL_BOOK_KEYS, "price", "reported_at"]
_SWEEP_KEYS = [*REGIONAL_BOOK_KEYS, "slot", "direction"]
_GROUP_KEYS = [*_SWEEP_KEYS, "bit", "higher_bits"]

_SEGMENTS_PER_SWEEP = 1_000


def find_crossing_candidates(
    quotes: DataFrame, within_seconds: int, is_new: Column
) -> DataFrame:
    """Return the distinct quotes ``crossed_quotes`` needs to recompute the sells that new quotes may affect.

    This is a cheap prefilter: each quote is compared with the best opposite price in its own and adjacent time buckets.
    """
    bucket_keys = [*REGIONAL_BOOK_KEYS, "slot"]
    price = F.col("price")
    bucketed = quotes.withColumns(
        {
            "slot": time_bucket(F.col("reported_at"), within_seconds),
            "highest_buy": F.when(is_buy(), price),
            "lowest_sell": F.when(is_sell(), price),
            "has_news": is_new,
        }
    )
    aggregates = [
        F.max("highest_buy").alias("highest_buy"),
        F.min("lowest_sell").alias("lowest_sell"),
    ]
    aggregates.append(F.bool_or("has_news").alias("has_news"))
    bucket_stats = (
        bucketed.groupBy(bucket_keys)
        .agg(*aggregates)
        .withColumn("slot", F.expr("explode(sequence(slot - 1, slot + 1))"))
    )
    crossed = (
        bucket_stats.groupBy(bucket_keys)
        .agg(*aggregates)
        .filter("lowest_sell < highest_buy")
    )
    is_candidate = F.when(is_buy(), F.expr("price > lowest_sell")).otherwise(
        F.expr("price < highest_buy AND has_news")
    )
    return (
        null_safe_join(bucketed.select(*QUOTE_COLUMNS, "slot"), crossed, bucket_keys)
        .filter(is_candidate)
        .select(QUOTE_COLUMNS)
        .distinct()
    )


def crossed_quotes(quotes: DataFrame, within_seconds: int) -> DataFrame:
    """Return the sells that have higher-priced buys in the same regional book within ``within_seconds``.

    Expects distinct quotes. ``match_count`` is the number of matching buys, ``best_buy`` their highest price
    and ``buy_report_id`` the lowest report id at that price.
    """
    levels = quotes.groupBy(*_LEVEL_KEYS, "bid")
    levels = levels.agg(
        F.count("*").alias("reports"), F.min("report_id").alias("first_id")
    )
    levels = levels.withColumns(
        {
            "buys": F.when(is_buy(), F.col("reports")),
            "best": F.when(
                is_buy(),
                F.struct((-F.col("price")).alias("negated"), "first_id", "price"),
            ),
        }
    )
    within_micros = within_seconds * MICROS_PER_SECOND
    events = _build_sweep_events(levels, within_micros)
    is_hot_key = detect_hot_keys(
        _build_sweep_events(quotes.select(QUOTE_COLUMNS), within_micros), _SWEEP_KEYS
    )
    partial_matches = _sweep_unsegmented(events.filter(~is_hot_key)).unionByName(
        _sweep_segmented(events.filter(is_hot_key), within_micros)
    )
    matches = partial_matches.filter("buys > 0").groupBy(_LEVEL_KEYS)
    matches = matches.agg(
        F.sum("buys").alias("match_count"), F.min("best").alias("best")
    )
    return null_safe_join(quotes.filter(is_sell()), matches, _LEVEL_KEYS).selectExpr(
        "report_id",
        *_LEVEL_KEYS,
        "match_count",
        "best.price AS best_buy",
        "best.first_id AS buy_report_id",
    )


def _build_sweep_events(levels: DataFrame, within_micros: int) -> DataFrame:
    """Emit a forward and a backward sweep event per level: buys at their timestamp, sells at their range bounds."""

    def build_event(direction: int) -> Column:
        event_time = F.col("micros") + F.when(
            is_sell(), direction * within_micros
        ).otherwise(0)
        # The backward sweep fully covers a range aligned to one bucket, so its forward event sorts first in the next.
        bucket = floor_div(
            event_time + F.when(is_sell() & F.lit(direction > 0), 1).otherwise(0),
            2 * within_micros + 1,
        )
        return F.struct(
            bucket.alias("slot"),
            F.lit(direction).alias("direction"),
            (event_time * direction).alias("position"),
        )

    with_micros = levels.withColumn("micros", epoch_micros(F.col("reported_at")))
    return with_micros.select(
        *levels.columns, F.inline(F.array(build_event(1), build_event(-1)))
    )


def _sweep_unsegmented(events: DataFrame) -> DataFrame:
    """Return the number of preceding ``buys`` and the ``best`` of them for each sell level and rank group."""
    sweep_window = Window.partitionBy(_SWEEP_KEYS)
    ranked = events.withColumn(
        "rank", F.dense_rank().over(sweep_window.orderBy("price")) - 1
    )
    groups = _explode_rank_groups(
        ranked.withColumn("top_rank", F.max("rank").over(sweep_window))
    )
    running_window = (
        Window.partitionBy(_GROUP_KEYS)
        .orderBy("position", F.desc("bid"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        groups.withColumns(_window_aggregates(running_window))
        .filter(is_sell())
        .select(*_LEVEL_KEYS, "buys", "best")
    )


def _sweep_segmented(events: DataFrame, within_micros: int) -> DataFrame:
    """Compute the same result as ``_sweep_unsegmented`` for hot keys.

    Each window partition holds at most one price range, one time segment, or one row per range or segment.
    """
    prices = (
        events.select(*_SWEEP_KEYS, "price").distinct().withColumn("prices", F.lit(1))
    )
    ranks = with_running_totals(
        prices, _SWEEP_KEYS, F.col("price"), ["prices"], crowded=F.lit(True)
    )
    ranks = ranks.selectExpr(
        *_SWEEP_KEYS, "price", "cum_prices - 1 AS rank", "group_prices - 1 AS top_rank"
    )
    groups = _explode_rank_groups(
        null_safe_join(events, ranks, [*_SWEEP_KEYS, "price"])
    )

    aggregates = (F.sum("buys").alias("buys"), F.min("best").alias("best"))
    segment_keys = [*_GROUP_KEYS, "leg"]
    position_totals = groups.groupBy(*_GROUP_KEYS, "position").agg(*aggregates)
    position_totals = position_totals.withColumn(
        "leg",
        floor_div(F.col("position"), 2 * within_micros // _SEGMENTS_PER_SWEEP + 1),
    )
    prior_segments_window = (
        Window.partitionBy(_GROUP_KEYS)
        .orderBy("leg")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each segment with the totals of earlier segments, as a row with a null position so it sorts first.
    segment_offsets = (
        position_totals.groupBy(segment_keys)
        .agg(*aggregates)
        .withColumns(_window_aggregates(prior_segments_window))
    )
    running_window = (
        Window.partitionBy(segment_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position_totals = position_totals.unionByName(
        segment_offsets, allowMissingColumns=True
    ).withColumns(_window_aggregates(running_window))
    sells = groups.filter(is_sell()).drop("buys", "best")
    return null_safe_join(sells, position_totals, [*_GROUP_KEYS, "position"]).select(
        *_LEVEL_KEYS, "buys", "best"
    )


def _window_aggregates(window: WindowSpec) -> dict[str, Column]:
    return {"buys": F.sum("buys").over(window), "best": F.min("best").over(window)}


def _explode_rank_groups(ranked: DataFrame) -> DataFrame:
    """Explode each level into its rank groups: one row per set bit for a buy, one per unset bit for a sell."""
    return (
        ranked.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.length(F.bin("top_rank")) - 1))
        )
        .filter((F.getbit("rank", "bit") == 1) == is_buy())
        .withColumn("higher_bits", F.expr("shiftright(rank, bit + 1)"))
    )

"""Predict the probability that an order trades from its first report, using logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import times
from orderlake.functions.prices import is_buy, is_valid_report, all_not_null
from orderlake.operators.joins import null_safe_join
from orderlake.operators.ordered import detect_hot_keys, with_group_aggregates
from orderlake.schemas import ITEM_SIDE_KEYS, MARKET_KEYS, REGIONAL_SIDE_KEYS
from orderlake.sources.scratch import Stage, materialize, staging

# Grouping keys for an order's competitors, in addition to the first reports for its item in the same week.
COMPETITOR_KEYS = {"region": REGIONAL_SIDE_KEYS, "market": [*MARKET_KEYS, "bid"]}

# Log price difference from competitors beyond which the effect on fill probability saturates.
MAX_PRICE_EDGE = 0.2

_DETAIL_COLUMNS = [
    *MARKET_KEYS,
    "bid",
    "price",
    "vol_remain",
    "vol_entered",
    "min_volume",
    "issued_at",
    "duration_days",
]


def label_first_reports(reports: DataFrame) -> DataFrame:
    """Return each order's first report, labelled with whether it later ``traded`` (null if never reported again)."""
    valid_reports = reports.filter(
        is_valid_report() & all_not_null("order_id", "type_id", "reported_at")
    )
    hot_keys = detect_hot_keys(reports, ["order_id"])
    with_first_seen = with_group_aggregates(
        valid_reports, ["order_id"], {"first_seen": F.min("reported_at")}, hot_keys
    )
    orders = with_first_seen.groupBy("order_id").agg(
        F.min(F.struct("reported_at", "report_id", *_DETAIL_COLUMNS)).alias("first"),
        F.expr(
            "min(vol_remain) FILTER (WHERE reported_at > first_seen) AS least_later"
        ),
    )
    return orders.selectExpr(
        "order_id", "first.*", "least_later < first.vol_remain AS traded"
    )


def predict_fill_probabilities(
    first_reports: DataFrame, to_predict: Column
) -> DataFrame:
    """Predict the trade ``probability`` of ``label_first_reports`` rows matching ``to_predict``, training on the rest."""
    with staging(first_reports.sparkSession) as stage:
        examples = materialize(
            _with_features(first_reports.withColumn("to_predict", to_predict), stage)
        )
    examples = examples.withColumn("features", array_to_vector("features"))
    training_set = examples.filter(~F.col("to_predict") & all_not_null("traded"))
    prediction_set = examples.filter("to_predict")
    if training_set.isEmpty():
        return prediction_set.select(
            "order_id", "traded", F.lit(0.5).alias("probability")
        )

    regression = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=50, tol=1e-5
    )
    label = (
        F.col("traded")
        .cast("DOUBLE")
        .alias("label", metadata={"ml_attr": {"type": "binary"}})
    )
    scored = regression.fit(training_set.select("features", label)).transform(
        prediction_set
    )
    return scored.select(
        "order_id", "traded", vector_to_array("probability")[1].alias("probability")
    )


def _with_features(first_reports: DataFrame, stage: Stage) -> DataFrame:
    day = times.time_bucket(F.col("reported_at"), times.SECONDS_PER_DAY)
    orders = stage(
        first_reports.withColumns(
            {"log_price": F.log("price"), "week": times.floor_div(day, 7)}
        )
    )
    item_week_keys = [*ITEM_SIDE_KEYS, "week"]
    medians = stage(
        orders.groupBy(item_week_keys).agg(
            F.percentile_approx("log_price", 0.5).alias("median")
        )
    )
    scaled_premium = F.tanh((F.col("log_price") - F.col("median")) / MAX_PRICE_EDGE)
    orders = competitors = orders.join(medians, item_week_keys).withColumn(
        "edge", F.when(is_buy(), scaled_premium).otherwise(-scaled_premium)
    )

    features = [F.col("edge")]
    for name, keys in COMPETITOR_KEYS.items():
        competitor_stats = competitors.groupBy(keys).agg(
            F.avg("edge").alias(f"{name}_edge"), F.count("*").alias(f"{name}_orders")
        )
        orders = null_safe_join(orders, stage(competitor_stats), keys)
        features += [F.col(f"{name}_edge"), F.log(f"{name}_orders")]

    age_days = (
        times.seconds_between(F.col("issued_at"), F.col("reported_at"))
        / times.SECONDS_PER_DAY
    )
    features += [
        F.col("bid"),
        F.col("log_price"),
        F.log1p("vol_remain"),
        # The sale of the last unit is rarely observed, because the order then drops out of the feed.
        F.try_divide(F.lit(1), F.col("vol_remain")),
        F.col("vol_remain") == 0,
        F.col("vol_remain") < F.col("vol_entered"),
        F.col("min_volume") > 1,
        F.log1p("duration_days"),
        F.log1p(age_days),
        # An order first seen late in the feed has had less time to trade.
        day,
    ]
    feature_array = F.array(
        *(F.coalesce(feature.cast("DOUBLE"), F.lit(0.0)) for feature in features)
    )
    return orders.select(
        "order_id", "traded", "to_predict", feature_array.alias("features")
    )

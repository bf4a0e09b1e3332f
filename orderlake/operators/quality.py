"""Data quality reports for batch loads and the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlake.functions.prices import all_not_null
from orderlake.functions.times import SECONDS_PER_HOUR, seconds_between
from orderlake.operators.dedup import deduplicate
from orderlake.operators.ordered import detect_hot_keys, weighted_percentiles
from orderlake.schemas import MARKET_KEYS
from orderlake.sources.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, zero, negative and exact distinct counts, minimum and maximum.

    The columns must be integers or prices. All are profiled in one scan as 64-bit integers, with prices in cents.
    """
    scales = {
        field.name: 100 if isinstance(field.dataType, DecimalType) else 1
        for field in df.schema
    }
    scaled = df.selectExpr(
        *(
            f"CAST({name} * {scale} AS BIGINT) AS {name}"
            for name, scale in scales.items()
        )
    )
    value_counts = (
        scaled.unpivot([], list(scales), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    value, count = F.col("value"), F.col("count")
    conditions = {
        "row": F.lit(True),
        "null": value.isNull(),
        "zero": value == 0,
        "negative": value < 0,
    }
    column_stats = value_counts.groupBy("column_name").agg(
        *(
            F.sum(F.when(condition, count)).alias(f"{name}_count")
            for name, condition in conditions.items()
        ),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    # Left join from the column list so that every column gets a row even if the table is empty.
    values_sql = ", ".join(f"('{name}', {scale})" for name, scale in scales.items())
    columns = df.sparkSession.sql(f"VALUES {values_sql} AS columns(column_name, unit)")
    return columns.join(column_stats, "column_name", "left").selectExpr(
        "column_name",
        *(
            f"coalesce({name}_count, 0) AS {name}_count"
            for name in (*conditions, "distinct")
        ),
        *(
            f"CAST(CAST({col} AS DECIMAL(19)) / unit AS DECIMAL(21,2)) AS {col}"
            for col in ("min_value", "max_value")
        ),
    )


def find_static_data_conflicts(
    orders: DataFrame, regions: DataFrame, systems: DataFrame, types: DataFrame
) -> DataFrame:
    """Return one row per conflict between an order's region, system or item and the upstream reference tables."""
    system_lookup = systems.selectExpr(
        "system_id", "true AS system_listed", "region_id AS home_region_id"
    )
    enriched = (
        orders.join(
            regions.selectExpr("region_id", "true AS region_listed"),
            "region_id",
            "left",
        )
        .join(system_lookup, "system_id", "left")
        .join(
            types.selectExpr("type_id", "market_group_id IS NOT NULL AS marketable"),
            "type_id",
            "left",
        )
    )
    checks = {
        "unknown_region": F.col("region_listed").isNull(),
        "unknown_system": F.col("system_listed").isNull(),
        "unknown_type": F.col("marketable").isNull(),
        "region_mismatch": F.col("region_id") != F.col("home_region_id"),
        "unmarketable_type": ~F.col("marketable"),
    }
    failed_check = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return enriched.select("id", failed_check.alias("problem"), *MARKET_KEYS).filter(
        all_not_null("problem")
    )


def build_station_directory(staged: DataFrame) -> DataFrame:
    """Return each station's most frequently reported location and the number of its orders reported elsewhere."""
    deduplicated = deduplicate(staged.filter(all_not_null("station_id", "region_id")))
    location_counts = deduplicated.groupBy(
        "station_id", "region_id", "system_id"
    ).count()
    directory = location_counts.groupBy("station_id").agg(
        F.min(F.struct(-F.col("count"), "region_id", "system_id")).alias("home"),
        F.sum("count").alias("order_count"),
        F.count("*").alias("place_count"),
        (F.sum("count") - F.max("count")).alias("stray_orders"),
    )
    return directory.select(
        "station_id",
        "home.region_id",
        "home.system_id",
        "order_count",
        "place_count",
        "stray_orders",
    )


def summarize_delivery_lags(
    reports: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count each uploader's deliveries and distinct, late and future-dated reports, with median and maximum lag."""
    lag = seconds_between(F.col("reported_at"), F.col("received_at")).alias("lag")
    lag_counts = materialize(
        reports.filter(all_not_null("reporter_id"))
        .groupBy("reporter_id", lag)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("report_id").alias("reports"),
        )
    )
    lag, count = F.col("lag"), F.col("reports")
    uploader_stats = lag_counts.groupBy("reporter_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum(count).alias("report_count"),
        F.sum(F.when(lag > late_after_seconds, count).otherwise(0)).alias("late_count"),
        F.sum(F.when(lag < 0, count).otherwise(0)).alias("early_count"),
        F.max(lag).alias("max_lag"),
    )
    known_lags = lag_counts.filter(all_not_null("lag"))
    is_hot_key = detect_hot_keys(lag_counts, ["reporter_id"])
    medians = weighted_percentiles(
        known_lags, ["reporter_id"], "lag", "reports", {"median_lag": 50}, is_hot_key
    )
    return uploader_stats.join(medians, "reporter_id", "left").select(
        "reporter_id",
        "deliveries",
        "report_count",
        "late_count",
        "early_count",
        "median_lag",
        "max_lag",
    )

"""Key lookups on warehouse tables. Each query defaults to the most frequent key when no ids are given."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.functions.prices import all_not_null
from orderlake.operators import summary
from orderlake.plans import market, views
from orderlake.queries import shared_sql as sql
from orderlake.schemas import MARKET_KEYS, REGIONAL_BOOK_KEYS
from orderlake.sources.dataset import read_input
from orderlake.sources.scratch import staging
from orderlake.sources.warehouse import Warehouse


def system_orders_lookup(
    spark: SparkSession, data_dir: str, system_id: int | None = None
) -> DataFrame:
    """Look up a system's stored orders, defaulting to the system with the most orders."""
    orders = read_input(spark, data_dir, "stored_orders")
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(catalog.ORDERS, orders)
    if system_id is None:
        (system_id,) = _most_frequent_key(
            orders.filter(all_not_null("system_id")).groupBy("system_id").count(),
            ["system_id"],
        )
    return market.read_system_orders(warehouse.snapshot(), system_id)


SYSTEM_ORDERS_LOOKUP_SQL = """
SELECT * FROM stored_orders WHERE system_id = (
    SELECT system_id FROM stored_orders WHERE system_id IS NOT NULL
    GROUP BY system_id ORDER BY count(*) DESC, system_id LIMIT 1
)
"""


def summary_lookup_system(
    spark: SparkSession, data_dir: str, market_ids: tuple[int, int, int] | None = None
) -> DataFrame:
    """Look up stored summary rows at the region, system and item levels of a market key."""
    warehouse = Warehouse.scratch(spark)
    with staging(spark) as stage:
        side_totals = stage(
            summary.side_totals(read_input(spark, data_dir, "stored_orders"))
        )
        warehouse.replace(catalog.SUMMARY, summary.summarize_side_totals(side_totals))
        market_counts = side_totals.groupBy(MARKET_KEYS).agg(
            F.count("*").alias("sides"), F.sum("order_count").alias("count")
        )
        market_ids = market_ids or _most_frequent_key(
            market_counts.filter("sides = 2"), MARKET_KEYS
        )
    snapshot = warehouse.snapshot()
    results = (
        views.lookup_summary(snapshot, *market_ids[:prefix_len]).select(
            F.lit(level).alias("lookup_level"), "*"
        )
        for prefix_len, level in enumerate(("region", "system", "item"), start=1)
    )
    return reduce(DataFrame.unionByName, results)


SUMMARY_LOOKUP_SYSTEM_SQL = f"""
WITH summary AS ({sql.STORED_SUMMARY}), busiest AS (
    SELECT region_id, system_id, type_id FROM summary JOIN stored_orders USING (region_id, system_id, type_id)
    WHERE bid IN (0, 1) GROUP BY ALL ORDER BY count(*) DESC, region_id, system_id, type_id LIMIT 1
)
SELECT 'region' AS lookup_level, * FROM summary SEMI JOIN busiest USING (region_id)
UNION ALL SELECT 'system', * FROM summary SEMI JOIN busiest USING (region_id, system_id)
UNION ALL SELECT 'item', * FROM summary SEMI JOIN busiest USING (region_id, system_id, type_id)
"""


def summary_lookup_region_item(
    spark: SparkSession, data_dir: str, book_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Look up an item's stored summary rows across all systems in a region."""
    warehouse = Warehouse.scratch(spark)
    with staging(spark) as stage:
        summary_df = stage(
            summary.market_summary(read_input(spark, data_dir, "stored_orders"))
        )
        warehouse.replace(catalog.SUMMARY, summary_df)
        region_id, type_id = book_ids or _most_frequent_key(
            summary_df.groupBy(REGIONAL_BOOK_KEYS).count(), REGIONAL_BOOK_KEYS
        )
    return views.lookup_summary(warehouse.snapshot(), region_id, type_id=type_id)


SUMMARY_LOOKUP_REGION_ITEM_SQL = f"""
WITH summary AS ({sql.STORED_SUMMARY})
SELECT * FROM summary SEMI JOIN (
    SELECT region_id, type_id FROM summary GROUP BY ALL ORDER BY count(*) DESC, region_id, type_id LIMIT 1
) USING (region_id, type_id)
"""


def _most_frequent_key(counts: DataFrame, keys: list[str]) -> tuple[int, ...]:
    """Return the key with the highest count, or placeholder zeros for an empty table, where no key would match."""
    top_row = counts.orderBy(F.desc("count"), *keys).select(keys).first()
    return tuple(top_row or [0] * len(keys))

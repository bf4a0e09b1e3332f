"""Queries on the depth and composition of the stored order books."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import books, similarity
from orderlake.queries import shared_sql as sql
from orderlake.sources.dataset import read_input


def order_book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's price levels with cumulative volume and value."""
    return books.compute_market_depth(read_input(spark, data_dir, "stored_orders"))


ORDER_BOOK_DEPTH_SQL = f"""
SELECT region_id, system_id, type_id, bid, (row_number() OVER side)::INT AS level_no, price,
       count(*) AS order_count, sum(volume)::BIGINT AS level_volume,
       (sum(sum(volume)) OVER side)::BIGINT AS cum_volume, sum(sum({sql.VALUE})) OVER side AS cum_value
FROM ({sql.OFFERS}) GROUP BY region_id, system_id, type_id, bid, price
WINDOW side AS (PARTITION BY region_id, system_id, type_id, bid ORDER BY {sql.BEST_FIRST})
"""


def fill_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill cost of buying or selling 10, 1,000 and 100,000 units, per region and item."""
    return books.compute_fill_costs(read_input(spark, data_dir, "stored_orders"))


FILL_COST_SQL = f"""
WITH queued AS (
    SELECT *, sum(volume) OVER (PARTITION BY region_id, type_id, bid ORDER BY {sql.BEST_FIRST}, id) - volume AS ahead
    FROM ({sql.OFFERS})
), taken AS (
    SELECT * REPLACE (least(volume, quantity - ahead)::BIGINT AS volume)
    FROM (SELECT *, unnest([10, 1000, 100000])::BIGINT AS quantity FROM queued) WHERE ahead < quantity
)
SELECT region_id, type_id, bid, quantity, sum(volume)::BIGINT AS filled_units, sum({sql.VALUE}) AS total_value,
       total_value::DOUBLE / filled_units AS avg_price, arg_max(price, ahead) AS worst_price
FROM taken GROUP BY region_id, type_id, bid, quantity
"""


def weighted_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact volume-weighted 5th, 50th and 95th price percentiles per item and side."""
    return books.compute_volume_weighted_percentiles(
        read_input(spark, data_dir, "stored_orders")
    )


WEIGHTED_PRICE_PERCENTILES_SQL = f"""
SELECT type_id, bid, total::BIGINT AS total_volume, min(price) FILTER (100 * so_far >= 5 * total) AS p05,
       min(price) FILTER (100 * so_far >= 50 * total) AS p50, min(price) FILTER (100 * so_far >= 95 * total) AS p95
FROM (
    SELECT *, sum(volume) OVER (PARTITION BY type_id, bid ORDER BY price) AS so_far,
           sum(volume) OVER (PARTITION BY type_id, bid) AS total
    FROM ({sql.OFFERS})
) GROUP BY ALL
"""


def station_hub_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stations per region by total order value."""
    return books.get_top_stations(read_input(spark, data_dir, "stored_orders"))


STATION_HUB_RANKING_SQL = f"""
SELECT region_id, (row_number() OVER (PARTITION BY region_id ORDER BY order_value DESC, station_id))::INT AS rank_no,
       station_id, order_count, item_count, order_value,
       order_value::DOUBLE / (sum(order_value) OVER (PARTITION BY region_id))::DOUBLE AS value_share
FROM (
    SELECT region_id, station_id, count(*) AS order_count, count(DISTINCT type_id) AS item_count,
           sum({sql.VALUE}) AS order_value
    FROM ({sql.OFFERS}) WHERE station_id IS NOT NULL GROUP BY ALL
) QUALIFY rank_no <= 5
"""


def similar_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of systems whose sets of items for sale have a Jaccard similarity of at least 0.5."""
    return similarity.find_similar_systems(read_input(spark, data_dir, "stored_orders"))


# Exact reference result. The approximate query may miss about 0.1% of these pairs.
ALL_SIMILAR_PAIRS_SQL = """
WITH ranges AS (
    SELECT system_id, type_id, count(*) OVER (PARTITION BY system_id) AS size FROM stored_orders
    WHERE bid = 0 AND system_id IS NOT NULL AND type_id IS NOT NULL GROUP BY system_id, type_id QUALIFY size >= 10
)
SELECT a.system_id AS system_a, b.system_id AS system_b, count(*) AS shared_items,
       shared_items / (a.size + b.size - shared_items) AS similarity
FROM ranges a JOIN ranges b ON a.type_id = b.type_id AND a.system_id < b.system_id
GROUP BY a.system_id, b.system_id, a.size, b.size HAVING similarity >= 0.5
"""

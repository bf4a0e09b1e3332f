"""Queries that find profitable trades in the stored orders."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import graphs, trades
from orderlake.queries import shared_sql as sql
from orderlake.sources.dataset import read_input


def _hauls_sql(join_keys: str, location_key: str) -> str:
    return f"""
    WITH quotes AS (
        SELECT {join_keys}, {location_key}, bid, price, sum(volume)::BIGINT AS volume FROM ({sql.OFFERS})
        GROUP BY {join_keys}, {location_key}, bid, price
        QUALIFY row_number() OVER (PARTITION BY {join_keys}, {location_key}, bid ORDER BY {sql.BEST_FIRST}) = 1
    )
    SELECT {join_keys}, sell.{location_key} AS from_{location_key}, buy.{location_key} AS to_{location_key}, sell.price AS cost_price,
           buy.price AS resale_price, (buy.price - sell.price)::DECIMAL(18,2) AS unit_profit,
           least(sell.volume, buy.volume) AS units, unit_profit::DECIMAL(38,2) * units AS profit
    FROM quotes sell JOIN quotes buy USING ({join_keys})
    WHERE sell.bid = 0 AND buy.bid = 1 AND sell.{location_key} != buy.{location_key} AND sell.price < buy.price
    """


_SYSTEM_HAULS = _hauls_sql("region_id, type_id", "system_id")


def regional_best_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source and destination systems with the highest unit profit per region and item."""
    return trades.find_best_regional_trades(
        read_input(spark, data_dir, "stored_orders")
    )


REGIONAL_BEST_TRADES_SQL = f"""
SELECT * FROM ({_SYSTEM_HAULS})
QUALIFY row_number() OVER (PARTITION BY region_id, type_id ORDER BY -unit_profit, from_system_id, to_system_id) = 1
"""


def cross_region_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total trade profit for each pair of source and destination regions."""
    return trades.summarize_cross_region_trades(
        read_input(spark, data_dir, "stored_orders")
    )


CROSS_REGION_TRADES_SQL = f"""
SELECT from_region_id, to_region_id, count(*) AS item_count, sum(profit) AS total_profit,
       first(type_id ORDER BY profit DESC, type_id) AS best_type_id, max(profit) AS best_profit
FROM ({_hauls_sql("type_id", "region_id")}) GROUP BY ALL
"""


def multi_leg_trade_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most profitable route from each system within its region, for each leg limit from one to five."""
    return trades.find_best_routes(read_input(spark, data_dir, "stored_orders"))


MULTI_LEG_TRADE_ROUTES_SQL = f"""
WITH RECURSIVE legs AS (
    SELECT region_id, from_system_id AS origin, to_system_id AS stop, max(profit) AS worth
    FROM ({_SYSTEM_HAULS}) GROUP BY ALL
), routes AS (
    SELECT region_id, origin AS system_id, 1 AS max_legs, max(worth) AS profit,
           first(stop ORDER BY worth DESC, stop) AS next_system_id
    FROM legs GROUP BY region_id, origin
    UNION ALL
    SELECT region_id, origin, length, max(total), first(stop ORDER BY total DESC, stop) FROM (
        SELECT legs.*, (SELECT max(max_legs) + 1 FROM routes) AS length, worth + coalesce(profit, 0) AS total
        FROM legs LEFT JOIN routes ON routes.region_id = legs.region_id AND system_id = stop
    ) WHERE length <= 5 GROUP BY region_id, origin, length
)
SELECT * FROM routes
"""


def executable_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arbitrage profit per region and item by matching sell and buy orders across the full book depth."""
    return trades.compute_matched_depth(read_input(spark, data_dir, "stored_orders"))


EXECUTABLE_ARBITRAGE_SQL = f"""
WITH queued AS (
    SELECT *, sum(volume) OVER (PARTITION BY region_id, type_id, bid ORDER BY {sql.BEST_FIRST}, id) AS upto,
           upto - volume AS ahead
    FROM ({sql.OFFERS})
), paired AS (
    SELECT region_id, type_id, sell.price::DECIMAL(38,2) AS paid, buy.price::DECIMAL(38,2) AS earned,
           (least(sell.upto, buy.upto) - greatest(sell.ahead, buy.ahead))::BIGINT AS n
    FROM queued sell JOIN queued buy USING (region_id, type_id)
    WHERE sell.bid = 0 AND buy.bid = 1 AND sell.price < buy.price
)
SELECT region_id, type_id, sum(n)::BIGINT AS units, sum(n * paid) AS cost, sum(n * earned) AS revenue,
       sum(n * (earned - paid)) AS profit
FROM paired WHERE n > 0 GROUP BY ALL
"""


def supply_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find markets with buyers but no sellers, along with the cheapest source in the same region."""
    return trades.find_unsupplied_markets(read_input(spark, data_dir, "stored_orders"))


SUPPLY_GAPS_SQL = f"""
SELECT gaps.*, source_system_id, source_price, (max_buy - source_price)::DECIMAL(18,2) AS unit_profit
FROM (
    SELECT region_id, system_id, type_id, max(price) AS max_buy, sum(volume)::BIGINT AS buy_volume
    FROM ({sql.OFFERS}) GROUP BY ALL HAVING min(bid) = 1
) gaps LEFT JOIN (
    SELECT region_id, type_id, first(system_id ORDER BY price, system_id) AS source_system_id,
           min(price) AS source_price
    FROM ({sql.OFFERS}) WHERE bid = 0 GROUP BY ALL
) USING (region_id, type_id)
"""


def trade_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score systems by their centrality as destinations in the graph of profitable trades."""
    return graphs.rank_haul_destinations(read_input(spark, data_dir, "stored_orders"))

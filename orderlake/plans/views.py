"""Jobs for the market summary tables: full builds, incremental refreshes, daily history and lookups."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import catalog
from orderlake.functions.prices import all_not_null
from orderlake.operators import dumps
from orderlake.operators.dedup import deduplicate
from orderlake.operators.summary import market_summary
from orderlake.schemas import MARKET_KEYS, ORDER_COLUMNS
from orderlake.sources.dataset import read_table
from orderlake.sources.scratch import staging
from orderlake.sources.warehouse import Snapshot, Transaction


def build_summary(transaction: Transaction, source: str | None = None) -> None:
    """Rebuild the summary from ``source`` (a table name or path), defaulting to the warehouse's orders table."""
    orders = (
        read_orders(transaction.spark, source)
        if source
        else transaction.read(catalog.ORDERS)
    )
    transaction.replace(catalog.SUMMARY, market_summary(orders))


def read_orders(spark: SparkSession, source: str) -> DataFrame:
    """Read orders from a catalog table or path. For a warehouse table path, return the committed rows."""
    root, _, name = source.rstrip("/").rpartition("/")
    for table in (catalog.ORDERS, catalog.STAGED_ORDERS):
        if (
            root
            and name == table.name
            and (snapshot := Snapshot(spark, root)).exists(table)
        ):
            return snapshot.read(table)
    return read_table(spark, source, ORDER_COLUMNS)


def refresh_systems(transaction: Transaction, staged: DataFrame) -> None:
    """Recompute and replace summary rows only for the systems present in the staged orders."""
    with staging(transaction.spark) as stage:
        affected_systems = stage(get_active_systems(staged))
        transaction.merge(
            catalog.SUMMARY,
            market_summary(deduplicate(staged)),
            replacing=affected_systems,
        )


def get_active_systems(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null system ids in ``orders``."""
    return orders.filter(all_not_null("system_id")).select("system_id").distinct()


def load_days(transaction: Transaction, lines: DataFrame) -> None:
    """Overwrite the daily summary and rejects only for the ``dump_day`` values present in ``lines``."""
    with staging(transaction.spark) as stage:
        parsed = stage(dumps.drop_accepted_text(dumps.parse_lines(lines)))
        days = parsed.select("dump_day")
        orders = deduplicate(
            dumps.select_accepted_orders(parsed, "dump_day"), within=["dump_day"]
        )
        transaction.merge(
            catalog.DAILY_SUMMARY,
            market_summary(orders, within=["dump_day"]),
            replacing=days,
        )
        transaction.merge(
            catalog.DAILY_REJECTS,
            dumps.rejected_lines(parsed, "dump_day"),
            replacing=days,
        )


def lookup_summary(
    snapshot: Snapshot,
    region_id: int,
    system_id: int | None = None,
    type_id: int | None = None,
) -> DataFrame:
    """Look up a region's summary rows with partition pruning, optionally filtered by system, item or both."""
    filters = dict(zip(MARKET_KEYS, (region_id, system_id, type_id)))
    return snapshot.look_up(
        catalog.SUMMARY,
        **{name: value for name, value in filters.items() if value is not None},
    )

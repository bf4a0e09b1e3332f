"""Jobs for the orders table: load dumps, stage lines, merge loads and look up orders by system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.functions.prices import all_not_null
from orderlake.operators import dumps
from orderlake.operators.dedup import deduplicate
from orderlake.operators.loads import merge_loads
from orderlake.schemas import CONTENT_KEYS
from orderlake.sources import text_files
from orderlake.sources.scratch import Stage, staging
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import Snapshot, Transaction

_ID_LIMIT = 2**63


def load_dumps(transaction: Transaction, path: str) -> None:
    """Overwrite the orders table with the deduplicated contents of the CSV dumps at ``path``.

    The dumps are read and parsed once. Rejected lines and per-file counts are written to separate tables.
    """
    parsed = dumps.drop_accepted_text(
        dumps.parse_lines(text_files.scan_lines(transaction.spark, path))
    )
    with staging(transaction.spark) as stage:
        transaction.replace_all(build_load_tables(stage(parsed), stage))


def build_load_tables(parsed: DataFrame, stage: Stage) -> dict[Table, DataFrame]:
    """Build the deduplicated orders, rejects and audit tables from a materialized table of scanned, parsed lines."""
    splits = stage(
        dumps.with_file_audit(
            text_files.describe_splits(parsed, *dumps.split_audit_aggregates())
        )
    )
    return {
        catalog.ORDERS: deduplicate(dumps.extract_orders_from_splits(parsed, splits)),
        catalog.DUMP_REJECTS: dumps.rejected_lines(
            text_files.number_lines(parsed.filter(all_not_null("reason")), splits)
        ),
        catalog.DUMP_AUDIT: splits.filter("first_no = 1"),
    }


def append_new_orders(transaction: Transaction, orders: DataFrame) -> None:
    """Append orders whose content keys are not yet in the orders table. ``orders`` must be deduplicated.

    Only the table ranges that overlap the incoming orders are read. Incoming ids are kept if they all exceed the
    stored ids. Otherwise they are shifted by one offset to just above the stored ids, or below if that would overflow.
    """
    with staging(transaction.spark) as stage:
        orders = stage(orders)
        (min_id, max_id), stored_range = orders.agg(
            F.min("id"), F.max("id")
        ).first(), transaction.extent(catalog.ORDERS, "id")
        if min_id is None:
            return
        new_orders = transaction.absent(catalog.ORDERS, orders, CONTENT_KEYS)
        if stored_range and min_id <= stored_range[1]:
            start_id = (
                stored_range[1] + 1
                if stored_range[1] + 1 + max_id - min_id < _ID_LIMIT
                else stored_range[0] - 1 - (max_id - min_id)
            )
            if start_id < -_ID_LIMIT:
                raise OverflowError(
                    "the stored order ids leave no room above or below them"
                )
            new_orders = new_orders.withColumn("id", F.col("id") - min_id + start_id)
        transaction.append(catalog.ORDERS, new_orders)


def stage_lines(transaction: Transaction, lines: DataFrame) -> None:
    """Parse numbered dump lines and append the accepted orders to the staging table, keeping duplicates."""
    transaction.append(
        catalog.STAGED_ORDERS, dumps.select_accepted_orders(dumps.parse_lines(lines))
    )


def merge_load(transaction: Transaction, staged: DataFrame) -> None:
    """Merge staged orders with the stored orders by content. Merging the same load again leaves ids unchanged."""
    transaction.replace(
        catalog.MERGED_ORDERS, merge_loads(transaction.read(catalog.ORDERS), staged)
    )


def read_system_orders(snapshot: Snapshot, system_id: int) -> DataFrame:
    """Read one system's stored orders, scanning only the key ranges and data pages that contain it."""
    return snapshot.look_up(catalog.ORDERS, system_id=system_id)

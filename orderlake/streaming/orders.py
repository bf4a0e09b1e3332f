"""Streaming jobs that incrementally update the order tables.

Both dump ingestion jobs deduplicate by content key against the orders table rather than streaming state, so
either can continue from a table populated by a refresh or by the other job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.functions.prices import all_not_null
from orderlake.operators import dumps
from orderlake.operators.history import latest_reports
from orderlake.plans import market
from orderlake.schemas import CONTENT_KEYS, DUMP_LINE_COLUMNS
from orderlake.sources.parallel import run_in_parallel
from orderlake.sources.scratch import staging
from orderlake.sources.text_files import SPLIT_LINE_COLUMNS, with_line_ids
from orderlake.sources.warehouse import Transaction
from orderlake.streaming.job import StreamJob


def dump_ingest() -> StreamJob:
    """Build a job that parses numbered dump lines and appends new orders and rejected lines, deduplicating both.

    An order takes the id of the first line with its content, unless the table already has an id at least that high.
    """

    def parse_stream(lines_df: DataFrame) -> DataFrame:
        return dumps.drop_accepted_text(dumps.parse_lines(lines_df))

    def apply_batch(transaction: Transaction, parsed_df: DataFrame) -> None:
        market.append_new_orders(
            transaction,
            dumps.select_accepted_orders(parsed_df)
            .groupBy(CONTENT_KEYS)
            .agg(F.min("id").alias("id")),
        )
        with staging(transaction.spark) as stage:
            rejects_df = stage(dumps.rejected_lines(parsed_df).distinct())
            transaction.append(
                catalog.DUMP_REJECTS,
                transaction.absent(
                    catalog.DUMP_REJECTS, rejects_df, rejects_df.columns
                ),
            )

    return StreamJob(
        "dump_ingest",
        DUMP_LINE_COLUMNS,
        [catalog.ORDERS, catalog.DUMP_REJECTS],
        parse_stream,
        apply_batch,
    )


def dump_file_ingest() -> StreamJob:
    """Build a job like ``dump_ingest`` for raw CSV files from ``inbox.read_text_stream``.

    It also appends per-file line counts to the audit table.
    """

    def parse_batch(lines_df: DataFrame) -> DataFrame:
        return dumps.drop_accepted_text(dumps.parse_lines(with_line_ids(lines_df)))

    def apply_batch(transaction: Transaction, parsed_df: DataFrame) -> None:
        with staging(transaction.spark) as stage:
            dfs_by_table = market.build_load_tables(parsed_df, stage)
            market.append_new_orders(transaction, dfs_by_table.pop(catalog.ORDERS))
            run_in_parallel(
                transaction.spark,
                transaction.append,
                dfs_by_table.keys(),
                dfs_by_table.values(),
            )

    tables = [catalog.ORDERS, catalog.DUMP_REJECTS, catalog.DUMP_AUDIT]
    return StreamJob(
        "dump_file_ingest",
        SPLIT_LINE_COLUMNS,
        tables,
        lambda df: df,
        apply_batch,
        prepare=parse_batch,
    )


def order_upsert() -> StreamJob:
    """Build a job that upserts each order's latest report and deletes orders with no remaining volume.

    Each micro-batch is merged immediately into the affected range partitions. Streaming state retains the latest
    report of a deleted order, so a late-arriving older report cannot reinsert it.
    """
    table = catalog.CURRENT_ORDERS

    def get_latest_reports(reports_df: DataFrame) -> DataFrame:
        return latest_reports(reports_df.filter(all_not_null("reported_at")))

    def apply_batch(transaction: Transaction, latest_df: DataFrame) -> None:
        transaction.merge(
            table,
            latest_df.filter("vol_remain > 0"),
            replacing=latest_df.select("order_id"),
        )

    return StreamJob(
        "order_upsert", table.columns, [table], get_latest_reports, apply_batch
    )

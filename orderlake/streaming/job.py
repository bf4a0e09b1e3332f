"""Shared streaming infrastructure: exactly-once warehouse writes and stateful deduplication.

No job uses a watermark, since reports can be days late and none may be dropped. State therefore grows with
the number of distinct keys, and is kept on disk in RocksDB unless the session configures another state store.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.schemas import ColumnTypes
from orderlake.sources.files import Files
from orderlake.sources.scratch import staging
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import Transaction, Warehouse

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serializes job startup, which temporarily modifies the session config.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: ``changes`` transforms the ``input_columns``, and ``apply`` writes the result to ``tables``.

    Each micro-batch is materialized once before it is applied. ``prepare`` runs before materialization, for
    operations that need the batch as it is read but that Spark does not support on a streaming DataFrame.
    """

    name: str
    input_columns: ColumnTypes
    tables: Sequence[Table]
    changes: Callable[[DataFrame], DataFrame]
    apply: Callable[[Transaction, DataFrame], None]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self, source_df: DataFrame, warehouse: Warehouse, **trigger
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint inside the warehouse.

        ``trigger`` takes the arguments of ``DataStreamWriter.trigger``, such as ``availableNow=True``.
        """
        checkpoint_dir = f"{warehouse.root}/_streams/{self.name}"
        with warehouse.transaction() as transaction:
            if self.name in transaction.stream_batches and not Files(
                warehouse.spark, checkpoint_dir
            ).exists(checkpoint_dir):
                raise FileNotFoundError(
                    f"{checkpoint_dir} is gone, so {self.name} cannot tell what its tables hold"
                )
            for table in self.tables:
                transaction.create(table)
        writer = (
            self.changes(source_df.select(*self.input_columns))
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(
                lambda batch_df, batch_id: self.commit_batch(
                    warehouse, batch_df, batch_id
                )
            )
        )
        with _START_LOCK, _state_store_defaults(source_df.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def commit_batch(
        self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Apply a micro-batch idempotently. Its id is committed with its data, so a replay after a crash is detected."""
        with staging(warehouse.spark) as stage:
            # Fully evaluate even a replayed batch, because that is what commits the state store.
            changes_df = stage(self.prepare(batch_df) if self.prepare else batch_df)
            if batch_id > warehouse.snapshot().stream_batches.get(self.name, -1):
                with warehouse.transaction() as transaction:
                    self.apply(transaction, changes_df)
                    transaction.stream_batches[self.name] = batch_id


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears, with any aggregates over that batch.

    Unlike ``dropDuplicates``, this uses partial aggregation to combine duplicates before the shuffle, so a hot
    key does not overload one task. In a streaming query, ``current_timestamp`` is the micro-batch timestamp.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        timestamped_df.groupBy(*keys)
        .agg(is_new, *aggregates)
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    # A query copies the session config at startup, so these defaults can be unset afterwards.
    defaults = dict(STATE_STORE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

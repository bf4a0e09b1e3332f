"""File stream sources: read an inbox directory as a stream, or replay a stored table through one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orderlake.schemas import ColumnTypes, to_ddl
from orderlake.sources.files import Files
from orderlake.sources.scratch import temporary_folder
from orderlake.sources.text_files import with_split
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.job import StreamJob

MAX_BATCH_BYTES = 256 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    inbox_dir: str,
    columns: ColumnTypes,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory with the given schema, in size-limited micro-batches."""
    return (
        _build_stream_reader(spark, max_batch_bytes)
        .schema(to_ddl(columns))
        .parquet(inbox_dir)
    )


def read_text_stream(
    spark: SparkSession, inbox_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream lines from the text files in a directory, each with its source file and input split."""
    return with_split(_build_stream_reader(spark, max_batch_bytes).text(inbox_dir))


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_order: Column,
    warehouse: Warehouse,
    batches: int = 3,
) -> None:
    """Build a job's tables in a new warehouse by streaming ``df`` in batches ordered by a numeric ``arrival_order``.

    This exercises the job on historical data. It is stopped before the last batch and resumed from its checkpoint.
    """
    spark = warehouse.spark
    with temporary_folder(spark, "replay") as replay_dir:
        pending_dir = f"{replay_dir}/waiting"
        inbox_dir = f"{replay_dir}/inbox"
        fs = Files(spark, replay_dir)
        batched_df = df.select(
            *job.input_columns,
            _batch_index(df, arrival_order, batches).alias("delivery"),
        )
        # Small row groups let many tasks read a batch in parallel even if only a few tasks wrote it.
        batched_df.write.option("parquet.block.size", 4 * 2**20).partitionBy(
            "delivery"
        ).parquet(pending_dir)
        fs.create_folder(inbox_dir)
        batch_indexes = sorted(
            int(name.partition("=")[2]) for name in fs.subfolders(pending_dir)
        )
        for run_indexes in (batch_indexes[:-1], batch_indexes[-1:]):
            query = job.start(
                read_parquet_stream(spark, inbox_dir, job.input_columns), warehouse
            )
            try:
                for batch_index in run_indexes:
                    fs.move(
                        f"{pending_dir}/delivery={batch_index}",
                        f"{inbox_dir}/{batch_index}",
                    )
                    # Wait twice: a file listing that began before the move can make the first call return early.
                    query.processAllAvailable()
                    query.processAllAvailable()
            finally:
                query.stop()


def _build_stream_reader(spark: SparkSession, max_batch_bytes: int) -> DataStreamReader:
    # The default maxFileAge ignores files more than a week older than the newest one.
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )


def _batch_index(df: DataFrame, arrival_order: Column, batches: int) -> Column:
    probabilities = [batch / batches for batch in range(1, batches)]
    quantiles = df.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    return sum(
        ((arrival_order > quantile).cast("INT") for quantile in quantiles), F.lit(0)
    )

"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

Writing an intermediate result cuts its lineage, lets it outlive any executor, and tells Spark its true
size, from which Spark decides whether a join may broadcast it.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory under the checkpoint directory. It is deleted on exit."""
    return _get_application_folder(spark, _get_checkpoint_folder(spark))


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is deleted when the application exits."""
    root = scratch_root(spark)
    return Files(spark, root).new_folder(root, f"{label}-")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path that is deleted when the context exits, even on error."""
    root = scratch_root(spark)
    fs = Files(spark, root)
    try:
        yield fs.new_folder(root, f"{label}-")
    finally:
        fs.remove_own_folders()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back. The files are kept until the application exits."""
    return _write_and_read(
        rows.sparkSession, rows, scratch_folder(rows.sparkSession, "table")
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose files are deleted when the context exits, even on error."""
    counter = count(1)
    with temporary_folder(spark, "staging") as staging_dir:
        yield lambda rows: _write_and_read(
            spark, rows, f"{staging_dir}/{next(counter)}"
        )


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, checkpoint_folder: str) -> str:
    fs = Files(spark, checkpoint_folder)
    app_dir = fs.new_folder(checkpoint_folder.rstrip("/"), "orderlake-")
    fs.remove_own_folders_at_exit()
    return app_dir

"""Helpers for running NumPy and Arrow code inside Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import overriding
from orderlake.sources.files import Files
from orderlake.sources.scratch import Stage, scratch_folder, staging

# Small enough for the arrays derived from a slice of texts to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and cap Arrow batches at 8 MB unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(8 << 20))
    package_dir = Path(__file__).resolve().parents[1]
    # A package imported from an archive has already been shipped with the application.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{scratch_folder(spark, package_dir.name)}.zip"
        files = Files(spark, zip_path)
        files.create_file(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.uri(zip_path))


def sanitize_text(col_name: str = "text") -> Column:
    """Replace malformed UTF-8 in a text column and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def map_batches(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to batches of ``column`` as an Arrow UDF."""
    prepare_workers(spark)

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    return F.arrow_udf(apply, return_type)(column)


def map_texts(
    spark: SparkSession,
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Like ``map_batches``, but process each batch in slices, for functions with high memory use per byte of text."""

    def apply_to_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(batch)]
        )

    return map_batches(spark, texts, apply_to_slices, return_type)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` without splitting any individual text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 8
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end]


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


@contextmanager
def lean_staging(spark: SparkSession) -> Iterator[Stage]:
    """Like ``staging``, but delete each step's shuffle files as soon as its table is written."""
    with overriding(spark, _SHUFFLE_CLEANUP_CONF), staging(spark) as stage:
        yield stage

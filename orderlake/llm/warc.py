"""Write pages to ``.warc.gz`` archives and read archives of any size in parallel byte ranges.

Tasks open the files through ``pyarrow.fs``, so the folder may be local, on HDFS or in an object store.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.tasks import lean_staging, prepare_workers, sanitize_text
from orderlake.llm.warc_records import (
    HEADER_END,
    Archive,
    CorruptArchiveError,
    Record,
    member,
)
from orderlake.operators.joins import broadcast_if_small, null_safe_join
from orderlake.sources.files import Files

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write(
    pages: DataFrame,
    folder: str,
    min_dedup_bytes: int = 1_000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder, with one file per task.

    Payloads of at least ``min_dedup_bytes`` bytes are deduplicated: rows with the highest id for a payload become
    response records and the rest become revisit records. A page with a null id is never the target of a revisit.
    Null HTML is written as empty, and long HTML is not truncated. Null URLs are written as ``about:blank``, and
    spaces and control characters in URLs are percent-encoded. Other columns are ignored. Empty input produces
    an empty folder.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    fs = Files(spark, folder)
    if fs.exists(f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    fs.create_folder(folder)
    output_uri = fs.uri(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = F.coalesce(F.col("html").cast("BINARY"), F.lit(b""))
    df = pages.select(
        "page_id", sanitize_text("url").alias("url"), payload.alias("payload")
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    with lean_staging(spark) as stage:
        grouped = df.where(F.length("payload") >= min_dedup_bytes).groupBy("content")
        duplicates = grouped.agg(
            F.max("page_id").alias("original_id"), F.count("*").alias("pages")
        ).where("pages > 1")
        duplicates = stage(duplicates.drop("pages"))
        df = df.join(
            broadcast_if_small(duplicates.count())(duplicates), "content", "left"
        ).drop("content")
        stage(
            df.mapInArrow(
                lambda batches: _write_file(batches, output_uri, date), "file STRING"
            )
        )


def read(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path``, returning each record exactly once regardless of split boundaries.

    Each row has the ``file``, ``offset`` and ``length`` of its gzip member, a ``headers`` map with lowercase keys,
    columns for the main headers, and the ``payload`` (the block without its HTTP headers). ``split_bytes`` defaults
    to Spark's maximum file partition size. Corrupt members raise an error unless ``skip_corrupt`` is set.
    """
    prepare_workers(spark)
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    splits = files.selectExpr(
        "path", "length", f"explode(sequence(0, length - 1, {split_bytes:d})) AS start"
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // max(split_bytes, _BATCH_BYTES) + 1,
        spark.sparkContext.defaultParallelism,
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_range(
                **split, end=split["start"] + split_bytes, skip_corrupt=skip_corrupt
            )

    return splits.repartition(num_partitions).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def with_originals(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to, or null if there is none.

    ``records`` is scanned twice, so it should be materialized first.
    """
    records = records.drop("original")
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    revisits = records.where(is_revisit)
    others = records.where(~is_revisit)
    originals = others.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    originals = originals.where("refers_to IS NOT NULL").dropDuplicates(["refers_to"])
    return null_safe_join(revisits, originals, ["refers_to"], "left").unionByName(
        others, allowMissingColumns=True
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a temporary file and rename it on completion, so task retries are idempotent."""
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    fs, folder = FileSystem.from_uri(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        for page in chain([first_page], pages):
            output.write(_build_page_member(**page, date=date))
    fs.move(temp_path, f"{folder}/{file_name}")
    yield pa.record_batch({"file": [file_name]})


def _build_page_member(
    page_id: int | None, url: str, payload: bytes, original_id: int | None, date: str
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    is_revisit = original_id is not None and original_id != page_id

    def build_record_id(page_key: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_key} {digest}').urn}>"

    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": build_record_id(url if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original_id) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return member(
        headers,
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + (b"" if is_revisit else payload),
    )


def _read_range(
    path: str, length: int, start: int, end: int, skip_corrupt: bool
) -> Iterator[pa.RecordBatch]:
    fs, fs_path = FileSystem.from_uri(quote(path, safe="/:@"))
    rows, buffered_bytes = [], 0
    with fs.open_input_file(fs_path) as file:
        try:
            for record in Archive(file, length).records(start, end, skip_corrupt):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.block) + record.end - record.start
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from None
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict[str, object]:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    page_id = headers.get("page-id", "")
    return {
        "file": path,
        "offset": record.start,
        "length": record.end - record.start,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": record.block.partition(HEADER_END)[2] if is_http else record.block,
    }

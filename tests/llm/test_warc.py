"""The pages and archive corruption in these tests are synthetic."""

import gzip
import io
import random
from datetime import UTC, datetime

import duckdb
import pytest

from orderlake.llm import queries, warc
from orderlake.llm.warc_records import Archive, CorruptArchiveError, member
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        list(rows), "page_id BIGINT, url STRING, html STRING"
    ).coalesce(2)
    return pages_df.selectExpr(
        "*", "0 AS payload", "0 AS content", "0 AS original_id"
    ).checkpoint()


def read_blocks_by_split(data, split_bytes, **options):
    archive = Archive(io.BytesIO(data), len(data))
    return [
        record.block
        for offset in range(0, len(data), split_bytes)
        for record in archive.records(offset, offset + split_bytes, **options)
    ]


@pytest.mark.parametrize("split", [1, 2, 3, 61, 10**6])
def test_each_record_is_read_only_by_its_starting_split(split):
    blocks = [
        b"",
        b"a\r\n\r\n",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        member({}, b"nested"),
        b"last",
    ]
    assert (
        read_blocks_by_split(
            b"".join(member({}, block, level=0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("split", [9_973, 70_000])
def test_nested_archives_and_large_blocks_are_read_as_single_records(split):
    rng = random.Random(12)
    nested_archive = b"".join(
        member({}, rng.randbytes(rng.randint(0, 4_000))) for _ in range(150)
    )
    blocks = [
        *(rng.randbytes(9_000) for _ in range(40)),
        nested_archive,
        b"small",
        rng.randbytes(1_500_000),
        nested_archive,
    ]
    assert (
        read_blocks_by_split(
            b"".join(member({}, block, level=0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("split", [17, 10**6])
def test_corrupt_records_raise_or_are_skipped_individually(split):
    members = [member({}, b"block %d" % i) for i in range(4)]
    corrupt_data = (
        members[0] + members[1][:-6] + b"XXXXXX" + members[2] + members[3][:-3]
    )
    assert read_blocks_by_split(corrupt_data, split, skip_corrupt=True) == [
        b"block 0",
        b"block 2",
    ]
    with pytest.raises(CorruptArchiveError, match=f"byte {len(members[0])}"):
        read_blocks_by_split(corrupt_data, split)


def test_pages_round_trip_with_large_duplicates_as_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "a"
    huge_html = random.Random(13).randbytes(300_000).hex()
    page_rows = [
        (1, large_html),
        (7, large_html),
        (7, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
        (4, None),
        (5, ""),
        (6, huge_html),
    ]
    output_dir = tmp_path / "an archive 100%"
    warc.write(
        make_pages_df(
            spark,
            [
                (page_id, None if page_id == 4 else "a://b/é \r\nc", html)
                for page_id, html in page_rows
            ],
        ),
        str(output_dir),
    )
    records_df = warc.with_originals(
        warc.read(spark, str(output_dir), split_bytes=5_000).checkpoint(), ["page_id"]
    )
    actual_df = records_df.selectExpr(
        "page_id", "record_type", "original.page_id", "CAST(payload AS STRING)"
    )
    assert collect_sorted_rows(actual_df) == [
        *[(None, "revisit", 7, ""), (1, "revisit", 7, "")],
        *[
            (page_id, "response", None, html)
            for page_id, html in [
                (2, small_html),
                (3, small_html),
                (4, ""),
                (5, ""),
                (6, huge_html),
            ]
        ],
        *[(7, "response", None, large_html)] * 2,
    ]
    assert set(collect_sorted_rows(records_df, "url")) == {
        ("a://b/é%20%0D%0Ac",),
        ("about:blank",),
    }
    assert sum(
        gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
        for file in output_dir.iterdir()
    ) == len(page_rows)
    with pytest.raises(FileExistsError):
        warc.write(make_pages_df(spark, []), str(output_dir))


def test_write_is_deterministic_and_empty_input_yields_no_records(spark, tmp_path):
    pages_df = make_pages_df(spark, [(1, "a://b", "c")])
    captured_at = datetime(2024, 3, 1, tzinfo=UTC)
    for name in "ab":
        warc.write(pages_df, str(tmp_path / name), captured_at=captured_at)
    assert len({file.read_bytes() for file in tmp_path.glob("*/*.warc.gz")}) == 1
    warc.write(pages_df.limit(0), str(tmp_path / "none"))
    assert warc.read(spark, str(tmp_path / "none")).collect() == []


def test_reads_records_from_third_party_writers(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type:warcinfo\r\nNote: two\r\n lines\r\nCONTENT-LENGTH: 02\r\n\r\nhi\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(record))
    (row,) = warc.read(spark, str(tmp_path)).collect()
    assert (row.record_type, row.headers["note"], row.payload) == (
        "warcinfo",
        "two lines",
        b"hi",
    )


def test_archived_pages_query_matches_reference_sql(spark, medium_data, tmp_path):
    pages_df = queries.read_corpus_table(spark, medium_data, "pages")
    duplicates_df = pages_df.selectExpr(
        "page_id + 1000", "url", "if(page_id % 9 = 0, NULL, html)"
    )
    pages_df.union(duplicates_df).write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(tmp_path / "pages.parquet" / "*.parquet")
        ).create_view("pages")
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)

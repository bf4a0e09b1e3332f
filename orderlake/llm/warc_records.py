"""Serialize WARC records as gzip members and read the records that start in a byte range of a file."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

HEADER_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"

# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535

_READ_BYTES, _INFLATE_BYTES = 1 << 20, 1 << 14


class Record(NamedTuple):
    """A WARC record and the byte range of its gzip member. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class CorruptArchiveError(ValueError):
    """Raised when part of an archive is not a valid gzip member containing exactly one record."""


def member(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + HEADER_END + block + HEADER_END, level, _GZIP_FORMAT
    )


class Archive:
    """A reader for a seekable ``.warc.gz`` file of known size, with a 1 MiB read buffer."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._window_start, self._window = 0, b""

    def records(
        self, start: int, end: int, skip_corrupt: bool = False
    ) -> Iterator[Record]:
        """Yield the records whose gzip member starts in ``[start, end)``, reading past ``end`` to finish the last.

        Unless ``skip_corrupt`` is set, corrupt data raises an error in the split containing the preceding record,
        because a split that starts inside corrupt data cannot distinguish it from the middle of a record.
        """
        position = self._anchor(start, end)
        owns_position = start == 0
        while position < self._size:
            record = self._record_at(position)
            if record is None and owns_position and not skip_corrupt:
                raise CorruptArchiveError(f"no valid record at byte {position}")
            record = record or self._next_record(position + 1, end)
            if record is None or record.start >= end:
                return
            if owns_position := record.start >= start:
                yield record
            position = record.end

    def _anchor(self, start: int, end: int) -> int:
        """Find the offset to start reading from to reach the first top-level record of a split.

        A nested ``.warc.gz`` payload can expose valid gzip members inside a record, but only within one stored
        block. A member is therefore trusted if consecutive valid members span more than that or reach the end of
        the file. Otherwise, backtrack to a trusted member before the split.
        """
        if start == 0:
            return 0
        first_record = self._next_record(start, end)
        if first_record is None:
            return end
        if self._is_trusted(first_record):
            return first_record.start
        lookback_bytes = 2 * _MAX_STORED_BLOCK_BYTES
        while lookback_bytes < start:
            candidate = self._next_record(start - lookback_bytes, start)
            if candidate and self._is_trusted(candidate):
                return candidate.start
            lookback_bytes *= 2
        return 0

    def _is_trusted(self, candidate: Record) -> bool:
        record = candidate
        while (
            record
            and record.end < self._size
            and record.end - candidate.start <= _MAX_STORED_BLOCK_BYTES
        ):
            record = self._record_at(record.end)
        return record is not None

    def _next_record(self, start: int, end: int) -> Record | None:
        for offset in range(start, min(end, self._size), _INFLATE_BYTES):
            data = self._read(
                offset, min(_INFLATE_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            magic_index = -1
            while (magic_index := data.find(_GZIP_MAGIC, magic_index + 1)) >= 0:
                if record := self._record_at(offset + magic_index):
                    return record
        return None

    def _record_at(self, start: int) -> Record | None:
        """Parse the record at ``start``. Return ``None`` if its format, checksum or content length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        position = start
        while not decompressor.eof:
            data = self._read(position, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            position += len(data)
        header_bytes, _, body = bytes(content).partition(HEADER_END)
        headers = _parse_headers(header_bytes)
        block = body.removesuffix(HEADER_END)
        if headers.get("content-length", "-").lstrip("0") != str(len(block)).lstrip(
            "0"
        ):
            return None
        return Record(start, position - len(decompressor.unused_data), headers, block)

    def _read(self, start: int, length: int) -> bytes:
        if start < self._window_start or min(
            start + length, self._size
        ) > self._window_start + len(self._window):
            self._file.seek(start)
            self._window_start, self._window = start, self._file.read(_READ_BYTES)
        return self._window[
            start - self._window_start : start - self._window_start + length
        ]


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}

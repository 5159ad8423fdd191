"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member each."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES, _INFLATE_BYTES = 1 << 13, 1 << 20
_VERSION = re.compile(rb"WARC/1\.\d\r\n")
_FIELD = re.compile(rb"([!-9;-~]+):[ \t]*(.*)\r\n")
_CONTINUATION_LINE = re.compile(rb"[ \t]+(.*)\r\n")


class Record(NamedTuple):
    """A parsed record: header ``fields`` keyed by lowercase name, ``block`` and ``end`` offset."""

    fields: dict[str, str]
    block: bytes
    end: int


def serialize_record(
    fields: Mapping[str, object], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize a record, omitting None fields. Gzip it unless ``compression_level`` is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )
    if compression_level is None:
        return record
    return zlib.compress(record, compression_level, _GZIP_WINDOW)


def read_record(
    file: BinaryIO,
    offset: int,
    file_size: int,
    compressed: bool,
    with_block: bool = True,
) -> Record | None:
    """Read the record at ``offset``, or return None if it is truncated or malformed.

    If ``with_block`` is False, the block is validated but returned empty, so a spurious record is
    never held in memory, whatever its declared or decompressed size.
    """
    file.seek(offset)
    if not compressed:
        return _read_plain_record(file, file_size, with_block)
    try:
        return _read_gzip_record(file, with_block)
    except zlib.error:
        return None


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at a file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            data = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            decompressed = self._inflater.decompress(data, len(buffer))
            if decompressed or not data:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
        return 0

    def end(self) -> int | None:
        """Return the file offset just past the member, or None if it has not been fully read."""
        return (
            self._file.tell() - len(self._inflater.unused_data)
            if self._inflater.eof
            else None
        )


def _read_gzip_record(file: BinaryIO, with_block: bool) -> Record | None:
    member = _GzipMemberReader(file)
    reader = io.BufferedReader(member)
    if not (fields := _read_header(reader)):
        return None
    chunks = []
    remaining = int(fields["content-length"])
    while chunk := reader.read(min(remaining, _INFLATE_BYTES)):
        remaining -= len(chunk)
        if with_block:
            chunks.append(chunk)
    # Read one extra byte to verify that the member has no trailing data after the record.
    if reader.read(len(BLANK_LINE) + 1) != BLANK_LINE or member.end() is None:
        return None
    return Record(fields, b"".join(chunks), member.end())


def _read_plain_record(
    file: BinaryIO, file_size: int, with_block: bool
) -> Record | None:
    if not (fields := _read_header(file)):
        return None
    start = file.tell()
    length = int(fields["content-length"])
    end = start + length + len(BLANK_LINE)
    if end > file_size:
        return None
    block = file.read(length) if with_block else b""
    file.seek(start + length)
    return (
        Record(fields, block, end) if file.read(len(BLANK_LINE)) == BLANK_LINE else None
    )


def _read_header(file: BinaryIO) -> dict[str, str] | None:
    """Parse the header fields, or return None if they are malformed or lack a Content-Length."""
    if not _VERSION.fullmatch(file.read(len(b"WARC/1.1\r\n"))):
        return None
    fields: dict[str, str] = {}
    name = None
    while (line := file.readline()) != b"\r\n":
        if field := _FIELD.fullmatch(line):
            name = field[1].decode().lower()
            fields[name] = field[2].rstrip().decode(errors="replace")
        elif name and (continuation := _CONTINUATION_LINE.fullmatch(line)):
            fields[name] += " " + continuation[1].rstrip().decode(errors="replace")
        else:
            return None
    return (
        fields
        if re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )

"""Encode WARC 1.1 records (ISO 28500) as individual gzip members and read them by byte range."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
# Maximum size of a stored (uncompressed) deflate block. Longer data is interrupted by a block header.
_MAX_STORED_BLOCK_BYTES = 65535
_READ_BYTES = 2**20
_INFLATE_CHUNK_BYTES = 2**14


class CorruptArchiveError(ValueError):
    """Raised when a file is not a contiguous sequence of gzip members with one WARC record each."""


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record with lowercase header names and the byte range of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a single gzip member, omitting headers whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    header_bytes = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into parsed headers and a body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in _FOLDED_LINE.sub(" ", header_bytes.decode(errors="replace")).split(
            "\r\n"
        )[1:]
    )
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}, body


class WarcReader:
    """Random-access reader for an open WARC file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records_starting_in(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in `[start, end)`, reading past `end` to complete the last one.

        Also verify that the next split's reader will accept the following
        record, so corruption is never silently skipped.
        """
        position = self._first_member(start, end) if start else 0
        if position >= end:
            return
        while position < min(end, self._size) and (record := self._record_at(position)):
            yield record
            position = record.end
        if not self._starts_chain(position):
            raise CorruptArchiveError(
                f"{self._name} is damaged at or shortly after byte {position}"
            )

    def _first_member(self, start: int, end: int) -> int:
        for chunk_start in range(start, end, _READ_BYTES):
            chunk = self._read(
                chunk_start, min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(_GZIP_MAGIC, chunk):
                if self._starts_chain(chunk_start + candidate.start()):
                    return chunk_start + candidate.start()
        return end

    def _starts_chain(self, start: int) -> bool:
        """Return whether valid members continue from `start` to EOF or beyond the maximum stored block size.

        This rules out false matches from an archive embedded in a payload.
        """
        position = start
        while position < self._size and position - start <= _MAX_STORED_BLOCK_BYTES:
            if not (record := self._record_at(position)):
                return False
            position = record.end
        return True

    def _record_at(self, start: int) -> WarcRecord | None:
        """Parse the record at `start`, or return None if its checksum, version line or content length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        content = bytearray()
        position = start
        while not decompressor.eof:
            compressed = self._read(position, _INFLATE_CHUNK_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
            position += len(compressed) - len(decompressor.unused_data)
        headers, body = split_message(bytes(content))
        length = headers.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
            return None
        return WarcRecord(start, position, headers, body[: int(length)])

    def _read(self, start: int, length: int) -> bytes:
        end = min(start + length, self._size)
        if (
            not self._buffer_start
            <= start
            <= end
            <= self._buffer_start + len(self._buffer)
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(max(length, _READ_BYTES), start),
                start,
            )
        return self._buffer[start - self._buffer_start : end - self._buffer_start]

"""Parse and serialize WARC 1.1 records (ISO 28500), uncompressed or one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_HEADER_TERMINATOR = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.\d\r\n(?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)*+(\r\n|[^\r\n]*\r?\Z)"
)
_INITIAL_READ_BYTES = 4096
_MAX_READ_BYTES = 1 << 20
_GZIP_WBITS = 31


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the format that WARC tools expect."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def split_header(message: bytes) -> Record:
    """Split a WARC record or HTTP message into its parsed header fields and its body."""
    header, _, body = message.partition(_HEADER_TERMINATOR)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    return Record({name.lower(): value.strip(" \t") for name, _, value in pairs}, body)


def format_record(
    fields: dict[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    header = format_header("WARC/1.1", fields | {"Content-Length": len(block)})
    record = header + block + _HEADER_TERMINATOR
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


class ArchiveChunk:
    """Bytes ``start`` to ``end`` of an archive, buffered in one read. Records may end past it."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file, self._size = file, file.size()
        self._start, self._end = start, end
        self._gzipped = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        self._held = file.read_at(
            min(end + _INITIAL_READ_BYTES, self._size) - start, start
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, successor offset) for every well-formed record starting in this chunk.

        Some may be false positives embedded in another record's payload, which cannot be detected
        from this chunk alone.
        """
        magic = GZIP_MAGIC if self._gzipped else PLAIN_MAGIC
        limit = self._end - self._start + len(magic) - 1
        for match in re.compile(re.escape(magic)).finditer(self._held, 0, limit):
            offset = self._start + match.start()
            successor = (
                self._inflate(offset) if self._gzipped else self._plain_end(offset)
            )
            if successor is not None:
                yield offset, successor

    def records(self) -> Iterator[tuple[int, Record]]:
        """Yield (offset, record) pairs. The chunk must start and end on record boundaries."""
        offset = self._start
        while offset < self._end:
            if self._gzipped:
                successor = self._inflate(offset, parts := [])
                content = b"".join(parts)
            else:
                successor = self._plain_end(offset)
                content = self._read(offset, successor - offset)
            fields, body = split_header(content)
            length = int(fields["content-length"])
            if body[length:] != _HEADER_TERMINATOR:
                raise ValueError(
                    f"the gzip member at byte {offset} is not exactly one record"
                )
            yield offset, Record(fields, body[:length])
            offset = successor

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        buffer_offset = offset - self._start
        if size <= 0:
            return b""
        if buffer_offset + size <= len(self._held):
            return self._held[buffer_offset : buffer_offset + size]
        return self._file.read_at(size, offset)

    def _plain_end(self, offset: int) -> int | None:
        size = _INITIAL_READ_BYTES
        while (header := _HEADER_PATTERN.match(self._read(offset, size))) and header[
            1
        ] != b"\r\n":
            if offset + size >= self._size:
                return None
            size *= 2
        if not header or not (
            length_match := _CONTENT_LENGTH_PATTERN.search(header[0])
        ):
            return None
        block_end = offset + header.end() + int(length_match[1])
        is_terminated = (
            self._read(block_end, len(_HEADER_TERMINATOR)) == _HEADER_TERMINATOR
        )
        return block_end + len(_HEADER_TERMINATOR) if is_terminated else None

    def _inflate(self, offset: int, parts: list[bytes] | None = None) -> int | None:
        """Return the end offset of the gzip member at ``offset``, or None if it is not valid.

        If ``parts`` is given, the decompressed content is appended to it.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        size = _INITIAL_READ_BYTES
        while not decompressor.eof:
            if not (compressed := self._read(offset, size)):
                return None
            try:
                content = decompressor.decompress(compressed)
            except zlib.error:
                return None
            if parts is not None:
                parts.append(content)
            offset = offset + len(compressed)
            size = min(2 * size, _MAX_READ_BYTES)
        return offset - len(decompressor.unused_data)

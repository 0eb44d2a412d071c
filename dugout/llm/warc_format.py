"""Encode WARC records as gzip members (ISO 28500) and read the records in a byte range."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "content-length")

_END_OF_HEADER = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d\.\d+\r\n")
_VERSION_BYTES = 12
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_END_OF_HTTP_HEADER = re.compile(rb"\n\r?\n")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,16})[ \t]*(?:;[^\n]*)?\r?\n")
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
# Maximum size of a deflate stored (uncompressed) block; longer data needs another block header.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when there is no complete WARC record at the expected offset."""


@dataclass(frozen=True)
class Record:
    """A WARC record whose gzip member spans ``offset`` to ``end``. Field names are lowercase."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header and chunk framing. Content encoding is not decoded."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        header, *body = _END_OF_HTTP_HEADER.split(self.block, maxsplit=1)
        return (
            _decode_chunked_body(b"".join(body))
            if _CHUNKED.search(header)
            else b"".join(body)
        )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, tolerating truncation.

    Some crawlers store the decoded body but keep the Transfer-Encoding header. Such a body is
    returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def encode_record(
    fields: Mapping[str, str | None], block: bytes, level: int = 6
) -> bytes:
    """Encode one record as a gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _END_OF_HEADER + block + _END_OF_HEADER, level, mtime=0
    )


class Archive:
    """Reader for a seekable WARC file of ``size`` bytes with one gzip member per record."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._buffer, self._buffer_start = b"", 0

    def records(
        self, start: int, stop: int, skip_damage: bool = False
    ) -> Iterator[Record]:
        """Yield the records whose members start in ``[start, stop)``, even if they end beyond it.

        Ranges that partition a file yield each record exactly once. Corrupt data raises
        ``CorruptArchiveError`` in at least one range. With ``skip_damage``, reading resumes after
        the corrupt data instead; records less than 64 kB before it may also be lost.
        """
        stop = min(stop, self._size)
        offset = self._find_member(start, stop) if start else 0
        if offset >= stop:
            return
        while offset < stop:
            try:
                record = self._decode(offset)
            except CorruptArchiveError:
                if not skip_damage:
                    raise
                offset = self._find_member(offset + 1, stop)
            else:
                yield record
                offset = record.end
        if not skip_damage:
            # The next range would skip corruption near its first member as a false match.
            self._validate(offset)

    def _read(self, offset: int, count: int) -> bytes:
        position = offset - self._buffer_start
        if position < 0 or min(offset + count, self._size) > self._buffer_start + len(
            self._buffer
        ):
            self._file.seek(offset)
            self._buffer, self._buffer_start, position = (
                self._file.read(_READ_BYTES),
                offset,
                0,
            )
        return self._buffer[position : position + count]

    def _find_member(self, offset: int, stop: int) -> int:
        """Return the start of the first valid member in ``[offset, stop)``, or ``stop`` if none."""
        while offset < stop:
            magic_index = self._read(offset, _INFLATE_BYTES + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            offset += _INFLATE_BYTES if magic_index < 0 else magic_index
            if magic_index >= 0 and offset < stop:
                try:
                    self._validate(offset)
                    return offset
                except CorruptArchiveError:
                    offset += 1
        return stop

    def _validate(self, offset: int) -> None:
        """Raise unless consecutive records reach EOF or span more than one deflate stored block.

        One valid record is not enough: a payload may itself be an archive, stored uncompressed in
        its member. A sequence of such nested records ends within one stored block.
        """
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            offset = self._decode(offset).end

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Return a member's content and end offset, failing fast if it has no WARC version line."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            compressed = self._read(end, _INFLATE_BYTES)
            if not compressed:
                raise CorruptArchiveError(f"the member at byte {offset} is cut off")
            try:
                content += decompressor.decompress(compressed)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"no sound gzip member at byte {offset}"
                ) from error
            end += len(compressed) - len(decompressor.unused_data)
            if len(content) >= _VERSION_BYTES and not _VERSION.match(content):
                raise CorruptArchiveError(
                    f"the member at byte {offset} is no WARC record"
                )
        return bytes(content), end

    def _decode(self, offset: int) -> Record:
        content, end = self._inflate(offset)
        header, _, body = content.partition(_END_OF_HEADER)
        lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
        pairs = (line.partition(":") for line in lines)
        fields = {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}
        if (
            not all(map(fields.get, REQUIRED_FIELDS))
            or not fields["content-length"].isdecimal()
        ):
            raise CorruptArchiveError(
                f"the record at byte {offset} lacks a required field"
            )
        length = int(fields["content-length"])
        if len(body) < length or body[length:].strip(b"\r\n"):
            raise CorruptArchiveError(
                f"the member at byte {offset} does not hold exactly one record"
            )
        return Record(offset, end, fields, body[:length])

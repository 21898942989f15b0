"""Serialise WARC (ISO 28500) records and recover them from corrupt files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 2**24

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = 10
_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([!-9;-~]+):[ \t]*(.*)\r\n")
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_CHUNK_BYTES = 2**13
# Gzip members that expand beyond this are decompressed twice: to validate, then to stream records.
_HELD_MEMBER_BYTES = 2**24


class Record(NamedTuple):
    """A validated WARC record. ``offset`` is the start of the record or of its gzip member."""

    offset: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with any HTTP header removed."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


class Gap(NamedTuple):
    """A skipped byte range and the validation error at its start.

    For a gap inside a gzip member, ``offset`` is the member's offset, ``length`` counts
    decompressed bytes, and ``reason`` includes the position within the member.
    """

    offset: int
    length: int
    reason: str


class _CorruptRecordError(ValueError):
    """Raised when a record fails validation."""


class _GzipMemberReader:
    """File-like reader for one gzip member. Seeking discards all data before the new position.

    Once fully read, ``end`` is the member's end offset, or ``damage`` describes the failure.
    """

    def __init__(self, file: BinaryIO, offset: int) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)
        self._held = bytearray()
        self._base = 0
        self._used = 0
        self.end, self.damage = offset, None

    def tell(self) -> int:
        return self._base + self._used

    def seek(self, position: int) -> None:
        del self._held[: position - self._base]
        self._base, self._used = position, 0

    def read(self, size: int) -> bytes:
        while len(self._held) < self._used + size and self._inflate_more():
            pass
        content = bytes(self._held[self._used : self._used + size])
        self._used += len(content)
        return content

    def readline(self, size: int) -> bytes:
        start, stop = self._used, self._used + size
        while (newline_pos := self._held.find(b"\n", start, stop)) < 0:
            start = len(self._held)
            if start >= stop or not self._inflate_more():
                return self.read(size)
        return self.read(newline_pos + 1 - self._used)

    def skip_rest(self) -> None:
        """Read to the end of the member so that zlib verifies its checksum and length."""
        while self.read(_HELD_MEMBER_BYTES):
            self.seek(self.tell())

    def _inflate_more(self) -> bool:
        if self._inflater.eof or self.damage:
            return False
        self._file.seek(self.end)
        if not (chunk := self._file.read(_CHUNK_BYTES)):
            self.damage = "truncated gzip member"
        try:
            self._held += self._inflater.decompress(chunk)
        except zlib.error:
            self.damage = "corrupt gzip member"
        self.end += len(chunk) - len(self._inflater.unused_data)
        return True


def build_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialise a record with its length and block digest, as one gzip member if ``compress``."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    return gzip.compress(record, compresslevel=3, mtime=0) if compress else record


def recover_records(file: BinaryIO, max_record_bytes: int) -> Iterator[Record | Gap]:
    """Yield the valid records of a seekable file, compressed or not, and the gaps between them.

    After a validation failure, the reader resynchronises at the next gzip member or version line
    that passes validation. The same applies inside a multi-record member, such as a file that was
    compressed as a whole. Only a few records are held in memory at a time.
    """
    return _scan(file, max_record_bytes, members=True)


def _scan(file: BinaryIO, limit: int, members: bool) -> Iterator[Record | Gap]:
    offset, gap = 0, None
    while magic := _peek(file, offset, len(GZIP_MAGIC)):
        try:
            is_gzip = members and magic == GZIP_MAGIC
            items = (
                _read_gzip_member(file, offset, limit)
                if is_gzip
                else [_parse_record(file, offset, limit)]
            )
            for item in items:
                if gap:
                    yield gap._replace(length=offset - gap.offset)
                    gap = None
                yield item
            offset = file.tell()
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_start(file, offset + 1)
    if gap:
        yield gap._replace(length=offset - gap.offset)


def _read_gzip_member(
    file: BinaryIO, offset: int, limit: int
) -> Iterator[Record | Gap]:
    """Yield the records and gaps in the gzip member at ``offset``, then seek to its end."""
    member = _GzipMemberReader(file, offset)
    buffer = member.read(_HELD_MEMBER_BYTES)
    member.skip_rest()
    content = (
        io.BytesIO(buffer)
        if member.tell() == len(buffer)
        else _GzipMemberReader(file, offset)
    )
    if member.damage:
        yield from _recover_member_prefix(content, offset, limit)
        raise _CorruptRecordError(member.damage)

    items = _scan(content, limit, members=False)
    lookahead = list(islice(items, 2))
    if len(lookahead) == 1 and isinstance(lookahead[0], Gap):
        raise _CorruptRecordError(lookahead[0].reason)
    for item in chain(lookahead, items):
        if isinstance(item, Gap):
            yield Gap(
                offset,
                item.length,
                f"{item.reason} at byte {item.offset} of the member",
            )
        else:
            yield item._replace(offset=offset)
    file.seek(member.end)


def _recover_member_prefix(
    content: BinaryIO, offset: int, limit: int
) -> Iterator[Record]:
    """Yield the leading records of a corrupt member that can be verified without its checksum.

    A record qualifies if it has a supported block digest and the next record starts right after it.
    """
    with suppress(_CorruptRecordError):
        record = _parse_record(content, offset, limit)
        while _VERSION_LINE.fullmatch(_peek(content, content.tell(), _VERSION_BYTES)):
            if (
                record.headers.get("warc-block-digest", "").lower().split(":")[0]
                in _ALGORITHMS
            ):
                yield record
            record = _parse_record(content, offset, limit)


def _parse_record(file: BinaryIO, offset: int, limit: int) -> Record:
    if not _VERSION_LINE.fullmatch(file.read(_VERSION_BYTES)):
        raise _CorruptRecordError("no version line")
    headers = _parse_headers(file)
    if not headers.keys() >= {
        "warc-type",
        "warc-record-id",
        "warc-date",
        "content-length",
    }:
        raise _CorruptRecordError("mandatory field missing")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("unreadable length")
    if (length := int(headers["content-length"])) > limit:
        raise _CorruptRecordError("record too large")
    block = file.read(length)
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("block doesn't end at its length")
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("block digest differs")
    return Record(offset, headers, block)


def _parse_headers(file: BinaryIO) -> dict[str, str]:
    """Parse headers up to the blank line, keyed by lowercase name. Duplicates are comma-joined."""
    headers = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (raw_line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(raw_line)
        line = raw_line.decode(errors="replace")
        if field := _FIELD.fullmatch(line):
            name = field[1].lower()
            value = field[2].rstrip(" \t")
            if name == "warc-type" and name in headers:
                raise _CorruptRecordError("header runs into the next record")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        elif name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        else:
            raise _CorruptRecordError("malformed header")
    return headers


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Verify a hex or Base32 digest. Unsupported algorithms can't be checked, so they pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or (
        value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
    )


def _find_next_record_start(file: BinaryIO, offset: int) -> int:
    """Return the first candidate record start at or after ``offset``, or the end of the file."""
    while True:
        chunk = _peek(file, offset, _CHUNK_BYTES + _VERSION_BYTES)
        if match := _RECORD_START.search(chunk):
            return offset + match.start()
        if len(chunk) <= _CHUNK_BYTES:
            return offset + len(chunk)
        offset += _CHUNK_BYTES


def _peek(file: BinaryIO, offset: int, size: int) -> bytes:
    """Read up to ``size`` bytes at ``offset``, leaving the file positioned at ``offset``."""
    file.seek(offset)
    content = file.read(size)
    file.seek(offset)
    return content

"""Serialize WARC records (ISO 28500) and recover them from possibly corrupt archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Generator, Iterator, Mapping
from itertools import chain, pairwise
from typing import NamedTuple

# Maximum bytes of a gzip member to buffer for one record. The member itself can be any size.
MAX_MEMBER_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_HEADER_FIELD = re.compile(r"([\w-]+):(.*)", re.DOTALL)
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 14
_SMALL_MEMBER_BYTES = 1 << 22
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A validated WARC record. Keys in ``fields`` are lowercase."""

    offset: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """An unreadable byte range of an archive, with its first validation error."""

    offset: int
    length: int
    reason: str


class _GzipMember(NamedTuple):
    """A gzip member's recoverable content, the offset where reading stopped, and any error."""

    pieces: Iterator[bytes]
    end: int
    failure: str | None


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message is the reason code."""


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields set to ``None``."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def recover_records(
    data: bytes, max_member_bytes: int = MAX_MEMBER_BYTES
) -> Iterator[Record | Gap]:
    """Yield every valid record and gap in a gzipped, uncompressed or mixed archive.

    After a validation error, reading resumes at the next gzip member or version line that passes
    all checks. A member can contain any number of records, each up to ``max_member_bytes``. A
    corrupt or truncated member is reported as a gap, but its valid records are still yielded. If
    gzip reports corruption, a record is only trusted when its block digest can be verified.
    """
    position, gap = 0, None
    # Failed members are rescanned and may contain uncompressed records that were already processed.
    seen_counts, seen_until = Counter(), 0
    while position < len(data):
        failure, content_error = None, None
        if position >= seen_until:
            seen_counts.clear()
        if data.startswith(_GZIP_MAGIC, position):
            member = _open_member(data, position)
            end, failure = member.end, member.failure
            if failure:
                seen_until = max(seen_until, end)
            elif gap:
                yield _close_gap(gap, position)
                gap = None
            content_error = yield from _scan_member(
                member, position, max_member_bytes, seen_counts
            )
        else:
            try:
                record, end = _parse_block(
                    data, position, *_parse_header(data, position)
                )
            except _CorruptRecordError as error:
                failure = str(error)
            else:
                if seen_counts and seen_counts[_hash_record(record)]:
                    seen_counts[_hash_record(record)] -= 1
                else:
                    if gap:
                        yield _close_gap(gap, position)
                    gap = None
                    yield record
        if failure:
            gap = gap or Gap(position, 0, failure)
            next_match = _RECORD_START.search(data, position + 1)
            end = next_match.start() if next_match else len(data)
        elif content_error:
            yield Gap(position, end - position, content_error)
        position = end
    if gap:
        yield _close_gap(gap, len(data))


def _close_gap(gap: Gap, end: int) -> Gap:
    return gap._replace(length=end - gap.offset)


def _hash_record(record: Record) -> bytes:
    return hashlib.sha1(repr(record.fields).encode() + record.block).digest()


def _open_member(data: bytes, start: int) -> _GzipMember:
    """Validate a whole member. Small, valid members are buffered; others are decompressed again."""
    decompressor = zlib.decompressobj(wbits=31)
    buffered_chunks = []
    size = 0
    position = start
    while not decompressor.eof:
        compressed = data[position : position + _INFLATE_CHUNK_BYTES]
        end = position + len(compressed)
        if not compressed:
            return _GzipMember(_inflate(data, start, end, end), end, "truncated_member")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            return _GzipMember(_inflate(data, start, position, end), end, "bad_member")
        position, size = end, size + len(chunk)
        if size <= _SMALL_MEMBER_BYTES:
            buffered_chunks.append(chunk)
    end = position - len(decompressor.unused_data)
    chunks = (
        iter(buffered_chunks)
        if size <= _SMALL_MEMBER_BYTES
        else _inflate(data, start, end, end)
    )
    return _GzipMember(chunks, end, None)


def _inflate(data: bytes, start: int, valid_until: int, end: int) -> Iterator[bytes]:
    """Decompress in chunks, then bytewise from ``valid_until``, as a failed call loses its output."""
    decompressor = zlib.decompressobj(wbits=31)
    offsets = chain(
        range(start, valid_until, _INFLATE_CHUNK_BYTES), range(valid_until, end + 1)
    )
    for chunk_start, chunk_end in pairwise(offsets):
        try:
            yield decompressor.decompress(data[chunk_start:chunk_end])
        except zlib.error:
            return


def _scan_member(
    member: _GzipMember, offset: int, limit: int, seen_counts: Counter
) -> Generator[Record, None, str | None]:
    """Stream a member's records, and return a reason code if any content could not be parsed.

    Records in a failed member are counted in ``seen_counts`` whether or not they are yielded.
    """
    buffer = bytearray()
    reason = None
    skipped = 0
    is_first = True

    def fill_buffer(size: int) -> int:
        while len(buffer) < size and (chunk := next(member.pieces, None)) is not None:
            buffer.extend(chunk)
        return len(buffer)

    while fill_buffer(_MAX_HEADER_BYTES):
        try:
            fields, start, end = _parse_header(buffer, 0)
            if end + len(_BLANK_LINE) > limit:
                raise _CorruptRecordError("bad_length")
            fill_buffer(end + len(_BLANK_LINE) + 1)
            record, consumed = _parse_block(buffer, offset, fields, start, end)
            if member.failure:
                seen_counts[_hash_record(record)] += 1
            algorithm = fields.get("warc-block-digest", "").lower().partition(":")[0]
            # In a single-record member, the gzip checksum is part of the record's validation.
            is_only_record, skipped = is_first and consumed == len(buffer), 0
            if member.failure != "bad_member" or (
                algorithm in _DIGEST_ALGORITHMS and not is_only_record
            ):
                yield record
        except _CorruptRecordError as error:
            next_match = _VERSION_LINE.search(buffer, 1)
            # Keep the trailing bytes, which may be the start of a version line.
            consumed = (
                next_match.start()
                if next_match
                else max(1, len(buffer) - len(_VERSION_LINES[0]))
            )
            skipped += consumed
            reason = "oversized_member" if skipped > limit else reason or str(error)
        del buffer[:consumed]
        is_first = False
    return reason


def _parse_header(
    data: bytes | bytearray, offset: int
) -> tuple[dict[str, str], int, int]:
    """Return a record's header fields and the declared start and end offsets of its block."""
    if not data.startswith(_VERSION_LINES, offset):
        raise _CorruptRecordError("no_version_line")
    header_end = data.find(_BLANK_LINE, offset, offset + _MAX_HEADER_BYTES)
    header = data[offset : max(header_end, offset)].decode(errors="replace")
    unfolded = re.sub(r"\r\n[ \t]+", " ", header)
    field_matches = [
        _HEADER_FIELD.fullmatch(line) for line in unfolded.split("\r\n")[1:]
    ]
    fields = {
        match[1].lower(): match[2].strip(" \t") for match in field_matches if match
    }
    length = fields.get("content-length", "")
    # A version line inside the header means this record was truncated and the next one has begun.
    is_complete = all(field_matches) and not re.search(
        r".WARC/1\.[01]\r\n", header, re.DOTALL
    )
    if not (
        is_complete and "warc-type" in fields and re.fullmatch("[0-9]{1,18}", length)
    ):
        raise _CorruptRecordError("bad_header")
    start = header_end + len(_BLANK_LINE)
    return fields, start, start + int(length)


def _parse_block(
    data: bytes | bytearray, offset: int, fields: dict[str, str], start: int, end: int
) -> tuple[Record, int]:
    if not data.startswith(_BLANK_LINE, end):
        raise _CorruptRecordError("bad_length")
    block = bytes(data[start:end])
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("bad_digest")
    return Record(offset, fields, block), end + len(_BLANK_LINE)


def _matches_digest(block: bytes, label: str) -> bool:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms count as a match."""
    algorithm, _, expected = label.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))

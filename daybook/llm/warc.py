"""Write pages to WARC archives and read archives back, recovering from corruption.

All I/O goes through Spark's built-in file sources, so archives can be stored on any file system
that Spark supports, and a retried task leaves no partial files behind.
"""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from daybook.llm.kernels import SLICE_BYTES, Columns, map_slices, map_stream
from daybook.llm.warc_records import (
    MAX_MEMBER_BYTES,
    Gap,
    Record,
    gzip_record,
    recover_records,
    format_sha1_digest,
)
from daybook.operators.execution import map_concurrently
from daybook.operators.lookup import salted_join
from daybook.operators.ranking import top_n_per_key
from daybook.sources.filesystem import create_marker, exists, list_names, rename

ARCHIVE_PAYLOAD_BYTES = 16 << 20
GAP = "gap"

_log = logging.getLogger(__name__)

_STARTED = "_archives_started"
_FINISHED = "_archives_finished"
_PART_FILE_GLOB = "part-*.txt"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH = re.compile(
    rb"^content-length: *([0-9]{1,18})\r?$", re.IGNORECASE | re.MULTILINE
)
# An empty gzip member. Like every member under 16 MB, it ends in a zero byte.
_EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff 0300 00000000 00000000")
_ENTRY_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, url string, "
    "captured_at string, page_id long, refers_to long, payload binary, payload_bytes long, "
    "payload_digest string, gap_bytes long, gap_reason string"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_PAYLOAD_BYTES,
    rename_files: bool = True,
) -> None:
    """Write one record per row to ``.warc.gz`` files in ``output_dir``, which must not exist.

    The payload is ``html`` encoded as UTF-8, or empty if null. Each file contains roughly
    ``archive_bytes`` of payload. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest ``page_id`` is written as a response, and the others as revisits that
    refer to it. Rows with a null ``page_id``, and duplicates of the smallest one, are also
    responses. A null ``url`` is omitted, and other columns are ignored.

    Spark writes ``.txt`` files, which only need renaming for external tools. Disable
    ``rename_files`` on object stores, where each rename is a copy.
    """
    spark = pages.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(output_dir)
    create_marker(spark, f"{output_dir}/{_STARTED}")
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "content", unhex(sha2("payload", 256))
    )
    candidates = pages.filter(
        col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
    )
    candidates = candidates.select("content", "page_id", "url").distinct()
    originals = top_n_per_key(
        candidates, ["content"], ["page_id", "url"], 1
    ).selectExpr("content", "page_id AS original_id", "url AS original_url")
    revisits = (
        salted_join(candidates, originals, ["content"], ["page_id"], "inner", salts=1)
        .filter(col("page_id") > col("original_id"))
        .drop("url")
        .distinct()
    )

    total_bytes = pages.agg(F.sum(length("payload"))).first()[0] or 0
    num_files = max(1, math.ceil(total_bytes / archive_bytes))
    join_keys = ["page_id", "content"]
    records = pages.repartition(num_files, *join_keys).join(
        revisits.repartition(num_files, *join_keys), join_keys, "left"
    )
    members = map_slices(
        records, partial(_build_gzip_members, captured_at=captured_at), "member binary"
    )
    # The text writer copies bytes verbatim, and the line separator restores each member's last byte.
    writer = members.selectExpr("CAST(member AS STRING)").write.mode("append")
    writer.text(output_dir, "none", lineSep="\0")
    create_marker(spark, f"{output_dir}/{_FINISHED}")
    if rename_files:
        paths = [
            f"{output_dir}/{name}"
            for name in list_names(spark, output_dir, _PART_FILE_GLOB)
        ]
        map_concurrently(
            spark, lambda path: rename(spark, path, f"{path[:-4]}.warc.gz"), paths
        )


def read_archives(
    spark: SparkSession, input_dir: str, max_member_bytes: int = MAX_MEMBER_BYTES
) -> DataFrame:
    """Read the ``*.warc*`` files under ``input_dir``, returning one row per valid record or gap.

    Record rows contain ``archive`` and ``offset``; the header values ``record_type``,
    ``record_id``, ``url``, ``captured_at`` and ``page_id``; and the ``payload`` with its size and
    SHA-1 digest. Revisits have no payload and report the size and digest of the ``refers_to`` page.

    Bytes that fail validation (gzip checksum, version line, header, length or block digest) are
    quarantined: they are logged and returned as a ``gap`` row with ``gap_bytes`` and
    ``gap_reason``. Reading resumes at the next valid record. Each archive is loaded into memory by
    a single task, so 1 GB files need several GB of free executor memory. Spark's limit is 2 GB.

    Files from :func:`write_archives` are read whether or not they were renamed. Raises
    ``ValueError`` if that write did not complete.
    """
    if exists(spark, f"{input_dir}/{_STARTED}") and not exists(
        spark, f"{input_dir}/{_FINISHED}"
    ):
        raise ValueError(f"the archives in {input_dir} were not written to the end")

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _read_archive(path, content.as_py(), max_member_bytes)

    file_glob = f"{{*.warc*,{_PART_FILE_GLOB}}}"
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter=file_glob, recursiveFileLookup="true"
    )
    return map_stream(files.select("path", "content"), read_entries, _ENTRY_SCHEMA)


def extract_pages(entries: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each response and revisit in ``entries``.

    Revisit payloads are looked up by digest. If the original is missing, ``html`` is null.
    """
    responses = entries.filter(col("record_type") == "response")
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    revisits = entries.filter(col("record_type") == "revisit").drop("payload")
    resolved_revisits = salted_join(
        revisits, payloads, ["payload_digest"], ["record_id"], salts=1
    )
    html = make_valid_utf8(col("payload").cast("string"))
    return responses.unionByName(resolved_revisits).select(
        "page_id", "url", html.alias("html")
    )


def _build_gzip_members(pages: pa.RecordBatch, captured_at: str) -> Columns:
    members = (
        _build_gzip_member(captured_at=captured_at, **page)
        for page in pages.to_pylist()
    )
    zero_terminated = (
        member + _EMPTY_MEMBER if member[-1] else member for member in members
    )
    return {"member": [member[:-1] for member in zero_terminated]}


def _build_gzip_member(
    page_id: int | None,
    content: bytes,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
    captured_at: str,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, url, content),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _escape_header_url(url),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original_id is None:
        return gzip_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original_id, original_url, content),
        "WARC-Refers-To-Target-URI": _escape_header_url(original_url),
        "WARC-Refers-To-Date": captured_at,
        "Refers-To-Page-ID": original_id,
    }
    return gzip_record({**fields, **revisit_fields}, http_header)


def _make_record_id(page_id: int | None, url: str | None, content: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {content.hex()}').urn}>"


def _escape_header_url(url: str | None) -> str | None:
    """Percent-encode the characters that could end a header line or be trimmed from it."""
    return url and re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url)


def _read_archive(path: str, data: bytes, max_member_bytes: int) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for entry in recover_records(data, max_member_bytes):
        if isinstance(entry, Gap):
            _log.warning("%s: quarantined at offset %d: %d bytes, %s", path, *entry)
            row = {
                "record_type": GAP,
                "gap_bytes": entry.length,
                "gap_reason": entry.reason,
            }
        else:
            row = _record_to_row(entry)
            buffered_bytes = buffered_bytes + len(entry.block)
        rows.append({"archive": path, "offset": entry.offset, **row})
        if buffered_bytes + 1024 * len(rows) >= SLICE_BYTES:
            yield _rows_to_columns(rows)
            rows, buffered_bytes = [], 0
    yield _rows_to_columns(rows)


def _record_to_row(record: Record) -> dict[str, object]:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH.search(http_header)
        payload = None
        size = length_match and int(length_match[1])
        digest = fields.get("warc-payload-digest")
    else:
        size = len(payload)
        digest = format_sha1_digest(payload)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "page_id": _parse_id(fields.get("page-id", "")),
        "refers_to": _parse_id(fields.get("refers-to-page-id", "")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest and digest.removeprefix("sha1:"),
    }


def _parse_id(text: str) -> int | None:
    is_int64 = re.fullmatch("-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
    return int(text) if is_int64 else None


def _rows_to_columns(rows: list[dict[str, object]]) -> Columns:
    return {name: [row.get(name) for row in rows] for name in set().union(*rows)}

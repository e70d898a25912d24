"""Tests that WARC archives round-trip exactly and corruption loses only the affected records.

The pages are synthetic, and the archives are corrupted on purpose.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.jobs import archive_round_trip
from daybook.llm.warc import extract_pages, read_archives, write_archives
from daybook.llm.warc_records import Gap, Record, gzip_record, recover_records
from tests.llm.support import (
    generate_words,
    read_sample_rows,
    table,
    text,
    with_extra_columns,
)
from tests.support.compare import assert_rows, sample_dir

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [text(generate_words(seed, 60)).encode() for seed in range(5)]
GZIP_MEMBERS = [gzip_record({"WARC-Type": "resource"}, block) for block in BLOCKS]
UNCOMPRESSED_RECORDS = [gzip.decompress(member) for member in GZIP_MEMBERS]


def read_blocks_and_gaps(data, **options):
    entries = list(recover_records(data, **options))
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry for entry in entries if isinstance(entry, Gap)]


@pytest.mark.parametrize(
    "records",
    [GZIP_MEMBERS, UNCOMPRESSED_RECORDS, GZIP_MEMBERS[:2] + UNCOMPRESSED_RECORDS[2:]],
)
@settings(max_examples=300)
@given(data=st.data())
def test_recovers_all_intact_records(records, data):
    archive = b"".join(records)
    start = data.draw(st.integers(0, len(archive)))
    end = data.draw(st.integers(start, min(start + 700, len(archive))))
    junk = data.draw(
        st.binary(max_size=40) | st.sampled_from([b"WARC/1.0\r\n", b"\x1f\x8b\x08"])
    )
    blocks, _ = read_blocks_and_gaps(archive[:start] + junk + archive[end:])
    spans = zip(
        BLOCKS, accumulate(map(len, records), initial=0), accumulate(map(len, records))
    )
    intact_blocks = [
        block
        for block, span_start, span_end in spans
        if span_end <= start or span_start >= end
    ]
    assert set(intact_blocks) <= set(blocks)
    assert blocks == [block for block in BLOCKS if block in blocks]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"no record at all", "no_version_line"),
        (GZIP_MEMBERS[1][:-6] + b"\xff\xff" + GZIP_MEMBERS[1][-4:], "bad_member"),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Content-Length: ", b"Content-Length: x"),
            "bad_header",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 9"),
            "bad_length",
        ),
        (
            UNCOMPRESSED_RECORDS[1][:-9] + b"#" + UNCOMPRESSED_RECORDS[1][-8:],
            "bad_digest",
        ),
        (gzip.compress(b"a sound member of something else"), "no_version_line"),
        (gzip.compress(bytes(100_000)), "oversized_member"),
    ],
)
def test_gap_covers_exactly_the_damaged_bytes(damaged, reason):
    result = read_blocks_and_gaps(
        GZIP_MEMBERS[0] + damaged + UNCOMPRESSED_RECORDS[2], max_member_bytes=10_000
    )
    assert result == (
        [BLOCKS[0], BLOCKS[2]],
        [Gap(len(GZIP_MEMBERS[0]), len(damaged), reason)],
    )


def test_recovers_records_within_multi_record_member():
    member = gzip.compress(
        UNCOMPRESSED_RECORDS[0]
        + UNCOMPRESSED_RECORDS[1][:200]
        + UNCOMPRESSED_RECORDS[2]
    )
    assert read_blocks_and_gaps(member) == (
        [BLOCKS[0], BLOCKS[2]],
        [Gap(0, len(member), "bad_length")],
    )


def test_size_limit_applies_per_record_not_per_member():
    member = gzip.compress(b"".join(UNCOMPRESSED_RECORDS) * 3000)
    assert read_blocks_and_gaps(member, max_member_bytes=1000) == (BLOCKS * 3000, [])
    oversized_record = gzip.decompress(
        gzip_record({"WARC-Type": "resource"}, bytes(3_000_000))
    )
    member = gzip.compress(
        UNCOMPRESSED_RECORDS[0] + oversized_record + UNCOMPRESSED_RECORDS[1]
    )
    result = read_blocks_and_gaps(member, max_member_bytes=1000)
    assert result == (BLOCKS[:2], [Gap(0, len(member), "oversized_member")])


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("following", [0, 2])
def test_truncated_member_yields_each_complete_record_once(level, following):
    truncated = gzip.compress(b"".join(UNCOMPRESSED_RECORDS), level)[:-60]
    blocks, gaps = read_blocks_and_gaps(truncated + b"".join(GZIP_MEMBERS[:following]))
    assert blocks == BLOCKS[:4] + BLOCKS[:following]
    assert [gap[:2] for gap in gaps] == [(0, len(truncated))]


def test_corrupt_member_yields_only_digest_verified_records():
    without_digest = UNCOMPRESSED_RECORDS[1].replace(b"WARC-Block-Digest", b"Note")
    member = gzip.compress(
        UNCOMPRESSED_RECORDS[0] + without_digest + UNCOMPRESSED_RECORDS[2], 0
    ).replace(BLOCKS[1], BLOCKS[1].upper())
    assert read_blocks_and_gaps(member) == (
        [BLOCKS[0], BLOCKS[2]],
        [Gap(0, len(member), "bad_member")],
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (5, "http://a.example/5", "<p>é 🙂</p>"),
        (3, "http://a.example/3", "<p>é 🙂</p>"),
        (3, "http://a.example/3", "<p>é 🙂</p>"),
        (None, "http://a.example/", "<p>é 🙂</p>"),
        (-1, None, None),
        (7, "", ""),
        (
            8,
            "http://a.example/\r\nWARC-Type: x",
            "\0" + UNCOMPRESSED_RECORDS[0].decode() + "\0",
        ),
        (9, "http://a.example/long", "long " * 3_400_000),
    ]
    archive_dir = tmp_path / "archives"
    pages_df = with_extra_columns(
        table(spark, PAGES_SCHEMA, rows), "payload", "content"
    )
    write_archives(pages_df, str(archive_dir), archive_bytes=5_000_000)
    entries_df = read_archives(spark, str(archive_dir))
    revisits_df = entries_df.filter("record_type = 'revisit'")
    assert_rows(
        revisits_df.select("page_id", "refers_to", "payload_bytes"),
        [(5, 3, 14), (7, -1, 0)],
    )
    rows[4], rows[6] = (-1, None, ""), (
        8,
        "http://a.example/%0D%0AWARC-Type:%20x",
        rows[6][2],
    )
    assert_rows(extract_pages(entries_df), rows)

    contents = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert len(contents) > 1
    assert b"".join(contents).count(b"WARC-Record-ID: <urn:uuid:") == len(rows)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, None, html) for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_archives(
        table(spark, PAGES_SCHEMA, rows),
        str(tmp_path / "archives"),
        min_revisit_bytes=3,
    )
    entries_df = read_archives(spark, str(tmp_path)).select("page_id", "refers_to")
    assert_rows(entries_df, [(0, None), (1, None), (2, None), (3, 2)])


def test_read_archives_returns_gaps_and_records(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        b"junk" + GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:50]
    )
    entries_df = read_archives(spark, str(tmp_path))
    assert_rows(
        entries_df.select(
            "offset", "record_type", "payload", "gap_bytes", "gap_reason"
        ),
        [
            (0, "gap", None, 4, "no_version_line"),
            (4, "resource", BLOCKS[0], None, None),
            (4 + len(GZIP_MEMBERS[0]), "gap", None, 50, "truncated_member"),
        ],
    )


def test_read_after_interrupted_write_returns_all_records_or_raises(
    spark, tmp_path, monkeypatch
):
    def inject_failure(*args):
        raise RuntimeError("stopped for the test")

    rows = [(page_id, None, f"page {page_id}") for page_id in range(9)]
    pages_df = table(spark, "page_id long, url string, html string", rows)
    for step in ("rename", "map_slices"):
        monkeypatch.setattr(f"daybook.llm.warc.{step}", inject_failure)
        with pytest.raises(RuntimeError, match="stopped"):
            write_archives(pages_df, str(tmp_path / step), archive_bytes=20)
    monkeypatch.undo()
    assert_rows(extract_pages(read_archives(spark, str(tmp_path / "rename"))), rows)
    with pytest.raises(ValueError, match="not written to the end"):
        read_archives(spark, str(tmp_path / "map_slices"))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path / "archives"))
    assert read_archives(spark, str(tmp_path / "archives")).count() == 0


def test_job_lists_every_page_with_digest_and_original_id(spark):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_sample_rows("pages", "sf0.01"), key=lambda page: page["page_id"]
    ):
        page_id = page["page_id"]
        payload = page["html"].encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), digest, *type_and_reference, page["url"])
        )
    assert_rows(archive_round_trip(spark, sample_dir("sf0.01")), expected)

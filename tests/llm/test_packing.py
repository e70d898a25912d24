"""Tests that packed chunks reassemble into the tokenizer's IDs and require no padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm.jobs import packed_sequences
from daybook.llm.packing import split_into_powers_of_two, pack_documents, write_buckets
from daybook.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_sample_rows,
    table,
    text,
    with_extra_columns,
)
from tests.support.compare import assert_rows, collect_rows, sample_dir

FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\x85\x1c'.,<|>@_`7é日🙂ßЖ",
    *("  ", "'s", "'ll", "the", "Re", "<|endoftext|>", "12"),
]
PIECES = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(PIECES, max_size=25).map("".join)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda content: [
        *tokenizer.encode(content or "", add_special_tokens=False).ids,
        1,
    ]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fast_encoder_matches_reference_tokenizer(file):
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400)
    @given(st.lists(TEXTS, min_size=1, max_size=6))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(content, add_special_tokens=False).ids for content in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


def test_splits_lengths_into_powers_of_two():
    row_indices, lengths = split_into_powers_of_two(np.array([5000, 1, 2048, 7]), 2048)
    assert lengths.tolist() == [2048, 2048, 512, 256, 128, 8, 1, 2048, 4, 2, 1]
    assert row_indices.tolist() == [0, 0, 0, 0, 0, 0, 1, 2, 3, 3, 3]


def test_chunks_reassemble_into_document_token_ids_in_order(spark, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 20_000,
        *(text(generate_words(n, n)) for n in [*range(60), 100_000]),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts), "ids", "length", "shard"
    )
    chunks = collect_rows(pack_documents(docs_df, longest=64))
    ids_by_doc = defaultdict(list)
    for doc_id, start, length, _, ids, _ in chunks:
        assert (start, 4 * length) == (len(ids_by_doc[doc_id]), len(ids))
        ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(ids_by_doc.values()) == list(map(plain_ids, texts))
    assert all(row[3] == len(ids_by_doc[row[0]]) for row in chunks)

    lengths = [
        length for _, length in sorted({row[5]: row[2] for row in chunks}.items())
    ]
    assert lengths == sorted(row[2] for row in chunks)
    assert set(lengths) == {1, 2, 4, 8, 16, 32, 64}
    assert_rows(pack_documents(docs_df.repartition(5), longest=64), chunks)


def test_duplicate_and_null_id_rows_get_distinct_sequence_ids(spark, tmp_path):
    docs_df = table(
        spark, "doc_id long, text string", [(1, "a b"), (1, "a b"), (None, None)]
    )
    write_buckets(pack_documents(docs_df), str(tmp_path / "buckets"))
    assert {path.name for path in tmp_path.glob("buckets/length=*")} == {
        "length=1",
        "length=2",
    }
    written_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "buckets")), "doc_id", "sequence_id"
    )
    assert [doc_id for doc_id, _ in written_rows] == [1, 1, 1, 1, None]
    assert len({sequence_id for _, sequence_id in written_rows}) == 5


def test_empty_input_returns_no_rows_and_non_power_of_two_length_raises(spark):
    assert pack_documents(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_documents_df(spark, []), longest=1000)


def test_job_reports_checksum_for_every_chunk(spark, plain_ids):
    docs = read_sample_rows("documents")
    ids_by_doc = {
        row["doc_id"]: np.array(plain_ids(row["text"]), "<u4") for row in docs
    }
    chunks = collect_rows(packed_sequences(spark, sample_dir("sf0.001")))
    for doc_id, start, length, checksum, doc_tokens, _, offset in chunks:
        chunk = ids_by_doc[doc_id][start : start + length]
        assert (checksum, doc_tokens, offset) == (
            zlib.crc32(chunk),
            len(ids_by_doc[doc_id]),
            0,
        )
    assert sum(row[2] for row in chunks) == sum(map(len, ids_by_doc.values()))

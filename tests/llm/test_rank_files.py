"""Tests that encoding with rank-file vocabularies matches the tiktoken library."""

from __future__ import annotations

import os
import random
from base64 import b64decode, b64encode
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from daybook.llm.byte_pairs import TrieEncoder, Vocabulary, decode_ids, encode_texts
from daybook.llm.rank_files import read_ranks
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, read_sample_rows
from tests.support.compare import assert_rows

SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# Pre-tokenization regex used by byte-level tokenizers.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BYTES = [bytes([byte]) for byte in range(256)]


def rank_file_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    return read_ranks(rank_file_path("byte_bpe_multi_50k"), SPECIAL_TOKENS)


@pytest.fixture(scope="module")
def library():
    lines = map(
        str.split, Path(rank_file_path("byte_bpe_multi_50k")).read_text().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )


def test_merges_derived_from_ranks_match_default_vocabulary():
    assert (
        read_ranks(rank_file_path("byte_bpe_50k"), SPECIAL_TOKENS) == Vocabulary.read()
    )


def test_single_and_concatenated_token_encodings_match_tiktoken(vocabulary, library):
    rng = random.Random(1)
    tokens = vocabulary.spellings
    concatenated = (b"".join([token, *rng.choices(tokens, k=2)]) for token in tokens)
    texts = [content.decode(errors="ignore") for content in [*tokens, *concatenated]]
    actual_ids = TrieEncoder(vocabulary).encode(pa.array(texts)).to_pylist()
    assert actual_ids == list(map(library.encode_ordinary, texts))


def test_edge_case_and_sample_texts_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TOKENS,
        "да" * 5000,
        *(doc["text"] for doc in read_sample_rows("documents")),
    ]
    result_df = decode_ids(
        encode_texts(make_documents_df(spark, texts), vocabulary), vocabulary
    )
    expected = [
        (library.encode(content or "", allowed_special="all"), content or "")
        for content in texts
    ]
    assert_rows(result_df.select("ids", "decoded"), expected)


@pytest.mark.parametrize(
    ("tokens", "special", "complaint"),
    [
        (BYTES[1:], {}, "no id"),
        (BYTES, {"<s>": 7}, "same id"),
        ([*BYTES, b"abc"], {}, "older"),
    ],
)
def test_rejects_invalid_bpe_rank_files(tmp_path, tokens, special, complaint):
    path = tmp_path / "broken.tiktoken"
    path.write_text(
        "".join(
            f"{b64encode(token).decode()} {rank}\n" for rank, token in enumerate(tokens)
        )
    )
    with pytest.raises(ValueError, match=complaint):
        read_ranks(str(path), special)

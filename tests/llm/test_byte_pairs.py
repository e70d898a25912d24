"""Tests for BPE encoding and decoding against the tokenizers library and a reference implementation."""

from __future__ import annotations

import hashlib
import json
import os
import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from daybook.llm.byte_pairs import (
    TrieEncoder,
    Vocabulary,
    build_trie,
    decode_ids,
    encode_texts,
)
from daybook.llm.jobs import token_round_trip
from daybook.llm.tokenizing import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_sample_rows,
    table,
    text,
    with_extra_columns,
)
from tests.support.compare import assert_rows, sample_dir

END_OF_TEXT = "<|endoftext|>"
CHARACTERS = "ab'' \n\t1\u0663!é日🙂\xa0\u3000\x85\x1f\u0301<"
FRAGMENTS = [*CHARACTERS, *"s t re ve m ll d S".split(), END_OF_TEXT, "  "]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return TrieEncoder(Vocabulary.read())


def encode_with_library(tokenizer, texts):
    return [
        tokenizer.encode(content or "", add_special_tokens=False).ids
        for content in texts
    ]


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none())
)
def test_encoding_matches_library_for_arbitrary_texts(library, encoder, texts):
    assert encoder.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == encode_with_library(library, texts)


def test_encoding_matches_library_across_unicode_planes(library, encoder):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x110000, 53),
    ]
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)} {chr(code_point)}!"
        for code_point in code_points
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_tokens_do_not_cross_text_boundaries(library, encoder):
    texts = [
        "it'",
        "s ",
        "so  ",
        "we'r",
        "e",
        END_OF_TEXT[:5],
        END_OF_TEXT[5:],
        "a",
        "a",
        "'",
        "",
        "ll",
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def reference_bpe_merge(word, merges):
    tokens = list(word)
    ranks = {pair: token for token, pair in enumerate(merges, 256)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        token, pos = min(candidates)
        tokens[pos : pos + 2] = [token]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_trie_encoder_matches_reference_on_short_words_with_random_merges(seed):
    rng = random.Random(seed)
    token_bytes = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choices([*b"abab", *range(256, len(token_bytes))], k=2))
        merged = token_bytes[pair[0]] + token_bytes[pair[1]]
        if len(merged) <= 6 and merged not in token_bytes:
            merges.append(pair)
            token_bytes.append(merged)
    vocabulary = Vocabulary(
        merges, token_bytes, list(range(len(token_bytes))), {}, {}, frozenset()
    )
    words = [
        "".join(letters)
        for size in (1, 4, 10)
        for letters in product("ab", repeat=size)
    ]
    actual = TrieEncoder(vocabulary).encode(pa.array(words)).to_pylist()
    assert actual == [reference_bpe_merge(word.encode(), merges) for word in words]


def test_trie_has_one_node_per_distinct_prefix():
    words = sorted({word.encode() for word in generate_words(1, 3000)})
    depths, branches = build_trie(pa.array(words))
    prefixes = {word[:size] for word in words for size in range(1, len(word) + 1)}
    assert sum(map(len, branches)) == len(prefixes)
    rebuilt = [
        prev_word[:depth] + suffix
        for prev_word, depth, suffix in zip([b"", *words], depths, branches)
    ]
    assert rebuilt == words


def test_edge_case_duplicate_and_long_texts_round_trip(spark, library):
    long_texts = [text(generate_words(2, 450_000)), "ab" * 20_000, " " * 9999]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, f"a{END_OF_TEXT} b", *long_texts]
    actual = decode_ids(encode_texts(make_documents_df(spark, texts)))
    expected = zip(
        range(len(texts)),
        texts,
        encode_with_library(library, texts),
        (content or "" for content in texts),
    )
    assert sorted(zip(*actual.toArrow().to_pydict().values())) == list(expected)


def test_overwrites_conflicting_columns_and_handles_empty_input(spark, library):
    docs = with_extra_columns(make_documents_df(spark, ["one"]), "ids", "decoded", "_0")
    actual = decode_ids(encode_texts(docs))
    assert actual.columns == ["doc_id", "text", "_0", "ids", "decoded"]
    assert_rows(
        actual, [(0, "one", "_0", *encode_with_library(library, ["one"]), "one")]
    )
    assert_rows(decode_ids(encode_texts(make_documents_df(spark, []))), [])


def test_invalid_utf8_becomes_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62E282")).cast("string").alias("text")
    )
    assert_rows(
        decode_ids(encode_texts(invalid_df, drop=["text"])).drop("ids"), [("a�b�",)]
    )


def test_special_token_can_be_encoded_as_plain_text(spark):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    actual = encode_texts(
        make_documents_df(spark, [f"a {END_OF_TEXT}"]), special_as_text=True
    )
    assert_rows(
        actual.select("ids"), [encode_with_library(tokenizer, [f"a {END_OF_TEXT}"])]
    )


@pytest.mark.parametrize("skip_special", [False, True])
def test_decoding_matches_library_for_arbitrary_ids(spark, library, skip_special):
    rng = random.Random(3)
    candidate_ids = [*range(90, 260), 8582, 50256, 50257, 99999]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(9)) for _ in range(2000)]
    expected = [(ids, library.decode(ids, skip_special)) for ids in id_lists]
    edge_cases = [(None, ""), ([None, -1, 64], "a")]
    ids_df = table(
        spark, "ids array<long>", [(ids,) for ids, _ in expected + edge_cases]
    )
    assert_rows(decode_ids(ids_df, skip_special=skip_special), expected + edge_cases)


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    definition = json.loads(read_tokenizer())
    definition["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="older"):
        Vocabulary.read(str(tmp_path / "reversed.json"))


def test_job_hashes_all_sample_documents_without_shuffle(spark, library):
    def sha256(content):
        return hashlib.sha256(content.encode()).hexdigest()

    docs = read_sample_rows("documents")
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(doc["text"] or ""),
        )
        for doc, ids in zip(
            docs, encode_with_library(library, [doc["text"] for doc in docs])
        )
    ]
    actual = token_round_trip(spark, sample_dir("sf0.001"))
    assert_rows(actual, expected)
    assert "Exchange" not in actual._jdf.queryExecution().executedPlan().toString()

"""Tests for tokenization, word counts and column passthrough in Arrow kernels."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from daybook.llm.kernels import iter_slices, with_computed_columns
from daybook.llm.words import count_words, normalize_whitespace, split_words, word_count
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_extra_columns,
    words_of,
)
from tests.support.compare import assert_rows


@settings(max_examples=300)
@given(
    st.lists(st.none() | st.text("aA \n\t\x0b\x0c\ré\u00a0\x1f", max_size=12)),
    st.booleans(),
)
def test_split_words_matches_reference_regex(texts, fold_case):
    words = split_words(pa.array(["before", *texts], pa.string())[1:], fold_case)
    tokens = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    tokens_per_text = [tokens[start:end] for start, end in pairwise(words.bounds)]
    assert tokens_per_text == [words_of(text, fold_case) for text in texts]


def test_column_functions_and_count_words_tokenize_consistently(spark):
    texts = [*EDGE_CASE_TEXTS, " a  b\na\r\n", "A a"]
    docs_df = make_documents_df(spark, texts)
    text_col = col("text")
    expected = [(len(words_of(text)), " ".join(words_of(text))) for text in texts]
    assert_rows(
        docs_df.select(word_count(text_col), normalize_whitespace(text_col)), expected
    )
    counts = Counter(
        word.encode() for text in texts for word in words_of(text, fold_case=True)
    )
    assert_rows(count_words(docs_df, fold_case=True), counts.items())


def test_slices_preserve_rows_and_exceed_size_limit_by_at_most_one_row():
    sizes = [10, 500, 10, 10, 5000, 0, 90, 90]
    slices = list(
        iter_slices(pa.record_batch({"text": ["x" * size for size in sizes]}), 100)
    )
    lengths = [[len(text) for text in batch["text"].to_pylist()] for batch in slices]
    assert sum(lengths, []) == sizes
    assert all(sum(row_lengths[1:]) <= 100 for row_lengths in lengths)


def test_computed_columns_overwrite_same_name_columns_and_preserve_others(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, ["abc"]), "SIZE", "a.b", "_0", "source"
    )
    result_df = with_computed_columns(
        docs_df,
        {"source": "text"},
        lambda batch: {"size": pc.utf8_length(batch["source"])},
        "size long",
    )
    assert result_df.columns == ["doc_id", "text", "a.b", "_0", "source", "size"]
    assert_rows(result_df, [(0, "abc", "a.b", "_0", "source", 3)])

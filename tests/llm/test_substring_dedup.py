"""Tests for substring deduplication against a brute-force comparison of all windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import substring_dedup
from daybook.llm.jobs import repeated_passage_removal
from daybook.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
    run_reference_sql,
    table,
    text,
    with_extra_columns,
    words_of,
)
from tests.support.compare import assert_rows, collect_rows, sample_dir


def deduplicate_by_brute_force(texts, window):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        removed_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
        seen.update(ngrams)
    return deduplicated


def assert_matches_brute_force(spark, texts, window, **options):
    actual = collect_rows(
        remove_repeated_passages(make_documents_df(spark, texts), window, **options)
    )
    expected = deduplicate_by_brute_force(texts, window)
    assert [words_of(row[1]) for row in actual] == expected
    word_counts = [len(words_of(content)) for content in texts]
    assert [row[2:] for row in actual] == [
        (n, n - len(words)) for n, words in zip(word_counts, expected)
    ]


@pytest.mark.parametrize("slice_bytes", [1500, 1 << 20])
def test_frequent_passage_is_kept_only_in_first_document(spark, slice_bytes):
    passage = generate_words(1, 70)
    base_words = generate_words(2, 300)
    texts = [
        text(
            generate_words(10 + n, 40),
            passage * (n % 3 == 1),
            generate_words(200 + n, 30),
        )
        for n in range(90)
    ]
    texts += [text(replace_random_words(base_words, n, n % 5)) for n in range(20)]
    texts += [
        text(passage[:49]),
        text(passage[5:55]),
        text(generate_words(3, 60) * 2),
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, 50, slice_bytes=slice_bytes)


@pytest.mark.parametrize("copies", [300, 1200])
def test_windows_around_frequent_passage_are_not_joined_individually(
    spark, monkeypatch, copies
):
    join_row_counts = []
    original_salted_join = substring_dedup.salted_join

    def spy_salted_join(df, lookup_df, key, *args, **kwargs):
        if key == ["packed"]:
            join_row_counts.append(df.count())
        return original_salted_join(df, lookup_df, key, *args, **kwargs)

    monkeypatch.setattr(substring_dedup, "salted_join", spy_salted_join)
    passage = generate_words(1, 60)
    texts = [
        text(generate_words(10 + n, 50), passage, generate_words(5000 + n, 50))
        for n in range(copies)
    ]
    assert_matches_brute_force(spark, texts, 50, slice_bytes=1 << 15)
    (window_count,) = join_row_counts
    assert window_count < 5 * copies


@pytest.mark.parametrize("window", [1, 9])
def test_random_texts_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [text(rng.choices("aA", k=rng.randint(0, 40))) for _ in range(40)]
    assert_matches_brute_force(spark, texts, window, slice_bytes=600)


def test_long_texts_with_vocabulary_exceeding_codebook_size(spark):
    unique_words = [f"w{number}" for number in range(150_000)]
    texts = [
        text(unique_words),
        text(replace_random_words(unique_words, 1, 900)),
        "x " * 20_000,
        "x " * 9_000 + "y",
    ]
    assert_matches_brute_force(spark, texts, 50)


def test_hash_collisions_do_not_merge_distinct_windows(monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "hash_pairs", lambda left, right: left * np.uint64(0)
    )
    ids = np.array([1, 2, 1, 3, 1, 2, 1, 3], np.uint32)
    first_occurrences = substring_dedup._first_equal_window(ids, np.arange(7), 2)
    assert first_occurrences.tolist() == [0, 1, 2, 3, 0, 1, 2]


def test_super_kmers_replicate_each_word_about_three_times():
    batch = pa.record_batch(
        {"doc_id": [1], "text_hash": [0], "text": [text(generate_words(1, 20_000))]}
    )
    lengths = substring_dedup._super_kmers(batch, pa.array([b"the"]), 50)["length"]
    assert (lengths - 49).sum() == 20_000 - 49
    assert lengths.sum() < 3.5 * 20_000


def test_only_candidate_documents_are_packed(spark, monkeypatch):
    packed_texts = []
    original_count_words = substring_dedup.count_words

    def spy_count_words(texts_df):
        packed_texts.extend(row.text for row in texts_df.collect())
        return original_count_words(texts_df)

    monkeypatch.setattr(substring_dedup, "count_words", spy_count_words)
    passage = generate_words(1, 50)
    footer = generate_words(2, 8)
    overlapping = [
        text(generate_words(3, 30), passage),
        "\t\n".join([*passage, *generate_words(4, 30)]),
    ]
    # These words differ only in their middle characters, which the first pass ignores.
    false_positives = [
        text([f"beginning{middle}ending{n:04d}" for n in range(60)]) for middle in "ab"
    ]
    unrelated = [text(generate_words(10 + n, 80), footer) for n in range(20)]
    assert_matches_brute_force(spark, [*unrelated, *overlapping, *false_positives], 50)
    assert sorted(packed_texts) == sorted([*overlapping, *false_positives])


def test_preserves_edge_case_rows_extra_columns_and_remaining_text(spark):
    rows = [
        (None, "a b c"),
        *[(2, "a b c")] * 2,
        (3, " x\ta b\nc  y\n"),
        (3, "q r"),
        (4, None),
    ]
    docs_df = with_extra_columns(
        table(spark, "doc_id int, text string", rows), "spans", "start", "n_words"
    )
    result_df = remove_repeated_passages(docs_df, window=3)
    assert result_df.columns == [
        "doc_id",
        "spans",
        "start",
        "text",
        "n_words",
        "n_removed",
    ]
    assert_rows(
        result_df.select("doc_id", "text"), [*rows[:3], (3, " x\ty\n"), *rows[4:]]
    )
    assert_rows(result_df.select("spans", "start").distinct(), [("spans", "start")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = run_reference_sql("repeated_passage_removal", data_dir)
    assert_rows(repeated_passage_removal(spark, data_dir), expected)

"""Tests that quality metrics are exact, low-quality text is rejected, and clean text is retained."""

from __future__ import annotations

import base64
import math
import random
from collections import Counter
from string import ascii_letters

import pytest
import zstandard

from daybook.llm.jobs import quality_verdicts
from daybook.llm.quality import fit_bands, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_sample_rows,
    text,
    with_extra_columns,
    words_of,
)
from tests.support.compare import assert_rows, collect_rows, sample_dir

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(content):
    words = words_of(content)
    lines = [line for line in (content or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in content or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def generate_noise(seed, n_words):
    """Generate synthetic words from Base85-encoded random bytes."""
    rng = random.Random(seed)
    return [base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)]


def generate_keyword_spam(n_words):
    """Generate synthetic spam with heavy character repetition but no repeated word trigrams."""
    return [f"cheap-watches-for-sale-{i}" for i in range(n_words)]


def test_base_metrics_match_reference(spark):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\n \n \na b c\r\na b c\n#*$%&|<>",
        text(unique_words[:49]),
        text(unique_words),
        text(unique_words[:45], unique_words[:15]),
        text(unique_words[:44], unique_words[:15]),
        text(generate_words(1, 300_000)),
        *("".join(rng.choices("ab \n|é", k=200)) for _ in range(30)),
    ] * 2
    result_df = evaluate_quality(
        with_extra_columns(make_documents_df(spark, texts), "kept", "ratio", "other")
    )
    expected = [
        (doc_id, "other", *reference_base_metrics(content))
        for doc_id, content in enumerate(texts)
    ]
    assert_rows(result_df.select("doc_id", "other", *BASE_METRIC_COLUMNS), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_reports_rejection_reason_for_each_quality_issue(spark):
    clean = [text(generate_words(seed, 60 * (1 + seed % 40))) for seed in range(400)]
    junk_by_reason = {
        "repetitive": text(generate_keyword_spam(200)),
        "incompressible": text(generate_noise(1, 100)),
        "odd_chunks": text(generate_keyword_spam(250), generate_noise(2, 200)),
        "repeated_words": text(generate_words(1, 40) * 3),
        "too_short": text(generate_words(1, 40)),
    }
    results = collect_rows(
        evaluate_quality(make_documents_df(spark, [*junk_by_reason.values(), *clean])),
        "doc_id",
        "reason",
    )
    assert [reason for _, reason in results] == [*junk_by_reason, *[None] * len(clean)]


def test_fit_bands_ignores_duplicates_and_base_rule_failures(spark):
    clean = [text(generate_words(seed, 60 * (1 + seed % 40))) for seed in range(400)]
    # Synthetic texts that each repeat a single phrase.
    repetitive_texts = [text(generate_words(seed, 10) * 15) for seed in range(100)]
    skewed_df = make_documents_df(spark, clean + repetitive_texts + clean[2:3] * 200)
    assert fit_bands(skewed_df) == fit_bands(make_documents_df(spark, clean))


@pytest.mark.parametrize(
    "junk",
    [
        [text(generate_keyword_spam(100))] * 200,
        [text(generate_keyword_spam(100), [str(i)]) for i in range(200)],
        [text(generate_noise(1, 100), [str(i)]) for i in range(2000)],
    ],
    ids=["a third are copies", "a third are near copies", "most are near copies"],
)
def test_keeps_only_prose_when_junk_dominates_a_length_bucket(spark, junk):
    clean = [text(generate_words(seed, 60 * (1 + seed % 40))) for seed in range(400)]
    retained_df = (
        evaluate_quality(make_documents_df(spark, clean + junk))
        .filter("kept")
        .select("doc_id")
    )
    assert_rows(retained_df, [(doc_id,) for doc_id in range(len(clean))])


def map_to_script(content, first_code_point):
    """Build synthetic text in another script by mapping ASCII letters to consecutive code points."""
    return content.translate(
        {
            ord(char): code_point
            for code_point, char in enumerate(ascii_letters, first_code_point)
        }
    )


def reference_quality_filter(content, bands):
    def compression_ratio(data):
        return len(
            zstandard.ZstdCompressor(3, write_content_size=False).compress(data)
        ) / len(data)

    if reference_base_metrics(content)[-1]:
        return False
    code_points = list(map(ord, content))
    data = b"".join(
        bytes([128 + n % 128]) if 255 < n < 0x3000 else chr(n).encode()
        for n in code_points
    )
    is_wide = (
        3 * sum(code_point >= 0x3000 for code_point in code_points) > len(data) / 2
    )
    (low, high), (chunk_low, chunk_high) = (
        bands.limits(n, is_wide) for n in (len(data), 2048)
    )
    chunks = [
        data[: offset + 2048][-2048:]
        for offset in range(0, len(data), 2048)
        if len(data) > 2048
    ]
    n_outliers = sum(
        not chunk_low * math.exp(-0.1) <= compression_ratio(chunk) <= chunk_high
        for chunk in chunks
    )
    return bool(
        low <= compression_ratio(data) <= high and n_outliers <= 0.3 * len(chunks)
    )


def test_filter_separates_prose_from_junk_in_minority_scripts_and_matches_reference(
    spark,
):
    cyrillic, devanagari, kana = 0x410, 0x905, 0x3041
    clean = [text(generate_words(seed, 60 * (1 + seed % 10))) for seed in range(2000)]
    clean += [map_to_script(content, cyrillic) for content in clean[:200]]
    clean += [map_to_script(content, kana) for content in clean[:400]]
    clean += [
        map_to_script(clean[5], devanagari),
        f"{clean[3]} {map_to_script(clean[4], cyrillic)}",
    ]
    junk = [
        map_to_script(text(generate_keyword_spam(200)), script)
        for script in (cyrillic, devanagari, kana)
    ]
    junk += [text(generate_keyword_spam(250), generate_noise(2, 200)), *EDGE_CASE_TEXTS]
    docs_df = make_documents_df(spark, clean + junk)
    bands = fit_bands(docs_df)
    kept_flags = [
        is_kept
        for _, is_kept in collect_rows(
            evaluate_quality(docs_df, bands=bands), "doc_id", "kept"
        )
    ]
    assert kept_flags == [
        reference_quality_filter(content, bands) for content in clean + junk
    ]
    assert kept_flags == [True] * len(clean) + [False] * len(junk)


def test_single_document_is_evaluated_against_prose_baseline(spark):
    for content, is_kept in (
        (text(generate_words(1, 500)), True),
        (text(generate_keyword_spam(500)), False),
    ):
        assert_rows(
            evaluate_quality(make_documents_df(spark, [content])).select("kept"),
            [(is_kept,)],
        )


def test_empty_corpus_returns_no_rows_and_thresholds_decrease_with_length(spark):
    assert evaluate_quality(make_documents_df(spark, [])).count() == 0
    bands = fit_bands(make_documents_df(spark, []))
    assert bands.limits(100_000) < bands.limits(2_000) < bands.limits(300)


def test_retains_documents_labelled_good_and_rejects_many_others(spark):
    is_good_by_id = {
        row["doc_id"]: row["quality"] == 1
        for row in read_sample_rows("labels", "sf0.1")
    }
    result_df = quality_verdicts(spark, sample_dir("sf0.1")).filter("NOT base_failed")
    confusion_matrix = Counter(
        (is_good_by_id.get(doc_id), is_kept)
        for doc_id, is_kept in collect_rows(result_df, "doc_id", "kept")
    )
    assert confusion_matrix[True, False] <= 0.002 * confusion_matrix[True, True]
    assert confusion_matrix[False, False] >= 0.25 * confusion_matrix[False, True]


def test_bands_reject_most_labelled_junk_that_passes_base_rules(spark):
    low_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows("labels", "sf0.1")
        if row["quality"] == 0
    }
    result_df = quality_verdicts(spark, sample_dir("sf0.1")).filter("NOT base_failed")
    outcome_counts = Counter(
        is_kept
        for doc_id, is_kept in collect_rows(result_df, "doc_id", "kept")
        if doc_id in low_quality_ids
    )
    assert outcome_counts[False] > outcome_counts[True]

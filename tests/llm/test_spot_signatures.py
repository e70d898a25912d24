"""Tests for spot signature fingerprints and matching against a reference implementation."""

from __future__ import annotations

from itertools import islice

import pytest
from pyspark.sql.functions import col

from daybook.llm.spot_signatures import (
    SpotSignatureConfig,
    jaccard_similarity,
    match_fingerprints,
    signature_count,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components_by_brute_force,
    make_documents_df,
    replace_random_words,
    generate_words,
    table,
    text,
    with_extra_columns,
    words_of,
)
from tests.support.compare import assert_rows


def signatures(content, spots=SpotSignatureConfig()):
    words = words_of(content, fold_case=True)
    result = set()
    for pos, word in enumerate(words):
        preceding = words[max(pos - spots.reach, 0) : pos]
        if word in spots.anchors or set(spots.anchors).isdisjoint(preceding):
            following = (words[i] for i in range(pos + 1, len(words)))
            non_anchors = (token for token in following if token not in spots.anchors)
            step = spots.distance
            result.add((word, *islice(non_anchors, step - 1, step * spots.chain, step)))
    return result


def test_reference_signatures_match_known_example():
    spots = SpotSignatureConfig(anchors=("a", "the", "to"), distance=1, chain=2)
    assert signatures("A rally to kick off the campaign", spots) == {
        ("a", "rally", "kick"),
        ("to", "kick", "off"),
        ("the", "campaign"),
    }


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig(("the", "of"), distance=2, chain=2, reach=5),
    ],
)
def test_jaccard_similarity_matches_reference(spark, spots):
    base_words = generate_words(1, 300)
    numbers = list(map(str, range(90)))
    long_doc_words = generate_words(3, 60_000)
    pairs = [
        (text(base_words), text(base_words).upper()),
        (text(base_words), text(replace_random_words(base_words, 1, 9))),
        (text(base_words), text(base_words[:100])),
        (text(base_words), text(generate_words(2, 300))),
        (text(numbers), text(numbers[:60], base_words[:30])),
        (text(long_doc_words), text(long_doc_words[1000:])),
        (text(["the", "of"] * 200, base_words[:9]), text(["the", "of"] * 200)),
        *(
            (edge_case, other)
            for edge_case in EDGE_CASE_TEXTS
            for other in (edge_case, "the end")
        ),
    ]
    docs_df = with_extra_columns(
        table(spark, "one string, other string", pairs), "left"
    )
    left, right = col("left"), col("right")
    result_df = with_fingerprints(
        docs_df, {"left": "one", "right": "other"}, spots
    ).select(
        signature_count(left),
        jaccard_similarity(left, right),
        jaccard_similarity(left, right, 0.5),
    )

    def compute_expected_row(left_text, right_text):
        left_set = signatures(left_text, spots)
        right_set = signatures(right_text, spots)
        similarity = (
            len(left_set & right_set) / len(left_set | right_set)
            if left_set != right_set
            else 1.0
        )
        sizes = sorted([len(left_set), len(right_set)])
        return len(left_set), similarity, 0.0 if 2 * sizes[0] < sizes[1] else similarity

    assert_rows(result_df, [compute_expected_row(*pair) for pair in pairs])


@pytest.mark.parametrize("threshold", ["0.44", "0.8", "1"])
def test_size_partitioned_matching_agrees_with_brute_force(spark, threshold):
    base_docs = [generate_words(seed, 40 + 30 * seed) for seed in range(10)]
    texts = [
        text(
            replace_random_words(words, seed, seed)[: len(words) - 3 * seed],
            generate_words(99, 20),
        )
        for words in base_docs
        for seed in range(0, 10, 2)
    ]
    texts += [texts[0]] * 30 + EDGE_CASE_TEXTS * 2
    signature_sets = {
        doc_id: signatures(content) for doc_id, content in enumerate(texts)
    }
    docs_df = table(
        spark, "doc_id long, text string", [*enumerate(texts), (None, texts[0])]
    )
    matched_df = match_fingerprints(with_fingerprints(docs_df), float(threshold))
    assert_rows(
        matched_df,
        [*components_by_brute_force(signature_sets, threshold).items(), (None, None)],
    )


def test_rows_with_duplicate_ids_are_matched_independently(spark):
    first_words = generate_words(1, 40_000)
    second_words = generate_words(2, 400)
    rows = [
        (1, text(first_words)),
        (2, text(second_words)),
        *[(5, text(replace_random_words(first_words, 1, 200)))] * 2,
        (5, text(replace_random_words(second_words, 2, 2))),
        (5, None),
    ]
    docs_df = with_extra_columns(
        table(spark, "doc_id long, text string", rows), "node", "items", "class_id"
    )
    matched_df = match_fingerprints(with_fingerprints(docs_df))
    assert_rows(matched_df, [(1, 1), (2, 2), (5, 1), (5, 1), (5, 2), (5, 5)])


def test_empty_input_returns_no_rows(spark):
    assert (
        match_fingerprints(with_fingerprints(make_documents_df(spark, []))).count() == 0
    )

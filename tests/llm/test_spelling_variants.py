"""Tests for spelling variant grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import array_repeat, col, explode

from daybook.llm import edit_filter
from daybook.llm.edit_filter import (
    LANES,
    BloomFilter,
    FilterShards,
    CodePointWords,
    block_indices,
    lane_masks,
)
from daybook.llm.jobs import spelling_groups
from daybook.llm.spelling_variants import group_spellings, extract_words
from tests.llm.support import (
    make_documents_df,
    read_sample_rows,
    table,
    with_extra_columns,
)
from tests.support.compare import assert_rows, sample_dir


def is_within_one_edit(shorter, longer):
    """Return whether the words match after at most one edit, made at the first mismatch."""
    length_diff, pos = len(longer) - len(shorter), 0
    while pos < len(shorter) and shorter[pos] == longer[pos]:
        pos += 1
    return length_diff <= 1 and shorter[pos + 1 - length_diff :] == longer[pos + 1 :]


def variants_by_brute_force(counts, min_length=5, min_count=3):
    words = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {word: [] for word in words}
    parents = {}
    for shorter, longer in combinations(sorted(words, key=len), 2):
        if is_within_one_edit(shorter, longer):
            neighbors[shorter].append(longer)
            neighbors[longer].append(shorter)
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-words[candidate], candidate),
            default=None,
        )
        parents[word] = best if best and words[best] >= 2 * words[word] else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            words.get(parents[word]),
        )
        for word, n in words.items()
    ]


def make_occurrences_df(spark, counts):
    counts_df = table(spark, "word string, times int", counts.items())
    return counts_df.select(explode(array_repeat("word", col("times"))).alias("word"))


def generate_similar_words(seed):
    """Generate word counts over a small alphabet, so most words have several neighbors, often tied."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abÿ日🙂\0", [9, 9, 2, 1, 1, 1], k=size))
        for size in range(1, 9)
    )
    extra_words = (
        "".join(rng.choices("abÿ🙂", [9, 9, 2, 1], k=rng.randint(1, 8)))
        for _ in range(700)
    )
    return {
        word: rng.choice([1, 2, 2, 3, 4, 4, 8, 16, 40])
        for word in [*words, *extra_words]
    }


def test_groups_match_brute_force(spark):
    counts = generate_similar_words(1)
    assert_rows(
        group_spellings(make_occurrences_df(spark, counts), 1, 2),
        variants_by_brute_force(counts, 1, 2),
    )


def test_oversized_bloom_filter_is_probed_in_multiple_passes(spark, monkeypatch):
    filter_sizes = []
    original_broadcast = SparkContext.broadcast

    def spy_broadcast(context, value):
        if isinstance(value, BloomFilter):
            filter_sizes.append(value.lanes.nbytes)
        return original_broadcast(context, value)

    monkeypatch.setattr(SparkContext, "broadcast", spy_broadcast)
    counts = generate_similar_words(2)
    result_df = group_spellings(
        make_occurrences_df(spark, counts), 1, 1, filter_bytes=200
    )
    assert_rows(result_df, variants_by_brute_force(counts, 1, 1))
    assert len(filter_sizes) > 3 and max(filter_sizes) <= 200


def test_key_collisions_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(
        edit_filter, "_key", lambda sums, lengths: sums % np.uint64(211)
    )
    counts = generate_similar_words(3)
    assert_rows(
        group_spellings(make_occurrences_df(spark, counts), 1, 1),
        variants_by_brute_force(counts, 1, 1),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    words, absent_words = (
        CodePointWords.of(
            pa.array([f"{prefix}{number:06}" for number in range(100_000)])
        )
        for prefix in "ws"
    )
    shards = FilterShards.sized_for(np.array([7]), np.array([100_000]))
    spans = shards.spans(words.lengths)
    lanes = np.zeros((shards.bounds[-1], LANES), np.uint64)
    for lane in range(LANES):
        masks = lane_masks(words.keys(), lane)
        np.bitwise_or.at(lanes[:, lane], block_indices(words.keys(), *spans), masks)
    bloom_filter = BloomFilter(shards, 0, lanes)
    assert len(bloom_filter.passing(words.keys(), *spans)) == 100_000
    assert len(bloom_filter.passing(absent_words.keys(), *spans)) < 250


def test_long_variant_chain_resolves_to_single_root(spark):
    chain = ["b" * step + "a" * (11 - step) for step in range(12)]
    counts = {word: 3 * 2**step for step, word in enumerate(chain)}
    result_df = group_spellings(make_occurrences_df(spark, counts))
    assert_rows(result_df, variants_by_brute_force(counts))
    assert_rows(result_df.select("root").distinct(), [(chain[-1],)])


def test_handles_ties_thresholds_nulls_long_words_and_column_name_collisions(spark):
    long_word = "xy" * 50_000
    counts = {"house": 6, "mouse": 6, "louse": 3, "housed": 4, "rouse": 2, "ouse": 99}
    counts |= {None: 9, "": 9, long_word: 6, long_word[:-1]: 3, f"z{long_word[1:]}": 3}
    result_df = group_spellings(
        with_extra_columns(
            make_occurrences_df(spark, counts), "n", "key", "length", "root"
        )
    )
    expected = [
        ("house", None, "house", 6, 3, None),
        ("mouse", None, "mouse", 6, 2, None),
        ("louse", "house", "house", 3, 2, 6),
        ("housed", None, "housed", 4, 1, None),
        (long_word, None, long_word, 6, 2, None),
        (long_word[:-1], long_word, long_word, 3, 1, 6),
        (f"z{long_word[1:]}", long_word, long_word, 3, 1, 6),
    ]
    assert_rows(result_df, expected)


def test_empty_input_returns_no_rows_and_ratio_allowing_cycles_is_rejected(spark):
    assert_rows(group_spellings(make_occurrences_df(spark, {})), [])
    with pytest.raises(ValueError, match="circles"):
        group_spellings(make_occurrences_df(spark, {}), min_ratio=1)


def test_extract_words_preserves_accented_capitals_and_splits_on_other_characters(
    spark,
):
    docs_df = make_documents_df(spark, [None, "", "ÉCOLE d'été×2 Āb"])
    expected = [([],), ([],), (["École", "d", "été×", "b"],)]
    assert_rows(docs_df.select(extract_words(col("text"))), expected)


def test_job_matches_brute_force_on_sample_documents(spark):
    texts = (
        (doc["text"] or "").encode().lower().decode()
        for doc in read_sample_rows("documents")
    )
    counts = Counter(
        word for text in texts for word in re.findall("[a-z\xc0-\xff]+", text)
    )
    assert_rows(
        spelling_groups(spark, sample_dir("sf0.001")), variants_by_brute_force(counts)
    )

"""Tests that the size index connects all similar sets, has few false positives, and scales linearly."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from daybook.llm.size_index import candidate_links, build_index_entries
from daybook.operators.components import connected_components
from daybook.sources.scratch import materialize
from tests.llm.support import table


def generate_random_hashes(seed, size):
    rng = random.Random(seed)
    return [rng.getrandbits(64) for _ in range(size)]


def make_sets_df(spark, sets):
    serialized_sets = (np.array(items, np.uint64).tobytes() for items in sets)
    return table(spark, "node long, items binary", enumerate(serialized_sets))


def compute_components(spark, sets, threshold):
    edges_df = candidate_links(
        make_sets_df(spark, sets), Fraction(threshold), materialize
    )
    return dict(connected_components(edges_df).collect())


@pytest.mark.parametrize("threshold", ["0.5", "0.7", "0.8", "0.95"])
def test_connects_pairs_at_or_just_above_threshold(spark, threshold):
    sets = []
    for n_shared in [*range(1, 120), 400, 1900]:
        n_different = int(n_shared / Fraction(threshold)) - n_shared
        for n_left_only in {0, n_different // 3, n_different // 2}:
            union = generate_random_hashes(len(sets), n_shared + n_different)
            sets += [union[: n_left_only + n_shared], union[n_left_only:]]
    components = compute_components(spark, sets, threshold)
    assert all(
        components[node] == components[node + 1] for node in range(0, len(sets), 2)
    )
    assert len(set(components.values())) > 0.9 * len(sets) / 2


def test_connects_similar_sets_when_all_items_hash_to_one_bin(spark):
    first_bin_items = [
        int(np.lcm.reduce(np.arange(1, 20))) * factor for factor in range(1, 11)
    ]
    components = compute_components(
        spark,
        [first_bin_items[:9], first_bin_items[1:], generate_random_hashes(0, 9)],
        "0.8",
    )
    assert components.keys() == {0, 1} and components[0] == components[1]


def test_shared_passage_alone_produces_no_candidates(spark):
    passage = generate_random_hashes("passage", 60)
    overlapping_sets = [
        passage + generate_random_hashes(seed, 140) for seed in range(1000)
    ]
    assert compute_components(
        spark, [*overlapping_sets, overlapping_sets[7][:-20]], "0.8"
    ).keys() == {7, 1000}


@pytest.mark.parametrize("size", [1_000, 100_000])
def test_set_has_fewer_index_entries_than_items(spark, size):
    entries_df = build_index_entries(
        make_sets_df(spark, [generate_random_hashes(0, size)]), Fraction("0.8")
    )
    assert {dtype for _, dtype in entries_df.dtypes} <= {"bigint", "int", "boolean"}
    assert 0 < entries_df.count() < size

"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest

from daybook.llm import similar_sets
from daybook.llm.arrays import flatten_strings
from daybook.llm.jobs import near_duplicate_groups
from daybook.llm.lsh_forest import Forest
from daybook.llm.near_dedup import drop_near_duplicates, near_duplicate_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components_by_brute_force,
    make_documents_df,
    replace_random_words,
    generate_words,
    run_reference_sql,
    table,
    text,
    with_extra_columns,
    words_of,
)
from tests.support.compare import assert_rows, configured, sample_dir


def shingles(content, width):
    words = words_of(content, fold_case=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def assert_matches_brute_force(spark, texts, width, threshold, **options):
    shingle_sets = {
        doc_id: shingles(content, width) for doc_id, content in enumerate(texts)
    }
    components = components_by_brute_force(shingle_sets, threshold)
    result_df = near_duplicate_components(
        make_documents_df(spark, texts), width, float(threshold), **options
    )
    assert_rows(
        result_df,
        [
            (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
            for doc_id, min_id in components.items()
        ],
    )
    return components


def test_dense_cluster_near_threshold_preserves_edges_across_blocks(spark):
    base_words = generate_words(1, 150)
    cluster = [
        replace_random_words(base_words, seed, 1 + seed % 7) for seed in range(240)
    ]
    # Each outlier matches only one cluster member, which is itself dissimilar to the rest.
    outliers = [
        replace_random_words(cluster[seed], 1000 + seed, 3) for seed in range(6, 240, 7)
    ]
    texts = [
        *map(text, [*outliers, *cluster, base_words, base_words]),
        text(base_words).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    components = assert_matches_brute_force(spark, texts, 3, "0.85", block_items=3000)
    assert 50 < len(set(components.values())) < 200


def test_finds_near_duplicates_among_texts_dominated_by_shared_boilerplate(spark):
    boilerplate = generate_words(2, 100)
    bodies = [boilerplate + generate_words(100 + seed, 50) for seed in range(300)]
    chain = [generate_words(3, 400)]
    for seed in range(30):
        chain.append(replace_random_words(chain[-1], seed, 7))
    near_duplicates = [
        replace_random_words(body, seed, 3) for seed, body in enumerate(bodies[::10])
    ]
    long_doc = generate_words(4, 100_000)
    texts = list(
        map(
            text,
            [
                *bodies,
                *chain,
                *near_duplicates,
                long_doc,
                replace_random_words(long_doc, 1, 500),
            ],
        )
    )
    components = assert_matches_brute_force(spark, texts, 5, "0.8")
    assert len(set(components.values())) == len(bodies) + 2


def test_templated_documents_scale_linearly_without_missing_duplicates(
    spark, monkeypatch
):
    row_counts = []
    original_compare = similar_sets._compare

    def spy_on_compare(blocked_df, threshold):
        row_counts.append(blocked_df.count())
        return original_compare(blocked_df, threshold)

    monkeypatch.setattr(similar_sets, "_compare", spy_on_compare)
    template = [f"form{position}" for position in range(172)]
    originals = [
        template + [f"own{doc_id}x{position}" for position in range(28)]
        for doc_id in range(3000)
    ]
    near_duplicates = [
        replace_random_words(words, seed, 4)
        for seed, words in enumerate(originals[:300])
    ]
    docs_df = make_documents_df(spark, map(text, originals + near_duplicates))
    result_df = near_duplicate_components(docs_df, 3, 0.85, block_items=20_000)
    assert_rows(
        result_df.select("doc_id", "component_id"), [(n, n % 3000) for n in range(3300)]
    )
    assert len(row_counts) == 2 and sum(row_counts) < 3 * 3300


def test_pair_at_exact_threshold_matches_across_partitions(spark):
    words_a, words_b = ([f"{letter}{i}" for i in range(102)] for letter in "ab")
    texts = [text(words_a), text(words_a[:87]), text(words_b), text(words_b[:86])]
    partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, partition_conf):
        components = assert_matches_brute_force(
            spark, texts, 3, "0.85", forest=Forest(4, 64)
        )
    assert components == {0: 0, 1: 0, 2: 2, 3: 3}


def test_signature_agreement_approximates_jaccard_similarity():
    items = np.random.default_rng(1).integers(0, 1 << 63, 1200, np.uint64)
    flattened_sets = np.concatenate([items[:900], items[300:]])
    signatures = Forest(trees=64).signatures(flattened_sets, np.array([0, 900, 1800]))
    signature_a, signature_b = flatten_strings(signatures, np.uint16)[0].reshape(2, -1)
    assert (signature_a == signature_b).mean() == pytest.approx(0.5, abs=0.05)


def test_depth_increases_only_for_dense_regions():
    common_prefix_lengths = np.array([1, 0, 2, 4, 2, 3, 0, 5])
    assert Forest(region_size=3)._region_depths(common_prefix_lengths).tolist() == [
        1,
        1,
        3,
        3,
        3,
        3,
        1,
        1,
    ]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    base_words = generate_words(5, 200)
    original = text(base_words)
    near_duplicate = text(replace_random_words(base_words, 1, 2))
    rows = [(7, original), (-3, near_duplicate), (8, None), (9, ""), (None, original)]
    extra_columns = ("kept", "component_id", "place", "_salt")
    docs_df = with_extra_columns(
        table(spark, "doc_id long, text string", rows * 2), *extra_columns
    )
    assert_rows(
        drop_near_duplicates(docs_df), [(*row, *extra_columns) for row in rows[1:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(make_documents_df(spark, [])).count() == 0


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_rows(
        near_duplicate_groups(spark, data_dir),
        run_reference_sql("near_duplicate_groups", data_dir),
    )

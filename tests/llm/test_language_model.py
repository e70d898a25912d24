"""Tests that HMM recursions match path enumeration and the trained model beats a unigram baseline."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from daybook.llm.arrays import lengths_to_offsets
from daybook.llm.hidden_markov import HmmParams, expected_counts, log10_likelihoods
from daybook.llm.jobs import language_model_scores
from daybook.llm.language_model import (
    END,
    FIRST_WORD,
    RARE,
    _estimate_params,
    score_documents,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_sample_rows,
    table,
    text,
    with_extra_columns,
    words_of,
)
from tests.support.compare import assert_rows, collect_rows, sample_dir

SEQUENCES = [[0, 2, 1], [3], [1, 1, 0, 3, 2], [2, 0, 0]]


@pytest.fixture
def chain():
    dirichlet = np.random.default_rng(1).dirichlet
    return HmmParams(
        dirichlet(np.ones(3)),
        dirichlet(np.ones(3), 3),
        dirichlet(np.ones(4), 3).T.copy(),
    )


def path_probabilities(params, symbols):
    return {
        path: params.initial[path[0]]
        * math.prod(params.transition[transition] for transition in pairwise(path))
        * math.prod(params.emission[emission] for emission in zip(symbols, path))
        for path in product(range(len(params.initial)), repeat=len(symbols))
    }


def tokenize(content):
    return [*words_of(content, fold_case=True), None]


def reference_base_metrics(content, counts):
    tokens = tokenize(content)
    smoothed_total = counts.total() + len(counts) + 1
    score = math.fsum(
        math.log10((counts[token] + 1) / smoothed_total) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), score


def test_forward_algorithm_matches_sum_over_all_paths(chain):
    actual = log10_likelihoods(
        chain, np.concatenate(SEQUENCES), lengths_to_offsets([3, 1, 5, 3])
    )
    likelihoods = [
        sum(path_probabilities(chain, symbols).values()) for symbols in SEQUENCES
    ]
    assert actual == pytest.approx(np.log10(likelihoods), rel=1e-12)


@pytest.mark.parametrize("piece_tokens", [1, 2, 3, 256])
def test_expected_counts_match_brute_force_for_any_chunk_size(chain, piece_tokens):
    expected = HmmParams(*map(np.zeros_like, chain))
    for symbols in SEQUENCES:
        paths = path_probabilities(chain, symbols)
        for path, weight in zip(
            paths, np.array([*paths.values()]) / sum(paths.values())
        ):
            expected.initial[path[0]] += weight
            for transition in pairwise(path):
                expected.transition[transition] += weight
            for emission in zip(symbols, path):
                expected.emission[emission] += weight
    offsets = lengths_to_offsets([3, 1, 5, 3])
    actual = expected_counts(chain, np.concatenate(SEQUENCES), offsets, piece_tokens)
    assert np.vstack(actual) == pytest.approx(np.vstack(expected), rel=1e-12)


def reference_forward_backward(params, sequences):
    """Compute expected counts by running forward-backward on each sequence without chunking."""
    counts = HmmParams(*map(np.zeros_like, params))
    for symbols in sequences:
        forwards = []
        prior = params.initial
        backward = np.ones_like(params.initial)
        for symbol in symbols:
            forwards.append(
                prior * params.emission[symbol] / (prior @ params.emission[symbol])
            )
            prior = forwards[-1] @ params.transition
        for pos in reversed(range(len(symbols))):
            posterior = forwards[pos] * backward / (forwards[pos] @ backward)
            counts.emission[symbols[pos]] += posterior
            weights = params.transition * params.emission[symbols[pos]] * backward
            joint = forwards[pos - 1][:, None] * weights
            backward = weights.sum(axis=1) / weights.sum()
            counts.transition[:] += (pos > 0) * joint / joint.sum()
        counts.initial[:] += posterior
    return counts


def test_training_matches_reference_baum_welch_on_long_texts_with_full_vocabulary(
    spark,
):
    texts = [text(generate_words(1, 3000)), "up " * 700 + "down " * 2500, None]
    texts.append(text([f"w{i}" for i in range(66_000)]))
    previous_model, model = (
        train_language_model(
            make_documents_df(spark, texts),
            states=3,
            symbols=70_000,
            iterations=iterations,
        )
        for iterations in (1, 2)
    )
    symbols = {
        word.as_py().decode(): symbol
        for symbol, word in enumerate(model.frequent_words, FIRST_WORD)
    }
    assert len(symbols) == model.distinct_words
    sequences = [
        [symbols.get(token, END) for token in tokenize(content)] for content in texts
    ]
    unigram_probs = (model.symbol_counts + 1) / (model.symbol_counts + 1).sum()
    expected = _estimate_params(
        reference_forward_backward(previous_model.chain, sequences), unigram_probs
    )
    np.testing.assert_allclose(np.vstack(model.chain), np.vstack(expected), rtol=1e-4)


def test_rare_and_unseen_words_are_scored_by_smoothed_counts(spark):
    training_texts = [
        *(text(generate_words(seed, 300)) for seed in range(20)),
        *EDGE_CASE_TEXTS,
    ]
    model = train_language_model(
        make_documents_df(spark, training_texts), states=3, symbols=30, iterations=2
    )
    counts = Counter(token for content in training_texts for token in tokenize(content))
    frequent_words = model.frequent_words.to_pylist()
    symbols = {
        word.decode(): symbol for symbol, word in enumerate(frequent_words, FIRST_WORD)
    }
    symbols[None] = END
    smoothed_rare_total = (
        sum(count + 1 for word, count in counts.items() if word not in symbols) + 1
    )

    def reference_score(content):
        forward, log_likelihood = model.chain.initial, 0.0
        for token in tokenize(content):
            prob_given_symbol = (
                1 if token in symbols else (counts[token] + 1) / smoothed_rare_total
            )
            forward = (
                forward
                * model.chain.emission[symbols.get(token, RARE)]
                * prob_given_symbol
            )
            log_likelihood += math.log10(forward.sum())
            forward = forward / forward.sum() @ model.chain.transition
        return log_likelihood

    rows = [
        *enumerate([*EDGE_CASE_TEXTS, text(generate_words(99, 50_000))]),
        *[(1, "THE new")] * 2,
        (None, "a"),
    ]
    docs = with_extra_columns(
        table(spark, "doc_id long, text string", rows), "score", "row"
    )
    expected = [
        (doc_id, *reference_base_metrics(content, counts), reference_score(content))
        for doc_id, content in rows
    ]
    assert_rows(score_documents(docs, model), expected)
    assert model.tokens == counts.total()
    assert model.chain.emission.sum(axis=0) == pytest.approx(1)


def test_model_learns_word_order_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark, [" ".join(["up"] * 8 + ["down"] * 8) for _ in range(50)]
    )
    single_partition_model, multi_partition_model = (
        train_language_model(docs.repartition(num_partitions), states=2, iterations=5)
        for num_partitions in (1, 4)
    )
    assert np.vstack(single_partition_model.chain) == pytest.approx(
        np.vstack(multi_partition_model.chain), rel=1e-9
    )
    eval_docs = make_documents_df(
        spark, ["up up up down down down", "down up down up down up"]
    )
    ordered, alternating = collect_rows(
        score_documents(eval_docs, single_partition_model),
        "doc_id",
        "base_score",
        "score",
    )
    assert ordered[1] == pytest.approx(alternating[1])
    assert ordered[2] > alternating[2] + 2


def test_model_trained_on_empty_corpus_scores_empty_and_unseen_input(spark):
    model = train_language_model(make_documents_df(spark, []), iterations=1)
    assert score_documents(make_documents_df(spark, []), model).count() == 0
    ((*metrics, score),) = collect_rows(
        score_documents(make_documents_df(spark, ["a b"]), model)
    )
    assert metrics == [0, 3, 0, 0.0]
    assert -math.inf < score < 0


def test_job_reports_exact_counts_and_beats_baseline_on_held_out_documents(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("documents", "sf0.01")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokenize(texts[doc_id])
    )
    scores = language_model_scores(spark, sample_dir("sf0.01"))
    assert_rows(
        scores.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        [
            (
                doc_id,
                doc_id in held_out,
                counts.total(),
                *reference_base_metrics(texts[doc_id], counts),
            )
            for doc_id in texts
        ],
    )
    assert scores.filter("held_out AND score > base_score").count() > 0.9 * len(
        held_out
    )

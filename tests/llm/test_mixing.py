"""Tests for weighted hierarchical token budgets and seeded, ordered sampling within each leaf."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, xxhash64

from daybook.llm.jobs import RECIPE, source_mixture
from daybook.llm.mixing import Recipe, allocate_budgets, mix_sources
from tests.llm.support import table, with_extra_columns
from tests.support.compare import assert_rows, collect_rows, sample_dir

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
WEIGHTED_RECIPE = Recipe(
    domain_weights={"web": 3, "books": 1}, language_weights={"en": 2}, max_epochs=1
)


def compute_budgets(spark, available, **overrides):
    leaf_keys = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", None, "c"),
        ("books", "en", "d"),
    ]
    leaves = [(*leaf, tokens) for leaf, tokens in zip(leaf_keys, available)]
    available_df = table(
        spark, "domain string, lang string, source string, available long", leaves
    )
    budgets = dict(
        collect_rows(
            allocate_budgets(available_df, replace(WEIGHTED_RECIPE, **overrides)),
            "source",
            "budget",
        )
    )
    return [budgets.get(source, 0) for source in "abcd"]


@pytest.mark.parametrize(
    ("available", "changes", "expected"),
    [
        pytest.param([900] * 4, {}, [100, 100, 100, 100], id="weights alone"),
        pytest.param(
            [40, 900, 900, 900], {}, [40, 160, 100, 100], id="sibling makes up"
        ),
        pytest.param([40, 60, 900, 900], {}, [40, 60, 200, 100], id="then the domain"),
        pytest.param([40, 60, 0, 900], {}, [40, 60, 0, 300], id="then other domains"),
        pytest.param([40, 60, 50, 70], {}, [40, 60, 50, 70], id="not enough anywhere"),
        pytest.param(
            [40, 900, 900, 900], {"max_epochs": 2}, [80, 120, 100, 100], id="epochs"
        ),
        pytest.param(
            [900] * 4, {"source_weights": {"a": 0, "b": 0}}, [0, 0, 300, 100], id="zero"
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, available, changes, expected
):
    assert compute_budgets(spark, available, tokens=400, **changes) == expected


def test_integer_budgets_sum_to_corpus_share(spark):
    assert sum(compute_budgets(spark, [1001] * 4, corpus_share=0.25)) == 1001


def test_each_leaf_samples_successive_epochs_until_budget_is_met(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["warm", "warm", "cold", None]
    rows = [
        (
            doc_id,
            "w " * rng.randint(0, 60),
            rng.choice(["en", "de", None]),
            rng.choice(sources),
        )
        for doc_id in range(1500)
    ]
    docs_df = table(spark, DOCS_SCHEMA, rows)
    recipe = Recipe({"cold": "books"}, max_epochs=3, seed=7)
    mixed_df = mix_sources(docs_df.repartition(5), recipe)
    remaining_budget = {
        row[:2]: row[2]
        for row in collect_rows(mixed_df, "lang", "source", "leaf_budget")
    }
    assert sum(remaining_budget.values()) == sum(len(row[1]) // 2 + 1 for row in rows)

    expected = []
    for epoch in range(recipe.max_epochs):
        sort_key = xxhash64(lit(recipe.seed), lit(epoch).cast("long"), "doc_id")
        for doc_id, text, lang, source in docs_df.orderBy(sort_key).collect():
            if remaining_budget[lang, source] > 0:
                remaining_budget[lang, source] -= len(text) // 2 + 1
                expected.append((doc_id, epoch))
    assert_rows(mixed_df.select("doc_id", "epoch"), expected)
    assert max(remaining_budget.values()) <= 0


def test_preserves_edge_case_rows_and_extra_columns_across_full_epochs(spark):
    rows = [
        (None, None, None, None),
        *[(1, "", "en", "a")] * 2,
        (2, "w " * 500_000, "", ""),
    ]
    docs_df = with_extra_columns(
        table(spark, DOCS_SCHEMA, rows), "leaf", "plan", "budget", "epoch", "domain"
    )
    mixed_df = mix_sources(docs_df, Recipe(corpus_share=5, max_epochs=2))
    expected = [
        (*row, "leaf", "plan", "budget", epoch, "web")
        for row in rows
        for epoch in (0, 1)
    ]
    assert_rows(mixed_df.drop("n_tokens", "leaf_budget"), expected)


def test_empty_input_returns_no_rows_and_negative_weights_raise(spark):
    assert mix_sources(table(spark, DOCS_SCHEMA, []), RECIPE).count() == 0
    with pytest.raises(ValueError, match="negative"):
        Recipe(source_weights={"a": -1})


def test_job_token_shares_approximate_domain_weights(spark):
    tokens_by_domain = defaultdict(int)
    for domain, n_tokens in collect_rows(
        source_mixture(spark, sample_dir("sf0.1")), "domain", "n_tokens"
    ):
        tokens_by_domain[domain] += n_tokens
    shares = {
        domain: n_tokens / sum(tokens_by_domain.values())
        for domain, n_tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(RECIPE.domain_weights, abs=0.01)

"""Test connected components, greedy assignment and their jobs against sequential reference code."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from random import Random

import pytest

from daybook import equivalent_sql
from daybook.operators.assignment import GreedyAssignment
from daybook.operators.components import connected_components
from daybook.plans.ledger.ambiguity import (
    CLOSEST_FIRST,
    match_clusters,
    one_to_one_matching,
)
from daybook.plans.reports.sharing import expense_circles
from tests.support.compare import assert_rows, collect_rows, run_sql


def reference_connected_components(edges):
    """Yield the node set of each connected component, using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
            component = component | frontier
        unvisited -= component
        yield frozenset(component)


def reference_greedy_match(pairs):
    """Yield greedy one-to-one matches as (owner, id, shared_id, amount_gap, day_gap) tuples."""
    matched_nodes = set()
    for owner, id, shared_id, *gaps in sorted(
        pairs, key=lambda p: (p[3], p[4], p[2], p[1])
    ):
        endpoints = {(owner, "bank", id), (owner, "shared", shared_id)}
        if not endpoints & matched_nodes:
            matched_nodes |= endpoints
            yield owner, id, shared_id, *gaps


@pytest.mark.parametrize("chunk_edges", [40, 1_000_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, chunk_edges):
    rng = Random(3)
    edges = [
        *((1, n, n + 1) for n in range(300)),
        *((1, 2**63 - 1, n) for n in range(1000, 1200)),
        *((2, rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(140)),
        *[
            (3, 5, 5),
            (3, 1, 2),
            (3, 2, 1),
            (3, 1, 2),
            (3, -(2**63), 2**53 + 1),
            (3, 2**53, 2**53),
        ],
    ]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(
        edges, "scope long, node long, neighbour long"
    ).coalesce(2)
    labels = collect_rows(connected_components(edges_df, ["scope"], chunk_edges))

    nodes_by_component = defaultdict(set)
    for scope, node, component in labels:
        nodes_by_component[scope, component].add((scope, node))
    expected = set(
        reference_connected_components(
            ((scope, a), (scope, b)) for scope, a, b in edges
        )
    )
    assert set(map(frozenset, nodes_by_component.values())) == expected
    assert len(labels) == sum(map(len, expected))


@pytest.mark.parametrize("walk_pairs", [34, 200_000])
def test_assignment_matches_reference_with_chained_dependencies(spark, walk_pairs):
    rng = Random(5)
    pairs = [
        *((1, f"chain{(n + 1) // 2}", n // 2, n, 0) for n in range(40)),
        *((1, f"tied{a}", 100 + b, 0, 0) for a in range(6) for b in range(6)),
        *(
            (2, str(rng.randrange(30)), rng.randrange(30), rng.randrange(3), 1)
            for _ in range(90)
        ),
    ]
    schema = "owner_id long, id string, shared_id long, amount_gap int, day_gap int"
    candidates_df = spark.createDataFrame(pairs + pairs[-20:], schema)
    assert_rows(
        replace(CLOSEST_FIRST, walk_pairs=walk_pairs).accept(candidates_df),
        reference_greedy_match(pairs),
    )


def test_assignment_converges_in_few_iterations_with_many_ties(spark, monkeypatch):
    iterations = []
    original_method = GreedyAssignment._first_at_both_ends
    monkeypatch.setattr(
        GreedyAssignment,
        "_first_at_both_ends",
        lambda self, pairs: iterations.append(1) or original_method(self, pairs),
    )
    tied_pairs_df = spark.range(1000 * 1000).selectExpr(
        "1L AS owner_id",
        "lpad(id % 1000, 3, '0') AS id",
        "id div 1000 AS shared_id",
        "0 AS amount_gap",
        "0 AS day_gap",
    )
    assert_rows(
        CLOSEST_FIRST.accept(tied_pairs_df),
        [(1, f"{n:03}", n, 0, 0) for n in range(1000)],
    )
    assert len(iterations) <= 5


def test_one_to_one_matching(spark, any_dir):
    pairs = run_sql(equivalent_sql.load("purchase_pairs"), any_dir).drop_columns("date")
    assert_rows(
        one_to_one_matching(spark, any_dir), reference_greedy_match(collect_rows(pairs))
    )


def test_match_clusters(spark, any_dir):
    pairs = collect_rows(run_sql(equivalent_sql.load("purchase_pairs"), any_dir))
    expected = []
    for cluster in reference_connected_components(
        ((owner, id), (owner, shared_id)) for owner, id, _, shared_id, *_ in pairs
    ):
        owners, ids, dates, shared_ids, *_ = zip(
            *(pair for pair in pairs if pair[:2] in cluster)
        )
        edge_count = len(set(zip(ids, shared_ids)))
        counts = (len(set(ids)), len(set(shared_ids)), edge_count)
        expected.append(
            (
                owners[0],
                min(shared_ids),
                *counts,
                min(dates),
                max(dates),
                edge_count > 1,
            )
        )
    assert_rows(match_clusters(spark, any_dir), expected)


def test_expense_circles(spark, any_dir):
    sql = "SELECT record_id, unnest(users).id FROM expense_records WHERE deleted_at IS NULL"
    edges = [
        (f"record {r}", id)
        for r, id in collect_rows(run_sql(sql, any_dir))
        if id is not None
    ]
    circles = [
        [node for node in nodes if isinstance(node, int)]
        for nodes in reference_connected_components(edges)
    ]
    expected = [(id, min(circle), len(circle)) for circle in circles for id in circle]
    assert_rows(expense_circles(spark, any_dir), expected)

"""Compute connected components by iterative graph contraction.

Edges are processed in bounded chunks within their existing partitions, and each chunk is contracted
to one root per local component. When chunks assign different roots to the same node, those roots
are linked to form the next, smaller graph. Roots are chosen by a hash that is reseeded on each
iteration, so even a long chain shrinks by a constant factor each time. Neither a component nor a
node's neighbours ever have to fit in one task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from daybook.operators.lookup import salted_join
from daybook.sources.scratch import MaterializeFn, materialize

CHUNK_EDGES = 1_000_000

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame,
    scope: Sequence[str] = (),
    chunk_edges: int = CHUNK_EDGES,
    keep: MaterializeFn = materialize,
) -> DataFrame:
    """Label every ``node`` with its ``component``, identified by one of the component's nodes.

    ``edges`` must have integer columns ``node`` and ``neighbour`` and contain no nulls. A node with
    a self-loop is included even if it has no other edges. Nodes with different ``scope`` column
    values are treated as distinct. ``keep`` materializes each iteration's intermediate DataFrames.
    """
    levels = []
    edges = edges.select(*scope, "node", "neighbour")
    for seed in count():
        contract_partition = partial(
            _collapse_chunks, scope=list(scope), seed=seed, limit=chunk_edges
        )
        roots = keep(edges.mapInPandas(contract_partition, edges.schema))
        min_roots = roots.groupBy(*scope, "node").agg(
            F.min("neighbour").alias("component")
        )
        levels.append(min_roots)
        edges = keep(
            roots.join(min_roots, [*scope, "node"])
            .where(col("neighbour") != col("component"))
            .select(*scope, col("component").alias("node"), "neighbour")
            .distinct()
        )
        num_edges = edges.count()
        if not num_edges:
            break
        # Coalesce to save iterations: full chunks contract further than many nearly empty ones.
        edges = edges.coalesce(math.ceil(num_edges / chunk_edges))

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = labels.withColumnsRenamed(
            {"component": "_final", "node": "component"}
        )
        labels = salted_join(
            level, parent_labels, [*scope, "component"], ["node"]
        ).select(*scope, "node", coalesce("_final", "component").alias("component"))
    return labels


def _collapse_chunks(
    batches: Iterator[pd.DataFrame], scope: list[str], seed: int, limit: int
) -> Iterator[pd.DataFrame]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), limit):
            buffer.append(batch.iloc[start : start + limit])
            buffered_rows += len(buffer[-1])
            if buffered_rows >= limit:
                yield _collapse(pd.concat(buffer), scope, seed)
                buffer, buffered_rows = [], 0
    if buffer:
        yield _collapse(pd.concat(buffer), scope, seed)


def _collapse(edges: pd.DataFrame, scope: list[str], seed: int) -> pd.DataFrame:
    """Replace ``edges`` with a single edge from each node to its component root."""
    neighbours = edges[[*scope, "neighbour"]].rename(columns={"neighbour": "node"})
    endpoints = pd.concat([edges[[*scope, "node"]], neighbours], ignore_index=True)
    priority = pd.util.hash_array(
        pd.util.hash_array(endpoints["node"].to_numpy()) + np.uint64(seed)
    )
    node_indices = endpoints.groupby([priority, *scope, "node"]).ngroup().to_numpy()
    nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
    roots = find_component_roots(len(nodes), *np.split(node_indices, 2))
    return nodes.assign(neighbour=nodes["node"].to_numpy()[roots])


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root

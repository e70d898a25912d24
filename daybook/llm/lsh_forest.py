"""LSH forest that generates near-duplicate candidates from several sort orders of MinHash values.

Each tree labels a set with its own MinHash values and is stored as a sorted list of labels.
Similar sets share long prefixes, so they sort close together. A *region* is the shortest prefix
shared by at most ``region_size`` labels: one value deep where the corpus is sparse, and deeper
where a common passage or a cluster of duplicates makes it dense. A label's candidates are the rest
of its region and its two neighbours, which share its longest prefixes. The work is linear
regardless of skew.

Based on Bawa, Condie and Ganesan, "LSH forest" (2005), and Li and König, "b-bit minwise hashing"
(2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring

from daybook.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    sliding_reduce,
    to_binary_array,
)
from daybook.llm.kernels import Columns, map_slices, map_stream
from daybook.operators.components import find_component_roots
from daybook.sources.scratch import MaterializeFn

_ENTRY_SCHEMA = "label binary, sketch binary, node long"
_LOW_BITS = np.uint64(0x5555555555555555)
_PREFILTER_STDDEVS = 5.5


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters.

    Two sets with similarity ``s``, in regions of depth ``d``, are missed by every tree with
    probability ``(1 - s**d) ** trees``. With the defaults, this is below 1e-7 for s=0.8 and d=2.
    """

    trees: int = 16
    depth: int = 16
    region_size: int = 16
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.depth, self.region_size) < 1
            or self.trees * self.depth % 32
        ):
            raise ValueError(
                "sizes must be positive, and trees times depth a multiple of 32"
            )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute each set's MinHash signature with 16 bits per value; empty sets get all zeros."""
        n_permutations = self.trees * self.depth
        non_empty = np.diff(offsets) > 0
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 1 << 32, n_permutations, np.uint32
            )
            | 1
        )
        minhashes = np.zeros((len(non_empty), n_permutations), np.uint16)
        hashes = hashes.astype(np.uint32)
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(hashes)
        for column, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            minhashes[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return _matrix_to_binary(minhashes)

    def candidate_links(
        self, sets: DataFrame, threshold: float, materialize_fn: MaterializeFn
    ) -> DataFrame:
        """Return edges (``node``, ``neighbour``) that connect each set to all of its candidates.

        ``sets`` must have ``doc_id`` and ``signature`` columns. A candidate is pruned only if the
        similarity estimated from the full signatures is far below ``threshold``.
        """
        scan = partial(self._walk, threshold=threshold)
        schema = f"{_ENTRY_SCHEMA}, neighbour long"
        sort_keys = ["label", "node"]
        entries = map_slices(
            sets.select("doc_id", "signature"), self._entries, _ENTRY_SCHEMA
        )
        sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        first_pass = materialize_fn(map_stream(sorted_entries, scan, schema))
        # Rescan the few entries at both ends of each partition to find cross-partition edges.
        boundaries = first_pass.filter(col("neighbour").isNull()).drop("neighbour")
        boundaries_by_tree = boundaries.repartition(
            substring("label", 1, 2)
        ).sortWithinPartitions(*sort_keys)
        edges = first_pass.union(map_stream(boundaries_by_tree, scan, schema)).filter(
            col("neighbour").isNotNull()
        )
        return materialize_fn(edges.select("node", "neighbour").distinct())

    def _entries(self, sets: pa.RecordBatch) -> Columns:
        """Build one entry per set and tree: a label (tree id and values) and a 2-bit sketch."""
        minhashes = _binary_to_matrix(sets["signature"], np.uint16)
        tree_ids = np.tile(np.arange(self.trees, dtype=np.uint16), len(sets))
        bits = np.stack([minhashes >> 15, (minhashes >> 14) & 1], axis=2).reshape(
            len(sets), -1
        )
        return {
            "label": _matrix_to_binary(
                np.column_stack([tree_ids, minhashes.reshape(-1, self.depth)])
            ),
            "sketch": _matrix_to_binary(
                np.repeat(np.packbits(bits, axis=1), self.trees, axis=0)
            ),
            "node": np.repeat(sets["doc_id"].to_numpy(), self.trees),
        }

    def _walk(
        self, batches: Iterator[pa.RecordBatch], threshold: float
    ) -> Iterator[Columns]:
        """Yield the edges within a sorted partition, plus its boundary entries unchanged."""
        overlap, n_seen = [], 0
        for batch in batches:
            yield _batch_to_columns(batch[: max(0, self.region_size - n_seen)])
            entries = pa.concat_batches([*overlap, batch])
            n_seen = n_seen + len(batch)
            yield self._links(entries, threshold)
            overlap = [entries[-self.region_size :]]
        if n_seen > self.region_size:
            yield _batch_to_columns(overlap[0][self.region_size - n_seen :])

    def _links(self, entries: pa.RecordBatch, threshold: float) -> Columns:
        labels = _binary_to_matrix(entries["label"], np.uint16)
        sketches = _binary_to_matrix(entries["sketch"], np.uint64)
        # Longest common prefix (LCP) length of each label and the next; -1 at tree boundaries.
        lcp = (
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        )
        region = lengths_to_offsets(lcp < self._region_depths(lcp))
        lefts = [np.flatnonzero(lcp > 0)]
        lefts += [
            np.flatnonzero(region[:-n] == region[n:])
            for n in range(2, self.region_size)
        ]
        left = np.concatenate(lefts)
        right = np.concatenate(
            [indices + distance for distance, indices in enumerate(lefts, 1)]
        )

        diff_bits = sketches[left] ^ sketches[right]
        mismatches = np.bitwise_count(
            (diff_bits | (diff_bits >> np.uint64(1))) & _LOW_BITS
        ).sum(axis=1)
        is_similar = mismatches <= self._most_mismatches(threshold)
        nodes = entries["node"].to_numpy()
        roots = nodes[
            find_component_roots(len(nodes), left[is_similar], right[is_similar])
        ]
        return {"node": nodes[nodes != roots], "neighbour": roots[nodes != roots]}

    def _region_depths(self, lcp: np.ndarray) -> np.ndarray:
        """Per adjacent pair, return 1 + the longest prefix length shared by too many labels."""
        padded = np.pad(np.maximum(lcp, 0), self.region_size - 1)
        window_lcp = sliding_reduce(padded, self.region_size, np.minimum)
        return sliding_reduce(window_lcp, self.region_size, np.maximum) + 1

    def _most_mismatches(self, threshold: float) -> float:
        """Return a high-probability upper bound on sketch mismatches for sets at ``threshold``."""
        n_values = self.trees * self.depth
        prob = 0.75 * (1 - threshold)
        return (
            n_values * prob
            + _PREFILTER_STDDEVS * math.sqrt(n_values * prob * (1 - prob))
            + 1
        )


def _batch_to_columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.schema.names, batch.columns))


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _binary_to_matrix(strings: pa.Array, dtype: type) -> np.ndarray:
    return flatten_strings(strings, dtype)[0].reshape(len(strings), -1)

"""Greedy one-to-one assignment: scan pairs in order and accept those with both ids unmatched.

A sequential scan would put all of a key's pairs in one task. However, a pair that ranks first for
both of its ids is always accepted, so these pairs are accepted in parallel, which resolves most of
the input. The remaining pairs form groups with no ids in common. The leading pairs of each group,
up to a fixed limit, are scanned in order within a task. This completes most groups; in the others,
later pairs with a matched id are filtered out. The result is identical to a sequential scan.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from daybook.operators.components import connected_components
from daybook.operators.lookup import salted_join
from daybook.operators.ranking import first_per_key, add_row_numbers
from daybook.operators.shaping import stack
from daybook.sources.scratch import MaterializeFn, materialize, scratch_space

WALK_PAIRS = 200_000

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class GreedyAssignment:
    """An assignment of ``left`` ids to ``right`` ids within each ``key``.

    Pairs are processed in ascending ``order``, which must include both ids. No column may be null.
    """

    key: Sequence[str]
    left: str
    right: str
    order: Sequence[str]
    walk_pairs: int = WALK_PAIRS

    def accept(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` accepted by greedy matching."""
        with scratch_space(pairs.sparkSession) as materialize_fn:
            return materialize(
                stack(self._rounds(pairs, materialize_fn)).select(*pairs.columns)
            )

    def _rounds(
        self, pairs: DataFrame, materialize_fn: MaterializeFn
    ) -> Iterator[DataFrame]:
        candidates = materialize_fn(pairs.withColumn("_group", lit(0)))
        group_cols = [*self.key, "_group"]
        within_limit = col("_turn") <= self.walk_pairs
        while True:
            mutual_best = materialize_fn(self._first_at_both_ends(candidates))
            unmatched = self._still_free(candidates, mutual_best)
            ranked = add_row_numbers(
                unmatched, group_cols, self.order, "_turn", materialize_fn
            )
            scan_matches = materialize_fn(
                self._walk_groups(ranked.filter(within_limit))
            )
            yield from (mutual_best, scan_matches)
            remaining = ranked.filter(~within_limit).select(*pairs.columns)
            if remaining.isEmpty():
                return
            candidates = materialize_fn(
                self._split_into_groups(
                    materialize_fn(self._still_free(remaining, scan_matches)),
                    materialize_fn,
                )
            )

    def _first_at_both_ends(self, pairs: DataFrame) -> DataFrame:
        best_per_left = first_per_key(pairs, [*self.key, self.left], self.order)
        best_per_right = first_per_key(pairs, [*self.key, self.right], self.order)
        return best_per_left.join(
            best_per_right, [*self.key, self.left, self.right], "left_semi"
        )

    def _still_free(self, pairs: DataFrame, accepted: DataFrame) -> DataFrame:
        for id_col in (self.right, self.left):
            pairs = pairs.join(
                accepted.select(*self.key, id_col), [*self.key, id_col], "left_anti"
            )
        return pairs

    def _split_into_groups(
        self, pairs: DataFrame, materialize_fn: MaterializeFn
    ) -> DataFrame:
        """Group pairs by connected component. Hash collisions only merge groups, which is safe."""
        edges = pairs.withColumns(
            {
                "node": xxhash64(self.left),
                "neighbour": xxhash64(self.right, lit("right")),
            }
        )
        components = connected_components(edges, self.key, keep=materialize_fn)
        grouped = salted_join(
            edges, components, [*self.key, "node"], [self.right], salts=1
        )
        return grouped.select(*pairs.columns, col("component").alias("_group"))

    def _walk_groups(self, pairs: DataFrame) -> DataFrame:
        group_cols = [*self.key, "_group"]
        sorted_pairs = pairs.repartition(*group_cols).sortWithinPartitions(
            *group_cols, *self.order
        )
        match_partition = partial(_walk, names=(self.left, self.right, *group_cols))
        return sorted_pairs.mapInArrow(match_partition, pairs.schema)


def _walk(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Greedily match sorted pairs. ``names`` lists the left id, right id and group columns."""
    current_group = None
    used_left = set()
    used_right = set()
    for batch in batches:
        is_accepted = []
        for left, right, *group in zip(*(batch[name].to_pylist() for name in names)):
            if group != current_group:
                current_group = group
                used_left = set()
                used_right = set()
            is_accepted.append(left not in used_left and right not in used_right)
            if is_accepted[-1]:
                used_left.add(left)
                used_right.add(right)
        yield batch.filter(pa.array(is_accepted, pa.bool_()))

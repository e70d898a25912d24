"""Find connected components by exact Jaccard similarity within candidate groups.

Each group is hash-partitioned into blocks of bounded size. A task compares two blocks at a time
with a matrix product and returns one edge per document rather than all matching pairs. Every block
is first compared with block 0, which takes linear time and connects most of a large group of
near-duplicates.

For any edge still missing, the two sets must share one of their rarest items. Documents that share
none are pruned, including all those that have only boilerplate in common. The rest are regrouped
by those items, and those outside a group's largest component are compared with every other block.
No edge that changes a component is missed; the cost is proportional to the number of documents
outside the largest component times the size of their new group.

The prefix filter is based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from daybook.llm.arrays import (
    flatten_strings,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from daybook.llm.kernels import Columns, map_slices, map_stream
from daybook.operators.components import connected_components, find_component_roots
from daybook.operators.lookup import salted_join
from daybook.sources.scratch import MaterializeFn

BLOCK_ITEMS = 1 << 19
CHUNK_LINKS = 250_000

_BLOCK_SETS = 768
_STRIP_CELLS = 1 << 21
_NUM_COUNTERS = 1 << 18


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that comparisons at the boundary are exact."""
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold lies above 0 and at most at 1")
    return Fraction(threshold).limit_denominator(10_000)


def sorted_unique(items: np.ndarray) -> np.ndarray:
    """Return the distinct items in ascending order."""
    sorted_items = np.sort(items)
    return sorted_items[run_start_mask(sorted_items)]


def components_within_groups(
    members: DataFrame,
    threshold: float,
    keep: MaterializeFn,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Label each matched ``doc_id`` with a ``component_id``, the smallest id in its component.

    ``members`` has a ``group``, a ``doc_id`` and that document's ``items``: one or more distinct
    64-bit integers packed into a binary value. Two documents in the same group match when their
    Jaccard similarity is at least ``threshold``. A document may belong to several groups.
    """
    exact_threshold = as_fraction(threshold)
    block_load = greatest(length("items") / (8 * block_items), lit(1 / _BLOCK_SETS))
    members = keep(members.withColumn("load", least(block_load, lit(1.0))))
    groups = keep(members.groupBy("group").agg(ceil(F.sum("load")).alias("blocks")))

    block = _assign_block("blocks")
    last = col("blocks") - 1
    right_blocks = when(block == 0, sequence(least(lit(1), last), last)).otherwise(
        array(block)
    )
    assigned = _join_to_members(members, groups, ["group"]).withColumn(
        "right", explode(right_blocks)
    )
    edges = keep(_compare(assigned.withColumn("left", lit(0)), exact_threshold))

    large_groups = groups.filter(col("blocks") > 2).select("group")
    if not large_groups.isEmpty():
        pending = _join_to_members(members, large_groups, ["group"])
        pending = pending.join(_label_components(edges, keep), "doc_id", "left")
        labelled = keep(
            pending.withColumn("component", coalesce("component", "doc_id"))
        )
        block_pairs = _cross_component_block_pairs(
            _prefix_filter_candidates(labelled, exact_threshold, keep), keep
        )
        edges = keep(edges.union(_compare(block_pairs, exact_threshold)))

    labels = keep(_label_components(edges, keep))
    component_ids = labels.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return _join_to_members(labels, component_ids, ["component"]).drop("component")


def _prefix_filter_candidates(
    members: DataFrame, threshold: Fraction, keep: MaterializeFn
) -> DataFrame:
    """Select the members that may still match another component, and split them into smaller groups.

    Under any global item order, two matching sets share an item in their prefixes. That item is
    also in a shorter prefix of the smaller set, flagged by ``leads``. Rare items are sorted first
    to minimize prefix overlap.
    """
    item_counts = members.sparkSession.sparkContext.broadcast(
        _approx_item_counts(members)
    )

    def extract_prefixes(batch: pa.RecordBatch) -> Columns:
        items, offsets = flatten_strings(batch["items"], np.int64)
        sizes = np.diff(offsets)
        row = segment_ids(sizes)
        position = concat_ranges(0, sizes)
        items = items[
            np.lexsort((items, item_counts.value[items % _NUM_COUNTERS], row))
        ]

        def prefix_mask(overlap: Fraction) -> np.ndarray:
            return (sizes[row] - position) * overlap.denominator >= sizes[
                row
            ] * overlap.numerator

        in_prefix = prefix_mask(threshold)
        id_columns = {
            name: batch[name].take(row[in_prefix])
            for name in ("group", "doc_id", "component")
        }
        in_short_prefix = prefix_mask(2 * threshold / (1 + threshold))
        return {
            **id_columns,
            "item": items[in_prefix],
            "leads": in_short_prefix[in_prefix],
        }

    schema = "group long, doc_id long, component long, item long, leads boolean"
    entries = keep(map_slices(members, extract_prefixes, schema))
    item_counts.destroy()
    is_candidate = (F.min("component") < F.max("component")) & bool_or("leads")
    items = entries.groupBy("group", "item").agg(
        when(is_candidate, F.min("doc_id")).alias("first")
    )
    edges = keep(
        _join_to_members(entries, items.dropna(), ["group", "item"])
        .groupBy("doc_id", "first")
        .agg(bool_or("leads").alias("leads"))
    )
    groups = _label_components(
        edges.selectExpr("doc_id AS node", "first AS neighbour"), keep
    )
    prefix_flags = edges.groupBy("doc_id").agg(bool_or("leads").alias("leads"))
    regrouped = groups.withColumnRenamed("component", "group").join(
        prefix_flags, "doc_id"
    )
    return keep(members.drop("group").join(regrouped, "doc_id"))


def _approx_item_counts(members: DataFrame) -> np.ndarray:
    """Approximate item frequencies with a fixed number of counters, indexed by an item's low bits."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in batches:
            np.add.at(
                totals, flatten_strings(batch["items"], np.int64)[0] % _NUM_COUNTERS, 1
            )
        yield {"counter": np.flatnonzero(totals), "count": totals[totals > 0]}

    partial_counts = map_stream(
        members.select("items"), count_partition, "counter int, count long"
    )
    counters, totals = partial_counts.groupBy("counter").sum("count").toArrow().columns
    return np.bincount(counters.to_numpy(), totals.to_numpy(), _NUM_COUNTERS)


def _cross_component_block_pairs(members: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Partition each category of member into blocks, and pair the categories that can add an edge.

    A pair needs at least one side outside the group's largest component and one with ``leads`` set.
    """
    component_loads = members.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    largest = max_by("component", struct("load", "component")).alias("core")
    classified = _join_to_members(
        members, keep(component_loads.groupBy("group").agg(largest)), ["group"]
    )
    classified = classified.withColumn("is_outside", col("component") != col("core"))
    category_key = ["group", "is_outside", "leads"]
    cumulative_blocks = F.sum("blocks").over(
        Window.partitionBy("group").orderBy(*category_key[1:])
    )
    categories = keep(
        classified.groupBy(category_key)
        .agg(ceil(F.sum("load")).alias("blocks"))
        .withColumn("start", cumulative_blocks - col("blocks"))
    )
    # A group has at most four categories, so this self-join stays small.
    partner_ranges = (
        categories.alias("own")
        .join(categories.alias("other"), "group")
        .filter("(own.is_outside OR other.is_outside) AND (own.leads OR other.leads)")
        .selectExpr(
            "own.*", "other.start AS first", "other.start + other.blocks - 1 AS last"
        )
    )
    block = col("start") + _assign_block("blocks")
    return (
        _join_to_members(classified, partner_ranges, category_key)
        .withColumn("partner", explode(sequence("first", "last")))
        .withColumns(
            {"left": least(block, "partner"), "right": greatest(block, "partner")}
        )
    )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(num_blocks_col))


def _join_to_members(
    members: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    return salted_join(members, lookup, key, ["doc_id"], "inner", salts=1)


def _label_components(edges: DataFrame, keep: MaterializeFn) -> DataFrame:
    labels = connected_components(edges, chunk_edges=CHUNK_LINKS, keep=keep)
    return labels.withColumnRenamed("node", "doc_id")


def _compare(placed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges connecting similar documents in each (``left``, ``right``) block pair of a group."""

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        items, offsets = flatten_strings(
            block_pair["items"].combine_chunks(), np.uint64
        )
        sizes = np.diff(offsets)
        # intersection / (a + b - intersection) >= n / d, rearranged to avoid division.
        overlap = _intersection_sizes(items, sizes) * (
            threshold.numerator + threshold.denominator
        )
        adjacency = np.triu(
            overlap >= threshold.numerator * np.add.outer(sizes, sizes), 1
        )
        nodes = block_pair["doc_id"].to_numpy()
        roots = nodes[find_component_roots(len(nodes), *np.nonzero(adjacency))]
        return pa.table({"node": nodes, "neighbour": roots}).filter(nodes != roots)

    block_pairs = placed.select(
        "group", "left", "right", col("doc_id").cast("long"), "items"
    )
    grouped = block_pairs.groupBy("group", "left", "right")
    return grouped.applyInArrow(compare_block_pair, "node long, neighbour long")


def _intersection_sizes(items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal values are not meaningful."""
    item_ids = pa.array(items).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(item_ids) > 1
    row = segment_ids(sizes)[is_shared[item_ids]]
    column = (np.cumsum(is_shared) - 1)[item_ids[is_shared[item_ids]]]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    num_columns = int(is_shared.sum())
    width = _STRIP_CELLS // len(sizes)
    for start in range(0, num_columns, width):
        in_strip = (column >= start) & (column < start + width)
        strip = np.zeros((len(sizes), min(width, num_columns - start)), np.float32)
        strip[row[in_strip], column[in_strip] - start] = 1
        intersections += (strip @ strip.T).astype(np.int32)
    return intersections

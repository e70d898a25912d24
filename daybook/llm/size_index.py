"""A size-partitioned inverted index that finds Jaccard candidates with no false negatives.

Within each partition, a set's items are hashed into bins, and each bin's contents form a signature
called a *bundle*. An item present in only one of two sets changes at most one bundle, so similar
sets must share a known number of bundles, while sets with little overlap share none. Only a set's
rarest bundles are indexed, and the set is pruned if too few of its bundles occur in other sets.

Each entry stores an id and a 64-bit hash rather than a set, so the index is linear in the set sizes.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins" (2015).
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    log,
    row_number,
)

from daybook.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    hash_pairs,
    segment_ids,
)
from daybook.llm.kernels import Columns, map_slices
from daybook.operators.lookup import salted_join
from daybook.operators.merging import narrow_to_keys
from daybook.sources.scratch import MaterializeFn

# Below this similarity, matching sets may differ in every bin, so each item is its own bundle.
_MIN_BUNDLING_SIMILARITY = Fraction(7, 10)
_BINS_PER_DIFFERENCE = 4 / 3
_SPARE_BINS = 8


def partition_for_size(size: Column, threshold: Fraction) -> Column:
    """Map a set size to a partition. Sets that meet ``threshold`` are at most one partition apart."""
    log_growth = math.log(1 / threshold) + 1e-9
    return floor(log(greatest(size, lit(1))) / log_growth)


def candidate_links(
    sets: DataFrame, threshold: Fraction, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges that connect any two sets that meet ``threshold``.

    ``sets`` has a unique ``node`` and its ``items``: one or more distinct 64-bit hashes packed into
    a binary value. Nodes in a posting list are linked to its smallest node rather than pairwise.
    """
    entries = materialize_fn(
        _prefix_filter_entries(build_index_entries(sets, threshold), materialize_fn)
    )
    posting_lists = (
        entries.groupBy("bundle")
        .agg(
            F.min("node").alias("neighbour"),
            (bool_or("is_home") & (count("*") > 1)).alias("may_match"),
        )
        .filter("may_match")
    )
    edges = salted_join(entries, posting_lists, ["bundle"], ["node"], "inner", salts=1)
    return edges.filter("node != neighbour").select("node", "neighbour").distinct()


def build_index_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return every ``bundle`` of each ``node``, for its home partition and the next larger one.

    ``needed`` is the minimum number of a node's bundles in that partition that a match must share.
    """
    home_partition = partition_for_size(length("items") / 8, threshold)
    max_size = F.pow(float(1 / threshold), col("partition") + 1)
    num_bins = (
        ceil(max_size * float(1 / threshold - 1) * _BINS_PER_DIFFERENCE) + _SPARE_BINS
    )
    partitioned_sets = (
        sets.select("node", "items", explode(lit([True, False])).alias("is_home"))
        .withColumn("partition", home_partition + (~col("is_home")).cast("long"))
        .withColumn("bins", num_bins)
    )
    schema = "bundle long, node long, is_home boolean, needed int"
    return map_slices(
        partitioned_sets, partial(_compute_bundles, threshold=threshold), schema
    )


def _prefix_filter_entries(
    entries: DataFrame, materialize_fn: MaterializeFn
) -> DataFrame:
    """Filter to the entries that could be the rarest bundle a set shares with one of its matches.

    A match shares at least ``needed`` bundles, so the rarest is not among the set's ``needed - 1``
    most frequent. Most bundles occur only once and are filtered out before the join.
    """
    repeated_bundles = materialize_fn(
        entries.groupBy("bundle").count().filter(col("count") > 1)
    )
    candidate_entries = narrow_to_keys(entries, repeated_bundles, ["bundle"])
    frequency_window = Window.partitionBy("node", "is_home").orderBy(
        desc("count"), "bundle"
    )
    return (
        salted_join(
            candidate_entries, repeated_bundles, ["bundle"], ["node"], "inner", salts=1
        )
        .withColumn("place", row_number().over(frequency_window))
        .filter("place >= needed")
        .select("bundle", "node", "is_home")
    )


def _compute_bundles(sets: pa.RecordBatch, threshold: Fraction) -> Columns:
    items, offsets = flatten_strings(sets["items"], np.uint64)
    sizes = np.diff(offsets)
    distance_numerator = threshold.denominator - threshold.numerator
    if threshold >= _MIN_BUNDLING_SIMILARITY:
        row, signatures = _sum_nonempty_bins(
            items, segment_ids(sizes), sets["bins"].to_numpy()
        )
        max_mismatches = sizes * distance_numerator // threshold.numerator
    else:
        row, signatures = segment_ids(sizes), items
        max_mismatches = sizes * distance_numerator // threshold.denominator
    min_overlap = np.bincount(row, minlength=len(sizes)) - max_mismatches
    # Sets with so few non-empty bins that all of them could mismatch share an empty fallback bundle.
    fallback_rows = np.flatnonzero(min_overlap < 1)
    row = np.append(row, fallback_rows)
    signatures = np.append(signatures, np.zeros(len(fallback_rows), np.uint64))
    partition = sets["partition"].to_numpy().astype(np.uint64)
    return {
        "bundle": hash_pairs(signatures, partition[row]).view(np.int64),
        "node": sets["node"].take(row),
        "is_home": sets["is_home"].take(row),
        "needed": min_overlap[row],
    }


def _sum_nonempty_bins(
    items: np.ndarray, row: np.ndarray, num_bins: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index and item sum of each non-empty bin. Sums wrap on overflow."""
    bin_idx = lengths_to_offsets(num_bins)[row] + (
        items % num_bins.astype(np.uint64)[row]
    ).astype(np.int64)
    totals = np.zeros(num_bins.sum(), np.uint64)
    np.add.at(totals, bin_idx, items)
    nonempty_bins = np.flatnonzero(np.bincount(bin_idx))
    return segment_ids(num_bins)[nonempty_bins], totals[nonempty_bins]

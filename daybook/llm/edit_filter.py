"""Blocked Bloom filters over a vocabulary, sharded by word length, for pruning candidate edits.

A word's key is a hash of the position-weighted sum of its code points. The key of a deletion or
substitution can therefore be derived from the original sum without building the edited string.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    hash_pairs,
    segment_ids,
    concat_ranges,
    run_start_mask,
)

# A block is half a cache line, and a word sets two bits in each of its 64-bit lanes. At this load,
# the false positive rate is about 1 in 700.
LANES = 4
BLOCK_BYTES = 8 * LANES
WORDS_PER_BLOCK = 16

_ONE = np.uint64(1)
_HALF = np.uint64(32)
_BIT = np.uint64(63)


class CodePointWords(NamedTuple):
    """Words stored as a flat array of code ``points`` plus per-word ``lengths``."""

    points: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> CodePointWords:
        """Decode an Arrow string array into code points."""
        points = np.frombuffer(
            flatten_strings(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return cls(
            points.astype(np.uint64), pc.utf8_length(words).to_numpy().astype(np.int64)
        )

    def running_sums(self, shift: int = 0) -> np.ndarray:
        """Return position-weighted prefix sums with a leading 0; positions start at ``shift``."""
        weighted = self.points * _position_weights(concat_ranges(shift, self.lengths))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])

    def keys(self) -> np.ndarray:
        """Return the hash key of each word."""
        return _key(
            np.diff(self.running_sums()[lengths_to_offsets(self.lengths)]), self.lengths
        )


class FilterShards(NamedTuple):
    """Distinct word ``lengths`` and the block offsets (``bounds``) of their filter shards."""

    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def sized_for(cls, lengths: np.ndarray, counts: np.ndarray) -> FilterShards:
        """Size one shard per length to hold ``counts`` words. ``lengths`` must be ascending."""
        return cls(lengths, lengths_to_offsets(-(-counts // WORDS_PER_BLOCK)))

    def spans(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each length's first block and block count; the count is 0 for unseen lengths."""
        first, end = (
            np.searchsorted(self.lengths, lengths, side) for side in ("left", "right")
        )
        return self.bounds[first], self.bounds[end] - self.bounds[first]

    def lengths_in(self, blocks: range) -> tuple[int, int]:
        """Return the minimum and maximum word lengths whose shards overlap ``blocks``."""
        shards = np.searchsorted(self.bounds, [blocks[0], blocks[-1]], "right") - 1
        return tuple(self.lengths[shards].tolist())


def block_indices(keys: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Map each key to one of the ``count`` blocks starting at ``first``."""
    high_bits = hash_pairs(keys, _ONE) >> _HALF
    return first + (high_bits * count.view(np.uint64) >> _HALF).view(np.int64)


def lane_masks(keys: np.ndarray, lane: int) -> np.ndarray:
    """Return each key's bit mask for one lane of its block."""
    lane_hashes = keys >> np.uint64(12 * lane)
    return _ONE << (lane_hashes & _BIT) | _ONE << (lane_hashes >> np.uint64(6) & _BIT)


class BloomFilter(NamedTuple):
    """A range of filter blocks beginning at ``start``. Keys that map outside it are rejected."""

    shards: FilterShards
    start: int
    lanes: np.ndarray

    def passing(
        self, keys: np.ndarray, first: np.ndarray, count: np.ndarray
    ) -> np.ndarray:
        """Return the indices of keys that may be in the vocabulary, given their shard spans."""
        blocks = block_indices(keys, first, count) - self.start
        indices = np.flatnonzero(
            (count > 0) & (blocks >= 0) & (blocks < len(self.lanes))
        )
        for lane in range(LANES):
            masks = lane_masks(keys[indices], lane)
            indices = indices[self.lanes[blocks[indices], lane] & masks == masks]
        return indices


def generate_candidate_edits(
    words: CodePointWords, alphabet: np.ndarray, bloom_filter: BloomFilter
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the word indices, edit positions and resulting keys of edits that pass the filter.

    Each pair only needs to be found in one direction, so insertions are skipped in favour of
    deletions, and a character is only substituted with greater characters from ``alphabet``.
    """
    word_idx = segment_ids(words.lengths)
    position = concat_ranges(0, words.lengths)
    offsets = lengths_to_offsets(words.lengths)
    start = offsets[word_idx]
    end = offsets[word_idx + 1]
    length = words.lengths[word_idx]
    sums = words.running_sums()
    shifted_sums = words.running_sums(shift=-1)

    deletion_keys = _key(
        sums[:-1] - sums[start] + shifted_sums[end] - shifted_sums[1:], length - 1
    )
    hits = bloom_filter.passing(deletion_keys, *bloom_filter.shards.spans(length - 1))
    # Deduplicate: deleting any character in a run of identical characters gives the same word.
    hits = hits[(run_start_mask(words.points) | (position == 0))[hits]]
    yield word_idx[hits], position[hits], deletion_keys[hits]

    order = np.argsort(words.points, kind="stable")
    points = words.points[order]
    weights = _position_weights(position[order])
    length = length[order]
    partial_sums = (sums[end] - sums[start])[order] - points * weights
    first, count = bloom_filter.shards.spans(length)
    for char, smaller in zip(alphabet, map(slice, np.searchsorted(points, alphabet))):
        substitution_keys = _key(
            partial_sums[smaller] + char * weights[smaller], length[smaller]
        )
        hits = bloom_filter.passing(substitution_keys, first[smaller], count[smaller])
        yield word_idx[order[hits]], position[order[hits]], substitution_keys[hits]


def _position_weights(positions: np.ndarray) -> np.ndarray:
    return hash_pairs(hash_pairs(positions.view(np.uint64), _ONE), _ONE) | _ONE


def _key(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return hash_pairs(sums, lengths.view(np.uint64))

"""Split text into words on ASCII whitespace and compute corpus word counts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    length,
    lit,
    regexp_count,
    regexp_replace,
    trim,
)

from daybook.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    hash_pairs,
    to_binary_array,
)
from daybook.llm.kernels import Columns, map_stream

_MAX_BUFFERED_WORDS_PER_TASK = 500_000
_MAX_FREQUENT_WORD_BYTES = 64


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.vocabulary))[self.ids]

    def places_in(self, word_list: pa.Array) -> np.ndarray:
        """Return the index of each word in ``word_list``, or -1 if it is absent."""
        indices = pc.index_in(
            self.vocabulary, value_set=word_list.cast(pa.large_binary())
        )
        return indices.fill_null(-1).to_numpy()[self.ids]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_word_offsets(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word."""
    in_word = np.concatenate([[False], ~is_space(data), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Split each text into words, treating nulls as empty. ``fold_case`` lowercases ASCII only."""
    data, text_offsets = flatten_strings(pc.ascii_lower(texts) if fold_case else texts)
    starts, ends = find_word_offsets(data, text_offsets)
    words = to_binary_array(
        data[~is_space(data)], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        np.searchsorted(starts, text_offsets),
        words.indices.to_numpy(),
        words.dictionary,
    )


def compute_word_fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a fast fingerprint of each word and the offsets delimiting each text's words.

    Only a word's length and its first and last eight bytes are hashed. Different fingerprints imply
    different words, but equal fingerprints do not imply equal words.
    """
    data, text_offsets = flatten_strings(texts)
    starts, ends = find_word_offsets(data, text_offsets)
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = (ends - starts).astype(np.uint64)
    word_mask = ~np.uint64(0) >> (64 - 8 * np.minimum(lengths, 8))
    prefix = byte_windows[starts] & word_mask
    suffix = byte_windows[np.maximum(ends - 8, starts)] & word_mask
    return hash_pairs(prefix, suffix + lengths), np.searchsorted(starts, text_offsets)


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return trim(regexp_replace(coalesce(text, lit("")), whitespace_pattern, " "))


def count_words(docs: DataFrame, fold_case: bool = False) -> DataFrame:
    """Count words in the ``text`` column, returning ``word`` (UTF-8 bytes) and ``occurrences``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocabularies, counts = [], []
        for batch in batches:
            words = split_words(batch["text"], fold_case)
            vocabularies.append(words.vocabulary)
            counts.append(np.bincount(words.ids))
            if sum(map(len, vocabularies)) >= _MAX_BUFFERED_WORDS_PER_TASK:
                yield _sum_word_counts(vocabularies, counts)
                vocabularies, counts = [], []
        if vocabularies:
            yield _sum_word_counts(vocabularies, counts)

    partial_counts = map_stream(
        docs.select("text"), count_partition, "word binary, occurrences long"
    )
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the top rows of :func:`count_words`, skipping words over 64 bytes to bound size."""
    short_words = counts.filter(length("word") <= _MAX_FREQUENT_WORD_BYTES)
    return short_words.orderBy(desc("occurrences"), "word").limit(limit).toArrow()


def _sum_word_counts(vocabularies: list[pa.Array], counts: list[np.ndarray]) -> Columns:
    words = pa.concat_arrays(vocabularies).dictionary_encode()
    totals = np.bincount(words.indices.to_numpy(), np.concatenate(counts))
    return {"word": words.dictionary, "occurrences": totals.astype(np.int64)}

"""Remove passages duplicated from earlier documents, using super-k-mer partitioning.

A *window* is a fixed number of consecutive words, and its *minimiser* is the minimum hash of the
short n-grams it contains. Identical windows have the same minimiser, and adjacent windows usually
do too. Each run of windows sharing a minimiser (a *super-k-mer*) is shuffled to that minimiser's
bucket as one packed string. This shuffles each word about three times, versus fifty for individual
windows. Within a bucket, windows are sorted and matches are verified word by word.

Most documents share no passages, so their text does not need to be shuffled. A prefilter pass
shuffles only *landmarks*: minimisers over n-grams one third of a window long, which rarely match by
chance. Identical windows have the same landmark, so a document with no shared landmark can be
neither a duplicate nor an original and is excluded from bucketing.

A passage shared by a third of the corpus produces a heavily skewed bucket. Buckets are therefore
range-partitioned by minimiser and document, and read in bounded slices. A bucket at a slice
boundary may continue in another slice, so each slice emits only its earliest occurrence of each
window in that bucket, and a regular aggregation resolves duplicates across slices.

Windows that only partly overlap such a passage differ between documents, so in that bucket they
would all reach the aggregation. To avoid this, frequent n-grams rank last regardless of hash: a
window with any rare n-gram goes to a small bucket, leaving the skewed buckets with duplicates.
The ranking affects only bucket assignment, never the result.

Based on Li et al., "Memory efficient minimum substring partitioning" (2013), and Deorowicz et al.,
"KMC 2" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, struct

from daybook.llm.arrays import (
    lengths_to_offsets,
    extract_binary_slices,
    flatten_strings,
    hash_pairs,
    segment_ids,
    concat_ranges,
    run_start_mask,
    sliding_reduce,
    segment_sums,
    to_binary_array,
)
from daybook.llm.kernels import Columns, map_slices, map_stream, with_computed_columns
from daybook.llm.words import (
    Words,
    count_words,
    get_top_words,
    split_words,
    word_count,
    find_word_offsets,
    compute_word_fingerprints,
)
from daybook.operators.lookup import salted_join
from daybook.operators.merging import narrow_to_keys, split_by_bloom_filter
from daybook.operators.shaping import make_unique_column_name
from daybook.sources.scratch import MaterializeFn, materialize, scratch_space

WINDOW_WORDS = 50
MINIMISER_WORDS = 5
BUCKET_SLICE_BYTES = 2 << 20

_CODEBOOK_SIZE = 1 << 16
_MAX_WINDOWS_PER_STRING = 4096
_MAX_COMMON_PHRASES = 1 << 18
_MAX_COMMON_PHRASES_PER_SLICE = 1 << 13
_RANK_SLOTS = 1 << 22
_RANK_BITS = 6
_DOCUMENT_KEY_SCHEMA = "doc_id long, text_hash int"
_EMPTY_BINARY = pa.scalar(b"", pa.large_binary())
_SPACE = pa.scalar(b" ", pa.large_binary())


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, slice_bytes: int = BUCKET_SLICE_BYTES
) -> DataFrame:
    """Remove from ``text`` every window that also occurs in a document with a smaller ``doc_id``.

    Duplicates are detected on the original input, before any removal. Each word is removed with
    its trailing whitespace, and all other bytes are preserved. Every row is returned with
    ``n_words`` (before removal) and ``n_removed``, overwriting existing columns of those names.

    Null, empty and short texts are unchanged. Rows with a null ``doc_id`` are also unchanged and
    never count as originals. Rows with the same ``doc_id`` are not deduplicated against each other.
    """
    spans_col = make_unique_column_name(docs, "spans")
    repeated_spans = find_repeated_spans(docs, window, slice_bytes)
    spans_by_doc = repeated_spans.groupBy("doc_id", "text_hash").agg(
        collect_set(struct("start", "length")).alias(spans_col)
    )
    # Most documents have no repeated spans and can skip both the join and the Python UDF.
    affected_ids = repeated_spans.select(
        col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    candidate_docs, unaffected_docs = split_by_bloom_filter(
        docs, affected_ids, ["doc_id"]
    )
    join_condition = (docs["doc_id"] == spans_by_doc["doc_id"]) & (
        F.hash(docs["text"]) == spans_by_doc["text_hash"]
    )
    docs_with_spans = candidate_docs.join(spans_by_doc, join_condition, "left").select(
        docs["*"], spans_by_doc[spans_col]
    )
    deduplicated = with_computed_columns(
        docs_with_spans,
        {"text": "text", "spans": spans_col},
        _remove_spans,
        "text string, n_words long, n_removed long",
        drop=[spans_col],
    )
    count_cols = {"n_words": word_count(col("text")), "n_removed": lit(0).cast("long")}
    return deduplicated.unionByName(unaffected_docs.withColumns(count_cols))


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, slice_bytes: int = BUCKET_SLICE_BYTES
) -> DataFrame:
    """Find spans (``start`` and ``length``, in words) that also occur in an earlier document.

    Spans may overlap. ``text_hash`` distinguishes different texts with the same ``doc_id``.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    texts = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", F.hash("text").alias("text_hash"), "text"
    )
    span_schema = f"{_DOCUMENT_KEY_SCHEMA}, start int, length int, packed binary"
    sort_keys = ["minimiser", "doc_id", "start"]
    with scratch_space(spark) as checkpoint:
        texts = narrow_to_keys(
            texts, _find_candidate_doc_ids(texts, window, checkpoint), ["doc_id"]
        )
        top_words = get_top_words(count_words(texts), _CODEBOOK_SIZE - 1)[
            "word"
        ].combine_chunks()
        codebook = spark.sparkContext.broadcast(top_words)
        ranks = spark.sparkContext.broadcast(_phrase_ranks(texts, window))
        super_kmers = map_slices(
            texts,
            lambda batch: _super_kmers(batch, codebook.value, window, ranks.value),
            f"minimiser long, {span_schema}",
        )
        buckets = super_kmers.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        spans = checkpoint(
            map_stream(
                buckets,
                partial(_find_duplicate_windows, window=window),
                span_schema,
                slice_bytes,
            )
        )
        unresolved = spans.filter(col("packed").isNotNull())
        originals = unresolved.groupBy("packed").agg(F.min("doc_id").alias("original"))
        with_originals = salted_join(
            unresolved, originals, ["packed"], ["doc_id"], "inner", salts=1
        )
        cross_slice_duplicates = with_originals.filter(
            col("doc_id") > col("original")
        ).drop("packed", "original")
        return materialize(
            spans.filter(col("packed").isNull())
            .drop("packed")
            .union(cross_slice_duplicates)
        )


def _find_candidate_doc_ids(
    texts: DataFrame, window: int, keep: MaterializeFn
) -> DataFrame:
    """Return the ``doc_id`` of every document that may share a window with another."""
    landmarks = map_slices(
        texts.select("doc_id", "text"),
        partial(_compute_landmarks, window=window),
        "doc_id long, landmark long",
    )
    with scratch_space(texts.sparkSession) as temp_checkpoint:
        landmarks = temp_checkpoint(landmarks)
        is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
        shared_landmarks = (
            landmarks.groupBy("landmark")
            .agg(is_shared)
            .filter("is_shared")
            .select("landmark")
        )
        candidates = salted_join(
            landmarks, shared_landmarks, ["landmark"], ["doc_id"], "left_semi", salts=1
        )
        doc_id = col("doc_id").cast(texts.schema["doc_id"].dataType)
        return keep(candidates.select(doc_id).distinct())


def _compute_landmarks(docs: pa.RecordBatch, window: int) -> Columns:
    fingerprints, offsets = compute_word_fingerprints(docs["text"])
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    ngram_size = max(window // 3, 1)
    min_hashes = sliding_reduce(
        sliding_reduce(fingerprints, ngram_size, hash_pairs),
        window - ngram_size + 1,
        np.minimum,
    )
    row = segment_ids(window_counts)
    landmark = min_hashes[concat_ranges(offsets[:-1], window_counts)]
    is_run_start = run_start_mask(landmark) | run_start_mask(row)
    return {
        "doc_id": docs["doc_id"].take(row[is_run_start]),
        "landmark": landmark[is_run_start].view(np.int64),
    }


def _phrase_ranks(texts: DataFrame, window: int) -> np.ndarray:
    """Build a rank lookup table by n-gram hash: 0 if rare, otherwise floor(log2(count))."""
    partial_counts = map_slices(
        texts.select("text"),
        partial(_frequent_phrases, window=window),
        "slot int, occurrences long",
    )
    counts = partial_counts.groupBy("slot").agg(
        F.sum("occurrences").alias("occurrences")
    )
    top_slots = (
        counts.orderBy(desc("occurrences"), "slot").limit(_MAX_COMMON_PHRASES).toArrow()
    )
    ranks = np.zeros(_RANK_SLOTS, np.uint8)
    ranks[top_slots["slot"].to_numpy()] = np.log2(top_slots["occurrences"].to_numpy())
    return ranks


def _frequent_phrases(docs: pa.RecordBatch, window: int) -> Columns:
    """Count the top repeated n-grams in a slice. Any that causes skew repeats in many slices."""
    ngram_hashes = _phrase_hashes(split_words(docs["text"]), window)
    ngram_hashes, counts = np.unique(ngram_hashes, return_counts=True)
    repeated_indices = np.flatnonzero(counts > 1)
    top_indices = repeated_indices[
        np.argsort(-counts[repeated_indices], kind="stable")[
            :_MAX_COMMON_PHRASES_PER_SLICE
        ]
    ]
    return {
        "slot": ngram_hashes[top_indices] % _RANK_SLOTS,
        "occurrences": counts[top_indices],
    }


def _phrase_hashes(words: Words, window: int) -> np.ndarray:
    return sliding_reduce(words.hashes(), min(MINIMISER_WORDS, window), hash_pairs)


class _EncodedWords(NamedTuple):
    """Words as two-byte codes. Code 0 means the next out-of-vocabulary (OOV) word in ``spelled``."""

    codes: np.ndarray
    spelled: pa.DictionaryArray

    def pack(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Serialize each span as its codes followed by its space-terminated OOV words."""
        delimited_words = pc.binary_join_element_wise(
            self.spelled.dictionary_decode(), _EMPTY_BINARY, _SPACE
        )
        oov_bytes, oov_offsets = flatten_strings(delimited_words)
        byte_offsets = oov_offsets[lengths_to_offsets(self.codes == 0)]
        byte_starts = byte_offsets[starts]
        byte_ends = byte_offsets[starts + lengths]
        sections = extract_binary_slices(
            self.codes, starts, lengths
        ), extract_binary_slices(oov_bytes, byte_starts, byte_ends - byte_starts)
        return pc.binary_join_element_wise(*sections, _EMPTY_BINARY)

    def ids(self) -> np.ndarray:
        """Return integer IDs that are equal if and only if the words are equal."""
        ids = self.codes.astype(np.uint32)
        ids[self.codes == 0] = _CODEBOOK_SIZE + self.spelled.indices.to_numpy()
        return ids


def _unpack(packed: pa.Array, lengths: np.ndarray) -> _EncodedWords:
    data, offsets = flatten_strings(packed)
    section_sizes = np.column_stack(
        [2 * lengths, np.diff(offsets) - 2 * lengths]
    ).ravel()
    is_code = np.repeat(np.tile([True, False], len(lengths)), section_sizes)
    oov_bytes = data[~is_code]
    words = split_words(to_binary_array(oov_bytes, np.array([0, len(oov_bytes)])))
    oov_words = pa.DictionaryArray.from_arrays(words.ids, words.vocabulary)
    return _EncodedWords(data[is_code].view("<u2"), oov_words)


def _super_kmers(
    docs: pa.RecordBatch,
    codebook: pa.Array,
    window: int,
    ranks: np.ndarray | None = None,
) -> Columns:
    words = split_words(docs["text"])
    window_counts = np.maximum(words.counts() - window + 1, 0)
    row = segment_ids(window_counts)
    start = concat_ranges(0, window_counts)
    window_starts = words.bounds[row] + start
    ngram_size = min(MINIMISER_WORDS, window)
    ngram_hashes = _phrase_hashes(words, window)
    if ranks is not None:
        rank = ranks[ngram_hashes % _RANK_SLOTS].astype(np.uint64)
        ngram_hashes = (rank << (64 - _RANK_BITS)) | (ngram_hashes >> _RANK_BITS)
    minimiser = sliding_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)[
        window_starts
    ]
    run_starts = np.flatnonzero(
        run_start_mask(minimiser) | (start % _MAX_WINDOWS_PER_STRING == 0)
    )
    lengths = np.diff(run_starts, append=len(minimiser)) + window - 1

    codes = (words.places_in(codebook) + 1).astype("<u2")
    oov_words = pa.DictionaryArray.from_arrays(words.ids[codes == 0], words.vocabulary)
    return {
        **_span_columns(docs, row[run_starts], start[run_starts], lengths),
        "minimiser": minimiser[run_starts].view(np.int64),
        "packed": _EncodedWords(codes, oov_words).pack(
            window_starts[run_starts], lengths
        ),
    }


def _find_duplicate_windows(
    parts: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Yield duplicate spans, plus unresolved boundary windows with their ``packed`` words."""
    for batch in parts:
        super_kmers, is_boundary = _drop_single_document_buckets(batch)
        lengths = super_kmers["length"].to_numpy().astype(np.int64)
        words = _unpack(super_kmers["packed"], lengths)
        row = segment_ids(lengths - window + 1)
        offset = concat_ranges(0, lengths - window + 1)
        window_starts = lengths_to_offsets(lengths)[row] + offset
        start = super_kmers["start"].to_numpy()[row] + offset
        doc_id = super_kmers["doc_id"].to_numpy()[row]
        is_duplicate = (
            doc_id > doc_id[_first_equal_window(words.ids(), window_starts, window)]
        )

        run_starts = np.flatnonzero(run_start_mask(is_duplicate) | (offset == 0))
        span_lengths = (np.diff(run_starts, append=len(row)) + window - 1)[
            is_duplicate[run_starts]
        ]
        run_starts = run_starts[is_duplicate[run_starts]]
        yield _span_columns(
            super_kmers, row[run_starts], start[run_starts], span_lengths
        )

        unresolved = np.flatnonzero(is_boundary[row] & ~is_duplicate)
        for chunk in np.array_split(
            unresolved, 1 + len(unresolved) * window // len(words.codes)
        ):
            window_lengths = np.full(len(chunk), window)
            packed = words.pack(window_starts[chunk], window_lengths)
            yield {
                **_span_columns(super_kmers, row[chunk], start[chunk], window_lengths),
                "packed": packed,
            }


def _drop_single_document_buckets(
    super_kmers: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Drop single-document buckets unless they are at a slice boundary.

    Returns the remaining rows and a mask marking those in boundary buckets.
    """
    doc_id = super_kmers["doc_id"].to_numpy()
    bucket_starts = np.flatnonzero(run_start_mask(super_kmers["minimiser"].to_numpy()))
    sizes = np.diff(bucket_starts, append=len(super_kmers))
    is_boundary = (bucket_starts == 0) | (bucket_starts == bucket_starts[-1])
    is_candidate = np.repeat(
        is_boundary | (doc_id[bucket_starts] != doc_id[bucket_starts + sizes - 1]),
        sizes,
    )
    return super_kmers.filter(is_candidate), np.repeat(is_boundary, sizes)[is_candidate]


def _first_equal_window(ids: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return the index of each window's first occurrence.

    Windows are sorted by hash, then compared word by word with the first window in their run.
    Those that differ are hash collisions and are retried in the next iteration.
    """
    hashes = sliding_reduce(ids.astype(np.uint64), window, hash_pairs)[starts]
    first_occurrence = np.empty(len(starts), np.int64)
    pending = np.argsort(hashes, kind="stable")
    while len(pending):
        is_run_start = run_start_mask(hashes[pending])
        first_occurrence[pending] = pending[is_run_start][np.cumsum(is_run_start) - 1]
        candidates = np.sort(pending[~is_run_start])
        candidate_starts = starts[candidates]
        reference_starts = starts[first_occurrence[candidates]]
        is_collision = np.zeros(len(candidates), bool)
        for offset in range(window):
            is_collision |= (
                ids[offset:][candidate_starts] != ids[offset:][reference_starts]
            )
        pending = pending[np.isin(pending, candidates[is_collision])]
    return first_occurrence


def _span_columns(
    rows: pa.RecordBatch, row: np.ndarray, start: np.ndarray, length: np.ndarray
) -> Columns:
    doc_keys = {name: rows[name].take(row) for name in ("doc_id", "text_hash")}
    return {**doc_keys, "start": start, "length": length}


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    data, text_offsets = flatten_strings(docs["text"])
    word_starts, _ = find_word_offsets(data, text_offsets)
    doc_word_offsets = np.searchsorted(word_starts, text_offsets)
    spans = docs["spans"].flatten()
    spans_per_text = docs["spans"].value_lengths().fill_null(0).to_numpy()
    span_starts = (
        np.repeat(doc_word_offsets[:-1], spans_per_text)
        + spans.field("start").to_numpy()
    )
    span_ends = np.zeros(len(word_starts), np.int64)
    np.maximum.at(
        span_ends, span_starts, span_starts + spans.field("length").to_numpy()
    )
    is_removed = np.maximum.accumulate(span_ends) > np.arange(len(span_ends))

    text_ends = np.repeat(text_offsets[1:], np.diff(doc_word_offsets))
    byte_lengths = (
        np.minimum(np.append(word_starts, len(data))[1:], text_ends) - word_starts
    )
    remaining_bytes = np.delete(
        data, concat_ranges(word_starts[is_removed], byte_lengths[is_removed])
    )
    texts = to_binary_array(
        remaining_bytes,
        text_offsets - lengths_to_offsets(byte_lengths * is_removed)[doc_word_offsets],
    )
    return {
        "text": pc.if_else(docs["text"].is_valid(), texts, None).view(
            pa.large_string()
        ),
        "n_words": np.diff(doc_word_offsets),
        "n_removed": segment_sums(is_removed, doc_word_offsets),
    }

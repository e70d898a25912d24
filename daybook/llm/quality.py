"""Filter out repetitive and incompressible text by its zstandard compression ratio.

Prose compresses to a narrow band of ratios. Keyword lists, padding and repeated phrases fall below
it, and encoded or random data lies above. Longer texts compress better, so the band depends on text
length and is fitted to the corpus itself. Fixed-size chunks are checked as well as the whole text,
since a repetitive half and a random half can average out to a normal ratio.

UTF-8 uses two or three bytes per letter for most alphabets, which would make their prose look
repetitive, so letters beyond Latin-1 are re-encoded as one byte each. Wide scripts, which have
thousands of characters, are left as UTF-8, and texts written mostly in them get separate bands.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from daybook.llm.arrays import (
    flatten_strings,
    segment_ids,
    concat_ranges,
    segment_sums,
    to_binary_array,
)
from daybook.llm.kernels import Columns, map_slices, with_computed_columns
from daybook.llm.words import Words, is_space, split_words

SYMBOLS = b"#*$%&|<>"

_COMPRESSION_LEVEL = 3
_HISTOGRAM_BIN_WIDTH = 0.002
# UTF-8 lead bytes of the first code point after Latin-1 and of the East Asian scripts.
_FIRST_OTHER_LEAD, _FIRST_WIDE_LEAD = 0xC4, 0xE3
# Prior for each length bucket: this many pseudo-documents, with a 7% spread around typical prose.
_PRIOR_DOCUMENTS = 40
_PRIOR_SPREAD = 0.07
_MAD_TO_STDDEV = 1.4826
# Maximum offset of a bucket's centre from the corpus centre, or one standard deviation if larger.
_DRIFT = 0.02

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, min_ratio double, max_ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A band extends ``deviations`` robust standard deviations on either side of the median ratio,
    and at least ``below`` and ``above``, on a natural log scale. For chunks, the lower limit is
    relaxed by ``chunk_slack``, and up to ``odd_chunk_share`` of them may fall outside the band.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 4.0
    below: float = 0.08
    above: float = 0.25
    chunk_bytes: int = 2048
    chunk_slack: float = 0.10
    odd_chunk_share: float = 0.3


@dataclass(frozen=True)
class RatioBand:
    """Compression ratio limits by log2 text length, stored as log(ratio / expected prose ratio)."""

    octaves: tuple[float, ...]
    lowest: tuple[float, ...]
    highest: tuple[float, ...]

    def limits(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable ratios for the given text sizes in bytes."""
        octave = np.log2(np.maximum(sizes, 1))
        prose_ratio = _expected_prose_ratio(sizes)
        low, high = (
            np.interp(octave, self.octaves, edge)
            for edge in (self.lowest, self.highest)
        )
        return prose_ratio * np.exp(low), prose_ratio * np.exp(high)


@dataclass(frozen=True)
class RatioBands:
    """Separate compression ratio bands for texts in ``alphabets`` and in ``wide_scripts``."""

    alphabets: RatioBand
    wide_scripts: RatioBand

    def limits(
        self, sizes: np.ndarray | int, is_wide: np.ndarray | bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's ratio limits, using the band for its script."""
        limit_pairs = zip(self.wide_scripts.limits(sizes), self.alphabets.limits(sizes))
        return tuple(np.where(is_wide, wide, narrow) for wide, narrow in limit_pairs)


def fit_bands(docs: DataFrame, rules: QualityRules = QualityRules()) -> RatioBands:
    """Fit compression ratio bands for each length bucket on all of ``docs``.

    Each distinct text that passes the word rules counts once, so exact duplicates and repetitive
    texts cannot skew the limits. Near-duplicates do count and may dominate a bucket, so each
    bucket's band is anchored to the corpus centre. Buckets with few documents get wide limits.

    Only a hash of each text is shuffled, and only a fixed-resolution histogram is collected.
    """
    assign_bins = partial(_histogram_cells, rules=rules)
    schema = "content long, is_wide boolean, octave int, step int"
    binned = map_slices(docs.select("text"), assign_bins, schema).distinct()
    histograms = defaultdict(Counter), defaultdict(Counter)
    for is_wide, octave, step, doc_count in (
        binned.groupBy(binned.columns[1:]).count().collect()
    ):
        histograms[is_wide][octave][step * _HISTOGRAM_BIN_WIDTH] = doc_count
    return RatioBands(*(_fit_script_band(by_length, rules) for by_length in histograms))


def _fit_script_band(histograms: dict[int, Counter], rules: QualityRules) -> RatioBand:
    octaves = sorted(histograms) or [0]
    corpus_stats = _corpus_centre_and_spread([histograms[octave] for octave in octaves])
    limits = [
        _fit_band_limits(histograms[octave], *corpus_stats, rules) for octave in octaves
    ]
    return RatioBand(tuple(octave + 0.5 for octave in octaves), *zip(*limits))


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    bands: RatioBands | None = None,
) -> DataFrame:
    """Add quality metrics for each ``text``, a ``kept`` flag and a rejection ``reason``.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those in :data:`SYMBOLS`.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words in trigrams that occur more than once. ``base_failed`` flags documents with
    too few words or too many repeated ones; the rest are checked against ``bands``, which are
    fitted to ``docs`` if not provided.

    Null text is treated as empty and rejected as too short. Every row is evaluated, including
    duplicates, and the added columns overwrite existing columns with the same names.
    """
    metrics_fn = partial(
        _compute_metrics, rules=rules, bands=bands or fit_bands(docs, rules)
    )
    word_count = col("n_words")
    ratio = col("ratio")
    too_short = word_count < rules.min_words
    too_many_repeats = (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    outlier_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < col("min_ratio"), "repetitive")
        .when(ratio > col("max_ratio"), "incompressible")
        .when(outlier_chunks > rules.odd_chunk_share * col("n_chunks"), "odd_chunks")
    )
    return with_computed_columns(
        docs, {"text": "text"}, metrics_fn, _METRICS_SCHEMA
    ).withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _expected_prose_ratio(sizes: np.ndarray | int) -> np.ndarray:
    """Estimate the ratio of Latin-alphabet prose, a baseline that the corpus fit then corrects."""
    return 0.37 + 5 / np.sqrt(np.maximum(sizes, 1))


def _to_utf8_bytes(docs: pa.RecordBatch) -> list[bytes]:
    return docs["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def _encode_for_compression(docs: pa.RecordBatch) -> tuple[list[bytes], np.ndarray]:
    """Return the re-encoded texts and a mask of those written mostly in wide scripts.

    A code point between Latin-1 and those scripts becomes one byte: 128 plus its low seven bits.
    """
    data, offsets = flatten_strings(docs["text"])
    leads = np.flatnonzero(data >= _FIRST_OTHER_LEAD)
    is_wide = data[leads] >= _FIRST_WIDE_LEAD
    first = leads[~is_wide]
    wide_counts = np.diff(np.searchsorted(leads[is_wide], offsets))
    last = np.minimum(first + 1 + (data[first] >= 0xE0), len(data) - 1)
    encoded = data.copy()
    drop_mask = np.zeros(len(data), bool)
    encoded[last] |= data[last - 1] << 6
    drop_mask[first] = drop_mask[last - 1] = True
    offsets = offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)
    return to_binary_array(
        encoded[~drop_mask], offsets
    ).to_pylist(), 6 * wide_counts > np.diff(offsets)


def _sizes_and_ratios(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_content_size=False
    ).compress
    sizes = np.array([len(text) for text in texts], np.int64)
    return sizes, np.array(
        [len(compress(text)) / len(text) if text else 1.0 for text in texts]
    )


def _histogram_cells(docs: pa.RecordBatch, rules: QualityRules) -> Columns:
    words = split_words(docs["text"])
    too_many_repeats = (
        100 * _count_repeated_trigrams(words)
        > rules.max_repeat_percent * words.counts()
    )
    is_valid = (words.counts() >= max(rules.min_words, 1)) & ~too_many_repeats
    texts, is_wide = _encode_for_compression(docs.filter(is_valid))
    sizes, ratios = _sizes_and_ratios(texts)
    return {
        "content": [xxhash.xxh3_64_intdigest(text) >> 1 for text in texts],
        "is_wide": is_wide,
        "octave": np.log2(sizes).astype(np.int32),
        "step": np.rint(
            np.log(ratios / _expected_prose_ratio(sizes)) / _HISTOGRAM_BIN_WIDTH
        ).astype(np.int32),
    }


def _robust_centre_and_spread(histogram: dict[float, int]) -> tuple[float, float]:
    prior_radius = 2 * _PRIOR_SPREAD / _MAD_TO_STDDEV
    values = np.array(
        [*histogram, *np.linspace(-prior_radius, prior_radius, _PRIOR_DOCUMENTS)]
    )
    weights = np.array([*histogram.values(), *[1] * _PRIOR_DOCUMENTS])
    median = partial(np.quantile, q=0.5, weights=weights, method="inverted_cdf")
    centre = median(values)
    return centre, _MAD_TO_STDDEV * median(np.abs(values - centre))


def _corpus_centre_and_spread(histograms: list[Counter]) -> tuple[float, float]:
    """Estimate the centre and spread of the whole corpus.

    Low-quality text skews the median over documents if it dominates the corpus, and the median over
    buckets if it dominates most buckets. Use the one closer to typical prose, in case one is skewed.
    """
    sizes = np.array([1 + histogram.total() for histogram in histograms])
    bucket_fit = np.quantile(
        [_robust_centre_and_spread(histogram) for histogram in histograms],
        0.5,
        axis=0,
        weights=sizes / (sizes + _PRIOR_DOCUMENTS),
        method="inverted_cdf",
    )
    document_fit = _robust_centre_and_spread(sum(histograms, Counter()))
    return min(document_fit, tuple(bucket_fit), key=lambda fit: abs(fit[0]))


def _fit_band_limits(
    histogram: dict[float, int],
    baseline: float,
    corpus_spread: float,
    rules: QualityRules,
) -> tuple[float, float]:
    """Fit one length bucket's limits, ignoring outliers that even the widest band would reject."""
    max_width = rules.deviations * max(corpus_spread, _PRIOR_SPREAD)
    max_drift = max(corpus_spread, _DRIFT)
    offsets = {
        value - baseline: n
        for value, n in histogram.items()
        if abs(value - baseline) <= max_width
    }
    offset, spread = _robust_centre_and_spread(offsets)
    centre = baseline + np.clip(offset, -max_drift, max_drift)
    # A majority beyond the drift limit may still be prose, so widen the band rather than shift it.
    width = min(
        rules.deviations * (spread + max(abs(offset) - max_drift, 0)), max_width
    )
    return float(centre - max(width, rules.below)), float(
        centre + max(width, rules.above)
    )


def _compute_metrics(
    docs: pa.RecordBatch, rules: QualityRules, bands: RatioBands
) -> Columns:
    texts = _to_utf8_bytes(docs)
    words = split_words(docs["text"])
    data, offsets = flatten_strings(docs["text"])
    is_char_start = (data & 0xC0) != 0x80
    encoded, is_wide = _encode_for_compression(docs)
    sizes, ratios = _sizes_and_ratios(encoded)
    min_ratios, max_ratios = bands.limits(sizes, is_wide)

    # Align the last chunk to the end of the text, so chunks are equal-sized and cover every byte.
    chunk_size = rules.chunk_bytes
    chunk_counts = np.where(sizes > chunk_size, -(-sizes // chunk_size), 0)
    doc_idx = segment_ids(chunk_counts)
    starts = np.minimum(
        concat_ranges(0, chunk_counts) * chunk_size, sizes[doc_idx] - chunk_size
    )
    chunks = [
        encoded[i][start : start + chunk_size] for i, start in zip(doc_idx, starts)
    ]
    _, chunk_ratios = _sizes_and_ratios(chunks)
    chunk_low, chunk_high = bands.limits(chunk_size, is_wide[doc_idx])
    is_repetitive = chunk_ratios < chunk_low * np.exp(-rules.chunk_slack)
    return {
        "n_words": words.counts(),
        "word_chars": segment_sums(is_char_start & ~is_space(data), offsets),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_trigrams(words),
        "ratio": ratios,
        "min_ratio": min_ratios,
        "max_ratio": max_ratios,
        "n_chunks": chunk_counts,
        "n_repetitive_chunks": np.bincount(
            doc_idx[is_repetitive], minlength=len(texts)
        ),
        "n_incompressible_chunks": np.bincount(
            doc_idx[chunk_ratios > chunk_high], minlength=len(texts)
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_trigrams(words: Words) -> np.ndarray:
    """Count each text's words in repeated trigrams, using exact trigram ids built word by word."""
    trigram_counts = np.maximum(words.counts() - 2, 0)
    starts = concat_ranges(words.bounds[:-1], trigram_counts)
    ngram_ids = segment_ids(trigram_counts)
    for offset in range(3):
        ngram_keys = (
            ngram_ids.astype(np.int64) * len(words.vocabulary)
            + words.ids[starts + offset]
        )
        ngram_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        np.add.outer(starts[np.bincount(ngram_ids)[ngram_ids] > 1], np.arange(3))
    ] = True
    return segment_sums(is_repeated, words.bounds)

"""Score texts with a hidden Markov language model trained on the corpus.

Each text is tokenized into words, with A-Z lowercased, followed by an end token. The hidden states
emit the most frequent words, the end token, and a single symbol for all rare words. The specific
rare word is modelled separately with add-one smoothing. The HMM therefore has a fixed size and can
be broadcast, while the full word counts stay in a DataFrame and are joined.

Training uses Baum-Welch: each task accumulates expected counts for its partition, and Spark sums
them across tasks. Training and scoring are both exact over whole texts of any length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    xxhash64,
)

from daybook.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    segment_sums,
    to_binary_array,
)
from daybook.llm.hidden_markov import (
    CHUNK_TOKENS,
    HmmParams,
    expected_counts,
    log10_likelihoods,
)
from daybook.llm.kernels import (
    BATCH_BYTES,
    Columns,
    map_slices,
    map_stream,
    iter_slices,
)
from daybook.llm.words import count_words, get_top_words, split_words
from daybook.sources.scratch import materialize, scratch_space

END, RARE, FIRST_WORD = 0, 1, 2

# Up to this length, a slice holds enough texts that chunking them would only add overhead.
_MAX_UNSPLIT_TOKENS = 1024
_TRAINING_SLICE_BYTES = 1 << 19
_SCORING_SLICE_BYTES = 2 * BATCH_BYTES
_INITIAL_SELF_TRANSITION_PROB = 0.97
_SMOOTHING_TOKENS_PER_SYMBOL = 0.25


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM language model.

    The symbols are ``END``, ``RARE`` and then ``frequent_words``; ``symbol_counts`` holds their
    training counts. ``word_counts`` holds the counts for the full vocabulary.
    """

    chain: HmmParams
    frequent_words: pa.Array
    symbol_counts: np.ndarray
    word_counts: DataFrame
    distinct_words: int

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.symbol_counts.sum())


def train_language_model(
    docs: DataFrame,
    states: int = 12,
    symbols: int = 1 << 15,
    iterations: int = 6,
    seed: int = 1,
) -> LanguageModel:
    """Train on the ``text`` column. Nulls are treated as empty, and rows are not deduplicated.

    ``symbols`` caps the emission vocabulary and can be arbitrarily large; each task uses about 30
    bytes per symbol and state. Ties in word frequency are broken by ascending byte order. A model
    trained on empty input still assigns every text a nonzero probability.
    """
    if symbols < FIRST_WORD:
        raise ValueError("the chain needs a symbol for the end and one for rare words")
    spark = docs.sparkSession
    word_counts = materialize(count_words(docs, fold_case=True))
    distinct_words, total_words = word_counts.agg(
        count("*"), F.sum("occurrences")
    ).first()
    top = get_top_words(word_counts, symbols - FIRST_WORD)
    frequent_words = top["word"].combine_chunks()
    top_counts = top["occurrences"].to_numpy()
    symbol_counts = np.array(
        [docs.count(), (total_words or 0) - top_counts.sum(), *top_counts]
    )

    unigram_probs = (symbol_counts + 1) / (symbol_counts + 1).sum()
    params = _init_params(unigram_probs, states, seed)
    broadcast_words = spark.sparkContext.broadcast(frequent_words)
    with scratch_space(spark) as materialize_fn:
        texts = docs.select("text")
        sequences = map_slices(
            texts,
            lambda batch: _encode_sequences(batch, broadcast_words.value),
            "symbols binary",
        )
        # Sort by length so that sequences in the same batch finish at about the same step.
        sequences = materialize_fn(sequences.sortWithinPartitions(length("symbols")))
        for _ in range(iterations):
            params = _estimate_params(
                _corpus_expected_counts(sequences, params), unigram_probs
            )
    return LanguageModel(
        params, frequent_words, symbol_counts, word_counts, distinct_words
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole ``text`` under the model, and ``base_score`` is
    the same under an add-one smoothed unigram model. ``n_known`` counts tokens seen in training.
    Null text is treated as empty, leaving only the end token. Rows are scored independently,
    regardless of ``doc_id``, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.chain), model.frequent_words, model.symbol_counts)
    )
    scored = materialize(
        map_slices(
            docs.select("doc_id", "text"),
            lambda batch: _score_batch(batch, *broadcast_model.value),
            "doc_id long, n_tokens long, n_known long, n_rare long, log_counts double, "
            "score double, rare_words array<binary>",
            _SCORING_SLICE_BYTES,
        ).withColumn("row", monotonically_increasing_id())
    )
    rare_tokens = scored.select("row", explode("rare_words").alias("used"))
    # Spark can radix sort a single numeric key, so use BETWEEN to keep words out of the join key.
    join_condition = (xxhash64("used") == xxhash64("word")) & expr(
        "used BETWEEN word AND word"
    )
    rare_stats = (
        rare_tokens.join(model.word_counts, join_condition)
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("occurrences") + 1)).alias("rare_log_counts"),
        )
    )
    # Add-one smoothing reserves one extra outcome for out-of-vocabulary tokens.
    distinct_tokens = model.distinct_words + int(model.symbol_counts[END] > 0)
    distinct_rare = model.distinct_words - len(model.frequent_words)
    log_norm = math.log10(model.tokens + distinct_tokens + 1)
    rare_log_norm = math.log10(model.symbol_counts[RARE] + distinct_rare + 1)
    rare_log_counts = coalesce("rare_log_counts", lit(0.0))
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (col("log_counts") + rare_log_counts - col("n_tokens") * log_norm).alias(
            "base_score"
        ),
        (col("score") + rare_log_counts - col("n_rare") * rare_log_norm).alias("score"),
    )


def _to_symbols(
    texts: pa.Array, frequent_words: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the flattened symbols, the symbol count per text, and the rare words in order."""
    words = split_words(texts, fold_case=True)
    indices = words.places_in(frequent_words)
    symbols = np.where(indices < 0, RARE, indices + FIRST_WORD)
    symbols = symbols.astype(_symbol_dtype(FIRST_WORD + len(frequent_words)))
    rare_words = words.vocabulary.take(words.ids[indices < 0])
    return np.insert(symbols, words.bounds[1:], END), words.counts() + 1, rare_words


def _symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols <= 1 << 16 else "<u4"


def _encode_sequences(docs: pa.RecordBatch, frequent_words: pa.Array) -> Columns:
    symbols, lengths, _ = _to_symbols(docs["text"], frequent_words)
    return {"symbols": to_binary_array(symbols, lengths_to_offsets(lengths))}


def _init_params(unigram_probs: np.ndarray, states: int, seed: int) -> HmmParams:
    """Initialize with high self-transition probabilities and random emissions to break symmetry."""
    emission = unigram_probs[:, None] * np.random.default_rng(seed).lognormal(
        size=(len(unigram_probs), states)
    )
    transition = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
    )
    return HmmParams(
        np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
    )


def _corpus_expected_counts(sequences: DataFrame, params: HmmParams) -> HmmParams:
    """Run one Baum-Welch E-step. The three count tables are stacked and summed by row index."""
    states = len(params.initial)
    dtype = _symbol_dtype(len(params.emission))
    columns = [f"state_{state}" for state in range(states)]
    # Single precision is sufficient for normalized vectors and halves the memory traffic per pass.
    tables = tuple(table.astype(np.float32) for table in params)
    broadcast_params = sequences.sparkSession.sparkContext.broadcast(tables)

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_sums = [
            np.zeros(table.shape, order="F") for table in broadcast_params.value
        ]
        for batch in batches:
            long_mask = (
                np.diff(flatten_strings(batch["symbols"], dtype)[1])
                > _MAX_UNSPLIT_TOKENS
            )
            for is_long in np.unique(long_mask):
                flattened = flatten_strings(
                    batch["symbols"].filter(long_mask == is_long), dtype
                )
                chunk_tokens = CHUNK_TOKENS if is_long else _MAX_UNSPLIT_TOKENS
                counts = expected_counts(
                    HmmParams(*broadcast_params.value), *flattened, chunk_tokens
                )
                for total, increment in zip(partial_sums, counts):
                    total += increment
        totals = np.vstack(partial_sums)
        rows = np.flatnonzero(totals.any(axis=1))
        yield {"row": rows, **dict(zip(columns, totals[rows].T))}

    schema = ", ".join(["row int", *(f"{column} double" for column in columns)])
    grouped = map_stream(
        sequences, accumulate_counts, schema, _TRAINING_SLICE_BYTES
    ).groupBy("row")
    rows, *counts = (
        column.to_numpy() for column in grouped.sum(*columns).toArrow().columns
    )
    broadcast_params.unpersist()
    stacked = np.zeros_like(np.vstack(params))
    stacked[rows] = np.column_stack(counts)
    return HmmParams(stacked[0], stacked[1 : 1 + states], stacked[1 + states :])


def _estimate_params(counts: HmmParams, unigram_probs: np.ndarray) -> HmmParams:
    """Estimate probabilities from counts (the M-step), smoothing emissions towards the unigrams."""
    initial = counts.initial + 1
    transition = counts.transition + 1
    emission = (
        counts.emission
        + _SMOOTHING_TOKENS_PER_SYMBOL * len(unigram_probs) * unigram_probs[:, None]
    )
    return HmmParams(
        initial / initial.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def _score_batch(
    docs: pa.RecordBatch,
    params: tuple,
    frequent_words: pa.Array,
    symbol_counts: np.ndarray,
) -> Columns:
    # Tokenize in small slices to limit memory, but run the forward pass on the full batch for speed.
    encoded = [
        _to_symbols(batch["text"], frequent_words) for batch in iter_slices(docs)
    ]
    symbols, lengths, rare_words = zip(*encoded)
    symbols = np.concatenate(symbols)
    lengths = np.concatenate(lengths)
    offsets = lengths_to_offsets(lengths)
    n_rare = segment_sums(symbols == RARE, offsets)
    non_rare_counts = np.where(np.arange(len(symbol_counts)) == RARE, 0, symbol_counts)
    return {
        "doc_id": docs["doc_id"],
        "n_tokens": lengths,
        "n_known": segment_sums((non_rare_counts > 0)[symbols], offsets),
        "n_rare": n_rare,
        "log_counts": np.add.reduceat(
            np.log10(non_rare_counts + 1)[symbols], offsets[:-1]
        ),
        "score": log10_likelihoods(HmmParams(*params), symbols, offsets),
        "rare_words": pa.ListArray.from_arrays(
            lengths_to_offsets(n_rare), pa.concat_arrays(rare_words)
        ),
    }

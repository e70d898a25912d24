"""Group spelling variants under their most frequent spelling.

Each task generates all single-character edits of its words and probes them against Bloom filters
of the vocabulary. Only the few candidates that pass are shuffled and joined with the vocabulary,
where the actual words are compared. Bloom filters have no false negatives and the join removes
false positives, so the result is exact.

No broadcast exceeds ``filter_bytes``. If the filters are larger in total, they are built and probed
in multiple passes, each reading only the words in its length range.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    right,
    struct,
    translate,
    when,
)

from daybook.llm.edit_filter import (
    BLOCK_BYTES,
    LANES,
    BloomFilter,
    FilterShards,
    CodePointWords,
    block_indices,
    lane_masks,
    generate_candidate_edits,
)
from daybook.llm.kernels import Columns, map_slices, with_computed_columns
from daybook.operators.lookup import salted_join
from daybook.operators.shaping import stack
from daybook.sources.scratch import MaterializeFn, materialize, scratch_space

LETTERS = r"A-Za-zÀ-ÿ"
# Enough for 16 million words in one pass.
FILTER_BYTES = 32 << 20

_PROBE_SLICE_BYTES = 64 << 10
_EDITS_SCHEMA = "key long, place int, other_key long"


def extract_words(text: Column, letters: str = LETTERS) -> Column:
    """Extract maximal runs of ``letters``, lowercasing A-Z. Null text yields an empty array."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"[{letters}]+"), 0)


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Map each word to its preferred spelling, given one row per ``word`` occurrence.

    Returns one row per ``word`` with at least ``min_length`` code points and a count ``n`` of at
    least ``min_count``. ``n_near`` counts its neighbours among those words at edit distance 1 (one
    code point inserted, deleted or substituted). ``form`` is the most frequent neighbour, with ties
    going to the lexicographically smallest, and ``form_n`` is its count. Both are null unless that
    count is at least ``min_ratio`` times ``n``. ``root`` is found by following ``form`` links until
    reaching a word with no form.

    Null words, empty words and other columns are ignored. Duplicate rows are counted, and empty
    input gives empty output. Word length is unbounded: cost is linear in the length, and edits are
    shuffled with only the word's key.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variant, or forms could run in circles"
        )
    word_counts = (
        occurrences.select(make_valid_utf8("word").alias("word"))
        .filter(length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    with scratch_space(occurrences.sparkSession) as checkpoint:
        vocabulary = checkpoint(_with_keys(word_counts))
        pairs = find_similar_word_pairs(vocabulary, filter_bytes, checkpoint)
        word_forms = checkpoint(_with_preferred_forms(vocabulary, pairs, min_ratio))
        with_roots = word_forms.join(
            _resolve_roots(word_forms, checkpoint), "word", "left"
        )
        root = coalesce("root", "word").alias("root")
        return materialize(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def find_similar_word_pairs(
    vocabulary: DataFrame, filter_bytes: int, checkpoint: MaterializeFn
) -> DataFrame:
    """Join each row of the keyed ``vocabulary`` to every ``other_word`` matched by its edits."""
    spark = vocabulary.sparkSession
    edits = stack(
        [
            spark.createDataFrame([], _EDITS_SCHEMA),
            *_probe_filters(vocabulary, filter_bytes, checkpoint),
        ]
    )
    other_words = vocabulary.toDF(*(f"other_{name}" for name in vocabulary.columns))
    suffix_length = col("length") - col("place") - 1
    is_single_edit = (
        (col("length") - col("other_length")).isin(0, 1)
        & (col("word") != col("other_word"))
        & col("other_word").startswith(left("word", "place"))
        & col("other_word").endswith(right("word", suffix_length))
    )
    return (
        edits.join(other_words, "other_key")
        .join(vocabulary, "key")
        .filter(is_single_edit)
    )


def _with_keys(words: DataFrame) -> DataFrame:
    def compute_key_and_length(batch: pa.RecordBatch) -> Columns:
        code_point_words = CodePointWords.of(batch["word"])
        return {
            "key": code_point_words.keys().view(np.int64),
            "length": code_point_words.lengths,
        }

    keyed = with_computed_columns(
        words, {"word": "word"}, compute_key_and_length, "key long, length int"
    )
    return keyed.sortWithinPartitions("length")


def _probe_filters(
    vocabulary: DataFrame, filter_bytes: int, checkpoint: MaterializeFn
) -> Iterator[DataFrame]:
    """Yield the edits that match the Bloom filters, as one materialized DataFrame per pass."""
    # k distinct lengths require k * k / 2 characters, so this is small relative to the vocabulary.
    length_counts = vocabulary.groupBy("length").count().toArrow().sort_by("length")
    shards = FilterShards.sized_for(
        length_counts["length"].to_numpy(), length_counts["count"].to_numpy()
    )
    alphabet = _alphabet(vocabulary)
    all_blocks = range(shards.bounds[-1])
    blocks_per_pass = max(filter_bytes // BLOCK_BYTES, 1)
    for start in all_blocks[::blocks_per_pass]:
        blocks = all_blocks[start : start + blocks_per_pass]
        min_length, max_length = shards.lengths_in(blocks)
        build_words = vocabulary.filter(col("length").between(min_length, max_length))
        probe_words = vocabulary.filter(
            col("length").between(min_length, max_length + 1)
        )
        yield _filter_candidate_edits(
            probe_words,
            alphabet,
            _build_bloom_filter(build_words, shards, blocks),
            checkpoint,
        )


def _alphabet(vocabulary: DataFrame) -> np.ndarray:
    """Collect the sorted distinct code points. Unicode limits these to about a million."""

    def extract_code_points(batch: pa.RecordBatch) -> Columns:
        return {"point": np.unique(CodePointWords.of(batch["word"]).points)}

    code_points = map_slices(
        vocabulary.select("word"), extract_code_points, "point int"
    ).distinct()
    return np.sort(code_points.toArrow()["point"].to_numpy()).astype(np.uint64)


def _build_bloom_filter(
    words: DataFrame, shards: FilterShards, blocks: range
) -> BloomFilter:
    lane_cols = [f"lane_{lane}" for lane in range(LANES)]

    def compute_block_masks(batch: pa.RecordBatch) -> Columns:
        keys = batch["key"].to_numpy().view(np.uint64)
        masks = {
            name: lane_masks(keys, lane).view(np.int64)
            for lane, name in enumerate(lane_cols)
        }
        return {
            "block": block_indices(keys, *shards.spans(batch["length"].to_numpy())),
            **masks,
        }

    schema = ", ".join(f"{name} long" for name in ["block", *lane_cols])
    block_masks = (
        map_slices(words.select("key", "length"), compute_block_masks, schema)
        .filter(col("block").between(blocks[0], blocks[-1]))
        .groupBy("block")
        .agg(*(bit_or(name).alias(name) for name in lane_cols))
        .toArrow()
    )
    lanes = np.zeros((len(blocks), LANES), np.int64)
    lanes[block_masks["block"].to_numpy() - blocks.start] = np.column_stack(
        block_masks.select(lane_cols).columns
    )
    return BloomFilter(shards, blocks.start, lanes.view(np.uint64))


def _filter_candidate_edits(
    words: DataFrame,
    alphabet: np.ndarray,
    bloom_filter: BloomFilter,
    checkpoint: MaterializeFn,
) -> DataFrame:
    broadcast_filter = words.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe(batch: pa.RecordBatch) -> Columns:
        candidates = generate_candidate_edits(
            CodePointWords.of(batch["word"]), alphabet, broadcast_filter.value
        )
        word_indices, positions, edited_keys = map(np.concatenate, zip(*candidates))
        return {
            "key": batch["key"].take(word_indices),
            "place": positions,
            "other_key": edited_keys.view(np.int64),
        }

    try:
        return checkpoint(
            map_slices(
                words.select("word", "key"), probe, _EDITS_SCHEMA, _PROBE_SLICE_BYTES
            )
        )
    finally:
        broadcast_filter.destroy()


def _with_preferred_forms(
    vocabulary: DataFrame, pairs: DataFrame, min_ratio: float
) -> DataFrame:
    """Compute each word's neighbour count and preferred form.

    Neighbours are bounded by a word's possible edits, so group sizes do not grow with the corpus.
    """

    def make_edge(word_col: str, neighbour_col: str, count_col: str) -> Column:
        return expr(
            f"struct({word_col} AS word, -{count_col} AS rarity, {neighbour_col} AS near)"
        )

    bidirectional_edges = array(
        make_edge("word", "other_word", "other_n"), make_edge("other_word", "word", "n")
    )
    neighbours = (
        pairs.select(inline(bidirectional_edges))
        .repartition("word")
        # Key collisions produce duplicate pairs.
        .distinct()
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min(struct("rarity", "near")).alias("best"))
    )
    best_count = -col("best.rarity")
    is_variant = best_count >= col("n") * min_ratio
    return vocabulary.join(neighbours, "word", "left").select(
        "word",
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_variant, col("best.near")).alias("form"),
        when(is_variant, best_count).alias("form_n"),
    )


def _resolve_roots(word_forms: DataFrame, checkpoint: MaterializeFn) -> DataFrame:
    """Resolve the ``root`` of each word with a form by pointer jumping (hops double each pass)."""
    resolved = []
    pending = word_forms.dropna(subset="form").selectExpr("word", "form AS root")
    while True:
        next_hops = stack([pending, *resolved]).selectExpr(
            "word AS root", "root AS further"
        )
        joined = checkpoint(
            salted_join(pending, next_hops, ["root"], ["word"], salts=1)
        )
        resolved.append(joined.filter(isnull("further")).select("word", "root"))
        pending = joined.dropna(subset="further").selectExpr("word", "further AS root")
        if pending.isEmpty():
            return stack(resolved)

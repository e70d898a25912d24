"""Cluster near-duplicate documents by the similarity of their word shingle sets.

Documents with identical sets are deduplicated first. An LSH forest generates candidate pairs from
the rest, and the pairs are grouped into connected components. Within each group, matches are
verified on the full shingle sets, so signatures alone never mark two documents as duplicates.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, xxhash64

from daybook.llm.arrays import lengths_to_offsets, hash_pairs, sliding_reduce
from daybook.llm.kernels import Columns, with_computed_columns
from daybook.llm.lsh_forest import Forest
from daybook.llm.similar_sets import (
    BLOCK_ITEMS,
    CHUNK_LINKS,
    components_within_groups,
    sorted_unique,
)
from daybook.llm.words import split_words
from daybook.operators.components import connected_components
from daybook.operators.lookup import salted_join
from daybook.operators.merging import narrow_to_keys
from daybook.operators.ranking import top_n_per_key
from daybook.operators.shaping import make_unique_column_name
from daybook.sources.scratch import materialize, scratch_space

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    forest: Forest = Forest(),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Each document is represented by the 64-bit hashes of its distinct shingles of ``shingle_words``
    words, with ASCII letters lowercased. Two documents are linked if their Jaccard similarity is
    at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    that document is marked ``kept``.

    Null or wordless text has an empty set and is never linked. A row with a null ``doc_id`` is
    never linked either; it has no component and is kept. Rows sharing a ``doc_id`` are treated as
    one document with the links of all their texts. Other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    inputs = {"text": "text"}
    kernel = partial(_compute_signatures, width=shingle_words, forest=forest)
    schema = "n_shingles long, set_digest binary, signature binary"
    with scratch_space(docs.sparkSession) as checkpoint:
        hashed_df = checkpoint(
            with_computed_columns(texts_df, inputs, kernel, schema, drop=["text"])
        )
        can_link = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        sets_df = (
            hashed_df.filter(can_link)
            .groupBy("set_digest")
            .agg(F.min("doc_id").alias("doc_id"), first("signature").alias("signature"))
        )
        candidates_df = forest.candidate_links(sets_df, threshold, checkpoint)
        components_df = connected_components(
            candidates_df, chunk_edges=CHUNK_LINKS, keep=checkpoint
        )
        groups_df = checkpoint(components_df.toDF("doc_id", "group"))
        # Most documents have no candidates, so filter out their text before the join.
        candidate_texts_df = narrow_to_keys(texts_df, groups_df, ["doc_id"])
        members_df = with_computed_columns(
            candidate_texts_df.join(groups_df, "doc_id").distinct(),
            inputs,
            lambda batch: {
                "items": [s.tobytes() for s in _shingle_sets(batch, shingle_words)]
            },
            "items binary",
            drop=["text"],
        )
        verified_df = components_within_groups(
            members_df, threshold, checkpoint, block_items
        )

        component_id = coalesce("component_id", "doc_id").alias("component_id")
        lookup_df = sets_df.join(verified_df, "doc_id", "left").select(
            "set_digest", component_id
        )
        labelled_df = salted_join(
            hashed_df, lookup_df, ["set_digest"], ["doc_id"], where=can_link, salts=1
        )
        return materialize(
            labelled_df.select("doc_id", "n_shingles", component_id).withColumn(
                "kept", col("doc_id").eqNullSafe(col("component_id"))
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_components` keeps, with all their columns.

    Rows are also deduplicated by ``doc_id``, or by text where ``doc_id`` is null.
    """
    components_df = near_duplicate_components(docs, shingle_words, threshold)
    duplicate_ids = components_df.filter(~col("kept")).select("doc_id")
    rank_col = make_unique_column_name(docs, "place")
    order = [xxhash64("text")]
    keyed_df = top_n_per_key(
        docs.filter(col("doc_id").isNotNull()), ["doc_id"], order, 1, rank_col
    )
    null_id_df = docs.filter(col("doc_id").isNull()).dropDuplicates(["text"])
    return null_id_df.unionByName(
        keyed_df.drop(rank_col).join(duplicate_ids, "doc_id", "left_anti")
    )


def _shingle_sets(docs: pa.RecordBatch, width: int) -> list[np.ndarray]:
    words = split_words(docs["text"], fold_case=True)
    hashes = words.hashes()
    shingles = sliding_reduce(hashes, width, hash_pairs)

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return sorted_unique(shingles[start : end - width + 1])
        fallback = (
            [xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())]
            if end > start
            else []
        )
        return np.array(fallback, np.uint64)

    return [
        build_shingle_set(start, end) for start, end in pairwise(words.bounds.tolist())
    ]


def _compute_signatures(docs: pa.RecordBatch, width: int, forest: Forest) -> Columns:
    sets = _shingle_sets(docs, width)
    sizes = np.array([len(shingles) for shingles in sets])
    return {
        "n_shingles": sizes,
        "set_digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        "signature": forest.signatures(np.concatenate(sets), lengths_to_offsets(sizes)),
    }

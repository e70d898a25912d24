"""Split documents into training sequences whose lengths are powers of two.

A document of 5,000 tokens becomes 2048 + 2048 + 512 + 256 + 128 + 8. Each chunk is a separate
sequence, and each batch is sampled from a single length bucket, so no padding is needed and no
sequence crosses a document boundary.

Based on Pouransari et al., "Dataset decomposition" (2024).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    lit,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
)

from daybook.llm.arrays import lengths_to_offsets, to_binary_array
from daybook.llm.kernels import Columns, map_slices
from daybook.llm.tokenizing import Encoder, read_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 1

_SHARD_BITS = 20
_BUCKET_SHIFT = 56


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    longest: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    seed: int = 1,
) -> DataFrame:
    """Tokenize and split documents, returning one row per sequence.

    Each row has ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` and ``sequence_id``.
    A document is encoded as the token ids of its ``text`` followed by ``end_id``. ``doc_tokens`` is
    its total token count, and ``start`` is the sequence's offset within it. ``ids`` is encoded as
    little-endian uint32. ``sequence_id`` is unique and sorts by length bucket, shortest first, with
    a random order within each bucket that depends only on ``seed``.

    Null or empty text yields only the end id. Duplicate rows are packed separately, a null
    ``doc_id`` is passed through, and other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    # Workers reuse a broadcast value across tasks, so it also caches each worker's encoder.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"json": read_tokenizer(tokenizer_path)}
    )

    def decompose(batch: pa.RecordBatch) -> Columns:
        cache = tokenizer_bc.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(cache["json"])
        ids, bounds = cache["encoder"].encode(batch["text"])
        doc_tokens = np.diff(bounds) + 1
        rows, lengths = split_into_powers_of_two(doc_tokens, longest)
        return {
            "doc_id": batch["doc_id"].take(rows),
            "start": lengths_to_offsets(lengths)[:-1]
            - lengths_to_offsets(doc_tokens)[rows],
            "length": lengths,
            "doc_tokens": doc_tokens[rows],
            "ids": to_binary_array(
                np.insert(ids, bounds[1:], end_id), lengths_to_offsets(lengths)
            ),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    chunks_df = map_slices(docs.select("doc_id", "text"), decompose, schema)

    # One bucket may hold most of the corpus, so number sequences in small shards to avoid skew.
    row_hash = xxhash64(lit(seed), "doc_id", "start", "ids")
    bucket = shiftleft(bit_count(col("length") - 1).cast("long"), _BUCKET_SHIFT)
    sharded_df = chunks_df.withColumn(
        "shard", bucket + pmod(row_hash, lit(1 << _SHARD_BITS))
    )
    rank = (
        row_number().over(Window.partitionBy("shard").orderBy(row_hash)).cast("long")
        - 1
    )
    sequence_id = col("shard") + shiftleft(rank, _SHARD_BITS)
    return sharded_df.withColumn("sequence_id", sequence_id).drop("shard")


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new Parquet directory, partitioned by ``length``."""
    sequences.sortWithinPartitions("length", "sequence_id").write.parquet(
        path, None, "length"
    )


def split_into_powers_of_two(
    totals: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split totals into powers of two, largest first; return each chunk's row index and length."""
    powers = longest >> np.arange(longest.bit_length())
    counts = totals[:, None] // powers
    counts[:, 1:] &= 1
    rows, cols = np.nonzero(counts)
    return np.repeat(rows, counts[rows, cols]), np.repeat(
        powers[cols], counts[rows, cols]
    )

"""Change detection for merging an incoming batch (``delivery``) into a much larger table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from daybook.operators.ranking import Order, first_per_key
from daybook.schemas import KEY_HASH
from daybook.settings import DateRange

BLOOM_FILTER_WORDS = 1 << 20


def narrow_to_keys(
    stored: DataFrame,
    delivery: DataFrame,
    key: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Filter out stored rows that cannot match a key in ``delivery``, before any shuffle.

    If the key includes ``date`` or ``week``, the scan is also pruned to the batch's date range.
    Rows with a matching key are never dropped; see :func:`split_by_bloom_filter`.
    """
    for period_col in (name for name in key if name in ("date", "week")):
        batch_range = DateRange(
            *delivery.agg(F.min(period_col), F.max(period_col)).first()
        )
        stored = stored.filter(batch_range.covers(period_col))
    return split_by_bloom_filter(stored, delivery, key, words)[0]


def split_by_bloom_filter(
    df: DataFrame,
    delivery: DataFrame,
    key: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible key matches and definite non-matches, without shuffling it.

    Builds and broadcasts a Bloom filter of at most ``words`` 64-bit words from the keys in
    ``delivery``. At the default size, the false positive rate is below 1 in 1,000 for a million
    keys and about 1 in 15 for ten million.
    """
    hash_sql = f"xxhash64({', '.join(key)})"
    word_index = expr(f"pmod({hash_sql}, {words})")
    mask = expr(
        " | ".join(
            f"(1L << int({hash_sql} >> {shift} & 63))" for shift in (40, 46, 52, 58)
        )
    )
    bloom_df = delivery.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    candidates_df, unmatched_df = (
        df.join(broadcast(bloom_df), might_contain, how) for how in ("semi", "anti")
    )
    return candidates_df, unmatched_df


def split_by_duplicate_keys(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows whose ``key`` is definitely unique.

    Only key hashes are shuffled. All rows with the same key end up in the same output.
    """
    hashed_df = df.withColumn("_repeat", xxhash64(*key))
    duplicate_hashes_df = hashed_df.groupBy("_repeat").count().filter("count > 1")
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, duplicate_hashes_df, ["_repeat"]
    )
    return candidates_df.drop("_repeat"), unique_df.drop("_repeat")


def with_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the key hash column used for bucketing, unless it is already present."""
    return df if KEY_HASH in df.columns else df.withColumn(KEY_HASH, xxhash64(*key))


def get_new_rows(
    delivery: DataFrame, stored: DataFrame, key: Sequence[str], order: Order
) -> DataFrame:
    """Return the first incoming row by ``order`` for each key that is not in ``stored``.

    Key comparison is null-safe. If ``stored`` is bucketed by :func:`with_key_hash`, only
    ``delivery`` is shuffled.
    """
    stored_keys_df = with_key_hash(stored, key).select(KEY_HASH, *key)
    return _join_by_hash(
        first_per_key(delivery, key, order), stored_keys_df, key, "left_anti"
    )


def get_existing_keys(
    delivery: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct incoming keys found in ``stored``. Shuffles like :func:`get_new_rows`."""
    stored_keys_df = with_key_hash(stored, key).select(KEY_HASH, *key)
    return _join_by_hash(
        delivery.select(*key).distinct(), stored_keys_df, key, "left_semi"
    )


def get_earliest_rows(
    delivery: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like :func:`get_new_rows`, but for batches that may arrive out of order.

    ``stored`` must also have the ``order`` columns, set to null on rows that must not be replaced.
    An incoming row that precedes all stored rows for its key is also returned, with ``displaces``
    set to true.
    """
    sort_key = struct(*order)
    stored_min_df = (
        with_key_hash(stored, key)
        .groupBy(KEY_HASH, *key)
        .agg(F.min(sort_key).alias("_held"))
    )
    return (
        _join_by_hash(first_per_key(delivery, key, order), stored_min_df, key, "left")
        .filter(isnull("_held") | (sort_key < col("_held")))
        .select(*delivery.columns, isnotnull("_held").alias("displaces"))
    )


def get_latest_rows(
    delivery: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row by ``order`` per key, unless ``stored`` has a later one.

    Shuffles like :func:`get_new_rows`.
    """
    sort_key = struct(*order)
    stored_max_df = (
        with_key_hash(stored, key)
        .groupBy(KEY_HASH, *key)
        .agg(F.max(sort_key).alias("_held"))
    )
    latest_df = first_per_key(delivery, key, [desc(name) for name in order])
    return (
        _join_by_hash(latest_df, stored_max_df, key, "left")
        .filter(isnull("_held") | (sort_key >= col("_held")))
        .select(*delivery.columns)
    )


def _join_by_hash(
    df: DataFrame, stored: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key``, using its hash as the only equi-join condition.

    The full key is compared with ``between``, as another equality would reshuffle the buckets.
    """
    key_struct = struct(*key)
    stored_key = col("_key")
    stored = stored.withColumns({"_key": key_struct, "_hash": col(KEY_HASH)}).drop(
        KEY_HASH, *key
    )
    keys_match = (xxhash64(*key) == col("_hash")) & key_struct.between(
        stored_key, stored_key
    )
    return df.join(stored, keys_match, how)


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return rows whose occurrence count changed, with ``row_change`` as new count minus old."""
    signed_df = new_df.withColumn("_sign", lit(1)).unionByName(
        old_df.withColumn("_sign", lit(-1))
    )
    changes_df = signed_df.groupBy(*new_df.columns).agg(
        F.sum("_sign").alias("row_change")
    )
    return changes_df.filter(col("row_change") != 0)

"""Top-N selection, deduplication and row numbering per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from daybook.sources.scratch import MaterializeFn, materialize

Order = Sequence[Column | str]


def _build_sort_keys(order: Order) -> list[Column]:
    return [asc_nulls_last(item) if isinstance(item, str) else item for item in order]


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Order,
    n: int,
    position_col: str = "row_pos",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1.

    Column names in ``order`` sort ascending with nulls last. Spark applies the limit before the
    shuffle, so each task emits at most ``n`` rows per key regardless of skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*_build_sort_keys(order))
    )
    return rows.withColumn(position_col, row_number).filter(col(position_col) <= n)


def first_per_key(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key. Unlike ``dropDuplicates``, ``order`` decides which is kept."""
    # Spark compares a prefix of the first sort column first; leading with a hash reduces ties.
    hashed_df = rows.withColumn("_hash", xxhash64(*key))
    return top_n_per_key(hashed_df, ["_hash", *key], order, 1, "_place").drop(
        "_hash", "_place"
    )


def sort_balanced(rows: DataFrame, order: Order) -> DataFrame:
    """Sort globally, allowing rows with equal sort keys to span several partitions.

    Ties are broken by input partition id. A plain sort would send all tied rows to a single task.
    """
    tagged_df = rows.withColumn("_origin", spark_partition_id())
    return tagged_df.orderBy(*_build_sort_keys(order), "_origin").drop("_origin")


def add_row_numbers(
    rows: DataFrame,
    key: Sequence[str],
    order: Order,
    position_col: str = "row_pos",
    materialize_fn: MaterializeFn = materialize,
) -> DataFrame:
    """Number each key's rows from 1, without shuffling them into a single partition.

    The data is range-partitioned, sorted and materialized once, which fixes each row's partition
    and position within it. The row number is its position among the key's rows in that partition
    plus the key's row count in preceding partitions.
    """
    sorted_df = materialize_fn(
        sort_balanced(rows, [*key, *order]).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    running_window = Window.partitionBy(*key).orderBy("_range")
    preceding_count = F.sum("_rows").over(running_window) - col("_rows")
    offsets_df = (
        sorted_df.groupBy(*key, "_range")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(*key, "_range", (preceding_count - col("_first") + 1).alias("_shift"))
    )
    row_number = col("_place") + col("_shift")
    return sorted_df.join(offsets_df, [*key, "_range"]).select(
        row_number.alias(position_col), *rows.columns
    )

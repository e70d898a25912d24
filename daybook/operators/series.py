"""Operators for daily time series: tables with at most one row per key and ``date``.

Aggregate to that grain first, so each window partition is bounded by the number of calendar days
regardless of how many source records the key had.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from daybook.functions.conditions import is_not_true
from daybook.settings import ALL_DATES, DateRange


def date_ordered_window(
    key: Sequence[Column | str], date_col: str = "date"
) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by date."""
    return Window.partitionBy(*key).orderBy(date_col)


def cumulative_window(
    key: Sequence[Column | str], date_col: str = "date"
) -> WindowSpec:
    """Return a date-ordered window from each key's first row through the current row."""
    return date_ordered_window(key, date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def running_total(
    value_col: Column | str, key: Sequence[str], date_col: str = "date"
) -> Column:
    """Return the cumulative sum of ``value_col`` per key, including the current row."""
    return F.sum(value_col).over(cumulative_window(key, date_col))


def last_non_null(value_col: str, key: Sequence[str]) -> Column:
    """Return the latest non-null value up to this row, as a struct of ``date`` and ``value``."""
    observation = when(
        col(value_col).isNotNull(), struct("date", col(value_col).alias("value"))
    )
    return last(observation, ignorenulls=True).over(cumulative_window(key))


def days_since_previous(key: Sequence[str]) -> Column:
    """Return the number of days since the key's previous row, or null for its first row."""
    return datediff("date", lag("date").over(date_ordered_window(key)))


def label_streaks(df: DataFrame, key: Sequence[str], continues: Column) -> DataFrame:
    """Add ``first_date``, the start date of each row's streak (gaps and islands).

    A row extends the previous row's streak when ``continues`` is true.
    """
    starts_df = df.withColumn("first_date", when(is_not_true(continues), col("date")))
    return starts_df.withColumn(
        "first_date", F.max("first_date").over(cumulative_window(key))
    )


def fill_calendar(
    df: DataFrame, key: Sequence[str], date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Add a row with null values for each date in ``date_range`` that a key is missing.

    All input dates must fall within ``date_range``. An open bound defaults to the key's first or
    last date.
    """
    date = col("date")
    window = date_ordered_window(key)
    is_first = lag("date").over(window).isNull()
    start = coalesce(when(is_first, lit(date_range.start)), date)
    end = coalesce(date_sub(lead("date").over(window), 1), lit(date_range.end), date)
    value_cols = [name for name in df.columns if name not in (*key, "date")]
    is_original_date = col("_day") == date
    return (
        df.withColumns({"_start": start, "_end": end})
        .withColumn("_day", explode(sequence("_start", "_end")))
        .select(
            *key,
            col("_day").alias("date"),
            *(when(is_original_date, col(name)).alias(name) for name in value_cols),
        )
    )


def add_exponential_moving_average(
    df: DataFrame, key: Sequence[str], value_col: str, alpha: float
) -> DataFrame:
    """Add ``trend``, the exponential moving average with smoothing factor ``alpha``.

    The average is seeded with the first value and computed as a running sum of values divided by
    powers of the decay factor. Those powers would underflow in a long series, so the sum restarts
    in blocks, and each block adds the carry-over from earlier blocks. No history is truncated.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight of a new value must lie between 0 and 1")
    decay = 1 - alpha
    block_size = max(1, int(-100 / math.log10(decay)))

    index = col("_index")
    offset = col("_index") % block_size
    weighted_value = col(value_col) * when(index == 0, 1.0).otherwise(alpha)
    block_window = cumulative_window([*key, floor(index / block_size)])
    block_ema = F.sum(weighted_value / F.pow(decay, offset)).over(block_window) * F.pow(
        decay, offset
    )

    preceding_window = date_ordered_window(key).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_end_values = collect_list(when(offset == block_size - 1, col("_own"))).over(
        preceding_window
    )
    carry_over = aggregate(
        "_ends", lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    return (
        df.withColumn("_index", row_number().over(date_ordered_window(key)) - 1)
        .withColumn("_own", block_ema)
        .withColumn("_ends", block_end_values)
        .select(
            *df.columns,
            (col("_own") + carry_over * F.pow(decay, offset + 1)).alias("trend"),
        )
    )

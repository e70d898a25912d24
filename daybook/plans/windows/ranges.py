"""Resolve configured date ranges and expand them into request chunks and date dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    least,
    lit,
    posexplode,
    sequence,
)

from daybook.functions.conditions import first_matching_name
from daybook.functions.dates import period_columns, parse_relative_date
from daybook.operators.merging import diff_rows
from daybook.schemas import RUN_WINDOWS, Table
from daybook.settings import AS_OF
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse, Write, overwrite

# Maximum number of dates that the wearable service returns per request.
DATES_PER_REQUEST = 101


def resolve_windows(windows: DataFrame, as_of: date) -> DataFrame:
    """Parse each window's start and end dates and add a ``status``: ok, reversed or unreadable."""
    resolved = windows.select(
        "*",
        parse_relative_date(col("start_text"), as_of).alias("start_date"),
        parse_relative_date(col("end_text"), as_of).alias("end_date"),
    )
    is_ordered = col("start_date") <= col("end_date")
    status = first_matching_name(
        unreadable=is_ordered.isNull(), reversed=~is_ordered, ok=is_ordered
    )
    return resolved.withColumn("status", status)


def filter_valid_windows(resolved: DataFrame, step: str) -> DataFrame:
    """Return a step's resolved windows, excluding unreadable and reversed ones."""
    return resolved.filter(
        (col("step") == step) & (col("start_date") <= col("end_date"))
    )


def invalid_windows_table(step: str) -> Table:
    """Define the table that lists a step's invalid windows for their owners to fix."""
    return Table(
        f"unusable_{step}_windows", {**RUN_WINDOWS.columns, "status": "string"}
    )


def report_invalid_windows(resolved: DataFrame, step: str) -> Write:
    """Build the write that overwrites a step's table of unreadable and reversed windows."""
    invalid_windows = resolved.filter((col("step") == step) & (col("status") != "ok"))
    return overwrite(invalid_windows_table(step), invalid_windows)


def publish_unusable(warehouse: Warehouse, resolved: DataFrame, step: str) -> None:
    """Commit :func:`report_invalid_windows`, unless the table already contains the same rows."""
    report = report_invalid_windows(resolved, step)
    table_exists = warehouse.holds(report.table)
    if not (
        table_exists and diff_rows(warehouse.read(report.table), report.rows).isEmpty()
    ):
        warehouse.commit(report, label="windows")


def resolve_date_bounds(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Resolve each owner's configured date expressions into dates and validate them."""
    resolved = resolve_windows(DataFolder(spark, data_dir).read(RUN_WINDOWS), as_of)
    return resolved.drop("start_text", "end_text")


def split_date_ranges(ranges: DataFrame, dates: Column | int) -> DataFrame:
    """Split each ``start_date`` to ``end_date`` into numbered chunks of at most ``dates`` days."""
    chunk_size = lit(dates)
    offsets = sequence(lit(0), datediff("end_date", "start_date"), chunk_size)
    chunk_start = date_add("start_date", col("_offset"))
    chunk_end = least(date_add(chunk_start, chunk_size - 1), "end_date")
    return (
        ranges.filter(col("start_date") <= col("end_date"))
        .select("*", posexplode(offsets).alias("chunk_no", "_offset"))
        .withColumns({"chunk_start": chunk_start, "chunk_end": chunk_end})
        .drop("_offset")
    )


def date_range_chunks(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    dates: int = DATES_PER_REQUEST,
) -> DataFrame:
    """Plan a wearable backfill by splitting each range into requests that cover every date once."""
    windows = filter_valid_windows(
        resolve_date_bounds(spark, data_dir, as_of), "extract"
    )
    chunks = split_date_ranges(windows.filter(col("target") == "wearable"), dates)
    return chunks.select(
        "window_id", "owner_id", "chunk_no", "chunk_start", "chunk_end"
    )


def date_dimension(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a date dimension for each reporting window, with week, month and quarter columns."""
    windows = filter_valid_windows(
        resolve_date_bounds(spark, data_dir, as_of), "transform"
    )
    date_col = explode(sequence("start_date", "end_date")).alias("date")
    date_spine = windows.select("window_id", "owner_id", date_col)
    return date_spine.select("*", *period_columns("week", "month", "quarter"))

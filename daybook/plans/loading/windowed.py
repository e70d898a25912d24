"""Loads every source within each owner's configured extract ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull

from daybook.functions.measures import total
from daybook.operators.execution import run_concurrently
from daybook.operators.lookup import join_lookup
from daybook.operators.shaping import stack
from daybook.plans.ingest.feed import Feed, valid
from daybook.plans.ingest.fitness import ACTIVITY
from daybook.plans.ingest.typed_tables import ALL_FEEDS
from daybook.plans.ledger.settled import SettledIds
from daybook.plans.loading.audit import ORIGINS, origin_columns
from daybook.plans.loading.incremental import EntryFilter, load
from daybook.plans.windows.ranges import (
    publish_unusable,
    resolve_windows,
    filter_valid_windows,
)
from daybook.schemas import RUN_WINDOWS, Table
from daybook.settings import RUN_DAY
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse, Write, append

WINDOWED_LOAD_JOB = "windowed_load"

SKIPPED_ENTRIES = Table(
    "skipped_entries",
    {"owner_id": "bigint", "source": "string", "feed": "string", "skipped": "bigint"},
    key=("owner_id", "source", "feed"),
)


def make_owner_range_filter(resolved_df: DataFrame) -> EntryFilter:
    """Build a filter that accepts entries within the overall span of an owner's windows for a source."""
    windows_df = filter_valid_windows(resolved_df, "extract")

    def flag_in_range(feed: Feed, entries: DataFrame) -> DataFrame:
        ranges_df = (
            windows_df.filter(col("target") == ORIGINS[feed.stored.name].source)
            .groupBy("owner_id")
            .agg(
                F.min("start_date").alias("first_day"),
                F.max("end_date").alias("last_day"),
            )
        )
        in_range = isnotnull("first_day")
        if feed.mark:
            in_range &= col("date") >= coalesce("mark", "first_day")
        # The activity service accepts no end date, and the expense service has no date filter at all.
        if feed.mark and feed is not ACTIVITY:
            in_range &= col("date") <= col("last_day")
        joined_df = join_lookup(entries, ranges_df, ["owner_id"], [feed.row_id])
        return joined_df.withColumn("admitted", in_range).drop("first_day", "last_day")

    return flag_in_range


def _count_skipped(feeds: Sequence[Feed], entries: Sequence[DataFrame]) -> list[Write]:
    """Build the write of skip count deltas: +1 when an entry is first skipped, -1 if later accepted."""
    delta = (~col("admitted")).cast("int") - col("waited").cast("int")
    deltas_df = stack(
        valid(df).select(
            "owner_id", *origin_columns(feed.stored), delta.alias("change")
        )
        for feed, df in zip(feeds, entries)
    )
    grouped = deltas_df.filter("change != 0").groupBy(*SKIPPED_ENTRIES.key)
    return [append(SKIPPED_ENTRIES, grouped.agg(total("change").alias("skipped")))]


def loads_by_owner_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Load every source within each owner's extract range, and return row counts per feed.

    A feed with rows in the merged tables is loaded from its watermark, and any other from the start
    of the range. A source is skipped for an owner until they have a valid range for it.
    Unparseable and reversed ranges are written to ``unusable_extract_windows``. The counts are
    cumulative across runs.
    """
    inputs = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    resolved_df = resolve_windows(inputs.read(RUN_WINDOWS), run_day)
    load(
        ALL_FEEDS,
        inputs,
        warehouse,
        WINDOWED_LOAD_JOB,
        make_owner_range_filter(resolved_df),
        _count_skipped,
    )
    report_invalid = partial(publish_unusable, warehouse, resolved_df, "extract")
    run_concurrently(spark, report_invalid, SettledIds(warehouse).update)

    loaded_dfs = (
        warehouse.read(table).select(
            "owner_id", *origin_columns(table), "is_new", "date"
        )
        for table in (feed.loaded for feed in ALL_FEEDS)
    )
    return (
        stack([warehouse.read(SKIPPED_ENTRIES), *loaded_dfs])
        .groupBy(*SKIPPED_ENTRIES.key)
        .agg(
            total("skipped").alias("skipped"),
            count_if("is_new").alias("added"),
            count("date").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )

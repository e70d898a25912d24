"""Incremental loads that keep the first version seen of each record.

Each stored table is bootstrapped into the warehouse once. After that, a load reads only newly
landed files and appends only rows with new keys. If there is nothing new, it writes nothing.

A job's ``extract`` range sets the start date for accounts or feeds with no stored rows, and the end
date after which rows are deferred. Open bounds fall back to the source's default start date and to
no end date. Out-of-range entries stay in a pending table until a later load's range includes them
or their watermark passes them, so their files need not be reread.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain, compress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, when

from daybook.functions.conditions import is_not_true
from daybook.operators.execution import run_concurrently, cached, map_concurrently
from daybook.operators.lookup import join_lookup, salted_join
from daybook.operators.merging import (
    narrow_to_keys,
    split_by_duplicate_keys,
    get_new_rows,
)
from daybook.operators.ranking import first_per_key
from daybook.operators.shaping import create_empty_df, stack, replace_nan_with_null
from daybook.plans.ingest.bank import BANK_FEED
from daybook.plans.ingest.feed import Feed, Watermark, valid
from daybook.plans.ingest.fitness import ACTIVITY, DAILY_SERIES, HEART, SLEEP
from daybook.plans.ingest.quarantine import build_quarantine_write
from daybook.plans.ingest.shared import SHARED_FEED
from daybook.plans.ledger.settled import SettledIds
from daybook.plans.loading.progress import InputBatch, get_unprocessed_input
from daybook.plans.loading.stored_keys import refresh_stored_keys
from daybook.schemas import Table
from daybook.settings import ALL_DATES, DateRange
from daybook.sources.data_folder import DataFolder
from daybook.sources.filesystem import temporary_folder
from daybook.sources.scratch import shared_folder
from daybook.sources.warehouse import Warehouse, Write, append, overwrite, withdraw

LOAD_JOB = "load"

# Adds ``admitted`` to a feed's entries. Their ``mark`` column is null if nothing is stored yet.
EntryFilter = Callable[[Feed, DataFrame], DataFrame]
# Builds extra writes for a load from each feed's entries, flagged with ``admitted`` and ``waited``.
MetricsCallback = Callable[[Sequence[Feed], Sequence[DataFrame]], list[Write]]


def compute_watermarks(stored: DataFrame, per: Sequence[str]) -> DataFrame:
    """Return the high watermark (latest date) of each key as ``mark``."""
    return stored.groupBy(*per).agg(F.max("date").alias("mark"))


def with_watermark(
    rows: DataFrame, stored: DataFrame, mark: Watermark, spread_by: str
) -> DataFrame:
    """Add a ``mark`` column with the watermark of each landed row's key in ``stored``."""
    joined_df = salted_join(
        rows, compute_watermarks(stored, mark.per), mark.per, [spread_by]
    )
    return joined_df.withColumn("mark", coalesce("mark", lit(mark.first_day)))


def filter_by_watermark(
    rows: DataFrame, stored: DataFrame, mark: Watermark
) -> DataFrame:
    """Keep rows from their watermark onward, inclusive because that day may be incomplete."""
    in_range = (col("date") >= col("mark")) & DateRange(end=mark.last_day).covers()
    return (
        with_watermark(rows, stored, mark, spread_by="id").filter(in_range).drop("mark")
    )


def get_watermark_table(feed: Feed) -> Table:
    """Return the table of watermarks that a feed's latest load started from.

    It is created during bootstrap, which keeps one row per key. Without it, dropping a duplicate
    with the latest date would move the watermark backward.
    """
    key_cols = feed.mark.per if feed.mark else ()
    columns = {name: feed.stored.columns[name] for name in (*key_cols, "date")}
    return Table(f"{feed.stored.name}_marks", columns, key=key_cols)


def _build_watermark_write(feed: Feed, dates_df: DataFrame) -> Write:
    table = get_watermark_table(feed)
    return overwrite(
        table, compute_watermarks(dates_df, table.key).withColumnRenamed("mark", "date")
    )


def read_watermark_dates(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Read the keys and dates of a feed's saved watermarks and of all rows appended since."""
    watermark_table = get_watermark_table(feed)
    if not warehouse.holds(watermark_table):
        return warehouse.read(feed.loaded)
    appended_df = warehouse.appended_since(
        feed.loaded, warehouse.version(watermark_table) - 1
    )
    rows = warehouse.read(feed.loaded) if appended_df is None else appended_df
    landed_df = rows.filter(isnotnull("landed_id"))
    return landed_df.select(*watermark_table.columns).unionByName(
        warehouse.read(watermark_table)
    )


def stored_rows(feed: Feed, inputs: DataFolder) -> DataFrame:
    """Return a feed's initial history, which is empty if the source has only landed data."""
    if inputs.has(feed.landed) and not inputs.has(feed.stored):
        return create_empty_df(inputs.spark, feed.stored)
    return inputs.read(feed.stored)


def read_stored_as_loaded(feed: Feed, inputs: DataFolder) -> DataFrame:
    """Read the stored history, conformed to the loaded table's schema."""
    stored = stored_rows(feed, inputs).withColumn("is_new", lit(False))
    return stack([stored, create_empty_df(inputs.spark, feed.loaded)])


def copy_stored(
    feeds: Sequence[Feed], inputs: DataFolder, warehouse: Warehouse
) -> None:
    """Initialize missing warehouse tables as exact copies of the stored tables."""
    missing_feeds = [feed for feed in feeds if not warehouse.holds(feed.loaded)]
    writes = (
        overwrite(feed.loaded, read_stored_as_loaded(feed, inputs))
        for feed in missing_feeds
    )
    warehouse.commit(*writes, label="copy")
    warehouse.note_input_folder(inputs.path)


def deduplicate_stored_tables(
    feeds: Sequence[Feed], inputs: DataFolder, warehouse: Warehouse
) -> list[Feed]:
    """Deduplicate the tables that have not been bootstrapped yet, and return their feeds.

    The row that sorts first is kept for each key. A table that another job has already copied and
    modified is bootstrapped from its current contents.
    """
    new_feeds = [
        feed for feed in feeds if not warehouse.holds(get_watermark_table(feed))
    ]
    writes = []
    for feed in new_feeds:
        table = feed.loaded
        rows = (
            warehouse.read(table)
            if warehouse.holds(table)
            else read_stored_as_loaded(feed, inputs)
        )
        duplicates_df, unique_df = split_by_duplicate_keys(
            replace_nan_with_null(rows), table.key
        )
        deduped_df = unique_df.unionByName(
            first_per_key(duplicates_df, table.key, feed.stored.values)
        )
        writes += [overwrite(table, deduped_df), _build_watermark_write(feed, rows)]
    warehouse.commit(*writes, label="adoption")
    warehouse.note_input_folder(inputs.path)
    return new_feeds


def within_extract(feed: Feed, entries: DataFrame) -> DataFrame:
    """Set ``admitted`` for entries from their watermark (or the feed's first day) to its last day."""
    if not feed.mark:
        return entries.withColumn("admitted", lit(True))
    on_or_after_start = col("date") >= coalesce("mark", lit(feed.mark.first_day))
    return entries.withColumn(
        "admitted", on_or_after_start & DateRange(end=feed.mark.last_day).covers()
    )


def get_pending_table(feed: Feed, job: str, spark: SparkSession) -> Table:
    """Return the table of valid entries that ``job`` has read but deferred."""
    columns = dict(valid(feed.screen(create_empty_df(spark, feed.landed))).dtypes)
    return Table(
        _get_pending_table_name(feed, job), columns, key=(feed.row_id, "entry_pos")
    )


def _get_pending_table_name(feed: Feed, job: str) -> str:
    return f"{feed.stored.name}_{job}_waiting"


class _CandidateBatch(NamedTuple):
    """A feed's new and pending ``entries``, with the state writes (``records``) to commit on load."""

    feed: Feed
    entries: DataFrame
    records: list[Write]
    has_news: bool


def load(
    feeds: Sequence[Feed],
    inputs: DataFolder,
    warehouse: Warehouse,
    job: str = LOAD_JOB,
    entry_filter: EntryFilter = within_extract,
    metrics_callback: MetricsCallback = lambda feeds, entries: [],
    only: Column | None = None,
) -> None:
    """Load landed data for ``feeds`` and quarantine invalid entries in a single commit.

    Each ``job`` tracks its own processed files. If the predicate ``only`` is given, the landed
    rows that match it are loaded instead, and no entries are deferred.
    """
    spark = inputs.spark
    bootstrapped_feeds = deduplicate_stored_tables(feeds, inputs, warehouse)

    def prepare_batch(feed: Feed, scratch: str) -> _CandidateBatch | None:
        if only is None:
            input_batch = get_unprocessed_input(feed, inputs, warehouse, job, scratch)
        else:
            input_batch = InputBatch(
                inputs.spread(inputs.read(feed.landed).filter(only), feed.landed)
            )
        pending_dfs = []
        state_writes = list(input_batch.records if input_batch else ())
        if warehouse.holds(Table(_get_pending_table_name(feed, job), {})):
            pending_df = warehouse.read(get_pending_table(feed, job, spark))
            pending_dfs.append(pending_df.withColumn("waited", lit(True)))
        if not (input_batch or pending_dfs):
            return None
        landed_df = (
            input_batch.rows if input_batch else create_empty_df(spark, feed.landed)
        )
        entries = stack(
            [feed.screen(landed_df).withColumn("waited", lit(False)), *pending_dfs]
        )
        if feed.mark:
            dates_df = read_watermark_dates(feed, warehouse)
            watermarks_df = compute_watermarks(dates_df, feed.mark.per)
            entries = join_lookup(entries, watermarks_df, feed.mark.per, [feed.row_id])
            state_writes += (
                []
                if feed in bootstrapped_feeds
                else [_build_watermark_write(feed, dates_df)]
            )
        else:
            entries = entries.withColumn("mark", lit(None).cast("date"))
        return _CandidateBatch(
            feed, entry_filter(feed, entries), state_writes, has_news=bool(input_batch)
        )

    def build_writes(batch: _CandidateBatch) -> list[Write]:
        feed = batch.feed
        entries = valid(batch.entries)
        key_cols = batch.feed.stored.key
        candidates_df = entries.filter("admitted")
        if not batch.has_news and candidates_df.isEmpty():
            return []
        keys_df, pending_writes = run_concurrently(
            spark,
            lambda: refresh_stored_keys(feed, warehouse),
            lambda: _build_pending_writes(feed, entries, job) if only is None else [],
        )
        existing_keys_df = narrow_to_keys(keys_df, candidates_df, key_cols)
        new_df = get_new_rows(
            candidates_df, existing_keys_df, key_cols, feed.landing_order
        )
        return [
            append(feed.loaded, feed.completed(new_df, inputs)),
            *pending_writes,
            *batch.records,
        ]

    with temporary_folder(spark, shared_folder(spark)) as scratch:
        batches = list(
            filter(
                None,
                map_concurrently(spark, partial(prepare_batch, scratch=scratch), feeds),
            )
        )
        with cached(*(batch.entries for batch in batches)):
            writes = map_concurrently(spark, build_writes, batches)
            if active_batches := list(compress(batches, writes)):
                loaded = [batch.feed for batch in active_batches], [
                    batch.entries for batch in active_batches
                ]
                extra_writes = [
                    build_quarantine_write(warehouse, *loaded),
                    *metrics_callback(*loaded),
                ]
                warehouse.commit(*chain(*writes), *extra_writes, label=job)


def _build_pending_writes(feed: Feed, entries: DataFrame, job: str) -> list[Write]:
    """Build the writes that add entries to and remove entries from the pending table.

    Watermarks never move backward, so entries behind theirs cannot be loaded later.
    """
    is_pending = ~col("admitted") & is_not_true(col("date") < col("mark"))
    conditions = {
        append: is_pending & ~col("waited"),
        withdraw: ~is_pending & col("waited"),
    }
    has_rows = entries.agg(*map(bool_or, conditions.values())).first()
    if not any(has_rows):
        return []
    table = get_pending_table(feed, job, entries.sparkSession)
    return [
        write(table, entries.filter(condition))
        for write, condition in compress(conditions.items(), has_rows)
    ]


def _load_single_feed(
    feed: Feed, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    load([feed], DataFolder(spark, data_dir), warehouse)
    if feed.stored in (BANK_FEED.stored, SHARED_FEED.stored):
        SettledIds(warehouse).update()
    return warehouse.read(feed.loaded).select(*feed.stored.columns, "is_new")


def _with_stored_id(table: DataFrame) -> DataFrame:
    return table.withColumn("stored_id", when(~col("is_new"), col("id"))).drop(
        "id", "is_new"
    )


def bank_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract: DateRange = ALL_DATES,
) -> DataFrame:
    """Load new transactions from each account's watermark onward, and return the table."""
    return _load_single_feed(BANK_FEED.within(extract), spark, data_dir, output_dir)


def shared_expense_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new shared expenses, of any date, and return the table. Later edits are ignored."""
    return _load_single_feed(SHARED_FEED, spark, data_dir, output_dir)


def activity_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract: DateRange = ALL_DATES,
) -> DataFrame:
    """Load new activities from each owner's watermark onward, and return the table."""
    return _load_single_feed(ACTIVITY.within(extract), spark, data_dir, output_dir)


def daily_series_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract: DateRange = ALL_DATES,
) -> DataFrame:
    """Load new daily readings and return the table. Revisions are appended as separate rows."""
    return _with_stored_id(
        _load_single_feed(DAILY_SERIES.within(extract), spark, data_dir, output_dir)
    )


def heart_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract: DateRange = ALL_DATES,
) -> DataFrame:
    """Load new daily heart records and return the table. Revisions are appended as separate rows."""
    return _with_stored_id(
        _load_single_feed(HEART.within(extract), spark, data_dir, output_dir)
    )


def sleep_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract: DateRange = ALL_DATES,
) -> DataFrame:
    """Load new sleep sessions and return the table. Revisions are appended as separate rows."""
    return _with_stored_id(
        _load_single_feed(SLEEP.within(extract), spark, data_dir, output_dir)
    )

"""Streaming ingestion of landed files, appending only the first occurrence of each record.

Records are deduplicated against the target table, so these streams are stateless. A micro-batch's
rows, rejects and metrics are written in one commit labelled with the batch ID, and replayed batches
are skipped. Unlike scheduled loads, streams have no high-water mark and accept all late rows.

Files may arrive out of landing order. Each appended row stores its position in that order and is
replaced if an earlier version arrives later, so results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.functions.measures import total
from daybook.operators.execution import cached, map_concurrently
from daybook.operators.merging import get_earliest_rows, narrow_to_keys
from daybook.operators.shaping import stack
from daybook.plans.ingest.bank import BANK_FEED
from daybook.plans.ingest.feed import Feed, valid
from daybook.plans.ingest.fitness import FITNESS_FEEDS
from daybook.plans.ingest.quarantine import build_quarantine_write
from daybook.plans.ingest.shared import SHARED_FEED
from daybook.plans.loading.incremental import copy_stored
from daybook.plans.loading.stored_keys import refresh_stored_keys
from daybook.schemas import Table
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse, Write, append, upsert
from daybook.streaming.runner import AVAILABLE_NOW, CommitFn, Pace, commit_each_batch

FITNESS_LOAD_METRICS = Table(
    "fitness_tallies",
    {
        "owner_id": "bigint",
        "feed": "string",
        "responses": "bigint",
        "valid_entries": "bigint",
        "appended": "bigint",
    },
    key=("owner_id", "feed"),
)

# Builds extra writes for a micro-batch from its raw rows and each feed's validated and new rows.
MetricsFn = Callable[[DataFrame, Sequence[DataFrame], Sequence[DataFrame]], list[Write]]


def stream_load(
    feeds: Sequence[Feed],
    inputs: DataFolder,
    warehouse: Warehouse,
    pace: Pace = AVAILABLE_NOW,
    metrics_fn: MetricsFn = lambda batch_df, screened, added: [],
) -> None:
    """Stream the landed table shared by ``feeds`` into each feed's target table."""
    source = feeds[0].landed
    copy_stored(feeds, inputs, warehouse)

    def deduplicate(feed: Feed, screened: DataFrame) -> DataFrame:
        key, valid_df = feed.stored.key, valid(screened)
        existing = narrow_to_keys(refresh_stored_keys(feed, warehouse), valid_df, key)
        return feed.completed(
            get_earliest_rows(valid_df, existing, key, feed.landing_order), inputs
        )

    def build_upserts(feed: Feed, deduped_df: DataFrame) -> list[Write]:
        # Skip empty upserts, which would still add a join to every read of the table.
        updates_df = deduped_df.filter("displaces")
        return [upsert(feed.loaded, updates_df)] if updates_df.count() else []

    def load_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        repartitioned_df = inputs.spread(batch_df, source)
        with (
            cached(*(feed.screen(repartitioned_df) for feed in feeds)) as screened,
            cached(
                *map_concurrently(inputs.spark, deduplicate, feeds, screened)
            ) as deduped_dfs,
        ):
            added = [df.filter(~col("displaces")) for df in deduped_dfs]
            commit(
                *(append(feed.loaded, df) for feed, df in zip(feeds, added)),
                *chain(
                    *map_concurrently(inputs.spark, build_upserts, feeds, deduped_dfs)
                ),
                build_quarantine_write(warehouse, feeds, screened),
                *metrics_fn(batch_df, screened, added),
            )

    stream_df = inputs.stream(source, pace.files_per_batch)
    commit_each_batch(stream_df, load_batch, warehouse, source.name, pace)


def _read_appended_rows(feed: Feed, warehouse: Warehouse) -> DataFrame:
    appended_df = warehouse.read(feed.loaded).filter("is_new")
    return appended_df.select(*feed.stored.columns, col("landed_id").alias(feed.row_id))


def stream_bank_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest bank pages as they arrive, append new transactions, and return the appended rows."""
    warehouse = Warehouse(spark, output_dir)
    stream_load([BANK_FEED], DataFolder(spark, data_dir), warehouse, pace)
    return _read_appended_rows(BANK_FEED, warehouse)


def stream_shared_expense_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest redelivered expense histories, append new expenses, and return the appended rows."""
    warehouse = Warehouse(spark, output_dir)
    stream_load([SHARED_FEED], DataFolder(spark, data_dir), warehouse, pace)
    return _read_appended_rows(SHARED_FEED, warehouse)


def _sum_metrics(metrics_df: DataFrame) -> DataFrame:
    sum_exprs = (total(name).alias(name) for name in FITNESS_LOAD_METRICS.values)
    return metrics_df.groupBy(*FITNESS_LOAD_METRICS.key).agg(*sum_exprs)


def _compute_fitness_metrics(
    responses: DataFrame, screened: Sequence[DataFrame], added: Sequence[DataFrame]
) -> list[Write]:
    sources = {
        "responses": [responses],
        "valid_entries": map(valid, screened),
        "appended": added,
    }
    indicators_df = stack(
        df.select(*FITNESS_LOAD_METRICS.key, lit(1).alias(metric))
        for metric, dfs in sources.items()
        for df in dfs
    )
    return [append(FITNESS_LOAD_METRICS, _sum_metrics(indicators_df))]


def stream_fitness_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Route mixed fitness responses to their four tables and return metrics per owner and feed."""
    warehouse = Warehouse(spark, output_dir)
    stream_load(
        FITNESS_FEEDS,
        DataFolder(spark, data_dir),
        warehouse,
        pace,
        _compute_fitness_metrics,
    )
    return _sum_metrics(warehouse.read(FITNESS_LOAD_METRICS))

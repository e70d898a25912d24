"""Helpers for running checkpointed streaming queries and writing their results to tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from daybook.schemas import Table
from daybook.sources.warehouse import Warehouse, upsert


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a file stream.

    With an ``interval``, such as ``"1 minute"``, the query runs indefinitely. Without one, it
    processes the available files and stops. ``files_per_batch`` limits the micro-batch size.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()

CommitFn = Callable[..., None]


def run_stream(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, trigger_config: Pace
) -> None:
    """Run a streaming query until it terminates, checkpointing in the warehouse with its output."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    checkpoint_dir = f"{warehouse.root}/_checkpoints/{name}"
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def commit_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, CommitFn], None],
    warehouse: Warehouse,
    name: str,
    trigger_config: Pace,
) -> None:
    """Pass each micro-batch to ``process_batch`` exactly once, with a function to commit its writes.

    Commits are labelled with the batch ID, so a replayed batch that already committed is skipped.
    """
    may_be_replay = True

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        label = f"{name}_{batch_id}"
        # Only the first micro-batch after startup can be a replay.
        if not (may_be_replay and warehouse.has_committed(label)):
            process_batch(batch_df, partial(warehouse.commit, label=label))
        may_be_replay = False

    run_stream(
        stream_df.writeStream.foreachBatch(run_batch), warehouse, name, trigger_config
    )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, table: Table, warehouse: Warehouse, trigger_config: Pace
) -> DataFrame:
    """Upsert a streaming aggregate into ``table`` and return the table once the query terminates.

    Each micro-batch writes only the keys that changed. It writes full values rather than deltas,
    so replaying a micro-batch after a restart is idempotent.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        warehouse.commit(upsert(table, updates_df), label=f"{table.name}_{batch_id}")

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_stream(writer, warehouse, table.name, trigger_config)
    return warehouse.read(table)

"""Tracks each feed's processed files so that no load parses a file twice.

The landed files are anti-joined with a table of processed files to produce the next load's
manifest. The manifest is read in batches, which bounds the number of files in any query plan
regardless of the size of the backlog.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

from pyspark.sql import DataFrame

from daybook.plans.ingest.feed import Feed
from daybook.schemas import Table
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse, Write, append

FILES_PER_GROUP = 2000

_FILE_COLUMNS = {"path": "string", "bytes": "bigint", "modified": "timestamp"}


class InputBatch(NamedTuple):
    """Landed rows to load, and the writes that mark their files as processed."""

    rows: DataFrame
    records: tuple[Write, ...] = ()


def get_unprocessed_input(
    feed: Feed, inputs: DataFolder, warehouse: Warehouse, job: str, scratch: str
) -> InputBatch | None:
    """Read the files added or modified since ``job`` last loaded ``feed``, or return None if none were.

    They form a single input batch, in which precedence follows landing order rather than file
    order. If they span several path batches, those are first staged in the ``scratch`` folder.
    """
    processed_table = Table(f"{feed.stored.name}_{job}_files", _FILE_COLUMNS)
    files_df = inputs.files(feed.landed)
    if not warehouse.holds(processed_table):
        # Files are listed before they are read, so one that lands in between is just reprocessed.
        return InputBatch(
            inputs.read_spread(feed.landed), (append(processed_table, files_df),)
        )

    manifest_df = files_df.join(
        warehouse.read(processed_table), list(_FILE_COLUMNS), "left_anti"
    ).hint("rebalance")
    batch_dfs = (
        inputs.read_files(feed.landed, paths)
        for paths in _iter_path_batches(manifest_df)
    )
    first_dfs = list(islice(batch_dfs, 2))
    if not first_dfs:
        return None
    landed_df = first_dfs[0]
    if len(first_dfs) > 1:
        staging_path = f"{scratch}/{processed_table.name}"
        for batch_df in chain(first_dfs, batch_dfs):
            batch_df.write.mode("append").parquet(staging_path)
        landed_df = inputs.read_files(feed.landed, [staging_path])
    return InputBatch(
        inputs.spread(landed_df, feed.landed), (append(processed_table, manifest_df),)
    )


def _iter_path_batches(manifest_df: DataFrame) -> Iterator[list[str]]:
    paths = (file.path for file in manifest_df.select("path").toLocalIterator())
    while batch := list(islice(paths, FILES_PER_GROUP)):
        yield batch

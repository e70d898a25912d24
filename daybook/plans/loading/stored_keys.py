"""A bucketed index of a loaded table's keys, so that loads never shuffle the stored keys.

An input batch is partitioned to match the buckets, and each task compares it against one bucket.
The index is refreshed incrementally with whatever any job has written since its last use. It is
rebuilt only if rows were deleted, or if the loaded table has grown fourfold and needs more buckets.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from daybook.operators.merging import with_key_hash
from daybook.operators.shaping import replace_nan_with_null
from daybook.plans.ingest.feed import Feed
from daybook.schemas import KEY_HASH, Table
from daybook.sources.warehouse import Warehouse, Write, append, overwrite

# A task holds a bucket's keys in memory while writing them, at several times their Parquet size.
TABLE_BYTES_PER_BUCKET = 32 << 20

_MAX_BUCKETS = 1 << 16


def get_key_table(feed: Feed, buckets: int = 0) -> Table:
    """Return the table of stored keys and the landing positions of their versions."""
    key_cols = feed.stored.key
    position_cols = ("batch", "landed_id", "entry_pos")
    columns = {name: feed.loaded.columns[name] for name in (*key_cols, *position_cols)}
    layout = {"cluster_by": ("date",) if "date" in key_cols else (), "buckets": buckets}
    return Table(
        f"{feed.stored.name}_keys", {**columns, KEY_HASH: "bigint"}, key_cols, **layout
    )


def refresh_stored_keys(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Refresh and return a feed's key index. An upserted key appears once per version."""
    version = warehouse.version(feed.loaded)
    metadata = warehouse.note(get_key_table(feed))
    buckets = metadata.get("buckets", 0)
    if metadata.get("version") != version:
        required_buckets = _compute_bucket_count(
            feed.loaded, warehouse, at_least=buckets
        )
        write, source_df = append, None
        if required_buckets == buckets:
            source_df = warehouse.appended_since(
                feed.loaded, metadata["version"], upserts=True
            )
        if source_df is None:
            write = overwrite
            source_df = warehouse.read(feed.loaded)
            buckets = required_buckets
        index_write = write(
            get_key_table(feed, buckets),
            with_key_hash(replace_nan_with_null(source_df), feed.stored.key),
        )
        warehouse.commit(
            index_write.noting(version=version, buckets=buckets), label="keys"
        )
    return warehouse.read(get_key_table(feed, buckets)).withColumnRenamed(
        "landed_id", feed.row_id
    )


@dataclass(frozen=True)
class SeenKeys:
    """A separate bucketed key index for rows that a job has processed but does not store.

    Any non-key columns of ``table`` are stored alongside the keys.
    """

    warehouse: Warehouse
    table: Table

    def read(self) -> DataFrame:
        """Read all committed keys with their hashes."""
        return with_key_hash(
            self.warehouse.read(self._dealt_into(self._buckets())), self.table.key
        )

    def adding(self, df: DataFrame) -> Write:
        """Build a write that adds the keys of ``df``, rebucketing if more buckets are needed."""
        current_buckets = self._buckets()
        df = df.select(*self.table.columns)
        if (
            _compute_bucket_count(self.table, self.warehouse, at_least=current_buckets)
            != current_buckets
        ):
            return self.replacing(df.unionByName(self.read().drop(KEY_HASH)))
        keys_df = with_key_hash(df, self.table.key)
        return append(self._dealt_into(current_buckets), keys_df).noting(
            buckets=current_buckets
        )

    def replacing(self, df: DataFrame) -> Write:
        """Build a write that overwrites the index with the keys of ``df``."""
        buckets = _compute_bucket_count(
            self.table, self.warehouse, at_least=self._buckets()
        )
        keys_df = with_key_hash(df.select(*self.table.columns), self.table.key)
        return overwrite(self._dealt_into(buckets), keys_df).noting(buckets=buckets)

    def _buckets(self) -> int:
        return self.warehouse.note(self.table).get("buckets", 0)

    def _dealt_into(self, buckets: int) -> Table:
        columns = {**self.table.columns, KEY_HASH: "bigint"}
        return (
            replace(self.table, columns=columns, buckets=buckets)
            if buckets
            else self.table
        )


def _compute_bucket_count(table: Table, warehouse: Warehouse, at_least: int) -> int:
    buckets = at_least or warehouse.spark.sparkContext.defaultParallelism
    size_bytes = warehouse.size(table)
    while buckets * TABLE_BYTES_PER_BUCKET < size_bytes:
        buckets *= 4
    return min(buckets, _MAX_BUCKETS)

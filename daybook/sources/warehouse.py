"""The output warehouse: Parquet tables with atomic commits.

If a job fails midway, overwriting Parquet in place loses the table, and appending in place leaves
a partial load. Each write therefore goes to its own folder (a part) and becomes visible only once
an empty marker file confirms that all writes in its commit are complete::

    <root>/<table>/part=<commit>.<mode>/...
    <root>/_commits/<commit>

Small parts are merged by size-tiered compaction as they accumulate. Each row keeps its original
commit number, so merging affects neither the table version nor incremental reads.

Files are never renamed or deleted, which makes this safe on object stores and for concurrent
readers. Each table supports one writer at a time, except that plain appends may run concurrently.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybook.functions.conditions import all_of
from daybook.operators.execution import map_concurrently
from daybook.operators.shaping import conform_to_schema, create_empty_df
from daybook.schemas import Table
from daybook.settings import ALL_DATES, DateRange
from daybook.sources.filesystem import (
    create_marker,
    folder_bytes,
    qualify_path,
    is_file,
    list_names,
    read_text_file,
    write_text_file,
)
from daybook.sources.layout import read_parts, write_part
from daybook.sources.scratch import create_scratch_folder

# Compaction needs at least MERGE_PARTS parts totalling at least MERGE_GROWTH times the largest.
# This keeps the part count low while rewriting each row only a logarithmic number of times.
MERGE_PARTS = 8
MERGE_GROWTH = 3

_REPLACING_MODES = ("upsert", "withdraw")

FilterFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Write:
    """A pending write to a single table."""

    mode: str
    table: Table
    rows: DataFrame
    note: Mapping[str, Any] = field(default_factory=dict)

    def noting(self, **note: Any) -> Write:
        """Return a copy of this write with JSON metadata attached, such as the table's lineage."""
        return replace(self, note=note)


def overwrite(table: Table, rows: DataFrame) -> Write:
    """Build a write that overwrites the table with ``rows``."""
    return Write("overwrite", table, conform_to_schema(rows, table))


def append(table: Table, rows: DataFrame) -> Write:
    """Build a write that appends ``rows`` to the table."""
    return Write("append", table, conform_to_schema(rows, table))


def upsert(table: Table, rows: DataFrame) -> Write:
    """Build a write that upserts ``rows``, replacing all committed rows with the same keys."""
    return Write("upsert", table, conform_to_schema(rows, table))


def withdraw(table: Table, rows: DataFrame) -> Write:
    """Build a write that deletes all previously committed rows whose keys appear in ``rows``."""
    return Write("withdraw", table, rows.select(*table.key))


class ChangeSet(NamedTuple):
    """The ``appended`` rows and any upserted or deleted (``revised``) keys in a range of commits.

    An appended row whose key is in ``revised`` may have since been removed.
    """

    appended: DataFrame
    revised: DataFrame | None


def count_parts_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest parts to compact, given their sizes from newest to oldest."""
    counts = range(len(sizes), MERGE_PARTS - 1, -1)
    return next(
        (n for n in counts if sum(sizes[:n]) >= MERGE_GROWTH * max(sizes[:n])), 0
    )


def _all(rows: DataFrame) -> DataFrame:
    return rows


class _Part(NamedTuple):
    commit: str
    mode: str

    def __str__(self) -> str:
        return f"part={self.commit}.{self.mode}"

    @property
    def number(self) -> int:
        return int(self.commit[:9])

    @property
    def tier(self) -> int:
        """The compaction level. A compacted part's name sorts after the parts it replaces."""
        return int(self.commit.split("-")[0][10:] or 0)


class Warehouse:
    """Versioned tables stored under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or create_scratch_folder(spark)
        # Committed parts are immutable, so their sizes can be cached.
        self._bytes_in = cache(partial(folder_bytes, spark))

    def commit(self, *writes: Write, label: str = "job") -> None:
        """Execute ``writes`` concurrently, then commit them atomically."""
        if not writes:
            return
        tables = {write.table.name: write.table for write in writes}
        existing = {name: self._parts(table) for name, table in tables.items()}
        version = 1 + max(
            (parts[-1].number for parts in existing.values() if parts), default=0
        )
        commit_id = f"{version:09d}-{uuid4().hex[:12]}-{label}"

        def stage_write(write: Write) -> None:
            rows = write.rows.withColumn("_commit", lit(version))
            self._save(write.table, _Part(commit_id, write.mode), rows, note=write.note)

        map_concurrently(self.spark, stage_write, writes)
        create_marker(self.spark, self._marker(commit_id))
        to_compact = [
            tables[name]
            for name, parts in existing.items()
            if len(parts) + 1 >= MERGE_PARTS
        ]
        map_concurrently(self.spark, self._merge_small_parts, to_compact)

    def has_committed(self, label: str) -> bool:
        """Return whether a commit with ``label`` has completed, so that a replay can be skipped."""
        return bool(list_names(self.spark, f"{self.root}/_commits", f"*-{label}"))

    def holds(self, table: Table) -> bool:
        """Return whether ``table`` has at least one commit, even an empty one."""
        return self.version(table) > 0

    def version(self, table: Table) -> int:
        """Return the version of ``table``, which starts at 0 and increases with every commit."""
        return next((part.number for part in self._live_parts(table)), 0)

    def note(self, table: Table) -> dict[str, Any]:
        """Return the metadata of the latest commit to ``table``; see :meth:`Write.noting`."""
        return self._note_of(table, self._live_parts(table))

    def size(self, table: Table) -> int:
        """Return the number of bytes read by a full table scan."""
        return sum(self._sizes(table, self._live_parts(table)))

    def read(
        self, table: Table, date_range: DateRange = ALL_DATES, narrow: FilterFn = _all
    ) -> DataFrame:
        """Read a snapshot of ``table``, unaffected by later commits. Empty if never written.

        ``narrow`` filters each scan by key, before the anti join that removes superseded rows.
        """
        parts = self._live_parts(table)
        data_parts = [part for part in parts if part.mode != "withdraw"]
        if not data_parts:
            return create_empty_df(self.spark, table)
        return self._not_replaced(table, data_parts, parts, date_range, narrow).select(
            *table.columns
        )

    def appended_since(
        self, table: Table, version: int, upserts: bool = False
    ) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if the changes were not append-only.

        If ``upserts`` is true, upserted rows are treated as appended.
        """
        parts = [part for part in self._live_parts(table) if part.number > version]
        if not all(
            part.mode == "append" or (upserts and part.mode == "upsert")
            for part in parts
        ):
            return None
        return self._written_since(table, parts, version)

    def changes_since(self, table: Table, version: int) -> ChangeSet | None:
        """Return the changes after ``version``, or None if the table was fully rewritten."""
        parts = [part for part in self._live_parts(table) if part.number > version]
        if any(part.mode == "overwrite" for part in parts):
            return None
        appends = [part for part in parts if part.mode == "append"]
        mutations = [part for part in parts if part.mode in _REPLACING_MODES]
        return ChangeSet(
            self._written_since(table, appends, version),
            (
                self._written_since(table, mutations, version)[list(table.key)]
                if mutations
                else None
            ),
        )

    def input_folder(self) -> str | None:
        """Return the input folder of the most recent load, if any."""
        return read_text_file(self.spark, f"{self.root}/_input_folder")

    def note_input_folder(self, path: str) -> None:
        """Record the input folder that contains this warehouse's landed tables and settings."""
        path = qualify_path(self.spark, path)
        if path not in (self.input_folder(), qualify_path(self.spark, self.root)):
            write_text_file(self.spark, f"{self.root}/_input_folder", path)

    def compact(self, table: Table, max_parts: int = 1) -> None:
        """Rewrite ``table`` as one part if it has more than ``max_parts``, to keep reads fast."""
        parts = self._live_parts(table)
        if len(parts) > max_parts:
            rows = self.read(table).withColumn("_commit", lit(parts[0].number))
            self._replace(table, parts, "overwrite", rows)

    def unused_folders(self, *tables: Table) -> list[str]:
        """List the folders of superseded and uncommitted parts, for all tables by default.

        Delete them only between jobs.
        """
        tables = tables or [
            Table(name, {}) for name in list_names(self.spark, self.root, "[!_.]*")
        ]
        return [
            self._folder(table, part)
            for table in tables
            for part in sorted(
                set(self._parts(table)).difference(self._live_parts(table))
            )
        ]

    def _merge_small_parts(self, table: Table) -> None:
        live_parts = self._live_parts(table)
        for mode in (*_REPLACING_MODES, "append"):
            candidates = [part for part in live_parts if part.mode == mode]
            selected = candidates[
                : count_parts_to_compact(self._sizes(table, candidates))
            ]
            if not selected:
                continue
            # Only a full rewrite purges tombstones; it pays off once they exceed half the table.
            if mode == "withdraw" and 2 * sum(
                self._sizes(table, candidates)
            ) > self.size(table):
                self.compact(table)
            else:
                self._replace(
                    table,
                    selected,
                    mode,
                    self._not_replaced(table, selected, live_parts),
                )
            live_parts = self._live_parts(table)

    def _replace(
        self, table: Table, parts: Sequence[_Part], mode: str, rows: DataFrame
    ) -> None:
        tier = 1 + max(part.tier for part in parts)
        commit_id = f"{parts[0].number:09d}_{tier:09d}-{uuid4().hex[:12]}-merge"
        covered = set().union(*(self._covered_by(table, part) for part in parts))
        replaced = [name for name in map(str, self._parts(table)) if name in covered]
        note = self._note_of(table, parts)
        rows = rows.select(*table.columns, "_commit")
        self._save(table, _Part(commit_id, mode), rows, note=note, replaces=replaced)
        create_marker(self.spark, self._marker(commit_id))

    def _save(
        self, table: Table, part: _Part, rows: DataFrame, **sidecars: Any
    ) -> None:
        folder = self._folder(table, part)
        write_part(rows, table, folder)
        for name, content in sidecars.items():
            if content:
                write_text_file(
                    self.spark, f"{folder}/_{name}.json", json.dumps(content)
                )

    def _beside(self, table: Table, part: _Part, name: str) -> Any:
        sidecar_json = read_text_file(
            self.spark, f"{self._folder(table, part)}/_{name}.json"
        )
        return json.loads(sidecar_json or "{}")

    def _note_of(self, table: Table, parts: Sequence[_Part]) -> dict[str, Any]:
        latest_parts = (part for part in parts if part.number == parts[0].number)
        return next(
            filter(None, (self._beside(table, part, "note") for part in latest_parts)),
            {},
        )

    def _not_replaced(
        self,
        table: Table,
        parts: list[_Part],
        live_parts: list[_Part],
        date_range: DateRange = ALL_DATES,
        narrow: FilterFn = _all,
    ) -> DataFrame:
        """Return the rows of ``parts`` whose keys no later commit has upserted or deleted."""
        rows = narrow(self._scan(table, parts, date_range))
        min_version = parts[-1].number
        mutations = [
            p
            for p in live_parts
            if p.mode in _REPLACING_MODES and p.number > min_version
        ]
        if not mutations:
            return rows
        mutations_df = narrow(self._scan(table, mutations))
        latest_df = mutations_df.groupBy(*table.key).agg(
            F.max("_commit").alias("_commit")
        )
        same_key = all_of(
            col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in table.key
        )
        is_older = col("old._commit") < col("new._commit")
        return rows.alias("old").join(
            latest_df.alias("new"), same_key & is_older, "left_anti"
        )

    def _written_since(
        self, table: Table, parts: list[_Part], version: int
    ) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, table)
        return (
            self._scan(table, parts)
            .filter(col("_commit") > version)
            .select(*table.columns)
        )

    def _scan(
        self, table: Table, parts: list[_Part], date_range: DateRange = ALL_DATES
    ) -> DataFrame:
        versioned = replace(table, columns={**table.columns, "_commit": "int"})
        return read_parts(
            self.spark,
            versioned,
            self._folder(table),
            list(map(str, parts)),
            date_range,
        )

    def _live_parts(self, table: Table) -> list[_Part]:
        """List committed, non-superseded parts, from the newest back to the latest overwrite."""
        live_parts, covered = [], set()
        for part in reversed(self._parts(table)):
            if str(part) in covered or not is_file(
                self.spark, self._marker(part.commit)
            ):
                continue
            # If concurrent appenders compacted the same part, use only one of the results.
            if covered.isdisjoint(covered_by_part := self._covered_by(table, part)):
                live_parts.append(part)
                covered |= covered_by_part
                if part.mode == "overwrite":
                    break
        return live_parts

    def _covered_by(self, table: Table, part: _Part) -> set[str]:
        return {
            str(part),
            *(self._beside(table, part, "replaces") if part.tier else ()),
        }

    def _sizes(self, table: Table, parts: Sequence[_Part]) -> list[int]:
        return [self._bytes_in(self._folder(table, part)) for part in parts]

    def _parts(self, table: Table) -> list[_Part]:
        names = list_names(self.spark, self._folder(table), "part=*")
        return [_Part(*name.removeprefix("part=").rsplit(".", 1)) for name in names]

    def _marker(self, commit_id: str) -> str:
        return f"{self.root}/_commits/{commit_id}"

    def _folder(self, table: Table, *part: _Part) -> str:
        return "/".join([self.root, table.name, *map(str, part)])

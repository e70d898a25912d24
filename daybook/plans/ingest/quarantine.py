"""Quarantine table that retains rejected input so that it can be repaired."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daybook.operators.merging import narrow_to_keys
from daybook.operators.shaping import conform_to_schema, stack
from daybook.plans.ingest.feed import Feed
from daybook.schemas import Table
from daybook.sources.warehouse import Warehouse, Write, append

QUARANTINE = Table(
    "quarantine",
    {
        "source_table": "string",
        "row_id": "bigint",
        "entry_pos": "int",
        "owner_id": "bigint",
        "reason": "string",
        "raw": "string",
    },
    key=("source_table", "row_id", "entry_pos"),
)


def rejects(feed: Feed, screened: DataFrame) -> DataFrame:
    """Return the entries that failed validation, in the quarantine schema."""
    lineage = {"source_table": lit(feed.landed.name), "row_id": col(feed.row_id)}
    invalid = screened.filter(col("reason").isNotNull())
    return invalid.withColumns(lineage).select(*QUARANTINE.columns)


def build_quarantine_write(
    warehouse: Warehouse, feeds: Sequence[Feed], screened: Sequence[DataFrame]
) -> Write:
    """Build a write that appends each feed's rejected entries, skipping any already quarantined."""
    rejected = conform_to_schema(stack(map(rejects, feeds, screened)), QUARANTINE)
    join_keys = list(QUARANTINE.key)
    if warehouse.holds(QUARANTINE):
        rejected = rejected.join(
            narrow_to_keys(warehouse.read(QUARANTINE), rejected, join_keys),
            join_keys,
            "left_anti",
        )
    return append(QUARANTINE, rejected)

"""Last-write-wins merges that apply the corrections an append-only load ignores.

A merge reads only the files that have landed since the last merge, and writes only changed keys.
Files may arrive out of order: a bucketed index records the landing position of each key's merged
versions, so a late-arriving older version cannot revert an update or delete.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    every,
    isnull,
    lit,
    struct,
    when,
)

from daybook.functions.conditions import first_matching_name, is_not_true
from daybook.operators.execution import cached
from daybook.operators.lookup import salted_join
from daybook.operators.merging import get_latest_rows, narrow_to_keys
from daybook.operators.shaping import create_empty_df, stack
from daybook.plans.categories.rules import get_bank_rules, match_rules
from daybook.plans.ingest.bank import BANK_FEED
from daybook.plans.ingest.feed import WHOLE_ROW_POS, Feed, valid
from daybook.plans.ingest.quarantine import build_quarantine_write
from daybook.plans.ingest.shared import SHARED_FEED, filter_deleted_records
from daybook.plans.loading.incremental import (
    deduplicate_stored_tables,
    copy_stored,
    stored_rows,
)
from daybook.plans.loading.progress import get_unprocessed_input
from daybook.plans.loading.stored_keys import SeenKeys
from daybook.schemas import CATEGORY_RULES, Table
from daybook.sources.data_folder import DataFolder
from daybook.sources.filesystem import temporary_folder
from daybook.sources.scratch import materialize, shared_folder
from daybook.sources.warehouse import Warehouse, Write, append, upsert, withdraw

REVISION_JOB = "revision"

# Bank-supplied columns used for change detection. The category is excluded because we derive it.
_COMPARED_COLUMNS = ("name", "date", "merchant_name", "amount")
_WRITERS_BY_ACTION = {"insert": append, "update": upsert, "delete": withdraw}

# Diffs the latest versions against their keys' stored rows, returning each change with its ``action``.
Compare = Callable[[DataFrame, DataFrame], DataFrame]


def get_merged_key_index(feed: Feed, warehouse: Warehouse) -> SeenKeys:
    """Return the index of merged keys and the landing positions of their versions."""
    key_schema = {name: feed.stored.columns[name] for name in feed.stored.key}
    position_schema = dict(zip(feed.landing_order, ("bigint", "bigint", "int")))
    return SeenKeys(
        warehouse,
        Table(
            f"{feed.stored.name}_merged_places",
            key_schema | position_schema,
            tuple(key_schema),
        ),
    )


def merge_latest(
    feed: Feed,
    inputs: DataFolder,
    warehouse: Warehouse,
    compare: Compare,
    get_tombstones: Callable[[DataFrame], list[DataFrame]] = lambda landed_df: [],
) -> DataFrame:
    """Merge a feed's unprocessed files in one commit, and return the applied changes.

    ``get_tombstones`` extracts the deletion records, which the feed itself skips, from landed rows.
    If there are no unprocessed files, nothing is written.
    """
    spark = inputs.spark
    key_cols = feed.stored.key
    key_index = get_merged_key_index(feed, warehouse)
    with temporary_folder(spark, shared_folder(spark)) as scratch:
        input_batch = get_unprocessed_input(
            feed, inputs, warehouse, REVISION_JOB, scratch
        )
        if input_batch is None:
            return create_empty_df(spark, feed.loaded).withColumn(
                "action", lit(None).cast("string")
            )
        with cached(feed.screen(input_batch.rows)) as (entries_df,):
            versions_df = stack([valid(entries_df), *get_tombstones(input_batch.rows)])
            merged_keys_df = narrow_to_keys(key_index.read(), versions_df, key_cols)
            with cached(
                get_latest_rows(
                    versions_df, merged_keys_df, key_cols, feed.landing_order
                )
            ) as (latest,):
                filter_to_batch = partial(narrow_to_keys, delivery=latest, key=key_cols)
                stored = warehouse.read(feed.loaded, narrow=filter_to_batch)
                changes_df = materialize(
                    compare(feed.completed(latest, inputs), stored)
                )
                warehouse.commit(
                    *_build_change_writes(feed, changes_df),
                    key_index.adding(latest),
                    build_quarantine_write(warehouse, [feed], [entries_df]),
                    *input_batch.records,
                    label=REVISION_JOB,
                )
    return changes_df


def _build_change_writes(feed: Feed, changes_df: DataFrame) -> list[Write]:
    """Build one write per action that has rows. Even an empty upsert would add a join to every read."""
    conditions = {
        write: col("action") == action for action, write in _WRITERS_BY_ACTION.items()
    }
    non_empty = compress(
        conditions.items(), changes_df.agg(*map(bool_or, conditions.values())).first()
    )
    return [
        write(feed.loaded, changes_df.filter(condition))
        for write, condition in non_empty
    ]


def _as_revision(versions_df: DataFrame, is_new: Column) -> DataFrame:
    """Set ``is_new`` and clear the landing position, so no earlier version can replace the revision."""
    null_position = {
        "batch": lit(None).cast("bigint"),
        "entry_pos": lit(None).cast("int"),
    }
    return versions_df.withColumns({"is_new": is_new, **null_position})


def _with_action(
    feed: Feed, latest: DataFrame, stored: DataFrame, payload: Column
) -> DataFrame:
    """Add ``was_new`` and the ``action``: insert, update, or null where ``payload`` is unchanged."""
    key_cols = list(feed.stored.key)
    # All stored rows for a key match a version if and only if their min and max both do.
    bounds_df = stored.groupBy(key_cols).agg(
        F.min(payload).alias("low"),
        F.max(payload).alias("high"),
        every("is_new").alias("was_new"),
    )
    is_changed = (col("low") != payload) | (col("high") != payload)
    action = first_matching_name(insert=isnull("low"), update=is_changed)
    return latest.join(bounds_df, key_cols, "left").withColumn("action", action)


def bank_revisions(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Diff ``latest`` against ``stored`` and return changes with ``action`` insert or update."""
    diff_df = _with_action(BANK_FEED, latest, stored, struct(*_COMPARED_COLUMNS))
    revisions_df = _as_revision(diff_df, coalesce("was_new", lit(True)))
    return revisions_df.select(*BANK_FEED.loaded.columns, "action").dropna(
        subset="action"
    )


def expense_revisions(
    latest: DataFrame, stored: DataFrame, history: DataFrame
) -> DataFrame:
    """Diff ``latest`` against ``stored`` and return changes with ``action`` insert, update or delete.

    An expense is new unless it is in the table's initial ``history``. A historical row is updated
    the first time it lands; after that, resending it unchanged is a no-op.
    """
    key_cols = list(SHARED_FEED.stored.key)
    payload = struct(
        *SHARED_FEED.stored.values, isnull("landed_id").alias("never_landed")
    )
    delete_action = first_matching_name(delete=is_not_true(col("action") == "insert"))
    action = when(isnull("deleted_at"), col("action")).otherwise(delete_action)
    diff_df = _with_action(SHARED_FEED, latest, stored, payload).withColumn(
        "action", action
    )
    history_keys_df = (
        narrow_to_keys(history, latest, key_cols)
        .selectExpr(*key_cols, "true AS was_stored")
        .distinct()
    )
    changes_df = diff_df.dropna(subset="action").join(history_keys_df, key_cols, "left")
    return _as_revision(changes_df, isnull("was_stored")).select(
        *SHARED_FEED.loaded.columns, "action"
    )


def merge_bank_changes(inputs: DataFolder, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest landed version of each transaction, and return the applied changes."""
    copy_stored([BANK_FEED], inputs, warehouse)
    return merge_latest(BANK_FEED, inputs, warehouse, bank_revisions)


def bank_upsert_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revised amounts and late-arriving rows into the bank table, and return the changes."""
    changes_df = merge_bank_changes(
        DataFolder(spark, data_dir), Warehouse(spark, output_dir)
    )
    return changes_df.select(*BANK_FEED.stored.columns, "action")


def merge_expense_changes(inputs: DataFolder, warehouse: Warehouse) -> DataFrame:
    """Upsert each expense's latest landed version, or delete the expense if that is a tombstone.

    Expenses absent from the batch are left unchanged. Returns the applied changes.
    """

    def get_tombstones(landed_df: DataFrame) -> list[DataFrame]:
        tombstones_df = filter_deleted_records(landed_df).withColumn(
            "entry_pos", lit(WHOLE_ROW_POS)
        )
        return [
            tombstones_df.select(
                *SHARED_FEED.stored.key, *SHARED_FEED.landing_order, "deleted_at"
            )
        ]

    deduplicate_stored_tables([SHARED_FEED], inputs, warehouse)
    compare = partial(expense_revisions, history=stored_rows(SHARED_FEED, inputs))
    return merge_latest(SHARED_FEED, inputs, warehouse, compare, get_tombstones)


def expense_change_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply landed expense inserts, updates and deletes, and return the table with ``origin`` added."""
    inputs = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    merge_expense_changes(inputs, warehouse)
    is_new = col("is_new")
    origin = first_matching_name(
        stored=isnull("landed_id"), new=is_new, refreshed=~is_new
    )
    return warehouse.read(SHARED_FEED.loaded).select(
        *SHARED_FEED.stored.columns, origin.alias("origin")
    )


def recategorize_stored(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the current rules to stored transactions, and return the rows whose category changes.

    Stored rows do not retain their labels or path, so only ID and name rules can apply. Rows that
    match no rule keep their category.
    """
    inputs = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    copy_stored([BANK_FEED], inputs, warehouse)
    fields = {"transaction_id": col("id"), "name": col("name")}
    rules = get_bank_rules(inputs.read(CATEGORY_RULES))
    new_category = col("winner.category")
    matched_df = match_rules(warehouse.read(BANK_FEED.loaded), rules, fields)
    changes_df = materialize(
        matched_df.filter(
            new_category.isNotNull() & is_not_true(new_category == col("category"))
        ).select(
            *BANK_FEED.stored.key,
            "date",
            col("category").alias("old_category"),
            new_category.alias("new_category"),
            "winner.rule_id",
        )
    )
    if changes_df.isEmpty():
        return changes_df
    # An upsert replaces all rows for a key, so include unchanged rows that share a changed row's key.
    key_cols = BANK_FEED.stored.key
    affected_df = salted_join(
        matched_df,
        changes_df.select(*key_cols).distinct(),
        key_cols,
        _COMPARED_COLUMNS,
        "left_semi",
    )
    updated_df = affected_df.withColumn("category", coalesce(new_category, "category"))
    warehouse.commit(upsert(BANK_FEED.loaded, updated_df), label="recategorization")
    return changes_df

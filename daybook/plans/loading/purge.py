"""Purges the data of bank accounts that their owners have unlinked.

The data folder is never modified. Tables missing from the output folder are first staged in scratch
space, which is removed when the job ends or fails, and only purged tables are written to the output
folder. No file left by this job therefore contains a deleted row. As usual, files from earlier jobs
are superseded but not deleted: the job logs them, and they must be expired to complete the purge.

The state tables of the matching and ledger streams are purged too, so those streams must be paused.
The spending stream is unaffected: it stores only weekly totals and digests, with no account IDs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from daybook.functions.measures import sum_money
from daybook.operators.execution import map_concurrently
from daybook.operators.lookup import join_lookup
from daybook.operators.shaping import stack
from daybook.plans.ingest.bank import BANK_FEED
from daybook.plans.ingest.quarantine import QUARANTINE
from daybook.plans.ledger.reconciliation import reconcile
from daybook.plans.ledger.settled import SettledIds
from daybook.plans.ledger.update import KeptLedger
from daybook.plans.loading.backlog import LOADED_BATCHES
from daybook.plans.loading.incremental import (
    LOAD_JOB,
    read_stored_as_loaded,
    get_watermark_table,
    get_pending_table,
)
from daybook.plans.loading.revisions import get_merged_key_index
from daybook.plans.loading.stored_keys import get_key_table, refresh_stored_keys
from daybook.plans.loading.windowed import WINDOWED_LOAD_JOB
from daybook.schemas import (
    BANK_PAGES,
    LEDGER,
    LINKED_ACCOUNTS,
    MONEY_TOTAL,
    SHARED_EXPENSES,
    Table,
)
from daybook.settings import LEDGER_RULES, REPORT_WINDOW, DateRange, LedgerRules
from daybook.sources.data_folder import DataFolder
from daybook.sources.scratch import MaterializeFn, scratch_space
from daybook.sources.warehouse import Warehouse, Write, overwrite
from daybook.streaming.money import SEEN_TRANSFERS, SETTLEMENTS, build_streaming_ledger

log = logging.getLogger(__name__)

PRE_PURGE_METRICS = Table(
    "figures_before_purge",
    {
        "table_name": "string",
        "owner_id": "bigint",
        "rows": "bigint",
        "amount": MONEY_TOTAL,
    },
    key=("table_name", "owner_id"),
)

_ACCOUNT_KEY = ["owner_id", "account"]
_TABLES_TO_PURGE = (BANK_FEED.loaded, BANK_PAGES, LEDGER)


def purge_unlinked(
    inputs: DataFolder,
    warehouse: Warehouse,
    window: DateRange,
    rules: LedgerRules,
    materialize: MaterializeFn,
) -> None:
    """Delete unlinked accounts from all tables in one commit. If there are none, no data changes."""
    shared_df = (warehouse if warehouse.holds(SHARED_EXPENSES) else inputs).read(
        SHARED_EXPENSES
    )

    def read_current(table: Table) -> DataFrame:
        if warehouse.holds(table):
            return warehouse.read(table)
        return materialize(
            inputs.read(table)
            if table is BANK_PAGES
            else read_stored_as_loaded(BANK_FEED, inputs)
        )

    bank_df, pages_df = map_concurrently(
        inputs.spark, read_current, [BANK_FEED.loaded, BANK_PAGES]
    )
    state_dfs = map(
        warehouse.read, (SEEN_TRANSFERS, build_streaming_ledger(warehouse).bank)
    )
    accounts_df = stack(
        df.select(_ACCOUNT_KEY) for df in (bank_df, pages_df, *state_dfs)
    ).distinct()
    unlinked_df = materialize(
        accounts_df.join(inputs.read(LINKED_ACCOUNTS), _ACCOUNT_KEY, "left_anti")
    )
    if warehouse.holds(PRE_PURGE_METRICS) and unlinked_df.isEmpty():
        return

    ledger_df = materialize(
        reconcile(bank_df, shared_df, window, rules, keep=materialize)
    )
    before_dfs = [
        bank_df,
        pages_df,
        warehouse.read(LEDGER) if warehouse.holds(LEDGER) else ledger_df,
    ]
    bank_df, pages_df = _exclude_keys(bank_df, unlinked_df), _exclude_keys(
        pages_df, unlinked_df
    )
    # A deleted transfer may have settled another account's rows, so recompute affected owners in full.
    owners_df = unlinked_df.select("owner_id")
    affected_dfs = (
        join_lookup(df, owners_df, ["owner_id"], ["id"], "left_semi")
        for df in (bank_df, shared_df)
    )
    ledger_df = _exclude_keys(ledger_df, owners_df).unionByName(
        reconcile(*affected_dfs, window, rules, keep=materialize)
    )
    warehouse.commit(
        *map(overwrite, _TABLES_TO_PURGE, (bank_df, pages_df, ledger_df)),
        *_purge_batch_state(warehouse, unlinked_df, before_dfs[1]),
        *_purge_streaming_state(warehouse, unlinked_df, window, rules, materialize),
        overwrite(PRE_PURGE_METRICS, _compute_table_metrics(before_dfs)),
        label="purge",
    )


def _exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return join_lookup(df, keys_df, keys_df.columns, df.columns[:3], "left_anti")


def _purge_batch_state(
    warehouse: Warehouse, unlinked_df: DataFrame, pages_df: DataFrame
) -> Iterator[Write]:
    """Yield writes that purge the accounts from ingest, load, merge and ledger update state."""
    pending_tables = (
        get_pending_table(BANK_FEED, job, warehouse.spark)
        for job in (LOAD_JOB, WINDOWED_LOAD_JOB)
    )
    state_tables = (
        BANK_FEED.typed,
        get_watermark_table(BANK_FEED),
        LOADED_BATCHES,
        KeptLedger(warehouse).changes,
        *pending_tables,
    )
    for table in filter(warehouse.holds, state_tables):
        yield overwrite(table, _exclude_keys(warehouse.read(table), unlinked_df))
    if warehouse.holds((key_index := get_merged_key_index(BANK_FEED, warehouse)).table):
        yield key_index.replacing(_exclude_keys(key_index.read(), unlinked_df))
    if warehouse.holds(QUARANTINE):
        purged_pages_df = join_lookup(
            pages_df, unlinked_df, _ACCOUNT_KEY, ["page_id"], "left_semi"
        )
        source_keys_df = purged_pages_df.selectExpr(
            f"'{BANK_PAGES.name}' AS source_table", "page_id AS row_id"
        )
        yield overwrite(
            QUARANTINE, _exclude_keys(warehouse.read(QUARANTINE), source_keys_df)
        )


def _purge_streaming_state(
    warehouse: Warehouse,
    unlinked_df: DataFrame,
    window: DateRange,
    rules: LedgerRules,
    materialize: MaterializeFn,
) -> Iterator[Write]:
    """Yield writes that purge the state tables the matching and ledger streams resume from."""
    read = warehouse.read
    state = build_streaming_ledger(warehouse)
    if warehouse.holds(SEEN_TRANSFERS):
        payers_df = unlinked_df.filter(col("account") == rules.transfer_account).select(
            "owner_id"
        )
        yield overwrite(
            SEEN_TRANSFERS, _exclude_keys(read(SEEN_TRANSFERS), unlinked_df)
        )
        yield overwrite(SETTLEMENTS, _exclude_keys(read(SETTLEMENTS), payers_df))
    if warehouse.holds(state.bank):
        bank_df = _exclude_keys(read(state.bank), unlinked_df)
        yield overwrite(state.bank, bank_df)
        yield overwrite(
            state.ledger,
            reconcile(bank_df, read(state.shared), window, rules, keep=materialize),
        )
        yield overwrite(state.changes, _exclude_keys(read(state.changes), unlinked_df))


def _compute_table_metrics(table_dfs: Sequence[DataFrame]) -> DataFrame:
    names = (lit(table.name) for table in _TABLES_TO_PURGE)
    return (
        stack(df.withColumn("table_name", name) for df, name in zip(table_dfs, names))
        .groupBy(*PRE_PURGE_METRICS.key)
        .agg(count("*").alias("rows"), sum_money().alias("amount"))
    )


def unlinked_account_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateRange = REPORT_WINDOW,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Delete the stored and landed rows of unlinked bank accounts, and update the ledger.

    Returns each owner's row counts and amounts, both now and before the last purge that changed data.
    """
    inputs = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    with scratch_space(spark) as materialize:
        purge_unlinked(inputs, warehouse, window, rules, materialize)
    warehouse.note_input_folder(data_dir)
    for ledger in (KeptLedger(warehouse), build_streaming_ledger(warehouse)):
        SettledIds(warehouse, rules, ledger.bank, ledger.shared).update()
    if warehouse.holds(get_key_table(BANK_FEED)):
        refresh_stored_keys(BANK_FEED, warehouse)
    for folder in warehouse.unused_folders():
        log.warning("expire %s, which may still hold erased rows", folder)

    before_df = warehouse.read(PRE_PURGE_METRICS)
    after_df = _compute_table_metrics(list(map(warehouse.read, _TABLES_TO_PURGE)))
    joined_df = before_df.alias("before").join(
        after_df.alias("after"), list(PRE_PURGE_METRICS.key), "full"
    )
    has_amounts = col("table_name") != BANK_PAGES.name
    return joined_df.select(
        *PRE_PURGE_METRICS.key,
        zeroifnull("before.rows").alias("rows_before"),
        zeroifnull("after.rows").alias("rows_after"),
        when(has_amounts, zeroifnull("before.amount")).alias("amount_before"),
        when(has_amounts, zeroifnull("after.amount")).alias("amount_after"),
    )

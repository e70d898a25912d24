"""Update a stored ledger incrementally, recomputing and writing only what changed.

The ledger records the versions of the bank and shared expense tables it was built from. Rows
appended since then affect only certain days for their owners: days within matching range of a new
row, and days with rows excluded by a newly settled transfer. Those days are reconciled again, along
with days that enter or leave the window. An updated or deleted row could have had any date, so the
entire window is reconciled again for that owner only.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, date_sub, explode, lit, sequence

from daybook.operators.execution import run_concurrently
from daybook.operators.lookup import salted_join
from daybook.operators.merging import narrow_to_keys, diff_rows, split_by_duplicate_keys
from daybook.operators.shaping import create_empty_df, stack
from daybook.plans.ingest.bank import BANK_FEED
from daybook.plans.ingest.shared import SHARED_FEED
from daybook.plans.ledger.matching import extract_transfers
from daybook.plans.ledger.reconciliation import Transfers, reconcile
from daybook.plans.ledger.settled import SettledIds, find_revised_owners
from daybook.plans.loading.incremental import (
    deduplicate_stored_tables,
    load,
    stored_rows,
)
from daybook.plans.loading.revisions import merge_bank_changes, merge_expense_changes
from daybook.schemas import BANK_TRANSACTIONS, LEDGER, SHARED_EXPENSES, Table
from daybook.settings import LEDGER_RULES, RUN_DAY, DateRange, LedgerRules
from daybook.sources.data_folder import DataFolder
from daybook.sources.scratch import MaterializeFn, materialize, scratch_space
from daybook.sources.warehouse import Warehouse, append, overwrite, withdraw

_OWNER_DAY_KEY = ["owner_id", "date"]


def _filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, dropping most non-matching rows before any shuffle."""
    candidates = narrow_to_keys(rows, keys, ["owner_id"])
    return salted_join(candidates, keys, keys.columns, ["id"], "left_semi", salts=1)


def _filter_by_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``days`` on owner and date, using a sort-merge join.

    ``days`` compresses so well in Parquet that its size is misleading for broadcast decisions.
    """
    candidates = narrow_to_keys(rows, days, ["owner_id"])
    return salted_join(
        candidates, days.hint("merge"), _OWNER_DAY_KEY, ["id"], "left_semi", salts=1
    )


def _find_affected_days(
    bank: DataFrame, shared: DataFrame, rules: LedgerRules
) -> DataFrame:
    """Return the owner and date pairs whose ledger rows may depend on the given rows."""
    match_dates = sequence(date_sub("date", rules.reach), date_add("date", rules.reach))
    expense_days = (
        shared.select(_OWNER_DAY_KEY)
        .distinct()
        .withColumn("date", explode(match_dates))
    )
    return bank.select(_OWNER_DAY_KEY).union(expense_days)


def _find_duplicate_id_days(rows: DataFrame) -> DataFrame:
    """Return the owner and date of each row with a duplicate ``(owner_id, id)`` key."""
    rows, _ = split_by_duplicate_keys(
        rows.select("id", *_OWNER_DAY_KEY), ["owner_id", "id"]
    )
    duplicate_ids = (
        rows.groupBy("owner_id", "id").count().filter("count > 1").drop("count")
    )
    return salted_join(
        rows, duplicate_ids, duplicate_ids.columns, ["date"], "left_semi", salts=1
    ).select(_OWNER_DAY_KEY)


@dataclass(frozen=True)
class KeptLedger:
    """A warehouse's ``ledger`` table, maintained incrementally from ``bank`` and ``shared``."""

    warehouse: Warehouse
    bank: Table = BANK_TRANSACTIONS
    shared: Table = SHARED_EXPENSES
    ledger: Table = LEDGER

    @property
    def changes(self) -> Table:
        """The change log table, with each change tagged by its update's window end date."""
        columns = {**self.ledger.columns, "row_change": "bigint", "run_day": "date"}
        return Table(f"{self.ledger.name}_changes", columns)

    @property
    def doubtful_days(self) -> Table:
        """The table of days where an externally built ledger may not match its recorded sources."""
        return Table(
            f"{self.ledger.name}_doubtful_days", {"owner_id": "bigint", "date": "date"}
        )

    def basis(self, window: DateRange, rules: LedgerRules) -> dict[str, Any]:
        """Refresh the settled ids and return the lineage metadata a ledger write should record."""
        settled_ids = self._settled(rules)
        settled_ids.update()
        return {
            "versions": list(
                map(self.warehouse.version, (self.bank, self.shared, settled_ids.table))
            ),
            "window": [day and day.isoformat() for day in (window.start, window.end)],
            "rules": repr(rules),
        }

    def update(
        self,
        window: DateRange,
        rules: LedgerRules = LEDGER_RULES,
        keep: MaterializeFn = materialize,
    ) -> DataFrame:
        """Sync the ledger with its source tables, then publish and return the changes.

        Updates are idempotent: changes are diffed against the stored ledger, and the change log
        and ledger are committed atomically. A rerun writes nothing.
        """
        lineage = self.basis(window, rules)
        read = self.warehouse.read
        if self.warehouse.note(self.ledger) == lineage:
            return create_empty_df(self.warehouse.spark, self.changes).drop("run_day")
        bank = read(self.bank, window)
        shared = read(self.shared, window.widened(rules.reach))
        settled_ids = read(self._settled(rules).table)
        stale_days = self.stale_days(window, rules, keep)
        if stale_days is None:
            existing_df = read(self.ledger)
            recompute = reconcile
        else:
            owner_filter = partial(
                narrow_to_keys, delivery=stale_days, key=["owner_id"]
            )
            bank, shared, settled_ids = map(owner_filter, (bank, shared, settled_ids))
            existing_df = _filter_by_days(
                read(self.ledger, narrow=owner_filter), stale_days
            )
            recompute = partial(
                reconcile, narrow=partial(_filter_by_days, days=stale_days)
            )

        transfers = Transfers(extract_transfers(bank, rules, keep), settled_ids)
        recomputed_df = recompute(bank, shared, window, rules, transfers=transfers)
        recomputed_df = keep(recomputed_df.select(*self.ledger.columns))
        changes = keep(diff_rows(existing_df, recomputed_df))
        changed_keys = changes.select(*self.ledger.key).distinct()
        upserts = salted_join(
            recomputed_df,
            changed_keys,
            self.ledger.key,
            ["amount"],
            "left_semi",
            salts=1,
        )
        self.warehouse.commit(
            withdraw(self.ledger, changed_keys),
            append(self.ledger, upserts).noting(**lineage),
            append(self.changes, changes.withColumn("run_day", lit(window.end))),
            label="update",
        )
        return changes

    def stale_days(
        self, window: DateRange, rules: LedgerRules, keep: MaterializeFn = materialize
    ) -> DataFrame | None:
        """Return each ``owner_id`` and ``date`` that may be stale, or None for a full refresh.

        A full refresh is needed if the rules changed, the ledger was last written without lineage
        metadata, or a source table was overwritten.
        """
        stored_lineage = self.warehouse.note(self.ledger)
        current_lineage = self.basis(window, rules)
        if stored_lineage.get("rules") != current_lineage["rules"]:
            return None
        tables = (self.bank, self.shared, self._settled(rules).table)
        changes = list(
            map(self.warehouse.changes_since, tables, stored_lineage["versions"])
        )
        if not all(changes):
            return None

        new_bank, new_shared, new_settled_ids = (change.appended for change in changes)
        read = self.warehouse.read
        stale_dfs = [
            _find_affected_days(new_bank, new_shared, rules).filter(window.covers()),
            _filter_by_keys(read(self.bank, window), new_settled_ids),
        ]
        if (owners := find_revised_owners(changes)) is not None:
            owners = keep(owners)
            stale_dfs += [
                _filter_by_keys(read(table, window), owners)
                for table in (*tables[:2], self.ledger)
            ]
        if stored_lineage["window"] != current_lineage["window"]:
            previous_window = DateRange(
                *(day and date.fromisoformat(day) for day in stored_lineage["window"])
            )
            stale_dfs += [
                read(table, window).filter(~previous_window.covers())
                for table in tables[:2]
            ]
            stale_dfs.append(read(self.ledger).filter(~window.covers()))
        if stored_lineage.get("has_doubtful_days"):
            stale_dfs.append(read(self.doubtful_days))
        return keep(stack(df.select(_OWNER_DAY_KEY) for df in stale_dfs).distinct())

    def _settled(self, rules: LedgerRules) -> SettledIds:
        return SettledIds(self.warehouse, rules, self.bank, self.shared)


def _initialize_ledger(
    kept: KeptLedger, inputs: DataFolder, window: DateRange, rules: LedgerRules
) -> None:
    """Write the initial ledger from the stored tables as they were before any load.

    Importing those tables only deduplicates them. Unless they were already loaded, the imported
    versions are therefore valid lineage for this ledger on all days unaffected by duplicates.
    """
    warehouse = kept.warehouse
    source_dfs = [stored_rows(feed, inputs) for feed in (BANK_FEED, SHARED_FEED)]
    if warehouse.holds(kept.bank) or warehouse.holds(kept.shared):
        warehouse.commit(
            overwrite(LEDGER, reconcile(*source_dfs, window, rules)), label="ledger"
        )
        return

    def import_source_tables() -> dict[str, Any]:
        deduplicate_stored_tables([BANK_FEED, SHARED_FEED], inputs, warehouse)
        return kept.basis(window, rules)

    affected_days = (
        _find_affected_days(*map(_find_duplicate_id_days, source_dfs), rules)
        .filter(window.covers())
        .distinct()
    )
    with scratch_space(inputs.spark) as materialize_fn:
        lineage, initial_ledger, days_to_recompute = run_concurrently(
            inputs.spark,
            import_source_tables,
            lambda: materialize_fn(
                reconcile(*source_dfs, window, rules, keep=materialize_fn)
            ),
            lambda: materialize_fn(affected_days),
        )
        warehouse.commit(
            overwrite(LEDGER, initial_ledger).noting(**lineage, has_doubtful_days=True),
            overwrite(kept.doubtful_days, days_to_recompute),
            label="ledger",
        )


def settled_transfer_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Load new bank transactions and expenses, then update and return the settled ids table.

    Reports on the output folder then scan only their own window. Scheduled loads maintain this
    table for the default rules; run this for custom ``rules`` or after streaming loads.
    """
    inputs = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    load([BANK_FEED, SHARED_FEED], inputs, warehouse)
    settled_ids = SettledIds(warehouse, rules)
    settled_ids.update()
    return settled_ids.read().distinct()


def ledger_incremental_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Load new bank rows and expenses, update the ledger, and return its inserts and deletes."""
    inputs = DataFolder(spark, data_dir)
    ledger = KeptLedger(Warehouse(spark, output_dir))
    window = DateRange.trailing(run_day)
    if not ledger.warehouse.holds(LEDGER):
        _initialize_ledger(ledger, inputs, window, rules)
    load([BANK_FEED, SHARED_FEED], inputs, ledger.warehouse)
    return ledger.update(window, rules)


def ledger_revision_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Merge landed corrections into both source tables, update the ledger and return its changes.

    Unlike in :func:`ledger_incremental_update`, the latest version wins: revised amounts,
    late-arriving rows, and expense updates and deletes all propagate to the ledger.
    """
    inputs = DataFolder(spark, data_dir)
    ledger = KeptLedger(Warehouse(spark, output_dir))
    window = DateRange.trailing(run_day)
    if not ledger.warehouse.holds(LEDGER):
        _initialize_ledger(ledger, inputs, window, rules)
    merge_bank_changes(inputs, ledger.warehouse)
    merge_expense_changes(inputs, ledger.warehouse)
    return ledger.update(window, rules)

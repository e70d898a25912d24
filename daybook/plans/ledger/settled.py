"""Maintain a table of the transfer ids that settle a repayment, alongside the loaded tables.

A settled id excludes its bank rows on all dates. Without this table, even a one-week ledger would
have to match the full transfer history. Appends to the bank and shared expense tables can only add
settled ids, so only new rows are matched, against the other table's rows with nearby dates. An
update or delete can also invalidate a settled id, so all ids for that owner are recomputed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.lookup import salted_join
from daybook.operators.merging import narrow_to_keys
from daybook.operators.shaping import create_empty_df, stack
from daybook.plans.ledger.matching import (
    is_outgoing_transfer,
    is_repayment_made,
    find_settled_ids,
)
from daybook.schemas import BANK_TRANSACTIONS, SHARED_EXPENSES, Table
from daybook.settings import LEDGER_RULES, DateRange, LedgerRules
from daybook.sources.warehouse import ChangeSet, Warehouse, append, overwrite, withdraw


def find_revised_owners(changes: Iterable[ChangeSet]) -> DataFrame | None:
    """Return each ``owner_id`` with updated or deleted rows, or None for append-only changes."""
    owner_dfs = [
        change.revised.select("owner_id")
        for change in changes
        if change.revised is not None
    ]
    return stack(owner_dfs).distinct() if owner_dfs else None


def _join_by_owner(ids: DataFrame, owners: DataFrame, how: str) -> DataFrame:
    return salted_join(ids, owners, ["owner_id"], ["id"], how)


@dataclass(frozen=True)
class SettledIds:
    """Transfer ids settled under ``rules`` in a warehouse's ``bank`` and ``shared`` tables."""

    warehouse: Warehouse
    rules: LedgerRules = LEDGER_RULES
    bank: Table = BANK_TRANSACTIONS
    shared: Table = SHARED_EXPENSES

    @property
    def table(self) -> Table:
        """The settled ids table. Each settlement matching configuration has its own."""
        match_config = (
            self.rules.transfer_name,
            self.rules.transfer_account,
            self.rules.settlement,
        )
        name = f"{self.bank.name}_settled_{sha256(repr(match_config).encode()).hexdigest()[:12]}"
        return Table(name, {"owner_id": "bigint", "id": "string"}, key=("owner_id",))

    def read(self) -> DataFrame | None:
        """Return the current ids even if the table is stale, or None if that needs a full scan."""
        if (
            self.warehouse.holds(self.table)
            and self.warehouse.note(self.table) == self._versions()
        ):
            return self.warehouse.read(self.table)
        if (pending := self._since_update()) is None:
            return None
        ids = self.warehouse.read(self.table)
        if pending.revised is not None:
            ids = _join_by_owner(ids, pending.revised, "left_anti")
        return ids.union(pending.appended)

    def update(self) -> None:
        """Refresh the table if it is stale and both source tables have been loaded."""
        versions = self._versions()
        if not all(versions.values()) or self.warehouse.note(self.table) == versions:
            return
        if (pending := self._since_update()) is None:
            bank, shared = map(self.warehouse.read, (self.bank, self.shared))
            write = overwrite(self.table, find_settled_ids(bank, shared, self.rules))
            deletes = []
        else:
            write = append(self.table, pending.appended)
            deletes = (
                []
                if pending.revised is None
                else [withdraw(self.table, pending.revised)]
            )
        self.warehouse.commit(write.noting(**versions), *deletes, label="settled")

    def _versions(self) -> dict[str, int]:
        return {
            table.name: self.warehouse.version(table)
            for table in (self.bank, self.shared)
        }

    def _since_update(self) -> ChangeSet | None:
        """Return ids to add and owners whose old ids to delete; None if a full refresh is needed."""
        last_versions = self.warehouse.note(self.table)
        tables = (self.bank, self.shared)
        if not last_versions:
            return None
        changes = [
            self.warehouse.changes_since(table, last_versions[table.name])
            for table in tables
        ]
        if not all(changes):
            return None
        ids = self._settled_by(*(change.appended for change in changes))
        if (owners := find_revised_owners(changes)) is not None:
            owner_filter = partial(narrow_to_keys, delivery=owners, key=["owner_id"])
            bank, shared = (
                self.warehouse.read(table, narrow=owner_filter) for table in tables
            )
            recomputed_ids = _join_by_owner(
                find_settled_ids(bank, shared, self.rules), owners, "left_semi"
            )
            ids = _join_by_owner(ids, owners, "left_anti").union(recomputed_ids)
        return ChangeSet(ids, owners)

    def _settled_by(self, new_bank: DataFrame, new_shared: DataFrame) -> DataFrame:
        transfers = new_bank.filter(is_outgoing_transfer(self.rules))
        repayments = new_shared.filter(is_repayment_made())
        ids_from_transfers = find_settled_ids(
            transfers, self._near(transfers, self.shared), self.rules
        )
        ids_from_repayments = find_settled_ids(
            self._near(repayments, self.bank), repayments, self.rules
        )
        return ids_from_transfers.union(ids_from_repayments)

    def _near(self, df: DataFrame, table: Table) -> DataFrame:
        """Read match candidates for ``df`` from ``table``, pruned by date range and owner."""
        min_date, max_date = df.agg(F.min("date"), F.max("date")).first()
        if min_date is None:
            return create_empty_df(self.warehouse.spark, table)
        candidates = self.warehouse.read(
            table, DateRange(min_date, max_date).widened(self.rules.reach)
        )
        return narrow_to_keys(candidates, df, ["owner_id"])

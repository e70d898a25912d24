"""Tests that revisions apply incrementally to tables and the ledger, regardless of file order."""

from __future__ import annotations

from daybook.plans.ingest.bank import BANK_FEED
from daybook.plans.ingest.quarantine import QUARANTINE
from daybook.plans.ingest.shared import SHARED_FEED
from daybook.plans.ledger.update import KeptLedger
from daybook.plans.loading import revisions
from daybook.plans.loading.purge import unlinked_account_purge
from daybook.schemas import BANK_PAGES, EXPENSE_RECORDS, LEDGER, Table
from daybook.settings import LEDGER_RULES, REPORT_WINDOW
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse, append, overwrite, upsert, withdraw
from tests.support import tables as t
from tests.support.compare import assert_rows
from tests.support.stops import get_file_mtimes, corrupt_files, stopped_at


def test_bank_upsert_reads_only_new_files_and_ignores_older_versions(
    spark, data_dir, output_dir
):
    def run_upsert():
        return revisions.bank_upsert_latest(spark, data_dir, output_dir)

    invalid_page = t.make_bank_page(1, [t.entry(None)])
    t.write_tables(
        data_dir,
        bank_transactions=[t.bank("same", "07-01", 1)],
        bank_pages=[
            invalid_page,
            t.make_bank_page(
                2, [t.entry(id) for id in ("same", "new", "revised")], batch=2
            ),
        ],
    )
    first_run_df = run_upsert()
    assert_rows(
        first_run_df.select("id", "action"), [("new", "insert"), ("revised", "insert")]
    )
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.changes_since(BANK_FEED.loaded, 1).revised is None

    corrupt_files(data_dir, "bank_pages.parquet/*")
    mtimes_before = get_file_mtimes(output_dir)
    rerun_df = run_upsert()
    assert rerun_df.isEmpty() and rerun_df.dtypes == first_run_df.dtypes
    assert get_file_mtimes(output_dir) == mtimes_before

    older_page = t.make_bank_page(
        3, [t.entry(id, amount="9") for id in ("same", "new", "late")], batch=1
    )
    newer_page = t.make_bank_page(4, [t.entry("revised", amount="5")], batch=3)
    t.write_landing_file(data_dir, BANK_PAGES, [invalid_page, older_page, newer_page])
    with stopped_at("revision"):
        run_upsert()
    assert_rows(
        run_upsert().select("id", "action"), [("late", "insert"), ("revised", "update")]
    )
    expected = [("same", 1), ("new", 1), ("revised", 5), ("late", 9)]
    assert_rows(warehouse.read(BANK_FEED.loaded).select("id", "amount"), expected)
    assert_rows(warehouse.read(QUARANTINE).select("row_id"), [(1,)])


def test_replayed_history_writes_only_changes_and_preserves_deletes(
    spark, data_dir, output_dir
):
    def run_merge():
        inputs = DataFolder(spark, data_dir)
        warehouse = Warehouse(spark, output_dir)
        return revisions.merge_expense_changes(inputs, warehouse).select(
            "id", "action", "is_new"
        )

    def make_records(batch, overrides_by_id):
        return [
            t.make_expense_record(10 * batch + id, id, batch=batch, **overrides)
            for id, overrides in overrides_by_id.items()
        ]

    tombstone = {"deleted_at": "now"}
    t.write_tables(
        data_dir,
        shared_expenses=[t.make_expense(id, "07-01", 5, 1) for id in (1, 2)],
        expense_records=make_records(
            2, {1: {}, 2: tombstone, 3: {}, 4: {}, 5: tombstone}
        ),
    )
    expected_inserts = [(id, "insert", True) for id in (3, 4)]
    assert_rows(
        run_merge(), [(1, "update", False), (2, "delete", False), *expected_inserts]
    )
    t.write_landing_file(data_dir, EXPENSE_RECORDS, make_records(1, {2: {}, 5: {}}))
    t.write_landing_file(
        data_dir, EXPENSE_RECORDS, make_records(3, {1: {}, 3: {}, 4: {"cost": "11.00"}})
    )
    assert_rows(run_merge(), [(4, "update", True)])


def test_revision_recomputes_only_affected_owner_and_can_undo_settlement(
    spark, output_dir
):
    def make_bank_write(write_op, *rows):
        return write_op(BANK_FEED.loaded, t.make_df(spark, BANK_FEED.loaded, rows))

    def make_expense_write(write_op, *rows):
        return write_op(SHARED_FEED.loaded, t.make_df(spark, SHARED_FEED.loaded, rows))

    def copy_for_owners(owner_ids, *rows):
        return [row | {"owner_id": owner_id} for owner_id in owner_ids for row in rows]

    transfer = t.bank("x", "01-02", 50, "Venmo")
    card_charge = t.bank("x", "06-01", 7, account="card")
    meal = t.bank("meal", "07-12", 40)
    expense = t.make_expense(1, "07-13", 40, 10)
    repayment = t.make_repayment(2, "01-01", 50)
    warehouse = Warehouse(spark, output_dir)
    warehouse.commit(
        make_bank_write(
            overwrite, *copy_for_owners(range(1, 6), transfer, card_charge, meal)
        ),
        make_expense_write(
            overwrite, *copy_for_owners(range(1, 5), expense, repayment)
        ),
    )
    ledger = KeptLedger(warehouse)
    ledger.update(REPORT_WINDOW)

    # Owner 4 is unchanged. Owner 5's repayment is deleted before any ledger update processes it.
    warehouse.commit(make_expense_write(append, *copy_for_owners([5], repayment)))
    warehouse.commit(
        make_bank_write(
            upsert,
            transfer | {"amount": 80},
            *copy_for_owners([3], meal | {"date": "01-05"}),
        ),
        make_expense_write(
            withdraw, *copy_for_owners([2], expense), *copy_for_owners([5], repayment)
        ),
    )
    stale_days_df = ledger.stale_days(REPORT_WINDOW, LEDGER_RULES)
    assert_rows(stale_days_df.select("owner_id").distinct(), zip([1, 2, 3, 5]))
    expected_changes = [
        (1, "x", 7, 1),
        (2, "meal", 30, -1),
        (2, "meal", 40, 1),
        (3, "meal", 30, -1),
    ]
    columns = ["owner_id", "id", "amount"]
    assert_rows(
        ledger.update(REPORT_WINDOW).select(*columns, "row_change"), expected_changes
    )
    expected_meals = [
        (1, "meal", 30),
        (2, "meal", 40),
        (4, "meal", 30),
        (5, "meal", 40),
    ]
    assert_rows(
        warehouse.read(LEDGER).select(columns),
        [*expected_meals, (1, "x", 7), (5, "x", 7)],
    )


def test_revised_keys_are_tracked_across_part_merges(spark, output_dir, monkeypatch):
    monkeypatch.setattr("daybook.sources.warehouse.MERGE_PARTS", 2)
    monkeypatch.setattr("daybook.sources.warehouse.MERGE_GROWTH", 1)
    table = Table("events", {"id": "int"}, ("id",))
    warehouse = Warehouse(spark, output_dir)
    steps = [
        (overwrite, range(9999)),
        (upsert, [1]),
        (upsert, [2, 3]),
        (withdraw, [3, 4]),
    ]
    for write_op, ids in [*steps, (append, [-1]), (upsert, [5])]:
        warehouse.commit(
            write_op(table, t.make_df(spark, table, ({"id": id} for id in ids)))
        )
    assert warehouse.has_committed("merge")
    assert warehouse.changes_since(table, 0) is None
    changes = warehouse.changes_since(table, 2)
    assert_rows(changes.appended, [(-1,)])
    assert_rows(changes.revised.distinct(), zip([2, 3, 4, 5]))
    assert warehouse.changes_since(table, warehouse.version(table)).revised is None


def test_purge_removes_unlinked_accounts_from_merged_key_index(
    spark, data_dir, output_dir
):
    t.write_tables(
        data_dir,
        bank_pages=[
            t.make_bank_page(1, [t.entry("erased")]),
            t.make_bank_page(2, [t.entry("kept")], account="card"),
        ],
        linked_accounts=[{"link_id": 1, "owner_id": 1, "account": "card"}],
    )
    revisions.bank_upsert_latest(spark, data_dir, output_dir)
    unlinked_account_purge(spark, data_dir, output_dir)
    assert revisions.bank_upsert_latest(spark, data_dir, output_dir).isEmpty()
    key_index = revisions.get_merged_key_index(BANK_FEED, Warehouse(spark, output_dir))
    assert_rows(key_index.read().select("id"), [("kept",)])

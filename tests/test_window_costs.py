"""A windowed ledger rebuild considers only expenses that can affect each owner's date range."""

from __future__ import annotations

from daybook.plans.ledger import reconciliation
from daybook.plans.marts.rebuild import rebuild_by_window
from daybook.schemas import LEDGER
from daybook.sources.warehouse import Warehouse
from tests.support import tables as t
from tests.support.compare import assert_rows


def test_rebuild_filters_expenses_by_per_owner_date_range(
    spark, data_dir, output_dir, monkeypatch
):
    expense_inputs = []
    original_substitute_shares = reconciliation.substitute_shares

    def spy_substitute_shares(bank_df, shared_df, rules):
        expense_inputs.append(shared_df)
        return original_substitute_shares(bank_df, shared_df, rules)

    monkeypatch.setattr(reconciliation, "substitute_shares", spy_substitute_shares)
    t.write_tables(
        data_dir,
        bank_transactions=[
            t.bank("in", "07-01", -50, "Venmo"),
            t.bank("meal", "07-10", 40),
        ],
        shared_expenses=[
            t.make_expense(1, "02-01", 40, 10),
            t.make_repayment(2, "06-10", -50),
            t.make_repayment(3, "06-11", -30),
            t.make_expense(4, "07-11", 40, 10),
            t.make_expense(5, "02-01", 0, 7, owner_id=2),
        ],
        run_windows=[
            t.window(1, "ledger", "2023-07-01", "2023-07-10", "transform"),
            t.window(2, "ledger", "2023-07-05", "2023-07-10", "transform"),
            t.window(3, "ledger", "2023-01-01", "2023-07-10", "transform", owner_id=2),
        ],
    )
    warehouse = Warehouse(spark, output_dir)
    rebuild_by_window(warehouse, data_dir, t.day("07-31"))
    (shared_df,) = expense_inputs
    assert_rows(shared_df.select("id"), zip([3, 4, 5]))
    expected = [("in", -20), ("meal", 30), ("meal", 30), ("5", 7)]
    assert_rows(warehouse.read(LEDGER).select("id", "amount"), expected)

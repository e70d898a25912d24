"""Ledger updates avoid broadcasting stale days and shuffling every id to find duplicates."""

from __future__ import annotations

import re

from daybook.plans.ingest.bank import BANK_FEED
from daybook.plans.ingest.shared import SHARED_FEED
from daybook.plans.ledger import update
from daybook.settings import REPORT_WINDOW
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Warehouse, overwrite, upsert
from tests.support import tables as t
from tests.support.compare import assert_rows


def test_duplicate_id_check_joins_only_candidate_rows(spark, monkeypatch):
    join_inputs = []
    original_salted_join = update.salted_join

    def spy_salted_join(df, *args, **kwargs):
        join_inputs.append(df)
        return original_salted_join(df, *args, **kwargs)

    monkeypatch.setattr(update, "salted_join", spy_salted_join)
    unique_rows = [t.bank(str(n), "07-01", n) for n in range(50)]
    duplicate_id_rows = [
        t.bank("twice", "07-02", 1),
        t.bank("twice", "07-03", 2, account="card"),
    ]
    days_df = update._find_duplicate_id_days(
        t.make_df(spark, BANK_FEED.stored, [*unique_rows, *duplicate_id_rows])
    )
    assert_rows(days_df, [(1, t.day("07-02")), (1, t.day("07-03"))])
    assert [df.count() for df in join_inputs] == [2]


def test_stale_days_are_not_broadcast(spark, output_dir):
    def make_meal_write(write_fn, amount):
        return write_fn(
            BANK_FEED.loaded,
            t.make_df(spark, BANK_FEED.loaded, [t.bank("meal", "07-01", amount)]),
        )

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    plans = []
    ledger = update.KeptLedger(Warehouse(spark, output_dir))
    empty_expenses_write = overwrite(
        SHARED_FEED.loaded, t.make_df(spark, SHARED_FEED.loaded, [])
    )
    ledger.warehouse.commit(make_meal_write(overwrite, 40), empty_expenses_write)
    ledger.update(REPORT_WINDOW)
    ledger.warehouse.commit(make_meal_write(upsert, 45))
    changes_df = ledger.update(REPORT_WINDOW, keep=capture_plan_and_materialize)
    assert_rows(changes_df.select("amount", "row_change"), [(40, -1), (45, 1)])
    day_join_strategies = re.findall(
        r"(\w+)Join \[owner_id#\w+, date#\d+, _salt", "\n".join(plans)
    )
    assert set(day_join_strategies) == {"SortMerge"}

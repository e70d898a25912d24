"""Streaming results are independent of micro-batch boundaries, interruptions and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from daybook.plans.ingest.fitness import ACTIVITY
from daybook.plans.ingest.quarantine import QUARANTINE
from daybook.plans.ledger.update import KeptLedger
from daybook.schemas import (
    ACTIVITIES,
    BANK_PAGES,
    BANK_TRANSACTIONS,
    EXPENSE_RECORDS,
    FITNESS_RESPONSES,
    SHARED_EXPENSES,
)
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse
from daybook.streaming import loads, money, runner, totals
from tests.support import tables as t
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    configured,
    collect_rows,
)
from tests.support.hostile import generate_adversarial_tables
from tests.support.stops import stopped_at

ONE_FILE_PER_TRIGGER = runner.Pace(files_per_batch=1)

STREAMED_TABLES = {
    loads.stream_bank_load: [BANK_PAGES],
    loads.stream_shared_expense_load: [EXPENSE_RECORDS],
    loads.stream_fitness_load: [FITNESS_RESPONSES],
    totals.stream_latest_vitals: [FITNESS_RESPONSES],
    totals.stream_weekly_spend: [BANK_TRANSACTIONS],
    totals.stream_ski_totals: [ACTIVITIES],
    money.stream_settlement_match: [BANK_TRANSACTIONS, SHARED_EXPENSES],
    money.stream_reconciled_ledger: [BANK_TRANSACTIONS, SHARED_EXPENSES],
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_sql_with_split_input_and_restarts(
    spark, data_dir, output_dir, job
):
    rows_by_table = generate_adversarial_tables(seed=2)
    pending_batches = []
    for table in STREAMED_TABLES[job]:
        rows = rows_by_table[table.name]
        Random(1).shuffle(rows)
        batch_size = len(rows) // 3
        rows_by_table[table.name] = rows[:batch_size]
        pending_batches.append(
            (table, rows[batch_size : 2 * batch_size], rows[2 * batch_size :])
        )
    t.write_tables(data_dir, **rows_by_table)

    for table, second_batch, _ in pending_batches:
        t.write_landing_file(data_dir, table, second_batch)
    with stopped_at("_1", committed=False):
        job(spark, data_dir, output_dir, ONE_FILE_PER_TRIGGER)
    for table, _, third_batch in pending_batches:
        t.write_landing_file(data_dir, table, third_batch)
    with stopped_at("_1", committed=True):
        job(spark, data_dir, output_dir, ONE_FILE_PER_TRIGGER)

    assert_matches_sql(
        job(spark, data_dir, output_dir, ONE_FILE_PER_TRIGGER), job.__name__, data_dir
    )
    quarantine_df = Warehouse(spark, output_dir).read(QUARANTINE)
    assert quarantine_df.count() == quarantine_df.distinct().count()
    assert quarantine_df.isEmpty() != job.__name__.endswith("_load")


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_stream_load_keeps_earliest_landed_version_regardless_of_file_order(
    spark, data_dir, output_dir, files_per_batch
):
    activity = {"id": 1, "moving_time": 1, "elapsed_time": 1}
    activity |= dict.fromkeys(
        ["start_date", "start_date_local"], "2023-07-01T08:00:00Z"
    )

    def make_responses(batch):
        versions = [activity | {"id": id, "name": f"batch {batch}"} for id in (1, 2)]
        return [t.make_fitness_response(9 - batch, "activities", versions, batch=batch)]

    existing_rows = [t.make_activity(2, "07-01", "Run", name="stored")]
    t.write_tables(
        data_dir, activities=existing_rows, fitness_responses=make_responses(3)
    )
    for batch in (1, 2):
        t.write_landing_file(data_dir, FITNESS_RESPONSES, make_responses(batch))
    warehouse = Warehouse(spark, output_dir)
    trigger = runner.Pace(files_per_batch)
    loads.stream_load([ACTIVITY], DataFolder(spark, data_dir), warehouse, trigger)
    assert_rows(
        warehouse.read(ACTIVITIES).select("id", "name"), [(1, "batch 1"), (2, "stored")]
    )


def test_late_data_updates_and_retracts_ledger_rows(spark, data_dir, output_dir):
    def run_ledger_stream():
        return money.stream_reconciled_ledger(spark, data_dir, output_dir).select(
            "id", "amount"
        )

    rows = [
        t.bank("meal", "07-12", 40),
        t.bank("x", "06-01", 7),
        t.bank("x", "01-02", 50, "Venmo"),
    ]
    t.write_tables(data_dir, bank_transactions=rows)
    assert_rows(run_ledger_stream(), [("meal", 40), ("x", 7)])
    t.write_landing_file(
        data_dir,
        SHARED_EXPENSES,
        [t.make_expense(1, "07-13", 40, 10), t.make_repayment(2, "01-01", 50)],
    )
    assert_rows(run_ledger_stream(), [("meal", 30)])


def test_filter_by_lag_range_keeps_only_candidate_dates(spark):
    bank_rows = [
        t.bank(str(day), f"07-{day}", 50, owner_id=n)
        for day in range(10, 30)
        for n in (1, 2)
    ]
    repayments_df = t.make_df(
        spark, SHARED_EXPENSES, [t.make_repayment(n, f"07-{n}", 50) for n in (12, 25)]
    )
    candidates_df = money.filter_by_lag_range(
        t.make_df(spark, BANK_TRANSACTIONS, bank_rows), repayments_df, 0, 2
    )
    assert_rows(
        candidates_df.select("owner_id", "id"),
        [(1, id) for id in "12 13 14 25 26 27".split()],
    )


@pytest.fixture
def eager_merges(monkeypatch):
    monkeypatch.setattr("daybook.sources.warehouse.MERGE_PARTS", 2)
    monkeypatch.setattr("daybook.sources.warehouse.MERGE_GROWTH", 1)


def test_stream_load_compacts_table_parts(spark, data_dir, output_dir, eager_merges):
    t.write_tables(data_dir)
    for i in range(4):
        t.write_landing_file(
            data_dir,
            BANK_PAGES,
            [t.make_bank_page(9 - i, [t.entry("a"), t.entry(None)])],
        )
    loaded_df = loads.stream_bank_load(
        spark, data_dir, output_dir, ONE_FILE_PER_TRIGGER
    )
    assert_rows(loaded_df.select("id", "page_id"), [("a", 6)])
    bank_parts, quarantine_parts = map(
        Warehouse(spark, output_dir)._live_parts, (BANK_TRANSACTIONS, QUARANTINE)
    )
    assert sorted(part.mode for part in bank_parts) == ["append", "overwrite", "upsert"]
    assert bank_parts[-1].commit.endswith("copy")
    assert len(quarantine_parts) == 1


def test_running_totals_are_compacted_during_streaming(
    spark, data_dir, output_dir, eager_merges
):
    for i in range(3):
        t.write_landing_file(
            data_dir, ACTIVITIES, [t.make_activity(i, f"01-0{3 - i}", "Snowboard")]
        )
    result_df = totals.stream_ski_totals(
        spark, data_dir, output_dir, ONE_FILE_PER_TRIGGER
    )
    assert_rows(result_df.select("ski_days"), [(3,)])
    assert len(Warehouse(spark, output_dir)._live_parts(totals.SKI_TOTALS)) == 1


def test_compaction_does_not_trigger_full_ledger_recompute(
    spark, data_dir, output_dir, eager_merges, monkeypatch
):
    recomputed_days = []
    original_stale_days = KeptLedger.stale_days

    def spy_stale_days(*args):
        days_df = original_stale_days(*args)
        recomputed_days.append(
            None if days_df is None else collect_rows(days_df, "date")
        )
        return days_df

    monkeypatch.setattr(KeptLedger, "stale_days", spy_stale_days)
    t.write_landing_file(data_dir, SHARED_EXPENSES, [])
    for date in ("05-01", "06-01", "07-01"):
        t.write_landing_file(data_dir, BANK_TRANSACTIONS, [t.bank(date, date, 1)])
    ledger_df = money.stream_reconciled_ledger(
        spark, data_dir, output_dir, ONE_FILE_PER_TRIGGER
    )
    assert ledger_df.count() == 3
    assert Warehouse(spark, output_dir).has_committed("merge")
    assert recomputed_days == [None, [(t.day("06-01"),)], [(t.day("07-01"),)]]


def test_stream_with_trigger_interval_ingests_new_files(spark, data_dir, output_dir):
    def write_activity_and_wait(ski_days):
        t.write_landing_file(
            data_dir,
            ACTIVITIES,
            [t.make_activity(ski_days, f"01-0{ski_days}", "Snowboard")],
        )
        deadline = time.monotonic() + 120
        warehouse = Warehouse(spark, output_dir)
        while collect_rows(warehouse.read(totals.SKI_TOTALS), "ski_days") != [
            (ski_days,)
        ]:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    t.write_landing_file(data_dir, ACTIVITIES, [])
    trigger = runner.Pace(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            totals.stream_ski_totals, spark, data_dir, output_dir, trigger
        )
        try:
            write_activity_and_wait(1)
            write_activity_and_wait(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows(future.result().select("ski_days"), [(2,)])

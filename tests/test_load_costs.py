"""Tests that loads and downstream reports read and write only new or requested data."""

from __future__ import annotations

import re
from dataclasses import replace
from decimal import Decimal

from daybook.plans.ingest.bank import BANK_FEED
from daybook.plans.ingest.shared import SHARED_FEED
from daybook.plans.ledger.reconciliation import ledger_of
from daybook.plans.ledger.settled import SettledIds
from daybook.plans.ledger.update import KeptLedger, ledger_incremental_update
from daybook.plans.loading import incremental, progress
from daybook.plans.loading.windowed import loads_by_owner_window
from daybook.plans.marts.skis import skis_of
from daybook.plans.marts.vitals import vitals_of
from daybook.plans.refresh import full_refresh
from daybook.schemas import BANK_PAGES, RUN_WINDOWS
from daybook.settings import (
    LEDGER_RULES,
    REPORT_WINDOW,
    RUN_DAY,
    MatchTolerance,
    DateRange,
)
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse, append, overwrite, withdraw
from tests.support import tables as t
from tests.support.compare import assert_rows, configured
from tests.support.stops import get_file_mtimes, corrupt_files, stopped_at


def test_backlog_loads_in_bounded_file_groups_and_noop_load_writes_nothing(
    spark, data_dir, output_dir, monkeypatch
):
    files_per_read = []
    original_read_files = DataFolder.read_files

    def spy_read_files(folder, table, paths):
        files_per_read.append(len(paths))
        return original_read_files(folder, table, paths)

    monkeypatch.setattr(DataFolder, "read_files", spy_read_files)
    monkeypatch.setattr(progress, "FILES_PER_GROUP", 2)
    t.write_tables(data_dir, bank_transactions=[t.bank("old", "07-01", 1)])
    incremental.bank_incremental_load(spark, data_dir, output_dir)
    for n in (5, 4, 1, 3, 2):
        entries = [t.entry("same", amount=str(n)), t.entry(str(n), f"2023-07-0{n}")]
        t.write_landing_file(data_dir, BANK_PAGES, [t.make_bank_page(n, entries)])
    expected = [("old", 1), ("same", 1), *((id, 1) for id in "12345")]
    loaded_df = incremental.bank_incremental_load(spark, data_dir, output_dir)
    assert_rows(loaded_df.select("id", "amount"), expected)
    assert files_per_read == [2, 2, 1, 1]

    mtimes_before = get_file_mtimes(output_dir)
    assert incremental.bank_incremental_load(
        spark, data_dir, output_dir
    ).count() == len(expected)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_windowed_load_processes_pending_entries_without_rereading_files(
    spark, data_dir, output_dir
):
    def run_load(run_day):
        metrics_df = loads_by_owner_window(spark, data_dir, output_dir, t.day(run_day))
        return metrics_df.select("owner_id", "skipped", "added", "last_date")

    entries = [t.entry(date, f"2023-{date}") for date in ("06-01", "07-10", "07-20")]
    t.write_tables(
        data_dir,
        bank_pages=[
            t.make_bank_page(1, entries),
            t.make_bank_page(2, entries, owner_id=2),
        ],
        run_windows=[t.window(1, "bank", "2023-07-01", "today")],
    )
    expected_initial = [(1, 2, 1, t.day("07-10")), (2, 3, 0, None)]
    assert_rows(run_load("07-15"), expected_initial)
    corrupt_files(data_dir, "bank_pages.parquet/*")
    mtimes_before = get_file_mtimes(output_dir)
    assert_rows(run_load("07-15"), expected_initial)
    assert get_file_mtimes(output_dir) == mtimes_before

    # Add a late entry behind owner 1's high-water mark, and a date range for owner 2.
    t.write_landing_file(
        data_dir, BANK_PAGES, [t.make_bank_page(3, [t.entry("late", "2023-07-09")])]
    )
    t.write_landing_file(
        data_dir,
        RUN_WINDOWS,
        [t.window(2, "bank", "2023-01-01", "2023-07-10", owner_id=2)],
    )
    assert_rows(
        run_load("07-31"), [(1, 2, 2, t.day("07-20")), (2, 1, 2, t.day("07-10"))]
    )
    pending_table = incremental.get_pending_table(BANK_FEED, "windowed_load", spark)
    assert_rows(
        Warehouse(spark, output_dir).read(pending_table).select("owner_id", "id"),
        [(2, "07-20")],
    )


def test_windowed_reports_prune_month_partitions_of_loaded_tables(
    spark, data_dir, output_dir
):
    t.write_tables(
        data_dir,
        bank_transactions=[
            t.bank("x", "01-02", 50, "Venmo"),
            *(t.bank(id, "07-01", 7, account="card") for id in "xy"),
        ],
        shared_expenses=[t.make_repayment(1, "01-01", 50)],
        activities=[t.make_activity(n, f"0{n}-01", "Snowboard") for n in (1, 7)],
        heart_days=[t.make_wearable_row(n, f"0{n}-01") for n in (1, 7)],
    )
    full_refresh(spark, data_dir, output_dir)
    corrupt_files(output_dir, "*/*/date_month=2023-01-01/*.parquet")
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        for report in (ledger_of, skis_of, vitals_of):
            report_df = report(spark, output_dir, REPORT_WINDOW)
            assert_rows(report_df.select("date"), [(t.day("07-01"),)])
            plan = report_df._jdf.queryExecution().executedPlan().toString()
            assert re.search(
                r"PartitionFilters: [^]]*date_month#\d+ >= 2023-04-01", plan
            )
    ledger = KeptLedger(Warehouse(spark, output_dir))
    assert ledger.stale_days(DateRange.trailing(RUN_DAY), LEDGER_RULES).isEmpty()


def test_settled_ids_reflect_both_source_tables_before_and_after_update(
    spark, output_dir
):
    def make_transfer_write(write_op, *rows):
        transfers = [t.bank(id, date, 50, "Venmo") for id, date in rows]
        return write_op(BANK_FEED.loaded, t.make_df(spark, BANK_FEED.loaded, transfers))

    def make_repayment_write(write_op, *rows):
        repayments = [t.make_repayment(id, date, 50) for id, date in rows]
        return write_op(
            SHARED_FEED.loaded, t.make_df(spark, SHARED_FEED.loaded, repayments)
        )

    warehouse = Warehouse(spark, output_dir)
    settled_ids = SettledIds(warehouse)
    warehouse.commit(
        make_transfer_write(overwrite, ("a", "01-02"), ("b", "03-02")),
        make_repayment_write(overwrite, (1, "01-01"), (3, "04-30")),
    )
    assert settled_ids.read() is None
    settled_ids.update()
    warehouse.commit(make_transfer_write(append, ("c", "05-02"), ("d", "05-03")))
    warehouse.commit(make_repayment_write(append, (2, "02-28")))
    for _ in range(2):
        assert_rows(settled_ids.read().select("id"), "abc")
        settled_ids.update()
    assert_rows(warehouse.appended_since(settled_ids.table, 1).select("id"), "bc")
    longer_lag_rules = replace(
        LEDGER_RULES, settlement=MatchTolerance(Decimal(1), 0, 3)
    )
    assert SettledIds(warehouse, longer_lag_rules).read() is None

    warehouse.commit(make_repayment_write(withdraw, (1, "01-01")))
    for _ in range(2):
        assert_rows(settled_ids.read().select("id"), "bc")
        settled_ids.update()

    warehouse.commit(make_repayment_write(overwrite, (3, "04-30")))
    assert settled_ids.read() is None
    settled_ids.update()
    assert_rows(settled_ids.read().select("id"), "c")


def test_first_ledger_update_recomputes_only_new_and_duplicate_rows(
    spark, data_dir, output_dir
):
    t.write_tables(
        data_dir,
        bank_transactions=[
            t.bank("calm", "06-01", 1),
            *[t.bank("twice", "07-05", 3)] * 2,
        ],
        bank_pages=[t.make_bank_page(1, [t.entry("new", "2023-07-20")])],
    )
    with stopped_at("update"):
        ledger_incremental_update(spark, data_dir, output_dir)
    ledger = KeptLedger(Warehouse(spark, output_dir))
    stale_days_df = ledger.stale_days(DateRange.trailing(RUN_DAY), LEDGER_RULES)
    assert_rows(stale_days_df, [(1, t.day("07-05")), (1, t.day("07-20"))])


def test_stored_table_deduplication_sorts_and_shuffles_only_duplicate_keys(
    spark, data_dir, output_dir, monkeypatch
):
    captured_dfs = []
    original_first_per_key = incremental.first_per_key

    def spy_first_per_key(df, key, order):
        captured_dfs.append(df)
        return original_first_per_key(df, key, order)

    monkeypatch.setattr(incremental, "first_per_key", spy_first_per_key)
    unique_rows = [t.bank(str(n), "07-01", n) for n in range(50)]
    duplicate_rows = [
        t.bank(id, date, 1) for id in ("twice", None) for date in ("07-05", "02-01")
    ]
    t.write_tables(data_dir, bank_transactions=[*unique_rows, *duplicate_rows])
    warehouse = Warehouse(spark, output_dir)
    incremental.deduplicate_stored_tables(
        [BANK_FEED], DataFolder(spark, data_dir), warehouse
    )
    (dedup_input_df,) = captured_dfs
    assert_rows(dedup_input_df.select("id"), [(row["id"],) for row in duplicate_rows])
    expected = [
        (row["id"], t.day(row["date"])) for row in [*unique_rows, *duplicate_rows[1::2]]
    ]
    assert_rows(warehouse.read(BANK_FEED.loaded).select("id", "date"), expected)

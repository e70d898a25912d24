"""Tests for scheduled runs and the unlinked account purge, including recovery and idempotency."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from daybook import equivalent_sql
from daybook.plans.ingest.typed_tables import ALL_FEEDS
from daybook.plans.ledger.update import ledger_incremental_update
from daybook.plans.loading.audit import ORIGINS
from daybook.plans.loading.purge import unlinked_account_purge
from daybook.plans.refresh import get_last_run_day, scheduled_refresh
from daybook.plans.windows.ranges import invalid_windows_table
from daybook.schemas import INPUT_TABLES, LEDGER, SHARED_EXPENSES
from daybook.settings import RUN_DAYS
from daybook.sources.warehouse import Warehouse
from daybook.streaming.money import stream_reconciled_ledger, stream_settlement_match
from tests.support import tables as t
from tests.support.compare import assert_rows, collect_rows
from tests.support.stops import get_file_mtimes, stopped_at

VALID_ENTRIES = {
    "bank_transactions": "bank_ingest",
    "shared_expenses": "shared_expense_ingest",
    "activities": "activity_entries",
    "heart_days": "heart_entries",
    "sleep_sessions": "sleep_entries",
    "daily_readings": "daily_series_entries",
}


def reference_merge(conn, feed, run_day):
    """Merge the valid, in-range entries for a run into the feed's stored table in DuckDB."""
    table, (source, _), load_sql = (
        feed.stored,
        ORIGINS[feed.stored.name],
        equivalent_sql.load,
    )
    entries_sql = f"FROM ({load_sql(VALID_ENTRIES[table.name])})"
    if source in ("wearable", "activities"):
        entries_sql = f"SELECT COLUMNS(lambda name: name != 'batch') {entries_sql} WHERE reason IS NULL"
    run_day_cases = " ".join(
        f"WHEN fetched_at::DATE <= '{day}' THEN '{day}'" for day in RUN_DAYS
    )
    watermark_keys = feed.mark.per if feed.mark else ()
    key_condition = " AND ".join(f"s.{name} = e.{name}" for name in watermark_keys)
    date_filter = f"e.date >= coalesce((SELECT max(date) FROM {table.name} s WHERE {key_condition}), low)"
    date_filter = {"shared": "true", "activities": date_filter}.get(
        source, f"{date_filter} AND e.date <= high"
    )
    column_types = table.columns
    key_exprs = [
        f"nullif({name}, 'NaN') + 0" if column_types[name] == "double" else name
        for name in table.key
    ]
    order_by = [*feed.landing_order[: 2 + feed.has_lists], *table.values]
    conn.execute(
        f"""
        CREATE OR REPLACE TABLE {table.name} AS SELECT {", ".join(table.columns)} FROM (
            FROM {table.name} UNION ALL BY NAME
            SELECT e.*, batch FROM ({entries_sql}) e JOIN {feed.landed.name} USING ({feed.row_id})
            JOIN (SELECT owner_id, min(start_date) AS low, max(end_date) AS high FROM windows
                  WHERE step = 'extract' AND target = '{source}' GROUP BY ALL) w
              ON w.owner_id = e.owner_id
            WHERE CASE {run_day_cases} ELSE '{RUN_DAYS[-1]}' END = '{run_day}' AND {date_filter})
        QUALIFY row_number() OVER (
            PARTITION BY {", ".join(key_exprs)} ORDER BY batch IS NOT NULL, {", ".join(order_by)}) = 1"""
    )


def reference_run_metrics(data_dir):
    amount_exprs = {
        "bank_transactions": "coalesce(amount, 0)",
        "shared_expenses": "cost",
    }
    amount_exprs["ledger"] = amount_exprs["bank_transactions"]
    from_clauses = {feed.stored.name: feed.stored.name for feed in ALL_FEEDS} | {
        mart: f"""({equivalent_sql.load(f"{mart}_of_all_dates")}) JOIN windows USING (owner_id)
            WHERE step = 'transform' AND target = '{mart}'
              AND date BETWEEN start_date AND end_date"""
        for mart in ("skis", "vitals", "ledger")
    }
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create(table.name)
        for run_day in RUN_DAYS:
            windows_sql = equivalent_sql.load("windows_as_of", f"DATE '{run_day}'")
            conn.sql(windows_sql).filter("status = 'ok'").create_view("windows")
            for feed in ALL_FEEDS:
                reference_merge(conn, feed, run_day)
            for name, from_clause in from_clauses.items():
                aggregates = f"count(*), min(date), max(date), sum({amount_exprs.get(name, 'NULL')})"
                metrics = conn.sql(
                    f"SELECT owner_id, {aggregates} FROM {from_clause} GROUP BY owner_id"
                )
                yield from ((run_day, name, *row) for row in metrics.fetchall())


def test_scheduled_runs_match_sequential_reference_merges(spark, any_dir):
    assert_rows(scheduled_refresh(spark, any_dir), reference_run_metrics(any_dir))


def test_each_run_loads_its_own_input_and_restart_skips_completed_runs(
    spark, data_dir, output_dir
):
    def make_page(page_id, fetched_at_text, *entry_specs):
        fetched_at = datetime.fromisoformat(f"2023-{fetched_at_text}").replace(
            tzinfo=timezone.utc
        )
        entries = [
            t.entry(id, f"2023-{date}", amount) for id, date, amount in entry_specs
        ]
        return t.make_bank_page(page_id, entries, fetched_at=fetched_at)

    t.write_tables(
        data_dir,
        bank_pages=[
            make_page(
                2, "07-17 23:59:59", ("first", "07-15", "1"), ("early", "07-18", "10")
            ),
            make_page(
                1,
                "07-18 00:00:00",
                ("first", "07-20", "100"),
                ("late", "07-14", "1000"),
            ),
            make_page(3, "08-09 12:00:00", ("last", "07-24", "5")),
        ],
        run_windows=[
            t.window(1, "bank", "2023-07-01", "today"),
            t.window(2, "ledger", "1 week ago", "today", "transform"),
            t.window(3, "bank", "today", "2023-07-20", owner_id=2),
        ],
    )
    first_day, second_day = run_days = RUN_DAYS[:2]
    warehouse = Warehouse(spark, output_dir)
    with stopped_at("0724_refresh"):
        scheduled_refresh(spark, data_dir, output_dir, run_days)
    assert get_last_run_day(warehouse) == first_day
    expected = [
        (first_day, "bank_transactions", 1, 1, t.day("07-15"), t.day("07-15"), 1),
        (first_day, "ledger", 1, 1, t.day("07-15"), t.day("07-15"), 1),
        (second_day, "bank_transactions", 1, 2, t.day("07-15"), second_day, 6),
        (second_day, "ledger", 1, 1, second_day, second_day, 5),
    ]
    assert_rows(scheduled_refresh(spark, data_dir, output_dir, run_days), expected)
    assert_rows(
        warehouse.read(invalid_windows_table("extract")).select("window_id"), [(3,)]
    )
    mtimes_before = get_file_mtimes(output_dir)
    assert_rows(scheduled_refresh(spark, data_dir, output_dir, run_days), expected)
    assert get_file_mtimes(output_dir) == mtimes_before


def write_accounts(data_dir):
    """Write test data in which owner 1's card is the only linked account.

    The card's row ``x`` is settled by a transfer that the purge deletes.
    """
    t.write_tables(
        data_dir,
        bank_transactions=[
            t.bank("x", "01-02", 50, "Venmo"),
            t.bank("x", "07-01", 7, account="card"),
            *[t.bank("twice", "07-02", 1, account="card")] * 2,
            t.bank("erased", "07-03", None, account="Card"),
            t.bank("erased", "07-03", 9, owner_id=2),
        ],
        bank_pages=[
            t.make_bank_page(1, [t.entry("erased"), t.entry("erased", "never")]),
            t.make_bank_page(2, None, account="card"),
            t.make_bank_page(3, [t.entry("erased", "2020-01-01")], account="new"),
        ],
        shared_expenses=[
            t.make_repayment(1, "01-01", 50),
            t.make_expense(2, "07-01", 0, 4, owner_id=2),
        ],
        linked_accounts=[
            {"link_id": n, "owner_id": 1, "account": "card"} for n in (1, 2)
        ],
    )


def find_files_with_erased_data(root_dir, expired=()):
    files = (
        file
        for file in Path(root_dir).rglob("*.parquet")
        if not str(file).startswith(expired)
    )
    return [
        file
        for file in files
        if "erased" in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_purge_leaves_no_deleted_rows_in_any_file(
    spark, data_dir, tmp_path, monkeypatch
):
    write_accounts(data_dir)
    output_root = tmp_path / "written"
    output_dir = str(tmp_path / "written" / "tables")
    monkeypatch.setattr(
        "daybook.sources.scratch.shared_folder", lambda spark: f"{output_root}/scratch"
    )
    with stopped_at("purge"):
        unlinked_account_purge(spark, data_dir, output_dir)
    assert not find_files_with_erased_data(output_root)
    expected = [
        ("bank_transactions", 1, 5, 3, 59, 9),
        ("bank_transactions", 2, 1, 0, 9, 0),
        ("bank_pages", 1, 3, 1, None, None),
        ("ledger", 1, 3, 3, 2, 9),
        ("ledger", 2, 2, 1, 13, 4),
    ]
    assert_rows(unlinked_account_purge(spark, data_dir, output_dir), expected)
    assert not find_files_with_erased_data(output_root)
    mtimes_before = get_file_mtimes(output_root)
    assert_rows(unlinked_account_purge(spark, data_dir, output_dir), expected)
    assert get_file_mtimes(output_root) == mtimes_before


def test_purge_after_load_leaves_deleted_rows_only_in_unused_folders(
    spark, data_dir, output_dir
):
    write_accounts(data_dir)
    ledger_incremental_update(spark, data_dir, output_dir)
    unlinked_account_purge(spark, data_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert find_files_with_erased_data(output_dir)
    assert not find_files_with_erased_data(
        output_dir, expired=tuple(warehouse.unused_folders())
    )
    assert collect_rows(warehouse.read(LEDGER), "id") == [("2",), ("twice",), ("x",)]


def test_streams_resume_without_purged_accounts(spark, data_dir, output_dir):
    def run_streams_and_collect_ids():
        jobs = (stream_settlement_match, stream_reconciled_ledger)
        return [
            [id for (id,) in collect_rows(job(spark, data_dir, output_dir), "id")]
            for job in jobs
        ]

    write_accounts(data_dir)
    assert run_streams_and_collect_ids() == [
        ["x"],
        ["2", "erased", "erased", "twice", "twice"],
    ]
    unlinked_account_purge(spark, data_dir, output_dir)
    assert not find_files_with_erased_data(
        output_dir, expired=tuple(Warehouse(spark, output_dir).unused_folders())
    )
    # The purged transfer would also have matched this repayment.
    t.write_landing_file(data_dir, SHARED_EXPENSES, [t.make_repayment(3, "01-01", 50)])
    assert run_streams_and_collect_ids() == [[], ["2", "twice", "twice", "x"]]

"""Tests for loads and merges: deduplication, failure recovery and idempotency."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from daybook import equivalent_sql
from daybook.plans.ingest.bank import BANK_FEED
from daybook.plans.ingest.fitness import DAILY_SERIES
from daybook.plans.ingest.quarantine import QUARANTINE
from daybook.plans.ledger.reconciliation import ledger_of
from daybook.plans.loading import incremental, revisions
from daybook.plans.loading.backlog import bank_load_by_batch
from daybook.plans.loading.fetching import next_fetch_plan
from daybook.plans.loading.history import expense_version_history
from daybook.plans.loading.windowed import loads_by_owner_window
from daybook.plans.refresh import full_refresh, get_last_run_day
from daybook.schemas import (
    BANK_PAGES,
    BANK_TRANSACTIONS,
    CATEGORY_RULES,
    EXPENSE_RECORDS,
    LEDGER,
)
from daybook.settings import DateRange
from daybook.sources.warehouse import Warehouse
from daybook.streaming.loads import stream_bank_load
from tests.support import tables as t
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.support.stops import stopped_at


def read_bank_transactions(spark, output_dir, *columns):
    return Warehouse(spark, output_dir).read(BANK_TRANSACTIONS).select(*columns)


def test_incremental_load_keeps_first_version_across_failures_and_reruns(
    spark, data_dir, output_dir
):
    entries = [
        t.entry("b", "2023-07-02", "99"),
        t.entry("c", "2023-07-02", "30"),
        t.entry("late", "2023-07-01"),
    ]
    t.write_tables(
        data_dir,
        bank_transactions=[t.bank("a", "07-01", 10), t.bank("b", "07-02", 20)],
        bank_pages=[
            t.make_bank_page(1, [t.entry("c", "2023-07-02", "31")], batch=2),
            t.make_bank_page(2, entries),
        ],
    )

    def run_load():
        return incremental.bank_incremental_load(spark, data_dir, output_dir).select(
            "id", "amount"
        )

    with stopped_at("load"):
        run_load()
    assert_rows(read_bank_transactions(spark, output_dir, "id"), ["a", "b"])
    for _ in range(2):
        assert_rows(run_load(), [("a", 10), ("b", 20), ("c", 30)])

    t.write_landing_file(
        data_dir,
        BANK_PAGES,
        [t.make_bank_page(3, [t.entry("d", "2023-07-09", "40")], batch=3)],
    )
    assert_rows(run_load(), [("a", 10), ("b", 20), ("c", 30), ("d", 40)])


def test_watermark_does_not_regress_when_latest_row_is_dropped_as_duplicate(
    spark, data_dir, output_dir
):
    t.write_tables(
        data_dir,
        bank_transactions=[t.bank("a", "07-01", 10), t.bank("a", "07-09", 10)],
        bank_pages=[t.make_bank_page(1, [t.entry("b", "2023-07-05")])],
    )
    for _ in range(2):
        loaded_df = incremental.bank_incremental_load(spark, data_dir, output_dir)
        assert_rows(loaded_df.select("id", "date"), [("a", t.day("07-01"))])


def test_new_account_loads_within_inclusive_date_range(spark, data_dir, output_dir):
    dates = ["2022-03-15", "2022-03-16", "2023-07-01", "2023-07-02"]
    t.write_tables(
        data_dir,
        bank_pages=[t.make_bank_page(1, [t.entry(date, date) for date in dates])],
    )

    def run_load(start, end):
        date_range = DateRange(start and t.day(start), end and t.day(end))
        return incremental.bank_incremental_load(
            spark, data_dir, output_dir, date_range
        ).select("id")

    assert_rows(run_load("2024-01-01", None), [])
    assert_rows(run_load(None, "07-01"), zip(dates[1:3]))
    assert_rows(run_load(None, None), zip(dates[1:]))


def test_incremental_load_reads_only_new_files(spark, data_dir, output_dir):
    t.write_tables(data_dir, bank_pages=[t.make_bank_page(1, [t.entry("a")])])
    incremental.bank_incremental_load(spark, data_dir, output_dir)
    # Corrupt the first file so that rereading it would fail, but preserve its size and timestamps.
    (first_file,) = Path(data_dir, "bank_pages.parquet").iterdir()
    original_stat = first_file.stat()
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    for page_id, date in ((2, "2023-07-09"), (3, "2023-07-08")):
        t.write_landing_file(
            data_dir, BANK_PAGES, [t.make_bank_page(page_id, [t.entry(date, date)])]
        )
        special_char_path = first_file.with_name(f"é {page_id}+%.parquet")
        first_file.with_name(f"{page_id - 1:03d}.parquet").rename(special_char_path)
        loaded_df = incremental.bank_incremental_load(spark, data_dir, output_dir)
        assert_rows(loaded_df.select("id"), [("a",), ("2023-07-09",)])


@pytest.mark.parametrize(
    "earlier_job",
    [
        stream_bank_load,
        bank_load_by_batch,
        revisions.bank_upsert_latest,
        revisions.recategorize_stored,
    ],
)
def test_incremental_load_keeps_keys_unique_after_another_job_writes_table(
    spark, data_dir, output_dir, earlier_job
):
    t.write_tables(
        data_dir,
        bank_transactions=[
            t.bank(id, "07-01", 5) for id in ("twice", "twice", "revised")
        ],
        bank_pages=[t.make_bank_page(1, [t.entry("revised"), t.entry("new")])],
    )
    earlier_job(spark, data_dir, output_dir)
    loaded_df = incremental.bank_incremental_load(spark, data_dir, output_dir).select(
        "id", "is_new"
    )
    assert_rows(loaded_df, [("twice", False), ("revised", False), ("new", True)])


def test_next_fetch_starts_from_watermark(spark, data_dir, output_dir):
    t.write_tables(
        data_dir,
        bank_transactions=[
            t.bank("a", "07-01", 1),
            t.bank("b", "07-01", 1, account="closed"),
        ],
        bank_pages=[
            t.make_bank_page(1, [t.entry("c", "2023-07-20")]),
            t.make_bank_page(2, None, account="failed"),
        ],
        linked_accounts=[
            {"link_id": n, "owner_id": 1, "account": "fresh"} for n in (1, 2)
        ],
        run_windows=[
            t.window(1, "bank", "2023-01-01", "today"),
            t.window(2, "bank", "1 week ago", "today", owner_id=2),
            t.window(3, "bank", "today", "1 week ago", owner_id=3),
        ],
    )
    incremental.bank_incremental_load(spark, data_dir, output_dir)
    full_fetches = [(1, "failed", "01-01"), (1, "fresh", "01-01"), (2, None, "07-24")]
    for input_dir, watermark in ((data_dir, "07-01"), (output_dir, "07-20")):
        assert_rows(
            next_fetch_plan(spark, input_dir),
            [
                (
                    owner,
                    "bank",
                    feed,
                    start == watermark,
                    0,
                    t.day(start),
                    t.day("07-31"),
                )
                for owner, feed, start in [(1, "aspiration", watermark), *full_fetches]
            ],
        )


def test_each_source_loads_within_span_of_owner_windows(spark, data_dir, output_dir):
    entries = [
        t.entry(date, f"2023-{date}") for date in ("01-15", "03-15", "05-15", "06-01")
    ]
    activity = {"id": 1, "moving_time": 1, "elapsed_time": 1}
    activity |= dict.fromkeys(
        ["start_date", "start_date_local"], "2023-07-01T08:00:00Z"
    )
    t.write_tables(
        data_dir,
        bank_transactions=[t.bank("old", "03-15", 1, account="card")] * 2,
        bank_pages=[
            t.make_bank_page(1, entries[:2]),
            t.make_bank_page(2, entries, account="card"),
        ],
        expense_records=[
            t.make_expense_record(1, 1),
            t.make_expense_record(2, 1, owner_id=2),
        ],
        fitness_responses=[t.make_fitness_response(1, "activities", [activity])],
        run_windows=[
            t.window(1, "bank", "2023-05-01", "2023-05-31"),
            t.window(2, "shared", "soon", "today", owner_id=2),
            *(
                t.window(window_id, source, "2023-01-01", "2023-01-31")
                for window_id, source in enumerate(["bank", "shared", "activities"], 3)
            ),
        ],
    )
    expected = [
        (1, "bank", "aspiration", 0, 2, 2, t.day("01-15"), t.day("03-15")),
        (1, "bank", "card", 2, 2, 3, t.day("03-15"), t.day("05-15")),
        (1, "shared", "expenses", 0, 1, 1, t.day("07-01"), t.day("07-01")),
        (1, "activities", "activities", 0, 1, 1, t.day("07-01"), t.day("07-01")),
        (2, "shared", "expenses", 1, 0, 0, None, None),
    ]
    for _ in range(2):
        assert_rows(loads_by_owner_window(spark, data_dir, output_dir), expected)


def test_reverted_content_creates_new_version(spark, data_dir):
    changes = [{}, {"cost": "10.0"}, {"cost": "broken"}, {}, {"cost": "11"}]
    changes += [{"deleted_at": "now"}, {"deleted_at": "later", "cost": None}, {}]
    timestamps = [t.NOON + timedelta(hours=i) for i in range(len(changes))]
    records = [
        t.make_expense_record(
            40_000 * i, 1, batch=i // 3, fetched_at=timestamps[i], **change
        )
        for i, change in enumerate(changes)
    ]
    t.write_tables(data_dir, expense_records=records[::-1])
    versions_df = expense_version_history(spark, data_dir)
    assert_rows(
        versions_df.select(*versions_df.columns[2:7], "cost"),
        [
            (1, timestamps[0], timestamps[4], False, 3, 10),
            (2, timestamps[4], timestamps[5], False, 1, 11),
            (3, timestamps[5], timestamps[7], True, 2, None),
            (4, timestamps[7], None, False, 1, 10),
        ],
    )


def test_missing_target_table_triggers_full_load(spark, data_dir, output_dir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        incremental.bank_incremental_load(spark, f"{data_dir}-mistyped", output_dir)
    assert not Warehouse(spark, output_dir).holds(BANK_FEED.loaded)

    t.write_landing_file(data_dir, CATEGORY_RULES, [])
    t.write_landing_file(
        data_dir, BANK_PAGES, [t.make_bank_page(1, [t.entry("a"), t.entry("a")])]
    )
    loaded_df = incremental.bank_incremental_load(spark, data_dir, output_dir)
    assert_rows(loaded_df.select("id", "is_new"), [("a", True)])


def test_readings_are_deduplicated_by_content_and_revisions_are_appended(
    spark, data_dir, output_dir
):
    existing_rows = [(5, 160.0), (4, 160.0), (6, t.NAN)]
    entries = [
        {"dateTime": "2023-07-01", "value": value}
        for value in ("160", None, 161, "161.0")
    ]
    t.write_tables(
        data_dir,
        daily_readings=[
            t.make_wearable_row(id, "07-01", feed="body/weight", value=value)
            for id, value in existing_rows
        ],
        fitness_responses=[t.make_fitness_response(1, "body/weight", entries)],
    )
    for _ in range(2):
        loaded_df = incremental.daily_series_incremental_load(
            spark, data_dir, output_dir
        )
        assert_rows(
            loaded_df.select("value", "stored_id"),
            [(160.0, 4), (None, 6), (161.0, None)],
        )
    assert (
        Warehouse(spark, output_dir)
        .read(DAILY_SERIES.loaded)
        .filter("id IS NULL")
        .isEmpty()
    )


def reference_batch_load(data_dir):
    """Simulate a sequential load; return per-batch watermarks and counts, and the inserted rows."""
    dates = defaultdict(list)
    seen_ids = defaultdict(set)
    existing_rows = run_sql(
        "SELECT owner_id, account, id, date FROM bank_transactions", data_dir
    )
    for owner, account, id, date in collect_rows(existing_rows):
        dates[owner, account].append(date)
        seen_ids[owner, account].add(id)
    columns = (
        "owner_id",
        "account",
        "batch",
        "page_id",
        "entry_pos",
        "id",
        "date",
        "category",
    )
    entries = collect_rows(
        run_sql(equivalent_sql.load("marked_bank_entries"), data_dir), *columns
    )

    batch_stats, inserted_rows = [], []
    for batch_key in collect_rows(
        run_sql("SELECT DISTINCT owner_id, account, batch FROM bank_pages", data_dir)
    ):
        account, counts = batch_key[:2], Counter()
        watermark = max(dates[account], default=t.day("2022-03-16"))
        for page_id, _, id, date, category in (
            entry[3:] for entry in entries if entry[:3] == batch_key
        ):
            outcome = (
                "too_old"
                if date < watermark
                else "duplicates" if id in seen_ids[account] else "added"
            )
            counts[outcome] += 1
            if outcome == "added":
                dates[account].append(date)
                seen_ids[account].add(id)
                inserted_rows.append((page_id, id, date, category))
        batch_stats.append(
            (
                *batch_key,
                watermark,
                counts["too_old"],
                counts["added"],
                counts["duplicates"],
            )
        )
    return batch_stats, inserted_rows


def test_backlog_load_matches_sequential_batch_loads(spark, any_dir, output_dir):
    expected_stats, expected_rows = reference_batch_load(any_dir)
    assert_rows(bank_load_by_batch(spark, any_dir, output_dir), expected_stats)
    loaded_df = Warehouse(spark, output_dir).read(BANK_FEED.loaded)
    assert_rows(
        loaded_df.select("landed_id", "id", "date", "category").dropna(
            subset="landed_id"
        ),
        expected_rows,
    )


def test_backlog_load_resumes_after_failure_when_redated_rows_affect_watermarks(
    spark, data_dir, output_dir
):
    batches = [
        {"a": "01"},
        {"a": "20"},
        {"b": "05"},
        {"b": "25", "c": "04"},
        {},
        {"c": "06", "d": "05"},
    ]
    pages = [
        t.make_bank_page(
            i, [t.entry(id, f"2023-07-{day}") for id, day in batch.items()], batch=i
        )
        for i, batch in enumerate(batches)
    ]
    t.write_tables(data_dir, bank_pages=pages[:4])
    bank_load_by_batch(spark, data_dir, output_dir)
    t.write_landing_file(data_dir, BANK_PAGES, pages[4:])
    with stopped_at("backlog"):
        bank_load_by_batch(spark, data_dir, output_dir)
    for _ in range(2):
        assert_rows(
            bank_load_by_batch(spark, data_dir, output_dir),
            reference_batch_load(data_dir)[0],
        )
    assert_rows(read_bank_transactions(spark, output_dir, "id"), "abcd")


def test_upsert_replaces_all_rows_for_changed_keys_and_preserves_others(
    spark, data_dir, output_dir
):
    existing_rows = [
        ("same", 1),
        ("same", 1),
        ("mixed", 1),
        ("mixed", 2),
        ("absent", 3),
    ]
    t.write_tables(
        data_dir,
        bank_transactions=[t.bank(id, "07-01", amount) for id, amount in existing_rows],
        bank_pages=[
            t.make_bank_page(
                1,
                [t.entry("same"), t.entry("mixed"), t.entry("old", "2020-01-01", "4")],
            )
        ],
    )
    with stopped_at("revision"):
        revisions.bank_upsert_latest(spark, data_dir, output_dir)
    assert_rows(
        read_bank_transactions(spark, output_dir, "id", "amount"), existing_rows
    )

    for expected_changes in ([("mixed", "update"), ("old", "insert")], []):
        changes_df = revisions.bank_upsert_latest(spark, data_dir, output_dir)
        assert_rows(changes_df.select("id", "action"), expected_changes)
        assert_rows(
            read_bank_transactions(spark, output_dir, "id", "amount"),
            [*existing_rows[:3], existing_rows[4], ("old", 4)],
        )


def test_recategorize_updates_only_category_of_returned_rows(
    spark, data_dir, output_dir
):
    existing_rows = [
        ("a", "Cafe", None),
        ("a", "Cafe", None),
        ("a", "Other", "income"),
        ("b", "Other", None),
    ]
    t.write_tables(
        data_dir,
        bank_transactions=[
            t.bank(id, "07-01", 1, name, category)
            for id, name, category in existing_rows
        ],
        category_rules=[t.make_rule(1, "name", "Cafe", "restaurants")],
    )
    for expected_count in (2, 0):
        assert (
            revisions.recategorize_stored(spark, data_dir, output_dir).count()
            == expected_count
        )
        transactions_df = read_bank_transactions(
            spark, output_dir, "id", "name", "category"
        )
        assert_rows(
            transactions_df, [("a", "Cafe", "restaurants")] * 2 + existing_rows[2:]
        )
        assert Warehouse(spark, output_dir).version(BANK_FEED.loaded) == 2


def test_expense_stays_deleted_until_newer_active_version_arrives(
    spark, data_dir, output_dir
):
    t.write_tables(
        data_dir,
        shared_expenses=[t.make_expense(id, "07-01", 5, 1) for id in (1, 2, 3, 3)],
        expense_records=[
            t.make_expense_record(1, 1, deleted_at="now", date=None),
            t.make_expense_record(2, 2),
            t.make_expense_record(3, 4),
        ],
    )

    def run_merge():
        return revisions.expense_change_merge(spark, data_dir, output_dir).select(
            "id", "cost", "origin"
        )

    expected = [(2, 10, "refreshed"), (3, 5, "stored"), (4, 10, "new")]
    for _ in range(2):
        assert_rows(run_merge(), expected)
    t.write_landing_file(
        data_dir, EXPENSE_RECORDS, [t.make_expense_record(0, 1, batch=2)]
    )
    assert_rows(run_merge(), [*expected, (1, 10, "refreshed")])


def test_full_refresh_recovers_from_failure_at_each_commit_and_is_idempotent(
    spark, hostile_dir, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    for commit_label in ("adoption", "load", "marts"):
        with stopped_at(commit_label):
            full_refresh(spark, hostile_dir, output_dir)
        assert get_last_run_day(warehouse) is None
    for _ in range(2):
        assert_matches_sql(
            full_refresh(spark, hostile_dir, output_dir), "full_refresh", hostile_dir
        )
    assert get_last_run_day(warehouse) == t.day("07-31")
    assert_matches_sql(
        warehouse.read(QUARANTINE).drop("raw"), "ingest_rejects", hostile_dir
    )

    expected_df = ledger_of(spark, output_dir, DateRange.trailing(t.day("07-31")))
    assert_rows(warehouse.read(LEDGER), collect_rows(expected_df, *LEDGER.columns))

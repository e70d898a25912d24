"""Tests for the raw input, rule and load audits, using hand-computed expected results."""

from __future__ import annotations

import pytest

from daybook.plans.categories.review import (
    map_shared_category,
    rule_usage,
    uncategorized_names,
)
from daybook.plans.ingest.checks import expense_share_check, page_completeness
from daybook.plans.loading import audit
from tests.support import tables as t
from tests.support.compare import assert_rows
from tests.support.tables import day


def test_page_completeness_uses_total_from_last_page(spark, data_dir):
    a = t.entry("a")
    b = t.entry("b")
    null_id_entry = t.entry(None)
    pages = [
        t.make_bank_page(1, [a, b], page_offset=2, total_transactions=3),
        t.make_bank_page(2, [a], total_transactions=9),
        t.make_bank_page(3, None, page_offset=4),
        t.make_bank_page(4, [null_id_entry], batch=2, total_transactions=1),
        t.make_bank_page(5, [], batch=2, total_transactions=2),
        t.make_bank_page(6, [a, a], batch=3, total_transactions=1),
        t.make_bank_page(7, None, batch=4),
    ]
    t.write_tables(data_dir, bank_pages=pages)
    assert_rows(
        page_completeness(spark, data_dir).drop("owner_id", "account"),
        [
            (1, 3, 3, 2, 3, "complete"),
            (2, 2, 1, 0, 2, "short"),
            (3, 1, 2, 1, 1, "over"),
            (4, 1, 0, 0, None, "unknown"),
        ],
    )


def test_expense_share_check_requires_exact_totals(spark, data_dir):
    records = [
        t.make_expense_record(1, 1),
        t.make_expense_record(2, 1, users=[], cost=None),
        t.make_expense_record(3, 1, cost="10.001"),
        t.make_expense_record(4, 1, cost="10.01"),
        t.make_expense_record(
            5,
            1,
            users=[t.make_user(7, "10", "5", "5.01"), t.make_user(7, "0", "5", "-5")],
        ),
        t.make_expense_record(
            6,
            1,
            users=[
                t.make_user(None, "10", "5", "5"),
                t.make_user(None, "0", "5", "-5"),
            ],
        ),
        t.make_expense_record(7, 1, users=None, deleted_at="now"),
    ]
    t.write_tables(data_dir, expense_records=records)
    expected = [(2, "no_users"), (3, "unreadable"), (4, "paid_sum"), (4, "owed_sum")]
    expected += [(5, "net_balance"), (5, "repeated_user")]
    assert_rows(
        expense_share_check(spark, data_dir).select("record_id", "problem"), expected
    )


@pytest.fixture
def ruled_dir(data_dir):
    labels = ["Rent", "Rent", "rent", None]
    t.write_tables(
        data_dir,
        bank_pages=[
            t.make_bank_page(
                1, [t.entry("a"), t.entry("a"), t.entry(None, date="never")]
            )
        ],
        expense_records=[
            *(
                t.make_expense_record(n, 1, owner_id=n, category={"name": name})
                for n, name in enumerate(labels)
            ),
            t.make_expense_record(9, 1, category={"name": "Rent"}, deleted_at="now"),
        ],
        category_rules=[
            t.make_rule(1, "name", "Shop", "general"),
            t.make_rule(2, "name", "Shop", "general"),
            t.make_rule(3, "transaction_id", "a", "transfer"),
            t.make_rule(4, "name", "shop", "general"),
            t.make_rule(5, "label", "Rent", "housing"),
            t.make_rule(6, "label", "Rent", "income"),
        ],
    )
    return data_dir


def test_rule_usage_reports_active_shadowed_and_unused_rules(spark, ruled_dir):
    expected_bank = [
        (1, 3, 1, "active"),
        (2, 3, 0, "shadowed"),
        (3, 2, 2, "active"),
        (4, 0, 0, "unused"),
    ]
    assert_rows(
        rule_usage(spark, ruled_dir),
        [*expected_bank, (5, 2, 0, "shadowed"), (6, 2, 2, "active")],
    )


def test_label_maps_to_highest_priority_category_or_null(spark, ruled_dir):
    expected = [
        ("Rent", 2, 2, "income", 6),
        ("rent", 1, 1, None, None),
        (None, 1, 1, None, None),
    ]
    assert_rows(map_shared_category(spark, ruled_dir), expected)


def test_uncategorized_names_are_ranked_by_spending_then_name(spark, data_dir):
    rows = [
        ("b", "07-01", 5),
        ("b", "07-03", 5),
        ("b", "07-09", -5),
        ("a", "07-02", 10),
    ]
    rows += [("B", "07-01", 9), (None, "07-01", 99), ("zero", "07-01", 0)]
    transactions = [
        t.bank("x", date, amount, name, None) for name, date, amount in rows
    ]
    t.write_tables(
        data_dir, bank_transactions=[*transactions, t.bank("x", "07-01", 99, "filed")]
    )
    expected = [(1, 1, "a", 1, 10, day("07-02")), (1, 2, "b", 2, 10, day("07-03"))]
    assert_rows(uncategorized_names(spark, data_dir, count=2), expected)


@pytest.fixture
def overlap_dir(data_dir):
    stored = [
        ("same", "07-01", 1),
        ("same", "07-01", 1),
        ("two", "07-05", 3),
        ("two", "07-05", 2),
    ]
    fetched = [("two", "07-05"), ("new", "07-05"), ("new", "07-04"), ("same", "07-01")]
    entries = [
        t.entry(id, f"2023-{date}") for id, date in [*fetched, ("late", "07-04")]
    ]
    boundary_entries = [t.entry("before", "2022-03-15"), t.entry("on", "2022-03-16")]
    t.write_tables(
        data_dir,
        bank_transactions=[t.bank(*row) for row in [*stored, ("two", "07-05", None)]],
        bank_pages=[
            t.make_bank_page(1, entries, batch=2),
            t.make_bank_page(
                2, [t.entry("late", "2023-07-02", None), t.entry("bad", "2023-02-30")]
            ),
            t.make_bank_page(3, boundary_entries, account="card"),
        ],
        daily_readings=[t.make_wearable_row(1, "08-02", feed="body/fat", value=t.NAN)],
        shared_expenses=[t.make_expense(1, "07-31", None, None)] * 2,
    )
    return data_dir


def test_high_water_marks_include_missing_values_and_future_dates(spark, overlap_dir):
    assert_rows(
        audit.high_water_marks(spark, overlap_dir),
        [
            (1, "bank", "aspiration", day("07-05"), 26),
            (1, "shared", "expenses", day("07-31"), 0),
            (1, "wearable", "body/fat", day("08-02"), -2),
        ],
    )


def test_merge_audit_counts_entries_on_or_after_high_water_mark(spark, overlap_dir):
    expected = [(1, "aspiration", 5, 2, 3, 1, 4), (1, "card", 0, 1, 1, 1, 0)]
    assert_rows(audit.merge_audit(spark, overlap_dir), expected)


def test_transaction_is_missed_only_if_all_versions_are_late(spark, overlap_dir):
    assert_rows(
        audit.missed_late_transactions(spark, overlap_dir).drop("owner_id"),
        [
            ("aspiration", "late", day("07-02"), None, 3),
            ("card", "before", day("2022-03-15"), 1, 1),
        ],
    )


def test_exact_duplicates_are_not_conflicts(spark, overlap_dir):
    conflicts_df = audit.conflicting_transactions(spark, overlap_dir)
    assert_rows(conflicts_df, [(1, "aspiration", "two", 3, 3, 2, 3)])

"""Report tests on a small dataset, with hand-computed results for boundaries, ties and nulls."""

from __future__ import annotations

from decimal import Decimal

import pytest

from daybook.plans.ledger.effects import ledger_share_comparison
from daybook.plans.ledger.matching import unmatched_paid_expenses
from daybook.plans.reports import dashboard, health, sharing, skiing, spending, training
from tests.support import tables as t
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import day, money


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Write the sample tables and return their directory.

    June 30 is a Friday and ends a month and a quarter; July 3 starts a week.
    """
    data_dir = str(tmp_path_factory.mktemp("history"))
    heart_rates = [
        ("06-02", 70.0),
        ("06-03", t.NAN),
        ("06-30", 58.0),
        ("06-30", 62.0),
        ("07-01", 50.0),
    ]
    sleep_minutes = [
        ("06-02", 360),
        ("06-30", 420),
        ("07-01", 480),
        ("07-04", 300),
        ("07-04", 60),
    ]
    t.write_tables(
        data_dir,
        bank_transactions=[
            t.bank("pay", "04-18", -1000, "Pay", "income"),
            t.bank("rent", "06-30", 400, "Rent", "housing"),
            t.bank("meal", "06-30", 60, "Cafe", "restaurants"),
            *[t.bank("refund", "07-01", -2.7, "Back", None)] * 2,
            t.bank("move", "07-03", 50, "Move", "transfer"),
        ],
        shared_expenses=[
            t.make_expense(1, "07-01", 65, 41, "restaurants", group_id=5),
            *[t.make_expense(2, "07-02", 60, 20, "restaurants", group_id=5)] * 2,
            t.make_repayment(3, "07-02", -10, group_id=5),
            t.make_expense(4, "07-03", None, None, group_id=5),
        ],
        activities=[
            t.make_activity(1, "06-30", "AlpineSki", 100.0),
            *[t.make_activity(2, "07-01", "Snowboard", t.NAN)] * 2,
            t.make_activity(3, "07-03", None),
            t.make_activity(4, "07-05", "AlpineSki"),
            t.make_activity(5, "07-06", "AlpineSki"),
        ],
        heart_days=[
            t.make_wearable_row(1, date, resting_heart_rate=rate, peak=rate)
            for date, rate in heart_rates
        ],
        sleep_sessions=[
            t.make_wearable_row(1, date, minutes_asleep=minutes)
            for date, minutes in sleep_minutes
        ],
        daily_readings=[
            t.make_wearable_row(1, "07-01", feed="body/weight", value=value)
            for value in (150.0, 152.0, None)
        ],
    )
    return data_dir


def test_expense_two_days_after_purchase_is_unmatched_and_deduplicated(spark, history):
    expected = [(1, 2, day("07-02"), "Shared", "restaurants", 60, 20)]
    assert_rows(unmatched_paid_expenses(spark, history), expected)


def test_share_comparison_differs_only_for_matched_rows(spark, history):
    expected = [
        (1, day("06-01"), 1, 24, 41),
        (1, day("07-01"), 0, money(-5.4), money(-5.4)),
    ]
    assert_rows(ledger_share_comparison(spark, history), expected)


def test_recent_transactions_break_ties_by_id_and_truncate_amounts(spark, history):
    recent_df = spending.recent_transactions(spark, history).select(
        "row_pos", "name", "amount"
    )
    expected = [("Move", 50), ("Back", -2), ("Back", -2), ("Cafe", 24), ("Rent", 400)]
    assert_rows(recent_df, [(row_pos, *row) for row_pos, row in enumerate(expected, 1)])


def test_savings_exclude_transfers_and_accumulate_across_empty_months(spark, history):
    assert_rows(
        spending.monthly_cash_flow(spark, history).drop("owner_id"),
        [
            (day("04-01"), 1000, 0, 0, 0, 1000, 1000),
            (day("06-01"), 0, 400, 0, 24, -424, 576),
            (day("07-01"), 0, 0, 50, money(-5.4), money(5.4), money(581.4)),
        ],
    )


def test_rollup_distinguishes_null_category_from_total(spark, history):
    meal, refunds = (1, 1, 24), (2, 1, money(-5.4))
    periods = [
        ("month", "06-01", "restaurants", meal),
        ("quarter", "04-01", "restaurants", meal),
    ]
    periods += [("month", "07-01", None, refunds), ("quarter", "07-01", None, refunds)]
    assert_rows(
        spending.spend_period_rollup(spark, history),
        [
            ("week", day("06-26"), False, "restaurants", *meal),
            ("week", day("06-26"), False, None, *refunds),
            ("week", day("06-26"), True, None, 3, 1, money(18.6)),
            *(
                (grain, day(start), False, category, *metrics)
                for grain, start, category, metrics in periods
            ),
            *(
                (grain, day(start), True, None, *metrics)
                for grain, start, _, metrics in periods
            ),
        ],
    )


def test_trailing_week_spans_8_days_and_comparison_window_spans_85(spark, data_dir):
    rows = [t.bank("a", "01-01", 12), t.bank("b", "03-27", None)]
    t.write_tables(data_dir, bank_transactions=rows)
    result_rows = collect_rows(spending.trailing_spend_history(spark, data_dir))
    assert [row[2:] for row in result_rows] == [(12, 11)] * 8 + [
        (0, Decimal(-1))
    ] * 77 + [(0, 0)]


def test_daily_summary_fills_missing_dates_without_join_fanout(spark, history):
    metrics_by_date = {
        row[1]: row[2:]
        for row in collect_rows(dashboard.daily_owner_summary(spark, history))
    }
    assert (min(metrics_by_date), max(metrics_by_date), len(metrics_by_date)) == (
        day("04-19"),
        day("07-12"),
        85,
    )
    assert metrics_by_date[day("07-01")] == (
        money(-5.4),
        2,
        7200,
        50.0,
        8.0,
        151.0,
        None,
    )
    assert metrics_by_date[day("07-02")] == (0, 0, 0, None, None, None, None)


def test_group_running_balance_deduplicates_entries(spark, history):
    expected = [(1, 5, day("07-01"), 1, 24, 24), (1, 5, day("07-02"), 2, 30, 54)]
    assert_rows(sharing.group_running_balance(spark, history), expected)


def test_ski_trip_ends_at_date_gap_or_season_end(spark, history):
    assert_rows(
        skiing.ski_trips(spark, history),
        [
            (1, day("06-30"), day("07-01"), 2, 3, 328.0839895, money(18.6)),
            (1, day("07-05"), day("07-05"), 1, 1, 0.0, 0),
        ],
    )


def test_rolling_baseline_lookback_is_exactly_four_weeks(spark, history):
    heart_rates_df = health.vitals_rolling_baseline(spark, history).filter(
        "type = 'resting_heart_rate'"
    )
    assert_rows(
        heart_rates_df.drop("owner_id", "type"),
        [
            (day("06-02"), 70.0, 0, None, None, None),
            (day("06-30"), 60.0, 1, 70.0, 70.0, 70.0),
            (day("07-01"), 50.0, 1, 60.0, 60.0, 60.0),
        ],
    )


def test_correlation_includes_only_days_with_both_vitals(spark, history):
    assert_rows(
        health.sleep_heart_correlation(spark, history), [(1, 3, 7.0, 60.0, -1.0)]
    )


def test_weekly_training_summary_uses_daily_max_and_deduplicates_activities(
    spark, history
):
    assert_rows(
        training.weekly_training_summary(spark, history).drop(
            "owner_id", "fat_burn", "cardio"
        ),
        [
            (day("05-29"), 70.0, None, 0, 0),
            (day("06-26"), 112.0, None, 2, 7200),
            (day("07-03"), None, None, 3, 10_800),
        ],
    )


def test_sleep_is_grouped_by_previous_day_activity_and_excludes_naps(spark, history):
    expected = [(1, "rest", 2, 6.5), (1, "ski", 1, 8.0), (1, "active", 1, 5.0)]
    assert_rows(training.sleep_after_activity(spark, history), expected)


def test_activity_joins_latest_vitals_as_of_activity_date(spark, history):
    result_df = training.activity_with_latest_vitals(spark, history).drop(
        "owner_id", "date"
    )
    expected_july_rows = [
        (id, day("07-01"), 152.0, day("07-01"), 50.0) for id in (2, 2, 3, 4, 5)
    ]
    assert_rows(result_df, [(1, None, None, day("06-30"), 62.0), *expected_july_rows])

"""Tests for the data marts and reports against manually calculated results."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from daybook.plans.marts.rebuild import marts_by_owner_window
from daybook.plans.marts.skis import ski_mart
from daybook.plans.marts.vitals import vitals_mart
from daybook.plans.reports import dashboard, health, skiing, spending
from daybook.plans.windows.ranges import date_range_chunks, invalid_windows_table
from daybook.schemas import SKIS
from daybook.settings import DateRange
from daybook.sources.warehouse import Warehouse
from tests.support import tables as t
from tests.support.compare import assert_rows
from tests.support.tables import day

FEET_PER_METER = 3.280839895


def window(owner_id, step, target, start_text, end_text):
    bounds = {"start_text": start_text, "end_text": end_text}
    return {
        "window_id": owner_id,
        "owner_id": owner_id,
        "step": step,
        "target": target,
        **bounds,
    }


@pytest.fixture
def owner_dir(data_dir):
    t.write_tables(
        data_dir,
        activities=[
            t.make_activity(1, "01-01", "AlpineSki", 100.0, max_speed=20.0),
            t.make_activity(2, "01-01", "AlpineSki", 200.0, max_speed=t.NAN),
            t.make_activity(3, "01-02", "BackcountrySki", 1000.0),
            t.make_activity(4, "01-02", "NordicSki", 50.0),
            t.make_activity(5, "01-02", "alpine-ski", t.NAN),
        ],
        sleep_sessions=[
            t.make_wearable_row(1, "07-01", minutes_asleep=435.0),
            t.make_wearable_row(2, "07-01", minutes_asleep=45.0),
        ],
        heart_days=[
            t.make_wearable_row(1, "07-01", resting_heart_rate=55.0),
            t.make_wearable_row(2, "07-02"),
        ],
        bank_transactions=[t.bank("refund", "07-05", -1204.5, category="restaurants")],
    )
    return data_dir


def test_average_elevation_counts_activities_with_missing_gain(spark, owner_dir):
    expected = (1, 2, 1, 20 * 2.2369362921, 1300 * FEET_PER_METER, 100 * FEET_PER_METER)
    assert_rows(skiing.ski_season_metrics(spark, owner_dir), [expected])


def test_running_total_is_truncated_to_whole_feet_after_summing(spark, owner_dir):
    progress_df = skiing.ski_season_progress(spark, owner_dir)
    assert_rows(progress_df.select("season_elevation_gain"), [(984,), (4265,)])


def test_nap_is_included_in_daily_average_but_not_latest_sleep(spark, owner_dir):
    assert vitals_mart(spark, owner_dir).count() == 4
    assert_rows(
        health.vitals_daily_pivot(spark, owner_dir),
        [(1, day("07-01"), 55.0, 4.0, None, None)],
    )
    latest_df = health.latest_vitals(spark, owner_dir).select("type", "value")
    assert_rows(latest_df, [("resting_heart_rate", 55.0), ("sleep_hours", 7.25)])


def test_dashboard_tiles_show_formatted_metrics(spark, owner_dir):
    assert_rows(
        dashboard.dashboard_tiles(spark, owner_dir).drop("owner_id"),
        [
            ("Skiing", "Tour Days", "1", None),
            ("Skiing", "Max Speed", "45", None),
            ("Skiing", "Ski Days", "2", None),
            ("Skiing", "Elevation", "4,265", None),
            ("Skiing", "Elevation / Alpine", "328", None),
            ("Spending", "Weekly Restaurant Spend", "$-1,204", "-1,104"),
            ("Spending", "Weekly Variable Spend", "$-1,204", "-1,104"),
            ("Health", "Resting Heart Rate", "55.0", None),
            ("Health", "Sleep Hours", "7.2", None),
        ],
    )


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (ski_mart, ["owner_id", "date"]),
        (vitals_mart, ["owner_id", "date", "type"]),
    ],
)
def test_marts_are_overwritten_and_sorted_within_files(
    spark, hostile_dir, output_dir, job, order
):
    for file in job(spark, hostile_dir, output_dir).inputFiles():
        arrow_table = pq.ParquetFile(urlparse(file).path).read(order)
        assert arrow_table.num_rows
        assert arrow_table.equals(
            arrow_table.sort_by([(name, "ascending") for name in order])
        )
    single_day_df = job(
        spark, hostile_dir, output_dir, DateRange(day("07-12"), day("07-12"))
    )
    assert_rows(single_day_df.select("date").distinct(), [(day("07-12"),)])


def test_invalid_window_is_reported_without_blocking_other_owners(
    spark, data_dir, output_dir
):
    start_by_owner = {
        1: "2023-01-01",
        2: "last winter",
        3: "2024-01-01",
        4: "1 week ago",
    }
    t.write_tables(
        data_dir,
        activities=[
            t.make_activity(1, "01-01", "Snowboard", owner_id=owner)
            for owner in range(1, 6)
        ],
        run_windows=[
            window(owner, "transform", "skis", text, "today")
            for owner, text in start_by_owner.items()
        ],
    )
    summary_df = marts_by_owner_window(spark, data_dir, output_dir)
    assert_rows(summary_df.select("owner_id", "row_count"), [(1, 1), (4, 0)])
    warehouse = Warehouse(spark, output_dir)
    assert_rows(warehouse.read(SKIS).select("owner_id"), [(1,)])
    invalid_df = warehouse.read(invalid_windows_table("transform")).select(
        "start_text", "status"
    )
    assert_rows(invalid_df, [("last winter", "unreadable"), ("2024-01-01", "reversed")])


def test_backfill_is_split_into_101_day_chunks(spark, data_dir):
    t.write_tables(
        data_dir,
        run_windows=[window(1, "extract", "wearable", "2021-10-01", "2022-04-21")],
    )
    expected_chunks = [
        ("2021-10-01", "2022-01-09"),
        ("2022-01-10", "2022-04-20"),
        ("2022-04-21", "2022-04-21"),
    ]
    chunks_df = date_range_chunks(spark, data_dir).select("chunk_start", "chunk_end")
    assert_rows(chunks_df, [map(day, chunk) for chunk in expected_chunks])


def test_recurring_charges_match_at_tolerance_limits_but_not_beyond(spark, data_dir):
    charges = [
        ("01-01", 10),
        ("01-28", 11),
        ("01-28", 2),
        ("03-02", 9.9),
        ("04-01", 10.9),
        ("05-01", 10.9),
    ]
    t.write_tables(
        data_dir,
        bank_transactions=[t.bank(date, date, amount) for date, amount in charges],
    )
    expected = (1, "Shop", day("01-01"), day("03-02"), 3, t.money(9.9), t.money(30.9))
    assert_rows(spending.recurring_charges(spark, data_dir), [expected])

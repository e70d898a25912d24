"""Physical plan tests for pushdown, column pruning, shuffles, broadcasts and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from daybook.operators.lookup import salted_join
from daybook.operators.ranking import first_per_key
from daybook.plans.categories.review import categorize_by_priority
from daybook.plans.ingest.checks import date_coverage
from daybook.plans.ledger.matching import inflow_netting, match_purchases
from daybook.plans.ledger.update import KeptLedger, ledger_incremental_update
from daybook.plans.loading import backlog
from daybook.plans.loading.incremental import daily_series_incremental_load
from daybook.plans.marts.rebuild import marts_by_owner_window
from daybook.plans.reports.skiing import ski_season_metrics
from daybook.plans.reports.spending import weekly_category_spend
from daybook.schemas import BANK_TRANSACTIONS, SHARED_EXPENSES
from daybook.settings import DateRange
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Warehouse
from daybook.streaming.totals import stream_weekly_spend
from tests.support import tables as t
from tests.support.compare import assert_rows, configured, sample_dir

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE skew thresholds so that test-sized data triggers skew handling.
LOW_SKEW_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_executed_plan(df) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if re.search(f"FileScan.*/{table_name}[./]", line)
    ]


@pytest.fixture
def written_scans(spark, monkeypatch):
    """Yield a function that finds a table's scans in all scratch and warehouse write plans."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda table_name: find_file_scans("\n".join(plans), table_name)


def test_ledger_scans_only_transfers_and_date_range_and_avoids_cross_joins(
    spark, written_scans
):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(weekly_category_spend(spark, sample_dir("sf0.01")))
    (scan,) = find_file_scans(plan, "bank_transactions")
    (full_history_scan,) = written_scans("bank_transactions")
    assert "GreaterThanOrEqual(date,2023-04-19)" in scan
    assert "merchant_name" not in scan
    assert "EqualTo(name,Venmo)" in full_history_scan
    assert not re.search("Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan)


def test_owner_window_filters_are_pushed_down(spark, data_dir, written_scans):
    targets = enumerate(["ledger", "vitals", "skis"], 1)
    windows = [
        t.window(n, target, f"2023-0{n}-01", "today", "transform")
        for n, target in targets
    ]
    t.write_tables(data_dir, run_windows=windows)
    marts_by_owner_window(spark, data_dir)
    for month, table in enumerate(["bank_transactions", "heart_days", "activities"], 1):
        (scan,) = (
            scan for scan in written_scans(table) if "EqualTo(name,Venmo)" not in scan
        )
        assert f"GreaterThanOrEqual(date,2023-0{month}-01)" in scan


def test_ledger_update_scans_only_transfers_and_date_range(
    spark, data_dir, output_dir, request
):
    t.write_tables(data_dir, bank_transactions=[t.bank("a", "07-01", 1)])
    ledger_incremental_update(spark, data_dir, output_dir)
    written_scans = request.getfixturevalue("written_scans")
    KeptLedger(Warehouse(spark, output_dir)).update(DateRange.trailing(t.day("08-01")))
    scans = written_scans("bank_transactions")
    assert scans
    pushed_filter_pattern = r"EqualTo\(name,Venmo|GreaterThanOrEqual\(date,2023-05"
    assert all(re.search(pushed_filter_pattern, scan) for scan in scans)


def test_wearable_load_scans_stored_keys_only_for_incoming_dates(
    spark, data_dir, written_scans
):
    entries = [{"dateTime": "2023-07-01"}, {"dateTime": "2022-01-01"}]
    responses = [t.make_fitness_response(1, "body/weight", entries)]
    stored_rows = [t.make_wearable_row(1, "06-30", feed="body/weight")]
    t.write_tables(data_dir, daily_readings=stored_rows, fitness_responses=responses)
    daily_series_incremental_load(spark, data_dir)
    assert not any(
        "/part=" in line and "value" in line for line in written_scans("daily_readings")
    )
    (scan,) = written_scans("daily_readings_keys")
    assert "GreaterThanOrEqual(date,2023-07-01)" in scan


def test_micro_batch_scans_totals_only_for_affected_weeks(
    spark, data_dir, output_dir, request
):
    t.write_landing_file(
        data_dir, BANK_TRANSACTIONS, [t.bank("a", "01-10", 1), t.bank("b", "07-04", 2)]
    )
    stream_weekly_spend(spark, data_dir, output_dir)
    written_scans = request.getfixturevalue("written_scans")
    t.write_landing_file(data_dir, BANK_TRANSACTIONS, [t.bank("c", "07-05", 4)])
    assert_rows(
        stream_weekly_spend(spark, data_dir, output_dir).select("amount"), [(1,), (6,)]
    )
    (scan,) = written_scans("weekly_spend")
    assert "GreaterThanOrEqual(week,2023-07-03)" in scan


def test_season_filter_is_pushed_down(spark):
    (scan,) = find_file_scans(
        get_executed_plan(ski_season_metrics(spark, sample_dir("sf0.01"))), "activities"
    )
    assert "LessThanOrEqual(date,2023-07-05)" in scan
    assert "elev_high" not in scan


def test_date_coverage_prunes_unused_nested_fields(spark):
    (scan,) = find_file_scans(
        get_executed_plan(date_coverage(spark, sample_dir("sf0.01"))), "bank_pages"
    )
    assert "struct<transaction_id:string,date:string,amount:string>" in scan


def test_netting_does_not_shuffle_bank_table(spark):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(inflow_netting(spark, sample_dir("sf0.01")))
    assert "Exchange" not in plan[: plan.index("/bank_transactions.")]


def test_rules_broadcast_is_reused_across_fields(spark):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(categorize_by_priority(spark, sample_dir("sf0.01")))
    assert plan.count("BroadcastHashJoin") == 7
    assert len(find_file_scans(plan, "category_rules")) == 1


def test_duplicates_are_dropped_before_shuffle(spark):
    duplicates_df = spark.range(1000).withColumn("k", col("id") % 2)
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(first_per_key(duplicates_df, ["k"], ["id"])),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_aqe_splits_skewed_key_when_salting_is_ineffective(spark, how):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "IF(id % 9 = 0, id, 0) AS k"
    )
    lookup_df = spark.range(1000).groupBy(col("id").alias("k")).count()
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_executed_plan(
            salted_join(df, lookup_df, ["k"], ["k"], how, salts=1)
        )


def test_lookup_is_not_broadcast_when_salted_size_exceeds_threshold(spark):
    df = spark.range(100_000).selectExpr("id", "id % 5000 AS k")
    lookup_df = materialize(
        spark.range(5000, numPartitions=1).selectExpr("id AS k", "1 AS v")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "BroadcastHashJoin" in get_executed_plan(df.join(lookup_df, "k", "left"))
        assert "BroadcastHashJoin" not in get_executed_plan(
            salted_join(df, lookup_df, ["k"], ["id"])
        )


def test_backlog_watermark_join_broadcasts_neither_side(spark):
    runs_df = spark.range(1000).selectExpr(
        "id AS owner_id", "'card' AS account", "1L AS batch"
    )
    entries_df = materialize(runs_df.withColumn("page_id", col("owner_id")))
    joined_df = backlog._join_watermarks(
        entries_df, materialize(runs_df.withColumn("mark", lit(t.day("07-01"))))
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert joined_df.count() == 1000


def test_purchase_matching_spreads_single_owner_across_partitions(spark):
    bank_df = spark.range(80_000).selectExpr(
        "1L AS owner_id",
        "'Shop' AS name",
        "'general' AS category",
        "date_add(DATE '2023-01-01', int(id % 200)) AS date",
        "CAST(id % 997 / 2 AS DECIMAL(18, 2)) AS amount",
    )
    expenses_df = t.make_df(
        spark, SHARED_EXPENSES, [t.make_expense(1, "03-01", 50, 25)]
    )
    with configured(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes_df = (
            match_purchases(bank_df, expenses_df, how="left")
            .groupBy(spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 80_000 / 4

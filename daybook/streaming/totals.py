"""Streaming dashboard aggregates that handle out-of-order data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from daybook.functions.dates import period_columns
from daybook.functions.measures import sum_money, total
from daybook.operators.execution import cached
from daybook.operators.merging import narrow_to_keys, get_new_rows
from daybook.operators.shaping import stack
from daybook.plans.ingest.feed import valid
from daybook.plans.ingest.fitness import DAILY_SERIES, HEART, SLEEP
from daybook.plans.ledger.reconciliation import is_variable
from daybook.plans.loading.stored_keys import SeenKeys
from daybook.plans.marts.skis import TOUR, build_ski_rows
from daybook.plans.marts.vitals import build_vital_rows
from daybook.plans.reports.health import get_latest_values
from daybook.schemas import (
    ACTIVITIES,
    BANK_TRANSACTIONS,
    FITNESS_RESPONSES,
    MONEY_TOTAL,
    Table,
)
from daybook.settings import LEDGER_RULES, SKI_SEASON, DateRange, LedgerRules
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse, upsert
from daybook.streaming.runner import (
    AVAILABLE_NOW,
    CommitFn,
    Pace,
    commit_each_batch,
    upsert_streaming_aggregate,
)

LATEST_VITALS = Table(
    "latest_vitals",
    {"owner_id": "bigint", "type": "string", "date": "date", "value": "double"},
    key=("owner_id", "type"),
)

WEEKLY_SPEND = Table(
    "weekly_spend",
    {
        "owner_id": "bigint",
        "week": "date",
        "category": "string",
        "transactions": "bigint",
        "amount": MONEY_TOTAL,
    },
    key=("owner_id", "week", "category"),
    cluster_by=("week",),
)

COUNTED_ROWS = Table(
    "weekly_spend_rows",
    {"date": "date", "digest": "binary"},
    key=("date", "digest"),
    cluster_by=("date",),
)

SKI_TOTALS = Table(
    "ski_totals",
    {
        "owner_id": "bigint",
        "ski_days": "bigint",
        "tour_days": "bigint",
        "max_speed": "double",
        "total_elevation": "double",
    },
    key=("owner_id",),
)


def stream_latest_vitals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each owner's latest vitals. An older reading never overwrites a newer one."""
    responses = DataFolder(spark, data_dir).stream(
        FITNESS_RESPONSES, pace.files_per_batch
    )
    vitals = build_vital_rows(
        *(valid(feed.screen(responses)) for feed in (HEART, SLEEP, DAILY_SERIES))
    )
    return upsert_streaming_aggregate(
        get_latest_values(vitals), LATEST_VITALS, Warehouse(spark, output_dir), pace
    )


def stream_weekly_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Maintain weekly variable spending per category, before reconciliation.

    A redelivered row is counted once, no matter how late it arrives. Each micro-batch is first
    deduplicated, then checked against a table of digests of the rows already counted. That table
    is bucketed, so only the micro-batch is shuffled.
    """
    inputs = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    group_key = list(WEEKLY_SPEND.key)
    dedup_key = COUNTED_ROWS.key
    seen_keys = SeenKeys(warehouse, COUNTED_ROWS)

    def aggregate_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        digest = unhex(sha2(to_json(struct("*")), 256)).alias("digest")
        spend_cols = ["owner_id", *period_columns("week"), "category", "amount", "date"]
        hashed_df = batch_df.select(*spend_cols, digest)
        with cached(hashed_df.distinct()) as (deduped_df,):
            seen_df = narrow_to_keys(seen_keys.read(), deduped_df, dedup_key)
            with cached(get_new_rows(deduped_df, seen_df, dedup_key, group_key)) as (
                new_df,
            ):
                filter_to_affected_keys = partial(
                    narrow_to_keys, delivery=new_df, key=group_key
                )
                existing_totals = warehouse.read(
                    WEEKLY_SPEND, narrow=filter_to_affected_keys
                )
                grouped = stack(
                    [new_df.withColumn("transactions", lit(1)), existing_totals]
                ).groupBy(group_key)
                agg_exprs = total("transactions").alias(
                    "transactions"
                ), sum_money().alias("amount")
                commit(
                    upsert(WEEKLY_SPEND, grouped.agg(*agg_exprs)),
                    seen_keys.adding(new_df),
                )

    spending = inputs.stream(BANK_TRANSACTIONS, pace.files_per_batch).filter(
        col("category").isNotNull() & is_variable(rules)
    )
    commit_each_batch(spending, aggregate_batch, warehouse, WEEKLY_SPEND.name, pace)
    return warehouse.read(WEEKLY_SPEND)


def stream_ski_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    season: DateRange = SKI_SEASON,
) -> DataFrame:
    """Maintain each skier's season totals as activities arrive.

    Structured Streaming does not support exact distinct counts, so the state holds each skier's
    set of dates. Its size is bounded by the length of the season.
    """

    def count_distinct_days(date: Column) -> Column:
        return size(collect_set(date)).cast("bigint")

    activities = DataFolder(spark, data_dir).stream(ACTIVITIES, pace.files_per_batch)
    totals = (
        build_ski_rows(activities, season)
        .groupBy("owner_id")
        .agg(
            count_distinct_days(col("date")).alias("ski_days"),
            count_distinct_days(when(col("type") == TOUR, col("date"))).alias(
                "tour_days"
            ),
            F.max("max_speed").alias("max_speed"),
            total("total_elevation_gain").alias("total_elevation"),
        )
    )
    return upsert_streaming_aggregate(
        totals, SKI_TOTALS, Warehouse(spark, output_dir), pace
    )

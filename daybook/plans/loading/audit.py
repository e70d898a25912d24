"""Audit the stored tables' watermarks and the rows that loads keep, drop and miss."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    lit,
    struct,
)

from daybook.functions.measures import total
from daybook.operators.series import days_since_previous
from daybook.operators.shaping import stack
from daybook.plans.ingest.bank import BANK_FEED, read_valid_entries
from daybook.plans.loading.incremental import (
    filter_by_watermark,
    compute_watermarks,
    with_watermark,
)
from daybook.schemas import (
    ACTIVITIES,
    ACTIVITY_FEED,
    BANK_TRANSACTIONS,
    DAILY_READINGS,
    EXPENSE_FEED,
    HEART_DAYS,
    HEART_FEED,
    SHARED_EXPENSES,
    SLEEP_FEED,
    SLEEP_SESSIONS,
    STORED_TABLES,
    Table,
)
from daybook.settings import RUN_DAY
from daybook.sources.data_folder import DataFolder


class Origin(NamedTuple):
    """A stored table's source system and the SQL expression that identifies each row's feed."""

    source: str
    feed: str


ORIGINS = {
    BANK_TRANSACTIONS.name: Origin("bank", "account"),
    SHARED_EXPENSES.name: Origin("shared", f"'{EXPENSE_FEED}'"),
    ACTIVITIES.name: Origin("activities", f"'{ACTIVITY_FEED}'"),
    HEART_DAYS.name: Origin("wearable", f"'{HEART_FEED}'"),
    SLEEP_SESSIONS.name: Origin("wearable", f"'{SLEEP_FEED}'"),
    DAILY_READINGS.name: Origin("wearable", "feed"),
}


def origin_columns(table: Table) -> list[Column]:
    """Return the ``source`` and ``feed`` column expressions for a stored table."""
    source, feed_expr = ORIGINS[table.name]
    return [lit(source).alias("source"), expr(feed_expr).alias("feed")]


def stored_dates(
    inputs: DataFolder, tables: Sequence[Table] = STORED_TABLES
) -> DataFrame:
    """Read ``owner_id``, ``source``, ``feed`` and ``date`` for every row of the stored tables."""
    return stack(
        inputs.read(table).select("owner_id", *origin_columns(table), "date")
        for table in tables
    )


def high_water_marks(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each feed's latest stored date, where its next fetch starts, and its lag in days."""
    watermarks = compute_watermarks(
        stored_dates(DataFolder(spark, data_dir)), ["owner_id", "source", "feed"]
    )
    return watermarks.withColumn("days_behind", datediff(lit(run_day), "mark"))


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per account, the rows that the bank load fetches, keeps and drops as duplicates."""
    inputs = DataFolder(spark, data_dir)
    stored_df = inputs.read(BANK_TRANSACTIONS)
    fetched_df = filter_by_watermark(
        read_valid_entries(inputs), stored_df, BANK_FEED.mark
    )
    key = BANK_TRANSACTIONS.key
    is_stored = col("is_stored")
    return (
        stored_df.select(*key, lit(True).alias("is_stored"))
        .unionByName(fetched_df.select(*key, lit(False).alias("is_stored")))
        .groupBy(*key)
        .agg(count_if(is_stored).alias("stored"), count_if(~is_stored).alias("fetched"))
        .groupBy("owner_id", "account")
        .agg(
            total("stored").alias("stored_rows"),
            total("fetched").alias("fetched_rows"),
            count("*").alias("kept_rows"),
            count_if(col("stored") == 0).alias("new_rows"),
            total(col("stored") + col("fetched") - 1).alias("dropped_rows"),
        )
    )


def conflicting_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with conflicting stored versions, of which a load keeps only one."""
    table = BANK_TRANSACTIONS
    return (
        DataFolder(spark, data_dir)
        .read(table)
        .groupBy(*table.columns)
        .count()
        .groupBy(*table.key)
        .agg(
            count("*").alias("versions"),
            F.sum("count").alias("stored_rows"),
            F.min("amount").alias("least_amount"),
            F.max("amount").alias("greatest_amount"),
        )
        .filter(col("versions") > 1)
    )


def missed_late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving transactions the bank load skips because they predate its watermark."""
    inputs = DataFolder(spark, data_dir)
    key = list(BANK_TRANSACTIONS.key)
    stored_df = inputs.read(BANK_TRANSACTIONS)
    missing_df = (
        read_valid_entries(inputs)
        .groupBy(key)
        .agg(
            F.min(struct(*BANK_FEED.landing_order, "date", "amount")).alias("first"),
            F.max("date").alias("latest"),
        )
        .join(stored_df.select(key).distinct(), key, "left_anti")
    )
    days_late = datediff("mark", "first.date")
    return (
        with_watermark(missing_df, stored_df, BANK_FEED.mark, spread_by="id")
        .filter(col("latest") < col("mark"))
        .select(*key, "first.date", "first.amount", days_late.alias("days_late"))
    )


def wearable_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date gaps within each daily wearable feed that need backfilling."""
    inputs = DataFolder(spark, data_dir)
    missing_days = col("missing_days")
    return (
        stored_dates(inputs, [HEART_DAYS, DAILY_READINGS])
        .drop("source")
        .distinct()
        .withColumn("missing_days", days_since_previous(["owner_id", "feed"]) - 1)
        .filter(missing_days > 0)
        .select(
            "owner_id",
            "feed",
            date_sub("date", missing_days).alias("gap_start"),
            date_sub("date", 1).alias("gap_end"),
            missing_days,
        )
    )

"""Ingest jobs: write each valid landed entry as a typed row, and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.execution import cached
from daybook.plans.ingest.bank import BANK_FEED
from daybook.plans.ingest.feed import Feed, valid
from daybook.plans.ingest.fitness import (
    ACTIVITY,
    DAILY_SERIES,
    FITNESS_FEEDS,
    HEART,
    SLEEP,
)
from daybook.plans.ingest.quarantine import QUARANTINE, build_quarantine_write
from daybook.plans.ingest.shared import SHARED_FEED
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse, overwrite

ALL_FEEDS = (*FITNESS_FEEDS, SHARED_FEED, BANK_FEED)


def ingest(feed: Feed, inputs: DataFolder, warehouse: Warehouse) -> DataFrame:
    """Write and return the feed's typed table. Redelivered entries are not deduplicated."""
    with cached(feed.screened(inputs)) as (validated,):
        warehouse.commit(
            overwrite(feed.typed, feed.completed(valid(validated), inputs)),
            build_quarantine_write(warehouse, [feed], [validated]),
            label="ingest",
        )
    return warehouse.read(feed.typed)


def bank_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed bank pages as typed, categorised transactions, partitioned by account."""
    return ingest(BANK_FEED, DataFolder(spark, data_dir), Warehouse(spark, output_dir))


def shared_expense_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest active expense records with the owner's shares, the group and a category."""
    return ingest(
        SHARED_FEED, DataFolder(spark, data_dir), Warehouse(spark, output_dir)
    )


def activity_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed activity responses as typed rows, dated by their local start time."""
    return ingest(ACTIVITY, DataFolder(spark, data_dir), Warehouse(spark, output_dir))


def daily_series_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed distance, weight, body fat and BMI series, partitioned by feed."""
    return ingest(
        DAILY_SERIES, DataFolder(spark, data_dir), Warehouse(spark, output_dir)
    )


def heart_zone_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed heart rate responses as daily rows of resting rate and minutes per zone."""
    return ingest(HEART, DataFolder(spark, data_dir), Warehouse(spark, output_dir))


def sleep_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed sleep responses as one typed row per session."""
    return ingest(SLEEP, DataFolder(spark, data_dir), Warehouse(spark, output_dir))


def ingest_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all landed input, quarantine invalid entries, and list them with their reasons."""
    inputs = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    validated = [feed.screened(inputs) for feed in ALL_FEEDS]
    warehouse.commit(
        build_quarantine_write(warehouse, ALL_FEEDS, validated), label="validation"
    )
    return warehouse.read(QUARANTINE).drop("raw")

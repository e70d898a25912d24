"""Plan the fetch requests that bring every owner's stored tables up to date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, explode, lit, when

from daybook.plans.loading.audit import high_water_marks
from daybook.plans.windows.ranges import (
    DATES_PER_REQUEST,
    split_date_ranges,
    resolve_date_bounds,
    filter_valid_windows,
)
from daybook.schemas import (
    ACTIVITY_FEED,
    BANK_PAGES,
    DAILY_FEEDS,
    EXPENSE_FEED,
    HEART_FEED,
    LINKED_ACCOUNTS,
    SLEEP_FEED,
)
from daybook.settings import RUN_DAY
from daybook.sources.data_folder import DataFolder

# Feeds that each source provides for all owners. Bank feeds vary by owner, one per account.
_FEEDS_BY_SOURCE = {
    "wearable": [HEART_FEED, SLEEP_FEED, *DAILY_FEEDS],
    "activities": [ACTIVITY_FEED],
    "shared": [EXPENSE_FEED],
}


def _get_bank_feeds(inputs: DataFolder, watermarks: DataFrame) -> DataFrame:
    """Return the accounts to fetch: those that are linked or have newly landed pages.

    If there is no linked accounts table, every stored account is treated as linked.
    """

    def select_account_feeds(df: DataFrame) -> DataFrame:
        return df.selectExpr("owner_id", "'bank' AS source", "account AS feed")

    if inputs.has(LINKED_ACCOUNTS):
        linked_feeds = select_account_feeds(inputs.read(LINKED_ACCOUNTS))
    else:
        linked_feeds = watermarks.filter(col("source") == "bank").select(
            "owner_id", "source", "feed"
        )
    return (
        linked_feeds.union(select_account_feeds(inputs.read(BANK_PAGES)))
        if inputs.has(BANK_PAGES)
        else linked_feeds
    )


def next_fetch_plan(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the date ranges to request next for each feed of each owner's configured sources.

    Feeds with stored rows are fetched from their watermark to avoid gaps; others are fetched in full
    from the configured start. Shared expenses are always fetched in full, because a new expense can
    have any date. An owner with no known account gets one bank request with a null feed.
    """
    configured_ranges = (
        filter_valid_windows(resolve_date_bounds(spark, data_dir, run_day), "extract")
        .groupBy("owner_id", col("target").alias("source"))
        .agg(
            F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
        )
    )
    source = col("source")
    feed_key = ["owner_id", "source", "feed"]
    standard_feeds = coalesce(
        *(when(source == name, lit(feeds)) for name, feeds in _FEEDS_BY_SOURCE.items())
    )
    expected_feeds = configured_ranges.select(
        "owner_id", "source", explode(standard_feeds).alias("feed")
    )
    watermarks = high_water_marks(spark, data_dir).filter(source != "shared")
    feeds = expected_feeds.union(
        _get_bank_feeds(DataFolder(spark, data_dir), watermarks)
    ).distinct()
    ranges = configured_ranges.join(
        feeds.join(watermarks, feed_key, "left"), ["owner_id", "source"], "left"
    )

    total_days = datediff("end_date", "start_date") + 1
    days_per_chunk = when(source == "wearable", DATES_PER_REQUEST).otherwise(total_days)
    chunks = split_date_ranges(
        ranges.withColumn("start_date", coalesce("mark", "start_date")), days_per_chunk
    )
    is_incremental = col("mark").isNotNull().alias("is_incremental")
    return chunks.select(
        *feed_key, is_incremental, "chunk_no", "chunk_start", "chunk_end"
    )

"""Reports that combine recorded activities with wearable measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, date_add, lit

from daybook.functions.conditions import first_matching_name
from daybook.functions.dates import period_columns
from daybook.functions.measures import nan_to_null, minutes_to_hours
from daybook.operators.lookup import salted_join
from daybook.operators.series import last_non_null
from daybook.operators.shaping import stack, replace_nan_with_null
from daybook.plans.ingest.fitness import HEART_ZONES
from daybook.plans.marts.skis import is_skiing
from daybook.schemas import (
    ACTIVITIES,
    DAILY_READINGS,
    DISTANCE_FEED,
    HEART_DAYS,
    SLEEP_SESSIONS,
    WEIGHT_FEED,
)
from daybook.sources.data_folder import DataFolder

_OWNER_DATE_KEY = ["owner_id", "date"]


def _select_feed_values(readings: DataFrame, feed: str, output_col: str) -> DataFrame:
    return readings.filter(col("feed") == feed).select(
        *_OWNER_DATE_KEY, col("value").alias(output_col)
    )


def _aggregate_daily_max(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and take the maximum of each measure per owner and day."""
    combined = replace_nan_with_null(stack(dfs))
    return combined.groupBy(_OWNER_DATE_KEY).agg(
        *(F.max(c).alias(c) for c in combined.columns if c not in _OWNER_DATE_KEY)
    )


def compute_nightly_sleep(sessions: DataFrame) -> DataFrame:
    """Return each owner's longest session per day as ``hours``, to exclude naps and duplicates."""
    hours = minutes_to_hours(nan_to_null("minutes_asleep"))
    return (
        sessions.filter(hours.isNotNull())
        .groupBy(_OWNER_DATE_KEY)
        .agg(F.max(hours).alias("hours"))
    )


def compute_previous_day_activity(activities: DataFrame) -> DataFrame:
    """Compute each owner's daily ``skied`` flag and moving time, keyed by the next ``date``."""
    return activities.groupBy("owner_id", date_add("date", 1).alias("date")).agg(
        (count_if(is_skiing()) > 0).alias("skied"),
        F.sum("moving_time").alias("moving_seconds"),
    )


def weekly_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly heart-zone minutes, tracker miles and recorded activity time per owner.

    A day's wearable metrics never decrease between fetches, so deduplication keeps the maximum.
    """
    inputs = DataFolder(spark, data_dir)
    daily_wearable = _aggregate_daily_max(
        inputs.read(HEART_DAYS).select(*_OWNER_DATE_KEY, *HEART_ZONES),
        _select_feed_values(
            inputs.read(DAILY_READINGS), DISTANCE_FEED, "tracker_miles"
        ),
    )
    weekly_wearable = daily_wearable.groupBy("owner_id", *period_columns("week")).agg(
        *(F.sum(name).alias(name) for name in (*HEART_ZONES, "tracker_miles"))
    )
    weekly_activity = (
        inputs.read(ACTIVITIES)
        .groupBy("owner_id", *period_columns("week"), "id")
        .agg(F.max("moving_time").alias("moving_time"))
        .groupBy("owner_id", "week")
        .agg(
            count("*").alias("activity_count"),
            F.sum("moving_time").alias("moving_seconds"),
        )
    )
    weekly_metrics = weekly_wearable.join(weekly_activity, ["owner_id", "week"], "full")
    return weekly_metrics.fillna(0, ["activity_count", "moving_seconds"])


def sleep_after_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's mean sleep duration after ski days, other active days and rest days."""
    inputs = DataFolder(spark, data_dir)
    skied = col("skied")
    previous_day_type = first_matching_name(
        rest=skied.isNull(), ski=skied, active=~skied
    )
    return (
        compute_nightly_sleep(inputs.read(SLEEP_SESSIONS))
        .join(
            compute_previous_day_activity(inputs.read(ACTIVITIES)),
            _OWNER_DATE_KEY,
            "left",
        )
        .groupBy("owner_id", previous_day_type.alias("day_before"))
        .agg(count("*").alias("nights"), avg("hours").alias("mean_hours"))
    )


def activity_with_latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each activity with the latest weight and resting heart rate as of its date.

    This is an as-of join. Activity dates and reading dates are unioned into one timeline per
    owner, and the readings are forward-filled.
    """
    inputs = DataFolder(spark, data_dir)
    vital_cols = ("weight", "resting_heart_rate")
    activities = inputs.read(ACTIVITIES).select("owner_id", "id", "date")
    timeline = _aggregate_daily_max(
        activities.select(*_OWNER_DATE_KEY, lit(True).alias("is_active")),
        _select_feed_values(inputs.read(DAILY_READINGS), WEIGHT_FEED, "weight"),
        inputs.read(HEART_DAYS).select(*_OWNER_DATE_KEY, "resting_heart_rate"),
    )
    forward_filled = timeline.withColumns(
        {name: last_non_null(name, ["owner_id"]) for name in vital_cols}
    )
    return salted_join(
        activities, forward_filled.filter("is_active"), _OWNER_DATE_KEY, ["id"], salts=1
    ).select(
        *activities.columns,
        col("weight.date").alias("weight_date"),
        col("weight.value").alias("weight"),
        col("resting_heart_rate.date").alias("heart_date"),
        col("resting_heart_rate.value").alias("resting_heart_rate"),
    )

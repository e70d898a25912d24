"""Vitals mart: resting heart rate, sleep hours, weight and BMI in long format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from daybook.functions.measures import nan_to_null, minutes_to_hours
from daybook.operators.shaping import stack
from daybook.schemas import (
    BMI_FEED,
    DAILY_READINGS,
    HEART_DAYS,
    SLEEP_SESSIONS,
    VITALS,
    WEIGHT_FEED,
)
from daybook.settings import ALL_DATES, REPORT_WINDOW, DateRange
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse, overwrite

VITAL_TYPES = ("resting_heart_rate", "sleep_hours", "weight", "bmi")
VITAL_SOURCES = (HEART_DAYS, SLEEP_SESSIONS, DAILY_READINGS)


def _to_long_format(df: DataFrame, vital_type: Column, value: Column) -> DataFrame:
    return df.select("owner_id", "date", vital_type.alias("type"), value.alias("value"))


def select_resting_rates(heart: DataFrame) -> DataFrame:
    """Project daily resting heart rates onto the vitals schema."""
    return _to_long_format(
        heart, lit("resting_heart_rate"), nan_to_null("resting_heart_rate")
    )


def sleep_hours(sleep: DataFrame) -> DataFrame:
    """Project sleep sessions onto the vitals schema, converting minutes asleep to hours."""
    return _to_long_format(
        sleep, lit("sleep_hours"), minutes_to_hours(nan_to_null("minutes_asleep"))
    )


def select_body_measures(readings: DataFrame) -> DataFrame:
    """Project weight and BMI readings onto the vitals schema."""
    feed = col("feed")
    vital_type = when(feed == WEIGHT_FEED, "weight").otherwise("bmi")
    return _to_long_format(
        readings.filter(feed.isin(WEIGHT_FEED, BMI_FEED)),
        vital_type,
        nan_to_null("value"),
    )


def build_vital_rows(
    heart: DataFrame,
    sleep: DataFrame,
    readings: DataFrame,
    window: DateRange = ALL_DATES,
) -> DataFrame:
    """Union all vitals in ``window``, keeping nulls and duplicates. Supports streaming inputs."""
    vital_dfs = [
        select_resting_rates(heart),
        sleep_hours(sleep),
        select_body_measures(readings),
    ]
    return stack(vital_dfs).filter(window.covers())


def vitals_of(
    spark: SparkSession, data_dir: str, window: DateRange = ALL_DATES
) -> DataFrame:
    """Apply :func:`build_vital_rows` to the tables in ``data_dir`` without writing output."""
    inputs = DataFolder(spark, data_dir)
    return build_vital_rows(*(inputs.read(table, window) for table in VITAL_SOURCES))


def vitals_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateRange = REPORT_WINDOW,
) -> DataFrame:
    """Overwrite the vitals mart with all owners' vitals in ``window`` and return it."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.commit(
        overwrite(VITALS, vitals_of(spark, data_dir, window)), label="vitals"
    )
    return warehouse.read(VITALS)

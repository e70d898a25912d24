"""Reports on vitals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from daybook.functions.measures import nan_to_null
from daybook.operators.series import add_exponential_moving_average
from daybook.plans.marts.vitals import (
    VITAL_TYPES,
    select_resting_rates,
    sleep_hours,
    vitals_of,
)
from daybook.schemas import (
    BMI_FEED,
    DAILY_READINGS,
    FAT_FEED,
    HEART_DAYS,
    SLEEP_SESSIONS,
    WEIGHT_FEED,
)
from daybook.settings import REPORT_WINDOW, DateRange
from daybook.sources.data_folder import DataFolder

# Minimum sample size and value range (max - min) per series required to report a correlation.
_MIN_PAIRED_DAYS = 3
_MIN_SPAN = 1e-6


def get_latest_values(vitals: DataFrame) -> DataFrame:
    """Return the latest value per owner and type. ``vitals`` may be a streaming DataFrame.

    Ties on date are broken by the largest value, so overnight sleep takes precedence over a nap.
    """
    return (
        vitals.dropna(subset="value")
        .groupBy("owner_id", "type")
        .agg(F.max(struct("date", "value")).alias("latest"))
        .select("owner_id", "type", "latest.*")
    )


def compute_daily_means(
    vitals: DataFrame, types: Sequence[str] = VITAL_TYPES
) -> DataFrame:
    """Return one row per owner and day with a reading, with a mean column for each of ``types``.

    Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    """
    vital_type, value = col("type"), col("value")
    means = (avg(when(vital_type == name, value)).alias(name) for name in types)
    readings = vitals.filter(value.isNotNull() & vital_type.isin(*types))
    return readings.groupBy("owner_id", "date").agg(*means)


def latest_vitals(
    spark: SparkSession, data_dir: str, window: DateRange = REPORT_WINDOW
) -> DataFrame:
    """Return each owner's most recent resting heart rate, sleep hours, weight and BMI."""
    return get_latest_values(vitals_of(spark, data_dir, window))


def vitals_daily_pivot(
    spark: SparkSession, data_dir: str, window: DateRange = REPORT_WINDOW
) -> DataFrame:
    """Return one row per owner and day with a column per vital, for the health chart."""
    return compute_daily_means(vitals_of(spark, data_dir, window))


def vitals_rolling_baseline(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Return each owner's daily vitals with rolling stats over the prior ``days`` calendar days."""
    baseline_window = (
        Window.partitionBy("owner_id", "type")
        .orderBy(unix_date("date"))
        .rangeBetween(-days, -1)
    )
    agg_funcs = {"days": count, "mean": avg, "min": F.min, "max": F.max}
    return (
        vitals_of(spark, data_dir)
        .dropna(subset="value")
        .groupBy("owner_id", "type", "date")
        .agg(avg("value").alias("value"))
        .withColumns(
            {
                f"baseline_{name}": func("value").over(baseline_window)
                for name, func in agg_funcs.items()
            }
        )
    )


def sleep_heart_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's Pearson correlation between sleep hours and resting heart rate.

    Only days with both readings are included.
    """
    inputs = DataFolder(spark, data_dir)
    sleep_col = "sleep_hours"
    rate_col = "resting_heart_rate"
    vitals = select_resting_rates(inputs.read(HEART_DAYS)).union(
        sleep_hours(inputs.read(SLEEP_SESSIONS))
    )

    def has_variation(column: str) -> Column:
        return F.max(column) - F.min(column) >= _MIN_SPAN

    # In ANSI mode, Spark's built-in corr fails on a constant series before it can be filtered out.
    pearson = try_divide(
        covar_pop(sleep_col, rate_col), stddev_pop(sleep_col) * stddev_pop(rate_col)
    )
    is_defined = (
        (count("*") >= _MIN_PAIRED_DAYS)
        & has_variation(sleep_col)
        & has_variation(rate_col)
    )
    correlation = when(is_defined, greatest(lit(-1.0), least(lit(1.0), pearson)))
    return (
        compute_daily_means(vitals, [sleep_col, rate_col])
        .dropna()
        .groupBy("owner_id")
        .agg(
            count("*").alias("paired_days"),
            avg(sleep_col).alias("mean_sleep_hours"),
            avg(rate_col).alias("mean_resting_rate"),
            correlation.alias("correlation"),
        )
    )


def body_trend(spark: SparkSession, data_dir: str, weight: float = 0.1) -> DataFrame:
    """Return daily weight, body fat and BMI with an exponential moving average over all history."""
    daily_means = (
        DataFolder(spark, data_dir)
        .read(DAILY_READINGS)
        .filter(
            col("feed").isin(WEIGHT_FEED, FAT_FEED, BMI_FEED)
            & nan_to_null("value").isNotNull()
        )
        .groupBy("owner_id", "feed", "date")
        .agg(avg("value").alias("value"))
    )
    return add_exponential_moving_average(
        daily_means, ["owner_id", "feed"], "value", weight
    )

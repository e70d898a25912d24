"""Ski season reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, try_divide

from daybook.functions.measures import sum_money, total, truncate_to_long
from daybook.operators.series import days_since_previous, label_streaks, running_total
from daybook.plans.ledger.reconciliation import ledger_of
from daybook.plans.marts.skis import ALPINE, TOUR, skis_of
from daybook.plans.reports.spending import compute_daily_variable_spend
from daybook.settings import LEDGER_RULES, SKI_SEASON, DateRange, LedgerRules

_OWNER_KEY = ["owner_id"]


def ski_days(skis: DataFrame) -> DataFrame:
    """One row per owner and day on the snow, with that day's totals."""
    is_alpine = col("type") == ALPINE
    return skis.groupBy("owner_id", "date").agg(
        count("*").alias("activity_count"),
        total("total_elevation_gain").alias("total_elevation_gain"),
        F.max("max_speed").alias("max_speed"),
        bool_or(col("type") == TOUR).alias("is_tour"),
        count_if(is_alpine).alias("alpine_count"),
        total("total_elevation_gain", is_alpine).alias("alpine_gain"),
    )


def compute_season_metrics(skis: DataFrame) -> DataFrame:
    """Each skier's headline figures. An alpine activity without a gain still counts as one."""
    per_alpine = try_divide(F.sum("alpine_gain"), F.sum("alpine_count"))
    return (
        ski_days(skis)
        .groupBy("owner_id")
        .agg(
            count("*").alias("ski_days"),
            count_if("is_tour").alias("tour_days"),
            F.max("max_speed").alias("max_speed"),
            F.sum("total_elevation_gain").alias("total_elevation"),
            per_alpine.alias("elevation_per_alpine"),
        )
    )


def ski_season_metrics(
    spark: SparkSession, data_dir: str, season: DateRange = SKI_SEASON
) -> DataFrame:
    """Days out, tour days, top speed, elevation and elevation per alpine activity, per skier."""
    return compute_season_metrics(skis_of(spark, data_dir, season))


def ski_season_progress(
    spark: SparkSession, data_dir: str, season: DateRange = SKI_SEASON
) -> DataFrame:
    """Daily elevation and top speed with the season's running total, in whole feet."""
    so_far = truncate_to_long(running_total("total_elevation_gain", _OWNER_KEY))
    days = ski_days(skis_of(spark, data_dir, season))
    return days.select(
        "owner_id",
        "date",
        "total_elevation_gain",
        "max_speed",
        so_far.alias("season_elevation_gain"),
    )


def ski_trips(
    spark: SparkSession,
    data_dir: str,
    season: DateRange = SKI_SEASON,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Runs of consecutive ski days, each with its elevation and what was spent on those days."""
    spent = compute_daily_variable_spend(ledger_of(spark, data_dir, season, rules))
    days = ski_days(skis_of(spark, data_dir, season)).join(
        spent, ["owner_id", "date"], "left"
    )
    return (
        label_streaks(days, _OWNER_KEY, continues=days_since_previous(_OWNER_KEY) == 1)
        .groupBy("owner_id", "first_date")
        .agg(
            F.max("date").alias("last_date"),
            count("*").alias("ski_days"),
            F.sum("activity_count").alias("activity_count"),
            F.sum("total_elevation_gain").alias("elevation_feet"),
            sum_money("variable_spend").alias("variable_spend"),
        )
    )

"""Dashboard metrics for spending, skiing and health."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from daybook.functions.text import format_one_decimal, format_integer, title_case
from daybook.operators.series import fill_calendar
from daybook.operators.shaping import stack
from daybook.plans.ledger.reconciliation import ledger_of
from daybook.plans.marts.rebuild import rebuild_marts
from daybook.plans.marts.vitals import vitals_of
from daybook.plans.reports.health import compute_daily_means, get_latest_values
from daybook.plans.reports.skiing import compute_season_metrics
from daybook.plans.reports.spending import (
    compute_daily_variable_spend,
    compute_trailing_spend,
)
from daybook.schemas import ACTIVITIES, LEDGER, SKIS, VITALS
from daybook.settings import (
    AS_OF,
    LEDGER_RULES,
    REPORT_WINDOW,
    SKI_SEASON,
    DateRange,
    LedgerRules,
)
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse

# Tile labels, keyed by metric name.
_SKI_LABELS = {
    "tour_days": "Tour Days",
    "max_speed": "Max Speed",
    "ski_days": "Ski Days",
    "total_elevation": "Elevation",
    "elevation_per_alpine": "Elevation / Alpine",
}
_SPENDING_LABELS = {
    "restaurant": "Weekly Restaurant Spend",
    "variable": "Weekly Variable Spend",
}


def _build_tile(
    label: Column | str, value: Column, delta: Column | None = None
) -> Column:
    return struct(
        lit(label).alias("label"),
        value.alias("value_text"),
        lit(delta).cast("string").alias("delta_text"),
    )


def _build_tab(name: str, metrics: DataFrame, tiles: list[Column]) -> DataFrame:
    return metrics.select("owner_id", lit(name).alias("tab"), inline(array(*tiles)))


def build_tiles(
    skis: DataFrame, ledger: DataFrame, vitals: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per owner and tile from the three reporting tables."""
    ski_tiles = [
        _build_tile(label, format_integer(col(metric)))
        for metric, label in _SKI_LABELS.items()
    ]
    spending_tiles = [
        _build_tile(
            label,
            format_integer(col(f"{metric}_week"), "$"),
            format_integer(col(f"{metric}_delta")),
        )
        for metric, label in _SPENDING_LABELS.items()
    ]
    health_tiles = [
        _build_tile(title_case(col("type")), format_one_decimal(col("value")))
    ]
    return stack(
        [
            _build_tab("Skiing", compute_season_metrics(skis), ski_tiles),
            _build_tab(
                "Spending", compute_trailing_spend(ledger, as_of), spending_tiles
            ),
            _build_tab("Health", get_latest_values(vitals), health_tiles),
        ]
    )


def dashboard_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    season: DateRange = SKI_SEASON,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Rebuild the reporting tables and return each owner's key metrics formatted for display."""
    warehouse = Warehouse(spark, output_dir)
    rebuild_marts(warehouse, data_dir, DateRange.trailing(as_of), season, rules)
    return build_tiles(*map(warehouse.read, (SKIS, LEDGER, VITALS)), as_of)


def daily_owner_summary(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = REPORT_WINDOW,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Return spending, activity and health metrics for each active owner and day in the window.

    Each source is aggregated to one row per owner and day before the join to avoid fan-out.
    """
    join_keys = ["owner_id", "date"]
    daily_activity = (
        DataFolder(spark, data_dir)
        .read(ACTIVITIES, window)
        .groupBy(join_keys)
        .agg(
            count("*").alias("activity_count"),
            F.sum("moving_time").alias("moving_seconds"),
        )
    )
    daily_metrics = (
        compute_daily_variable_spend(ledger_of(spark, data_dir, window, rules))
        .join(daily_activity, join_keys, "full")
        .join(
            compute_daily_means(vitals_of(spark, data_dir, window)), join_keys, "full"
        )
    )
    zero_fill_cols = ["variable_spend", "activity_count", "moving_seconds"]
    return fill_calendar(daily_metrics, ["owner_id"], window).fillna(0, zero_fill_cols)

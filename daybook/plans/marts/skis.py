"""Ski mart: one season's ski and snowboard activities, in feet and miles per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.functions.measures import nan_to_null, meters_to_feet, mps_to_mph
from daybook.functions.text import snake_case
from daybook.schemas import ACTIVITIES, SKIS
from daybook.settings import SKI_SEASON, DateRange
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse, overwrite

# The activity types that count as skiing, in snake case.
TOUR = "backcountry_ski"
ALPINE = "alpine_ski"
SKI_TYPES = (TOUR, ALPINE, "snowboard")


def is_skiing() -> Column:
    """Return whether an activity's ``type`` is a ski type, or null if ``type`` is null."""
    return snake_case(col("type")).isin(*SKI_TYPES)


def build_ski_rows(activities: DataFrame, season: DateRange = SKI_SEASON) -> DataFrame:
    """Build the ski mart rows for ``season``. ``activities`` may be a streaming DataFrame."""
    return activities.filter(season.covers() & is_skiing()).select(
        "owner_id",
        "id",
        "date",
        snake_case(col("type")).alias("type"),
        meters_to_feet(nan_to_null("total_elevation_gain")).alias(
            "total_elevation_gain"
        ),
        mps_to_mph(nan_to_null("max_speed")).alias("max_speed"),
    )


def skis_of(
    spark: SparkSession, data_dir: str, season: DateRange = SKI_SEASON
) -> DataFrame:
    """Apply :func:`build_ski_rows` to the activities in ``data_dir`` without writing output."""
    return build_ski_rows(DataFolder(spark, data_dir).read(ACTIVITIES, season), season)


def ski_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: DateRange = SKI_SEASON,
) -> DataFrame:
    """Overwrite the ski mart with all owners' ski activities in ``season`` and return it."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.commit(overwrite(SKIS, skis_of(spark, data_dir, season)), label="skis")
    return warehouse.read(SKIS)

"""Unit conversions, missing-value handling and null-safe sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, when

from daybook.schemas import MONEY_TOTAL

# Conversion factors from metric units.
FEET_PER_METER = 3.280839895
MPH_PER_METER_PER_SECOND = 2.2369362921


def nan_to_null(column: str) -> Column:
    """Replace NaN, which marks a missing value in stored measures, with null."""
    return nanvl(column, lit(None))


def meters_to_feet(meters: Column) -> Column:
    """Convert meters to feet."""
    return meters * FEET_PER_METER


def mps_to_mph(speed: Column) -> Column:
    """Convert meters per second to miles per hour."""
    return speed * MPH_PER_METER_PER_SECOND


def minutes_to_hours(minutes: Column) -> Column:
    """Convert minutes to hours."""
    return minutes / 60


def truncate_to_long(number: Column) -> Column:
    """Truncate toward zero to a 64-bit integer, returning null on overflow."""
    return number.try_cast("bigint")


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, treating nulls and empty input as 0."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return coalesce(F.sum(value), lit(0))


def sum_money(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Sum ``amount`` with :func:`total` and cast the result to the shared ``MONEY_TOTAL`` type."""
    return total(amount, where).cast(MONEY_TOTAL)

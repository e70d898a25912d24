"""Calendar period truncation and relative date parsing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    inline,
    lit,
    nullif,
    regexp_extract,
    struct,
    trim,
    trunc,
    when,
)

from daybook.functions.parsing import parse_date
from daybook.functions.text import ascii_lower


def period_start(grain: str, date_col: str = "date") -> Column:
    """Truncate a date to its ``day``, ``week``, ``month`` or ``quarter``. Weeks start on Monday."""
    if grain not in ("day", "week", "month", "quarter"):
        raise ValueError(f"unknown period {grain!r}")
    return col(date_col) if grain == "day" else trunc(date_col, grain)


def period_columns(*grains: str) -> list[Column]:
    """Return the ``date`` column truncated to each grain and aliased to the grain's name."""
    return [period_start(grain).alias(grain) for grain in grains]


def explode_periods(*grains: str) -> Column:
    """Explode each row into one row per grain, with ``grain`` and ``period_start`` columns."""
    periods = [
        struct(lit(grain).alias("grain"), period_start(grain).alias("period_start"))
        for grain in grains
    ]
    return inline(array(*periods))


def parse_relative_date(text: Column, as_of: date) -> Column:
    """Parse an ISO date, ``today`` or ``N weeks ago``, returning null for anything else.

    Case and surrounding spaces are ignored.
    """
    normalized = ascii_lower(trim(text))
    weeks = nullif(regexp_extract(normalized, r"\A(\d{1,4}) weeks? ago\z", 1), lit(""))
    days_back = when(normalized == "today", 0).otherwise(weeks.cast("int") * 7)
    return coalesce(parse_date(normalized), date_sub(lit(as_of), days_back))

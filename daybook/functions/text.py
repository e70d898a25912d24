"""String case conversion, prefix matching and number formatting."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    initcap,
    lit,
    regexp_replace,
    replace,
    translate,
)

_WORD_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|-"


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that non-ASCII characters never map to ASCII letters."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def snake_case(text: Column) -> Column:
    """Convert to snake case: ``AlpineSki`` to ``alpine_ski``, ``EBikeRide`` to ``e_bike_ride``."""
    return ascii_lower(regexp_replace(text, _WORD_BOUNDARY, "_"))


def title_case(text: Column) -> Column:
    """Convert to title case: ``sleep_hours`` to ``Sleep Hours``."""
    return initcap(translate(snake_case(text), "_", " "))


def starts_with_ignore_case(text: Column, prefix: str) -> Column:
    """Check whether ``text`` starts with ``prefix``, ignoring the case of ASCII letters."""
    return text.rlike(rf"\A(?i){re.escape(prefix)}")


def format_integer(number: Column, prefix: str = "") -> Column:
    """Format as an integer with thousands separators, rounding half to even, e.g. ``$-1,204``."""
    return concat(lit(prefix), format_number(number, 0))


def format_one_decimal(number: Column) -> Column:
    """Format with one decimal place and no thousands separators.

    Rounding is half to even and uses the exact binary value of doubles.
    """
    return replace(format_number(number, 1), lit(","))

"""Strict parsers for string and JSON values. Malformed input returns null.

Spark's casts are lenient: they trim spaces, accept ``2023`` as a date and ``NaN`` as a number, and
drop extra decimals. Each parser therefore validates the entire string against a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from daybook.schemas import MONEY

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
# Group 1 captures the local timestamp and group 2 the optional UTC offset.
_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|([+-]{_HOUR_MINUTE_PATTERN}))?\z"
_INTEGER_PATTERN = r"-?\d+"
_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"
_MONEY_PATTERN = r"-?\d{1,16}(?:\.\d{1,2})?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def _extract_timestamp_part(text: Column, group: int) -> Column:
    return nullif(regexp_extract(text, _TIMESTAMP_PATTERN, group), lit(""))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_money(text: Column) -> Column:
    """Parse a monetary amount with at most 16 integer digits and two decimal places."""
    return _cast_if_matches(text, _MONEY_PATTERN, MONEY)


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp as local time, ignoring any UTC offset."""
    return _extract_timestamp_part(text, 1).try_cast("timestamp_ntz")


def parse_local_date(text: Column) -> Column:
    """Extract the date from an ISO timestamp without time zone conversion."""
    return parse_local_timestamp(text).cast("date")


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp as an instant, defaulting to UTC regardless of session time zone."""
    as_utc = concat(_extract_timestamp_part(text, 1), lit("Z")).try_cast("timestamp")
    offset = _extract_timestamp_part(text, 2).cast("interval hour to minute")
    return as_utc - coalesce(offset, expr("INTERVAL '0:00' HOUR TO MINUTE"))


def json_to_string(value: Column) -> Column:
    """Cast a JSON variant to a string. JSON null becomes SQL null."""
    return value.try_cast("string")


def json_to_number(value: Column) -> Column:
    """Convert any JSON number, or a JSON string in plain decimal notation, to a double."""
    text = json_to_string(value)
    has_exponent = schema_of_variant(value) == "DOUBLE"
    # Casting a variant to a string is slow; this form casts plain numbers only once.
    plain_number = regexp_extract(text, rf"\A{_NUMBER_PATTERN}\z", 0).try_cast("double")
    return coalesce(plain_number, when(has_exponent, text.try_cast("double")))


def json_to_integer(value: Column) -> Column:
    """Convert a quoted or unquoted JSON integer to a bigint. An unquoted ``12.0`` is rejected."""
    is_bigint_or_string = schema_of_variant(value).isin("BIGINT", "STRING")
    return when(is_bigint_or_string, parse_integer(json_to_string(value)))


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this session-wide."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def get_json_field(document: Column, name: Column) -> Column:
    """Return field ``name`` of a JSON object, or null unless the entire document is valid JSON.

    Spark's parser ignores trailing content after the first value. To detect it, the document is
    wrapped in an array with a sentinel and accepted only if the sentinel is the second element.
    The sentinel is the document's own hash, so the document cannot contain it.
    """
    sentinel = F.hex(xxhash64(document))
    envelope = try_parse_json(
        concat(lit("["), document, lit(',"'), sentinel, lit('"]'))
    )
    is_valid = try_variant_get(envelope, "$[1]", "string") == sentinel
    fields = try_variant_get(envelope, "$[0]", "map<string, variant>")
    return when(is_valid, try_element_at(fields, name))

"""Lookups in arrays of structs, and hash-based surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, isnull, reverse, size, xxhash64


def find_first_record(records: Column, field: str, value: Column | str) -> Column:
    """Return the first struct in ``records`` whose ``field`` equals ``value``, or null."""
    position = array_position(records.getField(field), value)
    return get(records, (position - 1).cast("int"))


def find_last_record(records: Column, field: str, value: Column | str) -> Column:
    """Return the last struct in ``records`` whose ``field`` equals ``value``, or null."""
    position_from_end = array_position(reverse(records.getField(field)), value)
    return get(records, (size(records) - position_from_end).cast("int"))


def content_hash(*columns: str) -> Column:
    """Hash the values of ``columns`` into a 64-bit ID that is deterministic across runs.

    Spark's hash skips nulls, so (1, null) and (null, 1) would collide. Each value is therefore
    prefixed with a null flag.
    """
    return xxhash64(*(expr for name in columns for expr in (isnull(name), name)))

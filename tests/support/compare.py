"""Helpers for running a job's equivalent SQL and comparing tables regardless of row order."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from daybook import equivalent_sql
from daybook.schemas import INPUT_TABLES


def sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a table's rows as tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    values = (
        arrow_table[name].to_pylist() for name in columns or arrow_table.column_names
    )
    return _sort_rows(zip(*values))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, list):
            return (0, [sort_key(element) for element in value])
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (0, round(value, 6))
        if isinstance(value, datetime):
            return (0, value.isoformat())
        return (1,) if value is None else (0, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float | int):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    actual_rows = collect_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match those of the equivalent SQL query ``name``."""
    expected = run_sql(equivalent_sql.load(name), data_dir)
    expected_dtypes = [
        (
            field.name,
            from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for field in expected.schema
    ]
    assert actual.dtypes == expected_dtypes
    assert_rows(actual, collect_rows(expected))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""Schema enforcement and general DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from daybook.functions.measures import nan_to_null
from daybook.functions.parsing import parse_date, parse_money, parse_integer
from daybook.schemas import MONEY, Table


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match the schema of ``table``.

    A missing column raises ``ValueError`` immediately. A value that cannot be cast fails the job
    when it is evaluated, whether or not the session is in ANSI mode.
    """
    source_types = dict(df.dtypes)
    missing_cols = [name for name in table.columns if name not in source_types]
    if missing_cols:
        raise ValueError(f"{table.name} lacks the columns {', '.join(missing_cols)}")
    return df.select(
        *(
            (
                name
                if source_types[name] == dtype
                else _cast_or_raise(table, name, source_types[name])
            )
            for name, dtype in table.columns.items()
        )
    )


def _cast_or_raise(table: Table, name: str, source_type: str) -> Column:
    value = col(name)
    target_type = table.columns[name]
    converted = (
        _cast_from_string(value, target_type)
        if source_type == "string"
        else value.try_cast(target_type)
    )
    error_message = concat(
        lit(f"{table.name}.{name} is not a {target_type}: "), value.cast("string")
    )
    return when(
        value.isNotNull(), coalesce(converted, raise_error(error_message))
    ).alias(name)


def _cast_from_string(text: Column, target_type: str) -> Column:
    if target_type == "bigint":
        # Tools without nullable integers export an id such as 12 as 12.0.
        return parse_integer(regexp_replace(text, r"\.0+\z", ""))
    if target_type == "date":
        return parse_date(text)
    if target_type == MONEY:
        return parse_money(text)
    if target_type.startswith(("array", "struct")):
        return from_json(text, target_type, {"mode": "FAILFAST"})
    return text.try_cast(target_type)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the schema of ``table`` that the optimizer can prune."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so missing values have one representation."""
    replacements = {
        name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.withColumns(replacements) if replacements else df


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name

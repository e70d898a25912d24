"""CSV and JSON readers and writers that preserve values when exchanging tables with other tools."""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    split,
    to_json,
    trim,
)

from daybook.operators.shaping import (
    conform_to_schema,
    create_empty_df,
    stack,
    replace_nan_with_null,
)
from daybook.schemas import Table
from daybook.sources.filesystem import exists, qualify_path

# RFC 4180: quotes are escaped by doubling; backslashes and whitespace are literal characters.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    # Validate headers; otherwise a file with a different header would be read by position.
    "enforceSchema": False,
    # The parser otherwise defaults to NUL here and drops that character from quoted values.
    "charToEscapeQuoteEscaping": '"',
}
# Spark's default formats have only millisecond precision.
_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable across tasks, so keep them small.
_ROWS_PER_CSV_FILE = 100_000


def _csv_writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    nested_cols = [
        name for name, dtype in rows.dtypes if dtype.startswith(("array", "struct"))
    ]
    df = replace_nan_with_null(rows).withColumns(
        {name: to_json(name) for name in nested_cols}
    )
    return df.write.mode(mode).options(
        **_CSV_DIALECT,
        **_TIMESTAMP_FORMATS,
        emptyValue="",
        maxRecordsPerFile=_ROWS_PER_CSV_FILE,
    )


def write_csv(rows: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write CSV files with a header.

    Arrays and structs are serialized as JSON. Null, NaN and empty strings become empty fields.
    """
    _csv_writer(rows, mode).csv(folder)


def write_partitioned_csv(
    rows: DataFrame, folder: str, column: str, mode: str = "errorifexists"
) -> None:
    """Write CSV partitioned by ``column`` in a single pass, keeping that column in the files."""
    part_col = f"{column}_folder"
    _csv_writer(rows.withColumn(part_col, col(column)), mode).partitionBy(part_col).csv(
        folder
    )


def _read_csv(spark: SparkSession, path: str | list[str], infer: bool) -> DataFrame:
    return spark.read.options(
        **_CSV_DIALECT, **_STRICT_READ_OPTIONS, inferSchema=infer
    ).csv(path)


def _normalize_column_name(header: str) -> str:
    """Convert a header such as ``Fat Burn`` or ``minutesAsleep`` to snake_case."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])| ", "_", header).lower()


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    table: Table,
    constants: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files or folders that share a header, conformed to the schema of ``table``.

    Columns are matched by header name and extra ones are dropped. ``constants`` supplies columns
    that the files omit, such as the ``owner_id`` of one person's export. Any other missing
    column, or a value of the wrong type, raises an error.
    """
    raw_df = _read_csv(spark, path, infer=False)
    renamed_df = raw_df.toDF(*map(_normalize_column_name, raw_df.columns))
    constant_cols = {name: lit(value) for name, value in (constants or {}).items()}
    # Empty fields are read as null, but string key columns are never null.
    string_keys = (name for name in table.key if table.columns[name] == "string")
    filled_keys = {name: coalesce(name, lit("")) for name in string_keys}
    return conform_to_schema(renamed_df.withColumns(constant_cols), table).withColumns(
        filled_keys
    )


def read_csv_folders(spark: SparkSession, base_path: str, table: Table) -> DataFrame:
    """Read and union all CSV exports under ``base_path`` as ``table``. Column order may vary.

    An export is a file or a folder of files. Exports with the same header are read in one scan.
    Spark treats paths as glob patterns, so a name with brackets or braces raises an error.
    """
    dfs = [
        read_csv(spark, [f"{base_path}/{name}" for name in names], table)
        for names in _group_exports_by_header(spark, base_path)
    ]
    return stack(dfs) if dfs else create_empty_df(spark, table)


def _group_exports_by_header(spark: SparkSession, base_path: str) -> list[list[str]]:
    """Group export names by the header line of each export's smallest non-empty file."""
    if not exists(spark, base_path):
        return []
    depth = len(re.split("/+", qualify_path(spark, base_path)))
    export = split("_metadata.file_path", "/+")[depth].alias("export")
    files = spark.read.load(base_path, "binaryFile", recursiveFileLookup=True)
    smallest = (
        files.filter("length > 0")
        .groupBy(export)
        .agg(min_by("path", "length"))
        .collect()
    )
    if not smallest:
        return []
    lines = spark.read.text([path for _, path in smallest])
    header_groups = (
        lines.filter((col("_metadata.file_block_start") == 0) & (trim("value") != ""))
        .select(export, "value", monotonically_increasing_id().alias("place"))
        .groupBy("export")
        .agg(min_by("value", "place").alias("header"))
        .groupBy("header")
        .agg(sort_array(collect_list("export")))
    )
    return [list(map(unquote, names)) for _, names in sorted(header_groups.collect())]


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder that has no declared schema, inferring types from all rows."""
    return _read_csv(spark, path, infer=True)


def write_json(rows: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write ``rows`` as JSON Lines files."""
    rows.write.mode(mode).options(**_TIMESTAMP_FORMATS).json(folder)


def read_json(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read JSON Lines as ``table``, failing on malformed records instead of returning nulls."""
    return spark.read.schema(table.ddl).option("mode", "FAILFAST").json(path)

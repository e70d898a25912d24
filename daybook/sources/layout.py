"""Read and write Parquet with the partitioning, bucketing and sort order of a :class:`Table`."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from daybook.operators.ranking import sort_balanced
from daybook.schemas import KEY_HASH, Table
from daybook.settings import ALL_DATES, DateRange
from daybook.sources.filesystem import qualify_path

MONTH_COLUMN = "date_month"


def write_part(df: DataFrame, table: Table, folder: str) -> None:
    """Write rows of ``table``, or only their keys, to a new folder."""
    partition_cols = _get_partition_columns(table)
    if table.by_month:
        day = col("date") if "date" in df.columns else lit(None).cast("date")
        # Rebalance to avoid one file per task per month. Skewed months are still split.
        df = df.withColumn(MONTH_COLUMN, trunc(day, "month")).hint(
            "rebalance", *partition_cols
        )
    if table.buckets:
        _write_bucketed(df, table, folder)
        return
    if table.order_by:
        df = sort_balanced(df, table.order_by)
    elif sort_cols := [name for name in table.cluster_by if name in df.columns]:
        df = df.sortWithinPartitions(*partition_cols, *sort_cols)
    df.write.partitionBy(*partition_cols).parquet(folder)


def read_parts(
    spark: SparkSession,
    table: Table,
    base_path: str,
    names: list[str],
    date_range: DateRange,
) -> DataFrame:
    """Read the rows in ``date_range`` from the named ``part=...`` folders under ``base_path``.

    Month partitions outside the range are pruned.
    """
    if table.buckets:
        return _read_bucketed(spark, table, base_path, names).filter(
            date_range.covers()
        )
    df = (
        spark.read.schema(
            f"{table.ddl}, part string" + f", {MONTH_COLUMN} date" * table.by_month
        )
        .option("basePath", base_path)
        .parquet(*(f"{base_path}/{name}" for name in names))
    )
    # Spark reads empty-string partition values back as null.
    df = df.fillna("", table.split_by) if table.split_by else df
    if date_range == ALL_DATES:
        return df
    if table.by_month:
        months = DateRange(
            date_range.start and date_range.start.replace(day=1), date_range.end
        )
        df = df.filter(months.covers(MONTH_COLUMN))
    return df.filter(date_range.covers())


def _get_partition_columns(table: Table) -> list[str]:
    return [*table.split_by, MONTH_COLUMN] if table.by_month else list(table.split_by)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark supports bucketing only through the catalog. Dropping an external table keeps its files.
    """
    table_name = f"spark_catalog.default.daybook_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _write_bucketed(df: DataFrame, table: Table, folder: str) -> None:
    writer = df.repartition(table.buckets, KEY_HASH).write.bucketBy(
        table.buckets, KEY_HASH
    )
    if table.cluster_by:
        writer = writer.sortBy(*table.cluster_by)
    with _temporary_catalog_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(df.sparkSession, folder)
        )


def _read_bucketed(
    spark: SparkSession, table: Table, base_path: str, names: list[str]
) -> DataFrame:
    location = f"{qualify_path(spark, base_path)}/{{{','.join(names)}}}".replace(
        "'", "\\'"
    )
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({table.ddl}) USING parquet "
            f"CLUSTERED BY ({KEY_HASH}) INTO {table.buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)

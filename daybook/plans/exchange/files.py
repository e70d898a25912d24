"""Round-trip export jobs that read their output back to show what a consumer would receive.

Each job overwrites its own subfolder of a new scratch folder. For persistent exports or to import
external files, use :mod:`daybook.sources.text_files` or the CLI export and import commands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    posexplode_outer,
    struct,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from daybook.operators.ranking import add_row_numbers
from daybook.plans.ingest.feed import WHOLE_ROW_POS
from daybook.schemas import ACTIVITIES, BANK_PAGES, BANK_TRANSACTIONS, SHARED_EXPENSES
from daybook.sources import text_files
from daybook.sources.data_folder import DataFolder
from daybook.sources.scratch import create_scratch_folder

_STATEMENT_ORDER = (
    "date",
    "account",
    "id",
    "amount",
    "name",
    "category",
    "merchant_name",
)


def flatten_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one unparsed row per entry. An empty page gives one row at position -1."""
    exploded_entries = posexplode_outer("transactions").alias("entry_pos", "entry")
    return pages_df.select("page_id", "owner_id", "account", exploded_entries).select(
        "page_id",
        coalesce("entry_pos", lit(WHOLE_ROW_POS)).alias("entry_pos"),
        "owner_id",
        "account",
        "entry.transaction_id",
        "entry.name",
        col("entry.date").alias("date_text"),
        col("entry.amount").alias("amount_text"),
        col("entry.category").alias("path"),
        col("entry.personal_finance_category.primary").alias("primary_label"),
        col("entry.personal_finance_category.detailed").alias("detailed_label"),
    )


def json_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bank pages as JSON Lines, read them back with their schema and flatten the entries."""
    folder = f"{create_scratch_folder(spark)}/{BANK_PAGES.name}"
    pages_df = DataFolder(spark, data_dir).read_spread(BANK_PAGES)
    text_files.write_json(pages_df, folder, "overwrite")
    return flatten_pages(text_files.read_json(spark, folder, BANK_PAGES))


def csv_typed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shared expenses as CSV and read them back with their declared schema."""
    folder = f"{create_scratch_folder(spark)}/{SHARED_EXPENSES.name}"
    expenses_df = DataFolder(spark, data_dir).read_spread(SHARED_EXPENSES)
    text_files.write_csv(expenses_df, folder, "overwrite")
    return text_files.read_csv(spark, folder, SHARED_EXPENSES)


def _get_type_family(dtype: DataType) -> str:
    match dtype:
        case IntegralType() | DecimalType(scale=0):
            return "whole"
        case FractionalType():
            return "fraction"
        case DateType():
            return "date"
        case TimestampType() | TimestampNTZType():
            return "timestamp"
        case BooleanType():
            return "boolean"
        case _:
            return "text"


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column's type family, row count and non-null count in a single pass."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(_get_type_family(field.dataType)).alias("kind"),
            count("*").alias("row_count"),
            count(f"`{field.name}`").alias("filled_rows"),
        )
        for field in df.schema
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export activities as CSV, read them back with schema inference and profile the columns."""
    folder = f"{create_scratch_folder(spark)}/{ACTIVITIES.name}"
    activities_df = DataFolder(spark, data_dir).read_spread(ACTIVITIES)
    text_files.write_csv(activities_df, folder, "overwrite")
    return describe_columns(text_files.read_csv_inferred(spark, folder))


def multi_account_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export CSV partitioned by account and read it back as one numbered statement per owner."""
    folder = f"{create_scratch_folder(spark)}/{BANK_TRANSACTIONS.name}"
    transactions_df = DataFolder(spark, data_dir).read(BANK_TRANSACTIONS)
    text_files.write_partitioned_csv(transactions_df, folder, "account", "overwrite")
    combined_df = text_files.read_csv_folders(spark, folder, BANK_TRANSACTIONS)
    return add_row_numbers(combined_df, ["owner_id"], _STATEMENT_ORDER)

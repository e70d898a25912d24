"""Build an SCD Type 2 history of shared expense updates and deletes from repeated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, row_number, struct

from daybook.operators.shaping import stack
from daybook.plans.ingest.feed import valid
from daybook.plans.ingest.shared import SHARED_FEED, filter_deleted_records
from daybook.schemas import SHARED_EXPENSES, Table
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse, overwrite

_EXPENSE_KEY = list(SHARED_EXPENSES.key)
_RECORDS_PER_CHUNK = 1 << 16

EXPENSE_VERSIONS = Table(
    "expense_versions",
    {
        "owner_id": "bigint",
        "id": "bigint",
        "version_no": "int",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_deleted": "boolean",
        "observations": "bigint",
        **{name: SHARED_EXPENSES.columns[name] for name in SHARED_EXPENSES.values},
    },
    key=(*_EXPENSE_KEY, "version_no"),
)


def _collapse_consecutive_duplicates(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep the first of consecutive rows with equal ``content``, summing their ``observations``."""
    partition_window = Window.partitionBy(*_EXPENSE_KEY, *partition_cols)
    ordered_window = partition_window.orderBy("batch", "record_id")
    helper_cols = {
        "_opens": ~col("content").eqNullSafe(lag("content").over(ordered_window)),
        "_before": F.sum("observations").over(ordered_window) - col("observations"),
        "_all": F.sum("observations").over(partition_window),
    }
    run_length = coalesce(lead("_before").over(ordered_window), "_all") - col("_before")
    run_starts = df.withColumns(helper_cols).filter(
        col("_opens") | (col("_before") == 0)
    )
    return run_starts.withColumn("observations", run_length).drop(*helper_cols)


def expense_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each expense with its validity interval.

    A version is a run of identical observations in ingestion order, so reverting to earlier content
    creates a new version. A deletion is a version with null content. Invalid records are ignored.
    """
    inputs = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    metadata_cols = [*_EXPENSE_KEY, "batch", "record_id", "fetched_at"]
    content = col("content")
    active_df = SHARED_FEED.completed(valid(SHARED_FEED.screened(inputs)), inputs)
    observations = stack(
        [
            active_df.select(
                *metadata_cols, struct(*SHARED_EXPENSES.values).alias("content")
            ),
            filter_deleted_records(inputs.read(SHARED_FEED.landed)).select(
                metadata_cols
            ),
        ]
    ).selectExpr(
        "*", "1L AS observations", f"record_id div {_RECORDS_PER_CHUNK} AS stretch"
    )
    # Pre-aggregate within small chunks so a heavily duplicated key does not skew a single task.
    versions = _collapse_consecutive_duplicates(
        _collapse_consecutive_duplicates(observations, "batch", "stretch")
    )
    version_window = Window.partitionBy(*_EXPENSE_KEY).orderBy("batch", "record_id")
    history_df = versions.select(
        "*",
        row_number().over(version_window).alias("version_no"),
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(version_window).alias("valid_to"),
        content.isNull().alias("is_deleted"),
        "content.*",
    )
    warehouse.commit(overwrite(EXPENSE_VERSIONS, history_df), label="history")
    return warehouse.read(EXPENSE_VERSIONS)

"""Load a backlog of fetch batches at once, with the same result as loading them sequentially.

Each batch starts from the watermark left by earlier batches, so an account's batches depend on each
other. Instead of one Spark job per batch, all watermarks are resolved by fixed-point iteration:
estimate them, find the rows they would insert, and recompute them from those rows. Each iteration
resolves at least one more batch per account. Convergence takes two iterations unless a
transaction's date changed between batches, and only unconverged accounts are reprocessed.

A page that arrives after its batch was loaded uses that batch's watermark and adds to its counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
)

from daybook.operators.execution import cached, map_concurrently
from daybook.operators.lookup import salted_join
from daybook.operators.merging import get_existing_keys, narrow_to_keys
from daybook.operators.ranking import first_per_key
from daybook.operators.shaping import stack
from daybook.plans.ingest.bank import BANK_FEED
from daybook.plans.ingest.feed import valid
from daybook.plans.ingest.quarantine import build_quarantine_write
from daybook.plans.loading.incremental import (
    copy_stored,
    read_watermark_dates,
    with_watermark,
)
from daybook.plans.loading.progress import get_unprocessed_input
from daybook.plans.loading.stored_keys import refresh_stored_keys
from daybook.schemas import Table
from daybook.sources.data_folder import DataFolder
from daybook.sources.scratch import materialize, create_scratch_folder
from daybook.sources.warehouse import Warehouse, append

_ACCOUNT_KEY = ["owner_id", "account"]
_RUN_KEY = [*_ACCOUNT_KEY, "batch"]

LOADED_BATCHES = Table(
    "loaded_bank_batches",
    {
        "owner_id": "bigint",
        "account": "string",
        "batch": "bigint",
        "mark": "date",
        "too_old": "bigint",
        "added": "bigint",
        "duplicates": "bigint",
    },
    key=(*_RUN_KEY, "mark"),
)
LOADED_PAGES = Table("loaded_bank_pages", {"page_id": "bigint"})


def _shuffle_join(
    entries: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join without broadcasting, regardless of file size, as both sides grow with the backlog."""
    return salted_join(entries.hint("merge"), lookup, key, ["page_id"], how, salts=1)


def _flag_stored(validated_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    key = BANK_FEED.stored.key
    entries = valid(validated_df)
    existing_keys = get_existing_keys(
        entries, narrow_to_keys(stored_df, entries, key), key
    )
    flags = existing_keys.withColumn("is_stored", lit(True))
    return _shuffle_join(entries, flags, key, "left")


def _join_watermarks(entries: DataFrame, watermarks: DataFrame) -> DataFrame:
    return _shuffle_join(
        entries, watermarks.select(*_RUN_KEY, "mark"), _RUN_KEY, "inner"
    )


def _added(watermarked_df: DataFrame) -> DataFrame:
    eligible_df = watermarked_df.filter(
        isnull("is_stored") & (col("date") >= col("mark"))
    )
    return first_per_key(eligible_df, BANK_FEED.stored.key, BANK_FEED.landing_order)


def _resolve_watermarks(batches: DataFrame, entries: DataFrame) -> DataFrame:
    """Resolve each batch's effective ``mark``, starting from the account's initial watermark.

    A batch with a ``recorded`` watermark keeps it.
    """
    account_window = Window.partitionBy(*_ACCOUNT_KEY)
    preceding_window = account_window.orderBy("batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    derived_watermark = coalesce(
        "recorded", greatest("opening", F.max("latest").over(preceding_window))
    )

    converged_dfs = []
    estimates = batches.withColumn("opening", col("mark"))
    while True:
        latest_dates = (
            _added(_join_watermarks(entries, estimates))
            .groupBy(_RUN_KEY)
            .agg(F.max("date").alias("latest"))
        )
        updated_df = materialize(
            estimates.join(latest_dates, _RUN_KEY, "left")
            .withColumn("derived", derived_watermark)
            .withColumn(
                "moving", bool_or(col("derived") != col("mark")).over(account_window)
            )
            .select(
                *_RUN_KEY, "opening", "recorded", col("derived").alias("mark"), "moving"
            )
        )
        converged_dfs.append(
            updated_df.filter(~col("moving")).select(*_RUN_KEY, "mark")
        )
        estimates = updated_df.filter("moving")
        if estimates.isEmpty():
            return stack(converged_dfs)
        projected_df = entries.select(
            *BANK_FEED.stored.key, *BANK_FEED.landing_order, "date", "is_stored"
        )
        entries = materialize(narrow_to_keys(projected_df, estimates, _ACCOUNT_KEY))


def _compute_batch_counts(
    watermarks: DataFrame, watermarked_df: DataFrame, inserts: DataFrame
) -> DataFrame:
    is_late = col("date") < col("mark")
    input_counts = watermarked_df.groupBy(_RUN_KEY).agg(
        count_if(is_late).alias("too_old"), count_if(~is_late).alias("in_time")
    )
    return (
        watermarks.join(input_counts, _RUN_KEY, "left")
        .join(
            inserts.groupBy(_RUN_KEY).agg(count("*").alias("added")), _RUN_KEY, "left"
        )
        .fillna(0, ["too_old", "in_time", "added"])
        .withColumn("duplicates", col("in_time") - col("added"))
    )


def load_backlog(inputs: DataFolder, warehouse: Warehouse) -> None:
    """Load unprocessed pages, committing their rows and the load progress atomically."""
    copy_stored([BANK_FEED], inputs, warehouse)
    unprocessed = get_unprocessed_input(
        BANK_FEED, inputs, warehouse, "backlog", create_scratch_folder(inputs.spark)
    )
    if not unprocessed:
        return
    pages = unprocessed.rows.join(warehouse.read(LOADED_PAGES), "page_id", "left_anti")
    recorded_watermarks = (
        warehouse.read(LOADED_BATCHES)
        .selectExpr(*_RUN_KEY, "mark AS recorded")
        .distinct()
    )
    batches = with_watermark(
        pages.select(_RUN_KEY).distinct(),
        read_watermark_dates(BANK_FEED, warehouse),
        BANK_FEED.mark,
        "batch",
    )
    batches = batches.join(recorded_watermarks, _RUN_KEY, "left")

    with cached(BANK_FEED.screen(pages)) as (validated_df,):
        entries = BANK_FEED.completed(
            _flag_stored(validated_df, refresh_stored_keys(BANK_FEED, warehouse)),
            inputs,
        )
        batches, entries = map_concurrently(
            inputs.spark, materialize, [batches, entries]
        )
        watermarks = _resolve_watermarks(batches, entries)
        watermarked_df = _join_watermarks(entries, watermarks)
        inserts = _added(watermarked_df)
        warehouse.commit(
            append(BANK_FEED.loaded, inserts),
            append(
                LOADED_BATCHES,
                _compute_batch_counts(watermarks, watermarked_df, inserts),
            ),
            append(LOADED_PAGES, pages),
            *unprocessed.records,
            build_quarantine_write(warehouse, [BANK_FEED], [validated_df]),
            label="backlog",
        )


def bank_load_by_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a backlog of bank batches in order and return each batch's watermark and counts."""
    warehouse = Warehouse(spark, output_dir)
    load_backlog(DataFolder(spark, data_dir), warehouse)
    counts = (F.sum(name).alias(name) for name in LOADED_BATCHES.values)
    return warehouse.read(LOADED_BATCHES).groupBy(*LOADED_BATCHES.key).agg(*counts)

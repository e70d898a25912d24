"""Rebuilds all three reporting tables over global or per-owner date ranges."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub

from daybook.operators.lookup import join_lookup
from daybook.operators.shaping import stack
from daybook.plans.ledger.reconciliation import ledger_of
from daybook.plans.marts.skis import skis_of
from daybook.plans.marts.vitals import vitals_of
from daybook.plans.windows.ranges import (
    report_invalid_windows,
    resolve_windows,
    filter_valid_windows,
)
from daybook.schemas import LEDGER, REPORTING_TABLES, RUN_WINDOWS, SKIS, VITALS, Table
from daybook.settings import AS_OF, LEDGER_RULES, DateRange, LedgerRules
from daybook.sources.data_folder import DataFolder
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Warehouse, overwrite


def rebuild_marts(
    warehouse: Warehouse,
    data_dir: str,
    window: DateRange,
    season: DateRange,
    rules: LedgerRules = LEDGER_RULES,
    ledger_metadata: Mapping[str, Any] | None = None,
) -> None:
    """Overwrite the three reporting tables atomically, so that readers see a consistent snapshot.

    Recording ``ledger_metadata`` enables later incremental updates of the ledger by day.
    """
    spark = warehouse.spark
    warehouse.commit(
        overwrite(VITALS, vitals_of(spark, data_dir, window)),
        overwrite(SKIS, skis_of(spark, data_dir, season)),
        overwrite(LEDGER, ledger_of(spark, data_dir, window, rules)).noting(
            **ledger_metadata or {}
        ),
        label="marts",
    )


def _with_window_id(table: Table) -> Table:
    return replace(table, columns={"window_id": "bigint", **table.columns})


def rebuild_by_window(
    warehouse: Warehouse, data_dir: str, as_of: date, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Overwrite the reporting tables with the rows in each owner's ranges, and return the ranges."""
    spark, target = warehouse.spark, col("target")
    config_df = DataFolder(spark, data_dir).read(RUN_WINDOWS)
    table_names = [table.name for table in REPORTING_TABLES]
    resolved_df = resolve_windows(config_df.filter(target.isin(table_names)), as_of)
    windows_df = materialize(filter_valid_windows(resolved_df, "transform"))
    bounds = (
        windows_df.groupBy(target).agg(F.min("start_date"), F.max("end_date")).collect()
    )
    date_ranges = defaultdict(
        DateRange, {name: DateRange(start, end) for name, start, end in bounds}
    )

    def join_windows(
        table: Table, df: DataFrame, how: str = "inner", padding_days: int = 0
    ) -> DataFrame:
        table_windows_df = windows_df.filter(target == table.name)
        table_windows_df = table_windows_df.select(
            "owner_id", "window_id", "start_date", "end_date"
        )
        in_range = col("date").between(
            date_sub("start_date", padding_days), date_add("end_date", padding_days)
        )
        return join_lookup(
            df, table_windows_df, ["owner_id"], ["date"], how, where=in_range
        )

    window_filter = partial(join_windows, LEDGER, how="left_semi")
    padded_filter = partial(window_filter, padding_days=rules.reach)
    marts = [
        (VITALS, vitals_of(spark, data_dir, date_ranges[VITALS.name])),
        (SKIS, skis_of(spark, data_dir, date_ranges[SKIS.name])),
        (
            LEDGER,
            ledger_of(
                spark,
                data_dir,
                date_ranges[LEDGER.name],
                rules,
                window_filter,
                padded_filter,
            ),
        ),
    ]
    warehouse.commit(
        *(
            overwrite(_with_window_id(table), join_windows(table, df))
            for table, df in marts
        ),
        report_invalid_windows(resolved_df, "transform"),
        label="marts",
    )
    return windows_df


def marts_by_owner_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Build the reporting tables over each owner's configured ranges, and summarise each range.

    Every range is built in full, even if an owner's ranges overlap, and rows carry its ``window_id``.
    Only the dates that some range needs are read. Unparseable and reversed ranges are written to
    ``unusable_transform_windows`` and do not block the others.
    """
    warehouse = Warehouse(spark, output_dir)
    windows_df = rebuild_by_window(warehouse, data_dir, as_of, rules)
    mart_rows_df = stack(
        warehouse.read(_with_window_id(table)).select("window_id", "date")
        for table in REPORTING_TABLES
    )
    stats_df = mart_rows_df.groupBy("window_id").agg(
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    window_keys_df = windows_df.select("window_id", "owner_id", "target")
    return window_keys_df.join(stats_df, "window_id", "left").fillna(0, "row_count")

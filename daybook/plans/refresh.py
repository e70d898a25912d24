"""Scheduled refresh: load all sources, rebuild the reporting tables, and record the run date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from daybook.operators.shaping import stack
from daybook.plans.ingest.typed_tables import ALL_FEEDS
from daybook.plans.ledger.settled import SettledIds
from daybook.plans.ledger.update import KeptLedger
from daybook.plans.loading.incremental import load
from daybook.plans.loading.windowed import make_owner_range_filter
from daybook.plans.marts.rebuild import rebuild_by_window, rebuild_marts
from daybook.plans.windows.ranges import report_invalid_windows, resolve_windows
from daybook.schemas import (
    BANK_TRANSACTIONS,
    LEDGER,
    MONEY,
    MONEY_TOTAL,
    REPORTING_TABLES,
    RUN_WINDOWS,
    SHARED_EXPENSES,
    STORED_TABLES,
    Table,
)
from daybook.settings import (
    ALL_DATES,
    LEDGER_RULES,
    RUN_DAY,
    RUN_DAYS,
    SKI_SEASON,
    DateRange,
    LedgerRules,
)
from daybook.sources.data_folder import DataFolder
from daybook.sources.warehouse import Warehouse, Write, append, overwrite

LAST_RUN = Table("last_run", {"run_day": "date"})
RUN_METRICS = Table(
    "run_figures",
    {
        "run_day": "date",
        "table_name": "string",
        "owner_id": "bigint",
        "row_count": "bigint",
        "first_date": "date",
        "last_date": "date",
        "amount_total": MONEY_TOTAL,
    },
    key=("run_day", "table_name", "owner_id"),
)

_AMOUNT_COLUMNS = {
    BANK_TRANSACTIONS.name: "amount",
    SHARED_EXPENSES.name: "cost",
    LEDGER.name: "amount",
}


def get_last_run_day(warehouse: Warehouse) -> date | None:
    """Return the date of the last completed refresh, or None if there is none."""
    return warehouse.read(LAST_RUN).agg(F.max("run_day")).first()[0]


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return per-owner row counts, date ranges and amount totals of stored and reporting tables."""

    def select_summary_columns(table: Table) -> DataFrame:
        amount_col = _AMOUNT_COLUMNS.get(table.name)
        amount = coalesce(amount_col, lit(0)) if amount_col else lit(None)
        return warehouse.read(table).select(
            lit(table.name).alias("table_name"),
            "owner_id",
            "date",
            amount.cast(MONEY).alias("amount"),
        )

    return (
        stack(map(select_summary_columns, (*STORED_TABLES, *REPORTING_TABLES)))
        .groupBy("table_name", "owner_id")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
        )
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
    window: DateRange | None = None,
    season: DateRange = SKI_SEASON,
    rules: LedgerRules = LEDGER_RULES,
    extract: DateRange = ALL_DATES,
) -> DataFrame:
    """Load all sources, rebuild the three reporting tables, and summarise what was written.

    Vitals and ledger cover ``window``, by default the twelve weeks up to ``run_day``; ``extract``
    limits the dates loaded. Each stage is a single idempotent commit, so an interrupted job can
    safely be rerun.
    """
    warehouse = Warehouse(spark, output_dir)
    load(
        [feed.within(extract) for feed in ALL_FEEDS],
        DataFolder(spark, data_dir),
        warehouse,
    )
    window = window or DateRange.trailing(run_day)
    basis = KeptLedger(warehouse).basis(window, rules)
    rebuild_marts(warehouse, warehouse.root, window, season, rules, basis)
    warehouse.commit(_build_last_run_write(spark, run_day), label="refresh")
    return summarize_tables(warehouse)


def _build_last_run_write(spark: SparkSession, run_day: date) -> Write:
    one_row = spark.range(1, numPartitions=1)
    return overwrite(LAST_RUN, one_row.select(lit(run_day).alias("run_day")))


def _is_fetched_by(day: date) -> Column:
    cutoff = datetime.combine(day + timedelta(days=1), time(), timezone.utc)
    return col("fetched_at") < lit(cutoff)


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_days: Sequence[date] = RUN_DAYS,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Load and rebuild each owner's date ranges for every run day, and return the run metrics.

    Each run processes records fetched after the previous run day and through its own, in UTC; the
    last run also includes all later records. It resolves date ranges as of its run day and loads
    from the watermarks left by earlier runs. Skipped records are not retried. Run metrics are
    committed last and mark the run complete, so an interrupted job resumes at the first
    incomplete run.
    """
    inputs = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    days = sorted(set(run_days))
    cutoff_filters = [lit(False), *map(_is_fetched_by, days[:-1]), lit(True)]
    for day, (previous_filter, current_filter) in zip(days, pairwise(cutoff_filters)):
        run_label = f"{day:%Y%m%d}_refresh"
        load_label = f"{day:%Y%m%d}_load"
        if warehouse.has_committed(run_label):
            continue
        resolved_windows = resolve_windows(inputs.read(RUN_WINDOWS), day)
        if not warehouse.has_committed(load_label):
            range_filter = make_owner_range_filter(resolved_windows)
            load(
                ALL_FEEDS,
                inputs,
                warehouse,
                load_label,
                range_filter,
                only=current_filter & ~previous_filter,
            )
        SettledIds(warehouse, rules).update()
        rebuild_by_window(warehouse, warehouse.root, day, rules)
        warehouse.commit(
            append(
                RUN_METRICS, summarize_tables(warehouse).withColumn("run_day", lit(day))
            ),
            report_invalid_windows(resolved_windows, "extract"),
            _build_last_run_write(spark, day),
            label=run_label,
        )
    return warehouse.read(RUN_METRICS).filter(col("run_day").isin(days))

"""Streaming settlement matching and reconciliation of bank transactions and shared expenses.

Late rows must never be dropped, so history is retained indefinitely. It is stored in tables rather
than the streaming state store, and each micro-batch looks up only the owners and dates that it can
match.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
)

from daybook.operators.execution import cached
from daybook.operators.merging import narrow_to_keys
from daybook.operators.shaping import stack
from daybook.plans.ledger.matching import (
    is_outgoing_transfer,
    is_repayment_made,
    match_settlements,
)
from daybook.plans.ledger.update import KeptLedger
from daybook.schemas import BANK_TRANSACTIONS, LEDGER, MONEY, SHARED_EXPENSES, Table
from daybook.settings import LEDGER_RULES, REPORT_WINDOW, DateRange, LedgerRules
from daybook.sources.data_folder import DataFolder
from daybook.sources.scratch import scratch_space
from daybook.sources.warehouse import Warehouse, append
from daybook.streaming.runner import AVAILABLE_NOW, CommitFn, Pace, commit_each_batch

SETTLEMENTS = Table(
    "settlements",
    {
        "owner_id": "bigint",
        "id": "string",
        "date": "date",
        "amount": MONEY,
        "shared_id": "bigint",
        "shared_date": "date",
        "net_balance": MONEY,
    },
)


def _count_table(
    name: str, table: Table, count_col: str, *extra_key_cols: str
) -> Table:
    key = ("owner_id", "id", "date", *extra_key_cols)
    key_types = {column: table.columns[column] for column in key}
    return Table(name, {**key_types, count_col: "bigint"}, key, cluster_by=("date",))


SEEN_TRANSFERS = _count_table(
    "seen_transfers", BANK_TRANSACTIONS, "copies", "name", "account", "amount"
)
SEEN_REPAYMENTS = _count_table(
    "seen_repayments", SHARED_EXPENSES, "shared_copies", "is_payment", "net_balance"
)
_MONEY_TABLES = (BANK_TRANSACTIONS, SHARED_EXPENSES)


def _union_streams(*streams: DataFrame) -> DataFrame:
    """Union the bank and shared expense streams so that each micro-batch covers both."""
    return stack(
        df.select(struct("*").alias(table.name))
        for table, df in zip(_MONEY_TABLES, streams)
    )


def _split_batch_by_table(batch_df: DataFrame) -> list[DataFrame]:
    return [
        batch_df.filter(isnotnull(table.name)).select(f"{table.name}.*")
        for table in _MONEY_TABLES
    ]


def _count_by_key(rows: DataFrame, table: Table) -> DataFrame:
    return rows.groupBy(*table.key).agg(count("*").alias(*table.values))


def _explode_by_count(rows: DataFrame, count_col: str) -> DataFrame:
    return rows.withColumn(count_col, explode(sequence(lit(1), count_col)))


def filter_by_lag_range(
    history_df: DataFrame, batch_df: DataFrame, min_lag: int, max_lag: int
) -> DataFrame:
    """Prune the ``history_df`` scan to rows within the lag range of a same-owner batch row."""
    candidate_dates = sequence(date_add("date", min_lag), date_add("date", max_lag))
    candidate_keys = batch_df.select("owner_id", explode(candidate_dates).alias("date"))
    return narrow_to_keys(history_df, candidate_keys, ["owner_id", "date"])


def stream_settlement_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Append each transfer-repayment match once both sides have arrived, and return all matches.

    Duplicate rows are collapsed into counts before they are stored or joined, and are expanded
    again only when the matches are written.
    """
    inputs = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    bank_stream, shared_stream = (
        inputs.stream(table, pace.files_per_batch) for table in _MONEY_TABLES
    )

    def match_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        count_dfs = map(
            _count_by_key,
            _split_batch_by_table(batch_df),
            (SEEN_TRANSFERS, SEEN_REPAYMENTS),
        )
        with cached(*count_dfs) as (transfers, repayments):
            min_lag = rules.settlement.min_lag
            max_lag = rules.settlement.max_lag
            stored_transfers = filter_by_lag_range(
                warehouse.read(SEEN_TRANSFERS), repayments, min_lag, max_lag
            )
            stored_repayments = filter_by_lag_range(
                warehouse.read(SEEN_REPAYMENTS), transfers, -max_lag, -min_lag
            )
            matches = match_settlements(
                transfers, repayments.union(stored_repayments), rules
            ).union(match_settlements(stored_transfers, repayments, rules))
            rebalanced_df = _explode_by_count(matches, "copies").hint("rebalance")
            commit(
                append(SETTLEMENTS, _explode_by_count(rebalanced_df, "shared_copies")),
                append(SEEN_TRANSFERS, transfers),
                append(SEEN_REPAYMENTS, repayments),
            )

    filtered_streams = bank_stream.filter(
        is_outgoing_transfer(rules)
    ), shared_stream.filter(is_repayment_made())
    combined_stream = _union_streams(*filtered_streams)
    commit_each_batch(combined_stream, match_batch, warehouse, SETTLEMENTS.name, pace)
    return warehouse.read(SETTLEMENTS)


def build_streaming_ledger(warehouse: Warehouse) -> KeptLedger:
    """Build the stream's incremental ledger, backed by its own copies of the two source tables."""
    streamed_tables = (
        replace(table, name=f"streamed_{table.name}")
        for table in (*_MONEY_TABLES, LEDGER)
    )
    return KeptLedger(warehouse, *streamed_tables)


def stream_reconciled_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    window: DateRange = REPORT_WINDOW,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Maintain the ``streamed_ledger`` table, retracting rows invalidated by late-arriving data.

    Each micro-batch is first appended to copies of the two source tables. The ledger is then
    updated from those copies by reconciling only the dates that the new rows can affect.
    """
    inputs = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    streaming_ledger = build_streaming_ledger(warehouse)

    def update_ledger() -> None:
        with scratch_space(spark) as materialize:
            streaming_ledger.update(window, rules, materialize)

    def process_batch(batch_df: DataFrame, commit: CommitFn) -> None:
        commit(
            *map(
                append,
                (streaming_ledger.bank, streaming_ledger.shared),
                _split_batch_by_table(batch_df),
            )
        )
        update_ledger()

    # A previous run may have stopped between the append and the update, or used a different window.
    if warehouse.holds(streaming_ledger.bank):
        update_ledger()
    combined_stream = _union_streams(
        *(inputs.stream(table, pace.files_per_batch) for table in _MONEY_TABLES)
    )
    commit_each_batch(
        combined_stream, process_batch, warehouse, streaming_ledger.ledger.name, pace
    )
    return warehouse.read(streaming_ledger.ledger)

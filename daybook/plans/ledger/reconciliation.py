"""Build the ledger from bank transactions and shared expenses in six steps.

1. Remove transfers that settle a repayment.
2. Net received repayments against incoming transfers.
3. Apply the matching expense's category and share to purchases made for a group.
4. Append the owner's shares of expenses paid by others.
5. Drop charges already represented in the shared expenses.
6. Filter to the window and add week and month columns.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from daybook.functions.conditions import any_of, is_not_true
from daybook.functions.dates import period_columns
from daybook.functions.measures import sum_money
from daybook.plans.ledger.matching import (
    net_inflows,
    find_settled_ids,
    substitute_shares,
    extract_transfers,
    exclude_ids,
)
from daybook.plans.ledger.settled import SettledIds
from daybook.schemas import BANK_TRANSACTIONS, LEDGER, SHARED_EXPENSES
from daybook.settings import (
    ALL_DATES,
    LEDGER_RULES,
    REPORT_WINDOW,
    DateRange,
    LedgerRules,
)
from daybook.sources.data_folder import DataFolder
from daybook.sources.scratch import MaterializeFn, materialize
from daybook.sources.warehouse import Warehouse, overwrite

log = logging.getLogger(__name__)

STAGES = (
    "input",
    "settlements_removed",
    "inflows_netted",
    "shares_substituted",
    "shares_appended",
    "names_excluded",
    "windowed",
)


def is_variable(rules: LedgerRules = LEDGER_RULES) -> Column:
    """Return a predicate for variable spending, which includes rows with a null category."""
    return is_not_true(col("category").isin(*rules.fixed_categories))


def is_name_included(rules: LedgerRules = LEDGER_RULES) -> Column:
    """Return a predicate for rows not excluded from the ledger by name. Null names pass."""
    name = col("name")
    has_prefix = any_of(name.startswith(prefix) for prefix in rules.excluded_prefixes)
    return is_not_true(name.isin(*rules.excluded_names) | has_prefix)


def get_owed_shares(shared: DataFrame, rules: LedgerRules = LEDGER_RULES) -> DataFrame:
    """Return the owner's share of each expense paid entirely by others, as a bank row."""
    is_involved = col("net_balance").isNotNull()
    return shared.filter(
        ~col("is_payment") & (col("paid_share") == 0) & is_involved
    ).select(
        "owner_id",
        col("id").cast("string").alias("id"),
        col("description").alias("name"),
        "date",
        "category",
        lit(None).cast("string").alias("merchant_name"),
        lit(rules.shared_account).alias("account"),
        col("owed_share").alias("amount"),
        lit(None).cast("bigint").alias("shared_id"),
        col("owed_share").alias("owed_amount"),
    )


class Transfers(NamedTuple):
    """Transfer ``rows`` covering at least the window, and the ``settled`` ids across all dates."""

    rows: DataFrame
    settled: DataFrame

    @classmethod
    def found_in(
        cls,
        bank: DataFrame,
        shared: DataFrame,
        rules: LedgerRules,
        keep: MaterializeFn = materialize,
    ) -> Transfers:
        """Extract transfers and settled ids from the full bank and shared expense history."""
        transfers_df = extract_transfers(bank, rules, keep)
        return cls(transfers_df, find_settled_ids(transfers_df, shared, rules))


def read_ledger_sources(
    inputs: DataFolder, window: DateRange, rules: LedgerRules
) -> tuple[DataFrame, DataFrame, Transfers]:
    """Read the bank transactions, expenses and transfers needed to reconcile ``window``.

    If the loads maintain a settled ids table, only the relevant date range is scanned.
    """
    bank = inputs.read(BANK_TRANSACTIONS, window)
    shared = inputs.read(SHARED_EXPENSES, window.widened(rules.reach))
    settled_ids = SettledIds(Warehouse(inputs.spark, inputs.path), rules).read()
    if settled_ids is None:
        full_history_dfs = map(inputs.read, (BANK_TRANSACTIONS, SHARED_EXPENSES))
        return bank, shared, Transfers.found_in(*full_history_dfs, rules)
    return bank, shared, Transfers(extract_transfers(bank, rules), settled_ids)


def _passthrough(rows: DataFrame, **amounts: str) -> DataFrame:
    return rows


def reconcile(
    bank: DataFrame,
    shared: DataFrame,
    window: DateRange = ALL_DATES,
    rules: LedgerRules = LEDGER_RULES,
    watch: Callable[..., DataFrame] = _passthrough,
    narrow: Callable[[DataFrame], DataFrame] = _passthrough,
    keep: MaterializeFn = materialize,
    transfers: Transfers | None = None,
) -> DataFrame:
    """Return the ledger for ``window``, plus ``shared_id`` and ``owed_amount`` from step 3.

    No step changes a row's date, so the window filter is pushed down to the scans. There are two
    exceptions: expenses just outside the window can still match, and settled ids apply to all dates.
    ``watch`` collects metrics between steps; see :class:`StepTotals`. ``narrow`` optionally filters
    the ledger to specific owners and days, and ``keep`` materializes the only intermediate result.
    If ``transfers`` is provided, the inputs need only cover the window padded by ``rules.reach``.
    """

    def apply_filters(rows: DataFrame) -> DataFrame:
        return narrow(rows.filter(window.covers()))

    transfers = transfers or Transfers.found_in(bank, shared, rules, keep)
    candidate_expenses = shared.filter(window.widened(rules.reach).covers())
    # Steps 1 and 2 are independent. Applying step 2 first puts step 1 in the query plan only once.
    df = net_inflows(
        apply_filters(bank), apply_filters(transfers.rows), candidate_expenses, rules
    )
    df = exclude_ids(watch(df, input="bank_amount"), transfers.settled)
    df = watch(df, settlements_removed="bank_amount", inflows_netted="amount")
    df = watch(
        substitute_shares(df, candidate_expenses, rules), shares_substituted="amount"
    )
    df = df.unionByName(apply_filters(get_owed_shares(shared, rules)))
    df = watch(df, shares_appended="amount")
    df = watch(
        df.filter(is_name_included(rules)), names_excluded="amount", windowed="amount"
    )
    enriched_df = df.select(
        "*", is_variable(rules).alias("is_variable"), *period_columns("week", "month")
    )
    return enriched_df.select(*LEDGER.columns, "shared_id", "owed_amount")


def ledger_of(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = ALL_DATES,
    rules: LedgerRules = LEDGER_RULES,
    narrow: Callable[[DataFrame], DataFrame] = _passthrough,
    in_reach: Callable[[DataFrame], DataFrame] = _passthrough,
) -> DataFrame:
    """Run :func:`reconcile` on a data folder's stored tables without writing any table.

    ``in_reach`` optionally filters out expenses too far in date to match any day ``narrow`` selects.
    """
    bank, shared, transfers = read_ledger_sources(
        DataFolder(spark, data_dir), window, rules
    )
    return reconcile(
        bank, in_reach(shared), window, rules, narrow=narrow, transfers=transfers
    )


class StepTotal(NamedTuple):
    """Row count and total amount in the window after one step, across all owners."""

    stage: str
    row_count: int
    amount_total: Decimal


class StepTotals:
    """Row counts and totals for the window, collected as observed metrics in :func:`reconcile`.

    They need no extra scan, but rows outside the window are never read, so the last step shows
    no change. Use them for logging only: a stage retried after an executor failure may be
    double-counted. The ``stage_audit`` job gives exact per-owner metrics across all dates.
    """

    def __init__(self) -> None:
        self._observations: dict[str, Observation] = {}

    def watch(self, rows: DataFrame, **amounts: str) -> DataFrame:
        """Attach an observation to ``rows``; ``amounts`` maps each stage to its amount column."""
        observation = Observation()
        self._observations.update(dict.fromkeys(amounts, observation))
        totals = (sum_money(column).alias(stage) for stage, column in amounts.items())
        return rows.observe(observation, count("*").alias("rows"), *totals)

    def report(self) -> list[StepTotal]:
        """Log and return the metrics. Call this after the ledger has been written."""
        totals = []
        for stage, observation in self._observations.items():
            metrics = observation.get
            totals.append(
                StepTotal(
                    stage, metrics.get("rows", 0), metrics.get(stage, Decimal("0.00"))
                )
            )
            log.info(
                "after %s, the window holds %d rows with a total of %s", *totals[-1]
            )
        return totals


def write_ledger(
    warehouse: Warehouse,
    bank: DataFrame,
    shared: DataFrame,
    window: DateRange,
    rules: LedgerRules = LEDGER_RULES,
    transfers: Transfers | None = None,
) -> list[StepTotal]:
    """Overwrite the ledger table and report the row count and total after each step."""
    totals = StepTotals()
    ledger = reconcile(bank, shared, window, rules, totals.watch, transfers=transfers)
    warehouse.commit(overwrite(LEDGER, ledger), label="ledger")
    return totals.report()


def reconciled_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: DateRange = REPORT_WINDOW,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Write and return each owner's spending on all accounts, adjusted for shared expenses."""
    warehouse = Warehouse(spark, output_dir)
    bank, shared, transfers = read_ledger_sources(
        DataFolder(spark, data_dir), window, rules
    )
    write_ledger(warehouse, bank, shared, window, rules, transfers)
    return warehouse.read(LEDGER)


def shares_paid_by_others(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = REPORT_WINDOW,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Return each owner's share of expenses paid by others, which bank statements do not show."""
    shared = DataFolder(spark, data_dir).read(SHARED_EXPENSES, window)
    return get_owed_shares(shared, rules).select(*BANK_TRANSACTIONS.columns)

"""Match bank transactions to shared expenses as settlements, inflows or purchases.

No foreign key links the two tables, so rows are matched on amount and date within a tolerance. An
expense with a null ``net_balance`` does not involve the owner and never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from daybook.functions.conditions import is_not_true
from daybook.functions.text import starts_with_ignore_case
from daybook.operators.band_join import MatchCondition, JoinSide, band_join
from daybook.operators.lookup import salted_join
from daybook.operators.nearest import nearest_join
from daybook.schemas import BANK_TRANSACTIONS, MONEY, SHARED_EXPENSES
from daybook.settings import LEDGER_RULES, LedgerRules
from daybook.sources.data_folder import DataFolder
from daybook.sources.scratch import MaterializeFn, materialize

_OWNER_KEY = ["owner_id"]
_TRANSACTION_KEY = ["owner_id", "id"]


def read_finance_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored bank transactions and shared expenses from a data folder."""
    inputs = DataFolder(spark, data_dir)
    return inputs.read(BANK_TRANSACTIONS), inputs.read(SHARED_EXPENSES)


def build_shared_join_side(shared: DataFrame, amount_column: str) -> JoinSide:
    """Build the expense side of a join, prefixing conflicting column names with ``shared_``."""
    column_mapping = {name: f"shared_{name}" for name in ("id", "date", "category")}
    return JoinSide(
        shared.withColumnsRenamed(column_mapping), "shared_date", amount_column
    )


def filter_paid_expenses(shared: DataFrame) -> DataFrame:
    """Return the group expenses that the owner paid in part or in full."""
    is_involved = col("net_balance").isNotNull()
    return shared.filter(~col("is_payment") & (col("paid_share") > 0) & is_involved)


def _is_transfer(rules: LedgerRules) -> Column:
    return (col("name") == rules.transfer_name) & (
        col("account") == rules.transfer_account
    )


def is_outgoing_transfer(rules: LedgerRules = LEDGER_RULES) -> Column:
    """Return whether a bank row is a transfer to the payment app, which may settle a repayment."""
    return _is_transfer(rules) & (col("amount") > 0)


def is_repayment_made() -> Column:
    """Return whether a shared expense row is a repayment made by the owner."""
    return col("is_payment") & (col("net_balance") > 0)


def extract_transfers(
    bank: DataFrame,
    rules: LedgerRules = LEDGER_RULES,
    materialize_fn: MaterializeFn = materialize,
) -> DataFrame:
    """Materialize the small subset of bank rows that are transfers to or from the payment app.

    Several steps reuse these rows. Materializing them once avoids a full table scan per step and
    gives Spark accurate size statistics for deciding whether to broadcast derived DataFrames.
    """
    return materialize_fn(bank.filter(_is_transfer(rules)))


def match_settlements(
    bank: DataFrame,
    shared: DataFrame,
    rules: LedgerRules = LEDGER_RULES,
    how: str = "inner",
) -> DataFrame:
    """Join outgoing transfers to the repayments that they settle. Both inputs may be streams."""
    repayments = shared.filter(is_repayment_made())
    condition = MatchCondition(rules.settlement, is_outgoing_transfer(rules))
    return band_join(
        JoinSide(bank),
        build_shared_join_side(repayments, "net_balance"),
        _OWNER_KEY,
        [condition],
        how,
    )


def find_settled_ids(
    bank: DataFrame, shared: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Return the distinct ``owner_id`` and ``id`` of the transfers that settle a repayment."""
    outgoing = bank.filter(is_outgoing_transfer(rules))
    return (
        match_settlements(outgoing, shared, rules, "left_semi")
        .select(_TRANSACTION_KEY)
        .distinct()
    )


def exclude_ids(bank: DataFrame, settled_ids: DataFrame) -> DataFrame:
    """Anti-join bank rows against the ids returned by :func:`find_settled_ids`."""
    return salted_join(
        bank, settled_ids, _TRANSACTION_KEY, ["date"], "left_anti", salts=1
    )


def remove_settlements(
    bank: DataFrame,
    transfers: DataFrame,
    shared: DataFrame,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Drop every bank row that has the id of a transfer that settles a repayment.

    The expenses underlying the repayment describe that spending more accurately.
    """
    return exclude_ids(bank, find_settled_ids(transfers, shared, rules))


def net_inflows(
    bank: DataFrame,
    transfers: DataFrame,
    shared: DataFrame,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Subtract the closest received repayment from each incoming transfer, as it is not income.

    Each bank row appears exactly once. ``bank_amount`` holds the original amount, ``shared_id``
    identifies the repayment, and a null amount becomes 0. Of the bank rows, only ``transfers`` are
    shuffled.
    """
    is_incoming = _is_transfer(rules) & (col("amount") < 0)
    received_repayments = shared.filter(col("is_payment") & (col("net_balance") < 0))
    incoming = nearest_join(
        JoinSide(transfers.filter(is_incoming)),
        build_shared_join_side(received_repayments, "net_balance"),
        _OWNER_KEY,
        rules.inflow,
        right_id="shared_id",
    )
    net_amount = coalesce(col("amount") - col("net_balance"), "amount", lit(0)).cast(
        MONEY
    )
    return (
        bank.filter(is_not_true(is_incoming))
        .unionByName(incoming, allowMissingColumns=True)
        .withColumns({"bank_amount": col("amount"), "amount": net_amount})
        .drop("net_balance")
    )


def match_purchases(
    bank: DataFrame,
    shared: DataFrame,
    rules: LedgerRules = LEDGER_RULES,
    how: str = "inner",
) -> DataFrame:
    """Join purchases to the group expenses that the owner paid, keeping all matching pairs."""
    name = col("name")
    is_purchase = name != rules.transfer_name
    conditions = [
        MatchCondition(rules.check, is_purchase & (name == rules.check_name)),
        MatchCondition(
            rules.marketplace,
            is_purchase & starts_with_ignore_case(name, rules.marketplace_prefix),
        ),
        MatchCondition(
            rules.same_category, is_purchase, equal=(("category", "shared_category"),)
        ),
    ]
    expense_side = build_shared_join_side(filter_paid_expenses(shared), "paid_share")
    return band_join(JoinSide(bank), expense_side, _OWNER_KEY, conditions, how)


def substitute_shares(
    bank: DataFrame, shared: DataFrame, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Replace each matched purchase's category and amount with the expense's category and share.

    A matched purchase produces one row per match. ``shared_id`` identifies the expense, and
    ``owed_amount`` is the owner's owed share, falling back to the original amount.
    """
    replacements = {
        "owed_amount": coalesce("owed_share", "amount"),
        "category": coalesce("shared_category", "category"),
        "amount": coalesce(rules.share_column, "amount"),
    }
    matched = match_purchases(
        bank.select(*BANK_TRANSACTIONS.columns), shared, rules, "left"
    )
    return matched.withColumns(replacements).select(
        *BANK_TRANSACTIONS.columns, "shared_id", "owed_amount"
    )


def settlement_match(
    spark: SparkSession, data_dir: str, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Pair outgoing bank transfers with the repayments that they settle."""
    return match_settlements(*read_finance_tables(spark, data_dir), rules).select(
        "owner_id",
        "id",
        "name",
        "date",
        "amount",
        "shared_id",
        "shared_date",
        "description",
        "net_balance",
        "group_name",
        "user_names",
    )


def settlement_anti_join(
    spark: SparkSession, data_dir: str, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Return bank transactions, excluding transfers that settle repayments."""
    bank, shared = read_finance_tables(spark, data_dir)
    return remove_settlements(bank, extract_transfers(bank, rules), shared, rules)


def inflow_netting(
    spark: SparkSession, data_dir: str, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Return each bank row's amount before and after subtracting received repayments."""
    bank, shared = read_finance_tables(spark, data_dir)
    netted = net_inflows(bank, extract_transfers(bank, rules), shared, rules)
    return netted.select("owner_id", "id", "date", "bank_amount", "shared_id", "amount")


def share_substitution(
    spark: SparkSession, data_dir: str, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Return bank transactions with the category and share of each matched group expense."""
    return substitute_shares(*read_finance_tables(spark, data_dir), rules).drop(
        "owed_amount"
    )


def unmatched_paid_expenses(
    spark: SparkSession, data_dir: str, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Return owner-paid group expenses missing from the ledger because no bank row matches."""
    bank, shared = read_finance_tables(spark, data_dir)
    matched = match_purchases(bank, shared, rules, "right_semi")
    return (
        filter_paid_expenses(shared)
        .select(
            "owner_id",
            "id",
            "date",
            "description",
            "category",
            "paid_share",
            "owed_share",
        )
        .distinct()
        .join(
            matched.selectExpr("owner_id", "shared_id AS id"),
            ["owner_id", "id"],
            "left_anti",
        )
    )

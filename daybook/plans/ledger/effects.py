"""Reports on how each reconciliation stage and the choice of share affect an owner's totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from daybook.functions.measures import sum_money
from daybook.plans.ledger.matching import (
    read_finance_tables,
    net_inflows,
    remove_settlements,
    substitute_shares,
    extract_transfers,
)
from daybook.plans.ledger.reconciliation import (
    STAGES,
    is_name_included,
    ledger_of,
    get_owed_shares,
)
from daybook.schemas import MONEY_TOTAL
from daybook.settings import LEDGER_RULES, REPORT_WINDOW, DateRange, LedgerRules


def _aggregate_stage_metrics(
    stage: str, amount_column: str = "amount", where: Column | None = None
) -> Column:
    row_count = count("*") if where is None else count_if(where)
    return struct(
        row_count.alias("rows"), sum_money(amount_column, where).alias("total")
    ).alias(stage)


def audit_stages(
    bank: DataFrame,
    shared: DataFrame,
    window: DateRange,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Compute each owner's row count and total amount per stage, including stages with no rows.

    Bank rows are not filtered by date until the last stage. Stages that differ only by a filter or
    an amount column are aggregated in the same pass.
    """
    transfers = extract_transfers(bank, rules)
    netted = net_inflows(bank, transfers, shared, rules)
    netted = remove_settlements(netted, transfers, shared, rules)
    bank_rows = substitute_shares(netted, shared, rules).withColumn(
        "from_bank", lit(True)
    )
    appended = bank_rows.unionByName(
        get_owed_shares(shared.filter(window.covers()), rules), allowMissingColumns=True
    )
    stage_metrics = [
        bank.groupBy("owner_id").agg(_aggregate_stage_metrics("input")),
        netted.groupBy("owner_id").agg(
            _aggregate_stage_metrics("settlements_removed", "bank_amount"),
            _aggregate_stage_metrics("inflows_netted"),
        ),
        appended.groupBy("owner_id").agg(
            _aggregate_stage_metrics("shares_substituted", where=col("from_bank")),
            _aggregate_stage_metrics("shares_appended"),
            _aggregate_stage_metrics("names_excluded", where=is_name_included(rules)),
            _aggregate_stage_metrics(
                "windowed", where=is_name_included(rules) & window.covers()
            ),
        ),
    ]
    owners = shared.select("owner_id").distinct()
    for metrics in stage_metrics:
        owners = owners.join(metrics, "owner_id", "full")
    stage_structs = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            coalesce(f"{stage}.rows", lit(0)).alias("row_count"),
            coalesce(f"{stage}.total", lit(0)).cast(MONEY_TOTAL).alias("amount_total"),
        )
        for stage_no, stage in enumerate(STAGES)
    ]
    return owners.select("owner_id", inline(array(*stage_structs)))


def stage_audit(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = REPORT_WINDOW,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Report each owner's row count and total amount after every reconciliation stage."""
    return audit_stages(*read_finance_tables(spark, data_dir), window, rules)


def ledger_share_comparison(
    spark: SparkSession, data_dir: str, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Compare monthly variable spending with group expenses at net balance versus owed share.

    The net balance is what the owner paid minus what they owe, so the two agree only when an
    expense is split in half.
    """
    return (
        ledger_of(spark, data_dir, rules=rules)
        .filter("is_variable")
        .groupBy("owner_id", "month")
        .agg(
            count("shared_id").alias("matched_rows"),
            sum_money().alias("net_basis"),
            sum_money("owed_amount").alias("owed_basis"),
        )
    )

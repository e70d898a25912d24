"""Spending reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    grouping,
    lag,
    lit,
    max_by,
)

from daybook.functions.dates import explode_periods
from daybook.functions.measures import sum_money, truncate_to_long
from daybook.operators.ranking import top_n_per_key
from daybook.operators.series import (
    days_since_previous,
    fill_calendar,
    date_ordered_window,
    label_streaks,
    running_total,
)
from daybook.plans.ledger.reconciliation import ledger_of
from daybook.schemas import BANK_TRANSACTIONS, MONEY_TOTAL
from daybook.settings import (
    AS_OF,
    LEDGER_RULES,
    REPORT_WEEKS,
    REPORT_WINDOW,
    DateRange,
    LedgerRules,
)
from daybook.sources.data_folder import DataFolder

_OWNER_KEY = ["owner_id"]

# Criteria for a monthly recurring charge: days between charges and minimum number of charges.
_MONTHLY_GAP_DAYS = (27, 33)
_MIN_CHARGES = 3


def _delta_from_weekly_average(week_spend: Column, quarter_spend: Column) -> Column:
    """Return a week's spend minus the weekly average of the quarter ending with that week."""
    return (week_spend - quarter_spend / REPORT_WEEKS).cast("decimal(28,4)")


def compute_trailing_spend(ledger: DataFrame, as_of: date) -> DataFrame:
    """Compute each owner's trailing-week restaurant and variable spend, with ``_delta`` columns."""
    in_week = DateRange.trailing(as_of, 1).covers()
    in_quarter = DateRange.trailing(as_of).covers()
    conditions = {
        "restaurant": col("category") == "restaurants",
        "variable": col("is_variable"),
    }
    agg_exprs = []
    for metric, condition in conditions.items():
        week_spend = sum_money(where=condition & in_week)
        quarter_spend = sum_money(where=condition & in_quarter)
        delta = _delta_from_weekly_average(week_spend, quarter_spend)
        agg_exprs += [
            week_spend.alias(f"{metric}_week"),
            delta.alias(f"{metric}_delta"),
        ]
    return ledger.groupBy("owner_id").agg(*agg_exprs)


def compute_daily_variable_spend(ledger: DataFrame) -> DataFrame:
    """Compute ``variable_spend`` for each owner and date that has a ledger row of any kind."""
    variable_spend = sum_money(where=col("is_variable"))
    return ledger.groupBy("owner_id", "date").agg(
        variable_spend.alias("variable_spend")
    )


def trailing_spend_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Compare trailing-week restaurant and variable spend with the twelve-week average."""
    return compute_trailing_spend(
        ledger_of(spark, data_dir, DateRange.trailing(as_of), rules), as_of
    )


def weekly_category_spend(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = REPORT_WINDOW,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Sum variable spend per owner, week and category, after reconciling shared expenses."""
    return (
        ledger_of(spark, data_dir, window, rules)
        .filter(col("is_variable") & col("category").isNotNull())
        .groupBy("owner_id", "week", "category")
        .agg(sum_money().alias("amount"))
    )


def recent_transactions(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = REPORT_WINDOW,
    rules: LedgerRules = LEDGER_RULES,
    count: int = 50,
) -> DataFrame:
    """Return each owner's latest ``count`` ledger rows, with amounts truncated to integers."""
    order_by = [desc("date"), "id", "amount", "category", "name", "account"]
    latest = top_n_per_key(
        ledger_of(spark, data_dir, window, rules), _OWNER_KEY, order_by, count
    )
    amount = truncate_to_long(col("amount")).alias("amount")
    return latest.select(
        "owner_id", "row_pos", "date", "name", "account", "category", amount
    )


def monthly_cash_flow(
    spark: SparkSession, data_dir: str, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Compute each owner's monthly income, housing costs, transfers, variable spend and savings."""
    category = col("category")
    savings = col("income") - col("housing") - col("variable_spend")
    return (
        ledger_of(spark, data_dir, rules=rules)
        .groupBy("owner_id", "month")
        .agg(
            sum_money(-col("amount"), category == "income").alias("income"),
            sum_money(where=category == "housing").alias("housing"),
            sum_money(where=category == "transfer").alias("transfers"),
            sum_money(where=col("is_variable")).alias("variable_spend"),
        )
        .withColumn("saved", savings.cast(MONEY_TOTAL))
        .withColumn(
            "saved_to_date",
            running_total("saved", _OWNER_KEY, "month").cast(MONEY_TOTAL),
        )
    )


def spend_period_rollup(
    spark: SparkSession, data_dir: str, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Roll up all owners' variable spend by week, month and quarter, per category and in total."""
    # Pre-aggregate days in the same week and month, since they map to the same period at any grain.
    segment_start = greatest("week", "month").alias("date")
    period_keys = ["grain", "period_start"]
    return (
        ledger_of(spark, data_dir, rules=rules)
        .filter("is_variable")
        .groupBy("owner_id", "category", segment_start)
        .agg(F.count("*").alias("rows"), sum_money().alias("amount"))
        .select("*", explode_periods("week", "month", "quarter"))
        .groupingSets(
            [[*period_keys, "category"], period_keys], *period_keys, "category"
        )
        .agg(
            (grouping("category") == 1).alias("is_total"),
            F.sum("rows").alias("row_count"),
            count_distinct("owner_id").alias("owners"),
            sum_money().alias("amount"),
        )
        .select(*period_keys, "is_total", "category", "row_count", "owners", "amount")
    )


def trailing_spend_history(
    spark: SparkSession, data_dir: str, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Compute trailing-week variable spend and its delta as of every day in each owner's history.

    With date gaps filled, a trailing sum is the difference of two running totals, which avoids
    re-aggregating overlapping window frames.
    """

    def trailing_sum(weeks: int) -> Column:
        prior_total = lag("to_date", 7 * weeks + 1, 0).over(
            date_ordered_window(_OWNER_KEY)
        )
        return (col("to_date") - prior_total).cast(MONEY_TOTAL)

    daily_spend = fill_calendar(
        compute_daily_variable_spend(ledger_of(spark, data_dir, rules=rules)),
        _OWNER_KEY,
    )
    cumulative_spend = running_total(
        coalesce("variable_spend", lit(0)), _OWNER_KEY
    ).cast(MONEY_TOTAL)
    return daily_spend.withColumn("to_date", cumulative_spend).select(
        "owner_id",
        "date",
        trailing_sum(1).alias("variable_week"),
        _delta_from_weekly_average(trailing_sum(1), trailing_sum(REPORT_WEEKS)).alias(
            "variable_delta"
        ),
    )


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions and bills: same-name monthly charges, each within 10% of the last."""
    payee_keys = ["owner_id", "name"]
    charges = (
        DataFolder(spark, data_dir)
        .read(BANK_TRANSACTIONS)
        .filter(col("name").isNotNull() & (col("amount") > 0))
        .groupBy(*payee_keys, "date")
        .agg(F.max("amount").alias("amount"))
    )
    previous_amount = lag("amount").over(date_ordered_window(payee_keys))
    within_tolerance = F.abs(col("amount") - previous_amount) * 10 <= previous_amount
    return (
        label_streaks(
            charges,
            payee_keys,
            days_since_previous(payee_keys).between(*_MONTHLY_GAP_DAYS)
            & within_tolerance,
        )
        .groupBy(*payee_keys, "first_date")
        .agg(
            F.max("date").alias("last_date"),
            F.count("*").alias("charges"),
            max_by("amount", "date").alias("last_amount"),
            sum_money().alias("total_amount"),
        )
        .filter(col("charges") >= _MIN_CHARGES)
    )

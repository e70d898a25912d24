"""Forecasts of each owner's weekly variable spending.

Weekly spending is a steady level plus rare large purchases, so the forecast is a trailing median.
The lookback, from four weeks to the full history, is shared by all owners and is selected by
backtesting on the last weeks before the forecast starts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    map_from_entries,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from daybook.functions.measures import sum_money
from daybook.plans.ledger.reconciliation import ledger_of
from daybook.schemas import MONEY_TOTAL
from daybook.settings import LEDGER_RULES, DateRange, LedgerRules
from daybook.sources.scratch import materialize

FIRST_WEEK = date(2023, 6, 5)
HORIZON_WEEKS = 4

# Candidate lookbacks in weeks; None means the full history.
_LOOKBACKS = (None, 52, 26, 13, 8, 4)


def _build_weekly_histories(ledger: DataFrame, first_week: date) -> DataFrame:
    """Return each owner's earliest week (``began``) and a map of week to spending (``spent``).

    Weeks are offsets from ``first_week``. The map has at most one entry per week, regardless of
    transaction volume.
    """
    week = col("week_no")
    spend_by_week = map_from_entries(collect_list(struct(week, "amount")))
    return (
        ledger.withColumn(
            "week_no", (datediff("week", lit(first_week)) / 7).cast("int")
        )
        .groupBy("owner_id", "week_no")
        .agg(sum_money(where=col("is_variable")).alias("amount"))
        .groupBy("owner_id")
        .agg(F.min(week).alias("began"), spend_by_week.alias("spent"))
        .filter(col("began") < 0)
    )


def _get_week_spend(week: Column) -> Column:
    return coalesce(try_element_at("spent", week), lit(0)).cast(MONEY_TOTAL)


def _trailing_median(cutoff_week: int, lookback: int | None) -> Column:
    """Return median spending over up to ``lookback`` weeks of history before ``cutoff_week``."""
    start_week = (
        greatest("began", lit(cutoff_week - lookback)) if lookback else col("began")
    )
    weeks = sequence(start_week, lit(cutoff_week - 1))
    amounts = sort_array(
        transform(weeks, lambda week: _get_week_spend(week).cast("double"))
    )
    count = size(weeks)
    return (amounts[shiftright(count - 1, 1)] + amounts[shiftright(count, 1)]) / 2


def _select_best_lookback(histories: DataFrame, horizon: int) -> int | None:
    """Return the lookback with the lowest backtest error.

    Errors are log-scaled so that no high-spending owner dominates the result.
    """
    forecasts = {
        f"level_{lookback}": _trailing_median(-horizon, lookback)
        for lookback in _LOOKBACKS
    }
    backtest = (
        histories.filter(col("began") < -horizon)
        .withColumns(forecasts)
        .withColumn("week_no", explode(sequence(lit(-horizon), lit(-1))))
    )
    actual = _get_week_spend(col("week_no")).cast("double")
    errors = backtest.agg(
        *(avg(log1p(F.abs(col(name) - actual))) for name in forecasts)
    ).first()
    return min(zip(_LOOKBACKS, errors), key=lambda result: result[1] or 0.0)[0]


def forecast_spending(
    ledger: DataFrame, first_week: date, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast ``horizon`` weeks starting at ``first_week`` (a Monday), using only earlier rows.

    For evaluation, ``actual`` holds the observed spending and ``naive`` is a baseline that repeats
    the last week before the forecast.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"weeks start on Monday, and {first_week} is not one")
    histories = materialize(_build_weekly_histories(ledger, first_week))
    return (
        histories.withColumn(
            "forecast", _trailing_median(0, _select_best_lookback(histories, horizon))
        )
        .withColumn("week_no", explode(sequence(lit(0), lit(horizon - 1))))
        .select(
            "owner_id",
            date_add(lit(first_week), col("week_no") * 7).alias("week"),
            _get_week_spend(col("week_no")).alias("actual"),
            _get_week_spend(lit(-1)).alias("naive"),
            "forecast",
        )
    )


def weekly_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = FIRST_WEEK,
    rules: LedgerRules = LEDGER_RULES,
) -> DataFrame:
    """Forecast four weeks of each owner's variable spending from their reconciled history."""
    date_range = DateRange(end=first_week + timedelta(weeks=HORIZON_WEEKS))
    return forecast_spending(ledger_of(spark, data_dir, date_range, rules), first_week)

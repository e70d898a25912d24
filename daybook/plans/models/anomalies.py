"""Anomaly detection for ledger transactions, using per-owner baselines.

Baselines are fitted on the ledger before the window, separately for outflows and inflows. Each
transaction gets three surprisal values on a negative log-likelihood scale, and its score is the
maximum of them:

- amount: deviation from what the owner usually pays or receives in that category;
- merchant: a new payee, if the owner rarely has new payees or rarely uses that category;
- timing: a daily transaction count far above the owner's average for that weekday.

Baselines are shrunk toward a population prior, whose weight falls as the owner's history grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    struct,
    var_pop,
    weekday,
    when,
    zeroifnull,
)

from daybook.functions.conditions import first_matching_name
from daybook.operators.lookup import join_lookup, salted_join
from daybook.plans.ledger.reconciliation import ledger_of
from daybook.plans.models.merchants import normalize_payee
from daybook.settings import LEDGER_RULES, REPORT_WINDOW, DateRange, LedgerRules
from daybook.sources.scratch import materialize

# An amount reaches this score at about 3.5 standard deviations.
ANOMALY_THRESHOLD = 6.0

# Variance floor, so that even a fixed bill can vary by about 10%.
_MIN_LOG_VARIANCE = 0.01
# A category with at least this share of an owner's transactions gets no rarity penalty.
_BASELINE_SHARE = 0.25
# Smoothing pseudocount for unseen values.
_PRIOR_COUNT = 0.05

_TRANSACTION_COLUMNS = [
    "owner_id",
    "id",
    "date",
    "name",
    "category",
    "account",
    "amount",
]
_OWNER_DIRECTION_KEY = ["owner_id", "is_inflow"]
_KIND_KEY = ["is_inflow", "kind"]


def _log_amount_stats() -> Column:
    """Aggregate the count, mean and variance of the log amounts into a struct."""
    moments = {"n": F.count("size"), "mean": avg("size"), "variance": var_pop("size")}
    return struct(*(value.alias(name) for name, value in moments.items()))


def _shrink_toward_prior(prior: Column, observed: Column) -> Column:
    """Shrink the ``observed`` mean and variance toward ``prior``, weighted as one observation."""
    weight = coalesce(observed["n"], lit(0))

    def shrink(moment: str) -> Column:
        return (zeroifnull(weight * observed[moment]) + prior[moment]) / (weight + 1)

    return struct(shrink("mean").alias("mean"), shrink("variance").alias("variance"))


def _with_population_baselines(
    df: DataFrame, history: DataFrame, owner_stats: DataFrame
) -> DataFrame:
    global_stats = history.agg(_log_amount_stats()).first()[0]
    global_prior = struct(
        *(lit(global_stats[m]).cast("double").alias(m) for m in ("mean", "variance"))
    )
    category_stats = history.groupBy(_KIND_KEY).agg(
        F.count("*").alias("common_of_kind"), _log_amount_stats().alias("common_spread")
    )
    weekday_counts = (F.sum(col("on_weekday")[day]) + _PRIOR_COUNT for day in range(7))
    direction_stats = owner_stats.groupBy("is_inflow").agg(
        F.sum("own_rows").alias("common_rows"),
        array(*(count / F.sum("weeks") for count in weekday_counts)).alias(
            "common_rates"
        ),
    )
    df = join_lookup(
        join_lookup(df, category_stats, _KIND_KEY, ["id"]),
        direction_stats,
        ["is_inflow"],
        ["id"],
    )
    return df.withColumn(
        "common_spread", _shrink_toward_prior(global_prior, col("common_spread"))
    )


def _with_baselines(recent: DataFrame, history: DataFrame) -> DataFrame:
    payee_counts = history.dropna(subset="payee").groupBy(
        *_OWNER_DIRECTION_KEY, "payee"
    )
    payee_counts = payee_counts.agg(F.count("*").alias("visits"))
    # Smoothed Good-Turing estimate of the probability of a new payee, from payees seen only once.
    novelty = (count_if(col("visits") == 1) + 1) / (F.sum("visits") + 2)
    owner_stats = history.groupBy(_OWNER_DIRECTION_KEY).agg(
        F.count("*").alias("own_rows"),
        (datediff(F.max("date"), F.min("date")) / 7 + 1).alias("weeks"),
        array(*(count_if(weekday("date") == day) for day in range(7))).alias(
            "on_weekday"
        ),
    )
    novelty_rates = payee_counts.groupBy(_OWNER_DIRECTION_KEY).agg(
        novelty.alias("novelty")
    )
    category_stats = history.groupBy(*_OWNER_DIRECTION_KEY, "kind").agg(
        F.count("*").alias("of_kind"), _log_amount_stats().alias("own_spread")
    )
    daily_counts = recent.groupBy(*_OWNER_DIRECTION_KEY, "date").agg(
        count_distinct("id").alias("that_day")
    )
    df = salted_join(
        recent,
        owner_stats.join(novelty_rates, _OWNER_DIRECTION_KEY, "left"),
        _OWNER_DIRECTION_KEY,
        ["id"],
    )
    for lookup, key in (
        (category_stats, "kind"),
        (payee_counts, "payee"),
        (daily_counts, "date"),
    ):
        df = salted_join(df, lookup, [*_OWNER_DIRECTION_KEY, key], ["id"], salts=1)
    return _with_population_baselines(df, history, owner_stats)


def _compute_surprisals() -> dict[str, Column]:
    amount_stats = _shrink_toward_prior(col("common_spread"), col("own_spread"))
    # Inflate the variance for small samples, approximating a t-distribution.
    inflation_factor = 1 + 4 / (zeroifnull("own_spread.n") + 4)
    variance = (amount_stats["variance"] + _MIN_LOG_VARIANCE) * inflation_factor
    population_share = (zeroifnull("common_of_kind") + _PRIOR_COUNT) / col(
        "common_rows"
    )
    category_share = (zeroifnull("of_kind") + population_share) / (
        zeroifnull("own_rows") + 1
    )
    category_weight = least(category_share / _BASELINE_SHARE, lit(1.0))
    new_payee_prob = coalesce("novelty", lit(1.0)) * category_weight
    owner_count, prior_rate = (
        get(column, weekday("date")) for column in ("on_weekday", "common_rates")
    )
    observed = col("that_day")
    expected = (zeroifnull(owner_count) + prior_rate) / (zeroifnull("weeks") + 1)
    return {
        "amount": F.pow(col("size") - amount_stats["mean"], 2) / (2 * variance),
        "merchant": when(
            col("payee").isNotNull() & isnull("visits"), -log(new_payee_prob)
        ),
        # Poisson log-likelihood ratio, for days with more than twice the expected count.
        "timing": when(
            observed > 2 * expected,
            observed * log(observed / expected) - (observed - expected),
        ),
    }


def score_rows(ledger: DataFrame, window: DateRange) -> DataFrame:
    """Return each row in ``window`` with its surprisals, anomaly ``score`` and main ``reason``.

    A zero amount is treated as an outflow and always has zero amount surprisal.
    """
    if window.start is None:
        raise ValueError(
            "the window needs a start, since habits are learned from what came before"
        )
    features = {
        "is_inflow": zeroifnull("amount") < 0,
        "size": log(F.abs("amount")),
        "kind": coalesce("category", lit("")),
        "payee": normalize_payee(col("name")),
    }
    transactions = materialize(
        ledger.select(_TRANSACTION_COLUMNS).withColumns(features)
    )
    history = transactions.filter(col("date") < window.start)

    surprisals = {
        name: greatest(value, lit(0.0)) for name, value in _compute_surprisals().items()
    }
    scored = _with_baselines(transactions.filter(window.covers()), history).select(
        *_TRANSACTION_COLUMNS,
        *(value.alias(f"{name}_surprise") for name, value in surprisals.items()),
    )
    components = {name: col(f"{name}_surprise") for name in surprisals}
    score = greatest(*components.values())
    reason = first_matching_name(
        **{name: value == score for name, value in components.items()}
    )
    return scored.withColumns({"score": score, "reason": reason})


def unusual_transactions(
    spark: SparkSession,
    data_dir: str,
    window: DateRange = REPORT_WINDOW,
    rules: LedgerRules = LEDGER_RULES,
    min_score: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return ledger rows in ``window`` with an unusual amount, merchant or timing for the owner."""
    ledger = ledger_of(spark, data_dir, DateRange(end=window.end), rules)
    return score_rows(ledger, window).filter(col("score") >= min_score)

"""Probabilistic record linkage between bank transactions and shared expenses.

There are no labelled pairs, so the model uses decoys as negative samples: the same expenses shifted
by six weeks, where they can only match by chance. Each pair has a comparison pattern (date lag,
amount gap, category agreement and payee type). A pattern's excess frequency among real expenses is
attributed to true matches. Its ``evidence`` is the ratio of that excess to its decoy frequency.

Chance matches grow with an owner's purchase rate, so the evidence is divided by that rate.
An expense is paid at most once, so probabilities are normalised across its candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    try_divide,
)

from daybook.functions.conditions import first_matching_name, is_not_true
from daybook.functions.measures import total
from daybook.functions.text import starts_with_ignore_case
from daybook.operators.band_join import MatchCondition, JoinSide, band_join
from daybook.operators.lookup import salted_join
from daybook.plans.ledger.matching import (
    read_finance_tables,
    filter_paid_expenses,
    build_shared_join_side,
)
from daybook.schemas import MONEY
from daybook.settings import LEDGER_RULES, MatchTolerance, LedgerRules
from daybook.sources.scratch import materialize


@dataclass(frozen=True)
class SearchBands:
    """Amount and date tolerances for candidate matches of card payments and paper checks.

    The defaults are much wider than the ledger's tolerances, and are widened further if needed to
    cover them.
    """

    card: MatchTolerance = MatchTolerance(Decimal(20), -4, 4)
    check: MatchTolerance = MatchTolerance(Decimal(20), -20, 20)

    def covering(self, rules: LedgerRules) -> SearchBands:
        """Return these bands widened to include every pair that the ledger rules match."""
        card = MatchTolerance.around(
            [self.card, rules.same_category, rules.marketplace]
        )
        return SearchBands(card, MatchTolerance.around([self.check, rules.check, card]))

    def decoy_shifts(self) -> tuple[int, int]:
        """Return the backward and forward decoy offsets in days.

        Offsets exceed the band width and are whole weeks, to preserve the weekday.
        """
        days = 7 * ((self.check.max_lag - self.check.min_lag) // 7 + 1)
        return -days, days


# Inclusive upper bin edges for date lags (in days) and amount gaps.
_LAG_BIN_EDGES = (-5, -3, -2, -1, 0, 1, 2, 4)
_GAP_BIN_EDGES = (-10, -5.01, -1, -0.01, 0, 1, 5, 10)
_PATTERN_COLUMNS = ["lag_class", "gap_class", "categories", "payee_kind"]

# A prior of this many days at one purchase per day smooths the rate for short histories.
_PRIOR_DAYS = 30
# Smoothing pseudocount for patterns that never occur among decoys.
_PRIOR_DECOYS = 0.5
# Floor on the unmatched share: some expenses are paid in cash or from an unknown account.
_MIN_UNMATCHED_SHARE = 0.02


def _bucketize(value: Column, upper_edges: Sequence[float]) -> Column:
    return sum((value > edge).cast("int") for edge in upper_edges)


def _generate_candidate_pairs(
    purchases: DataFrame, expenses: DataFrame, rules: LedgerRules, search: SearchBands
) -> DataFrame:
    """Return all purchase-expense pairs within the search bands, with their comparison patterns."""
    name = col("name")
    same_category = col("category") == col("shared_category")
    is_check = name == rules.check_name
    conditions = [
        MatchCondition(search.check, is_check),
        MatchCondition(search.card, lit(True)),
    ]
    pairs = band_join(
        JoinSide(purchases),
        build_shared_join_side(expenses, "paid_share"),
        ["owner_id"],
        conditions,
    )

    lag = datediff("date", "shared_date")
    gap = col("amount") - col("paid_share")
    payee_kind = first_matching_name(
        check=is_check,
        marketplace=starts_with_ignore_case(name, rules.marketplace_prefix),
        other=lit(True),
    )
    return pairs.withColumns(
        {
            "day_lag": lag,
            "amount_gap": gap.cast(MONEY),
            "lag_class": _bucketize(lag, _LAG_BIN_EDGES),
            "gap_class": _bucketize(gap.cast("double"), _GAP_BIN_EDGES),
            "categories": first_matching_name(
                same=same_category, different=~same_category, unknown=lit(True)
            ),
            "payee_kind": payee_kind,
        }
    )


def _get_expenses_with_purchase_rate(
    purchases: DataFrame, shared: DataFrame
) -> DataFrame:
    """Return deduplicated paid expenses with the owner's purchases per day as ``pace``."""
    days = datediff(F.max("date"), F.min("date")) + 1
    purchase_rate = (count("*") + _PRIOR_DAYS) / (days + _PRIOR_DAYS)
    owner_rates = purchases.groupBy("owner_id").agg(purchase_rate.alias("pace"))
    paid_expenses = filter_paid_expenses(shared).select(
        "owner_id", "id", "date", "category", "paid_share"
    )
    return salted_join(
        paid_expenses.distinct(), owner_rates, ["owner_id"], ["id"], "inner"
    )


def _count_patterns(
    purchases: DataFrame, expenses: DataFrame, rules: LedgerRules, search: SearchBands
) -> DataFrame:
    """Return the real pair count and the mean decoy pair count per expense and pattern."""
    shifts = search.decoy_shifts()
    shifted = expenses.withColumn("shift", explode(lit([0, *shifts])))
    shifted = shifted.withColumn("date", date_add("date", col("shift")))
    is_real = col("shift") == 0
    mean_decoy_count = count_if(~is_real) / len(shifts)
    return (
        _generate_candidate_pairs(purchases, shifted, rules, search)
        .groupBy("owner_id", "shared_id", "pace", *_PATTERN_COLUMNS)
        .agg(count_if(is_real).alias("real"), mean_decoy_count.alias("decoys"))
    )


def _learn_patterns(counts: DataFrame, expenses: DataFrame) -> DataFrame:
    """Estimate each pattern's ``match_share`` and ``evidence``.

    ``match_share`` is the fraction of expenses whose true match has the pattern. Pairs are weighted
    by inverse purchase rate, so that no high-volume owner dominates the estimates.
    """
    weight = 1 / col("pace")
    expense_count, total_weight = expenses.agg(count("*"), total(weight)).first()
    weighted_decoys = F.sum(weight * col("decoys"))
    match_share = try_divide(
        F.sum(weight * col("real")) - weighted_decoys, lit(total_weight)
    )
    evidence = (
        greatest(match_share, lit(0.0))
        * expense_count
        / (weighted_decoys + _PRIOR_DECOYS)
    )
    return counts.groupBy(_PATTERN_COLUMNS).agg(
        match_share.alias("match_share"), evidence.alias("evidence")
    )


def score_matches(
    bank: DataFrame,
    shared: DataFrame,
    rules: LedgerRules,
    search: SearchBands = SearchBands(),
) -> DataFrame:
    """Compute ``match_probability`` for each purchase and paid expense pair within the bands.

    Pairs are generated twice, to fit and to score. The first pass aggregates them immediately and
    the second leaves them in their partitions, so candidate pairs are never shuffled.
    """
    search = search.covering(rules)
    is_purchase = (col("amount") > 0) & is_not_true(col("name") == rules.transfer_name)
    # Deduplicate, or identical rows would compete as candidates and split the match probability.
    purchases = materialize(bank.filter(is_purchase).drop("merchant_name").distinct())
    expenses = materialize(_get_expenses_with_purchase_rate(purchases, shared))
    counts = materialize(_count_patterns(purchases, expenses, rules, search))
    patterns = materialize(_learn_patterns(counts, expenses))
    unmatched_share = max(
        1 - patterns.agg(total("match_share")).first()[0], _MIN_UNMATCHED_SHARE
    )

    def with_odds(df: DataFrame) -> DataFrame:
        # Safe to broadcast: there are at most 729 patterns, regardless of input size.
        joined = df.join(broadcast(patterns), _PATTERN_COLUMNS)
        return joined.withColumn("odds", col("evidence") / col("pace"))

    total_odds = (F.sum(col("odds") * col("real")) + unmatched_share).alias("all_odds")
    odds_by_expense = (
        with_odds(counts)
        .groupBy("owner_id", col("shared_id").alias("id"))
        .agg(total_odds)
    )
    expenses_with_odds = expenses.join(odds_by_expense, ["owner_id", "id"])
    pairs = with_odds(
        _generate_candidate_pairs(purchases, expenses_with_odds, rules, search)
    )
    probability = col("odds") / col("all_odds")
    output_cols = [
        "owner_id",
        "account",
        "id",
        "date",
        "shared_id",
        "amount_gap",
        "day_lag",
    ]
    return pairs.select(
        *output_cols,
        probability.alias("match_probability"),
        (probability > 0.5).alias("is_match"),
    )


def learned_match_scores(
    spark: SparkSession,
    data_dir: str,
    rules: LedgerRules = LEDGER_RULES,
    search: SearchBands = SearchBands(),
) -> DataFrame:
    """Score candidate pairs of purchases and shared expenses by match probability."""
    return score_matches(*read_finance_tables(spark, data_dir), rules, search)

"""Band join and nearest join results match a brute-force comparison of all row pairs."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from daybook.operators.band_join import MatchCondition, JoinSide, band_join
from daybook.operators.nearest import nearest_join
from daybook.schemas import MONEY, Table
from daybook.settings import MatchTolerance
from tests.support.compare import assert_rows
from tests.support.tables import make_df

SIDE = Table(
    "side", {"key": "int", "id": "int", "date": "date", "amount": MONEY, "tag": "int"}
)
MAX_AMOUNT = Decimal("9" * 16 + ".99")

tolerances = st.builds(
    lambda amount, min_lag, span_days: MatchTolerance(
        amount, min_lag, min_lag + span_days
    ),
    st.sampled_from([Decimal(5), Decimal(0), Decimal("0.25"), Decimal(1000)]),
    st.integers(-4, 2),
    st.integers(0, 8),
)


def generate_random_rows(rng):
    """Generate random rows, including nulls and duplicates.

    Dates cluster around the epoch and amounts around zero, where bucket indexes change sign.
    """
    amounts = [
        *(Decimal(n) / 4 for n in range(-30, 30, 5)),
        Decimal(40),
        MAX_AMOUNT,
        -MAX_AMOUNT,
        None,
    ]
    rows = [
        {
            "key": rng.choice([1, 1, 2, None]),
            "id": row_id,
            "date": date(1970, 1, 1) + timedelta(rng.randint(-12, 12)),
            "amount": rng.choice(amounts),
            "tag": rng.choice([0, 1, 2, None]),
        }
        for row_id in range(120)
    ]
    return rows + rows[:10]


def make_join_sides(spark, left_rows, right_rows):
    right_df = make_df(spark, SIDE, right_rows).toDF(
        "key", "r_id", "r_date", "r_amount", "r_tag"
    )
    return JoinSide(make_df(spark, SIDE, left_rows)), JoinSide(
        right_df, "r_date", "r_amount"
    )


def within(tolerance, a, b):
    if None in (a["key"], a["amount"], b["amount"]) or a["key"] != b["key"]:
        return False
    lag = (a["date"] - b["date"]).days
    return (
        tolerance.min_lag <= lag <= tolerance.max_lag
        and abs(a["amount"] - b["amount"]) <= tolerance.amount
    )


@given(st.randoms(use_true_random=True), tolerances, tolerances, tolerances)
def test_band_join_returns_each_pair_once_when_conditions_overlap(
    spark, rng, tolerance_1, tolerance_2, tolerance_3
):
    left_rows = generate_random_rows(rng)
    right_rows = generate_random_rows(rng)
    conditions = [
        MatchCondition(tolerance_1, col("tag") == 0),
        MatchCondition(tolerance_2, col("id") < 60),
        MatchCondition(tolerance_3, col("id") > 20, equal=(("tag", "r_tag"),)),
    ]

    def matches(a, b):
        same_tag = a["tag"] is not None and a["tag"] == b["tag"]
        return (
            (a["tag"] == 0 and within(tolerance_1, a, b))
            or (a["id"] < 60 and within(tolerance_2, a, b))
            or (a["id"] > 20 and same_tag and within(tolerance_3, a, b))
        )

    def run_join(how, *columns):
        return band_join(
            *make_join_sides(spark, left_rows, right_rows), ["key"], conditions, how
        ).select(*columns)

    expected_pairs = [
        (a["id"], b["id"]) for a in left_rows for b in right_rows if matches(a, b)
    ]
    matched_ids = {left_id for left_id, _ in expected_pairs}
    unmatched_ids = [a["id"] for a in left_rows if a["id"] not in matched_ids]
    assert_rows(run_join("inner", "id", "r_id"), expected_pairs)
    assert_rows(
        run_join("left", "id", "r_id"),
        expected_pairs + [(left_id, None) for left_id in unmatched_ids],
    )
    assert_rows(run_join("left_anti", "id"), zip(unmatched_ids))
    assert_rows(
        run_join("left_semi", "id"),
        [(a["id"],) for a in left_rows if a["id"] in matched_ids],
    )


@given(st.randoms(use_true_random=True), tolerances)
def test_nearest_join_prefers_closest_amount_then_latest_date_then_lowest_id(
    spark, rng, tolerance
):
    left_rows = generate_random_rows(rng)
    right_rows = generate_random_rows(rng)

    def find_nearest(a):
        candidates = [
            (
                abs(a["amount"] - b["amount"]),
                a["date"] - b["date"],
                b["id"],
                b["amount"],
            )
            for b in right_rows
            if within(tolerance, a, b)
        ]
        return min(candidates)[2:] if candidates else (None, None)

    result_df = nearest_join(
        *make_join_sides(spark, left_rows, right_rows), ["key"], tolerance, "r_id"
    )
    assert_rows(
        result_df.select("id", "r_id", "r_amount"),
        [(a["id"], *find_nearest(a)) for a in left_rows],
    )


def test_band_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        band_join(
            *make_join_sides(spark, [], []),
            ["key"],
            [MatchCondition(MatchTolerance(Decimal(1), 0, 1), lit(True))],
            "full",
        )


def test_match_tolerance_rejects_empty_lag_range():
    with pytest.raises(ValueError, match="nothing"):
        MatchTolerance(Decimal(1), 2, 1)

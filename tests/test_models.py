"""Tests for the ML jobs: accuracy on held-out data and absence of data leakage."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_sub, lit, when

from daybook import equivalent_sql
from daybook.plans.ledger.matching import match_purchases, read_finance_tables
from daybook.plans.ledger.reconciliation import ledger_of
from daybook.plans.models.anomalies import unusual_transactions
from daybook.plans.models.category_prediction import learned_transaction_category
from daybook.plans.models.forecast import (
    FIRST_WEEK,
    forecast_spending,
    weekly_spend_forecast,
)
from daybook.plans.models.match_scores import learned_match_scores
from daybook.plans.models.merchants import merchant_name_groups, suggested_name_rules
from daybook.plans.models.resting_rate import fit_within_owners, resting_rate_model
from daybook.plans.models.segments import owner_spend_segments
from daybook.plans.models.ski_detection import learned_ski_detection
from tests.support import tables as t
from tests.support.compare import assert_rows, collect_rows, run_sql, sample_dir


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request):
    return sample_dir(request.param)


def test_groups_name_variants_and_separates_similarly_named_merchants(spark, data_dir):
    groups = [
        [
            "Hollow Oak Pantry",
            " hollow oak pantry ",
            "HOLLOW OAK PANTRY #12*7D2104",
            "PAY*HOLLOW OAK PAN",
        ],
        ["Hollow", "HOLLOW*AB12CD", "QR* Hollow"],
        ["Hollow Oak Cinema"],
        ["Pantry and Deli", "PANTRY & DELI #2"],
        [
            "Northern Lakes Outdoor Equipment Rental",
            "PAY* NORTHERN LAKES OUTDOOR EQUIP",
        ],
        ["Straße Café", "STRASSE CAFÉ #3"],
        ["", " "],
    ]
    names = [name for group in groups for name in group]
    t.write_tables(
        data_dir, bank_transactions=[t.bank("x", "07-01", 1, n) for n in [*names, None]]
    )
    expected = [(name, 1, min(group)) for group in groups for name in group]
    assert_rows(merchant_name_groups(spark, data_dir), expected)


def test_merchant_groups_match_held_out_merchant_names(spark, sample):
    sql = """SELECT name, first(merchant ORDER BY n DESC, merchant) AS merchant
             FROM (SELECT name, lower(merchant_name) AS merchant, count(*) AS n
                   FROM bank_transactions WHERE merchant_name IS NOT NULL GROUP BY ALL)
             GROUP BY name"""
    names_pdf = (
        merchant_name_groups(spark, sample)
        .toPandas()
        .merge(run_sql(sql, sample).to_pandas())
    )
    proportions = names_pdf.value_counts(["group_name", "merchant"], normalize=True)
    assert proportions.groupby("group_name").max().sum() >= 0.95
    assert proportions.groupby("merchant").max().sum() >= 0.90


def test_rule_suggestion_requires_dominant_category_and_no_existing_rule(
    spark, data_dir
):
    category_counts = {
        ("Deli", "grocery"): 9,
        ("DELI #1", "general"): 1,
        ("Rare", "grocery"): 4,
    }
    category_counts |= {("Split", "grocery"): 6, ("Split", "general"): 5}
    uncategorized_names = [
        "PAY* Deli",
        "PAY* Deli",
        "deli",
        "Rare",
        "Split",
        "Unknown",
        None,
    ]
    rows = [key for key, count in category_counts.items() for _ in range(count)]
    t.write_tables(
        data_dir,
        bank_transactions=[
            t.bank("x", "07-01", 1, *row)
            for row in (*rows, *((name, None) for name in uncategorized_names))
        ],
        category_rules=[t.make_rule(1, "name", "deli", "general")],
    )
    suggestion = ("PAY* Deli", "DELI #1", 2, "grocery", 9, 0.9)
    assert_rows(suggested_name_rules(spark, data_dir), [suggestion])


def test_category_prediction_accuracy_on_held_out_data(spark, sample):
    predictions_pdf = learned_transaction_category(spark, sample).toPandas()
    sql = "SELECT count(*) FROM bank_transactions WHERE category IS NULL OR date >= '2023-06-01'"
    assert [(len(predictions_pdf),)] == collect_rows(run_sql(sql, sample))
    assert predictions_pdf.confidence.between(0, 1).all()
    labeled_pdf = predictions_pdf.dropna(subset="category")
    assert (labeled_pdf.category == labeled_pdf.predicted_category).mean() >= 0.85


def test_predicts_only_training_categories_even_for_null_or_unseen_inputs(
    spark, data_dir
):
    train_rows = [
        t.bank("old", "01-01", 5, "Cafe", "restaurants"),
        t.bank("old", "01-01", -9, "Pay", ""),
    ]
    test_rows = [
        t.bank("seen", "07-01", 5, "CAFE #2", "secret"),
        t.bank("blank", "07-01", None, None, None),
    ]
    t.write_tables(data_dir, bank_transactions=train_rows + test_rows * 5)
    predictions = dict(
        collect_rows(
            learned_transaction_category(spark, data_dir), "id", "predicted_category"
        )
    )
    assert predictions["seen"] == "restaurants"
    assert predictions["blank"] in ("restaurants", "")


@pytest.mark.parametrize(("category", "confidence"), [(None, None), ("general", 1.0)])
def test_category_prediction_with_fewer_than_two_classes(
    spark, data_dir, category, confidence
):
    rows = [t.bank("a", "01-01", 5, category=category), t.bank("b", "07-01", 5)]
    t.write_tables(data_dir, bank_transactions=rows)
    predictions_df = learned_transaction_category(spark, data_dir).where("id = 'b'")
    assert_rows(
        predictions_df.select("predicted_category", "confidence"),
        [(category, confidence)],
    )


def test_ski_detection_recall_and_precision_on_held_out_data(spark, sample):
    predictions_pdf = learned_ski_detection(spark, sample).toPandas()
    assert predictions_pdf.ski_score.between(0, 1).all()
    labeled_pdf = predictions_pdf.dropna(subset="is_ski").astype({"is_ski": bool})
    assert labeled_pdf[labeled_pdf.is_ski].predicted_ski.mean() >= 0.85
    assert labeled_pdf[labeled_pdf.predicted_ski].is_ski.mean() >= 0.85


@pytest.mark.parametrize(
    ("trained_on", "score"), [("Snowboard", 1.0), ("Run", 0.0), (None, 0.0)]
)
def test_ski_detection_with_missing_features_and_fewer_than_two_classes(
    spark, data_dir, trained_on, score
):
    edge_values = {"max_speed": float("inf"), "average_speed": 0.0, "elapsed_time": 0}
    rows = [
        t.make_activity(1, "01-01", trained_on, t.NAN),
        t.make_activity(2, "01-01", "Workout", **edge_values),
    ]
    t.write_tables(data_dir, activities=rows)
    predictions_df = learned_ski_detection(spark, data_dir).where("id = 2")
    assert_rows(predictions_df.select("is_ski", "ski_score"), [(None, score)])


def test_forecast_outperforms_naive_baseline(spark, sample):
    pdf = (
        weekly_spend_forecast(spark, sample)
        .toPandas()
        .astype({"actual": float, "naive": float})
    )
    assert (pdf.forecast - pdf.actual).abs().median() < (
        pdf.naive - pdf.actual
    ).abs().median()


def test_forecast_uses_full_history_when_most_accurate(spark):
    ledger_df = spark.range(1, 200).select(
        lit(1).alias("owner_id"),
        date_sub(lit(FIRST_WEEK), 7 * col("id").cast("int")).alias("week"),
        when(col("id").between(5, 70), 900).otherwise(10).alias("amount"),
        lit(True).alias("is_variable"),
    )
    assert_rows(
        forecast_spending(ledger_df, FIRST_WEEK).select("forecast").distinct(),
        [(10.0,)],
    )


def test_forecast_reports_exact_weekly_actuals_without_leakage(spark, hostile_dir):
    sql = f"""WITH ledger AS ({equivalent_sql.load("ledger_of_all_dates")}),
              weeks AS (SELECT DISTINCT owner_id,
                               DATE '2023-06-05' + unnest([0, 7, 14, 21]) AS start
                        FROM ledger WHERE date < '2023-06-05')
              SELECT owner_id, start,
                     coalesce(sum(amount) FILTER (is_variable AND week = start), 0) AS actual,
                     coalesce(sum(amount) FILTER (is_variable AND week = '2023-05-29'), 0) AS naive
              FROM weeks JOIN ledger USING (owner_id) GROUP BY ALL"""
    forecast_df = weekly_spend_forecast(spark, hostile_dir)
    assert_rows(forecast_df.drop("forecast"), collect_rows(run_sql(sql, hostile_dir)))
    assert np.isfinite(forecast_df.toPandas().forecast).all()

    history_df = ledger_of(spark, hostile_dir).where(col("date") < FIRST_WEEK)
    assert_rows(
        forecast_spending(history_df, FIRST_WEEK).drop("actual"),
        collect_rows(forecast_df.drop("actual")),
    )


def test_resting_rate_model_matches_ols_with_owner_fixed_effects(spark, any_dir):
    sql = f"""SELECT owner_id, rate, hours,
                     coalesce((SELECT sum(moving_time) / 3600 FROM activities a
                               WHERE a.owner_id = h.owner_id AND a.date = h.date - 1), 0) AS effort
              FROM (SELECT owner_id, date, avg(resting_heart_rate) AS rate FROM heart_days
                    WHERE NOT isnan(resting_heart_rate) GROUP BY ALL) h
              JOIN ({equivalent_sql.load("nightly_hours")}) USING (owner_id, date)"""
    daily_pdf = run_sql(sql, any_dir).to_pandas()
    design_matrix = np.hstack(
        [
            daily_pdf[["hours", "effort"]],
            pd.get_dummies(daily_pdf.owner_id, dtype=float),
        ]
    )
    coefficients, residual_ss, *_ = np.linalg.lstsq(design_matrix, daily_pdf.rate)
    within_ss = (
        (daily_pdf.rate - daily_pdf.groupby("owner_id").rate.transform("mean")) ** 2
    ).sum()
    expected = (
        len(daily_pdf),
        daily_pdf.owner_id.nunique(),
        *coefficients[:2],
        1 - residual_ss[0] / within_ss,
    )
    assert_rows(resting_rate_model(spark, any_dir), [expected])


@pytest.mark.parametrize(
    ("sleep", "exercise", "rate"),
    [
        ("id / 7", "0.0D", "id"),
        ("id / 7", "id / 3 + id % 2", "id % 5"),
        ("id", "id % 3", "60.1 + id % 2"),
    ],
    ids=["no exercise", "collinear", "constant rates"],
)
def test_degenerate_fit_returns_nulls(spark, sleep, exercise, rate):
    daily_df = spark.range(50).selectExpr("id % 2", sleep, exercise, rate)
    fit_df = fit_within_owners(daily_df.toDF("owner_id", "sleep", "exercise", "rate"))
    assert_rows(fit_df, [(50, 2, None, None, None)])


def test_segments_are_compact_and_owners_are_assigned_to_nearest_centroid(
    spark, sample
):
    owners_pdf = owner_spend_segments(spark, sample).toPandas()
    shares = owners_pdf.filter(like="_share")
    centroids = shares.groupby(owners_pdf.segment).mean()
    sq_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(owners_pdf)), centroids.index.get_indexer(owners_pdf.segment)
    ]
    assert np.allclose(shares.sum(axis=1), 1)
    assert owners_pdf.segment.between(0, 4).all()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_owners_with_equal_spend_shares_get_same_segment_in_small_dataset(
    spark, data_dir
):
    transactions = [
        (1, 5, "grocery"),
        (2, 900, "grocery"),
        (2, -5, "general"),
        (3, 5, "general"),
        (4, 5, None),
    ]
    rows = [
        t.bank("x", "07-01", amount, category=category, owner_id=owner)
        for owner, amount, category in transactions
    ]
    t.write_tables(data_dir, bank_transactions=rows)
    segments = dict(
        collect_rows(owner_spend_segments(spark, data_dir), "owner_id", "segment")
    )
    assert list(segments) == [1, 2, 3]
    assert segments[1] == segments[2] != segments[3]


def test_match_scores_outperform_tolerance_matching_on_synthetic_pairs(spark, data_dir):
    rng = Random(4)
    transactions = []
    expenses = []
    true_pairs = set()
    for i in range(12_000):
        owner = i % 40
        category = rng.choice(["general", "grocery", "restaurants", None])
        date = t.day("01-01") + timedelta(rng.randrange(300))
        amount = round(rng.uniform(9, 90), 2)
        transactions.append(
            t.bank(str(i), date, amount, category=category, owner_id=owner)
        )
        if rng.random() < 0.1:
            # The expense is entered up to three days before it is charged, sometimes without a tip.
            expense_date = date - timedelta(rng.choice([0, 1, 3]))
            paid_amount = amount - rng.choice([0, 0, 0, 7])
            expenses.append(
                t.make_expense(
                    i, expense_date, paid_amount, 1, category, owner_id=owner
                )
            )
            true_pairs.add((str(i), i))
        elif rng.random() < 0.02:
            expenses.append(
                t.make_expense(
                    i, date + timedelta(99), amount, 1, category, owner_id=owner
                )
            )
    dirty_rows = [t.bank("blank", "03-01", None, None, None), *transactions[:50]]
    t.write_tables(
        data_dir,
        bank_transactions=transactions + dirty_rows,
        shared_expenses=expenses + expenses[:9],
    )

    def f1_score(pairs):
        return 2 * len(set(pairs) & true_pairs) / (len(set(pairs)) + len(true_pairs))

    scores_df = learned_match_scores(spark, data_dir)
    baseline_pairs = collect_rows(
        run_sql(equivalent_sql.load("purchase_pairs"), data_dir), "id", "shared_id"
    )
    assert f1_score(collect_rows(scores_df.where("is_match"), "id", "shared_id")) > max(
        0.9, f1_score(baseline_pairs)
    )
    per_expense_df = scores_df.groupBy("owner_id", "shared_id").sum("match_probability")
    assert all(
        0 <= probability <= 1 for *_, probability in collect_rows(per_expense_df)
    )


def test_every_ledger_match_has_a_score(spark):
    input_dir = sample_dir("sf0.01")
    pair_keys = ("owner_id", "id", "shared_id")
    bank_df, expenses_df = read_finance_tables(spark, input_dir)
    matched_pairs = set(
        collect_rows(
            match_purchases(bank_df.where("amount > 0"), expenses_df), *pair_keys
        )
    )
    assert matched_pairs < set(
        collect_rows(learned_match_scores(spark, input_dir), *pair_keys)
    )


def test_flags_only_injected_anomalies_with_correct_reasons(spark, data_dir):
    rng, monday = Random(6), t.day("2022-01-03")
    weekdays = [monday + timedelta(n) for n in range(555) if n % 7 < 5]
    baseline_rows = [
        t.bank(
            f"{date} {visit}",
            date,
            rng.uniform(8, 16),
            f"Deli {rng.choice('ABC')} #{visit}",
        )
        for date in weekdays
        for visit in range(10)
    ]
    injected_rows = [
        t.bank("amount", "07-03", 400, "DELI A"),
        t.bank("merchant", "07-04", 12, "Night Market"),
        t.bank("timing", "07-09", 12, "Deli B"),
        t.bank("huge refund", "07-05", -9000, "Deli A"),
        t.bank("huge first purchase", "07-03", 9000, owner_id=2),
        t.bank("ordinary first purchase", "07-03", 12, owner_id=3),
        t.bank("no amount", "07-03", None, None, None),
    ]
    t.write_tables(data_dir, bank_transactions=baseline_rows + injected_rows)
    flagged_df = unusual_transactions(spark, data_dir).select("id", "reason")
    amount_outliers = [("huge refund", "amount"), ("huge first purchase", "amount")]
    assert_rows(
        flagged_df,
        [
            *amount_outliers,
            *((reason, reason) for reason in ("amount", "merchant", "timing")),
        ],
    )

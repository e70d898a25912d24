"""Tests that approximate aggregates across owners stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random

import pytest

from daybook import equivalent_sql
from daybook.plans.reports import population
from daybook.schemas import BANK_TRANSACTIONS
from tests.support import tables as t
from tests.support.compare import configured, collect_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a multi-file dataset with too many owners, amounts and merchants to sketch exactly."""
    dataset_dir = str(tmp_path_factory.mktemp("crowded"))
    rng = Random(2)

    def make_purchase(index):
        merchant = (
            f"chain {int(rng.paretovariate(0.5))}"
            if index % 3 == 0
            else f"stall {index}"
        )
        date = t.day("05-29") + timedelta(rng.randrange(5))
        owner_id = rng.randrange(30_000)
        return t.bank(
            "x",
            date,
            rng.lognormvariate(3, 1),
            owner_id=owner_id,
            merchant_name=merchant,
        )

    heart_rates = [round(rng.gauss(60, 8), rng.randrange(3)) for _ in range(8000)]
    heart_rows = [
        t.make_wearable_row(1, "07-01", owner_id=n, resting_heart_rate=rate)
        for n, rate in enumerate(heart_rates)
    ]
    t.write_tables(dataset_dir, heart_days=heart_rows)
    for part in range(3):
        t.write_landing_file(
            dataset_dir,
            BANK_TRANSACTIONS,
            map(make_purchase, range(part * 25_000, (part + 1) * 25_000)),
        )
    return dataset_dir


@pytest.fixture(params=["crowded_dir", "hostile_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    sql = """SELECT CAST(date_trunc('month', date) AS DATE), category, list(amount ORDER BY amount)
             FROM bank_transactions WHERE category IS NOT NULL AND amount > 0 GROUP BY ALL"""
    estimates = collect_rows(population.approx_spend_quantiles(spark, folder))
    for estimate, (*group_key, amounts) in zip(
        estimates, collect_rows(run_sql(sql, folder)), strict=True
    ):
        count = len(amounts)
        assert estimate[:3] == (*group_key, count)
        for quantile, amount in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            assert amount in amounts
            assert bisect_left(amounts, amount) <= (quantile + 0.005) * count + 1
            assert bisect_right(amounts, amount) >= (quantile - 0.005) * count - 1


def test_approx_active_owners_are_within_five_percent(spark, folder):
    sql = f"""SELECT coalesce(source, 'any'), grain, CAST(date_trunc(grain, date) AS DATE) AS start,
                     count(DISTINCT owner_id)
              FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain
                    FROM ({equivalent_sql.load("stored_dates")}))
              GROUP BY grain, start, ROLLUP (source)"""
    estimates = collect_rows(population.approx_active_owners(spark, folder))
    for estimate, exact in zip(
        estimates, collect_rows(run_sql(sql, folder)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(0.05 * exact[3], 2)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_approx_frequent_merchants_includes_all_frequent_and_excludes_rare(
    spark, folder, adaptive
):
    sql = """SELECT merchant_name, count(*) FROM bank_transactions
             WHERE merchant_name IS NOT NULL GROUP BY ALL"""
    exact_counts = dict(collect_rows(run_sql(sql, folder)))
    total = sum(exact_counts.values())
    with configured(spark, {"spark.sql.adaptive.enabled": adaptive}):
        estimates = collect_rows(population.approx_frequent_merchants(spark, folder))
    assert {name for name, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    for name, estimate, total_rows in estimates:
        assert total_rows == total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total <= exact_counts[name]

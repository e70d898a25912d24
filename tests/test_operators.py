"""Tests for the schema conformance, ranking, lookup and time series operators."""

from __future__ import annotations

from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from daybook.operators import series
from daybook.operators.execution import map_concurrently
from daybook.operators.lookup import NUM_SALTS, fits_broadcast, join_lookup, salted_join
from daybook.operators.merging import get_earliest_rows, narrow_to_keys, get_new_rows
from daybook.operators.ranking import (
    first_per_key,
    add_row_numbers,
    sort_balanced,
    top_n_per_key,
)
from daybook.operators.shaping import conform_to_schema
from daybook.schemas import MONEY, Table
from daybook.settings import DateRange
from tests.support.compare import assert_rows, configured, collect_rows
from tests.support.tables import day, money

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
PAYMENTS = Table("payments", {"id": "bigint", "amount": MONEY})


def partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_conform_casts_reorders_and_drops_columns(spark):
    conformed_df = conform_to_schema(
        spark.sql("SELECT '1.5' AS amount, 'x' AS extra, '12.0' AS id"), PAYMENTS
    )
    assert conformed_df.dtypes == list(PAYMENTS.columns.items())
    assert_rows(conformed_df, [(12, money(1.5))])


def test_conform_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="payments lacks the columns amount"):
        conform_to_schema(spark.sql("SELECT 1 AS id"), PAYMENTS)


@pytest.mark.parametrize(
    "values", ["'12.5', '1'", "'1', '1.234'", "'one', '1'", "1, 1e30"]
)
def test_conform_raises_on_invalid_value_even_without_ansi_mode(spark, values):
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(Exception, match=r"payments\.\w+ is not a"):
            conform_to_schema(
                spark.sql(f"VALUES ({values}) AS t(id, amount)"), PAYMENTS
            ).collect()


def test_ranking_sorts_nulls_last_and_groups_null_keys(spark):
    df = spark.sql(
        "VALUES (1, NULL), (1, 5), (1, 5), (1, 7), (NULL, 2), (NULL, 1) AS t(k, v)"
    )
    assert_rows(first_per_key(df, ["k"], ["v"]), [(1, 5), (None, 1)])
    assert_rows(
        top_n_per_key(df, ["k"], ["v"], 2),
        [(1, 5, 1), (1, 5, 2), (None, 1, 1), (None, 2, 2)],
    )


def test_row_numbers_are_consecutive_across_partitions_and_duplicates(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, id % 7, 0) AS k", "IF(id % 2 = 0, 5, id % 11) AS v"
    )
    expected, counts = [], {}
    for key, value in collect_rows(df):
        counts[key] = counts.get(key, 0) + 1
        expected.append((counts[key], key, value))
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        assert_rows(add_row_numbers(df, ["k"], ["v"]), expected)


def test_sort_balanced_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=16).selectExpr("id DIV 10000 AS k")
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        sorted_df = sort_balanced(duplicates_df, ["k"])
        assert max(sorted_df.rdd.glom().map(len).collect()) <= 2000


def test_salted_join_distributes_skewed_key_and_matches_left_join(spark):
    skewed_df = spark.range(8000).selectExpr("id", "IF(id < 7990, 0, id) AS k")
    lookup_df = spark.range(7995).selectExpr("id AS k", "-id AS v")
    with configured(
        spark, NO_AQE_OR_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "64"}
    ):
        joined_df = salted_join(skewed_df, lookup_df, ["k"], ["id"])
        assert max(partition_sizes(joined_df)) < 2.5 * 8000 / NUM_SALTS
        assert_rows(
            joined_df,
            collect_rows(skewed_df.join(lookup_df, "k", "left"), "id", "k", "v"),
        )


def test_fits_broadcast_accounts_for_string_size_and_row_count(spark):
    assert fits_broadcast(spark.range(10).selectExpr("'short' AS text"), limit=1000)
    assert not fits_broadcast(
        spark.range(10).selectExpr("repeat('x', 200) AS text"), limit=1000
    )
    assert not fits_broadcast(spark.range(100), limit=1000)


@pytest.mark.parametrize("words", [1, 1024])
def test_get_new_rows_skips_existing_keys_and_keeps_first_incoming_row(spark, words):
    existing_df = spark.sql("VALUES (1), (2), (2), (NULL) AS t(k)")
    incoming_df = spark.sql("VALUES (2, 99), (3, 31), (3, 30), (NULL, 5) AS t(k, v)")
    candidates_df = narrow_to_keys(existing_df, incoming_df, ["k"], words)
    assert candidates_df.count() == 3
    assert_rows(get_new_rows(incoming_df, candidates_df, ["k"], ["v"]), [(3, 30)])


def test_undersized_key_filter_has_false_positives_but_no_false_negatives(spark):
    candidates_df = narrow_to_keys(
        spark.range(20_000), spark.range(1000), ["id"], words=100
    )
    assert candidates_df.filter("id < 1000").count() == 1000
    assert 1000 < candidates_df.count() < 3000


def test_earlier_incoming_row_replaces_only_rows_with_non_null_sort_key(spark):
    existing_df = spark.sql(
        "VALUES (1, NULL), (2, 5), (3, 5), (NULL, 5) AS t(k, place)"
    )
    incoming_df = spark.sql(
        "VALUES (1, 0), (2, 4), (2, 3), (3, 5), (NULL, 4), (4, 9) AS t(k, place)"
    )
    earliest_df = get_earliest_rows(incoming_df, existing_df, ["k"], ["place"])
    assert_rows(earliest_df, [(2, 3, True), (None, 4, True), (4, 9, False)])


@pytest.mark.parametrize("limit", [0, 10_000])
def test_join_lookup_returns_same_rows_above_and_below_broadcast_limit(spark, limit):
    df = spark.sql("VALUES (1, 'a'), (2, 'b'), (NULL, 'c') AS t(k, _salt)")
    lookup_df = spark.sql("VALUES (1, array(7)) AS t(k, v)")
    joined_df = join_lookup(df, lookup_df, ["k"], ["_salt"], limit=limit)
    assert_rows(joined_df, [(1, "a", [7]), (2, "b", None), (None, "c", None)])


def test_fill_calendar_uses_given_range_or_per_key_date_bounds(spark):
    rows = [(1, day("01-02"), 5), (1, day("01-04"), 6), (2, day("01-05"), 7)]
    daily_df = spark.createDataFrame(rows, "k int, date date, v int")
    assert_rows(series.fill_calendar(daily_df, ["k"]), [*rows, (1, day("01-03"), None)])
    filled_df = series.fill_calendar(
        daily_df, ["k"], DateRange(day("01-01"), day("01-05"))
    )
    assert filled_df.select("k", "date").distinct().count() == filled_df.count() == 10
    assert_rows(filled_df.dropna(), rows)


@pytest.mark.parametrize("weight", [0.1, 0.9])
def test_exponential_moving_average_matches_recurrence_on_long_series(spark, weight):
    rng = Random(1)
    values = [1e12, *(rng.uniform(-200, 200) for _ in range(8000))]
    dates = [day("1990-01-01") + timedelta(n + n // 3) for n in range(len(values))]
    expected = accumulate(
        values, lambda acc, value: (1 - weight) * acc + weight * value
    )
    daily_df = spark.createDataFrame(
        [(1, *row) for row in zip(dates, values)], "k int, date date, v double"
    )
    assert_rows(
        series.add_exponential_moving_average(daily_df, ["k"], "v", weight).drop(
            "k", "v"
        ),
        zip(dates, expected),
    )


def test_map_concurrently_waits_for_all_calls_before_raising(spark):
    completed = []

    def count_or_fail(num_rows):
        if num_rows == 0:
            raise RuntimeError("first call failed")
        completed.append(spark.range(num_rows).count())

    with pytest.raises(RuntimeError, match="first call"):
        map_concurrently(spark, count_or_fail, range(3))
    assert sorted(completed) == [1, 2]

"""Approximate metrics across all owners, computed from fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    spark_partition_id,
)

from daybook.functions.dates import explode_periods, period_columns
from daybook.plans.loading.audit import stored_dates
from daybook.plans.reports.health import latest_vitals
from daybook.schemas import BANK_TRANSACTIONS
from daybook.settings import REPORT_WINDOW, DateRange
from daybook.sources.data_folder import DataFolder

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Percentile ranks are discretized into this many steps, which adds at most one step of error.
_PERCENTILE_RANK_STEPS = 200
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# This many counters keep the frequency error below 0.03% of the total row count.
_FREQUENCY_COUNTERS = 10_000
# Pre-aggregate frequency sketches into this many buckets so that no single task merges them all.
_MERGE_BUCKETS = 256


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount quantiles per month and category, with at most 0.1% rank error."""
    estimates = percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        DataFolder(spark, data_dir)
        .read(BANK_TRANSACTIONS)
        .filter(col("category").isNotNull() & (col("amount") > 0))
        .groupBy(*period_columns("month"), "category")
        .agg(
            count("*").alias("transactions"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_active_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct owners with data per day, week and month, by source and overall.

    The input is scanned once to build an HLL sketch per source and day. All rollups are unions of
    those sketches.
    """
    return (
        stored_dates(DataFolder(spark, data_dir))
        .groupBy("source", "date")
        .agg(hll_sketch_agg("owner_id", _DISTINCT_PRECISION).alias("sketch"))
        .withColumn("source", explode(array("source", lit("any"))))
        .select("source", "sketch", explode_periods("day", "week", "month"))
        .groupBy("source", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("owners"))
    )


def approx_frequent_merchants(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Return merchants whose estimated share of transactions is at least ``min_share``.

    Transactions with a null merchant name are excluded from the total.
    """
    num_counters = lit(_FREQUENCY_COUNTERS)
    sketch = call_function(
        "approx_top_k_accumulate", col("merchant_name"), num_counters
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    estimates = call_function("approx_top_k_estimate", col("sketch"), num_counters)
    return (
        DataFolder(spark, data_dir)
        .read(BANK_TRANSACTIONS)
        .dropna(subset="merchant_name")
        .select(
            "merchant_name",
            (spark_partition_id() % _MERGE_BUCKETS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Without a grouping key, an empty partition yields an empty sketch Spark cannot serialize.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(inline(estimates).alias("merchant_name", "transactions"), "total_rows")
        .filter(col("transactions") >= min_share * col("total_rows"))
    )


def approx_vitals_standing(
    spark: SparkSession, data_dir: str, window: DateRange = REPORT_WINDOW
) -> DataFrame:
    """Estimate the percentile rank of each owner's latest vitals, to within 0.006.

    The rank is the fraction of owners at or below the value. An exact rank would sort all owners
    for a type in one task, so each value is compared with evenly spaced quantiles of its type.
    """
    latest = latest_vitals(spark, data_dir, window)
    probabilities = [
        step / _PERCENTILE_RANK_STEPS for step in range(1, _PERCENTILE_RANK_STEPS + 1)
    ]
    quantiles = latest.groupBy("type").agg(
        percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias("steps")
    )
    quantile_rank = size(F.filter("steps", lambda quantile: quantile <= col("value")))
    # Safe to broadcast: four types with a fixed number of quantiles, regardless of owner count.
    return latest.join(broadcast(quantiles), "type").select(
        "owner_id",
        "type",
        "value",
        (quantile_rank / _PERCENTILE_RANK_STEPS).alias("standing"),
    )

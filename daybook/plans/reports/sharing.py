"""Reports on shared-expense balances and the users connected by shared expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, explode

from daybook.functions.measures import sum_money
from daybook.operators.components import connected_components
from daybook.operators.lookup import salted_join
from daybook.operators.series import running_total
from daybook.plans.ingest.shared import filter_active_records
from daybook.schemas import EXPENSE_RECORDS, MONEY_TOTAL, SHARED_EXPENSES
from daybook.sources.data_folder import DataFolder


def group_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily running balance per owner and group. Positive means the owner is owed."""
    group_keys = ["owner_id", "group_id"]
    return (
        DataFolder(spark, data_dir)
        .read(SHARED_EXPENSES)
        .select(*group_keys, "date", "id", "net_balance")
        .dropna(subset=["group_id", "net_balance"])
        .distinct()
        .groupBy(*group_keys, "date")
        .agg(count("*").alias("entries"), sum_money("net_balance").alias("day_net"))
        .withColumn("balance", running_total("day_net", group_keys).cast(MONEY_TOTAL))
    )


def expense_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (circles) of users who share expenses, across all owners.

    Each user on an expense gets an edge to the lowest user ID on it. This keeps the edge count
    linear in the number of users rather than quadratic.
    """
    edges = (
        filter_active_records(DataFolder(spark, data_dir).read(EXPENSE_RECORDS))
        .select(col("users.id").alias("ids"), array_min("users.id").alias("neighbour"))
        .select(explode("ids").alias("node"), "neighbour")
        .dropna()
        .distinct()
    )
    user_components = connected_components(edges)
    component_stats = user_components.groupBy("component").agg(
        F.min("node").alias("circle_id"), count("*").alias("circle_size")
    )
    memberships = salted_join(user_components, component_stats, ["component"], ["node"])
    return memberships.select(col("node").alias("user_id"), "circle_id", "circle_size")

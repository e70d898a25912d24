"""Jobs that report and resolve ambiguous matches from many-to-many tolerance matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff

from daybook.operators.assignment import GreedyAssignment
from daybook.operators.components import connected_components
from daybook.operators.lookup import salted_join
from daybook.plans.ledger.matching import match_purchases, read_finance_tables
from daybook.schemas import MONEY
from daybook.settings import LEDGER_RULES, LedgerRules
from daybook.sources.scratch import materialize

CLOSEST_FIRST = GreedyAssignment(
    key=("owner_id",),
    left="id",
    right="shared_id",
    order=("amount_gap", "day_gap", "shared_id", "id"),
)


def cluster_pairs(pairs: DataFrame) -> DataFrame:
    """Summarise each connected component of bank ids and expenses in the matched ``pairs``.

    Bank ids only connect expenses, so the graph uses only expenses as nodes: each is linked to the
    minimum expense id of every bank id that it matches. Most clusters have a single expense and
    are excluded from the graph.
    """
    date_aggs = (
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    links = pairs.groupBy("owner_id", "id", col("shared_id").alias("node")).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    links = materialize(links)
    min_nodes = links.groupBy("owner_id", "id").agg(F.min("node").alias("neighbour"))
    edges = salted_join(
        links, min_nodes, ["owner_id", "id"], ["node"], "inner", salts=1
    )
    is_min_node = col("node") == col("neighbour")
    components = connected_components(
        edges.filter(~is_min_node).select("owner_id", "node", "neighbour").distinct(),
        ["owner_id"],
    )
    return (
        edges.groupBy("owner_id", "node")
        .agg(
            count_if(is_min_node).alias("bank_ids"),
            count("*").alias("links"),
            *date_aggs,
        )
        .join(components, ["owner_id", "node"], "left")
        .groupBy("owner_id", coalesce("component", "node").alias("cluster"))
        .agg(
            F.min("node").alias("first_shared_id"),
            F.sum("bank_ids").alias("bank_ids"),
            count("*").alias("shared_ids"),
            F.sum("links").alias("links"),
            *date_aggs,
        )
        .withColumn("is_ambiguous", col("links") > 1)
        .drop("cluster")
    )


def match_clusters(
    spark: SparkSession, data_dir: str, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Cluster matched purchases and expenses so that related matches can be reviewed together."""
    return cluster_pairs(match_purchases(*read_finance_tables(spark, data_dir), rules))


def one_to_one_matching(
    spark: SparkSession, data_dir: str, rules: LedgerRules = LEDGER_RULES
) -> DataFrame:
    """Match each purchase and expense at most once, preferring the closest amount, then date."""
    candidates = match_purchases(*read_finance_tables(spark, data_dir), rules).select(
        "owner_id",
        "id",
        "shared_id",
        F.abs(col("paid_share") - col("amount")).cast(MONEY).alias("amount_gap"),
        F.abs(datediff("date", "shared_date")).alias("day_gap"),
    )
    return CLOSEST_FIRST.accept(candidates)

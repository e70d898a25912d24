"""Audit reports for maintainers of the category rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    posexplode,
    size,
    when,
)

from daybook.functions.conditions import first_matching_name
from daybook.functions.measures import sum_money
from daybook.operators.ranking import top_n_per_key
from daybook.plans.categories.rules import (
    get_bank_fields,
    get_bank_rules,
    match_rules,
    get_shared_rules,
)
from daybook.plans.ingest.shared import filter_active_records
from daybook.schemas import (
    BANK_TRANSACTIONS,
    CATEGORY_RULES,
    EXPENSE_RECORDS,
    prune_bank_pages_schema,
)
from daybook.sources.data_folder import DataFolder


def _match_bank_entries(inputs: DataFolder) -> DataFrame:
    pruned_table = prune_bank_pages_schema(
        "transaction_id", "name", "category", "personal_finance_category"
    )
    exploded_entries = posexplode("transactions").alias("entry_pos", "entry")
    entries_df = inputs.read_spread(pruned_table).select("page_id", exploded_entries)
    rules = get_bank_rules(inputs.read(CATEGORY_RULES))
    return match_rules(entries_df, rules, get_bank_fields(col("entry")))


def categorize_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the category, winning rule and match counts for every raw bank entry."""
    rule_count = aggregate("hits.rules", lit(0).cast("bigint"), lambda acc, n: acc + n)
    category_count = size(array_distinct(flatten("hits.categories"))).cast("bigint")
    return _match_bank_entries(DataFolder(spark, data_dir)).select(
        "page_id",
        "entry_pos",
        "winner.category",
        "winner.rule_id",
        "winner.field",
        rule_count.alias("rules_matched"),
        category_count.alias("categories_matched"),
    )


def _summarize_rule_usage(matched_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Count matches and wins per rule.

    Rules with the same field and value match the same records, but only the highest-priority one
    can win.
    """
    is_winner = col("rule_id") == col("winner_id")
    best_rule_counts_df = (
        matched_df.select(
            explode("hits.best.rule_id").alias("rule_id"),
            col("winner.rule_id").alias("winner_id"),
        )
        .groupBy("rule_id")
        .agg(F.count("*").alias("matched"), count_if(is_winner).alias("won"))
    )
    value_counts_df = best_rule_counts_df.join(rules, "rule_id").select(
        "field", "value", col("rule_id").alias("best_id"), "matched", "won"
    )
    win_count = when(col("rule_id") == col("best_id"), col("won"))
    return rules.join(value_counts_df, ["field", "value"]).select(
        "rule_id", "matched", win_count.alias("won")
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's matches and wins on raw records to find unused and shadowed rules."""
    inputs = DataFolder(spark, data_dir)
    rules = inputs.read(CATEGORY_RULES)
    labels_df = filter_active_records(inputs.read(EXPENSE_RECORDS)).select(
        "record_id", "category.name"
    )
    expenses_df = match_rules(
        labels_df, get_shared_rules(rules), {"label": col("name")}
    )
    entries_df = _match_bank_entries(inputs)
    usage_df = _summarize_rule_usage(entries_df, get_bank_rules(rules)).unionByName(
        _summarize_rule_usage(expenses_df, get_shared_rules(rules))
    )
    status = first_matching_name(
        unused=col("matched") == 0, shadowed=col("won") == 0, active=lit(True)
    )
    counts_df = (
        rules.select("rule_id")
        .join(usage_df, "rule_id", "left")
        .fillna(0, ["matched", "won"])
    )
    return counts_df.withColumn("status", status)


def map_shared_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw expense label to its category, or to null if no rule matches."""
    inputs = DataFolder(spark, data_dir)
    labels_df = (
        filter_active_records(inputs.read(EXPENSE_RECORDS))
        .groupBy(col("category.name").alias("label"))
        .agg(F.count("*").alias("records"), count_distinct("owner_id").alias("owners"))
    )
    rules = get_shared_rules(inputs.read(CATEGORY_RULES))
    matched_df = match_rules(labels_df, rules, {"label": col("label")})
    return matched_df.select(*labels_df.columns, "winner.category", "winner.rule_id")


def uncategorized_names(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each owner's top uncategorised transaction names by spend, as rule candidates."""
    name_totals_df = (
        DataFolder(spark, data_dir)
        .read(BANK_TRANSACTIONS)
        .filter(
            col("category").isNull() & col("name").isNotNull() & (col("amount") > 0)
        )
        .groupBy("owner_id", "name")
        .agg(
            F.count("*").alias("transactions"),
            sum_money().alias("amount"),
            F.max("date").alias("last_date"),
        )
    )
    top_names_df = top_n_per_key(
        name_totals_df, ["owner_id"], [desc("amount"), "name"], count
    )
    return top_names_df.select(
        "owner_id", "row_pos", "name", "transactions", "amount", "last_date"
    )

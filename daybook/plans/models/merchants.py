"""Entity resolution for merchant name variants on bank statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnull,
    left,
    lit,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from daybook.operators.lookup import salted_join
from daybook.operators.ranking import first_per_key
from daybook.plans.categories.rules import get_bank_rules
from daybook.schemas import BANK_TRANSACTIONS, CATEGORY_RULES
from daybook.settings import LEDGER_RULES
from daybook.sources.data_folder import DataFolder
from daybook.sources.scratch import materialize

# Suffixes ("*7D2104", "#412") and prefixes ("PAY* ") on statement names, matched in upper case.
_ORDER_CODE = r"\*\s*(?:[0-9A-F]{6,}|[A-Z]*\d[A-Z0-9]*)\s*\z"
_STORE_NUMBER = r"#\s*\d+"
_PROCESSOR_TAG = r"\A[A-Z]{2,6} ?\* ?(?=\S)"

# Payment processors truncate the payee to make room for their tag. A payee shorter than this is
# more likely a complete first word than a truncated name.
_MIN_TRUNCATED_LENGTH = 12

BRANDS = (LEDGER_RULES.marketplace_prefix,)


def _clean_name(name: Column) -> Column:
    stripped = regexp_replace(upper(name), f"{_ORDER_CODE}|{_STORE_NUMBER}", "")
    expanded = regexp_replace(stripped, r"(?<=\s)&(?!\S)", "AND")
    return trim(regexp_replace(expanded, r"\s+", " "))


def normalize_payee(name: Column) -> Column:
    """Uppercase a statement name and strip its processor tag, store number and order code."""
    return regexp_replace(_clean_name(name), _PROCESSOR_TAG, "")


def _resolve_truncated_payees(names: DataFrame) -> DataFrame:
    """Map each payee seen only with a processor tag to the most frequent payee it prefixes."""
    payees = names.groupBy("payee").agg(
        F.sum("transactions").alias("transactions"),
        bool_and("is_tagged").alias("may_be_cut"),
    )
    length = F.length("payee")
    truncated_payees = payees.filter(
        col("may_be_cut") & (length >= _MIN_TRUNCATED_LENGTH)
    )
    # Try every observed truncation length. The fan-out is bounded by the longest name's length.
    truncated_lengths = lit(truncated_payees.agg(collect_set(length)).first()[0]).cast(
        "array<int>"
    )
    prefix_lengths = F.filter(truncated_lengths, lambda width: width < length)
    prefixes = (
        payees.withColumn("width", explode(prefix_lengths))
        .select(col("payee").alias("whole"), "transactions", "width")
        .withColumn("payee", left("whole", "width"))
    )
    return (
        salted_join(prefixes, truncated_payees, ["payee"], ["whole"], "left_semi")
        .groupBy("payee")
        .agg(F.max(struct("transactions", "whole"))["whole"].alias("whole"))
    )


def group_names(bank: DataFrame, brands: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``name`` with its transaction count and canonical ``group_name``.

    Names are grouped only by normalised payee, after resolving truncation, and the name that sorts
    first is canonical. Payees that start with the same entry of ``brands`` are one merchant. All
    joins are equi-joins, so no pairwise name comparison is needed.
    """
    name = col("name")
    payee = normalize_payee(col("name"))
    brand_matches = (
        when(payee.startswith(brand.upper()), brand.upper()) for brand in brands
    )
    names = materialize(
        bank.dropna(subset="name")
        .groupBy("name")
        .agg(count("*").alias("transactions"))
        .withColumn("payee", coalesce(*brand_matches, payee))
        .withColumn("is_tagged", _clean_name(name).rlike(_PROCESSOR_TAG))
    )
    resolved_names = salted_join(
        names, _resolve_truncated_payees(names), ["payee"], ["name"]
    ).select("name", "transactions", coalesce("whole", "payee").alias("merchant"))
    groups = resolved_names.groupBy("merchant").agg(F.min("name").alias("group_name"))
    return salted_join(resolved_names, groups, ["merchant"], ["name"], salts=1).drop(
        "merchant"
    )


def merchant_name_groups(
    spark: SparkSession, data_dir: str, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Group the name variants of each merchant so that they can be categorised together."""
    return group_names(DataFolder(spark, data_dir).read(BANK_TRANSACTIONS), brands)


def suggested_name_rules(
    spark: SparkSession, data_dir: str, min_votes: int = 5, min_agreement: float = 0.8
) -> DataFrame:
    """Suggest name rules for uncategorised rows from each merchant's most frequent category.

    Each categorised row counts as one vote, across all owners and name variants. A name without a
    rule gets its merchant's top category if that has at least ``min_votes`` votes and a vote share
    of at least ``min_agreement``.
    """
    inputs = DataFolder(spark, data_dir)
    bank = inputs.read(BANK_TRANSACTIONS)
    counts = (
        bank.groupBy("name", "category").count().join(group_names(bank, BRANDS), "name")
    )
    counts = materialize(counts)
    votes = (
        counts.dropna(subset="category")
        .groupBy("group_name", "category")
        .agg(F.sum("count").alias("votes"))
    )
    agreement = col("votes") / F.sum("votes").over(Window.partitionBy("group_name"))
    top_categories = first_per_key(
        votes.withColumn("agreement", agreement),
        ["group_name"],
        [desc("votes"), "category"],
    ).filter((col("votes") >= min_votes) & (col("agreement") >= min_agreement))

    name_rules = get_bank_rules(inputs.read(CATEGORY_RULES)).filter(
        col("field") == "name"
    )
    names_without_rules = (
        counts.filter(isnull("category"))
        .select("name", "group_name", col("count").alias("uncategorized"))
        .join(name_rules, col("name") == col("value"), "left_anti")
    )
    return salted_join(
        names_without_rules, top_categories, ["group_name"], ["name"], "inner", salts=1
    )

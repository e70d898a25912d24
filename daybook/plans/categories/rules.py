"""Categorise records using a table of prioritised rules.

A rule matches a record if its value equals the record's field exactly. Of all matching rules, the
one with the lowest field rank wins, then the lowest category rank, then the lowest id. Rule
specificity does not affect priority.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    get,
    least,
    lit,
    struct,
)

from daybook.operators.lookup import (
    BROADCAST_THRESHOLD_BYTES,
    fits_broadcast,
    salted_join,
)

PATH_LEVELS = 3


def get_bank_rules(rules: DataFrame) -> DataFrame:
    """Return the rules for bank transactions."""
    return rules.filter(col("source") == "bank")


def get_shared_rules(rules: DataFrame) -> DataFrame:
    """Return the rules for shared expenses. All match on the label, the only field available."""
    shared_rules_df = rules.filter(col("source") == "shared")
    return shared_rules_df.withColumns({"field": lit("label"), "field_rank": lit(0)})


def get_bank_fields(entry: Column) -> dict[str, Column]:
    """Map the field names used by bank rules to the columns of a raw transaction."""
    taxonomy = entry["personal_finance_category"]
    return {
        "transaction_id": entry["transaction_id"],
        "name": entry["name"],
        "primary": taxonomy["primary"],
        "detailed": taxonomy["detailed"],
        **{
            f"path{level}": get(entry["category"], level)
            for level in range(PATH_LEVELS)
        },
    }


def match_rules(
    df: DataFrame,
    rules: DataFrame,
    fields: Mapping[str, Column],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add ``winner`` and ``hits`` to each record, without dropping or duplicating rows.

    ``winner`` holds the winning rule's ``rule_id``, ``category`` and ``field``, or null if no rule
    matches. ``hits`` has one element per matching field, with its highest-priority rule (``best``),
    the number of matching ``rules`` and their ``categories``.

    Rules are aggregated into an index with one row per field and value, which is joined once per
    field. If the rules fit within ``broadcast_bytes``, the index is broadcast and the records are
    never shuffled.
    """
    rules = rules.filter(col("field").isin(*fields))
    ranked_rule = struct("field_rank", "category_rank", "rule_id", "category", "field")
    rule_index_df = rules.groupBy(
        concat("field", lit("="), "value").alias("_test")
    ).agg(
        struct(
            F.min(ranked_rule).alias("best"),
            count("*").alias("rules"),
            collect_set("category").alias("categories"),
        ).alias("_hit")
    )
    can_broadcast = fits_broadcast(rules, broadcast_bytes)

    hit_cols = [f"_hit_{field}" for field in fields]
    matched_df = df
    for hit_col, (field, value) in zip(hit_cols, fields.items()):
        keyed_df = matched_df.withColumn("_test", concat(lit(f"{field}="), value))
        lookup_df = rule_index_df.withColumnRenamed("_hit", hit_col)
        if can_broadcast:
            matched_df = keyed_df.join(broadcast(lookup_df), "_test", "left")
        else:
            matched_df = salted_join(
                keyed_df, lookup_df, ["_test"], spread_by=df.columns
            )

    best_per_field = [col(hit_col)["best"] for hit_col in hit_cols]
    winner = least(*best_per_field) if len(best_per_field) > 1 else best_per_field[0]
    all_hits = array_compact(array(*hit_cols))
    return matched_df.select(
        *df.columns, winner.alias("winner"), all_hits.alias("hits")
    )


def categorize(
    df: DataFrame, rules: DataFrame, fields: Mapping[str, Column]
) -> DataFrame:
    """Set each record's ``category`` to that of the winning rule, or to null if none matches."""
    matched_df = match_rules(df, rules, fields)
    return matched_df.withColumn("category", col("winner.category")).drop(
        "winner", "hits"
    )

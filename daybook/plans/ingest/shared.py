"""Ingest expense records. Each is one shared expense or repayment with all participants' shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
)

from daybook.functions.conditions import any_of
from daybook.functions.parsing import parse_local_date, parse_money
from daybook.functions.records import find_first_record
from daybook.operators.lookup import salted_join
from daybook.plans.categories.rules import categorize, get_shared_rules
from daybook.plans.ingest.feed import WHOLE_ROW_POS, Feed, validate_entries
from daybook.schemas import (
    CATEGORY_RULES,
    EXPENSE_GROUPS,
    EXPENSE_RECORDS,
    SHARED_EXPENSES,
)
from daybook.sources.data_folder import DataFolder

SHARE_COLUMNS = ("net_balance", "paid_share", "owed_share")


def filter_active_records(records: DataFrame) -> DataFrame:
    """Return the records that are not soft-deleted."""
    return records.filter(isnull("deleted_at"))


def filter_deleted_records(records: DataFrame) -> DataFrame:
    """Return the soft-deleted records that have an id, regardless of their other fields."""
    return records.filter(isnotnull("deleted_at") & isnotnull("id"))


def screen_records(records: DataFrame) -> DataFrame:
    """Parse and validate active records, extracting the owner's shares.

    An owner can see an expense without being a participant. That record is valid, with null shares.
    """
    owner_shares = find_first_record(col("users"), "id", col("viewer.id"))
    typed = filter_active_records(records).select(
        "record_id",
        "owner_id",
        "batch",
        "fetched_at",
        lit(WHOLE_ROW_POS).alias("entry_pos"),
        "id",
        parse_local_date(col("date")).alias("date"),
        "description",
        coalesce("payment", lit(False)).alias("is_payment"),
        parse_money(col("cost")).alias("cost"),
        col("category.name").alias("label"),
        coalesce("users.first_name", array()).alias("user_names"),
        *(parse_money(owner_shares[share]).alias(share) for share in SHARE_COLUMNS),
        "group_id",
        owner_shares.isNotNull().alias("_involved"),
        struct(*records.columns).alias("_record"),
    )
    has_invalid_share = col("_involved") & any_of(
        isnull(share) for share in SHARE_COLUMNS
    )
    validated = validate_entries(
        typed,
        raw=to_json("_record"),
        bad_id=isnull("id"),
        bad_date=isnull("date"),
        bad_number=isnull("cost") | has_invalid_share,
    )
    return validated.drop("_involved", "_record")


def attach_groups(expenses: DataFrame, group_listings: DataFrame) -> DataFrame:
    """Add each expense's group name from the group's first listing in the same batch.

    An unlisted group results in a null ``group_id`` and ``group_name``.
    """
    groups = group_listings.groupBy(
        "owner_id", "batch", col("id").alias("group_id")
    ).agg(min_by(struct("id", "name"), "listing_id").alias("_group"))
    joined = salted_join(
        expenses, groups, ["owner_id", "batch", "group_id"], ["record_id"]
    )
    group = col("_group")
    return joined.withColumns(
        {"group_id": group["id"], "group_name": group["name"]}
    ).drop("_group")


def _enrich_expenses(expenses: DataFrame, inputs: DataFolder) -> DataFrame:
    with_groups = attach_groups(expenses, inputs.read(EXPENSE_GROUPS))
    return categorize(
        with_groups,
        get_shared_rules(inputs.read(CATEGORY_RULES)),
        {"label": col("label")},
    )


SHARED_FEED = Feed(
    landed=EXPENSE_RECORDS,
    stored=SHARED_EXPENSES,
    screen=screen_records,
    enrich=_enrich_expenses,
    has_lists=False,
)

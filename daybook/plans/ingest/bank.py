"""Ingestion of bank pages, each containing a list of transactions for one account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, to_json

from daybook.functions.parsing import parse_date, parse_money
from daybook.plans.categories.rules import get_bank_fields, get_bank_rules, categorize
from daybook.plans.ingest.feed import (
    WHOLE_ROW_POS,
    Feed,
    Watermark,
    validate_entries,
    explode_entries,
    is_malformed,
    valid,
)
from daybook.schemas import (
    BANK_PAGES,
    BANK_TRANSACTIONS,
    CATEGORY_RULES,
    prune_bank_pages_schema,
)
from daybook.sources.data_folder import DataFolder


def screen_pages(pages: DataFrame) -> DataFrame:
    """Parse and validate entries. Each needs an id, a valid date and a valid or missing amount."""
    entry = col("entry")
    passthrough_cols = ["page_id", "owner_id", "batch", "account"]
    parsed_df = explode_entries(
        pages, col("transactions"), passthrough_cols
    ).withColumns(
        {
            "id": entry["transaction_id"],
            "date": parse_date(entry["date"]),
            "amount": parse_money(entry["amount"]),
        }
    )
    return validate_entries(
        parsed_df,
        raw=to_json(entry),
        bad_body=col("entry_pos") == WHOLE_ROW_POS,
        bad_id=isnull("id"),
        bad_date=isnull("date"),
        bad_number=is_malformed(entry["amount"], "amount"),
    )


def read_valid_entries(inputs: DataFolder) -> DataFrame:
    """Read each valid entry's position, ``id``, ``date`` and ``amount``, pruning text fields."""
    pages = inputs.read_spread(
        prune_bank_pages_schema("transaction_id", "date", "amount")
    )
    return valid(screen_pages(pages)).drop("entry")


def _enrich_transactions(entries: DataFrame, inputs: DataFolder) -> DataFrame:
    transactions_df = entries.select("*", "entry.name", "entry.merchant_name")
    rules = get_bank_rules(inputs.read(CATEGORY_RULES))
    return categorize(transactions_df, rules, get_bank_fields(col("entry"))).drop(
        "entry"
    )


BANK_FEED = Feed(
    landed=BANK_PAGES,
    stored=BANK_TRANSACTIONS,
    screen=screen_pages,
    enrich=_enrich_transactions,
    mark=Watermark(per=("owner_id", "account"), first_day=date(2022, 3, 16)),
    split_by=("account",),
)

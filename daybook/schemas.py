"""Schema definitions for the stored, landing, settings and reporting tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
KEY_HASH = "key_hash"


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their Spark SQL types, and storage layout.

    Rows with the same ``key`` are versions of the same record. ``split_by`` lists non-null string
    partition columns, and ``by_month`` partitions by the month of ``date``. ``order_by`` sorts
    globally, while ``cluster_by`` only sorts within each file, which avoids a shuffle and enables
    page skipping. If ``buckets`` is set, rows are bucketed by ``key_hash``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    split_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    by_month: bool = False
    buckets: int = 0

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def values(self) -> list[str]:
        """The non-key column names, in schema order."""
        return [name for name in self.columns if name not in self.key]


def struct_of(**fields: str) -> str:
    """Return the Spark SQL type string for a struct with the given fields."""
    return (
        "struct<" + ",".join(f"{name}:{dtype}" for name, dtype in fields.items()) + ">"
    )


def list_of(**fields: str) -> str:
    """Return the Spark SQL type string for an array of structs with the given fields."""
    return f"array<{struct_of(**fields)}>"


# Stored tables: the output of previous loads. A positive bank amount is an outflow.

BANK_TRANSACTIONS = Table(
    "bank_transactions",
    {
        "owner_id": "bigint",
        "id": "string",
        "name": "string",
        "date": "date",
        "category": "string",
        "merchant_name": "string",
        "account": "string",
        "amount": MONEY,
    },
    key=("owner_id", "account", "id"),
    cluster_by=("date",),
    by_month=True,
)

SHARED_EXPENSES = Table(
    "shared_expenses",
    {
        "owner_id": "bigint",
        "id": "bigint",
        "date": "date",
        "description": "string",
        "is_payment": "boolean",
        "cost": MONEY,
        "category": "string",
        "user_names": "array<string>",
        "net_balance": MONEY,
        "paid_share": MONEY,
        "owed_share": MONEY,
        "group_id": "bigint",
        "group_name": "string",
    },
    key=("owner_id", "id"),
    cluster_by=("date",),
    by_month=True,
)

ACTIVITIES = Table(
    "activities",
    {
        "owner_id": "bigint",
        "id": "bigint",
        "date": "date",
        "start_date": "timestamp",
        "name": "string",
        "type": "string",
        "distance": "double",
        "moving_time": "bigint",
        "elapsed_time": "bigint",
        "total_elevation_gain": "double",
        "elev_high": "double",
        "elev_low": "double",
        "average_speed": "double",
        "max_speed": "double",
    },
    key=("owner_id", "id"),
    cluster_by=("date",),
    by_month=True,
)


def _wearable_table(name: str, data_cols: Mapping[str, str], *cluster_by: str) -> Table:
    """Define a table keyed by owner and all data columns, as the wearable service has no IDs."""
    columns = {"id": "bigint", "owner_id": "bigint", **data_cols}
    key = ("owner_id", *data_cols)
    return Table(name, columns, key, cluster_by=(*cluster_by, "date"), by_month=True)


HEART_DAYS = _wearable_table(
    "heart_days",
    {
        "date": "date",
        "fat_burn": "double",
        "cardio": "double",
        "peak": "double",
        "resting_heart_rate": "double",
    },
)

SLEEP_SESSIONS = _wearable_table(
    "sleep_sessions",
    {
        "date": "date",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "efficiency": "double",
        "minutes_asleep": "double",
        "awakenings_count": "double",
    },
)

DAILY_READINGS = _wearable_table(
    "daily_readings", {"feed": "string", "date": "date", "value": "double"}, "feed"
)

# Feed names, as defined by the upstream expense, activity and wearable services.
EXPENSE_FEED = "expenses"
ACTIVITY_FEED = "activities"
HEART_FEED = "activities/heart"
SLEEP_FEED = "sleep"
DISTANCE_FEED = "activities/distance"
WEIGHT_FEED = "body/weight"
FAT_FEED = "body/fat"
BMI_FEED = "body/bmi"
DAILY_FEEDS = (DISTANCE_FEED, WEIGHT_FEED, FAT_FEED, BMI_FEED)


# Landing tables: raw responses that are fetched but not yet loaded. Values arrive as strings.


def _landing_table(name: str, id_col: str, payload: Mapping[str, str]) -> Table:
    metadata_cols = {id_col: "bigint", "owner_id": "bigint", "batch": "bigint"}
    return Table(
        name, {**metadata_cols, "fetched_at": "timestamp", **payload}, key=(id_col,)
    )


_BANK_ENTRY_FIELDS = {
    "transaction_id": "string",
    "name": "string",
    "date": "string",
    "merchant_name": "string",
    "amount": "string",
    "category": "array<string>",
    "personal_finance_category": struct_of(primary="string", detailed="string"),
}


def prune_bank_pages_schema(*fields: str) -> Table:
    """Return the bank pages table definition with only the given transaction fields.

    Spark does not prune the nested fields of an exploded array, so jobs list the fields they need.
    """
    request_cols = {
        "account": "string",
        "page_offset": "bigint",
        "total_transactions": "bigint",
    }
    array_type = list_of(**{name: _BANK_ENTRY_FIELDS[name] for name in fields})
    return _landing_table(
        "bank_pages", "page_id", {**request_cols, "transactions": array_type}
    )


BANK_PAGES = prune_bank_pages_schema(*_BANK_ENTRY_FIELDS)

EXPENSE_RECORDS = _landing_table(
    "expense_records",
    "record_id",
    {
        "viewer": struct_of(id="bigint", first_name="string"),
        "id": "bigint",
        "date": "string",
        "description": "string",
        "payment": "boolean",
        "cost": "string",
        "deleted_at": "string",
        "group_id": "bigint",
        "category": struct_of(name="string"),
        "users": list_of(
            id="bigint",
            first_name="string",
            net_balance="string",
            paid_share="string",
            owed_share="string",
        ),
    },
)

EXPENSE_GROUPS = _landing_table(
    "expense_groups", "listing_id", {"id": "bigint", "name": "string"}
)

FITNESS_RESPONSES = _landing_table(
    "fitness_responses", "response_id", {"feed": "string", "body": "string"}
)

# Settings tables.

CATEGORY_RULES = Table(
    "category_rules",
    {
        "rule_id": "bigint",
        "source": "string",
        "field": "string",
        "value": "string",
        "category": "string",
        "field_rank": "int",
        "category_rank": "int",
    },
    key=("rule_id",),
)

RUN_WINDOWS = Table(
    "run_windows",
    {
        "window_id": "bigint",
        "owner_id": "bigint",
        "step": "string",
        "target": "string",
        "start_text": "string",
        "end_text": "string",
    },
    key=("window_id",),
)

LINKED_ACCOUNTS = Table(
    "linked_accounts",
    {
        "link_id": "bigint",
        "owner_id": "bigint",
        "account": "string",
        "linked_on": "date",
    },
    key=("link_id",),
)

# Reporting tables, rebuilt from the stored tables.

SKIS = Table(
    "skis",
    {
        "owner_id": "bigint",
        "id": "bigint",
        "date": "date",
        "type": "string",
        "total_elevation_gain": "double",
        "max_speed": "double",
    },
    order_by=("owner_id", "date", "id"),
)

VITALS = Table(
    "vitals",
    {"owner_id": "bigint", "date": "date", "type": "string", "value": "double"},
    order_by=("owner_id", "date", "type"),
)

LEDGER = Table(
    "ledger",
    {
        "owner_id": "bigint",
        "id": "string",
        "name": "string",
        "date": "date",
        "category": "string",
        "account": "string",
        "merchant_name": "string",
        "amount": MONEY,
        "is_variable": "boolean",
        "week": "date",
        "month": "date",
    },
    key=("owner_id", "id", "date"),
)

STORED_TABLES = (
    BANK_TRANSACTIONS,
    SHARED_EXPENSES,
    ACTIVITIES,
    HEART_DAYS,
    SLEEP_SESSIONS,
    DAILY_READINGS,
)
LANDING_TABLES = (BANK_PAGES, EXPENSE_RECORDS, EXPENSE_GROUPS, FITNESS_RESPONSES)
INPUT_TABLES = (
    *STORED_TABLES,
    *LANDING_TABLES,
    CATEGORY_RULES,
    RUN_WINDOWS,
    LINKED_ACCOUNTS,
)
REPORTING_TABLES = (VITALS, SKIS, LEDGER)

"""Builders for small input tables. All people, payees and figures in the tests are fictitious."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.schemas import INPUT_TABLES, Table

NAN = float("nan")
NOON = datetime(2023, 7, 1, 12, tzinfo=timezone.utc)

CATEGORIES = (
    "general",
    "grocery",
    "income",
    "housing",
    "recreation",
    "restaurants",
    "transfer",
)
_FIELD_RANKS = {"transaction_id": 0, "label": 0, "name": 1, "primary": 2, "detailed": 2}


def day(text: str) -> date:
    """Parse a full ISO date, or ``MM-dd`` as a date in 2023."""
    return date.fromisoformat(text if len(text) == 10 else f"2023-{text}")


def money(amount: float | str) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def _coerce_value(value: object, data_type: str) -> object:
    if data_type == "date" and isinstance(value, str):
        return day(value)
    return (
        money(value) if data_type.startswith("decimal") and value is not None else value
    )


def _to_arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    typed_rows = [
        {name: _coerce_value(v, table.columns[name]) for name, v in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(
        typed_rows, to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of ``table``."""
    return spark.createDataFrame(_to_arrow(table, rows), table.ddl)


def write_landing_file(data_dir: str, table: Table, rows: Iterable[Mapping]) -> None:
    """Add a Parquet file to a table's directory, with an mtime 30 days after the previous file."""
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    temp_path = table_dir / ".landing"
    pq.write_table(_to_arrow(table, rows), temp_path)
    landed_at = NOON.timestamp() + file_index * 30 * 86400
    os.utime(temp_path, (landed_at, landed_at))
    temp_path.rename(table_dir / f"{file_index:03d}.parquet")


def write_tables(data_dir: str, **rows: Iterable[Mapping]) -> None:
    """Write all input tables, leaving unspecified tables empty."""
    for table in INPUT_TABLES:
        write_landing_file(data_dir, table, rows.pop(table.name, []))
    assert not rows, f"unknown tables {list(rows)}"


def bank(id, date, amount, name="Shop", category="general", **other) -> dict:
    row = {"id": id, "date": date, "amount": amount, "name": name, "category": category}
    return {"owner_id": 1, "account": "aspiration", **row, **other}


def make_expense(id, date, paid, owed, category="general", **other) -> dict:
    """Build a stored shared expense; ``paid=None`` means the owner is not a participant."""
    net = None if paid is None else money(paid) - money(owed)
    shares = {
        "paid_share": paid,
        "owed_share": owed,
        "net_balance": net,
        "cost": paid or owed or 0,
    }
    row = {
        "id": id,
        "date": date,
        "category": category,
        "description": "Shared",
        "user_names": [],
    }
    return {"owner_id": 1, "is_payment": False, **row, **shares, **other}


def make_repayment(id, date, net, **other) -> dict:
    """Build a repayment that the owner made (positive ``net``) or received (negative ``net``)."""
    return make_expense(id, date, max(net, 0), max(-net, 0), is_payment=True, **other)


def make_activity(id, date, type, gain=None, **other) -> dict:
    row = {
        "id": id,
        "date": date,
        "type": type,
        "total_elevation_gain": gain,
        "start_date": NOON,
    }
    return {"owner_id": 1, "moving_time": 3600, "elapsed_time": 4000, **row, **other}


def make_wearable_row(id, date, **values) -> dict:
    """Build a row for any of the wearable tables."""
    return {"id": id, "owner_id": 1, "date": date, **values}


def make_rule(rule_id, field, value, category) -> dict:
    ranks = {
        "field_rank": _FIELD_RANKS.get(field, 3),
        "category_rank": CATEGORIES.index(category),
    }
    row = {"rule_id": rule_id, "field": field, "value": value, "category": category}
    return {"source": "shared" if field == "label" else "bank", **row, **ranks}


def _make_envelope(**fields) -> dict:
    return {"owner_id": 1, "batch": 1, "fetched_at": NOON, **fields}


def entry(
    id, date="2023-07-01", amount="1.00", name="Shop", labels=None, path=None
) -> dict:
    """Build a raw bank transaction; ``labels`` is its (primary, detailed) label pair."""
    taxonomy = labels and dict(zip(("primary", "detailed"), labels))
    row = {"transaction_id": id, "date": date, "amount": amount, "name": name}
    return {**row, "category": path, "personal_finance_category": taxonomy}


def make_bank_page(page_id, transactions, **other) -> dict:
    request = {"account": "aspiration", "page_offset": 0, **other}
    return _make_envelope(page_id=page_id, transactions=transactions, **request)


def make_user(id, paid="0.00", owed="0.00", net="0.00", first_name="Ada") -> dict:
    shares = {"paid_share": paid, "owed_share": owed, "net_balance": net}
    return {"id": id, "first_name": first_name, **shares}


def make_expense_record(record_id, id, **other) -> dict:
    """Build a raw expense of 10.00, paid by the viewer (user 7) and split with user 8."""
    users = [
        make_user(7, "10.00", "4.00", "6.00"),
        make_user(8, "0.00", "6.00", "-6.00", "Bo"),
    ]
    row = {
        "viewer": {"id": 7},
        "date": "2023-07-01T12:00:00Z",
        "cost": "10.00",
        "users": users,
    }
    return _make_envelope(record_id=record_id, id=id, **{**row, **other})


def make_group_listing(listing_id, id, name, **other) -> dict:
    return _make_envelope(listing_id=listing_id, id=id, name=name, **other)


def make_fitness_response(response_id, feed, content, **other) -> dict:
    """Build a fitness response; ``content`` is either a list of entries or the raw body."""
    body = (
        json.dumps({feed.replace("/", "-"): content})
        if isinstance(content, list)
        else content
    )
    return _make_envelope(response_id=response_id, feed=feed, body=body, **other)


def window(window_id, target, start, end, step="extract", **other) -> dict:
    bounds = {"start_text": start, "end_text": end}
    row = {"window_id": window_id, "step": step, "target": target, **bounds}
    return {"owner_id": 1, **row, **other}

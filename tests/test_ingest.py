"""Tests for categorization and ingestion of synthetic malformed input, with hand-computed results."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col

from daybook import equivalent_sql
from daybook.plans.categories.rules import get_bank_fields, match_rules
from daybook.plans.ingest import typed_tables
from daybook.plans.ingest.quarantine import QUARANTINE
from daybook.schemas import BANK_PAGES, CATEGORY_RULES
from daybook.sources.warehouse import Warehouse
from tests.support import tables as t
from tests.support.compare import assert_rows, collect_rows, run_sql

RULES = [
    t.make_rule(1, "name", "Corner Kiosk", "general"),
    t.make_rule(2, "primary", "GOODS", "general"),
    t.make_rule(3, "path0", "Shops", "general"),
    t.make_rule(4, "detailed", "GOODS_FOOD", "grocery"),
    t.make_rule(5, "transaction_id", "by id", "recreation"),
    t.make_rule(6, "path1", "Bikes", "recreation"),
    t.make_rule(7, "path1", "Bikes", "recreation"),
]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["shuffled", "broadcast"])
def test_rule_precedence_uses_field_then_category_and_ignores_specificity(
    spark, broadcast_bytes
):
    cases = {
        "by id": ("Corner Kiosk", ("GOODS", "X"), ["Shops"], "recreation"),
        "name over labels": ("Corner Kiosk", ("X", "GOODS_FOOD"), ["X"], "general"),
        "broad label of an earlier category": (
            "X",
            ("GOODS", "GOODS_FOOD"),
            ["X"],
            "general",
        ),
        "labels over path": ("X", ("X", "GOODS_FOOD"), ["Shops"], "grocery"),
        "broad path of an earlier category": (
            "X",
            ("X", "X"),
            ["Shops", "Bikes"],
            "general",
        ),
        "second level": ("X", ("X", "X"), ["X", "Bikes"], "recreation"),
        "wrong case and wrong level": ("corner kiosk", ("X", "X"), ["Bikes"], None),
        "nothing to test": (None, None, None, None),
    }
    raw_entries = [
        t.entry(id, name=c[0], labels=c[1], path=c[2]) for id, c in cases.items()
    ]
    entries_df = t.make_df(
        spark, BANK_PAGES, [t.make_bank_page(1, raw_entries)]
    ).selectExpr("explode(transactions) entry")
    rules_df = t.make_df(spark, CATEGORY_RULES, RULES)
    matched_df = match_rules(
        entries_df, rules_df, get_bank_fields(col("entry")), broadcast_bytes
    )
    expected = [(id, case[3]) for id, case in cases.items()]
    assert_rows(matched_df.select("entry.transaction_id", "winner.category"), expected)


def test_invalid_bank_entries_are_quarantined_once_with_raw_payload(
    spark, data_dir, output_dir
):
    entries = [
        t.entry(None, "soon"),
        t.entry("b", "soon"),
        t.entry("c", amount="1,5"),
        None,
        t.entry("e"),
    ]
    t.write_tables(
        data_dir,
        bank_pages=[
            t.make_bank_page(1, entries),
            t.make_bank_page(2, None),
            t.make_bank_page(3, []),
        ],
    )
    for _ in range(2):
        typed_df = typed_tables.bank_ingest(spark, data_dir, output_dir)

    assert_rows(typed_df.select("entry_pos", "id"), [(4, "e")])
    assert all("/account=aspiration/" in file for file in typed_df.inputFiles())
    quarantine_df = Warehouse(spark, output_dir).read(QUARANTINE)
    entry_errors = [
        (1, 0, "bad_id"),
        (1, 1, "bad_date"),
        (1, 2, "bad_number"),
        (1, 3, "bad_id"),
    ]
    assert_rows(
        quarantine_df.select("row_id", "entry_pos", "reason"),
        [*entry_errors, (2, -1, "bad_body")],
    )
    assert (
        json.loads(quarantine_df.filter("entry_pos = 2").first().raw)["amount"] == "1,5"
    )


def test_expense_uses_viewer_shares_and_first_group_listing_in_batch(spark, data_dir):
    t.write_tables(
        data_dir,
        expense_records=[
            t.make_expense_record(
                1,
                11,
                group_id=5,
                category={"name": "Meal"},
                date="2023-07-01T23:00:00-07:00",
            ),
            t.make_expense_record(2, 12, deleted_at="2023-07-02T00:00:00Z"),
            t.make_expense_record(3, 13, viewer={"id": 99}, group_id=6),
        ],
        expense_groups=[
            t.make_group_listing(2, 5, "Later"),
            t.make_group_listing(1, 5, "Hut"),
            t.make_group_listing(3, 6, "X", batch=2),
        ],
        category_rules=[
            t.make_rule(1, "label", "Meal", "restaurants"),
            t.make_rule(2, "label", "Meal", "grocery"),
        ],
    )
    columns = (
        "id",
        "date",
        "category",
        "user_names",
        "net_balance",
        "group_id",
        "group_name",
    )
    assert_rows(
        typed_tables.shared_expense_ingest(spark, data_dir).select(*columns),
        [
            (11, t.day("07-01"), "grocery", ["Ada", "Bo"], t.money(6), 5, "Hut"),
            (13, t.day("07-01"), None, ["Ada", "Bo"], None, None, None),
        ],
    )


def test_heart_zone_ingest_keeps_last_duplicate_zone_and_quarantines_invalid_payloads(
    spark, data_dir, output_dir
):
    zones = [("Cardio", 5), ("Cardio", "7"), ("Fat Burn", 30), ("Resting", "n/a")]
    value = {
        "heartRateZones": [
            {"name": name, "minutes": minutes} for name, minutes in zones
        ]
    }
    entries = [
        {"dateTime": "soon", "note": "kept"},
        {"dateTime": "2023-07-01", "value": value},
    ]
    responses = [
        t.make_fitness_response(1, "activities/heart", entries),
        t.make_fitness_response(2, "activities/heart", "oops"),
    ]
    t.write_tables(data_dir, fitness_responses=responses)

    typed_df = typed_tables.heart_zone_ingest(spark, data_dir, output_dir)
    assert_rows(
        typed_df.select("entry_pos", "fat_burn", "cardio", "peak"),
        [(1, 30.0, 7.0, None)],
    )
    quarantine_df = (
        Warehouse(spark, output_dir).read(QUARANTINE).select("reason", "raw")
    )
    assert_rows(
        quarantine_df,
        [("bad_date", '{"dateTime":"soon","note":"kept"}'), ("bad_body", "oops")],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (typed_tables.daily_series_ingest, "daily_series_entries"),
        (typed_tables.heart_zone_ingest, "heart_entries"),
        (typed_tables.sleep_ingest, "sleep_entries"),
    ],
)
def test_wearable_rows_match_reference_sql_and_only_duplicates_share_ids(
    spark, any_dir, job, statement
):
    typed_df = job(spark, any_dir)
    sql = f"FROM ({equivalent_sql.load(statement)}) WHERE reason IS NULL"
    assert_rows(
        typed_df.drop("id"),
        collect_rows(run_sql(sql, any_dir), *typed_df.drop("id").columns),
    )

    distinct_rows = set(collect_rows(typed_df.drop("response_id", "entry_pos")))
    assert len(distinct_rows) == len({row[0] for row in distinct_rows} - {None})
    assert len(distinct_rows) == len({row[1:] for row in distinct_rows})

"""Tests for payload schema drift, checked against a pure-Python traversal of the parsed JSON."""

from __future__ import annotations

import json
from collections import defaultdict

from daybook.plans.ingest.drift import payload_schema_drift
from daybook.plans.ingest.typed_tables import daily_series_ingest
from tests.support import tables as t
from tests.support.compare import assert_rows, configured, run_sql

JSON_TYPES = {
    dict: "object",
    list: "list",
    str: "text",
    bool: "boolean",
    type(None): "null",
}


def walk_json(value, path="$"):
    yield path, JSON_TYPES.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk_json(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from walk_json(element, f"{path}[]")


def parse_response_entries(response):
    try:
        # json.loads accepts NaN by default; parse_constant=int rejects it with a ValueError.
        body = json.loads(response["body"], parse_constant=int)
        entries = body[response["feed"].replace("/", "-")]
    except (KeyError, TypeError, ValueError):
        return []
    return entries if isinstance(entries, list) else []


def test_counts_every_value_in_every_entry(spark, any_dir):
    occurrences_by_field = defaultdict(list)
    for response in run_sql("FROM fitness_responses", any_dir).to_pylist():
        metadata = response["response_id"], response["owner_id"], response["fetched_at"]
        for field in (
            field
            for entry in parse_response_entries(response)
            for field in walk_json(entry)
        ):
            occurrences_by_field[(response["feed"], *field)].append(metadata)
    expected = [
        (*field, len(ids), len(set(ids)), len(set(owners)), min(times), max(times))
        for field, (ids, owners, times) in (
            (field, zip(*rows)) for field, rows in occurrences_by_field.items()
        )
    ]
    assert_rows(payload_schema_drift(spark, any_dir).drop("is_declared"), expected)


def test_detects_undeclared_fields_at_any_depth(spark, data_dir):
    heart_entry = {
        "value": {"heartRateZones": [{"minutes": "3", "max": True}]},
        "é.x": [[[[[[None]]]]]],
    }
    responses = [
        t.make_fitness_response(1, "activities/heart", [heart_entry]),
        t.make_fitness_response(2, "it's/new", [1]),
    ]
    t.write_tables(data_dir, fitness_responses=responses)
    assert_rows(
        payload_schema_drift(spark, data_dir).select(
            "path", "json_type", "is_declared"
        ),
        [
            ("$", "object", True),
            ("$.value", "object", True),
            ("$.value.heartRateZones", "list", True),
            ("$.value.heartRateZones[]", "object", True),
            ("$.value.heartRateZones[].minutes", "text", True),
            ("$.value.heartRateZones[].max", "boolean", False),
            *(
                ("$.é.x" + "[]" * n, "list" if n < 6 else "null", False)
                for n in range(7)
            ),
            ("$", "number", False),
        ],
    )


def test_duplicate_json_keys_keep_last_value_regardless_of_session_config(
    spark, data_dir
):
    body = '{"body-bmi": [{"dateTime": "2023-07-01", "value": 1, "value": 2}], "n": 1, "n": 2}'
    t.write_tables(
        data_dir, fitness_responses=[t.make_fitness_response(1, "body/bmi", body)]
    )
    with configured(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        assert_rows(daily_series_ingest(spark, data_dir).select("value"), [(2.0,)])

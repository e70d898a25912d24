"""Tests for fitness response bodies that exceed Spark's JSON parser limits. All data is synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, regexp_replace

from daybook.functions.large_json import parse_json_tree
from daybook.plans.ingest.drift import payload_schema_drift
from daybook.plans.ingest.fitness import ACTIVITY, DAILY_SERIES, FITNESS_FEEDS
from daybook.schemas import FITNESS_RESPONSES
from daybook.streaming.totals import stream_latest_vitals
from tests.support import tables as t
from tests.support.compare import assert_rows, collect_rows
from tests.support.hostile import generate_adversarial_tables

LONG_NUMBER = "7" * 1200
DEEP_LIST = "[" * 1100 + "]" * 1100
LONG_KEY = "k" * 50_001
LONG_TEXT = "t" * 20_000_001
JSON_FRAGMENTS = [
    *'[]{},:"\\ \n\t-.e',
    "0",
    "12",
    '"a"',
    '"\\u00e9"',
    "true",
    "null",
    "NaN",
    '{"a":',
    "[]",
]

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False)
    | st.text(max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=1), children),
)
corruptions = st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=2)


def make_response_body(*entry_fields):
    entries = (
        f'{{"dateTime": "2023-07-0{n}", {fields}}}'
        for n, fields in enumerate(entry_fields, 1)
    )
    return f'{{"body-bmi": [{", ".join(entries)}]}}'


@settings(max_examples=1500)
@given(json_values.map(json.dumps), st.integers(0, 30), corruptions)
def test_parse_json_tree_matches_standard_library(original_json, offset, fragments):
    def to_python(node):
        if isinstance(node.parts, dict):
            return {key: to_python(child) for key, child in node.parts.items()}
        if node.parts is None:
            return json.loads(text[node.start : node.end])
        return list(map(to_python, node.parts))

    text = (
        original_json[:offset]
        + "".join(fragments)
        + original_json[offset + (len(fragments) == 2) :]
    )
    try:
        expected = json.loads(text, parse_constant=int)
    except ValueError:
        with pytest.raises(ValueError):
            parse_json_tree(text)
    else:
        root = parse_json_tree(text)
        assert to_python(root) == expected == json.loads(text[root.start : root.end])


@pytest.fixture(scope="module")
def outsized_dir(spark, tmp_path_factory):
    oversized_fields = [
        f'"n": {LONG_NUMBER}',
        f'"d": {DEEP_LIST}',
        f'"{LONG_KEY}": 1',
        f'"t": "{LONG_TEXT}"',
    ]
    bodies = [
        make_response_body(f'"value": {n}, {field}')
        for n, field in enumerate(oversized_fields)
    ]
    bodies += [bodies[0][:-1], bodies[1] + "]", bodies[2].replace("body-bmi", "errors")]
    data_dir = str(tmp_path_factory.mktemp("outsized"))
    responses = [
        t.make_fitness_response(n, "body/bmi", body, owner_id=n)
        for n, body in enumerate(bodies)
    ]
    t.write_landing_file(data_dir, FITNESS_RESPONSES, responses)
    return data_dir


def test_oversized_ignored_field_does_not_invalidate_body(spark, outsized_dir):
    validated_df = DAILY_SERIES.screen(
        spark.read.parquet(f"{outsized_dir}/fitness_responses.parquet")
    )
    expected = [(n, float(n), None) for n in range(4)] + [
        (n, None, "bad_body") for n in (4, 5, 6)
    ]
    assert_rows(validated_df.select("response_id", "value", "reason"), expected)


def test_streaming_aggregation_includes_oversized_bodies(spark, outsized_dir):
    latest_df = stream_latest_vitals(spark, outsized_dir).select("owner_id", "value")
    assert_rows(latest_df, [(n, float(n)) for n in range(4)])


def test_schema_drift_reports_fields_of_oversized_bodies(spark, outsized_dir):
    expected = [("$", "object", 4), ("$.dateTime", "text", 4), ("$.value", "number", 4)]
    expected += [
        ("$.n", "number", 1),
        (f"$.{LONG_KEY}", "number", 1),
        ("$.t", "text", 1),
    ]
    expected += [("$.d" + "[]" * depth, "list", 1) for depth in range(1100)]
    drift_df = payload_schema_drift(spark, outsized_dir)
    assert_rows(drift_df.select("path", "json_type", "occurrences"), expected)


def test_handles_oversized_values_in_schema_fields(spark):
    body = make_response_body(
        f'"value": 0.{LONG_NUMBER}', f'"value": {DEEP_LIST}', '"value": 1, "value": "2"'
    )
    activity = {"id": 1, "moving_time": 1, "elapsed_time": 1, "name": LONG_TEXT}
    activity |= dict.fromkeys(
        ["start_date", "start_date_local"], "2023-07-01T08:00:00Z"
    )
    responses = [
        t.make_fitness_response(1, "body/bmi", body),
        t.make_fitness_response(2, "activities", [activity]),
    ]
    raw_df = t.make_df(spark, FITNESS_RESPONSES, responses)
    expected = [(7 / 9, None), (None, "bad_number"), (2.0, None)]
    assert_rows(DAILY_SERIES.screen(raw_df).select("value", "reason"), expected)
    activities_df = ACTIVITY.screen(raw_df).select(length("name"), "reason")
    assert_rows(activities_df, [(len(LONG_TEXT), None)])


@pytest.mark.parametrize("feed", FITNESS_FEEDS, ids=lambda feed: feed.stored.name)
def test_native_and_fallback_parsers_agree_on_adversarial_entries(spark, feed):
    raw_df = t.make_df(
        spark, FITNESS_RESPONSES, generate_adversarial_tables()["fitness_responses"]
    )
    padded_body = regexp_replace("body", r'^\{"', f'{{"padding": {LONG_NUMBER}, "')
    native_df, fallback_df = (
        feed.screen(df) for df in (raw_df, raw_df.withColumn("body", padded_body))
    )
    assert "MapInArrow" not in native_df._jdf.queryExecution().analyzed().toString()
    assert "MapInArrow" in fallback_df._jdf.queryExecution().analyzed().toString()
    assert_rows(fallback_df.drop("raw"), collect_rows(native_df.drop("raw")))

"""Parse and validate JSON responses from the wearable and activity services.

Each body contains one array. Its entries are parsed independently against a declared schema, so a
malformed entry does not invalidate the others. Numbers are declared as variants because they
arrive both quoted and unquoted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    isnull,
    to_json,
    try_variant_get,
    when,
)

from daybook.functions.conditions import any_of
from daybook.functions.parsing import (
    json_to_number,
    json_to_string,
    json_to_integer,
    parse_date,
    parse_instant,
    parse_local_date,
    parse_local_timestamp,
)
from daybook.functions.records import content_hash, find_last_record
from daybook.plans.ingest.feed import (
    WHOLE_ROW_POS,
    Feed,
    Watermark,
    validate_entries,
    explode_entries,
    is_malformed,
)
from daybook.plans.ingest.outsized import parse_oversized_entries, parse_lists
from daybook.schemas import (
    ACTIVITIES,
    ACTIVITY_FEED,
    DAILY_FEEDS,
    DAILY_READINGS,
    FITNESS_RESPONSES,
    HEART_DAYS,
    HEART_FEED,
    SLEEP_FEED,
    SLEEP_SESSIONS,
    Table,
    list_of,
    struct_of,
)

# Heart rate zones to ingest, mapping each output column to the wearable service's zone name.
HEART_ZONES = {"fat_burn": "Fat Burn", "cardio": "Cardio", "peak": "Peak"}

_DURATION_COLUMNS = ("moving_time", "elapsed_time")
_MEASURE_COLUMNS = tuple(
    name for name, data_type in ACTIVITIES.columns.items() if data_type == "double"
)

_SERIES_ENTRY_SCHEMA = struct_of(dateTime="string", value="variant")
_HEART_ENTRY_SCHEMA = struct_of(
    dateTime="string",
    value=struct_of(
        restingHeartRate="variant",
        heartRateZones=list_of(name="string", minutes="variant"),
    ),
)
_SLEEP_ENTRY_SCHEMA = struct_of(
    dateOfSleep="string",
    startTime="string",
    endTime="string",
    efficiency="variant",
    minutesAsleep="variant",
    awakeningsCount="variant",
)
_ACTIVITY_ENTRY_SCHEMA = struct_of(
    **dict.fromkeys(("start_date", "start_date_local", "name", "type"), "string"),
    **dict.fromkeys(("id", *_DURATION_COLUMNS, *_MEASURE_COLUMNS), "variant"),
)

ENTRY_SCHEMAS = {
    **dict.fromkeys(DAILY_FEEDS, _SERIES_ENTRY_SCHEMA),
    HEART_FEED: _HEART_ENTRY_SCHEMA,
    SLEEP_FEED: _SLEEP_ENTRY_SCHEMA,
    ACTIVITY_FEED: _ACTIVITY_ENTRY_SCHEMA,
}


def _entries(responses: DataFrame, feeds: Sequence[str], schema: str) -> DataFrame:
    """Explode the responses for ``feeds`` into rows with a typed ``entry`` and ``_raw`` text."""
    parsed, oversized = parse_lists(responses.filter(col("feed").isin(*feeds)), "_list")
    # Cast the array before exploding it so that Spark does not repeat the cast for every check.
    raw_and_typed = arrays_zip(
        try_variant_get("_list", "$", "array<variant>").alias("raw"),
        try_variant_get("_list", "$", f"array<{schema}>").alias("typed"),
    )
    keep_columns = ["response_id", "owner_id", "batch", "feed"]
    parsed = parsed.select(*keep_columns, "body", raw_and_typed.alias("_forms"))
    parsed = parsed.withColumn("_bad_body", when(isnull("_forms"), col("body")))
    entries = explode_entries(
        parsed, col("_forms"), [*keep_columns, "_bad_body"]
    ).select(
        *keep_columns,
        "entry_pos",
        coalesce("_bad_body", to_json("entry.raw")).alias("_raw"),
        col("entry.typed").alias("entry"),
    )
    return (
        entries
        if oversized is None
        else entries.union(parse_oversized_entries(oversized, keep_columns, schema))
    )


def _validate_typed_entries(typed: DataFrame, **error_conditions: Column) -> DataFrame:
    validated = validate_entries(
        typed,
        col("_raw"),
        bad_body=col("entry_pos") == WHOLE_ROW_POS,
        **error_conditions,
    )
    return validated.drop("_raw", "entry")


def _has_malformed_numbers(numbers: Mapping[str, Column]) -> Column:
    return any_of(
        is_malformed(json_to_string(value), name) for name, value in numbers.items()
    )


def _validate_wearable_entries(
    entries: DataFrame,
    table: Table,
    raw_date: Column,
    numbers: Mapping[str, Column],
    times: Mapping[str, Column],
) -> DataFrame:
    """Parse wearable entries, requiring a valid date. Numbers and times must be valid or absent."""
    typed = entries.withColumns(
        {
            "date": parse_date(raw_date),
            **{name: parse_local_timestamp(text) for name, text in times.items()},
            **{name: json_to_number(value) for name, value in numbers.items()},
        }
    )
    return _validate_typed_entries(
        typed.withColumn("id", content_hash(*table.key)),
        bad_date=isnull("date")
        | any_of(is_malformed(text, name) for name, text in times.items()),
        bad_number=_has_malformed_numbers(numbers),
    )


def screen_daily_series(responses: DataFrame) -> DataFrame:
    """Parse and validate the distance, weight, body fat and BMI entries."""
    entry = col("entry")
    entries = _entries(responses, DAILY_FEEDS, _SERIES_ENTRY_SCHEMA)
    numbers = {"value": entry["value"]}
    return _validate_wearable_entries(
        entries, DAILY_READINGS, entry["dateTime"], numbers, times={}
    )


def screen_heart_days(responses: DataFrame) -> DataFrame:
    """Flatten and validate heart rate entries, using the last occurrence of a duplicated zone."""
    entry = col("entry")
    entries = _entries(responses, [HEART_FEED], _HEART_ENTRY_SCHEMA)
    zones = entry["value"]["heartRateZones"]
    numbers = {
        **{
            name: find_last_record(zones, "name", zone)["minutes"]
            for name, zone in HEART_ZONES.items()
        },
        "resting_heart_rate": entry["value"]["restingHeartRate"],
    }
    return _validate_wearable_entries(
        entries, HEART_DAYS, entry["dateTime"], numbers, times={}
    )


def screen_sleep_sessions(responses: DataFrame) -> DataFrame:
    """Parse and validate sleep sessions, including naps. Each is assigned to its wake-up date."""
    entry = col("entry")
    entries = _entries(responses, [SLEEP_FEED], _SLEEP_ENTRY_SCHEMA)
    numbers = {
        "efficiency": entry["efficiency"],
        "minutes_asleep": entry["minutesAsleep"],
        "awakenings_count": entry["awakeningsCount"],
    }
    times = {"start_time": entry["startTime"], "end_time": entry["endTime"]}
    return _validate_wearable_entries(
        entries, SLEEP_SESSIONS, entry["dateOfSleep"], numbers, times
    )


def screen_activities(responses: DataFrame) -> DataFrame:
    """Parse and validate activities, dated by their local start time.

    Only the measures and text fields are optional.
    """
    entry = col("entry")
    measures = {name: entry[name] for name in _MEASURE_COLUMNS}
    typed = _entries(responses, [ACTIVITY_FEED], _ACTIVITY_ENTRY_SCHEMA).withColumns(
        {
            "date": parse_local_date(entry["start_date_local"]),
            "start_date": parse_instant(entry["start_date"]),
            "name": entry["name"],
            "type": entry["type"],
            **{
                name: json_to_integer(entry[name])
                for name in ("id", *_DURATION_COLUMNS)
            },
            **{name: json_to_number(value) for name, value in measures.items()},
        }
    )
    return _validate_typed_entries(
        typed,
        bad_id=isnull("id"),
        bad_date=isnull("date") | isnull("start_date"),
        bad_number=any_of(isnull(name) for name in _DURATION_COLUMNS)
        | _has_malformed_numbers(measures),
    )


_DEFAULT_START_DATE = date(2021, 10, 1)
_OWNER_WATERMARK = Watermark(("owner_id",), _DEFAULT_START_DATE)
_FEED_WATERMARK = Watermark(("owner_id", "feed"), _DEFAULT_START_DATE)

ACTIVITY = Feed(FITNESS_RESPONSES, ACTIVITIES, screen_activities, mark=_OWNER_WATERMARK)
HEART = Feed(FITNESS_RESPONSES, HEART_DAYS, screen_heart_days, mark=_OWNER_WATERMARK)
SLEEP = Feed(
    FITNESS_RESPONSES, SLEEP_SESSIONS, screen_sleep_sessions, mark=_OWNER_WATERMARK
)
DAILY_SERIES = Feed(
    FITNESS_RESPONSES,
    DAILY_READINGS,
    screen_daily_series,
    mark=_FEED_WATERMARK,
    split_by=("feed",),
)

FITNESS_FEEDS = (ACTIVITY, HEART, DAILY_SERIES, SLEEP)

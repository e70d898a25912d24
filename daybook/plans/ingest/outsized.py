"""Fallback parser for the rare fitness responses that exceed Spark's JSON size or depth limits.

Only these bodies are processed in Python, which splits their arrays into entries and prunes fields
that are not in the feed's schema. Spark then casts and validates those entries as usual.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, translate, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from daybook.functions import large_json
from daybook.functions.parsing import allow_duplicate_json_keys, get_json_field
from daybook.plans.ingest.feed import WHOLE_ROW_POS

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Entries = list[large_json.JsonNode] | None


def get_list_field_name(feed: Column) -> Column:
    """Return the name of a feed's JSON array field, e.g. ``body-bmi`` for ``body/bmi``."""
    return translate(feed, "/", "-")


def parse_lists(
    responses: DataFrame, output_column: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split responses into those parsed by Spark and those that need the fallback parser.

    The first DataFrame has the feed's array field in ``output_column``, or null for invalid JSON.
    Batch input is checked eagerly for oversized bodies, and the second result is ``None`` if there
    are none. This keeps Python execution out of most query plans.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    list_field = get_json_field(col("body"), get_list_field_name(col("feed")))
    is_large = large_json.may_exceed_limits(col("body"))
    is_oversized = when(is_large, list_field.isNull()).otherwise(False)
    oversized = responses.where(is_oversized)
    if not responses.isStreaming and oversized.isEmpty():
        return responses.withColumn(output_column, list_field), None
    return (
        responses.where(~is_oversized).withColumn(output_column, list_field),
        oversized,
    )


def parse_oversized_entries(
    responses: DataFrame, keep_columns: Sequence[str], schema: str
) -> DataFrame:
    """Return one row per entry with its ``entry_pos``, ``_raw`` text and typed ``entry``.

    A malformed body produces a single row at ``WHOLE_ROW_POS``.
    """
    entry_type = DataType.fromDDL(schema)

    def split_entries(body: str, entries: Entries) -> Iterator[tuple]:
        if entries is None:
            yield WHOLE_ROW_POS, body, None
        for pos, entry in enumerate(entries or ()):
            yield pos, body[entry.start : entry.end], large_json.prune_to_schema(
                body, entry, entry_type
            )

    exploded = _flat_map_bodies(
        responses,
        keep_columns,
        split_entries,
        "entry_pos int, _raw string, entry string",
    )
    return exploded.withColumn(
        "entry", large_json.parse_pruned_json(col("entry"), schema)
    )


def count_oversized_value_types(
    responses: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Count the ``values`` in each body's entries by ``path`` and ``json_type``."""

    def count_types(body: str, entries: Entries) -> Iterator[tuple]:
        type_counts = Counter()
        for entry in entries or ():
            type_counts.update(large_json.iter_paths_and_types(body, entry))
        for (path, json_type), count in type_counts.items():
            # A key may contain an escaped lone surrogate, which cannot be encoded as UTF-8.
            yield path.encode(errors="replace").decode(), json_type, count

    return _flat_map_bodies(
        responses,
        keep_columns,
        count_types,
        "path string, json_type string, values bigint",
    )


def _flat_map_bodies(
    responses: DataFrame,
    keep_columns: Sequence[str],
    map_fn: Callable[[str, Entries], Iterable[tuple]],
    added_columns_ddl: str,
) -> DataFrame:
    """Flat-map ``map_fn`` over the response bodies, prepending ``keep_columns`` to each row."""
    schema = StructType(
        [
            *responses.select(*keep_columns).schema,
            *StructType.fromDDL(added_columns_ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for response in zip(*batch.columns):
                *passthrough, body, field_name = (value.as_py() for value in response)
                if rows := [
                    (*passthrough, *row)
                    for row in map_fn(body, _extract_entries(body, field_name))
                ]:
                    yield pa.record_batch(
                        list(map(list, zip(*rows))), schema=arrow_schema
                    )

    bodies = responses.select(
        *keep_columns, make_valid_utf8("body"), get_list_field_name(col("feed"))
    )
    return bodies.mapInArrow(map_batches, schema)


def _extract_entries(body: str, field_name: str) -> Entries:
    try:
        members = large_json.parse_json_tree(body).parts
    except ValueError:
        return None
    entries = (
        members[field_name].parts
        if isinstance(members, dict) and field_name in members
        else None
    )
    return entries if isinstance(entries, list) else None

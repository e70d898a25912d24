"""Detect schema drift by comparing fitness feed payloads with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    map_entries,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from daybook.functions.conditions import any_of, first_matching_name
from daybook.operators.shaping import stack
from daybook.plans.ingest.fitness import ENTRY_SCHEMAS
from daybook.plans.ingest.outsized import count_oversized_value_types, parse_lists
from daybook.schemas import FITNESS_RESPONSES
from daybook.sources.data_folder import DataFolder
from daybook.sources.scratch import materialize

_RESPONSE_COLUMNS = ["feed", "response_id", "owner_id", "fetched_at"]
_FIELD_KEY = ["feed", "path", "json_type"]
_LEVELS_PER_PASS = 6


def iter_schema_paths(dtype: DataType, path: str = "$") -> Iterator[str]:
    """Yield ``path`` and the path of every field and array element nested in ``dtype``."""
    yield path
    if isinstance(dtype, ArrayType):
        yield from iter_schema_paths(dtype.elementType, f"{path}[]")
    elif isinstance(dtype, StructType):
        for field in dtype:
            yield from iter_schema_paths(field.dataType, f"{path}.{field.name}")


def _flatten_one_level(df: DataFrame) -> DataFrame:
    """Expand each unprocessed ``value`` into a row with its ``json_type`` and one row per child."""
    value = col("value")
    path = col("path")
    variant_schema = col("kind")
    json_type = first_matching_name(
        object=variant_schema.startswith("OBJECT"),
        list=variant_schema.startswith("ARRAY"),
        text=variant_schema == "STRING",
        boolean=variant_schema == "BOOLEAN",
        null=variant_schema == "VOID",
        number=variant_schema.isNotNull(),
    )
    members = transform(
        map_entries(value.try_cast("map<string, variant>")),
        lambda member: struct(concat(path, lit("."), member["key"]), member["value"]),
    )
    elements = transform(
        value.try_cast("array<variant>"),
        lambda element: struct(concat(path, lit("[]")), element),
    )
    node_schema = "struct<path: string, value: variant>"
    children = coalesce(
        *(nodes.cast(f"array<{node_schema}>") for nodes in (members, elements, array()))
    )
    parent_type = when(col("pos") == 0, col("json_type")).alias("json_type")
    parent = array(struct(path, lit(None).cast("variant")).cast(node_schema))
    return (
        df.withColumn("kind", schema_of_variant(value))
        .withColumn("json_type", coalesce("json_type", json_type))
        .select(*_RESPONSE_COLUMNS, "json_type", posexplode(concat(parent, children)))
        .select(*_RESPONSE_COLUMNS, parent_type, "col.*")
    )


def infer_value_types(responses_df: DataFrame) -> DataFrame:
    """Return ``path``, ``json_type`` and a ``values`` count for all entries and nested values."""
    parsed_df, oversized_df = parse_lists(responses_df, "entries")
    pending_df = parsed_df.select(
        *_RESPONSE_COLUMNS,
        lit(None).cast("string").alias("json_type"),
        lit("$").alias("path"),
        explode(col("entries").try_cast("array<variant>")).alias("value"),
    )
    resolved_dfs = []
    while not (resolved_dfs and pending_df.isEmpty()):
        for _ in range(_LEVELS_PER_PASS):
            pending_df = _flatten_one_level(pending_df)
        flattened_df = materialize(pending_df)
        resolved_dfs.append(flattened_df.dropna(subset="json_type").drop("value"))
        pending_df = flattened_df.filter(isnull("json_type"))
    counts_df = stack(resolved_dfs).withColumn("values", lit(1))
    if oversized_df is None:
        return counts_df
    return counts_df.unionByName(
        count_oversized_value_types(oversized_df, _RESPONSE_COLUMNS)
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fitness feed's observed fields and types, and whether each field is declared."""
    is_declared = any_of(
        (col("feed") == feed)
        & col("path").isin(*iter_schema_paths(DataType.fromDDL(schema)))
        for feed, schema in ENTRY_SCHEMAS.items()
    )
    return (
        infer_value_types(DataFolder(spark, data_dir).read_spread(FITNESS_RESPONSES))
        .groupBy(*_FIELD_KEY, "owner_id")
        .agg(
            F.sum("values").alias("occurrences"),
            count_distinct("response_id").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .groupBy(*_FIELD_KEY)
        .agg(
            is_declared.alias("is_declared"),
            F.sum("occurrences").alias("occurrences"),
            F.sum("responses").alias("responses"),
            count("*").alias("owners"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )

"""Apply vectorized kernels to a DataFrame in slices of bounded size.

An Arrow batch is copied several times off-heap on its way to Python, so the session's batch size
limit is set to 8 MB. Kernels need many times their input size in working memory, so each batch is
split further into slices. A row larger than the slice size is processed whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from daybook.llm.arrays import run_start_mask

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps column names to Arrow arrays, NumPy arrays or lists. Missing columns are filled with nulls.
Columns = Mapping[str, Any]


def iter_slices(
    batch: pa.RecordBatch, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices holding about ``limit`` bytes of string and binary data each."""
    row_sizes = np.full(len(batch), 8, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(run_start_mask(np.cumsum(row_sizes) // limit))
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_stream(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` once per partition, passing it an ordered iterator of the slices."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (part for batch in batches for part in iter_slices(batch, slice_bytes))
        for columns in kernel(slices):
            if n_rows := len(next(iter(columns.values()), ())):
                arrays = [
                    _to_arrow_array(columns.get(f.name), f.type, n_rows)
                    for f in arrow_schema
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # The worker is reused, and its allocators would otherwise retain this task's peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(run_kernel, schema)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each slice independently."""
    return map_stream(df, lambda slices: map(kernel, slices), schema, slice_bytes)


def with_computed_columns(
    df: DataFrame,
    inputs: Mapping[str, str],
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    drop: Iterable[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``kernel`` with one output row per input row.

    ``inputs`` maps the kernel's input names to source columns. New columns replace existing ones
    with the same name. All other columns not in ``drop`` pass through, regardless of their names.
    """
    added_schema = StructType.fromDDL(schema)
    excluded = {name.lower() for name in [*added_schema.names, *drop]}
    aliased = {f"_{index}": field for index, field in enumerate(df.schema)}
    passthrough = {
        alias: field
        for alias, field in aliased.items()
        if field.name.lower() not in excluded
    }
    input_aliases = [f"_{df.columns.index(column)}" for column in inputs.values()]
    passthrough_aliases = list(passthrough)
    names = list(inputs)

    def append_columns(batch: pa.RecordBatch) -> Columns:
        computed = kernel(batch.select(input_aliases).rename_columns(names))
        return {**{alias: batch[alias] for alias in passthrough_aliases}, **computed}

    result = map_slices(
        df.toDF(*aliased).select(
            *dict.fromkeys([*passthrough_aliases, *input_aliases])
        ),
        append_columns,
        StructType(
            [
                *(StructField(alias, f.dataType) for alias, f in passthrough.items()),
                *added_schema,
            ]
        ),
        slice_bytes,
    )
    return result.toDF(
        *(field.name for field in passthrough.values()), *added_schema.names
    )


def rows_to_columns(records: Iterable[tuple], names: Iterable[str]) -> Columns:
    """Transpose row tuples into a mapping of column names to values."""
    return dict(zip(names, zip(*records)))


def _to_arrow_array(values: Any, dtype: pa.DataType, length: int) -> pa.Array:
    if values is None:
        return pa.nulls(length, dtype)
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )

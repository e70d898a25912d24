"""Skew-tolerant joins between a large table and a smaller lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

from daybook.operators.shaping import make_unique_column_name

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
NUM_SALTS = 8

# Per-row and per-field overhead in a broadcast hash table, excluding variable-length data.
_ROW_BYTES = 24
_FIELD_BYTES = 8


def fits_broadcast(rows: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Scan a DataFrame and return whether it is small enough to broadcast.

    The size of a nested value is estimated from its JSON length.
    """
    fixed_row_bytes = _ROW_BYTES + _FIELD_BYTES * len(rows.columns)
    varlen_exprs = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    varlen_exprs += [
        f"to_json({name})" for name, dtype in rows.dtypes if dtype.endswith(">")
    ]
    length_exprs = (f"sum(octet_length({expr}))" for expr in varlen_exprs)
    sizes = rows.selectExpr(f"count(*) * {fixed_row_bytes}", *length_exprs).first()
    return sum(size or 0 for size in sizes) <= limit


def join_where(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    where: Column | None,
    how: str,
) -> DataFrame:
    """Join on ``key`` and an optional extra condition, keeping one copy of the key columns."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"unsupported join type {how!r}: the result takes its key from the left"
        )
    right_aliases = {
        name: make_unique_column_name(left, f"_right_{name}") for name in key
    }
    keys_match = F.expr(
        " AND ".join(f"{name} = {alias}" for name, alias in right_aliases.items())
    )
    condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``key`` and ``where``, salting the key to reduce skew.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. ``lookup`` is
    replicated once per salt. Salting also forces both sides to shuffle for the join itself, even
    when ``lookup`` was just aggregated by ``key``. Adaptive query execution (AQE) needs that plan
    to split any partitions that are still skewed. For a large lookup, use ``salts=1``, which avoids
    replication and relies on AQE alone.
    """
    salt_col = make_unique_column_name(rows, "_salt")
    salted_df = rows.withColumn(salt_col, pmod(F.hash(*spread_by), lit(salts)))
    return join_where(
        salted_df,
        _replicate_per_salt(lookup, salt_col, salts),
        [*key, salt_col],
        where,
        how,
    ).drop(salt_col)


def _replicate_per_salt(lookup: DataFrame, salt_col: str, salts: int) -> DataFrame:
    """Replicate ``lookup`` once per salt value.

    Uses a cross join because Spark's size estimate ignores rows added by ``explode``, which would
    cause it to broadcast the replicated table.
    """
    if salts == 1:
        return lookup.selectExpr("*", f"explode(sequence(0, 0)) AS {salt_col}")
    salts_df = lookup.sparkSession.range(salts, numPartitions=1).selectExpr(
        f"int(id) AS {salt_col}"
    )
    return lookup.crossJoin(broadcast(salts_df))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    limit: int = BROADCAST_THRESHOLD_BYTES,
    where: Column | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` fits within ``limit`` bytes, otherwise a salted join."""
    if fits_broadcast(lookup, limit):
        return join_where(rows, broadcast(lookup), key, where, how)
    return salted_join(rows, lookup, key, spread_by, how, where)

"""Cache DataFrames across Spark actions and run actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 12


@contextmanager
def cached(*frames: DataFrame) -> Iterator[tuple[DataFrame, ...]]:
    """Persist ``frames`` until the context exits. Spark recomputes any lost cache blocks."""
    try:
        yield tuple(df.persist() for df in frames)
    finally:
        for df in frames:
            df.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent ``actions`` with :func:`map_concurrently` and return their results."""
    return map_concurrently(spark, lambda action: action(), actions)


def map_concurrently(
    spark: SparkSession, action: Callable[..., Result], *iterables: Iterable
) -> list[Result]:
    """Map ``action`` over ``iterables`` concurrently so stragglers don't leave the cluster idle.

    Waits for all calls to finish before returning or raising the first failure. Each call inherits
    the caller's job group and scheduler pool.
    """
    call_args = list(zip(*iterables, strict=True))
    if len(call_args) <= 1:
        return [action(*args) for args in call_args]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in call_args
        ]
    return [future.result() for future in futures]

"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.filesystem import create_temporary_folder, temporary_folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MaterializeFn = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the checkpoint directory, deleted when the application exits."""
    return create_temporary_folder(spark, shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch folder and return a DataFrame that reads them back.

    This truncates the lineage like a checkpoint. Using Parquet also allows column pruning and
    gives the planner accurate size statistics.
    """
    return _materialize_to_parquet(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function like :func:`materialize` whose files are deleted when the context exits.

    The function also cleans up each result's shuffle files as soon as it is written. Spark would
    otherwise keep them until a later garbage collection.
    """

    def materialize_with_cleanup(rows: DataFrame) -> DataFrame:
        conf = rows.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return _materialize_to_parquet(rows, folder)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    with temporary_folder(spark, shared_folder(spark)) as folder:
        yield materialize_with_cleanup


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows-{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

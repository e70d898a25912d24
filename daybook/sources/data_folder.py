"""Access to the input tables in a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.shaping import conform_to_schema
from daybook.schemas import Table
from daybook.settings import ALL_DATES, DateRange
from daybook.sources.filesystem import exists, is_file, literal_path
from daybook.sources.warehouse import Warehouse

_MIN_BYTES_PER_TASK = 192 * 1024
_ROW_GROUP_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class DataFolder:
    """A folder with one ``<table>.parquet`` file or subfolder per table.

    Tables are read with their declared schemas to avoid the cost of schema inference. Jobs treat
    this folder as read-only. The load jobs' output folder can also be used as a data folder, so
    any report can run against the most recently loaded tables. In that case, landed tables and
    settings are read from the original input folder.
    """

    spark: SparkSession
    path: str

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists in this folder."""
        return exists(self.spark, self._path_of(table)) or self._as_warehouse().holds(
            table
        )

    def read(self, table: Table, date_range: DateRange = ALL_DATES) -> DataFrame:
        """Read an existing ``table`` for ``date_range``, pruning loaded tables by month."""
        if self._as_warehouse().holds(table):
            return self._as_warehouse().read(table, date_range)
        df = self.spark.read.schema(table.ddl).parquet(self._path_of(table))
        return df if date_range == ALL_DATES else df.filter(date_range.covers())

    def read_files(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the :meth:`files` of ``table``."""
        return self.spark.read.schema(table.ddl).parquet(*map(literal_path, paths))

    def read_spread(self, table: Table) -> DataFrame:
        """Read all of ``table``, repartitioned for compute-heavy work; see :meth:`spread`."""
        return self.spread(self.read(table), table)

    def files(self, table: Table) -> DataFrame:
        """List the ``path``, ``bytes`` and ``modified`` time of each current file of ``table``."""
        files_df = self.spark.read.load(self._path_of(table), "binaryFile")
        return files_df.selectExpr(
            "path", "length AS bytes", "modificationTime AS modified"
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream the existing and newly arriving files of ``table``, oldest first."""
        if self._as_warehouse().holds(table):
            raise ValueError(
                f"{table.name} is streamed from a data folder, not an output folder"
            )
        reader = self.spark.readStream.schema(table.ddl)
        path = self._path_of(table)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if is_file(self.spark, path):
            # The file stream source needs a folder or a glob, so match a single file with a glob.
            path = f"{path.rpartition('/')[0]}/{{{table.name}}}.parquet"
        # By default, Spark skips files modified more than a week before the newest one.
        return reader.option("maxFileAge", "36500d").parquet(path)

    def spread(self, df: DataFrame, table: Table) -> DataFrame:
        """Repartition ``df`` to increase parallelism if its files are too small to use all cores.

        Each Parquet row group is read by a single task, and a small file often has only one.
        Tiny tables and those with at least one row group per core are returned unchanged. The
        size comes from the plan statistics that Spark collected when listing the files.
        """
        size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
        if num_partitions < 2 or size_bytes >= cores * _ROW_GROUP_BYTES:
            return df
        # A single-column key is unique, so hashing it is as even as round-robin, and cheaper.
        return df.repartition(
            num_partitions, *(table.key if len(table.key) == 1 else ())
        )

    def add(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``table`` as new files."""
        conform_to_schema(df, table).write.mode("append").parquet(self._path_of(table))

    def _as_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.path)

    def _path_of(self, table: Table) -> str:
        table_path = f"{self.path}/{table.name}.parquet"
        if exists(self.spark, table_path):
            return table_path
        return (
            f"{self._as_warehouse().input_folder() or self.path}/{table.name}.parquet"
        )

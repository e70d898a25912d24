"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the sorted names in ``folder`` matching a glob ``pattern``; empty if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, _get_hadoop_class(spark, "GlobFilter")(pattern)
    )
    # Join the paths in the JVM, since one Py4J call per name is slow for large listings.
    paths = _get_hadoop_class(spark, "FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("/\n/")
    )
    return sorted(
        path.rpartition("/")[2] for path in joined_paths.split("/\n/") if path
    )


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(text.encode())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, failing if it exists. It is empty, so it is never partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file to ``new_path``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_hadoop_class(spark, "Path")(new_path)):
        raise OSError(f"could not rename {path} to {new_path}")


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/daybook-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` and delete it when the context exits."""
    path = create_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

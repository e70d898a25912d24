"""Fault injection helpers that simulate an application crash at critical points in a job."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from daybook.sources import warehouse


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the mtime of each file under ``directory``, to check that a rerun writes nothing."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def corrupt_files(directory: str | Path, pattern: str) -> None:
    """Zero out matching files to make them unreadable, preserving their size and timestamps."""
    files = list(Path(directory).glob(pattern))
    assert files
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@contextmanager
def stopped_at(label: str, committed: bool = False) -> Iterator[None]:
    """Inject a failure at commit ``label``, after its files are written, and expect the block to raise.

    The failure occurs just before the commit marker is created, or just after if ``committed``.
    """
    original_create_marker = warehouse.create_marker

    def failing_create_marker(spark, path):
        if committed or not path.endswith(label):
            original_create_marker(spark, path)
        if path.endswith(label):
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warehouse, "create_marker", failing_create_marker)
        with pytest.raises(Exception, match="stopped for the test"):
            yield

"""Unoptimised DuckDB reference queries that define each job's expected output.

Each query lives in a ``.sql`` file next to its job, and the tests compare their results. A file
can include another with ``{{name}}``, or with ``{{name argument}}`` to substitute its ``$1``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?(.*?)\}\}", re.DOTALL)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_find_sql_files())


def load(name: str, argument: str = "") -> str:
    """Load query ``name`` and expand its includes. It reads views named after the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").replace("$1", argument)
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load(*match.groups())})", sql)

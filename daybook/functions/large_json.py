"""Fallback parser for valid JSON that exceeds the limits of Spark's variant parser.

Spark rejects an entire document for a number of over 1,000 digits, 1,000 levels of nesting, a key
of 50,000 characters, a string of 20 million characters, or a total size of 128 MiB. This parser is
limited only by task memory. It is much slower, so use it only for documents that Spark rejects.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, octet_length, replace
from pyspark.sql.types import ArrayType, DataType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Thresholds safely below the limits of Spark's parser.
_SAFE_KEY_BYTES = 45_000
_SAFE_DIGITS = _SAFE_DEPTH = 900

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_LITERAL_PATTERN = re.compile(
    r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "list",
    '"': "text",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def may_exceed_limits(text: Column) -> Column:
    """Check whether ``text`` may exceed Spark's parser limits, with no false negatives."""
    num_bytes = octet_length(text)
    num_brackets = num_bytes - octet_length(replace(replace(text, lit("[")), lit("{")))
    has_long_number = text.rlike(f"[0-9][0-9.eE+-]{{{_SAFE_DIGITS}}}")
    return (
        (num_bytes > _SAFE_KEY_BYTES) | (num_brackets > _SAFE_DEPTH) | has_long_number
    ).eqNullSafe(True)


def parse_pruned_json(text: Column, schema: str) -> Column:
    """Parse the output of :func:`prune_to_schema` using ``schema``, with no string length limit."""
    return from_json(text, schema, {"maxStringLen": str(2**31 - 1)})


@dataclass
class JsonNode:
    """A JSON value's offsets in the source text. ``parts`` holds object or array children."""

    start: int
    end: int = 0
    parts: dict[str, JsonNode] | list[JsonNode] | None = None


def parse_json_tree(text: str) -> JsonNode:
    """Parse ``text`` into a tree of nodes, keeping the last value for duplicate keys.

    Raise ``ValueError`` unless the entire text is valid JSON.
    """
    sentinel = JsonNode(0, parts=[])
    stack, pos = [sentinel], _skip_whitespace(text, 0)
    while True:
        siblings = stack[-1].parts
        if isinstance(siblings, dict):
            key, pos = _scan_string(text, pos)
            siblings[key] = node = JsonNode(_consume_delimiter(":", text, pos))
        else:
            siblings.append(node := JsonNode(pos))
        first_char = text[node.start : node.start + 1]
        if first_char in _CLOSING_BRACKETS:
            node.parts = {} if first_char == "{" else []
            stack.append(node)
            pos = _skip_whitespace(text, node.start + 1)
            if not text.startswith(_CLOSING_BRACKETS[first_char], pos):
                continue
        else:
            literal_match = _LITERAL_PATTERN.match(text, node.start)
            node.end = (
                literal_match.end()
                if literal_match
                else _scan_string(text, node.start)[1]
            )
            pos = _skip_whitespace(text, node.end)
        while len(stack) > 1 and text.startswith(
            _CLOSING_BRACKETS[text[stack[-1].start]], pos
        ):
            stack.pop().end, pos = pos + 1, _skip_whitespace(text, pos + 1)
        if len(stack) > 1:
            pos = _consume_delimiter(",", text, pos)
        elif pos == len(text):
            return sentinel.parts[0]
        else:
            raise ValueError(f"text follows the value at {pos}")


def prune_to_schema(text: str, node: JsonNode, data_type: DataType) -> str:
    """Serialize ``node`` to JSON, keeping only the fields declared in ``data_type``.

    An object or array where a scalar is expected becomes a string, and any other structural
    mismatch becomes null. Oversized numbers are rounded to double precision.
    """
    if isinstance(data_type, StructType) and isinstance(node.parts, dict):
        members = (
            f"{json.dumps(field.name)}:{prune_to_schema(text, node.parts[field.name], field.dataType)}"
            for field in data_type
            if field.name in node.parts
        )
        return "{" + ",".join(members) + "}"
    if isinstance(data_type, ArrayType) and isinstance(node.parts, list):
        return (
            "["
            + ",".join(
                prune_to_schema(text, child, data_type.elementType)
                for child in node.parts
            )
            + "]"
        )
    if isinstance(data_type, StructType | ArrayType):
        return "null"
    raw_json = text[node.start : node.end]
    if node.parts is not None:
        return json.dumps(raw_json)
    if raw_json[0] not in _TYPE_BY_FIRST_CHAR and len(raw_json) > _SAFE_DIGITS:
        return f"{float(raw_json):.17e}".replace("inf", "1e999")
    return raw_json


def iter_paths_and_types(text: str, node: JsonNode) -> Iterator[tuple[str, str]]:
    """Yield the JSON path (rooted at ``$``) and type of ``node`` and all its descendants."""
    stack = [("$", node)]
    while stack:
        path, node = stack.pop()
        yield path, _TYPE_BY_FIRST_CHAR.get(text[node.start], "number")
        if isinstance(node.parts, dict):
            stack += ((f"{path}.{key}", child) for key, child in node.parts.items())
        elif node.parts:
            element_path = f"{path}[]"
            stack += ((element_path, child) for child in node.parts)


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE_PATTERN.match(text, pos).end()


def _consume_delimiter(delimiter: str, text: str, pos: int) -> int:
    pos = _skip_whitespace(text, pos)
    if not text.startswith(delimiter, pos):
        raise ValueError(f"expected {delimiter} at {pos}")
    return _skip_whitespace(text, pos + 1)


def _scan_string(text: str, pos: int) -> tuple[str, int]:
    if not text.startswith('"', pos):
        raise ValueError(f"expected a string at {pos}")
    return json.decoder.scanstring(text, pos + 1)

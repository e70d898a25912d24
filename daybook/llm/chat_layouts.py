"""Normalize chat records in various JSON layouts to a list of turns, using only built-in functions.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].content``. Only
paths declared by a layout are included, so ids and other extra fields do not affect it. The
fingerprint selects a :class:`Layout`, which defines how to extract the turns. Supporting a new
dataset only requires declaring a new layout.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    format_string,
    json_object_keys,
    lit,
    map_from_arrays,
    nullif,
    octet_length,
    raise_error,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from daybook.functions.parsing import allow_duplicate_json_keys
from daybook.operators.shaping import make_unique_column_name

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# JSON up to this size cannot hit the parser's limits on total size or string length.
_SAFE_RECORD_BYTES = 16 << 20


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role, read from the ``text`` field. May be absent if ``optional``.

    If the ``context`` field is present and non-empty, it is appended after a blank line.
    """

    role: str
    text: str
    context: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        return {
            self.text: not self.optional,
            **({self.context: False} if self.context else {}),
        }

    def read(self, record: Column) -> Column:
        """Extract this turn from a parsed record as an array of at most one element."""
        text = _get_string(record, self.text)
        context = (
            [nullif(_get_string(record, self.context), lit(""))] if self.context else []
        )
        turns = array(_make_turn(lit(self.role), concat_ws("\n\n", text, *context)))
        return when(
            text.isNull() & self.optional, array().cast(TURNS_SCHEMA)
        ).otherwise(turns)


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the array at ``path``, read from its ``role`` and ``text`` fields.

    If ``part`` is set, the text may be an array of scalars and objects with that field, which are
    concatenated. ``aliases`` maps this layout's role names to the canonical ones.
    """

    path: str
    role: str
    text: str
    part: str | None = None
    aliases: tuple[tuple[str, str], ...] = ()

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        role_path = f"{self.path}[].{self.role}"
        text_path = f"{self.path}[].{self.text}"
        part_paths = {f"{text_path}[].{self.part}": True} if self.part else {}
        return {role_path: True, text_path: not self.part, **part_paths}

    def read(self, record: Column) -> Column:
        """Extract the array of turns from a parsed record."""
        return transform(_get_array(record, self.path), self._read_one)

    def _read_one(self, element: Column) -> Column:
        role = _get_string(element, self.role)
        text = _get_string(element, self.text)
        mapped_roles = [
            when(role == alias, canonical) for alias, canonical in self.aliases
        ]
        if self.part:
            parts = transform(_get_array(element, self.text), self._read_part)
            text = coalesce(array_join(parts, ""), text)
        return _make_turn(coalesce(*mapped_roles, role), text)

    def _read_part(self, part: Column) -> Column:
        return when(_is_scalar(part), part.try_cast("string")).otherwise(
            _get_string(part, self.part)
        )


@dataclass(frozen=True)
class Layout:
    """Maps one record format to turns. Fields listed in ``unread`` are allowed but ignored."""

    name: str
    sources: tuple[Turn | TurnList, ...]
    unread: tuple[str, ...] = ()

    def shapes(self) -> Iterator[tuple[str, ...]]:
        """Yield every combination of field paths this layout accepts, as a sorted tuple."""
        paths = dict.fromkeys(self.unread, False)
        for source in self.sources:
            paths.update(source.paths())
        required = [path for path, is_required in paths.items() if is_required]
        optional = [path for path, is_required in paths.items() if not is_required]
        for n in range(len(optional) + 1):
            yield from (
                tuple(sorted([*required, *subset]))
                for subset in combinations(optional, n)
            )

    def read(self, record: Column) -> Column:
        """Extract all turns from a parsed record."""
        return concat(*(source.read(record) for source in self.sources))


_SYSTEM_TURN = Turn("system", "system", optional=True)
_SPEAKER_ROLES = (("human", "user"), ("gpt", "assistant"))

LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_TURN, TurnList("messages", "role", "content")),
        unread=("prompt",),
    ),
    Layout(
        "message_parts",
        (_SYSTEM_TURN, TurnList("messages", "role", "content", part="text")),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            TurnList("conversations", "from", "value", aliases=_SPEAKER_ROLES),
        ),
    ),
    Layout("dialog", (TurnList("dialog.turns", "author.role", "text"),)),
    Layout(
        "completion",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")),
    ),
    Layout(
        "response",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")),
    ),
    Layout(
        "question",
        (_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", context="input"),
            Turn("assistant", "output"),
        ),
        unread=("prompt",),
    ),
)


def with_canonical_turns(
    df: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``column`` and add ``fingerprint``, ``layout`` and ``turns`` columns.

    Each turn has a ``role`` and a ``text``, with nulls replaced by empty strings. Null, malformed
    and unrecognized records are kept with a null layout and null turns, so they can be counted and
    a layout added for them. Rows are converted independently, without deduplication, and the new
    columns replace any with the same names. For duplicate JSON keys the last value is used, which
    requires this function to enable ``spark.sql.variant.allowDuplicateKeys`` on the session.

    Spark parses up to 128 MiB per record and 20 million characters per string. Larger records raise
    an error; use ``chat_template.split_turns`` to split a long conversation into chunks that fit.
    """
    shapes = [(shape, layout.name) for layout in layouts for shape in layout.shapes()]
    if len(dict(shapes)) < len(shapes):
        raise ValueError("two layouts fit records with the same fields")
    allow_duplicate_json_keys(df.sparkSession)
    known_paths = sorted({path for shape, _ in shapes for path in shape})
    parsed_col = make_unique_column_name(df, "parsed")
    present_paths = [
        when(_has_path(col(parsed_col), path), path) for path in known_paths
    ]
    layout_by_fingerprint = map_from_arrays(
        array(*(xxhash64(lit(" ".join(shape))) for shape, _ in shapes)),
        lit([name for _, name in shapes]),
    )
    turns = coalesce(
        *(
            when(col("layout") == layout.name, layout.read(col(parsed_col)))
            for layout in layouts
        )
    )
    return (
        # Explode a single-element array so the optimizer does not re-parse the JSON for each field.
        df.withColumn(parsed_col, explode(array(_parse_record(column))))
        .withColumn("fingerprint", xxhash64(concat_ws(" ", *present_paths)))
        .withColumn("layout", layout_by_fingerprint[col("fingerprint")])
        .withColumn("turns", turns)
        .drop(parsed_col)
    )


def _parse_record(column: str) -> Column:
    """Parse JSON, returning null for malformed records and raising for valid but oversized ones.

    ``try_parse_json`` alone returns null in both cases.
    """
    size = octet_length(column)
    is_too_large = (size > _SAFE_RECORD_BYTES) & json_object_keys(column).isNotNull()
    error = raise_error(
        format_string("a chat record of %d bytes is too large to parse", size)
    )
    return coalesce(try_parse_json(column), when(is_too_large, error))


def _has_path(value: Column, path: str) -> Column:
    """Check whether ``path`` resolves to a scalar or JSON null. ``[]`` matches any array element."""
    head, _, rest = path.partition("[].")
    if rest:
        return exists(_get_array(value, head), lambda element: _has_path(element, rest))
    return _is_scalar(try_variant_get(value, f"$.{path}", "variant"))


def _is_scalar(value: Column) -> Column:
    schema = schema_of_variant(value)
    return ~schema.startswith("ARRAY") & ~schema.startswith("OBJECT")


def _get_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _get_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )

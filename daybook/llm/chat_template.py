"""Format chat turns as training text with a loss mask, and parse that text back into turns.

All logic is implemented as column expressions using built-in functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

CHUNK_BYTES = 8 << 20

_ESCAPE = "\\"
# Per-turn overhead in a parsed record, excluding the role and text.
_TURN_BYTES = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Roles and texts are escaped so they cannot be mistaken for a marker or a ``reserved`` string.
    Backslashes are doubled, and a backslash is inserted after the first character of each control
    string. The escaping is reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.control_strings()
        has_conflict = any(
            _ESCAPE in control
            or control[0] in other[1:]
            or (control != other and other.startswith(control))
            for control, other in product(controls, repeat=2)
            if control
        )
        if (
            has_conflict
            or min(map(len, controls)) < 2
            or len(set(controls)) < len(controls)
        ):
            raise ValueError(
                "control strings must be distinct, and none may begin inside another"
            )

    def control_strings(self) -> tuple[str, ...]:
        """Return the markers and reserved strings that must be escaped."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all backslashes and control strings in ``text``."""
        return reduce(
            lambda acc, old: replace(acc, lit(old), lit(old[0] + _ESCAPE + old[1:])),
            (_ESCAPE, *self.control_strings()),
            coalesce(text, lit("")),
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`. Also works on a concatenation of escaped strings."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, turns: Column) -> Column:
        """Format a conversation as consecutive ``text`` segments, each with a ``loss`` flag."""

        def format_turn(turn: Column) -> Column:
            role = self.escape(turn["role"])
            header = concat(lit(self.turn_start), role, lit(self.text_start))
            has_loss = coalesce(turn["role"].isin(*self.trained_roles), lit(False))
            parts = (
                (header, False),
                (self.escape(turn["text"]), has_loss),
                (self.turn_end, False),
            )
            return array(
                *(
                    struct(lit(t).alias("text"), lit(loss).alias("loss"))
                    for t, loss in parts
                )
            )

        return flatten(transform(turns, format_turn))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            body = substr(formatted_turn, lit(len(self.turn_start) + 1))
            role, text = (
                substring_index(body, self.text_start, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def trained_text(self, segments: Column) -> Column:
        """Concatenate and unescape the text of all segments that contribute to the loss."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return self.unescape(array_join(loss_segments["text"], ""))


def format_chats(df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format each row's ``turns``, adding the text as ``formatted`` and loss mask as ``segments``.

    The segments concatenate to the formatted text. Tokenizing them separately ensures that no token
    crosses a mask boundary. Only the trained roles' text contributes to the loss; markers do not.

    A null role or text is treated as empty. An empty ``turns`` array produces an empty string, and
    a null one produces null. The new columns replace any with the same names.
    """
    return df.withColumn("segments", template.segments(col("turns"))).withColumn(
        "formatted", array_join(col("segments")["text"], "")
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into a sorted ``turns`` array per ``conv_id``.

    Rows are sorted by turn number, then role, then text, all with nulls last. Duplicates are kept.
    Each conversation is one training example and must fit in a single row. Rows with a null
    ``conv_id`` are grouped into one conversation, and other columns are ignored.
    """
    sort_keys = [
        key for name in ("turn", "role", "text") for key in (isnull(name), col(name))
    ]
    sorted_rows = sort_array(collect_list(struct(*sort_keys)))
    turns = transform(
        sorted_rows,
        lambda row: struct(row["role"].alias("role"), row["text"].alias("text")),
    )
    return df.groupBy("conv_id").agg(turns.alias("turns"))


def split_turns(df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split ``turns`` into consecutive chunks of up to ``chunk_bytes``, with one row per chunk.

    The ``run`` column is the zero-based chunk index, and concatenating the chunks in that order
    restores the conversation. An oversized turn gets its own chunk. An empty or null ``turns``
    array produces one chunk, and other columns are repeated for every chunk.
    """
    turns = col("turns")

    def measure_turn(turn: Column, index: Column) -> Column:
        size = octet_length(concat_ws("", turn["role"], turn["text"])).cast("long")
        return struct(index.alias("place"), (size + _TURN_BYTES).alias("size"))

    def make_state(starts: Column, size: Column) -> Column:
        return struct(starts.alias("starts"), size.alias("size"))

    def add_turn(acc: Column, turn: Column) -> Column:
        size = acc["size"] + turn["size"]
        new_chunk_state = make_state(
            array_append(acc["starts"], turn["place"]), turn["size"]
        )
        is_full = (size > chunk_bytes) & (turn["place"] > 0)
        return when(is_full, new_chunk_state).otherwise(make_state(acc["starts"], size))

    def build_chunks(acc: Column) -> Column:
        def slice_chunk(start: Column, index: Column) -> Column:
            end = coalesce(get(acc["starts"], index + 1), F.size(turns))
            return F.slice(turns, start + 1, end - start)

        return transform(acc["starts"], slice_chunk)

    initial_state = make_state(array(lit(0)), lit(0).cast("long"))
    chunks = aggregate(
        transform(turns, measure_turn), initial_state, add_turn, build_chunks
    )
    other_cols = df.colRegex("`(?!(?:run|turns)$).*`")
    return df.select(other_cols, posexplode(chunks).alias("run", "turns"))


def merge_turn_chunks() -> Column:
    """Return an aggregate expression that reverses :func:`split_turns` for one conversation."""
    return flatten(sort_array(collect_list(struct("run", "turns")))["turns"])

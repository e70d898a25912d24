"""Detect faults in conversations and repair them with minimum-cost edits.

Spark sorts the rows, detects faults and applies the edits. Only two characters per row are passed
to the solver in :mod:`daybook.llm.derivations`, and each distinct pattern is solved once per batch.

A typical conversation fits in one chunk and is shuffled once. A long one is range-partitioned,
sorted and split into chunks, whose minimum-cost derivations are combined by tree aggregation. This
determines each chunk's entry and exit states without any task holding the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_position,
    array_union,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    element_at,
    expr,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from daybook.llm.derivations import (
    DONE,
    FAULTS,
    START,
    EditCosts,
    Move,
    Step,
    collapse_steps,
    iter_repaired_turns,
    find_min_cost_derivation,
    build_edit_steps,
)
from daybook.llm.kernels import SLICE_BYTES, Columns, map_stream, with_computed_columns
from daybook.operators.merging import split_by_bloom_filter
from daybook.operators.ranking import add_row_numbers, sort_balanced
from daybook.sources.scratch import MaterializeFn, materialize, scratch_space

CHUNK_ROWS = 256
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
_MOVES_SCHEMA = "array<struct<entry: string, exit: string, cost: long, label: string, states: string>>"
_REPAIR_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<source: int, role: string>>>"
)


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), stretch_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Repair each ``conv_id``'s ``turn``, ``role`` and ``text`` rows into a valid conversation.

    A valid conversation is either empty or an optional system turn followed by user/assistant
    pairs. Roles are matched by their first letter. Returns one row per chunk (``stretch``) of at
    most ``stretch_rows`` rows and about a megabyte, with ``is_whole`` set if it is known to be the
    only chunk. To get per-conversation results, concatenate ``turns`` and ``audit`` in chunk order
    and sum the counts:

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank``, ``duplicate`` and ``truncated``: rows that contain only whitespace, repeat an
      earlier role and text, or do not end in ``.``, ``!`` or ``?``. Only the first match counts;
    - ``illegal``: invalid role transitions between adjacent rows;
    - ``cost``: the minimum edit cost. ``audit`` lists the edits: Keep, Rerole, Delete or Insert an
      empty turn. Ties go to the lexicographically smallest audit. Blanks and duplicates are always
      deleted.

    Rows are sorted by turn (nulls first), then role and text. A null role or text is treated as
    empty, repeated rows count as duplicates, and rows with a null ``conv_id`` form one conversation.
    Text is never split or truncated. Other columns are ignored, and empty input returns no rows.
    """
    if stretch_rows < 2:
        raise ValueError("a stretch must have room for two rows")
    df = df.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("chat"),
        col("turn").cast("long"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    total_bytes = F.sum(octet_length("role") + octet_length("text"))
    is_long = ((count("*") > stretch_rows) | (total_bytes > SLICE_BYTES)).alias(
        "is_long"
    )
    long_chats_df = materialize(df.groupBy("chat").agg(is_long).where("is_long"))
    if long_chats_df.isEmpty():
        return _repair_chunks(_as_single_chunk(df), costs, is_whole=True)
    maybe_long_df, short_df = split_by_bloom_filter(df, long_chats_df, ["chat"])
    with scratch_space(df.sparkSession) as checkpoint:
        chunks_df = checkpoint(
            _collect_chunks(_assign_chunks(maybe_long_df, stretch_rows, checkpoint))
        )
        with_states_df = chunks_df.join(
            _find_boundary_states(chunks_df, costs, stretch_rows, checkpoint),
            ["chat", "stretch"],
        )
        repaired_df = materialize(_repair_chunks(with_states_df, costs, is_whole=False))
    return _repair_chunks(_as_single_chunk(short_df), costs, is_whole=True).union(
        repaired_df
    )


def summarize_repairs(chunks_df: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, audit and a hash of the repaired turns.

    The SHA-256 hash covers the ``role:text`` lines. It must be computed in order, so a long
    conversation's chunks are streamed through a single task, which buffers only their audits.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    lines_df = chunks_df.withColumn("lines", array_join(lines, "\n"))
    summary_cols = ["conv_id", *COUNT_COLUMNS, "audit"]

    def aggregate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, chunks in groupby(rows, itemgetter("conv_id")):
            totals, audits, digest, separator = (
                [0] * len(COUNT_COLUMNS),
                [],
                hashlib.sha256(),
                "",
            )
            for chunk in chunks:
                totals = [
                    total + chunk[name] for total, name in zip(totals, COUNT_COLUMNS)
                ]
                audits.append(chunk["audit"])
                if chunk["lines"]:
                    digest.update((separator + chunk["lines"]).encode())
                    separator = "\n"
            values = [conv_id, *totals, "".join(audits), digest.hexdigest()]
            yield {
                name: [value]
                for name, value in zip([*summary_cols, "repaired_sha256"], values)
            }

    whole_df = lines_df.where("is_whole").select(
        *summary_cols, sha2("lines", 256).alias("repaired_sha256")
    )
    sorted_chunks_df = (
        lines_df.where("NOT is_whole")
        .select(*summary_cols, "stretch", "lines")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "stretch")
    )
    schema = StructType(
        [
            *lines_df.select(summary_cols).schema,
            StructField("repaired_sha256", StringType()),
        ]
    )
    return whole_df.union(map_stream(sorted_chunks_df, aggregate_chunks, schema))


def _as_single_chunk(df: DataFrame) -> DataFrame:
    single_chunk_df = df.withColumns(
        {"stretch": lit(0).cast("long"), "seen": lit(False)}
    )
    null_row = lit(None).cast("struct<turn: long, initial: string>")
    boundary_cols = {"entry": lit(START), "exit": lit(DONE), "before": null_row}
    return _collect_chunks(single_chunk_df).withColumns(boundary_cols)


def _assign_chunks(
    df: DataFrame, stretch_rows: int, checkpoint: MaterializeFn
) -> DataFrame:
    """Add an increasing chunk id (``stretch``) and flag duplicates of earlier rows as ``seen``."""

    def compute_chunk_ids(batch: pa.RecordBatch) -> Columns:
        return {
            "stretch": batch["place"].take(
                np.arange(len(batch)) // stretch_rows * stretch_rows
            )
        }

    sorted_df = sort_balanced(df, ["chat", asc_nulls_first("turn"), "role", "text"])
    numbered_df = sorted_df.withColumn("place", monotonically_increasing_id())
    chunked_df = checkpoint(
        with_computed_columns(
            numbered_df, {"place": "place"}, compute_chunk_ids, "stretch long"
        )
    )
    first_seen_df = chunked_df.groupBy("chat", "role", sha2("text", 256)).agg(
        F.min("place").alias("place")
    )
    flagged_df = chunked_df.join(
        first_seen_df.select("place", lit(False).alias("seen")), "place", "left"
    )
    return flagged_df.fillna(True, "seen")


def _collect_chunks(df: DataFrame) -> DataFrame:
    """Collect each chunk's sorted ``rows``, with one letter each in ``initials`` and ``faults``."""
    sorted_rows = sort_array(collect_list(struct("turn", "role", "text", "seen")))
    contents = transform("rows", lambda row: struct(row["role"], row["text"]))

    def get_role_initial(row: Column) -> Column:
        letter = left(row["role"], lit(1))
        return when(letter.isin(*"sua"), letter).otherwise("?")

    def get_fault_code(row: Column, index: Column) -> Column:
        last_char = right(rtrim(row["text"], lit(_WHITESPACE)), lit(1))
        is_duplicate = array_position("contents", col("contents")[index]) <= index
        return (
            when(~row["text"].rlike(f"[^{_WHITESPACE}]"), FAULTS["blank"])
            .when(row["seen"] | is_duplicate, FAULTS["duplicate"])
            .when(~last_char.isin(*".!?"), FAULTS["truncated"])
            .otherwise("-")
        )

    chunks_df = df.groupBy("chat", "stretch").agg(sorted_rows.alias("rows"))
    return chunks_df.withColumn("contents", contents).select(
        *chunks_df.columns,
        array_join(transform("rows", get_role_initial), "").alias("initials"),
        array_join(transform("rows", get_fault_code), "").alias("faults"),
    )


def _find_boundary_states(
    chunks_df: DataFrame, costs: EditCosts, fan_in: int, checkpoint: MaterializeFn
) -> DataFrame:
    """Find each chunk's optimal ``entry`` and ``exit`` states and its preceding row, ``before``."""

    def compute_moves(initials: str, faults: str, is_last: str) -> list[tuple]:
        return _steps_to_rows(
            build_edit_steps(initials, faults, is_last == "true", costs)
        )

    def merge_moves(groups: pa.Array) -> pa.Array:
        def to_step(moves: list[dict]) -> Step:
            return [Move(*map(move.get, Move._fields)) for move in moves]

        merged = [_steps_to_rows(list(map(to_step, group.as_py()))) for group in groups]
        return pa.array(merged, groups.type.value_type)

    last_turn = element_at("rows.turn", -1)
    last_initial = right("initials", lit(1))
    last_row = struct(last_turn.alias("turn"), last_initial.alias("initial")).alias(
        "last"
    )
    metadata_df = chunks_df.select("chat", "stretch", "initials", "faults", last_row)
    # Number the chunks in reverse order, so the last chunk ends up as 0.
    numbered_df = add_row_numbers(
        metadata_df, ["chat"], [desc("stretch")], "number", checkpoint
    )
    number = col("number")
    join_keys = ["chat", "number"]
    chunk_moves = _solve_per_pattern(
        compute_moves, _MOVES_SCHEMA, (number == 1).cast("string")
    )
    numbered_df = checkpoint(
        numbered_df.withColumns({"number": number - 1, "moves": chunk_moves})
    )

    levels, level_df = [], numbered_df
    while not level_df.where(number > 0).isEmpty():
        children = sort_array(collect_list(struct("number", "moves")), asc=False).alias(
            "parts"
        )
        grouped_df = level_df.groupBy(
            "chat", expr(f"number DIV {fan_in} AS group")
        ).agg(children)
        moves = arrow_udf(merge_moves, _MOVES_SCHEMA)("parts.moves").alias("moves")
        index_cols = [col("group").alias("number"), col("parts.number").alias("parts")]
        level_df = checkpoint(grouped_df.select("chat", *index_cols, moves))
        levels.append(level_df)

    states_df = level_df.select(
        *join_keys, lit(START).alias("entry"), lit(DONE).alias("exit")
    )
    for level_df in reversed(levels):
        selected_move = (
            "filter(moves, move -> move.entry = entry AND move.exit = exit)[0]"
        )
        states_df = (
            level_df.join(states_df, join_keys)
            .selectExpr(
                "chat",
                f"entry || {selected_move}.states AS states",
                "posexplode(parts)",
            )
            .selectExpr(
                "chat",
                "col AS number",
                "substr(states, pos + 1, 1) AS entry",
                "substr(states, pos + 2, 1) AS exit",
            )
        )
    preceding_df = numbered_df.selectExpr(
        "chat", "number - 1 AS number", "last AS before"
    )
    return (
        numbered_df.select(*join_keys, "stretch")
        .join(states_df, join_keys)
        .join(preceding_df, join_keys, "left")
    )


def _steps_to_rows(steps: list[Step]) -> list[tuple]:
    return [(*move, states) for move, states in collapse_steps(steps)]


def _repair_chunks(chunks_df: DataFrame, costs: EditCosts, is_whole: bool) -> DataFrame:
    def plan_repair(initials: str, faults: str, entry: str, goal: str) -> tuple:
        derivation = find_min_cost_derivation(
            goal, build_edit_steps(initials, faults, goal == DONE, costs), entry
        )
        return derivation.cost, derivation.audit, list(iter_repaired_turns(derivation))

    def apply_edit(edit: Column) -> Column:
        row = get("rows", edit["source"])
        role = coalesce(edit["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    turns = array_compact(array_union(array("before.turn"), "rows.turn"))
    initials = concat_ws("", "before.initial", "initials")
    counts = {
        "gaps": coalesce(array_max(turns) - array_min(turns) + 1 - size(turns), lit(0)),
        **{name: regexp_count("faults", lit(code)) for name, code in FAULTS.items()},
        "illegal": length(initials)
        - 1
        - regexp_count(initials, lit(_VALID_TRANSITION_PATTERN)),
        "cost": col("repair.cost"),
    }
    return chunks_df.withColumn(
        "repair", _solve_per_pattern(plan_repair, _REPAIR_SCHEMA, "entry", "exit")
    ).select(
        "chat.conv_id",
        "stretch",
        lit(is_whole).alias("is_whole"),
        *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
        "repair.audit",
        transform("repair.turns", apply_edit).alias("turns"),
    )


def _solve_per_pattern(
    solver: Callable[..., object], return_type: str, *extra_cols: Column | str
) -> Column:
    """Call ``solver`` once per distinct (initials, faults, ``extra_cols``) value in each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def solve_batch(patterns: pa.Array) -> pa.Array:
        encoded = patterns.dictionary_encode()
        results = [
            solver(*pattern.split(" ")) for pattern in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, arrow_type).take(encoded.indices)

    return arrow_udf(solve_batch, return_type)(
        concat_ws(" ", "initials", "faults", *extra_cols)
    )

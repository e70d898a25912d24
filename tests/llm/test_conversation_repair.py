"""Tests for conversation repair against a brute-force search. All turns defined here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import translate

from daybook.llm.conversation_repair import repair_conversations, summarize_repairs
from daybook.llm.derivations import (
    DONE,
    START,
    EditCosts,
    find_min_cost_derivation,
    build_edit_steps,
)
from daybook.llm.jobs import conversation_repairs
from tests.llm.support import read_sample_rows, table, with_extra_columns
from tests.support.compare import assert_rows, collect_rows, sample_dir

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def enumerate_repairs(rows, costs, prefix="", insertions=0):
    """Yield the cost and audit string of each valid repair with at most two consecutive insertions."""
    if not BEGUN.fullmatch(prefix):
        return
    if not rows and SOUND.fullmatch(prefix):
        yield 0, ""
    candidates = [("I", costs.insert, role) for role in "ua" if insertions < 2]
    if rows:
        role_code, fault = rows[0]
        penalty = costs.truncated * (fault == "t")
        candidates.append(("D", costs.delete, ""))
        if fault not in "bd":
            candidates += [
                ("K", penalty, role_code),
                *(("R", costs.rerole + penalty, new_role) for new_role in "ua"),
            ]
    for edit, cost, role in candidates:
        remaining, next_insertions = (
            (rows, insertions + 1) if edit == "I" else (rows[1:], 0)
        )
        for remaining_cost, audit in enumerate_repairs(
            remaining, costs, prefix + role, next_insertions
        ):
            yield cost + remaining_cost, edit + audit


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(0, 0, 1, 0), EditCosts(2, 9, 1, 1), EditCosts(1, 1, 1)],
)
def test_min_cost_derivation_matches_brute_force(costs):
    row_types = list(product("sua?", "-tb"))
    rng = random.Random(1)
    longer_cases = [tuple(rng.choices(row_types, k=4)) for _ in range(40)]
    for rows in [
        *(rows for size in range(3) for rows in product(row_types, repeat=size)),
        *longer_cases,
    ]:
        role_codes, faults = ("".join(row[index] for row in rows) for index in (0, 1))
        actual = find_min_cost_derivation(
            DONE, build_edit_steps(role_codes, faults, True, costs), START
        )
        assert (actual.cost, actual.audit) == min(enumerate_repairs(rows, costs))


def reference_repair(turns):
    """Return the minimum-cost repair of (role, text, fault) rows using dynamic programming."""

    def expand_with_insertions(candidates):
        for _ in range(2):
            candidates += [
                (cost + 3, f"{audit}I", [*repaired, (role, "")])
                for cost, audit, repaired in candidates
                for role in ("user", "assistant")
            ]
        best_by_state = {}
        for candidate in sorted(candidates):
            role_codes = "".join(role[:1] or "?" for role, _ in candidate[2])
            if BEGUN.fullmatch(role_codes):
                best_by_state.setdefault(role_codes[-1:], candidate)
        return best_by_state

    best_by_state = expand_with_insertions([(0, "", [])])
    for role, text, fault in turns:
        penalty = 3 * (fault == "truncated")
        edits = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            edits += [(penalty, "K", [(role, text)])]
            edits += [
                (3 + penalty, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        pairs = product(best_by_state.values(), edits)
        best_by_state = expand_with_insertions(
            [tuple(a + b for a, b in zip(*pair)) for pair in pairs]
        )
    return min(best_by_state[state] for state in ("", "a"))


def reference_summary(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, chat in chats.items():
        turn_numbers = {turn for is_numbered, turn, _, _ in chat if is_numbered}
        turns, seen = [], set()
        for _, _, role, text in sorted(chat):
            last_char = text.strip(" \t\n\x0b\x0c\r")[-1:]
            fault_flags = {"blank": not last_char, "duplicate": (role, text) in seen}
            fault_flags["truncated"] = last_char not in ".!?"
            turns.append(
                (
                    role,
                    text,
                    next((name for name in fault_flags if fault_flags[name]), None),
                )
            )
            seen.add((role, text))
        cost, audit, repaired = reference_repair(turns)
        transcript = "\n".join(f"{role}:{text}" for role, text in repaired)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(sum(turn[2] == name for turn in turns) for name in fault_flags),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(turns)
            ),
            cost,
            audit,
            hashlib.sha256(transcript.encode()).hexdigest(),
        )


def generate_broken_chats(seed, lengths):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "tool",
        "agent",
        "User",
        "",
        " ",
        None,
    ]
    for conv_id, length in lengths.items():
        for _ in range(length):
            turn = rng.choice([None, *range(-2, 2 * length)])
            message = f"Line {rng.randrange(length)}" + rng.choice(
                [".", "! \n", "?", "", ".\xa0"]
            )
            yield conv_id, turn, rng.choice(roles), rng.choice(
                [message] * 9 + [None, "", " \t"]
            )


@pytest.mark.parametrize("stretch_rows", [2, 5, 256])
def test_repairs_match_reference_for_any_chunk_size(spark, stretch_rows):
    rows = list(
        generate_broken_chats(
            1, {**{n: 1 + n % 9 for n in range(150)}, -1: 45, None: 20}
        )
    )
    rows += (
        rows[::17]
        + [(777, None, "user", None)] * 12
        + [(778, 1, "user", "Again.")] * 12
    )
    partitioned_df = table(spark, SCHEMA, rows).repartition(3)
    chunks_df = repair_conversations(partitioned_df, stretch_rows=stretch_rows)
    assert_rows(summarize_repairs(chunks_df), reference_summary(rows))


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello, how can I help?"),
        (1, 3, "user", " "),
        (1, 6, "assistant", "I was going to"),
    ]
    conflicting_cols_df = with_extra_columns(
        table(spark, SCHEMA, rows), "chat", "stretch", "rows", "cost", "seen"
    )
    (actual,) = repair_conversations(conflicting_cols_df).collect()
    # Two deletions, one insertion and one retained truncated row: 4 + 4 + 3 + 3.
    assert actual[:-1] == (1, 0, True, 2, 1, 1, 1, 3, 14, "KKDIKDK")
    assert list(map(tuple, actual.turns)) == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", ""),
        ("user", "Hello, how can I help?"),
        ("assistant", "I was going to"),
    ]


def test_chunk_size_is_bounded_for_hot_keys_and_large_texts(spark):
    large_rows = [
        (2, n, ("user", "assistant")[n % 2], f"{n}." * 400_000) for n in range(6)
    ]
    rows = [*generate_broken_chats(2, {1: 900, 3: 4}), *large_rows]
    chunks_df = repair_conversations(table(spark, SCHEMA, rows))
    assert_rows(summarize_repairs(chunks_df), reference_summary(rows))
    input_row_count = F.length(translate("audit", "I", "")).alias("held")
    max_chunk_rows = dict(
        collect_rows(
            chunks_df.select("conv_id", input_row_count).groupBy("conv_id").max("held")
        )
    )
    assert max_chunk_rows[1] <= 256 and max_chunk_rows[2] <= 2


def test_handles_empty_input_and_rejects_zero_insertion_cost(spark):
    assert_rows(summarize_repairs(repair_conversations(table(spark, SCHEMA, []))), [])
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


def test_job_repairs_all_sample_conversations(spark):
    rows = [tuple(row.values()) for row in read_sample_rows("conversations", "sf0.01")]
    assert_rows(
        conversation_repairs(spark, sample_dir("sf0.01")), reference_summary(rows)
    )

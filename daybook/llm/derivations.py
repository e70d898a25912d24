"""Find the minimum-cost repair of a role sequence using Knuth's lightest-derivation algorithm.

A valid conversation's role initials match ``(s?(ua)+)?``, and the state is the most recent initial.
The item ``(i, state)`` means that the first ``i`` steps can be edited to end in that state. Applying
a move from the next step derives a new item, weighted by total cost and then by concatenated audit
string. This weight function is superior in Knuth's sense, because costs are non-negative and an
audit sorts before its extensions. It is monotone, because insertions have positive cost, so no
audit of an item is a prefix of another with equal cost. An item's weight is therefore final when it
is first popped from the priority queue.

A step is normally one row, and its moves are the possible edits. A step can also be a whole chunk
of rows, whose moves are its minimum-cost derivations. This allows a conversation of any length to
be solved in chunks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import NamedTuple

START, DONE = "^", "$"
# Role initials allowed after each state. Inserts and role changes only produce the last one listed.
ALLOWED_NEXT_ROLES = {START: "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}


@dataclass(frozen=True)
class EditCosts:
    """Edit costs and the penalty for retaining a ``truncated`` row. Keeping other rows is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert <= 0 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class Move(NamedTuple):
    """A state transition. Every move except an insertion consumes its step."""

    entry: str
    exit: str
    cost: int
    label: str


class Derivation(NamedTuple):
    """The cost and audit string of a finalized item, with the state after each audit character."""

    exit: str
    cost: int
    audit: str
    states: str


Step = Sequence[Move]


def build_edit_steps(
    initials: str, faults: str, is_last: bool, costs: EditCosts
) -> list[Step]:
    """Return the candidate edits for each row in a chunk, plus a terminal step if ``is_last``."""
    inserts = [
        Move(state, allowed[-1], costs.insert, "I")
        for state, allowed in ALLOWED_NEXT_ROLES.items()
    ]

    def iter_edits(initial: str, fault: str) -> Iterator[Move]:
        yield from inserts
        penalty = costs.truncated if fault == FAULTS["truncated"] else 0
        for state, allowed in ALLOWED_NEXT_ROLES.items():
            yield Move(state, state, costs.delete, "D")
            if fault not in (FAULTS["blank"], FAULTS["duplicate"]):
                yield Move(state, allowed[-1], costs.rerole + penalty, "R")
                if initial in allowed:
                    yield Move(state, initial, penalty, "K")

    rows = list(zip(initials, faults))
    moves_by_row = {row: list(iter_edits(*row)) for row in set(rows)}
    terminal_step = [*inserts, Move(START, DONE, 0, ""), Move("a", DONE, 0, "")]
    return [moves_by_row[row] for row in rows] + [terminal_step] * is_last


def iter_min_cost_derivations(
    steps: Sequence[Step], entry: str
) -> Iterator[Derivation]:
    """Yield the minimum-cost derivation through all ``steps`` per exit state, cheapest first."""
    heap, finalized = [(0, "", 0, entry, "")], set()
    while heap:
        cost, audit, step_index, state, states = heappop(heap)
        if (step_index, state) in finalized:
            continue
        finalized.add((step_index, state))
        if step_index == len(steps):
            yield Derivation(state, cost, audit, states)
            continue
        for move in steps[step_index]:
            item = (step_index + (move.label != "I"), move.exit)
            if move.entry == state and item not in finalized:
                heappush(
                    heap,
                    (cost + move.cost, audit + move.label, *item, states + move.exit),
                )


def find_min_cost_derivation(
    goal: str, steps: Sequence[Step], entry: str
) -> Derivation:
    """Return the minimum-cost derivation from ``entry`` to ``goal``, stopping once it is found."""
    return next(
        derivation
        for derivation in iter_min_cost_derivations(steps, entry)
        if derivation.exit == goal
    )


def collapse_steps(steps: Sequence[Step]) -> Iterator[tuple[Move, str]]:
    """Yield one move per minimum-cost derivation through ``steps``, along with its state sequence.

    Audits from the same entry state all end with an edit of the same row, so none is a prefix of
    another. Their ranks therefore break ties the same way and can serve as single-character labels.
    """
    for entry in ALLOWED_NEXT_ROLES:
        ranked = sorted(iter_min_cost_derivations(steps, entry), key=lambda d: d.audit)
        for rank, derivation in enumerate(ranked):
            yield Move(
                entry, derivation.exit, derivation.cost, str(rank)
            ), derivation.states


def iter_repaired_turns(
    derivation: Derivation,
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's source index (None if inserted) and new role (None if kept)."""
    row_index = 0
    for edit, state in zip(derivation.audit, derivation.states):
        if edit != "D":
            yield None if edit == "I" else row_index, (
                None if edit == "K" else ROLES[state]
            )
        row_index += edit != "I"

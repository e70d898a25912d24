"""Join records whose amounts and dates match within a tolerance.

A plain inequality join compares every left row with every right row for the same key. This module
instead bins dates and amounts into a grid. Each left row belongs to exactly one cell, each right
row is replicated to the few cells that its tolerance band overlaps, and the exact predicate is
evaluated within each cell. Each pair is therefore compared at most once, and skewed keys are
distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode_outer, expr

from daybook.operators.lookup import join_where
from daybook.settings import MatchTolerance

# Cell width in bands. Wider cells replicate fewer right rows but compare more pairs.
_BANDS_PER_CELL = 4


@dataclass(frozen=True)
class JoinSide:
    """One input of a tolerance join, with the names of its date and amount columns."""

    rows: DataFrame
    date: str = "date"
    amount: str = "amount"


@dataclass(frozen=True)
class MatchCondition:
    """A condition under which two rows match.

    The rows must be within ``band``, the left row must satisfy ``applies``, and each (left, right)
    column pair in ``equal`` must have equal values.
    """

    band: MatchTolerance
    applies: Column
    equal: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class _Grid:
    """The grid for left rows whose first applicable condition is at index ``number``."""

    number: int
    band: MatchTolerance
    equal: tuple[tuple[str, str], ...]

    @classmethod
    def for_arm(
        cls, conditions: Sequence[MatchCondition], index: int, key: Sequence[str]
    ) -> _Grid:
        """Build a grid covering this condition and all later ones, which a row may also match."""
        candidates = conditions[index:]
        shared_pairs = (
            pair
            for pair in candidates[0].equal
            if all(pair in condition.equal for condition in candidates)
        )
        return cls(
            index,
            MatchTolerance.around(condition.band for condition in candidates),
            (*zip(key, key), *shared_pairs),
        )

    def cell_of(self, left: JoinSide) -> str:
        return self._cell(left, 0, Decimal(0), [left_col for left_col, _ in self.equal])

    def cells_near(self, right: JoinSide) -> list[str]:
        """Return SQL for the cells a band overlaps. It is narrower than a cell, so corners suffice."""
        band = self.band
        equality_cols = [right_col for _, right_col in self.equal]
        corners = product((band.min_lag, band.max_lag), (-band.amount, band.amount))
        return [
            self._cell(right, lag, amount_offset, equality_cols)
            for lag, amount_offset in corners
        ]

    def _cell(
        self,
        side: JoinSide,
        lag: int,
        amount_offset: Decimal,
        equality_cols: Sequence[str],
    ) -> str:
        """Return SQL for the cell id of a row shifted by ``lag`` days and ``amount_offset``."""
        date_width = _BANDS_PER_CELL * (self.band.max_lag - self.band.min_lag + 1)
        amount_width = _BANDS_PER_CELL * max(2 * self.band.amount, 1)
        date_bin = f"floor((unix_date({side.date}) + {lag}) / {date_width})"
        amount_bin = (
            f"floor(double({side.amount} + {amount_offset:f}) / {amount_width})"
        )
        return f"xxhash64({', '.join([str(self.number), date_bin, amount_bin, *equality_cols])})"


def band_join(
    left: JoinSide,
    right: JoinSide,
    key: Sequence[str],
    conditions: Sequence[MatchCondition],
    how: str = "inner",
) -> DataFrame:
    """Join rows with the same ``key`` that satisfy any of ``conditions``; each pair appears once.

    ``how`` is ``inner``, ``left``, ``left_semi``, ``left_anti`` or ``right_semi``, which returns the
    distinct right rows that have a match. The inputs must not share column names outside ``key``,
    and nulls never match. List rare, wide conditions first so that most rows use the finest grid.
    """
    grids = [_Grid.for_arm(conditions, index, key) for index in range(len(conditions))]
    flags = {
        f"_arm_{index}": condition.applies for index, condition in enumerate(conditions)
    }

    left_df = left.rows.withColumns(flags)
    if how in ("inner", "left_semi", "right_semi"):
        left_df = left_df.filter(" OR ".join(flags))
    when_clauses = (
        f"WHEN {flag} THEN {grid.cell_of(left)}" for flag, grid in zip(flags, grids)
    )
    # Rows with no applicable condition fall back to the last grid to avoid skew.
    left_cell = f"CASE {' '.join(when_clauses)} ELSE {grids[-1].cell_of(left)} END"
    left_df = left_df.withColumn("_cell", expr(left_cell))

    right_cells = ", ".join(cell for grid in grids for cell in grid.cells_near(right))
    right_with_cells = right.rows.selectExpr(
        "*", f"array_distinct(array({right_cells})) AS _cell"
    )
    right_df = right_with_cells.withColumn("_cell", explode_outer("_cell"))

    predicates = (
        f"{flag} AND {_build_band_predicate(condition, left, right)}"
        for flag, condition in zip(flags, conditions)
    )
    join_keys = ["_cell", *key]
    is_match = expr(" OR ".join(predicates))
    if how == "right_semi":
        return (
            join_where(right_df, left_df, join_keys, is_match, "left_semi")
            .drop("_cell")
            .distinct()
        )
    return join_where(left_df, right_df, join_keys, is_match, how).drop("_cell", *flags)


def _build_band_predicate(
    condition: MatchCondition, left: JoinSide, right: JoinSide
) -> str:
    return " AND ".join(
        [
            f"datediff({left.date}, {right.date}) >= {condition.band.min_lag}",
            f"datediff({left.date}, {right.date}) <= {condition.band.max_lag}",
            f"abs({left.amount} - {right.amount}) <= {condition.band.amount:f}",
            *(f"{left_col} = {right_col}" for left_col, right_col in condition.equal),
        ]
    )

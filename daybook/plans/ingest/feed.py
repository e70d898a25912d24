"""Source definitions shared by the ingest, load and streaming jobs.

To add a source, declare its landing and target tables and describe it with a :class:`Feed`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, posexplode_outer, when

from daybook.functions.conditions import first_matching_name
from daybook.schemas import Table
from daybook.settings import DateRange
from daybook.sources.data_folder import DataFolder

WHOLE_ROW_POS = -1


@dataclass(frozen=True)
class Watermark:
    """Incremental fetch bounds: each ``per`` key resumes from its latest stored date.

    A key with no stored rows starts on ``first_day``. Rows after ``last_day`` are deferred.
    """

    per: tuple[str, ...]
    first_day: date
    last_day: date | None = None


@dataclass(frozen=True)
class Feed:
    """Defines how the ``landed`` source table is transformed into the ``stored`` target table.

    ``screen`` returns one typed row per landed entry, with the landed row's id, ``owner_id``,
    ``batch``, ``entry_pos`` and the columns added by :func:`validate_entries`. ``enrich`` adds the
    remaining columns to valid rows. ``mark`` is the watermark, or ``None`` for a source that
    resends its full history. The typed table is partitioned by ``split_by``.
    """

    landed: Table
    stored: Table
    screen: Callable[[DataFrame], DataFrame]
    enrich: Callable[[DataFrame, DataFolder], DataFrame] = lambda df, inputs: df
    mark: Watermark | None = None
    has_lists: bool = True
    split_by: tuple[str, ...] = ()

    @property
    def row_id(self) -> str:
        """The id column of the landing table."""
        return self.landed.key[0]

    @property
    def landing_order(self) -> list[str]:
        """The columns that order entries by arrival."""
        return ["batch", self.row_id, "entry_pos"]

    @property
    def typed(self) -> Table:
        """The table of all valid entries, including duplicates, keyed by source position."""
        key_columns = {
            self.row_id: "bigint",
            **({"entry_pos": "int"} if self.has_lists else {}),
        }
        columns = {**key_columns, **self.stored.columns}
        return Table(
            f"typed_{self.stored.name}", columns, tuple(key_columns), self.split_by
        )

    @property
    def loaded(self) -> Table:
        """The target table in the warehouse, with lineage columns.

        ``is_new`` flags keys that were not in the initial table, and ``landed_id`` identifies each
        version's source row. A first-seen version also retains its ``batch`` and ``entry_pos``.
        """
        lineage = {
            "is_new": "boolean",
            "landed_id": "bigint",
            "batch": "bigint",
            "entry_pos": "int",
        }
        return replace(self.stored, columns={**self.stored.columns, **lineage})

    def within(self, date_range: DateRange) -> Feed:
        """Return the feed with the bounds of ``date_range`` applied to its watermark, if any."""
        if not self.mark:
            return self
        first_day = date_range.start or self.mark.first_day
        return replace(
            self,
            mark=Watermark(
                self.mark.per, first_day, date_range.end or self.mark.last_day
            ),
        )

    def screened(self, inputs: DataFolder) -> DataFrame:
        """Read, parse and validate all landed entries."""
        return self.screen(inputs.read_spread(self.landed))

    def completed(self, entries: DataFrame, inputs: DataFolder) -> DataFrame:
        """Enrich valid ``entries`` with every column of :attr:`typed` and :attr:`loaded`."""
        lineage = {"is_new": lit(True), "landed_id": col(self.row_id)}
        return self.enrich(entries, inputs).withColumns(lineage)


def explode_entries(
    landed: DataFrame, entries: Column, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode each landed array into one row per ``entry``, with its ``entry_pos``.

    A null array produces one row at ``WHOLE_ROW_POS`` so that it can be rejected. An empty array is
    a valid response and produces no rows.
    """
    return (
        landed.select(*keep_columns, entries.alias("_entries"))
        .select(
            *keep_columns,
            isnull("_entries").alias("_missing"),
            posexplode_outer("_entries").alias("entry_pos", "entry"),
        )
        .filter(col("_missing") | col("entry_pos").isNotNull())
        .select(
            *keep_columns,
            coalesce("entry_pos", lit(WHOLE_ROW_POS)).alias("entry_pos"),
            "entry",
        )
    )


def is_malformed(text: Column, parsed_column: str) -> Column:
    """Return whether an optional value is present but failed to parse into ``parsed_column``."""
    return isnull(parsed_column) & text.isNotNull()


def validate_entries(
    entries: DataFrame, raw: Column, **error_conditions: Column
) -> DataFrame:
    """Add ``reason``, naming the first matching error, and the ``raw`` content of invalid rows."""
    validated = entries.withColumn("reason", first_matching_name(**error_conditions))
    return validated.withColumn("raw", when(col("reason").isNotNull(), raw))


def valid(screened: DataFrame) -> DataFrame:
    """Return the entries that passed validation."""
    return screened.filter(isnull("reason")).drop("reason", "raw")

"""Default date ranges, match tolerances and names used as job parameters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

AS_OF = date(2023, 7, 12)
RUN_DAY = date(2023, 7, 31)
RUN_DAYS = (date(2023, 7, 17), date(2023, 7, 24), RUN_DAY)
REPORT_WEEKS = 12


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. A bound of None is open-ended."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"date range starts on {self.start}, after its end {self.end}"
            )

    @classmethod
    def trailing(cls, as_of: date, weeks: int = REPORT_WEEKS) -> DateRange:
        """Return the ``weeks`` weeks up to ``as_of``, inclusive, so one week spans eight dates."""
        return cls(as_of - timedelta(weeks=weeks), as_of)

    def widened(self, days: int) -> DateRange:
        """Return the range extended by ``days`` on each side."""
        margin = timedelta(days=days)
        return DateRange(
            self.start and self.start - margin, self.end and self.end + margin
        )

    def covers(self, column: str = "date") -> Column:
        """Build a range predicate on ``column`` that Spark can push down to file scans."""
        start_filter = col(column) >= self.start if self.start else lit(True)
        return start_filter & (col(column) <= self.end) if self.end else start_filter


ALL_DATES = DateRange()
REPORT_WINDOW = DateRange.trailing(AS_OF)
SKI_SEASON = DateRange(date(2022, 11, 1), date(2023, 7, 5))


@dataclass(frozen=True)
class MatchTolerance:
    """Amount and date tolerances for matching two records of a payment. Bounds are inclusive.

    The amounts differ by at most ``amount``, and the first record is dated ``min_lag`` to
    ``max_lag`` days after the second.
    """

    amount: Decimal
    min_lag: int
    max_lag: int

    def __post_init__(self) -> None:
        if self.amount < 0 or self.min_lag > self.max_lag:
            raise ValueError(f"{self} can match nothing")

    @classmethod
    def around(cls, bands: Iterable[MatchTolerance]) -> MatchTolerance:
        """Return the narrowest tolerance that contains all of ``bands``."""
        amounts, min_lags, max_lags = zip(
            *((b.amount, b.min_lag, b.max_lag) for b in bands)
        )
        return cls(max(amounts), min(min_lags), max(max_lags))


@dataclass(frozen=True)
class LedgerRules:
    """Statement names, accounts and tolerances for matching transactions to shared expenses."""

    # Friends are repaid through one payment app, which is linked to the checking account.
    transfer_name: str = "Venmo"
    transfer_account: str = "aspiration"
    # Outgoing payments post within two days, and amounts may differ due to rounding.
    settlement: MatchTolerance = MatchTolerance(Decimal(1), 0, 2)
    # Incoming payments accumulate in the app and are cashed out later as a lump sum.
    inflow: MatchTolerance = MatchTolerance(Decimal(1010), 0, 20)
    # The marketplace charges tips separately, so it needs a wider amount tolerance.
    marketplace_prefix: str = "amazon"
    marketplace: MatchTolerance = MatchTolerance(Decimal(15), -1, 1)
    # Paper checks are cashed at unpredictable times, so they need a wider date tolerance.
    check_name: str = "Convenience Check Adjustment"
    check: MatchTolerance = MatchTolerance(Decimal(5), -15, 15)
    # All other purchases must also match on category.
    same_category: MatchTolerance = MatchTolerance(Decimal(5), -1, 1)
    # The column of a matched expense that replaces the bank amount.
    share_column: str = "net_balance"
    # The account shown for the owner's share of what other people paid.
    shared_account: str = "splitwise"
    # Charges already recorded in the shared expenses in another form.
    excluded_names: tuple[str, ...] = ("HOMEOWNERS INSURANCE", "GEICO")
    excluded_prefixes: tuple[str, ...] = ("Amazon Tips",)
    # Any other category, or a missing one, counts as variable spending.
    fixed_categories: tuple[str, ...] = ("income", "transfer", "housing")

    @classmethod
    def from_mapping(cls, overrides: Mapping[str, Any]) -> LedgerRules:
        """Apply parsed JSON ``overrides`` to the defaults. Tolerances are given as mappings."""

        def convert(value: Any) -> Any:
            if isinstance(value, Mapping):
                return MatchTolerance(
                    Decimal(str(value["amount"])), value["min_lag"], value["max_lag"]
                )
            return tuple(value) if isinstance(value, list) else value

        return cls(**{name: convert(value) for name, value in overrides.items()})

    @property
    def reach(self) -> int:
        """The maximum number of days between a bank transaction and a matching expense."""
        tolerances = (
            self.settlement,
            self.inflow,
            self.marketplace,
            self.check,
            self.same_category,
        )
        widest = MatchTolerance.around(tolerances)
        return max(abs(widest.min_lag), abs(widest.max_lag))


LEDGER_RULES = LedgerRules()

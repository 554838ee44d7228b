"""Date ranges used as job arguments."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. Empty if ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def month(cls, day: date) -> Period:
        """Return the calendar month containing ``day``."""
        return cls(day, day).whole_months()

    @classmethod
    def month_before(cls, report_date: date) -> Period:
        """Return the reporting period for ``report_date``: the previous calendar month."""
        return cls.month(cls.month(report_date).eve)

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a date range such as ``2018-01-01..2018-01-31``."""
        first, last = text.split("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    def whole_months(self) -> Period:
        """Return this period extended to the start of its first month and the end of its last."""
        _, days_in_month = calendar.monthrange(self.last.year, self.last.month)
        return Period(self.first.replace(day=1), self.last.replace(day=days_in_month))

    @property
    def is_empty(self) -> bool:
        return self.last < self.first

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - timedelta(days=1)

    @property
    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    @property
    def months(self) -> list[date]:
        """The first day of every month that overlaps the period."""
        return distinct_month_starts(self.days)

    @property
    def month_ends(self) -> list[date]:
        return [Period.month(month).last for month in self.months]

    def contains(self, date_column: str) -> Column:
        return expr(f"{date_column} between date'{self.first}' and date'{self.last}'")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"


def distinct_month_starts(days: list[date]) -> list[date]:
    """Return the distinct month start dates of ``days`` in ascending order."""
    return sorted({day.replace(day=1) for day in days})


def date_array(days: list[date]) -> Column:
    literals = ", ".join(f"date'{day}'" for day in days)
    return expr(f"cast(array({literals}) as array<date>)")


def explode_date_range(first: str, last: str) -> Column:
    """Generate one row per day from ``first`` to ``last`` inclusive; none if ``first > last``."""
    return expr(f"explode(if({first} <= {last}, sequence({first}, {last}), null))")

"""Calendars of numbered periods, such as semesters or quarters."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PeriodCalendar:
    """Periods of ``months`` months, numbered from 1, covering ``first_day`` to ``last_day``.

    Periods are computed arithmetically, which avoids a join to a calendar table.
    """

    first_day: date
    last_day: date
    months: int

    def __post_init__(self):
        if self.months < 1 or self.first_day > self.last_day:
            raise ValueError(f"Not a calendar: {self}")

    def covers(self, day: Column) -> Column:
        return day.between(self.first_day, self.last_day)

    def start_of(self, period: Column) -> Column:
        return F.add_months(F.lit(self.first_day), (period - 1) * self.months)

    def end_of(self, period: Column) -> Column:
        """Return the period's inclusive end date, the day before the next period starts."""
        return F.date_sub(F.add_months(F.lit(self.first_day), period * self.months), 1)

    def number_of(self, day: Column) -> Column:
        """Return the period number of ``day``, extrapolating outside the calendar's range."""
        start = self.first_day
        elapsed_months = (
            F.year(day) * 12 + F.month(day) - (start.year * 12 + start.month)
        )
        rollover_day = F.lit(start.day)
        if start.day > 28:
            rollover_day = F.least(rollover_day, F.dayofmonth(F.last_day(day)))
        if start.day > 1:
            elapsed_months = elapsed_months - (F.dayofmonth(day) < rollover_day).cast(
                "int"
            )
        return F.floor(elapsed_months / self.months) + 1

    def period_of(self, day: Column, include_last_day: bool = True) -> Column:
        """Return the period containing ``day``, or null. Optionally exclude period end dates."""
        period = self.number_of(day)
        in_range = self.covers(day)
        if not include_last_day:
            in_range = in_range & (day < self.end_of(period))
        return F.when(in_range, period)


def relative_period(period: Column, anchor: Column, anchor_number: int) -> Column:
    """Renumber periods so ``anchor`` maps to ``anchor_number``. Results may be zero or negative."""
    return period - anchor + anchor_number


SEMESTERS = PeriodCalendar(date(2000, 4, 20), date(2030, 10, 19), months=6)

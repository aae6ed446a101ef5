"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_to_date(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def year_of(day: Column | str) -> Column:
    return F.year(day).cast("long")


def month_index(day: Column | str) -> Column:
    """Return the number of months since year 0, so integer division by 12 gives the year."""
    return year_of(day) * 12 + F.month(day) - 1


def month_index_to_date(index: Column) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return F.add_months(F.lit(date(2000, 1, 1)), index - 2000 * 12)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in days."""
    return F.datediff(end, start).cast("long")


def add_years(day: Column | str, years: Column | int) -> Column:
    """Add whole years to a date. 29 February becomes the 28th in non-leap years."""
    return F.add_months(day, years * 12)


def full_years_between(start: Column, end: Column) -> Column:
    """Return the number of complete years from ``start`` to ``end``."""
    year_diff = year_of(end) - year_of(start)
    return year_diff - (add_years(start, year_diff) > end).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``TIMESTAMP_NTZ`` values, truncating any fraction."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(
        F.expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp.cast("timestamp_ntz")
    )

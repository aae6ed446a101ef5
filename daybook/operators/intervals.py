"""Row-level transformations on date intervals. None of them triggers a shuffle.

An interval is a row covering the days from ``start_date`` to ``end_date``, inclusive. It is empty
if either bound is null or the range is reversed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import days_between
from daybook.functions.periods import PeriodCalendar

START, END = "start_date", "end_date"


def n_days() -> Column:
    """Return the number of days in an interval."""
    return F.greatest(days_between(START, END) + 1, F.lit(0))


def covers(day: Column | date) -> Column:
    return F.lit(day).between(F.col(START), F.col(END))


def bounds(start: Column, end: Column) -> Column:
    return F.struct(start.alias(START), end.alias(END))


def filter_non_empty(intervals: DataFrame) -> DataFrame:
    """Keep the intervals that cover at least one day.

    Operators apply this filter first because ``sequence`` counts backwards over a reversed range,
    and ``greatest`` and ``least`` ignore null bounds.
    """
    return intervals.filter(F.col(START) <= F.col(END))


def clip(
    intervals: DataFrame,
    first: Column | date | None = None,
    last: Column | date | None = None,
) -> DataFrame:
    """Clip intervals to ``[first, last]`` and drop empty results. A null limit is unbounded."""
    return filter_non_empty(
        _clip_intervals(filter_non_empty(intervals), F.lit(first), F.lit(last))
    )


def expand_daily(intervals: DataFrame, output_col: str = "date") -> DataFrame:
    """Explode intervals into one row per day. Apply this last, as it multiplies the row count."""
    return filter_non_empty(intervals).withColumn(
        output_col, F.explode(F.sequence(START, END))
    )


def split_at(intervals: DataFrame, day: Column) -> DataFrame:
    """Split each interval in two at the start of ``day``, if that falls inside the interval."""
    start = F.col(START)
    end = F.col(END)
    split_date = F.col("_cut")
    split_bounds = F.array(
        bounds(start, F.date_sub(split_date, 1)), bounds(split_date, end)
    )
    subintervals = F.when(
        (start < split_date) & (split_date <= end), split_bounds
    ).otherwise(F.array(bounds(start, end)))
    other_cols = [c for c in intervals.columns if c not in (START, END)]
    return intervals.withColumn("_cut", day).select(*other_cols, F.inline(subintervals))


def explode_periods(
    intervals: DataFrame, calendar: PeriodCalendar, period_col: str
) -> DataFrame:
    """Explode intervals into one row per overlapping period, numbered in ``period_col``."""
    first = F.greatest(START, F.lit(calendar.first_day))
    last = F.least(END, F.lit(calendar.last_day))
    periods = F.sequence(calendar.number_of(first), calendar.number_of(last))
    return (
        filter_non_empty(intervals)
        .filter(first <= last)
        .withColumn(period_col, F.explode(periods))
    )


def split_by_period(
    intervals: DataFrame, calendar: PeriodCalendar, period_col: str
) -> DataFrame:
    """Split intervals at period boundaries. Days outside the calendar are dropped."""
    exploded_df = explode_periods(intervals, calendar, period_col)
    period = F.col(period_col)
    last = F.least(calendar.end_of(period), F.lit(calendar.last_day))
    return _clip_intervals(exploded_df, calendar.start_of(period), last)


def split_by_year(intervals: DataFrame) -> DataFrame:
    """Split intervals at calendar year boundaries and add a ``year`` column."""
    years = F.sequence(F.year(START).cast("long"), F.year(END).cast("long"))
    return _clip_intervals(
        filter_non_empty(intervals).withColumn("year", F.explode(years)),
        F.make_date("year", F.lit(1), F.lit(1)),
        F.make_date("year", F.lit(12), F.lit(31)),
    )


def explode_months(intervals: DataFrame) -> DataFrame:
    """Explode intervals into one row per overlapping ``month``, represented by its first day."""
    month_diff = (F.year(END) - F.year(START)) * 12 + F.month(END) - F.month(START)
    months_df = filter_non_empty(intervals).withColumn(
        "month", F.explode(F.sequence(F.lit(0), month_diff))
    )
    return months_df.withColumn(
        "month", F.add_months(F.trunc(START, "month"), F.col("month"))
    )


def explode_month_ends(intervals: DataFrame) -> DataFrame:
    """Explode intervals into one row per ``month_end`` that they cover."""
    months_df = explode_months(intervals).withColumn("month_end", F.last_day("month"))
    return months_df.filter(covers(F.col("month_end"))).drop("month")


def build_period_table(
    spark: SparkSession, calendar: PeriodCalendar, period_col: str
) -> DataFrame:
    """Return the calendar's periods as intervals, plus the next period with a null end date."""
    next_period = calendar.number_of(F.lit(calendar.last_day)) + 1
    period_numbers = F.explode(F.sequence(F.lit(1), next_period)).alias(period_col)
    start = calendar.start_of(F.col(period_col))
    end = calendar.end_of(F.col(period_col))
    end = F.when(calendar.covers(start), F.least(end, F.lit(calendar.last_day)))
    return (
        spark.range(1, numPartitions=1)
        .select(period_numbers)
        .withColumns({START: start, END: end})
    )


def _clip_intervals(intervals: DataFrame, first: Column, last: Column) -> DataFrame:
    return intervals.withColumns(
        {START: F.greatest(START, first), END: F.least(END, last)}
    )

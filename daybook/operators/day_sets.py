"""Sets of days encoded as bitmasks, so that union, difference and count are bitwise operations.

Dates are bucketed into 62-day blocks, so a single long can hold any set of days in a block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.intervals import END, START, bounds, filter_non_empty

BLOCK, DAYS = "_block", "_days"
_BLOCK_LENGTH = 62


def block_of(day: Column | str) -> Column:
    return F.floor(F.unix_date(day) / _BLOCK_LENGTH).cast("int")


def day_bitmask(day: Column | str) -> Column:
    """Return a bitmask with only this day's bit set, relative to the day's block."""
    return _bit(F.pmod(F.unix_date(day), F.lit(_BLOCK_LENGTH)))


def day_range_bitmask(start: Column, end: Column) -> Column:
    """Return a bitmask of the days from ``start`` to ``end`` inclusive, clipped to the row's block."""

    def clamped_offset(day_number: Column) -> Column:
        block_offset = day_number - F.col(BLOCK) * _BLOCK_LENGTH
        return F.least(F.greatest(block_offset, F.lit(0)), F.lit(_BLOCK_LENGTH))

    return _bit(clamped_offset(F.unix_date(end) + 1)) - _bit(
        clamped_offset(F.unix_date(start))
    )


def subtract_days(days: Column, removed_days: Column) -> Column:
    return days.bitwiseAND(F.bitwise_not(removed_days))


def first_day(days: Column) -> Column:
    """Return the earliest date in a bitmask for the row's block, or null if no bit is set."""
    return F.when(days != 0, _day_at(_lowest_set_bit_index(days)))


def blocks_of_interval() -> Column:
    return F.sequence(block_of(START), block_of(END))


def to_day_sets(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one ``(BLOCK, DAYS)`` row for every block that it overlaps."""
    blocks = filter_non_empty(intervals).withColumn(
        BLOCK, F.explode(blocks_of_interval())
    )
    return blocks.withColumn(DAYS, day_range_bitmask(F.col(START), F.col(END))).drop(
        START, END
    )


def bitmask_to_ranges(days: Column) -> Column:
    """Convert a bitmask for the row's block to an array of ``bounds``, one per contiguous run."""

    def to_dates(mask: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.lit(_BLOCK_LENGTH - 1))
        return F.transform(
            F.filter(offsets, lambda i: F.bit_get(mask, i) == 1), _day_at
        )

    run_starts = subtract_days(days, F.shiftleft(days, 1))
    run_ends = subtract_days(days, F.shiftright(days, 1))
    single_run = bounds(
        _day_at(_lowest_set_bit_index(run_starts)),
        _day_at(_lowest_set_bit_index(run_ends)),
    )
    return (
        F.when(days == 0, F.array())
        .when(F.bit_count(run_starts) == 1, F.array(single_run))
        .otherwise(F.zip_with(to_dates(run_starts), to_dates(run_ends), bounds))
    )


def _bit(offset: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), offset)


def _lowest_set_bit_index(mask: Column) -> Column:
    return F.bit_count(mask.bitwiseAND(-mask) - 1)


def _day_at(offset: Column) -> Column:
    return F.date_from_unix_date(F.col(BLOCK) * _BLOCK_LENGTH + offset)

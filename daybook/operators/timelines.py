"""Operators that combine each key's intervals without exploding them into daily rows.

A timeline is a set of non-empty intervals that do not overlap within a key. It has at most one row
per key and day, so the size of a window partition is bounded by the number of days, regardless of
how many versions the source has. Operators that accept overlapping intervals pre-aggregate them to
get a similar bound.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.dates import timestamp_to_date
from daybook.functions.periods import PeriodCalendar
from daybook.functions.values import to_sort_keys
from daybook.operators import day_sets
from daybook.operators.day_sets import BLOCK, DAYS
from daybook.operators.intervals import (
    END,
    START,
    bounds,
    clip,
    covers,
    n_days,
    filter_non_empty,
)
from daybook.operators.versions import get_latest_rows

COUNT_DELTA = "n_gained"


def timeline_window(keys: Sequence[str], *value_cols: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and any ``value_cols``, ordered by start date."""
    return Window.partitionBy(*to_sort_keys(keys), *value_cols).orderBy(START)


def resolve_overlaps(
    intervals: DataFrame, keys: Sequence[str], priority: str
) -> DataFrame:
    """Build a timeline that assigns each day to the highest-priority interval covering it.

    Intervals are split into two-month blocks and encoded as day bitmasks, and each keeps only the
    days that no higher-priority interval covers. Identical bitmasks are merged before the shuffle,
    so a task sees fewer than 2,000 rows per key and block. Use ``merge_adjacent`` to combine the
    resulting subintervals.
    """
    value_cols = [c for c in intervals.columns if c not in (*keys, START, END)]
    block_keys = [*to_sort_keys(keys), BLOCK]
    priority_window = Window.partitionBy(*block_keys).orderBy(F.desc(priority))
    higher_priority_days = F.bit_or(DAYS).over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        day_sets.to_day_sets(intervals)
        .groupBy(*block_keys, DAYS)
        .agg(*(F.max_by(c, priority).alias(c) for c in value_cols))
        .withColumn(
            DAYS,
            day_sets.subtract_days(
                F.col(DAYS), F.coalesce(higher_priority_days, F.lit(0))
            ),
        )
        .select(*keys, *value_cols, F.inline(day_sets.bitmask_to_ranges(F.col(DAYS))))
    )


def merge_adjacent(
    timeline_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Merge each key's adjacent intervals that have equal ``value_cols``."""
    running_window = timeline_window(keys, *value_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Gaps and islands: the cumulative count of uncovered days changes only at a gap.
    island_id = F.unix_date(END) - F.sum(n_days()).over(running_window)
    return (
        timeline_df.withColumn("_run", island_id)
        .groupBy(*keys, *value_cols, "_run")
        .agg(F.min(START).alias(START), F.max(END).alias(END), *aggregates)
        .drop("_run")
    )


def compute_coverage(
    intervals: DataFrame,
    keys: Sequence[str],
    output_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Build a timeline of the count, or total ``weight``, of a key's intervals covering each day.

    Consecutive days with the same total form one row. Days with a total of zero are omitted.
    """
    weight = F.lit(1) if weight is None else weight
    deltas = F.array(
        F.struct(F.col(START), weight.alias("_step")),
        F.struct(F.date_add(END, 1).alias(START), (-weight).alias("_step")),
    )
    window = timeline_window(keys)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        filter_non_empty(intervals)
        .select(*keys, F.inline(deltas))
        .groupBy(*keys, START)
        .agg(F.sum("_step").alias("_step"))
        .filter(F.col("_step") != 0)
        .select(
            *keys,
            START,
            F.date_sub(F.lead(START).over(window), 1).alias(END),
            F.sum("_step").over(running_window).alias(output_col),
        )
        .filter(F.col(output_col) != 0)
    )


def difference(
    before_df: DataFrame,
    after_df: DataFrame,
    columns: Sequence[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Diff the daily rows of two interval tables on ``columns``, counting duplicates.

    ``n_gained`` is the row count in ``after_df`` minus that in ``before_df`` on each day of an
    output interval, and may be negative. If an input already has this column, it is used as each
    interval's multiplicity. Set ``spread_by`` to a subset of ``columns`` to repartition by them,
    which shuffles the intervals once instead of shuffling their bounds twice.
    """

    def with_signed_count(intervals: DataFrame, sign: int) -> DataFrame:
        count = F.col(COUNT_DELTA) if COUNT_DELTA in intervals.columns else F.lit(1)
        return intervals.select(*columns, START, END, (count * sign).alias(COUNT_DELTA))

    combined_df = with_signed_count(before_df, -1).unionByName(
        with_signed_count(after_df, 1)
    )
    if spread_by:
        combined_df = combined_df.repartition(*spread_by)
    return compute_coverage(combined_df, columns, COUNT_DELTA, F.col(COUNT_DELTA))


def align_timelines(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split the left timeline at the right timeline's boundaries and add the right's columns.

    The added columns are null on days that ``right_df`` does not cover. Both inputs are merged in
    one sorted pass that is linear in the row count, whereas a range join would compare every pair
    of rows within a key.
    """
    left_cols = [c for c in left_df.columns if c not in (*keys, START, END)]
    right_cols = [c for c in right_df.columns if c not in (*keys, START, END)]
    left_starts_df = left_df.select(
        *keys, START, F.struct(END, *left_cols).alias("_own")
    )
    right_boundaries_df = right_df.select(
        "*", F.explode(F.array(START, F.date_add(END, 1))).alias("_cut")
    ).select(
        *keys,
        F.col("_cut").alias(START),
        F.when(F.col("_cut") == F.col(START), F.struct(END, *right_cols)).alias(
            "_other"
        ),
    )
    window = timeline_window(keys)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    forward_filled_df = left_starts_df.unionByName(
        right_boundaries_df, allowMissingColumns=True
    ).select(
        *keys,
        START,
        F.date_sub(F.lead(START).over(window), 1).alias(END),
        *(
            F.last(side, ignorenulls=True).over(running_window).alias(side)
            for side in ("_own", "_other")
        ),
    )
    is_covered = F.col(START) <= F.col(f"_other.{END}")
    aligned_df = forward_filled_df.filter(F.col("_own").isNotNull()).select(
        *keys,
        START,
        F.least(END, f"_own.{END}").alias(END),
        *(f"_own.{c}" for c in left_cols),
        *(F.when(is_covered, F.col(f"_other.{c}")).alias(c) for c in right_cols),
    )
    return filter_non_empty(aligned_df)


def fill_gaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add null-valued rows for the date ranges in which a key has no interval.

    A key's first gap has a null start and its last gap has a null end. Each key should have few
    distinct intervals. Any number of duplicates is fine, as they are collapsed into one row with a
    count.
    """
    value_cols = [c for c in intervals.columns if c not in (*keys, START, END)]
    window = timeline_window(keys)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    deduplicated_df = (
        filter_non_empty(intervals)
        .groupBy(*intervals.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumns(
            {
                "_free_from": F.date_add(F.max(END).over(preceding_window), 1),
                "_is_last": F.lead(START).over(window).isNull(),
            }
        )
    )
    start = F.col(START)
    end = F.col(END)
    gap_start = F.col("_free_from")
    gap_before = bounds(gap_start, F.date_sub(start, 1))
    gap_after = bounds(
        F.greatest(gap_start, F.date_add(end, 1)), F.lit(None).cast("date")
    )
    date_ranges = F.array(
        bounds(start, end),
        F.when(gap_start.isNull() | (gap_start < start), gap_before),
        F.when(F.col("_is_last"), gap_after),
    )
    is_original = F.col("_slot") == 0
    value_exprs = [
        F.when(is_original, F.col(c)).alias(c) for c in (*value_cols, "_copies")
    ]
    return (
        deduplicated_df.select("*", F.posexplode(date_ranges).alias("_slot", "_piece"))
        .filter(F.col("_piece").isNotNull())
        .select(*keys, "_piece.*", *value_exprs)
    )


def overlay_intervals(
    intervals: DataFrame, overlay_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split intervals at the bounds of their key's overlay intervals and add the overlay columns.

    ``overlay_df`` must come from ``fill_gaps`` and should have few rows per key. Both inputs may
    contain overlaps: a day appears once per overlay interval that covers it, or once with nulls if
    none does.
    """
    overlay_df = overlay_df.withColumnsRenamed(
        {START: "_layer_start", END: "_layer_end"}
    )
    joined_df = intervals.join(overlay_df, list(keys), "left")
    clipped_df = clip(joined_df, F.col("_layer_start"), F.col("_layer_end"))
    exploded_df = clipped_df.withColumn(
        "_copies", F.explode_outer(F.sequence(F.lit(1), "_copies"))
    )
    return exploded_df.drop("_layer_start", "_layer_end", "_copies")


def build_daily_timeline(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last_day: date
) -> DataFrame:
    """Build a timeline from a log, keeping the latest row per key and day.

    The first ``order_by`` column must be the timestamp. A key's final interval ends on
    ``last_day``, so its range is reversed if it starts after that date.
    """
    daily_latest_df = get_latest_rows(
        df.withColumn(START, timestamp_to_date(order_by[0])), [*keys, START], order_by
    )
    next_start = F.lead(START).over(timeline_window(keys))
    return daily_latest_df.withColumn(
        END, F.coalesce(F.date_sub(next_start, 1), F.lit(last_day))
    )


def join_as_of_day(
    facts_df: DataFrame,
    timeline_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    bins: PeriodCalendar,
) -> DataFrame:
    """Left join each fact to its key's interval that covers ``date_col`` (a point-in-time join).

    The range join is binned by calendar period, so each fact is compared only with the intervals
    of one period and hot keys are spread across periods. Dates outside ``bins`` are clamped to its
    first or last period, so the calendar affects performance but never the result.
    """

    def get_bin(column: str) -> Column:
        clamped_date = F.least(
            F.greatest(column, F.lit(bins.first_day)), F.lit(bins.last_day)
        )
        return bins.number_of(clamped_date)

    right_keys = {key: f"_{key}" for key in keys}
    binned_df = (
        filter_non_empty(timeline_df)
        .withColumn("_bin", F.explode(F.sequence(get_bin(START), get_bin(END))))
        .withColumnsRenamed(right_keys)
        # Spark's size estimate ignores the rows added by binning and could broadcast a large table.
        .hint("merge")
    )
    join_conditions = [
        F.col(left) == F.col(right) for left, right in right_keys.items()
    ]
    join_conditions += [get_bin(date_col) == F.col("_bin"), covers(F.col(date_col))]
    return facts_df.join(binned_df, join_conditions, "left").drop(
        *right_keys.values(), "_bin", START, END
    )

"""Operators on change logs that store a full snapshot of an entity for every change."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import timestamp_to_date
from daybook.functions.values import is_distinct_from, to_sort_keys
from daybook.operators.chunks import Ordering, with_next, with_previous
from daybook.operators.intervals import END, START
from daybook.operators.key_sets import KeySet
from daybook.session import checkpointed

IS_OPEN = "is_open"


def drop_unchanged(
    df: DataFrame,
    ordering: Ordering,
    tracked: Sequence[str],
    null_as: Mapping[str, object] | None = None,
) -> DataFrame:
    """Keep each key's first row and every row whose ``tracked`` columns differ from the previous.

    ``null_as`` maps a column to a value that compares equal to null. It applies only to the
    comparison, so the output rows are unmodified.
    """
    with_previous_df = with_previous(df, ordering, tracked)
    return with_previous_df.filter(has_changed(tracked, null_as or {})).drop("previous")


def has_changed(tracked: Sequence[str], null_as: Mapping[str, object]) -> Column:
    """Return whether a row has no ``previous`` row or differs from it in a ``tracked`` column."""

    def build_tracked_struct(prefix: str) -> Column:
        return F.struct(
            *(F.coalesce(prefix + c, F.lit(null_as.get(c))).alias(c) for c in tracked)
        )

    return F.col("previous").isNull() | is_distinct_from(
        build_tracked_struct(""), build_tracked_struct("previous.")
    )


def with_validity(
    df: DataFrame,
    ordering: Ordering,
    changed_at: str,
    run_date: date,
    start: Column | None = None,
) -> DataFrame:
    """Add the inclusive date range in which each row was its key's current version (SCD Type 2).

    The range begins on ``start``, which defaults to the date of ``changed_at``, and ends the day
    before the next row's ``changed_at``. A row with no successor is open and ends on ``run_date``.
    A row superseded on its first day gets a reversed, and therefore empty, range.
    """
    validity_cols = validity_columns(changed_at, run_date, start)
    return with_next(df, ordering, [changed_at]).withColumns(validity_cols).drop("next")


def validity_columns(
    changed_at: str, run_date: date, start: Column | None = None
) -> dict[str, Column]:
    """Return the columns that ``with_validity`` adds, for rows that already have ``next``."""
    next_change_date = timestamp_to_date(f"next.{changed_at}")
    return {
        START: timestamp_to_date(changed_at) if start is None else start,
        END: F.coalesce(F.date_sub(next_change_date, 1), F.lit(run_date)),
        IS_OPEN: next_change_date.isNull(),
    }


def advance_run_date(intervals: DataFrame, run_date: date) -> DataFrame:
    """Set the end date of open intervals to a new run date, without re-reading the log."""
    return intervals.withColumn(
        END, F.when(F.col(IS_OPEN), run_date).otherwise(F.col(END))
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the one row per key with the highest ``order_by`` values, with nulls sorting lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    latest_row = F.max_by(
        F.struct(*(c for c in df.columns if c not in keys)), F.struct(*order_by)
    )
    return (
        df.groupBy(*to_sort_keys(keys))
        .agg(latest_row.alias("_row"))
        .select(*keys, "_row.*")
    )


def get_newer_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return each key's latest incoming row if the key is new or the row is newer by ``order_by``.

    ``existing_df`` must have one row per key. The added ``replaced`` struct holds that row, if
    any. While the incoming keys are small enough to broadcast, ``existing_df`` is scanned without
    a shuffle. Otherwise, little more than its key columns is shuffled.
    """
    incoming_df = checkpointed(get_latest_rows(incoming_df, keys, order_by))
    keys = list(keys)
    key_set = KeySet(incoming_df.select(keys)).found_in(existing_df)
    matched_df = key_set.confirmed(key_set.candidates(existing_df))
    joined_df = incoming_df.join(
        matched_df.select(*keys, F.struct("*").alias("replaced")), keys, "left"
    )
    is_newer = F.struct(*order_by) > F.struct(
        *(f"replaced.{column}" for column in order_by)
    )
    return joined_df.filter(F.isnull("replaced") | is_newer)


def get_latest_matching_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Return all rows that share a timestamp with their key's latest row matching ``condition``.

    The first ``order_by`` column must be the timestamp. The added ``latest`` struct holds that
    latest row's ``order_by`` values, which distinguish it from the rows it ties with.
    """
    # Aggregate conditionally instead of filtering, so both join sides can reuse an upstream shuffle.
    latest_df = df.groupBy(*keys).agg(
        F.max(F.when(condition, F.struct(*order_by))).alias("latest")
    )
    return df.join(latest_df.select("*", f"latest.{order_by[0]}"), [*keys, order_by[0]])


def replace_groups(
    existing_df: DataFrame,
    groups_df: DataFrame,
    replacement_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Replace all rows of ``existing_df`` whose key is in ``groups_df`` with ``replacement_df``."""
    return existing_df.join(
        groups_df.select(*keys), list(keys), "left_anti"
    ).unionByName(replacement_df)

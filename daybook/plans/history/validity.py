"""Validity intervals for profile versions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.config import EXCLUDED_USER_IDS, RUN_DATE
from daybook.functions.values import user_guid
from daybook.model.log import (
    filter_known_users,
    with_validity_interval,
    build_version_timeline,
)
from daybook.model.profiles import PROFILE_ATTRIBUTES, PROFILE_VALUES, with_labels
from daybook.model.studies import STUDY_INTERVAL_COLUMNS, get_study_changes
from daybook.operators.intervals import END, START, covers, n_days
from daybook.operators.timelines import merge_adjacent
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import TIMESTAMP_COLUMNS, USER_KEY, VERSION_KEY


def validity_intervals(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every version with its validity interval, inclusive of both dates.

    Versions with an empty interval are kept with ``n_days`` 0. Overlaps are not resolved.
    """
    intervals = with_validity_interval(
        Inputs(spark, source).versions(*TIMESTAMP_COLUMNS), run_date
    )
    return intervals.select(*VERSION_KEY, START, END, n_days().alias("n_days"))


def resolved_intervals(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Resolve overlapping validity intervals so each user has exactly one version per covered day.

    The highest version takes precedence, which can split a lower version into multiple rows.
    """
    timeline = build_version_timeline(Inputs(spark, source).log, run_date)
    return merge_adjacent(timeline, USER_KEY, ["version"]).select(
        *USER_KEY, START, END, "version"
    )


def profile_history(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
) -> DataFrame:
    """Build a type 2 slowly changing dimension of profiles, with one row per unchanged period.

    A user's intervals never overlap, so facts can be joined on user and date without fan-out.
    """
    inputs = Inputs(spark, source)
    timeline = build_version_timeline(inputs.log, run_date, *PROFILE_ATTRIBUTES)
    labelled_timeline = with_labels(
        filter_known_users(timeline, inputs, excluded_ids), inputs
    )
    return merge_adjacent(labelled_timeline, USER_KEY, PROFILE_VALUES).select(
        user_guid().alias("user_guid"),
        *USER_KEY,
        START,
        END,
        covers(run_date).alias("is_current"),
        *PROFILE_VALUES,
    )


def study_intervals(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the versions that change a user's study attributes, with their validity intervals.

    A switch between null and its placeholder (-1 or an empty string) does not count as a change.
    """
    return get_study_changes(Inputs(spark, source).log, run_date).select(
        *STUDY_INTERVAL_COLUMNS
    )

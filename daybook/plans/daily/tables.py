"""Daily tables. All joins and rules run on intervals, which are expanded to daily rows last."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.config import EXCLUDED_USER_IDS, RUN_DATE, SPECIALIST_HORIZON
from daybook.functions.rules import CORRECTED_RULES, DEFAULT_RULES, StatusRules
from daybook.model import careers, studies
from daybook.model.profiles import PROFILE_COLUMNS, build_profile_intervals
from daybook.operators.intervals import expand_daily
from daybook.sources.inputs import Inputs


def profile_daily(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
) -> DataFrame:
    """Return each known user's profile for every day, with lookup labels.

    If a profile was saved multiple times in a day, the last version is used. When null or backdated
    timestamps cause versions to overlap, the day has one row per valid version.
    """
    intervals = build_profile_intervals(Inputs(spark, source), run_date, excluded_ids)
    return expand_daily(intervals).select(*PROFILE_COLUMNS)


def profile_daily_inferred(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
    specialist_horizon: date = SPECIALIST_HORIZON,
    strict: bool = False,
) -> DataFrame:
    """Return daily profiles with EU physicians' occupations taken from their projected careers.

    Users rarely update their residency year, so it is projected forward from their latest report.
    Unless ``strict`` is set, each version tied with that report gets its own projection, which
    produces multiple rows per day.
    """
    inputs = Inputs(spark, source)
    residency_starts = careers.infer_residency_starts(inputs, excluded_ids, strict)
    stages = careers.project_career_stages(residency_starts, inputs, specialist_horizon)
    intervals = build_profile_intervals(inputs, run_date, excluded_ids)
    projected_intervals = careers.with_projected_occupation(
        intervals, stages, inputs.log
    )
    return expand_daily(projected_intervals).select(*PROFILE_COLUMNS)


def status_daily(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    rules: StatusRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each user's study status and relative semester for every day in the semester calendar.

    Status is derived from the main exam date in the EU, and from the graduation year in region
    ``us``. ``graduation_de`` is the year of the user's first day as an EU graduate.
    """
    intervals = studies.build_exam_intervals(Inputs(spark, source), run_date, rules)
    return expand_daily(studies.build_status_ranges(intervals, rules)).select(
        *studies.STATUS_COLUMNS
    )


def status_daily_inferred(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    rules: StatusRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the daily status with the occupation inferred from the semester for EU graduates.

    No occupation is inferred for self-reported physicians, since they state their own.
    """
    inputs = Inputs(spark, source)
    status_ranges = studies.build_status_ranges(
        studies.build_exam_intervals(inputs, run_date, rules), rules
    )
    inferred_ranges = studies.with_detected_occupation(status_ranges, inputs, rules)
    return expand_daily(inferred_ranges).select(*studies.INFERRED_STATUS_COLUMNS)


def status_daily_corrected(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    rules: StatusRules = CORRECTED_RULES,
) -> DataFrame:
    """Return the inferred daily status with both rule corrections applied.

    An exam on a semester's last day belongs to that semester, and graduates complete the fifth and
    sixth residency years before becoming specialists. Each correction can be disabled in ``rules``.
    """
    return status_daily_inferred(spark, source, run_date=run_date, rules=rules)

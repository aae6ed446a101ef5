"""Derive users' exams, semesters and study statuses from their profile versions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import add_years, year_of
from daybook.functions.rules import (
    DEFAULT_RULES,
    GRADUATE,
    YEARS_BETWEEN_EXAMS,
    StatusRules,
    parse_exam_date,
    personal_semester,
)
from daybook.functions.values import PLACEHOLDERS, user_guid
from daybook.model.log import VERSION_ORDERING, with_validity_interval
from daybook.model.profiles import with_label_by_name
from daybook.operators.chunks import with_key_minimum
from daybook.operators.intervals import END, START, split_at, split_by_period
from daybook.operators.timelines import merge_adjacent, resolve_overlaps
from daybook.operators.versions import drop_unchanged
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import TIMESTAMP_COLUMNS, USER_KEY, VERSION_KEY

# The attributes that determine a user's status.
STUDY_ATTRIBUTES = (
    "exam_id",
    "preclinical_exam_id",
    "graduation_year",
    "profession",
    "profession_country_id",
)

# The columns that the status rules read, besides the region, once the exam is resolved.
STATUS_FACTS = (
    "exam_semester",
    "graduation_year",
    "profession",
    "profession_country_id",
)

STUDY_INTERVAL_COLUMNS = (*VERSION_KEY, START, END, *STUDY_ATTRIBUTES)
STATUS_COLUMNS = (
    "user_guid",
    *USER_KEY,
    "date",
    "status",
    "user_semester",
    "graduation_de",
)
INFERRED_STATUS_COLUMNS = (
    *STATUS_COLUMNS[:5],
    "occupation_detection",
    *STATUS_COLUMNS[5:],
)


def get_study_changes(log: DataFrame, run_date: date) -> DataFrame:
    """Return the versions that change a study attribute, each valid until the next such change."""
    versions = log.select(*VERSION_KEY, *TIMESTAMP_COLUMNS, *STUDY_ATTRIBUTES)
    changes = drop_unchanged(
        versions, VERSION_ORDERING, STUDY_ATTRIBUTES, null_as=PLACEHOLDERS
    )
    return with_validity_interval(changes, run_date).drop(*TIMESTAMP_COLUMNS)


def chosen_exam_id() -> Column:
    """Return the preclinical exam id if set, even if it is unknown, otherwise the main exam id."""
    return F.coalesce("preclinical_exam_id", "exam_id")


def with_parsed_exam_date(exams: DataFrame) -> DataFrame:
    return exams.withColumn(
        "own_date", parse_exam_date(F.col("year"), F.col("month"), F.col("day"))
    )


def with_exam(
    versions: DataFrame, inputs: Inputs, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``chosen_exam_id`` and the main exam's ``exam_date`` and ``exam_semester``.

    ``exam_found`` is true if the chosen exam exists in the region, and null otherwise. Dates are
    computed once per exam and role (preclinical or main) rather than once per version.
    """
    is_preclinical = F.col("_is_preclinical")
    parsed_date = F.col("own_date")
    exam_date = F.when(
        is_preclinical, add_years(parsed_date, YEARS_BETWEEN_EXAMS)
    ).otherwise(parsed_date)
    exam_lookup = (
        with_parsed_exam_date(inputs.lookup("exams"))
        .withColumn("_is_preclinical", F.explode(F.lit([False, True])))
        .select(
            "region",
            F.col("id").alias("chosen_exam_id"),
            is_preclinical,
            F.lit(True).alias("exam_found"),
            exam_date.alias("exam_date"),
        )
        .withColumn("exam_semester", rules.exam_semester(F.col("exam_date")))
    )
    join_keys = {
        "chosen_exam_id": chosen_exam_id(),
        "_is_preclinical": F.col("preclinical_exam_id").isNotNull(),
    }
    joined = versions.withColumns(join_keys).join(
        exam_lookup, ["region", *join_keys], "left"
    )
    return joined.drop("_is_preclinical")


def build_exam_intervals(
    inputs: Inputs,
    run_date: date,
    rules: StatusRules = DEFAULT_RULES,
    study_changes: DataFrame | None = None,
) -> DataFrame:
    """Join study changes to their exams, which is enough to compute the status on any day.

    To reuse the output of ``get_study_changes``, pass the required rows as ``study_changes``.
    """
    study_changes = (
        get_study_changes(inputs.log, run_date)
        if study_changes is None
        else study_changes
    )
    return with_exam(study_changes, inputs, rules)


def split_by_semester(
    intervals: DataFrame, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Split exam intervals by calendar semester and add ``user_semester`` to each segment."""
    user_semester = personal_semester(F.col("semester"), F.col("exam_semester"))
    segments = split_by_period(intervals, rules.calendar, "semester")
    return segments.withColumn("user_semester", user_semester)


def split_by_status(
    intervals: DataFrame, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Split exam intervals into segments with a constant ``status`` and ``user_semester``.

    Within an interval, the status can only change at the start of a semester or programme year, so
    the rules are evaluated once per segment rather than once per day.
    """
    segments = split_at(
        split_by_semester(intervals, rules), rules.year_turn(F.col(END))
    )
    return segments.withColumn(
        "status", rules.status(F.col(START), F.col("user_semester"))
    )


def status_on(day: Column, rules: StatusRules = DEFAULT_RULES) -> Column:
    """Return the status on ``day`` for a row that has the ``STATUS_FACTS`` columns."""
    user_semester = personal_semester(
        rules.calendar.number_of(day), F.col("exam_semester")
    )
    return rules.status(day, user_semester)


def graduation_date() -> Column:
    """Return a segment's start date if its status is graduate, otherwise null."""
    return F.when(F.col("status") == GRADUATE, F.col(START))


def first_graduate_year(rules: StatusRules = DEFAULT_RULES) -> Column:
    """Return the year of the first day with graduate status in an exam interval, if any."""
    return year_of(rules.first_graduate_day(F.col(START), F.col(END)))


def with_graduation_year(
    intervals: DataFrame, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``graduation_de``, the year in which the user first graduated, to exam intervals."""
    return with_key_minimum(
        intervals, VERSION_ORDERING, "graduation_de", first_graduate_year(rules)
    )


def build_status_ranges(
    intervals: DataFrame, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Build the date ranges that are later exploded into the daily status table."""
    return split_by_status(
        with_graduation_year(intervals, rules).withColumn("user_guid", user_guid()),
        rules,
    )


def with_detected_occupation(
    segments: DataFrame, inputs: Inputs, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``occupation_detection``, the label of the occupation inferred from the semester."""
    occupation_name = rules.graduate_occupation(F.col("status"), F.col("user_semester"))
    named_segments = segments.withColumn("_name", occupation_name)
    return with_label_by_name(
        named_segments, inputs, "_name", "occupation_detection"
    ).drop("_name")


def build_status_timeline(
    inputs: Inputs, run_date: date, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Build non-overlapping status segments, resolving overlaps by highest version."""
    intervals = build_exam_intervals(inputs, run_date, rules)
    candidates = intervals.select(*VERSION_KEY, START, END, *STATUS_FACTS)
    return split_by_status(
        resolve_overlaps(candidates, USER_KEY, priority="version"), rules
    )


def build_status_spells(
    inputs: Inputs, run_date: date, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Merge adjacent same-status segments into spells, with the versions on their first and last day."""
    return merge_adjacent(
        build_status_timeline(inputs, run_date, rules),
        USER_KEY,
        ["status"],
        F.min_by("version", START).alias("first_version"),
        F.max_by("version", START).alias("last_version"),
    )

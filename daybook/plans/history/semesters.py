"""Plans that map versions to calendar semesters or programme years."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.config import RUN_DATE
from daybook.functions.dates import timestamp_to_date
from daybook.functions.periods import SEMESTERS, PeriodCalendar
from daybook.functions.rules import DEFAULT_RULES, EU, StatusRules
from daybook.model import studies
from daybook.operators.intervals import END, START, explode_periods, build_period_table
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY, VERSION_KEY


def exam_milestones(
    spark: SparkSession, source: str, *, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Return each version's main exam date and the calendar semester that contains it.

    A preclinical exam takes precedence, in which case the main exam is dated three years after it.
    """
    inputs = Inputs(spark, source)
    versions = inputs.versions("exam_id", "preclinical_exam_id").distinct()
    versions_with_exam = studies.with_exam(versions, inputs, rules)
    return versions_with_exam.select(
        *VERSION_KEY, "chosen_exam_id", "exam_date", "exam_semester"
    )


def semester_segments(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    rules: StatusRules = DEFAULT_RULES,
) -> DataFrame:
    """Split study intervals at semester boundaries and number each segment relative to the exam."""
    intervals = studies.build_exam_intervals(Inputs(spark, source), run_date, rules)
    return studies.split_by_semester(intervals, rules).select(
        *VERSION_KEY,
        "semester",
        F.col(START).alias("segment_start"),
        F.col(END).alias("segment_end"),
        "user_semester",
    )


def semester_calendar_users(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    calendar: PeriodCalendar = SEMESTERS,
) -> DataFrame:
    """Return the semester calendar with counts of study intervals, users and new users."""
    intervals = studies.get_study_changes(Inputs(spark, source).log, run_date)
    counts = (
        explode_periods(intervals, calendar, "semester")
        .groupBy(*USER_KEY, "semester")
        .agg(F.count("*").alias("n_intervals"))
        .withColumn(
            "first_semester", F.min("semester").over(Window.partitionBy(*USER_KEY))
        )
        .groupBy("semester")
        .agg(
            F.sum("n_intervals").alias("n_intervals"),
            F.count("*").alias("n_users"),
            F.count_if(F.col("semester") == F.col("first_semester")).alias(
                "n_new_users"
            ),
        )
    )
    return (
        build_period_table(spark, calendar, "semester")
        .withColumnsRenamed({START: "semester_start", END: "semester_end"})
        .join(counts, "semester", "left")
        .fillna(0)
    )


def cohort_status(
    spark: SparkSession, source: str, *, rules: StatusRules = DEFAULT_RULES
) -> DataFrame:
    """Return each non-EU version's programme and programme year as of its update date."""
    versions = Inputs(spark, source).log.withColumn(
        "date", timestamp_to_date("updated_at")
    )
    return (
        versions.filter((F.col("region") != EU) & F.col("updated_at").isNotNull())
        .select(
            *VERSION_KEY,
            "date",
            rules.programme().alias("programme"),
            rules.cohort_status(F.col("date")).alias("status"),
        )
        .distinct()
    )

"""Diagnostics for the daily tables: missing days, unknown statuses and the impact of rule fixes."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import EXCLUDED_USER_IDS, RUN_DATE
from daybook.functions.periods import SEMESTERS
from daybook.functions.rules import (
    DEFAULT_RULES,
    EU,
    UNKNOWN,
    UNKNOWN_PHASE,
    US,
    StatusRules,
    personal_semester,
    semester_status,
)
from daybook.functions.values import is_distinct_from
from daybook.model import studies
from daybook.model.log import is_excluded, with_validity_interval
from daybook.model.profiles import with_label_by_name
from daybook.operators import day_sets
from daybook.operators.day_sets import BLOCK, DAYS
from daybook.operators.intervals import END, START, n_days, split_by_year
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import TIMESTAMP_COLUMNS, USER_KEY

CORRECTED_RULES = StatusRules(count_last_day_exams=True, full_residency=True)


def daily_table_reconciliation(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
) -> DataFrame:
    """Return users whose daily profile and status tables cover different days, with the reason."""
    inputs = Inputs(spark, source)
    profile_intervals = with_validity_interval(
        inputs.versions(*TIMESTAMP_COLUMNS), run_date
    )
    status_intervals = studies.get_study_changes(inputs.log, run_date)
    intervals = profile_intervals.select(
        *USER_KEY, START, END, F.lit("profile").alias("side")
    ).union(status_intervals.select(*USER_KEY, START, END, F.lit("status")))

    def aggregate_bitmask(side: str) -> Column:
        return F.bit_or(F.when(F.col("side") == side, F.col(DAYS)).otherwise(0)).alias(
            side
        )

    def count_days(bitmask: Column) -> Column:
        return F.sum(F.bit_count(bitmask))

    accounts = inputs.accounts.distinct().withColumn("has_account", F.lit(True))
    exclusion_reason = F.when(is_excluded(excluded_ids), "excluded")
    exclusion_reason = exclusion_reason.when(
        F.col("has_account").isNull(), "no_account"
    )
    blocks = (
        day_sets.to_day_sets(intervals)
        .groupBy(*USER_KEY, BLOCK)
        .agg(aggregate_bitmask("profile"), aggregate_bitmask("status"))
        .join(accounts, list(USER_KEY), "left")
        .withColumn("left_out", exclusion_reason)
    )

    calendar_mask = day_sets.day_range_bitmask(
        F.lit(SEMESTERS.first_day), F.lit(SEMESTERS.last_day)
    )
    profile_mask = F.when(F.col("left_out").isNull(), F.col("profile")).otherwise(0)
    status_mask = F.col("status").bitwiseAND(calendar_mask)
    diff_mask = profile_mask.bitwiseXOR(status_mask)
    date_reason = F.when(
        count_days(diff_mask.bitwiseAND(calendar_mask)) == 0, "outside_calendar"
    )
    return (
        blocks.groupBy(*USER_KEY, "left_out")
        .agg(
            count_days(profile_mask.bitwiseAND(status_mask)).alias("n_both"),
            count_days(day_sets.subtract_days(profile_mask, status_mask)).alias(
                "n_profile_only"
            ),
            count_days(day_sets.subtract_days(status_mask, profile_mask)).alias(
                "n_status_only"
            ),
            F.min(day_sets.first_day(diff_mask)).alias("first_difference"),
            F.coalesce("left_out", date_reason.otherwise("timestamps")).alias("reason"),
        )
        .filter(F.col("first_difference").isNotNull())
        .drop("left_out")
    )


def unknown_status_causes(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count user-days with an unknown status by region, year and the missing input causing it."""
    status = F.col("status")
    cause = (
        F.when((status == UNKNOWN) & (F.col("region") == US), "no_country")
        .when(status == UNKNOWN, "other_region")
        .when(status != UNKNOWN_PHASE, "no_graduation_year")
        .when(F.col("chosen_exam_id").isNull(), "no_exam")
        .when(F.col("exam_found").isNull(), "exam_not_found")
        .when(F.col("exam_date").isNull(), "no_exam_date")
        .otherwise("no_exam_semester")
    )
    segments = studies.split_by_status(
        studies.build_exam_intervals(Inputs(spark, source), run_date)
    )
    return (
        split_by_year(segments.filter(status.startswith(UNKNOWN)))
        .groupBy("region", "year", cause.alias("cause"))
        .agg(
            F.sum(n_days()).alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )


def status_rule_fix_impact(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    corrected: StatusRules = CORRECTED_RULES,
) -> DataFrame:
    """Count the EU user-days whose status or occupation would change under the corrected rules.

    Run this before enabling any of the corrections in ``StatusRules``.
    """
    inputs = Inputs(spark, source)
    intervals = studies.build_exam_intervals(inputs, run_date).filter(
        F.col("region") == EU
    )
    segments = studies.split_by_semester(intervals)
    for prefix, rules in (("old", DEFAULT_RULES), ("new", corrected)):
        semester = F.col(f"{prefix}_semester")
        status = F.col(f"{prefix}_status")
        exam_semester = rules.exam_semester(F.col("exam_date"))
        segments = (
            segments.withColumn(
                f"{prefix}_semester",
                personal_semester(F.col("semester"), exam_semester),
            )
            .withColumn(
                f"{prefix}_status", semester_status(semester, F.col("profession"))
            )
            .withColumn(f"{prefix}_name", rules.graduate_occupation(status, semester))
        )
        segments = with_label_by_name(
            segments, inputs, f"{prefix}_name", f"{prefix}_occupation"
        )
    status_changed = F.col("old_status") != F.col("new_status")
    return (
        segments.filter(
            status_changed
            | is_distinct_from(F.col("old_occupation"), F.col("new_occupation"))
        )
        .groupBy("old_status", "new_status", "old_occupation", "new_occupation")
        .agg(
            F.sum(n_days()).alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )

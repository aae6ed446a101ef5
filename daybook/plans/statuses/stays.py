"""Status spells (continuous periods in one status): start dates, durations and transitions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.config import RUN_DATE
from daybook.functions.dates import days_between
from daybook.model import studies
from daybook.operators.intervals import END, START, n_days
from daybook.operators.timelines import compute_coverage, timeline_window
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY


def status_spells(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Collapse the daily status history to one row per continuous period in a status."""
    user_window = timeline_window(USER_KEY)
    return studies.build_status_spells(Inputs(spark, source), run_date).select(
        *USER_KEY,
        F.row_number().over(user_window).cast("long").alias("spell_no"),
        "status",
        START,
        END,
        n_days().alias("n_days"),
        F.lag("status").over(user_window).alias("previous_status"),
        F.lead("status").over(user_window).alias("next_status"),
    )


def first_status_days(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the first and last date of each status per user, and the days taken to reach it.

    A day on which overlapping versions have different statuses counts towards each of them.
    """
    status_intervals = studies.split_by_status(
        studies.build_exam_intervals(Inputs(spark, source), run_date)
    )
    first_seen = F.min("first_date").over(Window.partitionBy(*USER_KEY))
    return (
        compute_coverage(status_intervals, [*USER_KEY, "status"], "n_versions")
        .groupBy(*USER_KEY, "status")
        .agg(
            F.min(START).alias("first_date"),
            F.max(END).alias("last_date"),
            F.sum(n_days()).alias("n_days"),
        )
        .withColumn("days_to_reach", days_between(first_seen, "first_date"))
    )


def status_transitions(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count monthly status transitions, split by cause: a profile edit or elapsed time."""
    previous_spell = F.lag(F.struct("status", END, "last_version")).over(
        timeline_window(USER_KEY)
    )
    caused_by_edit = F.col("first_version") != F.col("before.last_version")
    return (
        studies.build_status_spells(Inputs(spark, source), run_date)
        .withColumn("before", previous_spell)
        .filter(days_between(f"before.{END}", START) == 1)
        .groupBy(
            "region",
            F.trunc(START, "month").alias("month"),
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if(caused_by_edit).alias("n_by_edit"),
            F.count_if(~caused_by_edit).alias("n_by_time"),
        )
    )


def status_durations(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize spell durations per status. A spell is finished once the user has a later one.

    The percentiles are exact, computed from a histogram with one row per duration in days.
    """
    is_finished = F.lead(START).over(timeline_window(USER_KEY)).isNotNull()
    status_window = Window.partitionBy("region", "status")
    histogram = (
        studies.build_status_spells(Inputs(spark, source), run_date)
        .select("region", "status", F.when(is_finished, n_days()).alias("length"))
        .groupBy("region", "status", "length")
        .agg(
            F.count("length").alias("n"),
            F.count_if(F.col("length").isNull()).alias("n_open"),
        )
        .withColumn("n_up_to", F.sum("n").over(status_window.orderBy("length")))
        .withColumn("n_all", F.sum("n").over(status_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("n_up_to") * 100 >= F.col("n_all") * percent, F.col("length"))
        )

    return histogram.groupBy("region", "status").agg(
        F.sum("n").alias("n_finished"),
        F.sum("n_open").alias("n_open"),
        F.try_divide(F.sum(F.col("length") * F.col("n")), F.sum("n")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("length").alias("max_days"),
    )

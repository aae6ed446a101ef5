"""User counts per status for future semesters: rule-based forecast and Markov projection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.config import RUN_DATE
from daybook.functions.periods import SEMESTERS
from daybook.model import studies
from daybook.model.log import get_current_versions
from daybook.operators import markov
from daybook.operators.intervals import START
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY


def status_forecast(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast users per status at each future semester start, assuming no further profile edits.

    Users are pre-aggregated by the columns that determine status before semesters are exploded.
    """
    inputs = Inputs(spark, source)
    users = studies.with_exam(
        get_current_versions(inputs.versions(*studies.STUDY_ATTRIBUTES)), inputs
    )
    first_semester = SEMESTERS.number_of(F.lit(run_date)) + 1
    last_semester = SEMESTERS.number_of(F.lit(SEMESTERS.last_day))
    semester = F.col("semester")
    status_changed = F.col("status") != studies.status_on(F.col("previous_date"))
    return (
        users.groupBy("region", *studies.STATUS_FACTS)
        .agg(F.count("*").alias("n"))
        .withColumn(
            "semester",
            F.explode(
                F.when(
                    first_semester <= last_semester,
                    F.sequence(first_semester, last_semester),
                )
            ),
        )
        .withColumn("date", SEMESTERS.start_of(semester))
        .withColumn("previous_date", SEMESTERS.start_of(semester - 1))
        .withColumn("status", studies.status_on(F.col("date")))
        .groupBy("region", "date", "status")
        .agg(
            F.sum("n").alias("n_users"),
            F.sum(
                F.when(
                    semester > first_semester, status_changed.cast("int") * F.col("n")
                )
            ).alias("n_arrivals"),
        )
    )


def status_markov_projection(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE, steps: int = 10
) -> DataFrame:
    """Project expected users per status for the next ``steps`` semesters with a Markov chain.

    Transition probabilities come from each user's statuses at consecutive semester starts, so
    unlike ``status_forecast`` they include the effect of edits, such as postponed exams.
    """
    semester = F.col("semester")
    next_state = F.lead(F.struct("semester", "status"))
    transitions = (
        studies.build_status_timeline(Inputs(spark, source), run_date)
        .filter(
            (F.col(START) == SEMESTERS.start_of(semester)) & (F.col(START) <= run_date)
        )
        .withColumn(
            "next", next_state.over(Window.partitionBy(*USER_KEY).orderBy(semester))
        )
        .groupBy(
            "region",
            F.col("status").alias("state"),
            F.when(F.col("next.semester") == semester + 1, F.col("next.status")).alias(
                "target"
            ),
        )
    )
    current_semester = SEMESTERS.number_of(F.lit(run_date))
    transitions = transitions.agg(
        F.count("*").alias("weight"),
        F.count_if(semester == current_semester).alias("mass"),
    )
    return markov.project_distribution(transitions, "region", steps).select(
        "region",
        "step",
        F.col("state").alias("status"),
        SEMESTERS.start_of(current_semester + F.col("step")).alias("date"),
        F.col("mass").alias("expected_users"),
    )

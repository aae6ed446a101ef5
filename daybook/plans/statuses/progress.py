"""Cohort and funnel analysis of EU users' progress towards graduation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.config import RUN_DATE
from daybook.functions.dates import days_between, year_of
from daybook.functions.rules import (
    BEFORE_STUDIES,
    EU,
    GRADUATE,
    PHASES,
    SELF_DECLARED_GRADUATE,
)
from daybook.functions.values import first_match
from daybook.model import studies
from daybook.operators.intervals import START
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY

_FUNNEL_STEPS = [[phase] for phase in PHASES if phase != BEFORE_STUDIES]
_FUNNEL_STEPS.append([GRADUATE, SELF_DECLARED_GRADUATE])


def graduation_cohorts(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count EU users by first-seen year and graduation year.

    Users who were graduates on their first day are counted separately, because their actual
    graduation may predate the year recorded for them.
    """
    intervals = studies.build_exam_intervals(Inputs(spark, source), run_date)
    cohorts = (
        studies.split_by_status(intervals.filter(F.col("region") == EU))
        .groupBy(*USER_KEY)
        .agg(
            F.min(START).alias("seen"),
            F.min(studies.graduation_date()).alias("graduated"),
        )
        .groupBy(
            year_of("seen").alias("first_year"),
            year_of("graduated").alias("graduation_de"),
        )
        .agg(
            F.count("*").alias("n_users"),
            F.count_if(F.col("graduated") == F.col("seen")).alias(
                "n_graduated_on_arrival"
            ),
        )
    )
    cohort_window = Window.partitionBy("first_year")
    running_total = F.sum("n_users").over(
        cohort_window.orderBy(F.asc_nulls_last("graduation_de"))
    )
    share = F.when(
        F.col("graduation_de").isNotNull(),
        running_total / F.sum("n_users").over(cohort_window),
    )
    return cohorts.withColumn("cumulative_share", share)


def study_funnel(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the EU users who reach each study phase in order, grouped by entry phase.

    Other statuses may occur between two steps, but no step can be skipped.
    """
    step = first_match(
        [
            (F.col("status").isin(statuses), number)
            for number, statuses in enumerate(_FUNNEL_STEPS, 1)
        ]
    )
    # Spells do not overlap, so each user's collected list is bounded by the number of days.
    users = (
        studies.build_status_spells(Inputs(spark, source), run_date)
        .withColumn("step", step.cast("long"))
        .filter((F.col("region") == EU) & F.col("step").isNotNull())
        .groupBy(*USER_KEY)
        .agg(F.sort_array(F.collect_list(F.struct(START, "step"))).alias("spells"))
        .withColumn("entry_step", F.col("spells")[0]["step"])
    )

    def append_if_next_step(acc: Column, spell: Column) -> Column:
        is_next_step = spell["step"] == F.col("entry_step") + F.size(acc)
        return F.when(is_next_step, F.array_append(acc, spell[START])).otherwise(acc)

    reached_date = F.get("reached", (F.col("step") - F.col("entry_step")).cast("int"))
    return (
        users.withColumn(
            "reached",
            F.aggregate("spells", F.array().cast("array<date>"), append_if_next_step),
        )
        .withColumn(
            "step", F.explode(F.sequence("entry_step", F.lit(len(_FUNNEL_STEPS))))
        )
        .groupBy("entry_step", "step")
        .agg(
            F.count(reached_date).alias("n_users"),
            (F.count(reached_date) / F.count("*")).alias("share"),
            F.avg(days_between(F.col("reached")[0], reached_date)).alias("mean_days"),
        )
    )

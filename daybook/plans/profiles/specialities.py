"""Reports on users' aspired specialities and how they change over time."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.config import EXCLUDED_USER_IDS, RUN_DATE
from daybook.functions.rules import PHYSICIAN
from daybook.model import studies
from daybook.model.log import (
    VERSION_ORDERING,
    filter_known_users,
    build_version_timeline,
)
from daybook.model.profiles import with_speciality
from daybook.operators import markov
from daybook.operators.chunks import with_previous
from daybook.operators.intervals import (
    END,
    START,
    clip,
    n_days,
    split_by_year,
    explode_month_ends,
)
from daybook.operators.timelines import align_timelines, merge_adjacent
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY, VERSION_KEY


def speciality_month_end_rollup(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
) -> DataFrame:
    """Count users by aspired speciality at month end, with group, region and overall totals."""
    inputs = Inputs(spark, source)
    timeline = _build_speciality_timeline(inputs, run_date, excluded_ids, "profession")
    rollup_columns = ["month_end", "region", "speciality_group", "speciality"]
    speciality_counts = (
        explode_month_ends(clip(timeline, last=run_date))
        .groupBy(*rollup_columns)
        .agg(
            F.count("*").alias("n_users"),
            F.count_if(F.col("profession") == PHYSICIAN).alias("n_physicians"),
        )
    )
    level = (
        F.when(F.grouping("region") == 1, "all")
        .when(F.grouping("speciality_group") == 1, "region")
        .when(F.grouping("speciality") == 1, "group")
        .otherwise("speciality")
    )
    return (
        speciality_counts.rollup(*rollup_columns)
        .agg(
            level.alias("level"),
            *(F.sum(c).alias(c) for c in ("n_users", "n_physicians")),
        )
        .filter(F.col("month_end").isNotNull())
        .select("month_end", "level", *rollup_columns[1:], "n_users", "n_physicians")
    )


def top_specialities_by_status(
    spark: SparkSession,
    source: str,
    *,
    top: int = 5,
    run_date: date = RUN_DATE,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
) -> DataFrame:
    """Return the top aspired specialities by user-days per status and year, including ties."""
    inputs = Inputs(spark, source)
    timeline = _build_speciality_timeline(inputs, run_date, excluded_ids)
    timeline = timeline.filter(F.col("speciality").isNotNull()).select(
        *USER_KEY, START, END, "speciality"
    )
    spells = studies.build_status_spells(inputs, run_date).select(
        *USER_KEY, START, END, "status"
    )
    keys = ["region", "year", "status"]
    return (
        split_by_year(
            align_timelines(timeline, spells, USER_KEY).filter(
                F.col("status").isNotNull()
            )
        )
        .groupBy(*keys, "speciality")
        .agg(
            F.sum(n_days()).alias("n_days"),
            F.count_distinct("user_id").alias("n_users"),
        )
        .withColumn(
            "place", F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("n_days")))
        )
        .filter(F.col("place") <= top)
        .select(*keys, "speciality", F.col("place").cast("long"), "n_days", "n_users")
    )


def speciality_switches(spark: SparkSession, source: str) -> DataFrame:
    """Count transitions between aspired specialities and compute the net flow for each pair.

    Versions without a known speciality are skipped, so a transition across them still counts.
    """
    inputs = Inputs(spark, source)
    versions = with_speciality(inputs.versions("aspired_speciality_id"), inputs)
    versions = versions.filter(F.col("speciality").isNotNull()).select(
        *VERSION_KEY, "speciality"
    )
    previous = F.col("previous.speciality")
    current = F.col("speciality")
    pair_columns = ("from_speciality", "to_speciality")
    bidirectional_total = F.sum("n_switches").over(
        Window.partitionBy("region", F.least(*pair_columns), F.greatest(*pair_columns))
    )
    return (
        with_previous(versions, VERSION_ORDERING, ["speciality"])
        .filter(previous != current)
        .groupBy(
            "region", previous.alias("from_speciality"), current.alias("to_speciality")
        )
        .agg(
            F.count("*").alias("n_switches"),
            F.count_distinct("user_id").alias("n_users"),
        )
        .withColumn("net_switches", 2 * F.col("n_switches") - bidirectional_total)
    )


def speciality_steady_state(
    spark: SparkSession, source: str, *, damping: float = 0.85
) -> DataFrame:
    """Compute each speciality's Markov steady-state share from the observed transitions."""
    transitions = speciality_switches(spark, source).select(
        "region",
        F.col("from_speciality").alias("state"),
        F.col("to_speciality").alias("target"),
        F.col("n_switches").alias("weight"),
    )
    return markov.solve_steady_state(transitions, "region", damping).withColumnRenamed(
        "state", "speciality"
    )


def _build_speciality_timeline(
    inputs: Inputs, run_date: date, excluded_ids: Collection[int], *attributes: str
) -> DataFrame:
    columns = ["aspired_speciality_id", *attributes]
    timeline = merge_adjacent(
        build_version_timeline(inputs.log, run_date, *columns), USER_KEY, columns
    )
    return with_speciality(filter_known_users(timeline, inputs, excluded_ids), inputs)

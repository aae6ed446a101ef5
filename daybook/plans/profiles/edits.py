"""Reports on profile edit activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.config import RUN_DATE
from daybook.functions.dates import timestamp_to_date, days_between
from daybook.functions.rules import PHYSICIAN, STUDENT
from daybook.functions.values import is_distinct_from
from daybook.model import studies
from daybook.model.log import VERSION_ORDERING
from daybook.operators.chunks import with_previous
from daybook.operators.intervals import END, START, n_days
from daybook.operators.sessions import sessionize
from daybook.operators.timelines import align_timelines
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import ATTRIBUTES, USER_KEY, VERSION_KEY


def attribute_change_log(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per version and changed attribute, with the old and new values as strings.

    A user's first version is compared against nulls, so every version can be reconstructed from
    the change log.
    """

    def build_change_struct(attribute: str) -> Column:
        old_value = F.col(f"previous.{attribute}")
        new_value = F.col(attribute)
        change = F.struct(
            F.lit(attribute).alias("attribute"),
            old_value.cast("string").alias("old_value"),
            new_value.cast("string").alias("new_value"),
        )
        return F.when(is_distinct_from(old_value, new_value), change)

    versions = Inputs(spark, source).versions("updated_at", *ATTRIBUTES)
    return (
        with_previous(versions, VERSION_ORDERING, list(ATTRIBUTES))
        .withColumn("change", F.explode(F.array(*map(build_change_struct, ATTRIBUTES))))
        .filter(F.col("change").isNotNull())
        .select(*VERSION_KEY, "change.*", "updated_at")
    )


def edit_sessions(
    spark: SparkSession, source: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize profile saves and flag the sessions that resulted in a net change."""
    saves = Inputs(spark, source).versions("updated_at", *ATTRIBUTES)
    saves = saves.filter(F.col("updated_at").isNotNull()).distinct()
    sessions = sessionize(saves, USER_KEY, ["updated_at", "version"], gap_minutes * 60)
    profile = F.col("last").dropFields("version", "updated_at")
    previous_profile = F.lag(profile).over(
        Window.partitionBy(*USER_KEY).orderBy("session_no")
    )
    return sessions.select(
        *USER_KEY,
        "session_no",
        "started_at",
        "ended_at",
        F.col("n_rows").alias("n_versions"),
        F.col("last.version").alias("last_version"),
        is_distinct_from(profile, previous_profile).alias("changed"),
    )


def save_activity_by_status(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure save frequency per study status, to show in which statuses profiles go stale.

    Each save is attributed to the user's status on the save date. ``active_share`` is the
    fraction of user-days in that status with at least one save.
    """
    inputs = Inputs(spark, source)
    save_date = timestamp_to_date("updated_at")
    daily_saves = (
        inputs.log.filter(F.col("updated_at").isNotNull())
        .groupBy(*USER_KEY, save_date.alias(START), save_date.alias(END))
        .agg(F.count_distinct("version").alias("n_saves"))
    )
    statuses = studies.build_status_timeline(inputs, run_date).select(
        *USER_KEY, START, END, "status"
    )
    return (
        align_timelines(statuses, daily_saves, USER_KEY)
        .groupBy("region", "status")
        .agg(
            F.sum(n_days()).alias("n_days"),
            F.count("n_saves").alias("n_active_days"),
            F.coalesce(F.sum("n_saves"), F.lit(0)).alias("n_saves"),
        )
        .withColumn("active_share", F.col("n_active_days") / F.col("n_days"))
    )


def time_to_physician(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the Kaplan-Meier curve of the time until students self-report as physicians.

    Users who have not converted by the run date are right-censored at that date.
    """
    save_date = timestamp_to_date("updated_at")
    profession = F.col("profession")
    conversion_date = F.array_min(
        F.filter("physician_days", lambda day: day > F.col("entered"))
    )
    users = (
        Inputs(spark, source)
        .log.filter((save_date <= run_date) & profession.isin(STUDENT, PHYSICIAN))
        .groupBy(*USER_KEY)
        .agg(
            F.min(F.when(profession == STUDENT, save_date)).alias("entered"),
            # The set size is bounded by the number of distinct dates, not the number of versions.
            F.collect_set(F.when(profession == PHYSICIAN, save_date)).alias(
                "physician_days"
            ),
        )
        .filter(F.col("entered").isNotNull())
        .withColumn("converted", conversion_date)
    )
    duration = days_between("entered", F.coalesce("converted", F.lit(run_date)))
    window = Window.partitionBy("region")
    survival_rate = 1 - F.col("n_converted") / F.col("n_at_risk")
    return (
        users.groupBy("region", duration.alias("duration_days"))
        .agg(F.count("*").alias("n_users"), F.count("converted").alias("n_converted"))
        .withColumn(
            "n_at_risk", F.sum("n_users").over(window.orderBy(F.desc("duration_days")))
        )
        .filter(F.col("n_converted") > 0)
        .select(
            "region",
            "duration_days",
            "n_at_risk",
            "n_converted",
            F.product(survival_rate)
            .over(window.orderBy("duration_days"))
            .alias("still_student"),
        )
    )

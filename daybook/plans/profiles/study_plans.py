"""Reports on users' selected exams and self-reported study stages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.config import RUN_DATE
from daybook.functions.dates import timestamp_to_date, days_between
from daybook.functions.values import is_distinct_from
from daybook.model import studies
from daybook.model.log import VERSION_ORDERING, build_version_timeline
from daybook.operators.chunks import with_key_minimum, with_previous
from daybook.operators.intervals import END, START, covers, n_days
from daybook.operators.timelines import align_timelines, merge_adjacent
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY, VERSION_KEY

_EXAM_ID_COLUMNS = ("exam_id", "preclinical_exam_id")


def exam_day_candidates(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = RUN_DATE,
    days_before: int = 90
) -> DataFrame:
    """Count users with each past exam selected ever, ``days_before`` days prior and on exam day."""
    inputs = Inputs(spark, source)
    exam_key = ["region", "exam_id"]

    def filter_past_exams(exams: DataFrame) -> DataFrame:
        past_exams = studies.with_parsed_exam_date(exams).filter(
            F.col("own_date") <= run_date
        )
        return past_exams.select("region", F.col("id").alias("exam_id"), "own_date")

    # The raw versions have no validity interval here, so they only contribute to n_ever.
    exam_selections = (
        build_version_timeline(inputs.log, run_date, *_EXAM_ID_COLUMNS)
        .unionByName(inputs.versions(*_EXAM_ID_COLUMNS), allowMissingColumns=True)
        .select(
            *USER_KEY,
            START,
            END,
            F.explode(F.array(*_EXAM_ID_COLUMNS)).alias("exam_id"),
        )
    )
    counts = (
        exam_selections.join(filter_past_exams(inputs.lookup("exams")), exam_key)
        .groupBy(*exam_key, "user_id")
        .agg(
            F.bool_or(covers(F.date_sub("own_date", days_before))).alias("before"),
            F.bool_or(covers(F.col("own_date"))).alias("on_day"),
        )
        .groupBy(*exam_key)
        .agg(
            F.count("*").alias("n_ever"),
            F.count_if("before").alias("n_before"),
            F.count_if("on_day").alias("n_on_day"),
            F.count_if(F.col("before") & F.col("on_day")).alias("n_both"),
        )
    )
    return (
        filter_past_exams(inputs.table("exams"))
        .join(counts, exam_key, "left")
        .fillna(0)
    )


def exam_postponements(spark: SparkSession, source: str) -> DataFrame:
    """Return each change of a user's main exam semester, with the shift and the days of notice.

    Versions without an exam semester are skipped, so a change across them still counts.
    """
    inputs = Inputs(spark, source)
    semester = F.col("exam_semester")
    previous_semester = F.col("previous.exam_semester")
    exam_versions = (
        studies.with_exam(inputs.versions("updated_at", *_EXAM_ID_COLUMNS), inputs)
        .filter(semester.isNotNull())
        .select(
            *VERSION_KEY,
            timestamp_to_date("updated_at").alias("saved"),
            "exam_date",
            semester,
        )
    )
    changes = with_previous(
        exam_versions, VERSION_ORDERING, ["exam_date", "exam_semester"]
    )
    changes = changes.filter(is_distinct_from(semester, previous_semester))
    is_first = previous_semester.isNull()
    return (
        with_key_minimum(
            changes, VERSION_ORDERING, "first_semester", F.when(is_first, semester)
        )
        .filter(~is_first)
        .select(
            *VERSION_KEY,
            F.col("previous.exam_date").alias("from_date"),
            F.col("exam_date").alias("to_date"),
            (semester - previous_semester).alias("shift_semesters"),
            (semester - F.col("first_semester")).alias("total_shift"),
            days_between("saved", "previous.exam_date").alias("notice_days"),
        )
    )


def stage_status_crosstab(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Cross-tabulate user-days by computed status and self-reported stage."""
    inputs = Inputs(spark, source)
    stages = merge_adjacent(
        build_version_timeline(inputs.log, run_date, "stage"), USER_KEY, ["stage"]
    )
    spells = studies.build_status_spells(inputs, run_date).select(
        *USER_KEY, START, END, "status"
    )
    status_total = F.sum("n_days").over(Window.partitionBy("region", "status"))
    return (
        align_timelines(stages, spells, USER_KEY)
        .filter(F.col("status").isNotNull())
        .groupBy("region", "status", "stage")
        .agg(
            F.sum(n_days()).alias("n_days"),
            F.count_distinct("user_id").alias("n_users"),
        )
        .withColumn("share", F.col("n_days") / status_total)
    )

"""Referential integrity checks between the version log and accounts, lookups and exams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.periods import SEMESTERS, PeriodCalendar
from daybook.model.studies import chosen_exam_id, with_parsed_exam_date
from daybook.operators.lookups import join_lookup
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY, VERSION_KEY

_LOOKUP_TABLE_BY_COLUMN = {
    "aspired_speciality_id": "specialities",
    "occupation_id": "occupations",
    "study_objective_id": "study_objectives",
    "exam_id": "exams",
    "preclinical_exam_id": "exams",
}


def dangling_references(spark: SparkSession, source: str) -> DataFrame:
    """Find ids with no matching account or lookup row and count the affected versions and users."""
    inputs = Inputs(spark, source)
    keys = ["column_name", "region", "missing_id"]
    unmatched = inputs.versions(*_LOOKUP_TABLE_BY_COLUMN)
    for column, table_name in _LOOKUP_TABLE_BY_COLUMN.items():
        join_keys = {"region": "region", column: "id"}
        unmatched = (
            join_lookup(
                unmatched, inputs.lookup(table_name), join_keys, {"match": "id"}
            )
            .withColumn(column, F.when(F.isnull("match"), F.col(column)))
            .drop("match")
        )
    unknown_ids = unmatched.unpivot(
        VERSION_KEY, list(_LOOKUP_TABLE_BY_COLUMN), "column_name", "missing_id"
    )
    unknown_users = (
        _count_versions_per_user(inputs.versions(), ["region"])
        .join(inputs.accounts.distinct(), list(USER_KEY), "left_anti")
        .withColumns({"column_name": F.lit("user_id"), "missing_id": F.col("user_id")})
    )
    return _aggregate_totals(
        _count_versions_per_user(unknown_ids.dropna(), keys).unionByName(unknown_users),
        keys,
    )


def exam_date_check(
    spark: SparkSession, source: str, *, calendar: PeriodCalendar = SEMESTERS
) -> DataFrame:
    """Validate each exam's date strings and count the versions and users that depend on it."""
    inputs = Inputs(spark, source)
    parsed_date = F.col("own_date")
    verdict = (
        F.when(F.col("year").isNull() | F.col("month").isNull(), "incomplete")
        .when(parsed_date.isNull(), "invalid")
        .when(~calendar.covers(parsed_date), "outside_calendar")
        .when(
            calendar.period_of(parsed_date, include_last_day=False).isNull(), "last_day"
        )
        .otherwise("ok")
    )
    exams = with_parsed_exam_date(inputs.table("exams")).select(
        "region", F.col("id").alias("exam_id"), parsed_date, verdict.alias("verdict")
    )
    keys = ["region", "exam_id"]
    exam_selections = inputs.log.select(*VERSION_KEY, chosen_exam_id().alias("exam_id"))
    return exams.join(
        _aggregate_totals(_count_versions_per_user(exam_selections, keys), keys),
        keys,
        "left",
    ).fillna(0)


def _count_versions_per_user(versions: DataFrame, keys: list[str]) -> DataFrame:
    return versions.groupBy(*keys, "user_id").agg(
        F.count_distinct("version").alias("n")
    )


def _aggregate_totals(user_counts: DataFrame, keys: list[str]) -> DataFrame:
    return user_counts.groupBy(*keys).agg(
        F.sum("n").alias("n_versions"), F.count("*").alias("n_users")
    )

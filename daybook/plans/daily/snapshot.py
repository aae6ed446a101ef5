"""Point-in-time snapshot of all users."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.config import EXCLUDED_USER_IDS, RUN_DATE
from daybook.functions.values import user_guid
from daybook.model import studies
from daybook.model.log import (
    get_current_versions,
    filter_known_users,
    with_validity_interval,
)
from daybook.model.profiles import LABELLED_IDS, with_labels
from daybook.operators.intervals import clip, covers
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import TIMESTAMP_COLUMNS, USER_KEY, VERSION_KEY

SNAPSHOT_DATE = date(2021, 6, 30)


def user_snapshot(
    spark: SparkSession,
    source: str,
    *,
    snapshot_date: date = SNAPSHOT_DATE,
    run_date: date = RUN_DATE,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
) -> DataFrame:
    """Return one wide row per user with their profile and study status as of ``snapshot_date``.

    The result matches the daily profile and status tables without building them. If a table has
    multiple rows for the date, the highest version is used. If it has none, its columns are null.
    """
    inputs = Inputs(spark, source)
    profile_cols = ("stage", "profession", *LABELLED_IDS)
    valid_versions = with_validity_interval(
        inputs.versions(*TIMESTAMP_COLUMNS, *profile_cols), run_date
    ).filter(covers(snapshot_date))
    profiles = get_current_versions(valid_versions.select(*VERSION_KEY, *profile_cols))
    profiles = with_labels(filter_known_users(profiles, inputs, excluded_ids), inputs)

    snapshot_intervals = clip(
        studies.build_exam_intervals(inputs, run_date), snapshot_date, snapshot_date
    )
    statuses = studies.split_by_status(snapshot_intervals).select(
        *VERSION_KEY, "status", "user_semester"
    )
    statuses = get_current_versions(statuses).withColumnRenamed(
        "version", "status_version"
    )

    return (
        profiles.withColumnRenamed("version", "profile_version")
        .join(statuses, list(USER_KEY), "full")
        .select(
            user_guid().alias("user_guid"),
            *USER_KEY,
            "profile_version",
            "study_objective",
            "stage",
            "profession",
            "speciality",
            "occupation_name",
            "status_version",
            "status",
            "user_semester",
        )
    )

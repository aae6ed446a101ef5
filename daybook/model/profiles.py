"""Profile attributes over time, with ids resolved to labels."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.config import EXCLUDED_USER_IDS
from daybook.functions.values import user_guid
from daybook.model.log import filter_known_users, with_validity_interval
from daybook.operators.lookups import join_lookup
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import TIMESTAMP_COLUMNS, USER_KEY

LABELLED_IDS = ("aspired_speciality_id", "occupation_id", "study_objective_id")
PROFILE_ATTRIBUTES = ("stage", "profession", "occupation_text", *LABELLED_IDS)

PROFILE_VALUES = (
    "study_objective",
    "stage",
    "profession",
    "speciality",
    "speciality_group",
    "occupation_name",
    "occupation_label",
    "occupation_text",
)
PROFILE_COLUMNS = ("user_guid", *USER_KEY, "date", *PROFILE_VALUES)


def with_speciality(df: DataFrame, inputs: Inputs) -> DataFrame:
    return join_lookup(
        df,
        inputs.lookup("specialities"),
        on={"region": "region", "aspired_speciality_id": "id"},
        columns={"speciality": "name", "speciality_group": "speciality_group"},
    )


def with_occupation(df: DataFrame, inputs: Inputs) -> DataFrame:
    return join_lookup(
        df,
        inputs.lookup("occupations"),
        on={"region": "region", "occupation_id": "id"},
        columns={"occupation_name": "name", "occupation_label": "label"},
    )


def with_labels(df: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the labels for all three ``LABELLED_IDS``, each looked up within the row's region."""
    return join_lookup(
        with_occupation(with_speciality(df, inputs), inputs),
        inputs.lookup("study_objectives"),
        on={"region": "region", "study_objective_id": "id"},
        columns={"study_objective": "label"},
    )


def get_labels_by_name(inputs: Inputs) -> DataFrame:
    """Return one label per occupation name, taking the minimum across all regions."""
    return (
        inputs.lookup("occupations").groupBy("name").agg(F.min("label").alias("label"))
    )


def with_label_by_name(
    df: DataFrame, inputs: Inputs, name_column: str, label_column: str
) -> DataFrame:
    """Add ``label_column`` by looking up the occupation in ``name_column``, ignoring region."""
    return join_lookup(
        df,
        get_labels_by_name(inputs),
        on={name_column: "name"},
        columns={label_column: "label"},
    )


def build_dated_profiles(inputs: Inputs, run_date: date) -> DataFrame:
    """Return all versions with their validity intervals, independent of accounts and lookups."""
    return with_validity_interval(
        inputs.versions(*TIMESTAMP_COLUMNS, *PROFILE_ATTRIBUTES), run_date
    ).drop(*TIMESTAMP_COLUMNS)


def build_profile_intervals(
    inputs: Inputs,
    run_date: date,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
    dated_profiles: DataFrame | None = None,
) -> DataFrame:
    """Return the labelled versions of known users with their intervals, including empty intervals.

    To reuse the output of ``build_dated_profiles``, pass the required rows as ``dated_profiles``.
    """
    dated_profiles = (
        build_dated_profiles(inputs, run_date)
        if dated_profiles is None
        else dated_profiles
    )
    known_user_profiles = filter_known_users(dated_profiles, inputs, excluded_ids)
    return (
        with_labels(known_user_profiles, inputs)
        .withColumn("user_guid", user_guid())
        .drop(*LABELLED_IDS)
    )

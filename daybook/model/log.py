"""Validity intervals of profile versions."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import timestamp_to_date
from daybook.operators.chunks import CHUNK, Ordering, replicate_per_chunk, with_chunk
from daybook.operators.intervals import END, START
from daybook.operators.timelines import resolve_overlaps
from daybook.operators.versions import get_latest_rows, with_validity
from daybook.session import are_few
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import TIMESTAMP_COLUMNS, USER_KEY, VERSION_KEY

VERSION_ORDERING = Ordering(
    USER_KEY, by=["version"], codes=("profession", "profession_country_id", "stage")
)


def first_valid_day() -> Column:
    """Return the ``created_at`` date for version 1 and the ``updated_at`` date for all others."""
    return F.when(F.col("version") == 1, timestamp_to_date("created_at")).otherwise(
        timestamp_to_date("updated_at")
    )


def with_validity_interval(
    versions: DataFrame, run_date: date, ordering: Ordering = VERSION_ORDERING
) -> DataFrame:
    """Add the validity interval to each version."""
    return with_validity(versions, ordering, "updated_at", run_date, first_valid_day())


def build_version_timeline(
    log: DataFrame, run_date: date, *attributes: str
) -> DataFrame:
    """Build a version timeline with the given attributes, resolving overlaps by highest version."""
    intervals = with_validity_interval(
        log.select(*VERSION_KEY, *TIMESTAMP_COLUMNS, *attributes), run_date
    )
    candidates = intervals.select(*VERSION_KEY, START, END, *attributes)
    return resolve_overlaps(candidates, USER_KEY, priority="version")


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return each user's highest version, regardless of timestamps."""
    return get_latest_rows(versions, USER_KEY, ["version"])


def get_user_versions(users: DataFrame, log: DataFrame) -> DataFrame:
    """Semi-join the log to ``users`` on all columns of ``users``, whose rows must be distinct.

    If ``users`` is too large to broadcast, join per chunk so no task gets all rows of a hot key.
    """
    if are_few(users):
        return log.join(F.broadcast(users), users.columns, "left_semi").select(
            log.columns
        )
    ordering = replace(VERSION_ORDERING, keys=users.columns)
    user_chunks = replicate_per_chunk(users, log, ordering).hint("merge")
    matched = with_chunk(log, ordering).join(
        user_chunks, ordering.chunk_keys, "left_semi"
    )
    return matched.select(log.columns)


def is_excluded(excluded_ids: Collection[int]) -> Column:
    return F.col("user_id").isin(list(excluded_ids))


def filter_known_users(
    df: DataFrame, inputs: Inputs, excluded_ids: Collection[int]
) -> DataFrame:
    """Keep rows of users who have an account and aren't excluded. Duplicate accounts count once."""
    df = df.filter(~is_excluded(excluded_ids))
    if CHUNK not in df.columns:
        return df.join(inputs.accounts, list(USER_KEY), "left_semi")
    accounts = replicate_per_chunk(
        inputs.accounts.distinct(), inputs.log, VERSION_ORDERING
    )
    return df.join(accounts, VERSION_ORDERING.chunk_keys, "left_semi")

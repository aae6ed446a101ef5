"""Bitemporal history of status spells, tracking both valid time and system time.

Each version carries its system-time range (the days on which the log contained it) through every
step that builds the spells. A delivery only splits the ranges of adjacent rows, so the cost scales
with the number of deliveries and is not multiplied by the number of days in the feed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import REFRESH_DATE
from daybook.functions.dates import timestamp_to_date
from daybook.functions.rules import DEFAULT_RULES, StatusRules
from daybook.functions.values import PLACEHOLDERS
from daybook.model import feed
from daybook.model.log import VERSION_ORDERING, first_valid_day, get_user_versions
from daybook.model.studies import (
    STUDY_ATTRIBUTES,
    split_by_status,
    build_status_spells,
    with_exam,
)
from daybook.operators import bitemporal
from daybook.operators.bitemporal import KNOWN_FROM, SUPERSEDED_ON
from daybook.operators.chunks import with_previous
from daybook.operators.intervals import END, START
from daybook.operators.versions import has_changed, validity_columns
from daybook.session import broadcast_if_small, resolve_output_folder
from daybook.sources.erased_users import ErasedUsers
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import TIMESTAMP_COLUMNS, USER_KEY, VERSION_KEY
from daybook.sources.stored import StoredTable

_VALUE_COLUMNS = (*TIMESTAMP_COLUMNS, *STUDY_ATTRIBUTES)
_SPELL_COLUMNS = (*USER_KEY, "status", START, END)


def status_history_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/status_beliefs")


def get_spells_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the spells in a stored history as they were known at the end of ``as_of_date``."""
    is_known = F.coalesce(F.col(KNOWN_FROM) <= as_of_date, F.lit(True))
    not_superseded = F.coalesce(F.col(SUPERSEDED_ON) > as_of_date, F.lit(True))
    return history.filter(is_known & not_superseded).select(*_SPELL_COLUMNS)


def bitemporal_status_history(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = REFRESH_DATE,
    rules: StatusRules = DEFAULT_RULES,
) -> DataFrame:
    """Write every status spell with its system-time range and return the stored history.

    ``known_from`` is null for spells derived from the log alone, and ``superseded_on`` is null for
    current rows. All snapshots share one run date, so a spell is only superseded by a delivery,
    never by the passage of time.
    """
    output = resolve_output_folder(spark, output)
    inputs = Inputs(spark, source)
    erased_users = ErasedUsers(spark, output)
    deliveries = feed.filter_valid_deliveries(inputs.table("profile_feed")).select(
        *VERSION_KEY,
        *_VALUE_COLUMNS,
        "delivery_id",
        timestamp_to_date("received_at").alias(KNOWN_FROM),
    )
    affected_users = broadcast_if_small(feed.get_affected_users(deliveries))
    log_versions = _filter_relevant_versions(
        get_user_versions(affected_users, inputs.versions(*_VALUE_COLUMNS)), deliveries
    )
    combined = log_versions.unionByName(deliveries, allowMissingColumns=True)
    versions = bitemporal.with_system_time(combined, VERSION_KEY, "delivery_id").drop(
        "delivery_id"
    )

    lagged = bitemporal.with_bitemporal_lag(versions, VERSION_ORDERING)
    changes = lagged.filter(has_changed(STUDY_ATTRIBUTES, PLACEHOLDERS)).drop(
        "previous"
    )
    intervals = bitemporal.with_bitemporal_lead(changes, VERSION_ORDERING).withColumns(
        validity_columns("updated_at", run_date, first_valid_day())
    )
    segments = split_by_status(with_exam(intervals, inputs, rules), rules)
    affected_spells = bitemporal.merge_bitemporal_runs(
        segments, VERSION_ORDERING, "status"
    )

    unaffected_inputs = inputs.replacing(
        profile_versions=inputs.log.join(affected_users, list(USER_KEY), "left_anti")
    )
    unaffected_spells = build_status_spells(unaffected_inputs, run_date, rules).select(
        *_SPELL_COLUMNS
    )
    history = erased_users.refuse(
        affected_spells.unionByName(unaffected_spells, allowMissingColumns=True)
    )
    table = status_history_table(spark, output)
    return table.read(table.write(history))


def _filter_relevant_versions(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keep the log versions that change a study attribute, or could do so after a delivery."""
    delivered_keys = deliveries.select(*VERSION_KEY, F.lit(False).alias("is_logged"))
    combined = log.withColumn("is_logged", F.lit(True)).unionByName(
        delivered_keys, allowMissingColumns=True
    )
    deduplicated = combined.groupBy(*VERSION_KEY).agg(
        *(F.max(column).alias(column) for column in (*_VALUE_COLUMNS, "is_logged")),
        (~F.min("is_logged")).alias("is_delivered"),
    )
    is_affected = F.col("is_delivered") | F.col("previous.is_delivered").eqNullSafe(
        True
    )
    return (
        with_previous(
            deduplicated, VERSION_ORDERING, [*STUDY_ATTRIBUTES, "is_delivered"]
        )
        .filter(
            F.col("is_logged")
            & (is_affected | has_changed(STUDY_ATTRIBUTES, PLACEHOLDERS))
        )
        .select(log.columns)
    )

"""Upsert new, late-arriving and corrected versions from the feed into the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.values import is_distinct_from
from daybook.operators.key_sets import KeySet, deduplicate_with_counts, split_by_filter
from daybook.operators.versions import get_latest_rows, get_newer_rows, replace_groups
from daybook.session import checkpointed
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY, VERSION_KEY

UNCHANGED = "unchanged"
INSERTED = "inserted"
UPDATED = "updated"


def _missing_key_parts() -> Column:
    return F.concat_ws(
        ", ", *(F.when(F.col(column).isNull(), column) for column in VERSION_KEY)
    )


def filter_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Return deliveries with no nulls in the version key."""
    return feed.filter(" AND ".join(f"{column} IS NOT NULL" for column in VERSION_KEY))


def filter_rejected_deliveries(feed: DataFrame) -> DataFrame:
    """Return deliveries with an incomplete key, adding a ``reason`` like ``missing region, version``."""
    missing_columns = _missing_key_parts()
    return feed.filter(missing_columns != "").withColumn(
        "reason", F.concat(F.lit("missing "), missing_columns)
    )


def get_affected_users(feed: DataFrame) -> DataFrame:
    return filter_valid_deliveries(feed).select(*USER_KEY).distinct()


def get_latest_deliveries(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Return ``columns`` and ``delivery_id`` from the latest delivery of each version."""
    return get_latest_rows(
        filter_valid_deliveries(feed).select(*columns, "delivery_id"),
        VERSION_KEY,
        ["delivery_id"],
    )


def apply_feed(inputs: Inputs) -> Inputs:
    """Return the inputs with the latest delivery of each version upserted into the log."""
    feed = inputs.table("profile_feed")
    return upsert_versions(inputs, get_latest_deliveries(feed, inputs.log.columns))


def upsert_versions(inputs: Inputs, versions: DataFrame) -> Inputs:
    """Return the inputs with ``versions`` upserted into the log by version key."""
    versions = checkpointed(versions.select(inputs.log.columns))
    matched_keys = KeySet(versions.select(*VERSION_KEY)).found_in(inputs.log)
    if matched_keys.are_few:
        merged = replace_groups(inputs.log, matched_keys.hinted, versions, VERSION_KEY)
    else:
        candidates, unaffected = split_by_filter(inputs.log, matched_keys.keys)
        upserted = replace_groups(
            candidates, matched_keys.hinted, versions, VERSION_KEY
        )
        merged = unaffected.unionByName(checkpointed(upserted))
    return inputs.replacing(profile_versions=merged)


def to_tracked_log(log: DataFrame) -> DataFrame:
    """Deduplicate the log and add the two tracking columns that ``compute_upserts`` maintains."""
    versions = deduplicate_with_counts(log, VERSION_KEY, "_copies").drop("_copies")
    return versions.withColumns(
        {"delivery_id": F.lit(None).cast("long"), "action": F.lit(UNCHANGED)}
    )


def is_update() -> Column:
    """Check whether a row from ``compute_upserts`` replaces a stored version."""
    return F.col("action") != INSERTED


def compute_upserts(tracked_log: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the rows to upsert into a tracked log, each with its ``delivery_id`` and ``action``.

    A delivery only replaces an older one, so duplicate and out-of-order deliveries are safe.
    """
    value_columns = [
        c
        for c in tracked_log.columns
        if c not in (*VERSION_KEY, "delivery_id", "action")
    ]
    deliveries = filter_valid_deliveries(feed).select(
        *VERSION_KEY, *value_columns, "delivery_id"
    )
    has_changed = is_distinct_from(
        F.struct(value_columns),
        F.struct([f"replaced.{column}" for column in value_columns]),
    )
    action = (
        F.when(F.isnull("replaced"), INSERTED)
        .when(has_changed, UPDATED)
        .otherwise(UNCHANGED)
    )
    newer_deliveries = get_newer_rows(
        deliveries, tracked_log, VERSION_KEY, ["delivery_id"]
    )
    return newer_deliveries.withColumn("action", action).select(tracked_log.columns)

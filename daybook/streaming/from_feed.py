"""Streaming jobs that maintain tables from the delivery feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import REFRESH_DATE
from daybook.functions.dates import timestamp_to_date
from daybook.functions.values import is_distinct_from
from daybook.model import feed
from daybook.model.log import get_current_versions, get_user_versions
from daybook.model.studies import (
    STUDY_ATTRIBUTES,
    STUDY_INTERVAL_COLUMNS,
    get_study_changes,
)
from daybook.operators.versions import IS_OPEN, advance_run_date, get_newer_rows
from daybook.plans.maintenance.version_tables import set_aside_rejects
from daybook.session import checkpointed, resolve_output_folder
from daybook.sources.erased_users import ErasedUsers
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import ATTRIBUTES, TIMESTAMP_COLUMNS, USER_KEY, VERSION_KEY
from daybook.sources.stored import StoredTable
from daybook.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    foreach_batch_idempotent,
    aggregate_with_new_flag,
)

_PROFILE_COLUMNS = (*VERSION_KEY, "updated_at", *ATTRIBUTES)
_DAILY_SAVES_SCHEMA = """region string, save_date date, n_deliveries bigint, n_versions bigint,
    n_users bigint, n_late bigint, last_received_at timestamp_ntz"""


def current_profiles(inputs: Inputs, output: str) -> StoredTable:
    """Return the table of each user's highest version, bootstrapping it from the log if missing."""
    profiles = StoredTable(inputs.spark, f"{output}/current_profiles")
    if not profiles.exists():
        log = ErasedUsers(inputs.spark, output).refuse(inputs.log)
        current_versions = get_current_versions(log.select(*_PROFILE_COLUMNS))
        profiles.write(
            current_versions.withColumn("delivery_id", F.lit(None).cast("long"))
        )
    return profiles


def stream_current_profile(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each user's highest version, bootstrapped from the log and upserted from the feed.

    Ties on version are broken by the highest ``delivery_id``, regardless of arrival order.
    """
    inputs, output = Inputs(spark, source), resolve_output_folder(spark, output)
    profiles = current_profiles(inputs, output)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        set_aside_rejects(batch_df, output)
        batch_df = ErasedUsers(spark, output).refuse(batch_df)
        valid_df = feed.filter_valid_deliveries(batch_df).select(
            *_PROFILE_COLUMNS, "delivery_id"
        )
        upserts = get_newer_rows(
            valid_df, profiles.read(), USER_KEY, ["version", "delivery_id"]
        )
        profiles.put(upserts.drop("replaced"), USER_KEY)

    deliveries = inputs.stream("profile_feed", files_per_batch)
    run_available_now(
        spark,
        deliveries.writeStream.foreachBatch(process_batch),
        output,
        "current_profiles",
    )
    return profiles.read()


def stream_study_intervals(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = REFRESH_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain study intervals, bootstrapped from the log and updated from the feed.

    A late or corrected version can restore one that was dropped as unchanged, so the study
    attributes of all versions are stored too. Each batch uses them to recompute the affected users
    and writes only the intervals that changed.
    """
    inputs = Inputs(spark, source)
    output = resolve_output_folder(spark, output)
    versions = StoredTable(spark, f"{output}/study_versions")
    intervals = StoredTable(spark, f"{output}/study_intervals")
    erased_users = ErasedUsers(spark, output)

    def build_intervals(log: DataFrame) -> DataFrame:
        return get_study_changes(log, run_date).select(*STUDY_INTERVAL_COLUMNS, IS_OPEN)

    if not versions.exists():
        log = erased_users.refuse(
            inputs.versions(*TIMESTAMP_COLUMNS, *STUDY_ATTRIBUTES)
        )
        versions.write(feed.to_tracked_log(log))
    if not intervals.exists():
        intervals.write(build_intervals(versions.read()))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = erased_users.refuse(batch_df)
        affected_users = checkpointed(feed.get_affected_users(batch_df))
        versions.put(feed.compute_upserts(versions.read(), batch_df), VERSION_KEY)
        snapshots = {
            "old": get_user_versions(affected_users, intervals.read()),
            "new": build_intervals(get_user_versions(affected_users, versions.read())),
        }
        old_df, new_df = (
            df.select(*VERSION_KEY, F.struct("*").alias(name))
            for name, df in snapshots.items()
        )
        joined_df = old_df.join(new_df, list(VERSION_KEY), "full")
        changes = checkpointed(
            joined_df.filter(is_distinct_from(F.col("old"), F.col("new")))
        )
        if not changes.isEmpty():
            upserts = changes.filter(F.isnotnull("new")).select("new.*")
            intervals.patch(
                upserts, changes.filter(F.isnotnull("old")).select(*VERSION_KEY)
            )

    deliveries = inputs.stream("profile_feed", files_per_batch)
    run_available_now(
        spark,
        deliveries.writeStream.foreachBatch(process_batch),
        output,
        "study_intervals",
    )
    return advance_run_date(intervals.read(), run_date).select(*STUDY_INTERVAL_COLUMNS)


def stream_daily_saves(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate deliveries by region and save date, showing which past days received late data.

    Streaming aggregations do not support distinct counts, so versions and users are counted when
    first seen for a day. The state holds one small entry for each instead of an unbounded set.
    """
    inputs = Inputs(spark, source)
    output = resolve_output_folder(spark, output)
    day_key = ["region", "save_date"]
    table = StoredTable(spark, f"{output}/daily_saves")
    saves = (
        feed.filter_valid_deliveries(inputs.stream("profile_feed", files_per_batch))
        .filter(F.col("updated_at").isNotNull())
        .withColumn("save_date", timestamp_to_date("updated_at"))
        .withColumn("is_late", timestamp_to_date("received_at") > F.col("save_date"))
    )
    aggregated_df = aggregate_with_new_flag(
        saves,
        [day_key, [*day_key, "user_id"], [*day_key, "user_id", "version"]],
        F.count("*").alias("n_deliveries"),
        F.count_if("is_late").alias("n_late"),
        F.max("received_at").alias("last_received_at"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_version_level = F.isnotnull("version")
        is_user_level = F.isnotnull("user_id") & ~is_version_level
        increments = batch_df.withColumns(
            {
                "n_versions": (F.col("is_new") & is_version_level).cast("long"),
                "n_users": (F.col("is_new") & is_user_level).cast("long"),
            }
        )
        # The streaming aggregates are running totals, so a day's value is the max over its groups.
        metrics = (
            increments.unionByName(read_stored_metrics(), allowMissingColumns=True)
            .groupBy(*day_key)
            .agg(
                F.max("n_deliveries").alias("n_deliveries"),
                F.sum("n_versions").alias("n_versions"),
                F.sum("n_users").alias("n_users"),
                F.max("n_late").alias("n_late"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        table.write(metrics, batch_id=batch_id)

    def read_stored_metrics() -> DataFrame:
        return (
            table.read()
            if table.latest()
            else spark.createDataFrame([], _DAILY_SAVES_SCHEMA)
        )

    run_available_now(
        spark,
        foreach_batch_idempotent(aggregated_df, table, process_batch),
        output,
        "daily_saves",
    )
    return read_stored_metrics()

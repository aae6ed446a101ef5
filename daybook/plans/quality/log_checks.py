"""Version log quality checks: invalid rows, version gaps, overlaps and high-volume accounts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.config import EXCLUDED_USER_IDS, RUN_DATE
from daybook.functions.dates import timestamp_to_date
from daybook.functions.rules import EU, US
from daybook.model import feed
from daybook.model.log import VERSION_ORDERING, is_excluded, with_validity_interval
from daybook.operators.chunks import (
    Ordering,
    with_chunk,
    with_last_known,
    with_previous,
)
from daybook.operators.disorder import find_out_of_order_rows
from daybook.operators.intervals import n_days
from daybook.operators.key_sets import deduplicate_with_counts
from daybook.operators.timelines import compute_coverage
from daybook.session import resolve_output_folder, scaled_settings
from daybook.sources.erased_users import ErasedUsers
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import TIMESTAMP_COLUMNS, USER_KEY, VERSION_KEY
from daybook.sources.stored import StoredTable

CLEAN, QUARANTINE = "clean", "quarantine"
_DUPLICATE_RULE = "repeated"


def validated_log_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the validated log table, partitioned by ``verdict`` into clean and quarantine."""
    return StoredTable(spark, f"{output}/checked_versions", ["verdict"])


def version_log_validation(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Split the log into clean and quarantine partitions and return all rule violations.

    A version whose only violation is duplication is deduplicated and treated as clean. Both
    partitions come from a single write, so together they always contain each version exactly once.
    """
    inputs = Inputs(spark, source)
    output = resolve_output_folder(spark, output)
    log = ErasedUsers(spark, output).refuse(inputs.log)
    violations = [
        F.when(is_violated, rule)
        for rule, is_violated in _validation_rules(run_date).items()
    ]
    is_clean = F.size(F.array_remove("rules", _DUPLICATE_RULE)) == 0
    table = validated_log_table(spark, output)
    with scaled_settings(spark, inputs.size("profile_versions")):
        versions = deduplicate_with_counts(log, VERSION_KEY, "n_copies")
        table.write(
            with_previous(
                with_chunk(versions, VERSION_ORDERING), VERSION_ORDERING, ["updated_at"]
            )
            .select(
                *versions.columns, F.array_compact(F.array(*violations)).alias("rules")
            )
            .withColumn("verdict", F.when(is_clean, CLEAN).otherwise(QUARANTINE))
        )
    return table.read().select(
        *VERSION_KEY, F.explode("rules").alias("rule"), "n_copies"
    )


def _validation_rules(run_date: date) -> dict[str, Column]:
    created_at = F.col("created_at")
    updated_at = F.col("updated_at")
    return {
        _DUPLICATE_RULE: F.col("n_copies") > 1,
        "no_created_at": created_at.isNull(),
        "no_updated_at": updated_at.isNull(),
        "before_creation": updated_at < created_at,
        "backdated": updated_at < F.col("previous.updated_at"),
        "future": timestamp_to_date("updated_at") > run_date,
        "unknown_region": ~F.col("region").isin(EU, US),
        "bad_country": ~F.col("profession_country_id").rlike(r"\A[A-Z]{2}\z"),
    }


def version_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in the log's version numbers and count the missing versions found in the feed.

    Gaps and deliveries are unioned and sorted, so a delivery can only match the most recently
    started gap. This avoids comparing each delivery with all of the user's gaps.
    """
    inputs = Inputs(spark, source)
    version = F.col("version")
    missing_from = F.greatest("previous.version", F.lit(0)) + 1
    gaps = (
        with_previous(inputs.versions(), VERSION_ORDERING, ["version"])
        .filter(missing_from < version)
        .select(
            *USER_KEY,
            missing_from.alias("version"),
            F.lit(False).alias("is_delivery"),
            missing_from.alias("missing_from"),
            (version - 1).alias("missing_to"),
        )
    )
    deliveries = feed.filter_valid_deliveries(inputs.table("profile_feed"))
    deliveries = deliveries.select(*VERSION_KEY, F.lit(True).alias("is_delivery"))
    with_latest_gap = with_last_known(
        gaps.unionByName(deliveries, allowMissingColumns=True),
        Ordering(USER_KEY, ["version", "is_delivery"]),
        ["missing_from", "missing_to"],
    )
    return (
        with_latest_gap.select(*VERSION_KEY, "is_delivery", "last_known.*")
        .filter(version <= F.col("missing_to"))
        .withColumn("n_missing", F.col("missing_to") - F.col("missing_from") + 1)
        .groupBy(*USER_KEY, "missing_from", "missing_to", "n_missing")
        .agg(F.count_if("is_delivery").alias("n_in_feed"))
    )


def duplicate_day_ranges(
    spark: SparkSession, source: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find date ranges where a user's versions overlap and count the resulting extra rows."""
    intervals = with_validity_interval(
        Inputs(spark, source).versions(*TIMESTAMP_COLUMNS), run_date
    )
    overlaps = compute_coverage(intervals, USER_KEY, "n_versions").filter(
        F.col("n_versions") > 1
    )
    return overlaps.withColumn("n_extra_rows", n_days() * (F.col("n_versions") - 1))


def misdated_versions(spark: SparkSession, source: str) -> DataFrame:
    """Find the fewest versions whose timestamps must change to make each user's log chronological.

    Each row includes the earliest and latest timestamps consistent with the surrounding versions.
    """
    misdated = find_out_of_order_rows(
        Inputs(spark, source).log, VERSION_ORDERING, "updated_at"
    )
    return misdated.withColumnsRenamed(
        {"earliest": "earliest_possible", "latest": "latest_possible"}
    )


def busy_accounts(
    spark: SparkSession,
    source: str,
    *,
    top: int = 20,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
) -> DataFrame:
    """Return each region's top accounts by version count, as candidates for exclusion.

    Spark applies the ``place`` limit within each task before the shuffle, so no single task
    receives all of a region's users.
    """
    user_stats = (
        Inputs(spark, source)
        .log.groupBy(*USER_KEY, timestamp_to_date("updated_at").alias("day"))
        .agg(F.count_distinct("version").alias("n"))
        .groupBy(*USER_KEY)
        .agg(
            F.sum("n").alias("n_versions"),
            F.count("day").alias("n_save_days"),
            F.max(F.when(F.col("day").isNull(), 0).otherwise(F.col("n"))).alias(
                "most_in_one_day"
            ),
        )
    )
    rank_window = Window.partitionBy("region").orderBy(F.desc("n_versions"), "user_id")
    return (
        user_stats.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select(
            *USER_KEY,
            F.col("place").cast("long"),
            "n_versions",
            "n_save_days",
            "most_in_one_day",
            is_excluded(excluded_ids).alias("already_excluded"),
        )
    )

"""Streaming jobs that maintain tables as files are added to the version log."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import EXCLUDED_USER_IDS, RUN_DATE
from daybook.functions.values import user_guid
from daybook.model import studies
from daybook.model.log import is_excluded, get_user_versions
from daybook.model.profiles import LABELLED_IDS, with_labels
from daybook.operators.versions import get_newer_rows
from daybook.session import broadcast_if_small, checkpointed, resolve_output_folder
from daybook.sources.erased_users import ErasedUsers
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY, VERSION_KEY
from daybook.sources.stored import StoredTable
from daybook.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    foreach_batch_idempotent,
    aggregate_with_new_flag,
)

_LABEL_COLUMNS = (
    "speciality",
    "speciality_group",
    "occupation_name",
    "occupation_label",
    "study_objective",
)


def stream_labelled_versions(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enrich known users' versions with lookup labels and append each to a table exactly once.

    The state has an entry for every version seen, so duplicates are dropped no matter how late.
    """
    inputs, output = Inputs(spark, source), resolve_output_folder(spark, output)
    table = StoredTable(spark, f"{output}/labelled_versions")
    base_columns = (*VERSION_KEY, "updated_at", "profession")

    def enrich_versions(versions: DataFrame) -> DataFrame:
        users = versions.filter(~is_excluded(excluded_ids)).select(*USER_KEY).distinct()
        accounts = inputs.accounts.join(
            broadcast_if_small(users), list(USER_KEY), "left_semi"
        ).distinct()
        matched_df = get_user_versions(checkpointed(accounts), versions)
        return with_labels(matched_df, inputs).select(
            user_guid().alias("user_guid"), *base_columns, *_LABEL_COLUMNS
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_versions = batch_df.filter("is_new").select(*VERSION_KEY, "values.*")
        table.patch(
            enrich_versions(ErasedUsers(spark, output).refuse(new_versions)),
            batch_id=batch_id,
        )

    first_values = F.first(F.struct("updated_at", "profession", *LABELLED_IDS)).alias(
        "values"
    )
    aggregated_df = aggregate_with_new_flag(
        inputs.stream("profile_versions", files_per_batch), [VERSION_KEY], first_values
    )
    run_available_now(
        spark,
        foreach_batch_idempotent(aggregated_df, table, process_batch),
        output,
        "labelled_versions",
    )
    return table.read() if table.latest() else enrich_versions(inputs.log.limit(0))


def stream_status_headcount(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count users per region and status on the run date, storing the totals after each batch.

    A table tracks each user's highest version so far. When a batch raises that version, the old
    status is decremented and the new one incremented, so duplicate or late versions have no effect.
    A full recount happens only after an interruption or when the run date or exams change.
    """
    inputs, output = Inputs(spark, source), resolve_output_folder(spark, output)
    users = StoredTable(spark, f"{output}/current_studies")
    headcount = StoredTable(spark, f"{output}/status_headcount")

    def get_input_fingerprint() -> str:
        return f"{run_date} {inputs.fingerprint(['exams'])} {users.current().number}"

    def to_status_deltas(df: DataFrame, sign: int = 1) -> DataFrame:
        status = studies.status_on(F.lit(run_date)).alias("status")
        statuses = studies.with_exam(df, inputs).select("region", status)
        return statuses.withColumn("n_users", F.lit(sign))

    def write_headcount(counts: DataFrame) -> None:
        totals = counts.groupBy("region", "status").agg(
            F.sum("n_users").alias("n_users")
        )
        headcount.write(
            totals.filter(F.col("n_users") > 0), basis=get_input_fingerprint()
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = ErasedUsers(spark, output).refuse(batch_df)
        changes = checkpointed(
            get_newer_rows(batch_df, users.read(), USER_KEY, ["version"])
        )
        upserts = changes.drop("replaced")
        replaced_df = changes.filter(F.isnotnull("replaced")).select("replaced.*")
        users.put(upserts, USER_KEY)
        write_headcount(
            headcount.read()
            .union(to_status_deltas(upserts))
            .union(to_status_deltas(replaced_df, -1))
        )

    versions = inputs.stream("profile_versions", files_per_batch)
    versions = versions.select(*VERSION_KEY, *studies.STUDY_ATTRIBUTES)
    if not users.exists():
        users.write(inputs.log.select(*versions.columns).limit(0))
    if headcount.notes().get("basis") != get_input_fingerprint():
        write_headcount(to_status_deltas(users.read()))
    run_available_now(
        spark,
        versions.writeStream.foreachBatch(process_batch),
        output,
        "status_headcount",
    )
    return headcount.read()

"""Erase users with closed accounts from the stored log, feed and daily tables."""

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import EXCLUDED_USER_IDS, RUN_DATE
from daybook.functions.rules import DEFAULT_RULES, StatusRules
from daybook.plans.maintenance.daily_tables import publish_pairs
from daybook.plans.maintenance.recipes import DailyTable, profile_tables, status_tables
from daybook.plans.maintenance.store import DAY_TABLE_SETTINGS, DailyStore
from daybook.plans.maintenance.version_tables import LOG, interval_changes
from daybook.session import (
    broadcast_if_small,
    default_settings,
    resolve_output_folder,
    run_concurrently,
    scaled_settings,
)
from daybook.sources.erased_users import CLEANED_IN, find_closed_users
from daybook.sources.files import SharedPath
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY
from daybook.sources.stored import StoredTable

_COPIED_TABLES = ("profile_versions", "profile_feed")
_ACCOUNT_TABLES = ("earlier_user_accounts", "user_accounts")


class ErasureIncomplete(RuntimeError):
    """Superseded ``folders`` from other runs may still contain erased rows and must be deleted."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "Delete these superseded folders, then run the erasure again:", *folders
        )
        self.folders = folders

    def __str__(self) -> str:
        return "\n".join(self.args)


def input_copy_table(spark: SparkSession, output: str, name: str) -> StoredTable:
    return StoredTable(spark, f"{output}/copies/{name}")


def closed_account_erasure(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = RUN_DATE,
    excluded_ids: Collection[int] = EXCLUDED_USER_IDS,
    rules: StatusRules = DEFAULT_RULES,
) -> DataFrame:
    """Erase users with closed accounts from six stored tables and return the erasure counts.

    The tables are the copies of the log and the feed, and the four daily tables. Missing tables
    are first created from the earlier accounts snapshot. The users are also erased from all other
    user-keyed tables that jobs maintain under ``output``, but those are not reported. Only their
    keys are retained, as a suppression list that stops later jobs from storing them again.

    The job only returns once no file of these tables contains an erased row. It purges the
    superseded folders it wrote itself, and on failure rolls back the tables it created but has not
    yet erased, so a restart completes the work. It never deletes folders written by other runs,
    including killed ones: it raises ``ErasureIncomplete`` until they have been deleted manually.
    """
    inputs = Inputs(spark, source)
    store = DailyStore(spark, resolve_output_folder(spark, output))
    inputs.require([*_COPIED_TABLES, *_ACCOUNT_TABLES])
    earlier_inputs = inputs.as_earlier("user_accounts")
    closed_users = broadcast_if_small(
        find_closed_users(earlier_inputs.accounts, inputs.accounts)
    )
    n_closed, erasure_id = closed_users.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*USER_KEY))
    ).first()
    already_suppressed = store.erased.refuse(closed_users).isEmpty()

    table_pairs = [profile_tables(excluded_ids), status_tables(rules)]
    reported_targets = {
        name: _ErasureTarget(input_copy_table(spark, store.folder, name))
        for name in _COPIED_TABLES
    }
    reported_targets |= {
        table.name: _DailyErasureTarget(store, table)
        for pair in table_pairs
        for table in pair
    }
    other_targets = _find_other_user_tables(
        store, {target.table.path for target in reported_targets.values()}
    )
    missing_targets = [
        target for target in reported_targets.values() if not target.table.exists()
    ]

    def is_erased(target: _ErasureTarget) -> bool:
        if (latest_commit := target.table.latest()) is None:
            return False
        # Until the users are on the suppression list, any later commit may have reintroduced them.
        is_still_clean = (
            already_suppressed
            or latest_commit.notes.get(CLEANED_IN) == latest_commit.number
        )
        return not n_closed or (
            latest_commit.notes.get("erasure") == erasure_id and is_still_clean
        )

    def erase(target: _ErasureTarget) -> None:
        if not is_erased(target):
            target.erase(
                closed_users,
                {"erasure": erasure_id, CLEANED_IN: target.table.last_number() + 1},
            )

    def erase_and_count(name: str) -> DataFrame:
        table = reported_targets[name].table
        audit = StoredTable(spark, f"{store.folder}/erasures/{name}")
        if not table.exists():
            table.write(store.erased.refuse(inputs.table(name)))
        if not n_closed or audit.notes().get("erasure") != erasure_id:
            audit.write(
                _count_erasures_by_region(
                    reported_targets[name].count_by_user(), closed_users
                ),
                erasure=erasure_id,
            )
        erase(reported_targets[name])
        counts = _with_remaining_row_counts(audit.read(), table.read())
        return counts.select(F.lit(name).alias("table_name"), "*")

    try:
        publish_pairs(store, table_pairs, earlier_inputs, run_date, only_missing=True)
        with scaled_settings(spark, inputs.size(LOG)), default_settings(
            spark, DAY_TABLE_SETTINGS
        ):
            reports = run_concurrently(
                spark, *(partial(erase_and_count, name) for name in reported_targets)
            )
            run_concurrently(
                spark, *(partial(erase, target) for target in other_targets)
            )
        store.erased.add(closed_users)
    finally:
        for target in missing_targets:
            if not is_erased(target):
                target.take_back()
        erased_targets = filter(is_erased, [*reported_targets.values(), *other_targets])
        unpurged_folders = [
            folder for target in erased_targets for folder in target.purge()
        ]
    if unpurged_folders:
        raise ErasureIncomplete(unpurged_folders)
    return reduce(DataFrame.union, reports)


class _ErasureTarget:
    """A stored table to erase users from."""

    def __init__(self, table: StoredTable):
        self.table = table

    def count_by_user(self) -> DataFrame:
        return self.table.read().groupBy(*USER_KEY).count()

    def erase(self, users: DataFrame, notes: dict) -> None:
        df = self.table.read()
        retained_df = df.join(users, list(USER_KEY), "left_anti").select(df.columns)
        self.table.rewrite(retained_df, **notes)

    def purge(self) -> list[str]:
        return self.table.purge(up_to=self.table.notes().get(CLEANED_IN, 0))

    def take_back(self) -> None:
        self.table.take_back()


class _DailyErasureTarget(_ErasureTarget):
    """A daily table whose erasure, purge and rollback cascade to its side tables."""

    def __init__(self, store: DailyStore, daily_table: DailyTable):
        super().__init__(store.days(daily_table))
        self._store, self._daily = store, daily_table

    def count_by_user(self) -> DataFrame:
        return self._store.count_by_user(self._daily)

    def erase(self, users: DataFrame, notes: dict) -> None:
        self._store.erase(self._daily, users, **notes)

    def purge(self) -> list[str]:
        return self._store.purge(self._daily)

    def take_back(self) -> None:
        self._store.take_back(self._daily)


def _find_other_user_tables(
    store: DailyStore, known_paths: set[str]
) -> list[_ErasureTarget]:
    names = SharedPath(store.spark, store.folder).child_names()
    paths = (
        {f"{store.folder}/{name}" for name in names} - known_paths - {store.erased.path}
    )
    tables = [StoredTable(store.spark, path) for path in sorted(paths)]
    tables.append(interval_changes(store.spark, store.folder))
    return [
        _ErasureTarget(t)
        for t in tables
        if t.exists() and set(USER_KEY) <= set(t.read().columns)
    ]


def _count_erasures_by_region(
    user_row_counts: DataFrame, closed_users: DataFrame
) -> DataFrame:
    closed_flags = closed_users.withColumn("is_closed", F.lit(True))
    users = user_row_counts.join(closed_flags, list(USER_KEY), "left")
    return users.groupBy("region").agg(
        F.sum("count").alias("rows_before"),
        F.sum(F.when(F.col("is_closed"), F.col("count")).otherwise(0)).alias(
            "rows_erased"
        ),
        F.count("is_closed").alias("users_erased"),
    )


def _with_remaining_row_counts(
    erasure_counts: DataFrame, retained_df: DataFrame
) -> DataFrame:
    remaining_counts = retained_df.groupBy(F.col("region").alias("own")).count()
    return erasure_counts.join(
        remaining_counts, F.col("region").eqNullSafe(F.col("own")), "left"
    ).select(
        "region",
        "rows_before",
        "rows_erased",
        F.zeroifnull("count").alias("rows_after"),
        "users_erased",
    )

"""Storage for daily tables, with publish, refresh, backfill and erase operations.

Each table has three much smaller side tables, so that no operation has to read the daily rows:

- ``ledger``: date ranges with their values and a count delta, the number of such rows added to or
  removed from the table on each day of the range. Its entries sum to the stored daily rows.
- ``open``: the open-ended intervals that extend with the run date, with their user's facts. Their
  end date is set at read time, so they are only rewritten when their user changes.
- ``references``: a snapshot of the accounts and lookup rows that the table was built from.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.model.log import VERSION_ORDERING
from daybook.operators.chunks import CHUNK, replicate_per_chunk
from daybook.operators.intervals import (
    END,
    START,
    clip,
    n_days,
    filter_non_empty,
    split_by_year,
)
from daybook.operators.key_sets import KeySet
from daybook.operators.timelines import COUNT_DELTA, compute_coverage, difference
from daybook.operators.versions import IS_OPEN, advance_run_date
from daybook.plans.maintenance import references
from daybook.plans.maintenance.recipes import DailyTable
from daybook.session import (
    broadcast_if_small,
    checkpointed,
    default_settings,
    run_concurrently,
)
from daybook.sources.day_files import DailyRows
from daybook.sources.erased_users import CLEANED_IN, ERASED_BATCH, ErasedUsers
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY
from daybook.sources.stored import WRITER_SETTINGS, StoredTable

_SIDE_TABLES = LEDGER, OPEN, REFERENCES = "ledger", "open", "references"

# Spark sizes partitions by bytes, but an interval explodes into many daily rows, which compress to
# under a byte each on disk. With the defaults, a few tasks would get most of the work.
DAY_TABLE_SETTINGS = {
    **WRITER_SETTINGS,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.files.openCostInBytes": "16KB",
}


@dataclass(frozen=True)
class RefreshResult:
    """The ledger before a refresh, the appended entries, and the old and new open intervals."""

    old_run_date: date
    before: DataFrame
    changes: DataFrame
    old_facts: DataFrame
    new_facts: DataFrame


@dataclass(frozen=True)
class _PendingUpdate:
    """A stale table, with the metadata of its last commit and of its next one."""

    table: DailyTable
    old: dict
    notes: dict

    @property
    def run_date(self) -> date:
        return date.fromisoformat(self.notes["run_date"])


class DailyStore:
    """Manages the daily tables under ``folder``, each partitioned by region and year.

    A change becomes visible atomically with the commit of the daily rows, whose metadata
    (``notes``) references the matching side table commits. The metadata also holds an idempotency
    key (``stamp``) built from the run date, parameters and inputs, so a repeated or restarted run
    can skip completed work. No operation ingests users in ``erased``, even if they appear in the
    inputs.

    Set ``same_log`` only if all inputs passed to this instance share the same log. The dated
    versions computed when publishing are then cached, and a lookup change only relabels them.
    """

    def __init__(self, spark: SparkSession, folder: str, same_log: bool = False):
        self.spark = spark
        self.folder = folder
        self.erased = ErasedUsers(spark, folder)
        self._table_at = cache(
            lambda path, *partition_cols: StoredTable(
                spark, f"{folder}/{path}", partition_cols
            )
        )
        self._shared_intervals: dict[tuple[str, Inputs], DataFrame] = {}
        self._found_facts: dict[tuple[str, DataFrame], DataFrame | None] = {}
        self._same_log = same_log
        self._dated: dict[str, DataFrame] = {}

    def days(self, table: DailyTable) -> StoredTable:
        return self._table_at(table.name, "region", "year")

    def side_table(self, table: DailyTable, kind: str) -> StoredTable:
        return self._table_at(f"{kind}/{table.name}")

    def has(self, table: DailyTable) -> bool:
        return self.days(table).exists()

    def read(self, table: DailyTable) -> DataFrame:
        return self.days(table).read().select(*table.columns)

    def count_by_user(self, table: DailyTable) -> DataFrame:
        """Return the row ``count`` per user, summed from the ledger. Omit users with no rows."""
        ledger = self._read_side(table, LEDGER, self.days(table).current().notes)
        counts = ledger.groupBy(*USER_KEY).agg(
            F.sum(F.col(COUNT_DELTA) * n_days()).alias("count")
        )
        return counts.filter(F.col("count") > 0)

    def publish(self, table: DailyTable, inputs: Inputs, run_date: date) -> None:
        """Build the full table, unless an identical run has already completed."""
        stored_notes = self.days(table).notes()
        erased_batch = self.erased.last_batch()
        table = table.completed_by(stored_notes.get("settings", {}))
        run_id = _build_publish_run_id(table, run_date, erased_batch)
        idempotency_key = (
            f"{run_id} and {table.settings} from {inputs.fingerprint(table.reads)}"
        )
        if stored_notes.get("stamp") == idempotency_key:
            return
        filtered_inputs = self.erased.left_out_of(inputs)
        if self._same_log and run_id not in self._dated:
            self._dated[run_id] = _checkpoint_dated_versions(
                table, filtered_inputs, run_date
            )
        if (run_id, inputs) not in self._shared_intervals:
            dated = self._dated.get(run_id)
            self._shared_intervals[run_id, inputs] = _build_intervals(
                table, filtered_inputs, run_date, dated=dated
            )
        intervals = self._shared_intervals[run_id, inputs]
        precomputed_facts = table.facts_for_any_settings(intervals, filtered_inputs)
        self._found_facts[table.name, intervals] = precomputed_facts
        intervals = _with_unshared_facts(
            table, intervals, filtered_inputs, precomputed_facts
        )
        ledger_notes = self._rewrite(
            table, LEDGER, _build_ledger_entries(table, intervals, inputs)
        )
        other_notes = run_concurrently(
            self.spark,
            lambda: self._rewrite(table, OPEN, intervals.filter(IS_OPEN).drop(CHUNK)),
            lambda: self._store_references(table, inputs),
        )
        notes = reduce(dict.__or__, other_notes, ledger_notes) | {
            ERASED_BATCH: erased_batch
        }
        with default_settings(self.spark, DAY_TABLE_SETTINGS):
            self.days(table).write(
                _expand_to_daily_rows(table, self._read_side(table, LEDGER, notes)),
                **notes,
                stamp=idempotency_key,
                run_date=str(run_date),
                parameters=table.parameters,
                settings=table.settings,
            )

    def advance(
        self,
        table: DailyTable,
        inputs: Inputs,
        users: DataFrame | None = None,
        run_date: date | None = None,
        feed_id: str = "",
    ) -> None:
        """Incrementally update the table from ``inputs``, optionally to a later run date.

        ``users`` are those whose versions changed, and ``feed_id`` identifies that change. Users
        affected by an erasure or by a changed account, lookup row or setting are detected
        automatically. Only these two groups are recomputed from the log. For all other users, the
        open intervals are extended to cover the new days.
        """
        self.advance_together([table], inputs, users, run_date, feed_id)

    def advance_together(
        self,
        tables: Sequence[DailyTable],
        inputs: Inputs,
        users: DataFrame | None = None,
        run_date: date | None = None,
        feed_id: str = "",
    ) -> None:
        """Apply ``advance`` to several tables, committing each separately.

        The log is scanned once for changed lookups, and tables with identical intervals share them.
        """
        maybe_updates = (
            self._begin_update(table, inputs, run_date, feed_id) for table in tables
        )
        updates = [update for update in maybe_updates if update]
        users = inputs.log.select(*USER_KEY).limit(0) if users is None else users
        affected_by_table = self._users_reached(updates, inputs, users)
        update_groups = defaultdict(list)
        for update in updates:
            update_groups[update.table.parameters, update.run_date].append(update)
        tasks = (
            partial(self._advance_alike, group, inputs, affected_by_table)
            for group in update_groups.values()
        )
        run_concurrently(self.spark, *tasks)

    def refresh(
        self,
        table: DailyTable,
        inputs: Inputs,
        users: DataFrame | None = None,
        run_date: date | None = None,
        feed_id: str = "",
    ) -> RefreshResult:
        """Run ``advance`` and return the changes, even if an earlier run already applied them."""
        self.advance(table, inputs, users, run_date, feed_id)
        latest_commit = self.days(table).current()
        return self.changes_since(
            table, latest_commit.notes["previous"] or latest_commit.number
        )

    def restate(self, table: DailyTable, inputs: Inputs) -> RefreshResult:
        """Apply the settings of ``table`` to the stored table and return the resulting changes."""
        (table, stored_notes), days_table = self._as_stored(table), self.days(table)
        if table.settings != stored_notes["settings"]:
            self._change_settings(table, inputs)
        if commit_number := days_table.notes().get("restated_in"):
            return self.changes_since(table, commit_number - 1, commit_number)
        return self.changes_since(table, days_table.last_number())

    def changes_since(
        self, table: DailyTable, from_commit: int, to_commit: int | None = None
    ) -> RefreshResult:
        """Return the net changes between two commits. ``to_commit`` defaults to the latest."""
        days_table = self.days(table)
        ledger = self.side_table(table, LEDGER)
        history = [
            days_table.commit(n).notes
            for n in range(from_commit, (to_commit or days_table.last_number()) + 1)
        ]
        old_notes = history[0]
        new_notes = history[-1]
        before = self._read_side(table, LEDGER, history[0])
        ledger_commits = {notes.get("changes") for notes in history} - {
            None,
            old_notes.get("changes"),
        }
        deltas = (ledger.added_by(ledger.commit(number)) for number in ledger_commits)
        changes = reduce(DataFrame.unionByName, deltas, before.limit(0))
        return RefreshResult(
            old_run_date=date.fromisoformat(old_notes["run_date"]),
            before=before,
            changes=(
                _net_ledger_entries(table, changes)
                if len(ledger_commits) > 1
                else changes
            ),
            old_facts=self._read_side(table, OPEN, old_notes),
            new_facts=self._read_side(table, OPEN, new_notes),
        )

    def check_run_date(self, table: DailyTable, run_date: date) -> None:
        """Raise ``ValueError`` if ``run_date`` is earlier than the table's stored run date."""
        if str(run_date) < (
            stored_run_date := self.days(table).current().notes["run_date"]
        ):
            raise ValueError(
                f"{table.name} is stored for {stored_run_date}, which is after {run_date}."
            )

    def backfill(
        self,
        table: DailyTable,
        inputs: Inputs,
        run_date: date,
        start_date: date,
        end_date: date,
    ) -> None:
        """Rebuild only the days from ``start_date`` to ``end_date``, using the full log."""
        if start_date > end_date:
            raise ValueError(f"The range {start_date} to {end_date} is reversed.")
        (table, notes), inputs = self._as_stored(table), self.erased.left_out_of(inputs)
        intervals = _with_unshared_facts(
            table, _build_intervals(table, inputs, run_date), inputs
        )
        changes = difference(
            clip(self._read_side(table, LEDGER, notes), start_date, end_date),
            _build_ledger_entries(table, clip(intervals, start_date, end_date), inputs),
            table.values,
        )
        backfilled_ranges = [
            *notes.get("backfilled", []),
            [str(start_date), str(min(end_date, run_date))],
        ]
        future_ranges = [
            bounds
            for bounds in backfilled_ranges
            if max(bounds[0], notes["run_date"]) <= bounds[1]
        ]
        self._apply(
            table,
            changes,
            dict,
            stamp=f"backfill {start_date} {end_date}",
            backfilled=future_ranges,
        )

    def compact(self, table: DailyTable, **notes) -> None:
        """Compact the daily rows and side tables, unless there are no patches and no ``notes``.

        The daily rows are regenerated from the ledger to avoid reading or shuffling them.
        """
        table, stored_notes = self._as_stored(table)
        commits = [
            self.side_table(table, kind).commit(stored_notes[kind])
            for kind in (LEDGER, OPEN)
        ]
        if not notes and all(
            len(c.writes) == 1 for c in (self.days(table).current(), *commits)
        ):
            return
        ledger, open_intervals = (
            self._read_side(table, kind, stored_notes) for kind in (LEDGER, OPEN)
        )
        notes |= self._rewrite(table, LEDGER, _net_ledger_entries(table, ledger))
        notes |= self._rewrite(table, OPEN, open_intervals)
        self._rewrite_days(
            table,
            _expand_to_daily_rows(table, self._read_side(table, LEDGER, notes)),
            notes,
        )

    def erase(self, table: DailyTable, users: DataFrame, **notes) -> None:
        """Rewrite the daily rows and side tables without ``users``.

        Nothing is recomputed from the log: the remaining users' rows are expanded from the ledger.
        """
        table, stored_notes = self._as_stored(table)
        ledger, open_intervals = (
            self._read_side(table, kind, stored_notes) for kind in (LEDGER, OPEN)
        )
        is_patched = (
            len(self.side_table(table, LEDGER).commit(stored_notes[LEDGER]).writes) > 1
        )
        if is_patched and not ledger.filter(F.col(COUNT_DELTA) < 0).isEmpty():
            ledger = _net_ledger_entries(table, ledger)
        for kind, df in ((LEDGER, ledger), (OPEN, open_intervals)):
            notes |= self._rewrite(
                table, kind, df.join(users, list(USER_KEY), "left_anti")
            )
        accounts = users.selectExpr(
            "'user_accounts' AS source", "region", "user_id AS id"
        )
        snapshot = self._read_side(table, REFERENCES, stored_notes)
        snapshot = snapshot.join(accounts, accounts.columns, "left_anti").select(
            snapshot.columns
        )
        notes |= self._rewrite(table, REFERENCES, snapshot)
        retained_rows = _expand_to_daily_rows(
            table, self._read_side(table, LEDGER, notes)
        )
        self._rewrite_days(table, retained_rows, notes | {"stamp": "erase"})

    def purge(self, table: DailyTable) -> list[str]:
        """Delete the superseded folders that this store wrote for the table and its side tables.

        Return the superseded folders of other writers that are old enough to contain erased rows.
        """
        days_table = self.days(table)
        notes = days_table.notes()
        erasure_commit = days_table.notes().get(CLEANED_IN, 0)
        erasure_notes = (
            days_table.commit(erasure_commit).notes if erasure_commit else {}
        )
        unpurged_folders = days_table.purge(up_to=erasure_commit)
        for kind in _SIDE_TABLES:
            side_table = self.side_table(table, kind)
            unpurged_folders += side_table.purge(
                side_table.commit(notes[kind]), up_to=erasure_notes.get(kind, 0)
            )
        return unpurged_folders

    def take_back(self, table: DailyTable) -> None:
        """Roll back everything this store wrote for the table."""
        for stored_table in (
            self.days(table),
            *(self.side_table(table, kind) for kind in _SIDE_TABLES),
        ):
            stored_table.take_back()

    def _change_settings(self, table: DailyTable, inputs: Inputs) -> None:
        """Apply new settings, reusing any intervals cached by ``publish``, which are unaffected."""
        if (intervals := self._published_intervals(table, inputs)) is None:
            self.advance(table, inputs)
            return
        update = self._begin_update(table, inputs)
        no_users = inputs.log.select(*USER_KEY).limit(0)
        affected_users = self._users_reached([update], inputs, no_users)[table]
        precomputed_facts = self._found_facts.get((table.name, intervals))
        self._advance(
            update,
            affected_users,
            inputs,
            intervals,
            shared=True,
            found=precomputed_facts,
        )

    def _published_intervals(
        self, table: DailyTable, inputs: Inputs
    ) -> DataFrame | None:
        """Return the intervals cached when publishing from ``inputs``, if they are still valid."""
        notes = self.days(table).notes()
        if notes[ERASED_BATCH] == self.erased.last_batch():
            for (run_id, cached_inputs), intervals in self._shared_intervals.items():
                if cached_inputs is inputs and notes["stamp"].startswith(run_id):
                    return intervals
        return None

    def _begin_update(
        self,
        table: DailyTable,
        inputs: Inputs,
        run_date: date | None = None,
        feed_id: str = "",
    ) -> _PendingUpdate | None:
        """Prepare an update and store any changed references. Return None if already up to date."""
        table, old_notes = self._as_stored(table)
        run_date = run_date or date.fromisoformat(old_notes["run_date"])
        self.check_run_date(table, run_date)
        notes = {
            "stamp": f"refresh {run_date} {feed_id} with {inputs.fingerprint(table.references)}",
            "run_date": str(run_date),
            "settings": table.settings,
            ERASED_BATCH: self.erased.last_batch(),
        }
        if notes.items() <= old_notes.items():
            return None
        if old_notes["references_id"] != inputs.fingerprint(table.references):
            notes |= self._store_references(table, inputs)
        if old_notes["settings"] != notes["settings"]:
            notes["restated_in"] = self.days(table).last_number() + 1
        return _PendingUpdate(table, old_notes, notes)

    def _advance_alike(
        self,
        updates: Sequence[_PendingUpdate],
        inputs: Inputs,
        affected_by_table: dict[DailyTable, KeySet],
    ) -> None:
        """Update tables that share intervals, building those once for all affected users."""
        first, *others = updates
        all_affected = affected_by_table[first.table]
        if others:
            keys = (affected_by_table[update.table].keys for update in updates)
            all_affected = KeySet(reduce(DataFrame.union, keys).distinct())
        filtered_inputs = self.erased.left_out_of(inputs)
        run_id = _build_publish_run_id(
            first.table, first.run_date, first.notes[ERASED_BATCH]
        )
        if run_id in self._dated:
            dated = all_affected.candidates(self._dated[run_id])
            intervals = _build_intervals(
                first.table, filtered_inputs, first.run_date, dated=dated
            )
        else:
            intervals = _build_user_intervals(
                all_affected, first.table, filtered_inputs, first.run_date
            )
        shared = bool(others) or run_id in self._dated
        advance = partial(
            self._advance, inputs=inputs, intervals=intervals, shared=shared
        )
        run_concurrently(
            self.spark,
            *(partial(advance, u, affected_by_table[u.table]) for u in updates),
        )

    def _advance(
        self,
        update: _PendingUpdate,
        affected_users: KeySet,
        inputs: Inputs,
        intervals: DataFrame,
        shared: bool,
        found: DataFrame | None = None,
    ) -> None:
        """Recompute ``affected_users`` from ``intervals``, which include others if ``shared``."""
        table = update.table
        old_notes = update.old
        notes = update.notes
        run_date = update.run_date
        users = affected_users.hinted
        ledger, old_open_intervals = (
            self._read_side(table, kind, old_notes) for kind in (LEDGER, OPEN)
        )

        intervals = affected_users.candidates(intervals) if shared else intervals
        rebuilt = _with_user_facts(
            affected_users, table, intervals, self.erased.left_out_of(inputs), found
        )
        before = affected_users.candidates(ledger)
        after = _build_ledger_entries(table, rebuilt, inputs)
        changes = affected_users.confirmed(
            difference(before, after, table.values, spread_by=USER_KEY)
        )
        open_upserts = rebuilt.filter(IS_OPEN).drop(CHUNK)
        open_upserts = (
            affected_users.confirmed(open_upserts) if shared else open_upserts
        )
        replaced_keys = (
            old_open_intervals.select(*USER_KEY)
            .join(users, list(USER_KEY), "left_semi")
            .distinct()
        )
        extended_intervals = advance_run_date(
            old_open_intervals.join(users, list(USER_KEY), "left_anti"), run_date
        )
        if notes["run_date"] == old_notes["run_date"]:
            # No interval is extended, so skip reading the unaffected users' open intervals.
            extended_intervals = extended_intervals.limit(0)
        unwritten_intervals = _get_unwritten_intervals(extended_intervals, old_notes)
        if (
            updated_facts := table.facts_moved_by(unwritten_intervals)
        ) is not None and not updated_facts.isEmpty():
            updated_facts = broadcast_if_small(updated_facts)
            stale_entries = ledger.join(updated_facts, list(USER_KEY), "left_semi")
            restated = difference(
                stale_entries,
                _with_updated_facts(stale_entries, updated_facts),
                table.values,
            )
            changes = changes.unionByName(restated)
            extended_intervals = _with_updated_facts(extended_intervals, updated_facts)
            unwritten_intervals = _get_unwritten_intervals(
                extended_intervals, old_notes
            )
            open_upserts = open_upserts.unionByName(
                extended_intervals.join(updated_facts, list(USER_KEY), "left_semi")
            )
            replaced_keys = users.unionByName(updated_facts.select(*USER_KEY))

        open_table = self.side_table(table, OPEN)
        self._apply(
            table,
            changes.unionByName(
                _build_ledger_entries(table, unwritten_intervals, inputs)
            ),
            lambda: {
                OPEN: open_table.patch(
                    open_upserts, replaced_keys, open_table.commit(old_notes[OPEN])
                ).number
            },
            **notes,
        )

    def _users_reached(
        self, updates: Sequence[_PendingUpdate], inputs: Inputs, users: DataFrame
    ) -> dict[DailyTable, KeySet]:
        """Return each table's affected users: ``users`` plus all others whose rows may change."""
        facts = {u.table: self._read_side(u.table, OPEN, u.old) for u in updates}
        changes = {}
        for update in updates:
            if REFERENCES in update.notes:
                commit_notes = (update.old, update.notes)
                snapshots = (
                    self._read_side(update.table, REFERENCES, notes)
                    for notes in commit_notes
                )
                changes[update.table] = references.changed_rows(*snapshots)
        affected_by_references = references.users_concerned(changes, inputs.log, facts)

        def find_affected_users(update: _PendingUpdate) -> KeySet:
            table = update.table
            old_notes = update.old
            new_notes = update.notes
            affected = (
                users.union(affected_by_references[table])
                if table in affected_by_references
                else users
            )
            if old_notes["settings"] != new_notes["settings"]:
                labelled = facts[table].filter(F.isnotnull(table.labelled_by))
                affected = affected.union(labelled.select(*USER_KEY))
            if old_notes[ERASED_BATCH] < new_notes[ERASED_BATCH]:
                affected = affected.union(self.erased.since(old_notes[ERASED_BATCH]))
            return KeySet(table.users_reached_by(affected).distinct())

        return {update.table: find_affected_users(update) for update in updates}

    def _apply(
        self,
        table: DailyTable,
        changes: DataFrame,
        concurrent_task: Callable[[], dict],
        **notes,
    ) -> None:
        """Append ``changes`` to the ledger and patch the daily rows to match.

        Inserts are simply appended. For a user with deletes, all rows from the first to the last
        deleted day are removed and the surviving ones are reinserted. ``concurrent_task`` runs in
        parallel with the ledger write and returns additional commit metadata.
        """
        days_table = self.days(table)
        ledger = self.side_table(table, LEDGER)
        old_commit = ledger.commit(days_table.notes()[LEDGER])
        new_commit, extra_notes = run_concurrently(
            self.spark, lambda: ledger.patch(changes, base=old_commit), concurrent_task
        )
        changes, delta = ledger.added_by(new_commit), F.col(COUNT_DELTA)
        deletes = changes.filter(delta < 0)
        delete_ranges = deletes.groupBy(*USER_KEY).agg(
            F.min(START).alias("first"), F.max(END).alias("last")
        )
        delete_ranges = KeySet(delete_ranges)
        entries = (
            delete_ranges.candidates(ledger.read(old_commit), USER_KEY)
            .unionByName(deletes)
            .repartition(*USER_KEY)
        )
        entries = clip(
            entries.join(delete_ranges.hinted, list(USER_KEY)),
            F.col("first"),
            F.col("last"),
        )
        inserts = compute_coverage(
            entries, table.values, COUNT_DELTA, delta
        ).unionByName(changes.filter(delta > 0))
        with default_settings(self.spark, DAY_TABLE_SETTINGS):
            days_table.patch(
                _expand_to_daily_rows(table, inserts),
                delete_ranges.keys.toDF(*USER_KEY, START, END),
                **notes | extra_notes | {LEDGER: new_commit.number},
                changes=new_commit.number,
                previous=days_table.current().number,
            )

    def _as_stored(self, table: DailyTable) -> tuple[DailyTable, dict]:
        """Return the table with unset settings filled in from storage, and its commit metadata."""
        notes = self.days(table).current().notes
        if notes["parameters"] != table.parameters:
            raise ValueError(f"{table.name} was made with {notes['parameters']}.")
        return table.completed_by(notes["settings"]), notes

    def _read_side(self, table: DailyTable, kind: str, notes: dict) -> DataFrame:
        side_table = self.side_table(table, kind)
        return side_table.read(side_table.commit(notes[kind]))

    def _rewrite(self, table: DailyTable, kind: str, df: DataFrame) -> dict:
        """Overwrite a side table and return the metadata entry that references the new commit."""
        return {kind: self.side_table(table, kind).write(df).number}

    def _rewrite_days(
        self, table: DailyTable, daily_rows: DataFrame, notes: dict
    ) -> None:
        # Stop reporting earlier changes, since their folders may now be purged.
        cleared_notes = dict.fromkeys(("previous", "changes", "restated_in"))
        with default_settings(self.spark, DAY_TABLE_SETTINGS):
            self.days(table).rewrite(daily_rows, **cleared_notes | notes)

    def _store_references(self, table: DailyTable, inputs: Inputs) -> dict:
        notes = {"references_id": inputs.fingerprint(table.references)}
        return notes | self._rewrite(
            table, REFERENCES, references.snapshot(table, inputs)
        )


def _build_publish_run_id(table: DailyTable, run_date: date, erased_batch: int) -> str:
    """Return a key covering everything a table's intervals depend on, except the inputs."""
    return f"publish {run_date} with {table.parameters} after {erased_batch} erasures"


def _filter_non_empty_or_open(intervals: DataFrame) -> DataFrame:
    return intervals.filter((F.col(START) <= F.col(END)) | F.col(IS_OPEN))


def _checkpoint_dated_versions(
    table: DailyTable, inputs: Inputs, run_date: date
) -> DataFrame:
    # Checkpointing loses the partitioning by chunk, so joining on chunk would only add a log scan.
    return checkpointed(
        _filter_non_empty_or_open(table.dated_versions(inputs, run_date)).drop(CHUNK)
    )


def _build_intervals(
    table: DailyTable,
    inputs: Inputs,
    run_date: date,
    only: DataFrame | None = None,
    dated: DataFrame | None = None,
) -> DataFrame:
    """Build the intervals that are non-empty or still open. Every user has an open interval.

    ``only`` holds the distinct users to keep. It is joined on the existing chunk partitioning to
    avoid shuffling the versions. Facts shared between tables are added here to compute them once.
    """
    intervals = _filter_non_empty_or_open(table.intervals(inputs, run_date, dated))
    if only is not None:
        user_chunks = replicate_per_chunk(only, inputs.log, VERSION_ORDERING).hint(
            "merge"
        )
        intervals = intervals.join(user_chunks, VERSION_ORDERING.chunk_keys).select(
            intervals.columns
        )
    intervals = checkpointed(intervals)
    return (
        checkpointed(table.with_facts(intervals, inputs))
        if table.shares_facts
        else intervals
    )


def _with_unshared_facts(
    table: DailyTable,
    intervals: DataFrame,
    inputs: Inputs,
    found: DataFrame | None = None,
) -> DataFrame:
    return (
        intervals if table.shares_facts else table.with_facts(intervals, inputs, found)
    )


def _build_user_intervals(
    users: KeySet, table: DailyTable, inputs: Inputs, run_date: date
) -> DataFrame:
    user_inputs = inputs.replacing(
        profile_versions=users.candidates(inputs.log, USER_KEY)
    )
    return _build_intervals(
        table, user_inputs, run_date, only=None if users.are_few else users.keys
    )


def _with_user_facts(
    users: KeySet,
    table: DailyTable,
    intervals: DataFrame,
    inputs: Inputs,
    found: DataFrame | None,
) -> DataFrame:
    fact_inputs = inputs.replacing(
        profile_versions=users.candidates(inputs.log, table.facts_depend_on)
    )
    enriched = _with_unshared_facts(table, intervals, fact_inputs, found)
    return intervals if enriched is intervals else checkpointed(enriched)


def _build_ledger_entries(
    table: DailyTable, intervals: DataFrame, inputs: Inputs
) -> DataFrame:
    ranges = table.ranges(filter_non_empty(intervals), inputs)
    return ranges.select(
        *table.values, START, END, F.lit(1).cast("long").alias(COUNT_DELTA)
    )


def _net_ledger_entries(table: DailyTable, entries: DataFrame) -> DataFrame:
    """Return equivalent entries with overlapping positive and negative deltas netted out."""
    return compute_coverage(
        entries.repartition(*USER_KEY), table.values, COUNT_DELTA, F.col(COUNT_DELTA)
    )


def _get_unwritten_intervals(intervals: DataFrame, notes: dict) -> DataFrame:
    """Clip intervals to the days after the stored run date that have not been backfilled."""
    one_day, gaps = timedelta(days=1), []
    gap_start = date.fromisoformat(notes["run_date"]) + one_day
    for bounds in sorted(notes.get("backfilled", [])):
        backfill_start, backfill_end = map(date.fromisoformat, bounds)
        gaps.append(clip(intervals, gap_start, backfill_start - one_day))
        gap_start = max(gap_start, backfill_end + one_day)
    return reduce(DataFrame.union, gaps, clip(intervals, gap_start))


def _with_updated_facts(df: DataFrame, updated_facts: DataFrame) -> DataFrame:
    fact_cols = [column for column in updated_facts.columns if column not in USER_KEY]
    joined = df.join(
        updated_facts.select(*USER_KEY, F.struct(fact_cols).alias("_new")),
        list(USER_KEY),
        "left",
    )
    return joined.withColumns({c: F.coalesce(f"_new.{c}", c) for c in fact_cols}).drop(
        "_new"
    )


def _expand_to_daily_rows(table: DailyTable, entries: DataFrame) -> DailyRows:
    """Expand positive ledger entries into daily rows.

    Entries are range-partitioned and sorted first, so that each task writes to few output
    partitions and the daily rows are never shuffled.
    """
    sort_cols = ("region", "year", "user_id", START)
    sorted_entries = (
        split_by_year(entries)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    exploded = sorted_entries.withColumn(
        COUNT_DELTA, F.explode(F.sequence(F.lit(1), COUNT_DELTA))
    )
    return DailyRows(exploded, [*table.columns, "year"])

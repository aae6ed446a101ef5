"""Parquet tables with atomic commits, so an interrupted job never leaves partial results.

Tasks write every change to a new folder, and a small numbered commit file then lists the folders
that make up the table. Readers use the latest commit, so they never see an uncommitted write.
A table supports one writer at a time.

Patches are merge-on-read: they write only new rows and tombstones (the keys of deleted rows), which
readers apply with an anti-join. Run ``compact`` periodically to merge the patches.
"""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from daybook.config import MAX_BROADCAST_ROWS, get_setting
from daybook.operators import day_sets
from daybook.operators.day_sets import BLOCK, DAYS
from daybook.operators.intervals import END, START, expand_daily
from daybook.operators.key_sets import split_by_filter
from daybook.session import checkpointed, default_settings
from daybook.sources.day_files import DailyRows
from daybook.sources.files import SharedPath

_WRITE_ID = "write_id"
_ROWS, _WITHDRAWN = "data", "withdrawn"

# Keeping one file open per partition lets a task skip sorting its rows before writing.
WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``writes`` maps each write ID to its tombstone count."""

    number: int
    schema: dict
    partition_by: list[str]
    writes: dict[str, int]
    withdrawn_schema: dict | None
    notes: dict


class StoredTable:
    """A versioned table at ``path``. ``partition_by`` applies when it is created or overwritten."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._own_writes: set[str] = set()

    def commit(self, number: int) -> Commit:
        return Commit(**json.loads(self._commit_file(number).read_text()))

    def last_number(self) -> int:
        """Return the latest commit number, or 0 if there are no commits.

        Commit numbers are contiguous, so an exponential search avoids a directory listing.
        """
        last_found, step = 0, 1
        while step:
            if self._commit_file(last_found + step).exists():
                last_found, step = last_found + step, step * 2
            else:
                step //= 2
        return last_found

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed yet."""
        number = self.last_number()
        return self.commit(number) if number else None

    def current(self) -> Commit:
        """Return the latest commit, raising ``FileNotFoundError`` if the table does not exist."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"No finished table at {self.path}")
        return latest

    def exists(self) -> bool:
        return self._commit_file(1).exists()

    def notes(self) -> dict:
        """Return the metadata recorded by writers, or an empty dict if the table does not exist."""
        latest = self.latest()
        return latest.notes if latest else {}

    def size(self) -> int:
        """Return the total size in bytes of the latest commit's data files."""
        folders = (self._folder(_ROWS, write_id) for write_id in self.current().writes)
        return sum(SharedPath(self.spark, folder).size() for folder in folders)

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the snapshot at ``commit`` (default: latest). Later writes do not affect it."""
        commit = commit or self.current()
        df = self._read_rows(commit, list(commit.writes))
        if (tombstones := self._withdrawals(commit)) is None:
            return df.drop(_WRITE_ID)
        if sum(commit.writes.values()) <= get_setting(self.spark, MAX_BROADCAST_ROWS):
            return _apply_tombstones(df, F.broadcast(tombstones))
        if START in tombstones.columns:
            live_days = _get_live_day_sets(
                df, tombstones, df.drop("date", _WRITE_ID).columns
            )
            date_ranges = live_days.select(
                "*", F.inline(day_sets.bitmask_to_ranges(F.col(DAYS)))
            )
            return expand_daily(date_ranges).select(df.drop(_WRITE_ID).columns)
        candidate_df, unmatched_df = split_by_filter(
            df, tombstones.select(_tombstone_key_columns(tombstones, df))
        )
        # Force a sort-merge join: keys compress so well that Spark would broadcast millions.
        return unmatched_df.drop(_WRITE_ID).union(
            _apply_tombstones(candidate_df, tombstones.hint("merge"))
        )

    def count_by(self, *columns: str) -> DataFrame:
        """Return the ``count`` of live rows grouped by ``columns``, which must exclude ``date``."""
        commit = self.current()
        if (
            tombstones := self._withdrawals(commit)
        ) is None or START not in tombstones.columns:
            return self.read(commit).groupBy(*columns).count()
        df = self._read_rows(commit, list(commit.writes))
        live_days = _get_live_day_sets(df, tombstones, [*columns, *commit.partition_by])
        return live_days.groupBy(*columns).agg(F.sum(F.bit_count(DAYS)).alias("count"))

    def added_by(self, commit: Commit) -> DataFrame:
        """Return the rows written by ``commit``."""
        return self._read_rows(commit, [max(commit.writes)]).drop(_WRITE_ID)

    def write(self, rows: DataFrame | DailyRows, **notes) -> Commit:
        """Overwrite the table with ``rows``."""
        empty_commit = Commit(
            0, rows.schema.jsonValue(), self.partition_by, {}, None, {}
        )
        return self.patch(rows, base=empty_commit, **notes)

    def rewrite(self, rows: DataFrame | DailyRows, **notes) -> Commit:
        """Like ``write``, but preserve an existing table's schema, partitioning and other notes."""
        latest = self.latest()
        return self.patch(rows, base=latest and replace(latest, writes={}), **notes)

    def patch(
        self,
        rows: DataFrame | DailyRows,
        tombstones: DataFrame | None = None,
        base: Commit | None = None,
        **notes,
    ) -> Commit:
        """Append ``rows`` to ``base`` (default: the latest commit), creating the table if needed.

        Existing rows are deleted if they match a row of ``tombstones`` on its columns. Interval
        tombstones delete a row only if the interval covers its ``date``, which must never be null.
        """
        base = base or self.latest()
        if base is None:
            return self.write(rows, **notes)
        number = self.last_number() + 1
        write_id = f"{number:010d}-{uuid.uuid4().hex}"
        n_tombstones = 0
        self._own_writes.add(write_id)
        folder = self._folder(_ROWS, write_id)
        if isinstance(rows, DailyRows):
            rows.write(folder, base.partition_by)
        else:
            with default_settings(rows.sparkSession, WRITER_SETTINGS):
                rows.write.parquet(folder, partitionBy=base.partition_by or None)
        if tombstones is not None:
            tombstones.write.parquet(self._folder(_WITHDRAWN, write_id))
            base = replace(base, withdrawn_schema=tombstones.schema.jsonValue())
            n_tombstones = self._read_folders(
                _WITHDRAWN, [write_id], base.withdrawn_schema
            ).count()
        writes = base.writes | {write_id: n_tombstones}
        notes = base.notes | notes
        return self._publish(replace(base, number=number, writes=writes, notes=notes))

    def put(
        self, df: DataFrame, key_columns: Sequence[str], is_update: Column | None = None
    ) -> None:
        """Upsert ``df`` on ``key_columns``. An empty ``df`` leaves an existing table unchanged.

        If ``is_update`` flags the rows that replace an existing row, only those get tombstones,
        which keeps reads cheaper.
        """
        if not self.exists():
            self.write(df)
        elif not (df := checkpointed(df)).isEmpty():
            self.patch(
                df,
                (df if is_update is None else df.filter(is_update)).select(
                    *key_columns
                ),
            )

    def compact(self, **notes) -> None:
        """Rewrite the table as a single write to speed up reads. The data is unchanged."""
        if len(self.current().writes) > 1 or notes:
            self.rewrite(self.read(), **notes)

    def purge(
        self, retained_commit: Commit | None = None, up_to: float = math.inf
    ) -> list[str]:
        """Delete this instance's folders that ``retained_commit`` (default: latest) does not use.

        Return the unreferenced folders that other writers created for commit numbers up to and
        including ``up_to``. These are left for their owner to delete.
        """
        referenced_ids = set((retained_commit or self.current()).writes)
        orphaned_folders = []
        self._delete_own_folders(except_for=referenced_ids)
        for kind in (_ROWS, _WITHDRAWN):
            children = SharedPath(self.spark, f"{self.path}/{kind}").child_names()
            orphaned_ids = (
                {child.partition(f"{_WRITE_ID}=")[2] for child in children}
                - referenced_ids
                - {""}
            )
            orphaned_folders += [
                self._folder(kind, w)
                for w in sorted(orphaned_ids)
                if _parse_write_number(w) <= up_to
            ]
        return orphaned_folders

    def take_back(self) -> None:
        """Roll back this instance's writes: delete its commits, latest first, then its folders."""
        while (latest := self.latest()) and max(latest.writes) in self._own_writes:
            self._commit_file(latest.number).delete()
        self._delete_own_folders(except_for=set(latest.writes if latest else ()))

    def _delete_own_folders(self, except_for: set[str]) -> None:
        for write_id in self._own_writes - except_for:
            for kind in (_ROWS, _WITHDRAWN):
                SharedPath(self.spark, self._folder(kind, write_id)).delete()

    def _withdrawals(self, commit: Commit) -> DataFrame | None:
        write_ids = [
            write_id for write_id, n_tombstones in commit.writes.items() if n_tombstones
        ]
        return (
            self._read_folders(_WITHDRAWN, write_ids, commit.withdrawn_schema)
            if write_ids
            else None
        )

    def _read_rows(self, commit: Commit, write_ids: list[str]) -> DataFrame:
        df = self._read_folders(_ROWS, write_ids, commit.schema)
        # Hive-style paths encode empty strings as null. Partition values are never null here.
        string_columns = [
            name
            for name in commit.partition_by
            if df.schema[name].dataType == StringType()
        ]
        return df.withColumns(
            {name: F.coalesce(name, F.lit("")) for name in string_columns}
        )

    def _read_folders(
        self, kind: str, write_ids: list[str], schema_json: dict
    ) -> DataFrame:
        schema = StructType.fromJson(schema_json).add(_WRITE_ID, StringType())
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{kind}"
        )
        return reader.parquet(
            *(self._folder(kind, write_id) for write_id in write_ids)
        ).select(schema.names)

    def _folder(self, kind: str, write_id: str) -> str:
        return f"{self.path}/{kind}/{_WRITE_ID}={write_id}"

    def _commit_file(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/commits/{number:010d}.json")

    def _publish(self, commit: Commit) -> Commit:
        self._commit_file(commit.number).create(json.dumps(asdict(commit), indent=1))
        return commit


def _tombstone_key_columns(tombstones: DataFrame, df: DataFrame) -> list[str]:
    return [
        column
        for column in tombstones.columns
        if column in df.columns and column != _WRITE_ID
    ]


def _tombstone_join_conditions(tombstones: DataFrame, df: DataFrame) -> list[Column]:
    """Return join conditions that match a row to later tombstones with the same key."""
    return [
        *(df[c] == tombstones[c] for c in _tombstone_key_columns(tombstones, df)),
        df[_WRITE_ID] < tombstones[_WRITE_ID],
    ]


def _apply_tombstones(df: DataFrame, tombstones: DataFrame) -> DataFrame:
    conditions = _tombstone_join_conditions(tombstones, df)
    if START in tombstones.columns:
        conditions.append(df["date"].between(tombstones[START], tombstones[END]))
    return df.join(tombstones, conditions, "left_anti").drop(_WRITE_ID)


def _get_live_day_sets(
    df: DataFrame, tombstones: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` with bitmasks of the days that no interval tombstone deletes.

    ``columns`` must include the partition columns. Rows are aggregated into bitmasks before the
    shuffle. Consecutive days in a file share the same offset between date and row index, while a
    duplicate day has a different offset, so every row maps to its own bit.
    """
    columns = [
        *dict.fromkeys([*columns, *_tombstone_key_columns(tombstones, df)]),
        _WRITE_ID,
    ]
    run_keys = {
        "_file": F.col("_metadata.file_name"),
        "_run": F.unix_date("date") - F.col("_metadata.row_index"),
        BLOCK: day_sets.block_of("date"),
    }
    grouped = df.groupBy(
        *columns, *(expr.alias(name) for name, expr in run_keys.items())
    )
    day_masks = grouped.agg(F.bit_or(day_sets.day_bitmask("date")).alias(DAYS))
    deleted_mask = F.bit_or(day_sets.day_range_bitmask(F.col(START), F.col(END)))
    return (
        day_masks.join(
            tombstones.hint("merge"),
            _tombstone_join_conditions(tombstones, day_masks),
            "left",
        )
        .groupBy(*(day_masks[column] for column in day_masks.columns))
        .agg(deleted_mask.alias("_withdrawn"))
        .select(
            *columns,
            BLOCK,
            day_sets.subtract_days(F.col(DAYS), F.col("_withdrawn")).alias(DAYS),
        )
        .filter(F.col(DAYS) != 0)
    )


def _parse_write_number(write_id: str) -> int:
    return int(write_id.partition("-")[0])

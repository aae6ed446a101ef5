"""Lag, lead and timeline operators for bitemporal rows.

A row's system-time range runs from ``known_from`` (inclusive) to ``superseded_on`` (exclusive),
where null means unbounded. Each operator returns what its non-bitemporal counterpart would return
as of each day, as rows with such a range. Rows are not exploded per day: a sweep-line algorithm
visits only the days on which rows are added or removed, and inspects only their neighbours.

To handle skew, each operator sweeps twice so that no task gets all rows of a key. The first pass
runs per chunk. The second runs per key, on only the results needed to combine its chunks. Only
integer-encoded dates, ranks and value codes are passed to Python.
"""

import sys
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Sequence
from heapq import heappop, heappush
from itertools import islice, pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.values import to_sort_keys
from daybook.operators.chunks import CHUNK, Ordering, with_chunk
from daybook.operators.intervals import END, START, filter_non_empty
from daybook.operators.versions import get_latest_rows
from daybook.session import checkpointed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYSTEM_TIME_COLUMNS = KNOWN_FROM, SUPERSEDED_ON = "known_from", "superseded_on"

# Sentinel day numbers for the unbounded ends of a system-time range.
_EVER, _NEVER = -(2**31), 2**31 - 1


def with_system_time(
    reports: DataFrame, keys: Sequence[str], rank_column: str
) -> DataFrame:
    """Return the reports that were current at some point, with the day each was superseded.

    Among a key's reports known on a given day, the one with the highest ``rank_column`` is current
    (nulls rank lowest). Deduplicating to one report per key and day first bounds the window size.
    """
    window = Window.partitionBy(*to_sort_keys(keys)).orderBy(KNOWN_FROM)
    return (
        get_latest_rows(reports, [KNOWN_FROM, *keys], [rank_column])
        .withColumn("_highest", F.max(rank_column).over(window))
        .filter(F.col(rank_column).eqNullSafe(F.col("_highest")))
        .select(*reports.columns, F.lead(KNOWN_FROM).over(window).alias(SUPERSEDED_ON))
    )


def with_bitemporal_lag(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Add the preceding row as ``previous``, splitting system-time ranges wherever it changes."""
    pairs = _find_adjacent_pairs(rows, ordering).filter(F.isnotnull("right"))
    return pairs.select(
        *ordering.keys, "right.*", *SYSTEM_TIME_COLUMNS, F.col("left").alias("previous")
    )


def with_bitemporal_lead(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Add the following row as ``next``, splitting system-time ranges wherever it changes."""
    pairs = _find_adjacent_pairs(rows, ordering).filter(F.isnotnull("left"))
    return pairs.select(
        *ordering.keys, "left.*", *SYSTEM_TIME_COLUMNS, F.col("right").alias("next")
    )


def merge_bitemporal_runs(
    intervals: DataFrame, ordering: Ordering, value_column: str
) -> DataFrame:
    """Return each key's maximal runs of days with one value, with maximal system-time ranges.

    Overlaps between current intervals are resolved by the highest counter in ``ordering``.
    """
    chunked = with_chunk(filter_non_empty(intervals), ordering)
    chunk_runs = _merge_runs_per_group(
        chunked, ordering.chunk_keys, ordering.by[0], value_column
    )
    return _merge_runs_per_group(chunk_runs, ordering.keys, CHUNK, value_column)


def _find_adjacent_pairs(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Return ``left`` and ``right`` row pairs with the system-time range in which they were adjacent.

    ``left`` is null before a key's first row, and ``right`` is null after its last.
    """

    def collect_items(
        df: DataFrame, group: Sequence[str], position: Column, row: Column
    ) -> DataFrame:
        item = F.struct(
            position.alias("position"), *SYSTEM_TIME_COLUMNS, row.alias("row")
        )
        return df.groupBy(*group).agg(F.sort_array(F.collect_list(item)).alias("items"))

    def pair_items(packed: DataFrame, group: Sequence[str]) -> DataFrame:
        def decode_pair(left_index: Column, right_index: Column) -> list[Column]:
            return [
                F.get("items", left_index).alias("left"),
                F.get("items", right_index).alias("right"),
            ]

        return _swept(
            packed,
            group,
            _sweep_adjacent_pairs,
            lambda item: [],
            lambda fields: decode_pair(*fields[:2]),
        )

    payload = F.struct(
        [
            c
            for c in rows.columns
            if c not in (*ordering.chunk_keys, *SYSTEM_TIME_COLUMNS)
        ]
    )
    chunks = collect_items(
        with_chunk(rows, ordering), ordering.chunk_keys, ordering.position(), payload
    )
    chunk_pairs = checkpointed(pair_items(chunks, ordering.chunk_keys))
    is_first = F.isnull("left")
    is_last = F.isnull("right")
    boundary_position = F.struct(CHUNK, is_last.alias("is_last"))
    boundary_row = F.coalesce("left.row", "right.row")
    boundary_pairs = pair_items(
        collect_items(
            chunk_pairs.filter(is_first | is_last),
            ordering.keys,
            boundary_position,
            boundary_row,
        ),
        ordering.keys,
    )

    output_columns = [
        *ordering.keys,
        "left.row AS left",
        "right.row AS right",
        *SYSTEM_TIME_COLUMNS,
    ]
    interior_pairs = chunk_pairs.filter(~is_first & ~is_last).selectExpr(output_columns)
    return interior_pairs.union(
        boundary_pairs.filter(is_first | F.col("left.position.is_last")).selectExpr(
            output_columns
        )
    )


def _merge_runs_per_group(
    intervals: DataFrame, group: Sequence[str], rank_column: str, value_column: str
) -> DataFrame:
    def encode_interval(item: Column) -> list[Column]:
        value_code = F.array_position("values", item["value"])
        return [
            F.unix_date(item[START]),
            F.unix_date(item[END]),
            item[rank_column],
            value_code,
        ]

    def decode_run(fields: list[Column]) -> list[Column]:
        dates = (
            F.date_from_unix_date(day).alias(name)
            for day, name in zip(fields, (START, END))
        )
        return [
            F.element_at("values", fields[2])[value_column].alias(value_column),
            *dates,
        ]

    value_struct = F.struct(value_column).alias("value")
    packed = intervals.groupBy(*group).agg(
        F.collect_list(
            F.struct(*SYSTEM_TIME_COLUMNS, START, END, rank_column, value_struct)
        ).alias("items"),
        F.collect_set(value_struct).alias("values"),
    )
    return _swept(packed, group, _sweep_runs, encode_interval, decode_run)


def _swept(
    packed: DataFrame,
    group: Sequence[str],
    sweep: Callable[[list[list[int]]], list[tuple]],
    numbers_of: Callable[[Column], list[Column]],
    columns_of: Callable[[list[Column]], list[Column]],
) -> DataFrame:
    """Run ``sweep`` over each group's ``items`` and return one row per result.

    Items and results are encoded as two system-time bounds followed by up to four integers.
    ``numbers_of`` encodes those integers for an item, and ``columns_of`` decodes them for a result.
    """

    @F.arrow_udf("array<array<int>>")
    def sweep_groups(groups: pa.Array) -> pa.Array:
        items = groups.flatten()
        rows = iter(items.flatten().to_numpy().reshape(len(items) or 1, -1))
        rows_by_group = (
            islice(rows, length) for length in groups.value_lengths().to_pylist()
        )
        results = (
            sweep([row.tolist() for row in group_rows]) for group_rows in rows_by_group
        )
        return pa.array(results, pa.list_(pa.list_(pa.int32())), size=len(groups))

    def encode_item(item: Column) -> Column:
        days = (
            F.coalesce(F.unix_date(item[name]), F.lit(sentinel))
            for name, sentinel in sentinels.items()
        )
        return F.array(*days, *numbers_of(item)).cast("array<long>")

    def decode_result(result: Column) -> Column:
        dates = (
            F.date_from_unix_date(
                F.when(result[index] != sentinel, result[index])
            ).alias(name)
            for index, (name, sentinel) in enumerate(sentinels.items())
        )
        return F.struct(*columns_of([result[index] for index in range(2, 6)]), *dates)

    sentinels = {KNOWN_FROM: _EVER, SUPERSEDED_ON: _NEVER}
    results = packed.withColumn(
        "facts", sweep_groups(F.transform("items", encode_item))
    )
    return results.select(*group, F.inline_outer(F.transform("facts", decode_result)))


class _SlotHistory:
    """Track each slot's current value and record the date ranges of the values it replaced."""

    def __init__(self) -> None:
        self.ended: list[tuple] = []
        self._held: dict[int, tuple[tuple | None, int]] = {}

    def put(self, slot: int, value: tuple | None, day: int) -> None:
        previous, since = self._held.get(slot, (None, day))
        if value != previous:
            self._held[slot] = value, day
            if previous:
                self.ended.append((since, day, *previous))


def _group_changes_by_day(
    rows: list[list[int]],
) -> list[tuple[int, tuple[list[int], list[int]]]]:
    """Return the removed and added row indices for each day. Every row is eventually removed."""
    changes = defaultdict(lambda: ([], []))
    for row_index, (known_from, superseded_on, *_) in enumerate(rows):
        changes[superseded_on][0].append(row_index)
        changes[known_from][1].append(row_index)
    return sorted(changes.items())


def _sweep_adjacent_pairs(rows: list[list[int]]) -> list[tuple]:
    """Return the index pairs of sorted rows that were ever adjacent, including the end sentinels."""
    active, history = [-1, len(rows)], _SlotHistory()
    for day, (removed, added) in _group_changes_by_day(rows):
        for row_index in removed:
            del active[bisect_left(active, row_index)]
            history.put(row_index, None, day)
        for row_index in added:
            insort(active, row_index)
        for row_index in removed + added:
            position = bisect_left(active, row_index)
            for pair in pairwise(active[position - 1 : position + 2]):
                history.put(pair[0], pair if len(active) > 2 else None, day)
    return history.ended


def _sweep_runs(rows: list[list[int]]) -> list[tuple]:
    """Return the start, end and value of every run, given rows with a start, end, rank and value.

    The rows' bounds split time into segments. Each segment takes the value of its highest-ranked
    active row, or 0 if there is none.
    """
    breakpoints = sorted(
        {day for _, _, start, end, *_ in rows for day in (start, end + 1)}
    )
    heaps = [[] for _ in breakpoints]
    segment_values = [0] * len(breakpoints)
    run_boundaries = []
    history = _SlotHistory()
    for day, (removed, added) in _group_changes_by_day(rows):
        affected_segments, dirty_segments = set(), set()
        for _, superseded_on, start, end, rank, value in map(
            rows.__getitem__, removed + added
        ):
            affected_segments.update(
                segments := range(
                    bisect_left(breakpoints, start), bisect_right(breakpoints, end)
                )
            )
            for segment in segments if superseded_on > day else ():
                heappush(heaps[segment], (-rank, superseded_on, value))
        for segment in affected_segments:
            while (heap := heaps[segment]) and heap[0][1] <= day:
                heappop(heap)
            if segment_values[segment] != (value := heap[0][2] if heap else 0):
                segment_values[segment] = value
                dirty_segments |= {segment, segment + 1}
        for segment in dirty_segments:
            is_boundary = segment_values[segment] != segment_values[segment - 1]
            run_boundaries[
                bisect_left(run_boundaries, segment) : bisect_right(
                    run_boundaries, segment
                )
            ] = [segment] * is_boundary
        previous_boundaries = {
            run_boundaries[position - 1]
            for segment in dirty_segments
            if (position := bisect_left(run_boundaries, segment))
        }
        for segment in dirty_segments | previous_boundaries:
            run = None
            if segment_values[segment] not in (0, segment_values[segment - 1]):
                run = (
                    breakpoints[segment],
                    breakpoints[run_boundaries[bisect_right(run_boundaries, segment)]]
                    - 1,
                    segment_values[segment],
                )
            history.put(segment, run, day)
    return history.ended

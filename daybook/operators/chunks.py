"""Skew-tolerant window operations for logs in which one key may hold a large share of all rows.

A window partitioned by key sends all of a key's rows to one task. This module instead splits each
key's rows into chunks of consecutive positions and partitions by key and chunk. To look across a
chunk boundary, each chunk gets a boundary row: a copy of the next chunk's first row. Only these
boundary rows are partitioned by key alone.

A key with a typical history fits in chunk 0 and needs no boundary rows. In a log ordered by a
counter, finding them is therefore a pushed-down filter on high values, and the log is shuffled once.

Duplicate rows count once. Results keep the ``CHUNK`` column so that downstream steps can reuse the
same chunking.

A whole chunk is only held in memory if its rows are narrow. Rows with free text go through a sort,
which can spill to disk.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from daybook.config import ROWS_PER_CHUNK, VERSIONS_PER_CHUNK, get_setting
from daybook.functions.values import is_distinct_from, div, to_sort_keys
from daybook.session import broadcast_if_small, checkpointed, has_fixed_width

CHUNK = "_chunk"
_IS_BOUNDARY_ROW = "_guest"
# A row that appears three times in a sample of this fraction has tens of thousands of duplicates.
_PROBE_SAMPLE_FRACTION = 1e-4


@dataclass(frozen=True)
class Ordering:
    """The key columns that identify an entity and the columns that order its rows.

    The first order column is a 1-based counter or a timestamp. It and the keys are never null. Rows
    that match on all key and order columns must be exact duplicates. ``codes`` lists the string
    columns whose values are always short. All other string columns are treated as free text.
    """

    keys: Sequence[str]
    by: Sequence[str]
    codes: Collection[str] = ()

    @property
    def chunk_keys(self) -> list[str]:
        return [*to_sort_keys(self.keys), CHUNK]

    def position(self) -> Column:
        return F.col(self.by[0]) if len(self.by) == 1 else F.struct(*self.by)

    def within_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.chunk_keys).orderBy(*self.by)

    def across_chunks(self) -> WindowSpec:
        return Window.partitionBy(*to_sort_keys(self.keys)).orderBy(CHUNK)


def with_chunk(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Add the ``CHUNK`` column if it is not already present."""
    return _assign_chunks(rows, ordering)[0]


def with_next(rows: DataFrame, ordering: Ordering, columns: Sequence[str]) -> DataFrame:
    """Add ``next``, a struct with ``columns`` from the key's next row, or null on its last row."""
    if _has_bounded_chunks(rows, ordering):
        field_list = ", ".join(f"_rows.`{column}`" for column in columns)
        shifted_expr = f"slice(arrays_zip({field_list}), 2, size(_rows))"
        paired = _with_neighbour_from_array(
            _with_boundary_rows(rows, ordering, columns), ordering, "next", shifted_expr
        )
    else:
        padded = _with_boundary_rows(
            _drop_skewed_duplicates(rows, ordering), ordering, columns
        )
        paired = _with_neighbour_from_window(padded, ordering, "next", F.lead, columns)
    return paired.filter(f"{_IS_BOUNDARY_ROW} IS NULL").drop(_IS_BOUNDARY_ROW)


def with_previous(
    rows: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct with ``columns`` from the key's prior row, or null on its first."""
    if _has_bounded_chunks(rows, ordering):
        padded = _with_boundary_rows(rows, ordering, rows.columns).drop(
            _IS_BOUNDARY_ROW
        )
        shifted_expr = "concat(array(NULL), slice(_rows, 1, size(_rows) - 1))"
        paired = _with_neighbour_from_array(padded, ordering, "previous", shifted_expr)
    else:
        padded = _with_boundary_rows(
            _drop_skewed_duplicates(rows, ordering), ordering, rows.columns
        )
        paired = _with_neighbour_from_window(
            padded.drop(_IS_BOUNDARY_ROW), ordering, "previous", F.lag, columns
        )
    # For a later chunk's first row, keep the boundary copy: only that one sees its predecessor.
    return paired.filter(f"previous IS NOT NULL OR {CHUNK} = 0")


def with_last_known(
    rows: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add ``last_known``, a struct with each column's latest non-null value (forward fill)."""
    rows = with_chunk(rows, ordering)
    position = ordering.position()
    chunk_last_values = rows.groupBy(*ordering.chunk_keys).agg(
        *(F.max_by(c, F.when(F.isnotnull(c), position)).alias(c) for c in columns)
    )
    preceding_chunks = ordering.across_chunks().rowsBetween(
        Window.unboundedPreceding, -1
    )
    # These boundary rows have a null position, so they sort first within their chunk.
    boundary_rows = chunk_last_values.withColumns(
        {c: F.last(c, ignorenulls=True).over(preceding_chunks) for c in columns}
    )
    padded = _union_boundary_rows(rows, boundary_rows.filter(f"{CHUNK} > 0"))
    if _has_bounded_chunks(padded, ordering):
        padded = pack_chunks(padded, ordering).select(
            *ordering.chunk_keys, F.inline("_rows")
        )
    else:
        padded = padded.distinct()
    running_window = ordering.within_chunk().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_known = F.struct(
        *(F.last(c, ignorenulls=True).over(running_window).alias(c) for c in columns)
    )
    return (
        padded.withColumn("last_known", last_known)
        .filter(f"{_IS_BOUNDARY_ROW} IS NULL")
        .drop(_IS_BOUNDARY_ROW)
    )


def with_key_minimum(
    rows: DataFrame, ordering: Ordering, output_column: str, value: Column
) -> DataFrame:
    """Add each key's minimum non-null ``value`` to all its rows, aggregating and joining per chunk."""
    rows = with_chunk(rows, ordering)
    minima = (
        rows.groupBy(*ordering.chunk_keys)
        .agg(F.min(value).alias(output_column))
        .withColumn(
            output_column,
            F.min(output_column).over(Window.partitionBy(*to_sort_keys(ordering.keys))),
        )
        .filter(F.isnotnull(output_column))
    )
    return rows.join(minima, ordering.chunk_keys, "left")


def replicate_per_chunk(df: DataFrame, log: DataFrame, ordering: Ordering) -> DataFrame:
    """Replicate each row of ``df`` for every chunk that its key has in ``log``.

    A join on ``ordering.chunk_keys`` can then reuse the log's existing partitioning.
    """
    log, is_later_chunk = _assign_chunks(log, ordering)
    chunks = log.filter(is_later_chunk).selectExpr(
        *ordering.keys, f"explode(array(0, {CHUNK})) {CHUNK}"
    )
    return df.join(chunks.distinct(), list(ordering.keys), "left").fillna({CHUNK: 0})


def pack_chunks(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Collect each bounded chunk into one row with a sorted array of its distinct ``_rows``.

    This deduplicates and groups the chunk in one shuffle, whereas a window would need two.
    """
    value_columns = [
        c for c in rows.columns if c not in (*ordering.chunk_keys, *ordering.by)
    ]
    return (
        rows.withColumn("_row", F.struct(*ordering.by, *value_columns))
        .groupBy(*ordering.chunk_keys)
        .agg(F.sort_array(F.collect_set("_row")).alias("_rows"))
    )


def _is_ordered_by_counter(rows: DataFrame, ordering: Ordering) -> bool:
    return isinstance(rows.schema[ordering.by[0]].dataType, IntegralType)


def _has_bounded_chunks(rows: DataFrame, ordering: Ordering) -> bool:
    """Check whether chunk size in bytes is bounded: rows are narrow and ordered only by a counter."""
    short_columns = {*ordering.keys, *ordering.codes}
    is_narrow = all(
        field.name in short_columns or has_fixed_width(field) for field in rows.schema
    )
    return (
        is_narrow and len(ordering.by) == 1 and _is_ordered_by_counter(rows, ordering)
    )


def _drop_skewed_duplicates(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Deduplicate before the sort if any row has enough duplicates to skew its task.

    This costs a second shuffle, so sample the key columns first to see if it is needed. The final
    result is the same either way. Rows chunked by time or by an earlier step need no sampling.
    """
    if CHUNK in rows.columns or not _is_ordered_by_counter(rows, ordering):
        return rows
    sampled = rows.select(*ordering.keys, *ordering.by).sample(
        _PROBE_SAMPLE_FRACTION, seed=0
    )
    frequent_rows = (
        sampled.groupBy(sampled.columns)
        .agg(F.count("*").alias("_seen"))
        .filter("_seen >= 3")
    )
    return rows if frequent_rows.isEmpty() else rows.distinct()


def _assign_chunks(rows: DataFrame, ordering: Ordering) -> tuple[DataFrame, Column]:
    """Return the rows with their ``CHUNK`` and the cheapest predicate for rows beyond chunk 0."""
    if CHUNK in rows.columns:
        return rows, F.col(CHUNK) > 0
    if not _is_ordered_by_counter(rows, ordering):
        return _assign_time_chunks(rows, ordering), F.col(CHUNK) > 0
    counter = F.col(ordering.by[0])
    chunk_size = get_setting(rows.sparkSession, VERSIONS_PER_CHUNK)
    # This form lets a filter on later chunks be pushed down to the scan as a filter on the counter.
    chunk = F.when(counter >= chunk_size, div(counter, chunk_size)).otherwise(0)
    return rows.withColumn(CHUNK, chunk), counter >= chunk_size


def _assign_time_chunks(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Find hot keys by counting rows, since timestamps don't reveal history length, and chunk them.

    Their rows are range-partitioned into equal-sized chunks, which splits even a burst of rows that
    share one timestamp.
    """
    keys = list(ordering.keys)
    chunk_size = get_setting(rows.sparkSession, ROWS_PER_CHUNK)
    key_counts = rows.groupBy(keys).agg(F.count("*").alias("_n_rows"))
    hot_keys = checkpointed(key_counts.filter(F.col("_n_rows") > chunk_size))
    unsplit = rows.withColumn(CHUNK, F.lit(0))
    if hot_keys.isEmpty():
        return unsplit
    n_rows = hot_keys.agg(F.sum("_n_rows")).first()[0]
    hot_keys = broadcast_if_small(hot_keys)
    hot_key_rows = rows.join(hot_keys, keys, "left_semi").distinct()
    partitioned = hot_key_rows.repartitionByRange(
        math.ceil(n_rows / chunk_size), *keys, *ordering.by
    )
    chunked = checkpointed(partitioned.withColumn(CHUNK, F.spark_partition_id() + 1))
    return unsplit.join(hot_keys, keys, "left_anti").unionByName(chunked)


def _with_boundary_rows(
    rows: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Pad each chunk with the position and ``columns`` of the first row in the key's next chunk."""
    (rows, is_later_chunk), position = (
        _assign_chunks(rows, ordering),
        ordering.position(),
    )
    copied_columns = [
        c
        for c in dict.fromkeys([*ordering.by, *columns])
        if c not in ordering.chunk_keys
    ]
    boundary_rows = (
        rows.filter(is_later_chunk)
        .groupBy(CHUNK, *to_sort_keys(ordering.keys))
        .agg(*(F.min_by(c, position).alias(c) for c in copied_columns))
        .withColumn(CHUNK, F.lag(CHUNK, default=0).over(ordering.across_chunks()))
    )
    return _union_boundary_rows(rows, boundary_rows)


def _union_boundary_rows(rows: DataFrame, boundary_rows: DataFrame) -> DataFrame:
    return rows.unionByName(
        boundary_rows.withColumn(_IS_BOUNDARY_ROW, F.lit(True)),
        allowMissingColumns=True,
    )


def _with_neighbour_from_array(
    rows: DataFrame, ordering: Ordering, output_column: str, shifted_expr: str
) -> DataFrame:
    """Pair each row of a packed chunk with the element at the same index in ``shifted_expr``."""
    pairs_expr = f"inline(arrays_zip(_rows, {shifted_expr})) AS (_row, {output_column})"
    unpacked = pack_chunks(rows, ordering).selectExpr(*ordering.chunk_keys, pairs_expr)
    return unpacked.selectExpr(*ordering.keys, CHUNK, "_row.*", output_column)


def _with_neighbour_from_window(
    rows: DataFrame,
    ordering: Ordering,
    output_column: str,
    shift: Callable[[Column], Column],
    columns: Sequence[str],
) -> DataFrame:
    """Pair each row with its neighbour, deduplicating by dropping rows paired with their own copy."""
    window = ordering.within_chunk()
    position = ordering.position()
    paired = rows.withColumns(
        {
            output_column: shift(F.struct(*columns)).over(window),
            "_position": shift(position).over(window),
        }
    )
    return paired.filter(is_distinct_from(F.col("_position"), position)).drop(
        "_position"
    )

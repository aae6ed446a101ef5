"""Find the fewest rows to drop from a numbered log so that each key's timestamps never decrease.

Each chunk is first solved independently. No global solution can keep more rows of a chunk than its
local solution does, so if the local solutions agree at every chunk boundary, their union is
optimal. Isolated bad timestamps rarely fall on a boundary, so one pass is usually enough.

Where two solutions conflict, the chunks around the boundary are merged into a segment (the
``stretch`` column) and solved together. This repeats with a growing radius until no conflicts
remain. A segment can be split wherever no earlier timestamp exceeds a later one, and the resulting
parts are solved in parallel.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.chunks import CHUNK, Ordering, pack_chunks, with_chunk
from daybook.operators.rises import (
    find_longest_non_decreasing,
    mark_longest_non_decreasing,
)
from daybook.operators.versions import replace_groups
from daybook.session import broadcast_if_small, checkpointed

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TIMESTAMP_TYPE = pa.timestamp("us")
_DROPPED_ROW_TYPE = pa.struct(
    {
        "number": pa.int64(),
        "time": _TIMESTAMP_TYPE,
        "earliest": _TIMESTAMP_TYPE,
        "latest": _TIMESTAMP_TYPE,
    }
)
_SOLUTION_TYPE = pa.struct(
    {
        "first": _TIMESTAMP_TYPE,
        "last": _TIMESTAMP_TYPE,
        "dropped": pa.list_(_DROPPED_ROW_TYPE),
    }
)
_SOLUTION_DDL = """struct<first: timestamp_ntz, last: timestamp_ntz, dropped: array<struct<
    number: bigint, time: timestamp_ntz, earliest: timestamp_ntz, latest: timestamp_ntz>>>"""


def find_out_of_order_rows(
    log_df: DataFrame, ordering: Ordering, time_col: str
) -> DataFrame:
    """Return the rows to drop, with the adjacent kept timestamps as ``earliest`` and ``latest``.

    Ties between equally large sets of kept rows go to the one with the lower sequence number at
    the first difference. ``time_col`` must be a ``timestamp_ntz`` column. Rows where it is null
    are ignored.
    """
    (sequence_col,) = ordering.by
    df = with_chunk(log_df.filter(F.isnotnull(time_col)), ordering).select(
        *ordering.chunk_keys,
        F.col(sequence_col).cast("long").alias("number"),
        F.col(time_col).alias("time"),
    )
    ordering = Ordering(ordering.keys, ["number"])
    solutions_df = _solve_chunks(df, ordering).withColumn("stretch", F.col(CHUNK))
    solutions_df = _flag_boundary_conflicts(solutions_df, ordering)
    radius = 0
    while not solutions_df.filter("misfit").isEmpty():
        segments_df = broadcast_if_small(
            _merge_conflicting_segments(solutions_df, ordering, radius)
        )
        recomputed_df = _solve_merged_segments(df, segments_df, ordering)
        solutions_df = replace_groups(
            solutions_df.select(recomputed_df.columns),
            segments_df,
            recomputed_df,
            ordering.chunk_keys,
        )
        solutions_df = _flag_boundary_conflicts(solutions_df, ordering)
        radius = 4 * radius + 3

    reverse_window = Window.partitionBy(*ordering.keys).orderBy(F.desc(CHUNK))
    next_kept_time = F.min("first").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        solutions_df.withColumn("after", next_kept_time)
        .select(*ordering.keys, "before", "after", F.inline("dropped"))
        .select(
            *ordering.keys,
            F.col("number").alias(sequence_col),
            F.col("time").alias(time_col),
            F.coalesce("earliest", "before").alias("earliest"),
            F.coalesce("latest", "after").alias("latest"),
        )
    )


def _flag_boundary_conflicts(solutions_df: DataFrame, ordering: Ordering) -> DataFrame:
    """Flag each segment that starts before the previous kept timestamp.

    The ``misfit`` flag is set on the chunk whose ID is also the segment ID.
    """
    chunk_window = ordering.across_chunks()
    prev_kept_time = F.max("last").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_start = F.min("first").over(Window.partitionBy(*ordering.keys, "stretch"))
    has_conflict = (F.col("stretch") == F.col(CHUNK)) & (
        segment_start < F.col("before")
    )
    return checkpointed(
        solutions_df.withColumn("before", prev_kept_time).withColumn(
            "misfit", has_conflict
        )
    )


def _merge_conflicting_segments(
    solutions_df: DataFrame, ordering: Ordering, radius: int
) -> DataFrame:
    """Remove the segment boundaries within ``radius`` chunks of a conflict.

    Returns the chunks to recompute, with their new segment IDs.
    """
    chunk_window = ordering.across_chunks()
    is_near_conflict = (
        F.bool_or("misfit")
        .over(chunk_window.rowsBetween(-radius, radius))
        .eqNullSafe(True)
    )
    is_boundary = (F.col("stretch") == F.col(CHUNK)) & ~F.col("is_near")
    segment_window = Window.partitionBy(*ordering.keys, "stretch")
    return (
        solutions_df.withColumn("is_near", is_near_conflict)
        .withColumn(
            "stretch",
            F.max(F.when(is_boundary, F.col(CHUNK)).otherwise(0)).over(chunk_window),
        )
        .withColumn("has_grown", F.bool_or("is_near").over(segment_window))
        .filter("has_grown")
        .select(*ordering.chunk_keys, "stretch")
    )


def _solve_merged_segments(
    df: DataFrame, segments_df: DataFrame, ordering: Ordering
) -> DataFrame:
    df = checkpointed(df.join(segments_df, ordering.chunk_keys).distinct())
    parts_df = checkpointed(_split_segments(df, ordering))
    kept_df = find_longest_non_decreasing(
        parts_df, [*ordering.keys, "part"], "number", "time"
    ).drop("part")
    flagged_df = df.join(
        kept_df.withColumn("is_kept", F.lit(True)), kept_df.columns, "left"
    )
    return _solve_chunks(flagged_df.drop("stretch"), ordering).join(
        segments_df, ordering.chunk_keys
    )


def _split_segments(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Split segments where no earlier timestamp exceeds a later one, at most once per chunk.

    Non-decreasing subsequences on either side of such a split can always be concatenated, so the
    parts are independent. Each ``part`` is identified by its first sequence number.
    """

    def over_preceding_rows(
        agg_expr: Column, partition_cols: list[str], sort_order: Column
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_order)
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))

    segment_keys = [*ordering.keys, "stretch"]
    chunk_keys = ordering.chunk_keys
    chunk_bounds_df = df.groupBy(*segment_keys, CHUNK).agg(
        F.min("time").alias("low"), F.max("time").alias("high")
    )
    outer_bounds_df = chunk_bounds_df.select(
        *chunk_keys,
        over_preceding_rows(F.max("high"), segment_keys, F.asc(CHUNK)).alias("high"),
        over_preceding_rows(F.min("low"), segment_keys, F.desc(CHUNK)).alias("low"),
    )
    prefix_max = F.greatest(
        "high", over_preceding_rows(F.max("time"), chunk_keys, F.asc("number"))
    )
    suffix_min = F.least(
        "low", "time", over_preceding_rows(F.min("time"), chunk_keys, F.desc("number"))
    )
    split_points_df = (
        df.join(outer_bounds_df, chunk_keys)
        .withColumn("is_cut", F.coalesce(prefix_max <= suffix_min, F.lit(True)))
        .groupBy(*segment_keys, CHUNK)
        .agg(F.min(F.when(F.col("is_cut"), F.col("number"))).alias("cut"))
        .select(
            *chunk_keys,
            "cut",
            over_preceding_rows(F.max("cut"), segment_keys, F.asc(CHUNK)).alias(
                "last_cut"
            ),
        )
    )
    part_id = F.when(F.col("number") >= F.col("cut"), F.col("cut")).otherwise(
        F.col("last_cut")
    )
    return df.join(split_points_df, chunk_keys).select(
        *ordering.keys, part_id.alias("part"), "number", "time"
    )


def _solve_chunks(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Return each chunk's ``first`` and ``last`` kept timestamps and its ``dropped`` rows.

    The ``is_kept`` column, if present, decides which rows are kept. Otherwise each chunk is
    solved independently. Only chunks with rows to drop are serialised to Python.
    """

    @F.arrow_udf(_SOLUTION_DDL)
    def summarise_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [_summarise_chunk(c.values) if c.is_valid else None for c in chunks],
            _SOLUTION_TYPE,
        )

    timestamps = F.col("_rows.time")
    if "is_kept" in df.columns:
        has_dropped_rows = F.exists("_rows.is_kept", F.isnull)
    else:
        has_dropped_rows = timestamps != F.sort_array(timestamps)
    keeps_all_rows = F.col("solution").isNull()
    return (
        pack_chunks(df, ordering)
        .withColumn(
            "solution", summarise_chunks(F.when(has_dropped_rows, F.col("_rows")))
        )
        .select(
            *ordering.chunk_keys,
            F.when(keeps_all_rows, F.array_min(timestamps))
            .otherwise(F.col("solution.first"))
            .alias("first"),
            F.when(keeps_all_rows, F.array_max(timestamps))
            .otherwise(F.col("solution.last"))
            .alias("last"),
            "solution.dropped",
        )
    )


def _summarise_chunk(chunk: pa.StructArray) -> dict:
    timestamps = chunk.field("time").cast(pa.int64()).to_pylist()
    has_keep_flags = "is_kept" in chunk.type.names
    keep_mask = (
        chunk.field("is_kept").to_pylist()
        if has_keep_flags
        else mark_longest_non_decreasing(timestamps)
    )
    kept_times = [
        None,
        *(timestamp for timestamp, is_kept in zip(timestamps, keep_mask) if is_kept),
        None,
    ]
    dropped_rows, n_kept = [], 0
    for sequence_number, timestamp, is_kept in zip(
        chunk.field("number").to_pylist(), timestamps, keep_mask
    ):
        if is_kept:
            n_kept += 1
        else:
            dropped_rows.append(
                (sequence_number, timestamp, kept_times[n_kept], kept_times[n_kept + 1])
            )
    return {"first": kept_times[1], "last": kept_times[-2], "dropped": dropped_rows}

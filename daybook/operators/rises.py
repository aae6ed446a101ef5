"""Longest non-decreasing subsequence (LNDS) algorithms.

Ties in length go to the subsequence with the lower position at the first difference.

Patience sorting gives the length of the LNDS ending at each row. To handle groups too large for one
task, it runs on a grid that range-partitions positions into slabs and values into bands. A cell
depends only on its band's pile tops from the previous slab and on the positions at which lower
bands added a pile. Cells on the same diagonal are therefore independent, and each diagonal is
solved in parallel as one wavefront.
"""

import heapq
import math
import sys
from bisect import bisect_right
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.config import ROWS_PER_CELL, get_setting
from daybook.session import broadcast_if_small, checkpointed, resolve_output_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INT64_LIST_TYPE = pa.list_(pa.int64())
_CELL_OUTPUT_FIELDS = {
    "slab": pa.int64(),
    "band": pa.int64(),
    "n_below": pa.int64(),
    "tops": _INT64_LIST_TYPE,
    "gains": _INT64_LIST_TYPE,
    "positions": _INT64_LIST_TYPE,
    "lengths": _INT64_LIST_TYPE,
}


def mark_longest_non_decreasing(values: Sequence[int]) -> list[bool]:
    """Return a boolean mask that selects the LNDS of a small in-memory sequence."""
    reverse_lengths, _ = _patience_sort(
        enumerate(-value for value in reversed(values)), tops=[]
    )
    mask, remaining = [], max(reverse_lengths)
    for length_from_here in reversed(reverse_lengths):
        mask.append(length_from_here == remaining)
        remaining -= mask[-1]
    return mask


def find_longest_non_decreasing(
    rows: DataFrame, keys: Sequence[str], position: str, value: str
) -> DataFrame:
    """Return the keys and positions of each group's LNDS, for groups of any size.

    Positions must be distinct longs, and values must be longs or timestamps. ``rows`` must not be
    empty, and should be checkpointed because it is read several times.
    """
    cells_df = _cells(rows, keys, position, value)
    sweep_keys = [*keys, "direction"]
    ddl_fields = [
        f"{name} {dtype}" for name, dtype in cells_df.select(sweep_keys).dtypes
    ]
    ddl_fields += [
        f"{n} {'array<long>' if t == _INT64_LIST_TYPE else 'long'}"
        for n, t in _CELL_OUTPUT_FIELDS.items()
    ]

    def solve_group(cell: pa.Table) -> pa.Table:
        key_table = cell.select(sweep_keys).slice(0, 1)
        schema = pa.schema([*key_table.schema, *_CELL_OUTPUT_FIELDS.items()])
        return pa.Table.from_pylist(
            [key_table.to_pylist()[0] | row for row in _solve_cell(cell)], schema
        )

    spark = rows.sparkSession
    schema = ", ".join(ddl_fields)
    output_dir = resolve_output_folder(spark)
    reader = spark.read.schema(schema)
    boundary_state_df = spark.createDataFrame([], schema).limit(0)
    for wave in range(cells_df.agg(F.max("wave")).first()[0] + 1):
        wave_df = cells_df.filter(F.col("wave") == wave).unionByName(
            boundary_state_df, allowMissingColumns=True
        )
        solved_df = wave_df.groupBy(*sweep_keys, "slab", "band").applyInArrow(
            solve_group, schema
        )
        solved_df.write.parquet(f"{output_dir}/wave={wave}")
        boundary_state_df = reader.parquet(f"{output_dir}/wave={wave}").filter(
            "lengths IS NULL"
        )

    # A row belongs to some LNDS if the sum of its forward and backward lengths is maximal. Taking
    # the earliest such row for each forward length gives the LNDS that wins the tie-break.
    forward_length = F.max(F.when(F.col("direction") == 1, F.col("length")))
    return (
        reader.parquet(output_dir)
        .select(
            *sweep_keys,
            F.inline(F.arrays_zip("positions", "lengths")).alias(position, "length"),
        )
        .groupBy(*keys, position)
        .agg(forward_length.alias("place"), F.sum("length").alias("through"))
        .groupBy("place", *keys)
        .agg(F.min_by(position, F.struct(-F.col("through"), position)).alias(position))
        .drop("place")
    )


def _cells(
    rows: DataFrame, keys: Sequence[str], position: str, value: str
) -> DataFrame:
    """Return one row per grid cell and ``direction``, with its sorted ``points`` and ``wave``."""
    n_partitions = math.ceil(
        rows.count() / get_setting(rows.sparkSession, ROWS_PER_CELL)
    )
    point = F.struct(F.col(position).alias("position"), F.col(value).alias("value"))
    grid_df = checkpointed(
        rows.repartitionByRange(n_partitions, *keys, position)
        .withColumn("slab", F.spark_partition_id())
        .repartitionByRange(n_partitions, *keys, value, position)
        .withColumn("band", F.spark_partition_id())
        .groupBy(*keys, "slab", "band")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
    )
    bidirectional_df = grid_df.withColumn(
        "direction", F.explode(F.lit([1, -1]))
    ).withColumns({axis: F.col(axis) * F.col("direction") for axis in ("slab", "band")})
    diagonal = F.col("slab") + F.col("band")
    min_diagonals_df = bidirectional_df.groupBy(*keys, "direction").agg(
        F.min(diagonal).alias("corner")
    )
    joined_df = bidirectional_df.join(
        broadcast_if_small(min_diagonals_df), [*keys, "direction"]
    )
    return joined_df.withColumn("wave", diagonal - F.col("corner"))


def _solve_cell(cell: pa.Table) -> list[dict]:
    """Return the LNDS length at each point, plus the boundary state for the next slab and band."""
    direction, slab, band = (
        cell[name][0].as_py() for name in ("direction", "slab", "band")
    )
    points, tops, incoming_pile_positions = (
        cell[n].combine_chunks().flatten() for n in ("points", "tops", "gains")
    )
    n_piles_below = sum(cell["n_below"].drop_null().to_pylist())
    tops = tops.to_pylist()
    positions = points.field("position").to_pylist()[::direction]
    values = points.field("value").cast(pa.int64()).to_pylist()[::direction]
    events = heapq.merge(
        (
            (position * direction, value * direction)
            for position, value in zip(positions, values)
        ),
        ((position, None) for position in incoming_pile_positions.to_pylist()),
    )
    lengths, new_pile_positions = _patience_sort(events, tops)
    n_transferred = len(incoming_pile_positions)
    results = [
        {
            "positions": positions,
            "lengths": [n_piles_below + length for length in lengths],
        },
        {
            "slab": slab + 1,
            "band": band,
            "n_below": n_piles_below + n_transferred,
            "tops": tops[n_transferred:],
        },
    ]
    if new_pile_positions:
        results.append({"slab": slab, "band": band + 1, "gains": new_pile_positions})
    return results


def _patience_sort(
    events: Iterable[tuple[int, int | None]], tops: list[int]
) -> tuple[list[int], list[int]]:
    """Place each value on the first pile with a greater top, updating ``tops`` in place.

    An event whose value is ``None`` transfers this band's lowest remaining pile to a lower band.
    Returns the 1-based pile number of each value and the positions at which a pile was added.
    """
    lengths = []
    new_pile_positions = []
    n_transferred = 0
    for position, value in events:
        pile_index = (
            n_transferred
            if value is None
            else bisect_right(tops, value, lo=n_transferred)
        )
        if pile_index == len(tops):
            new_pile_positions.append(position)
        tops[pile_index : pile_index + 1] = [value]
        if value is None:
            n_transferred += 1
        else:
            lengths.append(pile_index + 1)
    return lengths, new_pile_positions

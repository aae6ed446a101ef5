"""Split documents into size-balanced shards using histogram sort (Kale and Krishnan, 1993).

Documents are ordered by a hash key, so shard contents are pseudo-random but deterministic.
Splitters are found without shuffling the documents: each pass computes the exact byte count below
a set of probe keys, and the next pass refines the probes wherever a splitter is still too far from
its target. The documents are then shuffled once.
"""

from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.corpus import text_or_empty
from daybook.session import checkpointed

RECORD_OVERHEAD = 16

# The key's high bits hash the text and its low bits hash the id, so identical texts sort together
# but a splitter can still fall between them.
_TEXT_BITS, _ID_BITS = 40, 20
_KEY_BITS = _TEXT_BITS + _ID_BITS
_PROBE_BITS = 10


class _HistogramBin(NamedTuple):
    """The key range between two adjacent probes, with the cumulative bytes at each end."""

    prefix: int
    bytes_before: int
    bytes_through: int
    is_one_text: bool


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    tolerance: float = 0.001,
    runs_per_shard: int = 16
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (position within the shard) to every row of ``docs``.

    ``size`` is the text's UTF-8 byte length plus ``RECORD_OVERHEAD``. Each shard boundary deviates
    from its ideal position by at most ``tolerance`` times the shard size, or half the largest
    document if that is greater. Identical texts share a shard unless this bound requires splitting
    them. Slots are consecutive and start at 0. Each shard is sorted in ``runs_per_shard`` runs of
    roughly equal byte size, so no task has to hold an entire shard.

    Null text is treated as empty. Rows with a null id and duplicate rows get slots like any other,
    but duplicates are never split across shards. Shards may be empty if there are few documents,
    and empty input gives empty output. Existing ``size``, ``shard`` and ``slot`` columns are
    replaced.
    """
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD
    keyed_df = docs.drop("size", "shard", "slot").withColumn("size", size)
    keyed_df = keyed_df.select(F.struct("*").alias("row"), _shard_key().alias("key"))
    sizes_df = checkpointed(keyed_df.select("key", "row.size"))
    splitters = _find_splitters(sizes_df, n_shards, runs_per_shard, tolerance)

    run = count_at_most(splitters, F.col("key"))
    shard = (F.col("run") / runs_per_shard).cast("int")
    shard_window = Window.partitionBy(shard).orderBy("run")
    # One row per run, so the broadcast size is bounded by n_shards * runs_per_shard.
    first_slots_df = (
        sizes_df.groupBy(run.alias("run"))
        .count()
        .select(
            "run",
            (F.sum("count").over(shard_window) - F.col("count")).alias("first_slot"),
        )
    )
    pos_in_run = (
        F.row_number().over(Window.partitionBy("run").orderBy("key", "row.doc_id")) - 1
    )
    return (
        keyed_df.withColumn("run", run)
        .join(F.broadcast(first_slots_df), "run", "left")
        .select(
            "row.*",
            shard.alias("shard"),
            (F.col("first_slot") + pos_in_run).alias("slot"),
        )
    )


def write_shards(docs: DataFrame, folder: str, n_shards: int, **options) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard."""
    sharded_df = assign_shards(docs, n_shards, **options).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(folder)


def _shard_key() -> Column:
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - _TEXT_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)
    return F.shiftleft(text_hash, _ID_BITS) + id_hash


def _find_splitters(
    sizes_df: DataFrame, n_shards: int, runs_per_shard: int, tolerance: float
) -> list[int]:
    """Return the start key of each run after the first.

    Boundaries within a shard may be off by up to half a run.
    """
    total, max_size = sizes_df.agg(F.sum("size"), F.max("size")).first()
    if not total:
        return []
    n_runs = n_shards * runs_per_shard
    splitters = []
    pending = dict.fromkeys(range(1, n_runs), _HistogramBin(0, 0, total, False))
    suffix_bits = _KEY_BITS
    while pending:
        suffix_bits -= _PROBE_BITS
        bins = _refine_bins(sizes_df, set(pending.values()), suffix_bits)
        for run in list(pending):
            target = total * run / n_runs
            target_bin = bins[bisect_right(bins, target, key=lambda b: b.bytes_through)]
            low_error = target - target_bin.bytes_before
            high_error = target_bin.bytes_through - target
            max_error = (
                total / n_runs / 2
                if run % runs_per_shard
                else tolerance * total / n_shards
            )
            if target_bin.is_one_text:
                max_error = max(max_error, max_size / 2)
            if min(low_error, high_error) <= max_error or not suffix_bits:
                splitters.append(
                    (target_bin.prefix + (high_error < low_error)) << suffix_bits
                )
                del pending[run]
            else:
                pending[run] = target_bin
    return sorted(splitters)


def _refine_bins(
    sizes_df: DataFrame, coarse_bins: set[_HistogramBin], suffix_bits: int
) -> list[_HistogramBin]:
    """Split each of ``coarse_bins`` at evenly spaced probes and sum the bytes in each sub-bin."""
    cumulative_bytes = {b.prefix: b.bytes_before for b in coarse_bins}
    text_hash = F.shiftright("key", _ID_BITS)
    histogram_df = (
        sizes_df.filter(
            F.shiftright("key", suffix_bits + _PROBE_BITS).isin(*cumulative_bytes)
        )
        .groupBy(F.shiftright("key", suffix_bits))
        .agg(F.sum("size"), F.min(text_hash) == F.max(text_hash))
    )
    bins = []
    for prefix, size, is_one_text in sorted(histogram_df.collect()):
        bytes_before = cumulative_bytes[prefix >> _PROBE_BITS]
        cumulative_bytes[prefix >> _PROBE_BITS] += size
        bins.append(
            _HistogramBin(prefix, bytes_before, bytes_before + size, is_one_text)
        )
    return bins


def count_at_most(values: list[int], key: Column) -> Column:
    """Count the sorted ``values`` that are less than or equal to ``key``, using binary search."""
    values_array = F.from_json(F.lit(str(values)), "array<bigint>")
    steps = F.lit([1 << bit for bit in reversed(range(len(values).bit_length() + 1))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(
            F.get(values_array, n + step - 1) <= key, n + step
        ).otherwise(n),
    )

"""Pack documents into fixed-capacity training sequences with bounded-space online best fit.

Only documents longer than a sequence are split. The pieces are hash-partitioned into lanes by id,
and each lane streams through a packer with a fixed number of open bins (Csirik and Johnson, 2001).
Each piece is permanently assigned to the fullest open bin it fits in. If none fits, a new bin is
opened, and the fullest bin is closed first if the limit has been reached.

The packer has no lookahead, but Spark controls the input order within a lane. Pieces are sorted by
how far their length is from half the capacity. A long piece therefore opens its bin just before the
short pieces that fill it best arrive, so few bins need to stay open.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.llm import arrays
from daybook.llm.corpus import select_texts_with_id
from daybook.llm.tokenizing import Encoder
from daybook.session import checkpointed

SEQUENCE_CAPACITY = 2048

_MAX_BATCH_BYTES = 4 << 20
# Limits the lane size. In a larger lane, duplicates of one text could evict bins that are still
# waiting for short pieces.
_PIECES_PER_OPEN_BIN = 4


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each text with a local ``tokenizers`` file, append ``end_id`` and split into pieces.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` token
    offset in the document, its ``length``, and its ``ids`` as little-endian unsigned 32-bit
    integers. Every piece except a document's first has exactly ``capacity`` ids. Does not shuffle.

    A null or empty text yields one piece containing only the end id. Texts are never truncated.
    Duplicate rows yield duplicate pieces, rows without an id are dropped, and empty input returns
    an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in arrays.split_text_batches(batches, _MAX_BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            yield _pieces(
                batch["doc_id"].to_numpy(), encoder(batch["text"]), end_id, capacity
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts_with_id(docs).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, *, capacity: int = SEQUENCE_CAPACITY, open_bins: int = 8192
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, preserving all rows and columns.

    Only ``doc_id``, ``piece`` and ``length`` are required, so drop ``ids`` if you only need the
    assignments. Pieces in a sequence are contiguous from offset 0. Ties between equal-length pieces
    go to the smaller ``doc_id``, and among equally full bins the most recently used is selected or
    closed. The result is therefore independent of partitioning and deterministic on task retries.

    Duplicate rows are assigned separately, and empty input returns an empty DataFrame. Raises
    ``ValueError`` if a length is null, below 1 or above ``capacity``. Existing ``sequence_id`` and
    ``offset`` columns are overwritten.
    """
    if open_bins < 1:
        raise ValueError("open_bins must be positive.")
    pieces = checkpointed(pieces.drop("sequence_id", "offset"))
    length = F.col("length")
    n_pieces, n_valid = pieces.agg(
        F.count("*"), F.count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}."
        )
    n_lanes = max(math.ceil(n_pieces / (_PIECES_PER_OPEN_BIN * open_bins)), 1)

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane = bins = None
        for batch in batches:
            lanes, assignments = batch["lane"].to_numpy(), []
            for lane, size in zip(lanes.tolist(), batch["length"].to_numpy().tolist()):
                if lane != current_lane:
                    current_lane = lane
                    bins = OpenBins(capacity, open_bins)
                assignments.append(bins.place(size))
            bin_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            columns = [batch["row"], bin_ids * n_lanes + lanes, offsets.copy()]
            yield pa.record_batch(columns, ["row", "sequence_id", "offset"])

    lane_col = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_lanes)).alias("lane")
    keyed_df = pieces.select(lane_col, length.cast("long"), F.struct("*").alias("row"))
    sort_keys = [
        F.abs(2 * length - capacity),
        F.desc("length"),
        "row.doc_id",
        "row.piece",
    ]
    schema = (
        StructType([keyed_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sorted_df = keyed_df.repartition("lane").sortWithinPartitions("lane", *sort_keys)
    return sorted_df.mapInArrow(assign_bins, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids`` and ordered ``pieces``.

    Each piece has the ``offset``, ``doc_id``, ``start`` and ``length`` needed for attention masks.
    Group size is bounded by the capacity. Sequences are not padded, and empty input returns an
    empty DataFrame.
    """
    fields = ("offset", "doc_id", "start", "length")
    sorted_pieces = F.sort_array(F.collect_list(F.struct(*fields, "ids"))).alias("held")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    metadata = F.transform(
        "held", lambda piece: F.struct(*(piece[f].alias(f) for f in fields))
    )
    ids = F.aggregate("held.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id", "length", ids.alias("ids"), metadata.alias("pieces")
    )


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins.

    Bit ``n`` of the bitset is set if an open bin has exactly ``n`` free slots.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity = capacity
        self._room = limit
        self._n_bins = 0
        self._bitset = 0
        self._with_free = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin, and return the bin id and the piece's offset."""
        if fit_mask := self._bitset >> length:
            free_slots = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_slots)
        else:
            free_slots, bin_id = self._capacity, self._n_bins
            self._n_bins += 1
        if remaining := free_slots - length:
            if not self._room:
                self._take(_lowest_set_bit(self._bitset))
            self._with_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._room -= 1
        return bin_id, self._capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bins = self._with_free[free_slots]
        if len(bins) == 1:
            self._bitset ^= 1 << free_slots
        self._room += 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _pieces(
    doc_ids: np.ndarray, encoded: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    n_tokens = encoded.value_lengths().to_numpy().astype(np.int64)
    flat_ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(n_tokens), end_id
    ).astype("<u4")
    n_pieces = n_tokens // capacity + 1
    piece_indices = arrays.ranges(np.zeros_like(n_pieces), n_pieces)
    first_lengths = (n_tokens % capacity + 1).repeat(n_pieces)
    lengths = np.where(piece_indices == 0, first_lengths, capacity)
    byte_offsets = pa.array(
        arrays.lengths_to_offsets(lengths) * flat_ids.itemsize, pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(flat_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.repeat(n_pieces),
            "piece": piece_indices.astype(np.int32),
            "start": first_lengths + piece_indices * capacity - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )

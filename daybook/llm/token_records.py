"""Store token ids as length-delimited binary records, with an index for random access.

Record layout (all integers are little-endian)::

    uint64  length of the payload
    uint32  masked CRC-32 of those eight bytes
    payload int64 doc_id, uint8 bytes per token id (2 or 4), then the unsigned token ids
    uint32  masked CRC-32 of the payload

The output directory holds the data files in ``records``, the tokenizer name and end token id in
``about.json``, and two Parquet tables: ``index`` (one row per record) and ``files`` (one row per
file). Each task attempt writes a uniquely named file, and only files referenced by the committed
index are part of the dataset, so failed or retried tasks are safe.
"""

import json
import math
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm import arrays
from daybook.llm.corpus import SMALL_BATCH_CONF, select_texts_with_id
from daybook.llm.sharding import count_at_most
from daybook.llm.tokenizing import Encoder
from daybook.session import broadcast_if_small, checkpointed, default_settings
from daybook.sources.files import SharedPath

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PAYLOAD_HEAD = "<qB"
# The standard constant for masking CRCs that are stored alongside the data they protect.
_MASK_DELTA = 0xA282EAD8
_MAX_BATCH_BYTES = 4 << 20
# Per-record overhead added to the text size, so that files of empty texts are bounded too.
_RECORD_BYTES = 32
_MIN_FILE_BYTES = 1 << 20
_INDEX_COLUMNS = ("offset", "length", "n_tokens", "start_in_file")


class CorruptRecordError(ValueError):
    """Raised when a record's length or payload does not match its checksums."""


class UnreachableFolderError(OSError):
    """Raised when PyArrow, which handles record I/O, cannot access a directory that Spark uses."""


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    word_by_word: bool = False,
    plain_word: str | None = None,
    text_bytes_per_file: int = 128 << 20,
) -> None:
    """Encode each text with a local ``tokenizers`` file, append ``end_id``, and write a record.

    Records are sorted by ascending ``doc_id`` within and across files. Each file, and the task that
    writes it, covers at most ``text_bytes_per_file`` of text plus the text of one more id,
    regardless of skew in text length. ``folder`` must not already exist. If PyArrow cannot access
    it, ``UnreachableFolderError`` is raised before any text is read. ``word_by_word`` and
    ``plain_word`` are passed to ``Encoder``.

    Null or empty text produces a record containing only ``end_id``. Texts are never truncated.
    Duplicate rows each produce a record, rows with a null id are skipped, and empty input produces
    an empty index.
    """
    spark = docs.sparkSession
    texts_df = select_texts_with_id(docs)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    metadata = {"tokenizer": Path(tokenizer_file).name, "end_id": end_id}
    SharedPath(spark, f"{folder}/about.json").create(json.dumps(metadata))
    records_uri = _resolve_records_uri(spark, folder)
    boundaries = _compute_file_boundaries(texts_df, text_bytes_per_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = arrays.split_text_batches(batches, _MAX_BATCH_BYTES)
        if (first := next(chunks, None)) is not None:
            encoder = Encoder(tokenizer_json, word_by_word, plain_word)
            encoded = (
                (chunk["doc_id"], encoder(chunk["text"]))
                for chunk in chain([first], chunks)
            )
            width = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
            yield from _write_file(records_uri, encoded, end_id, width)

    schema = ", ".join(
        ["doc_id long", "file string", *(f"{name} long" for name in _INDEX_COLUMNS)]
    )
    partitioned_df = texts_df.repartitionById(
        len(boundaries) + 1, count_at_most(boundaries, F.col("doc_id"))
    )
    index_df = partitioned_df.sortWithinPartitions("doc_id").mapInArrow(
        write_partition, schema
    )
    with default_settings(spark, SMALL_BATCH_CONF):
        index_df.write.parquet(f"{folder}/index")

    files_df = spark.read.parquet(f"{folder}/index").groupBy("file")
    files_df = files_df.agg(F.sum("n_tokens").alias("n_tokens"))
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    files_df.withColumn("start", start).write.parquet(f"{folder}/files")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``doc_id``, ``file``, ``offset``, ``length``, ``n_tokens`` and ``start``.

    ``start`` is the total number of tokens in all preceding records.
    """
    files_df = broadcast_if_small(
        spark.read.parquet(f"{folder}/files").select("file", "start")
    )
    start = (F.col("start") + F.col("start_in_file")).alias("start")
    index_df = spark.read.parquet(f"{folder}/index").join(files_df, "file")
    return index_df.select("doc_id", "file", "offset", "length", "n_tokens", start)


def read_token_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for the records in ``index_df``, preserving its order.

    Filter or shuffle the index first to read any subset in any order. ``ids`` holds the token ids
    as little-endian unsigned 32-bit integers. A corrupt record raises ``CorruptRecordError``.
    """
    records_uri = _resolve_records_uri(index_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(
            batches, _MAX_BATCH_BYTES, lambda batch: batch["length"]
        ):
            doc_ids, sequences = [], []
            for payload in map(unframe, _read_frames(records_uri, chunk)):
                doc_id, width = struct.unpack_from(_PAYLOAD_HEAD, payload)
                ids = np.frombuffer(
                    payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEAD)
                )
                doc_ids.append(doc_id)
                sequences.append(ids.astype("<u4").tobytes())
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": chunk["start"], "ids": sequences}
            )

    entries_df = index_df.select("file", "offset", "length", "start")
    return entries_df.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def frame_record(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe(record: bytes) -> bytes:
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if frame_record(payload) != record:
        raise CorruptRecordError(
            "A token record does not match its length or checksums."
        )
    return payload


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def _compute_file_boundaries(texts_df: DataFrame, max_bytes: int) -> list[int]:
    """Return the first ``doc_id`` of each file after the first.

    Each text is assigned to a file by the exact byte offset of its midpoint. Only ids and sizes are
    shuffled: cumulative sums are computed within each id range, then offset by the totals of the
    preceding ranges.
    """
    size = (F.octet_length("text").cast("long") + _RECORD_BYTES).alias("size")
    sizes_df = checkpointed(texts_df.select("doc_id", size)).repartitionByRange(
        "doc_id"
    )
    sizes_df = checkpointed(sizes_df.withColumn("range", F.spark_partition_id()))
    range_bytes = dict(sizes_df.groupBy("range").sum("size").collect())
    *starts, total = arrays.lengths_to_offsets(
        [range_bytes.get(n, 0) for n in range(max([0, *range_bytes]) + 1)]
    )
    bytes_per_core = math.ceil(
        total / texts_df.sparkSession.sparkContext.defaultParallelism
    )
    bytes_per_file = min(max_bytes, max(bytes_per_core, _MIN_FILE_BYTES))

    start = F.from_json(F.lit(json.dumps(starts, default=int)), "array<bigint>")[
        F.col("range")
    ]
    running_total = F.sum("size").over(Window.partitionBy("range").orderBy("doc_id"))
    midpoint = start + running_total - F.shiftright("size", 1)
    files_df = (
        sizes_df.repartition("range")
        .groupBy("range", "doc_id")
        .agg(F.sum("size").alias("size"))
        .select(
            "doc_id",
            F.call_function("div", midpoint, F.lit(bytes_per_file)).alias("file"),
        )
    )
    return sorted(
        min_id for _, min_id in files_df.groupBy("file").min("doc_id").collect()
    )[1:]


def _resolve_records_uri(spark: SparkSession, folder: str) -> str:
    """Return the records directory's PyArrow URI, after checking PyArrow can see ``about.json``."""
    scheme, _, location = SharedPath(spark, folder).uri().partition(":")
    uri = f"{'s3' if scheme == 's3a' else scheme}:{location}"
    message = f"PyArrow does not find {uri}/about.json. Use a file system that it is set up for."
    try:
        fs, path = FileSystem.from_uri(uri)
        exists = fs.get_file_info(f"{path}/about.json").type == FileType.File
    except (OSError, pa.ArrowException) as error:
        raise UnreachableFolderError(message) from error
    if not exists:
        raise UnreachableFolderError(message)
    return f"{uri}/records"


def _write_file(
    records_uri: str,
    encoded: Iterable[tuple[pa.Array, pa.ListArray]],
    end_id: int,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Write one record file and yield its index rows."""
    fs, path = FileSystem.from_uri(records_uri)
    fs.create_dir(path)
    name = f"{TaskContext.get().partitionId():08}-{uuid.uuid4().hex}.records"
    end_token = end_id.to_bytes(width, "little")
    offset = 0
    start = 0
    with fs.open_output_stream(f"{path}/{name}", buffer_size=1 << 20) as stream:
        for doc_ids, sequences in encoded:
            ids, bounds = sequences.values.to_numpy(), sequences.offsets.to_pylist()
            entries = []
            for doc_id, low, high in zip(doc_ids.to_pylist(), bounds, bounds[1:]):
                body = ids[low:high].astype(f"<u{width}").tobytes()
                length = stream.write(
                    frame_record(
                        struct.pack(_PAYLOAD_HEAD, doc_id, width) + body + end_token
                    )
                )
                entries.append((offset, length, high - low + 1, start))
                offset, start = offset + length, start + high - low + 1
            columns = dict(zip(_INDEX_COLUMNS, zip(*entries)))
            yield pa.record_batch(
                {"doc_id": doc_ids, "file": [name] * len(entries), **columns}
            )


def _read_frames(records_uri: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the framed record for each index entry, coalescing contiguous records into one read."""
    fs, path = FileSystem.from_uri(records_uri)
    lengths = entries["length"].to_pylist()
    offsets = entries["offset"].to_pylist()
    group_keys = zip(
        entries["file"].to_pylist(), offsets - arrays.lengths_to_offsets(lengths)[:-1]
    )
    for (name, _), group in groupby(
        zip(group_keys, offsets, lengths), key=lambda row: row[0]
    ):
        _, starts, sizes = zip(*group)
        with fs.open_input_file(f"{path}/{name}") as file:
            data = file.read_at(sum(sizes), starts[0])
        for start, size in zip(starts, sizes):
            yield data[start - starts[0] : start - starts[0] + size]

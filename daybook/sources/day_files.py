"""Writing intervals as plain Parquet files with one row per day.

Spark's writer re-encodes every value for every day, though only the date changes within an
interval. Here each task dictionary-encodes strings once and repeats their indices with Arrow.
"""

import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.operators.intervals import END, START, expand_daily, filter_non_empty
from daybook.sources.files import SharedPath

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAYS_PER_ROW_GROUP = 1_000_000
_STARTED_MARKER = "_started"
# Characters that must be escaped in Hive-style partition paths.
_RESERVED_PATH_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


@dataclass(frozen=True)
class DailyRows:
    """Intervals to expand to one row per day. ``columns`` must include ``date``."""

    intervals: DataFrame
    columns: Sequence[str]

    @property
    def schema(self) -> StructType:
        return self.rows().schema

    def rows(self) -> DataFrame:
        return expand_daily(self.intervals).select(*self.columns)

    def write(self, folder: str, partition_by: Sequence[str]) -> None:
        """Write to a new folder. Intervals must be sorted by ``partition_by`` within each task.

        Falls back to Spark's slower writer if PyArrow cannot access the file system.
        """
        spark = self.intervals.sparkSession
        columns = list(self.columns)
        SharedPath(spark, f"{folder}/{_STARTED_MARKER}").create("")
        if (uri := _as_known_to_arrow(SharedPath(spark, folder).uri())) is None:
            self.rows().write.parquet(folder, "append", list(partition_by) or None)
            return

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            data_columns = [column for column in columns if column not in partition_by]
            chunks = (
                chunk for batch in batches for chunk in _pieces(batch, partition_by)
            )
            for path, partition_chunks in groupby(
                chunks, lambda chunk: _partition_path(chunk, partition_by)
            ):
                row_groups = (
                    _expand_intervals(chunk, data_columns) for chunk in partition_chunks
                )
                yield pa.record_batch(
                    {"size": [_write_file(fs, root + path, row_groups)]}
                )

        value_columns = [column for column in columns if column != "date"]
        intervals = filter_non_empty(self.intervals).select(*value_columns, START, END)
        bytes_written = (
            intervals.mapInArrow(write_files, "size long").agg(F.sum("size")).first()[0]
        )
        if SharedPath(spark, folder).size() < (bytes_written or 0):
            raise OSError(
                f"Spark does not find all files that its tasks wrote to {folder}."
            )


def _as_known_to_arrow(uri: str) -> str | None:
    """Return the folder's PyArrow URI, or None if PyArrow cannot find its marker file."""
    uri = re.sub("^s3a:", "s3:", uri)
    try:
        fs, path = FileSystem.from_uri(uri)
        return (
            uri
            if fs.get_file_info(f"{path}/{_STARTED_MARKER}").type == FileType.File
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def _starts_and_lengths(intervals: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = (
        intervals[bound].cast(pa.int32()).to_numpy() for bound in (START, END)
    )
    return starts, ends - starts + 1


def _pieces(
    intervals: pa.RecordBatch, partition_by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split a batch at partition boundaries and wherever its daily rows fill a row group."""
    split_keys = [np.cumsum(_starts_and_lengths(intervals)[1]) // _DAYS_PER_ROW_GROUP]
    split_keys += [
        intervals[c].dictionary_encode("encode").indices.to_numpy()
        for c in partition_by
    ]
    offsets = np.flatnonzero(np.diff(split_keys, prepend=-1).any(axis=0)).tolist()
    for start, end in zip(offsets, [*offsets[1:], len(intervals)]):
        yield intervals.slice(start, end - start)


def _partition_path(piece: pa.RecordBatch, partition_by: Sequence[str]) -> str:
    def escape_value(value: object) -> str:
        if value is None or value == "":
            return "__HIVE_DEFAULT_PARTITION__"
        return _RESERVED_PATH_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )

    return "".join(
        f"/{column}={escape_value(piece[column][0].as_py())}" for column in partition_by
    )


def _expand_intervals(intervals: pa.RecordBatch, columns: Sequence[str]) -> pa.Table:
    starts, lengths = _starts_and_lengths(intervals)
    row_offsets = np.cumsum(lengths, dtype=np.int32) - lengths
    dates = np.repeat(starts - row_offsets, lengths) + np.arange(
        lengths.sum(), dtype=np.int32
    )

    def expand_column(column: str) -> pa.Array:
        if column == "date":
            return pa.array(dates).cast(pa.date32())
        encoded = intervals[column].dictionary_encode()
        indices = np.repeat(encoded.indices.fill_null(0).to_numpy(), lengths)
        is_valid = np.repeat(encoded.is_valid().to_numpy(zero_copy_only=False), lengths)
        buffers = [
            pa.py_buffer(np.packbits(is_valid, bitorder="little")),
            pa.py_buffer(indices),
        ]
        expanded = pa.DictionaryArray.from_buffers(
            encoded.type, len(indices), buffers, encoded.dictionary
        )
        is_string = encoded.dictionary.type in (pa.string(), pa.large_string())
        return expanded if is_string else expanded.dictionary_decode()

    return pa.table({column: expand_column(column) for column in columns})


def _write_file(fs: FileSystem, folder: str, row_groups: Iterator[pa.Table]) -> int:
    """Write this task's Parquet file to ``folder`` and return its size in bytes.

    The file is written to a temporary path and renamed when complete, so retries are idempotent.
    """
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    path = f"{folder}/part-{TaskContext.get().partitionId():05d}.parquet"
    first_group = next(row_groups)
    fs.create_dir(folder)
    with pq.ParquetWriter(
        temp_path,
        first_group.schema,
        fs,
        store_schema=False,
        use_dictionary=[
            column for column in first_group.column_names if column != "date"
        ],
        column_encoding={"date": "DELTA_BINARY_PACKED"},
        write_batch_size=1 << 14,
        write_statistics=[
            f.name for f in first_group.schema if not pa.types.is_dictionary(f.type)
        ],
        # Above this limit Parquet falls back to plain encoding, repeating each string per day.
        dictionary_pagesize_limit=1 << 30,
    ) as writer:
        for row_group in chain([first_group], row_groups):
            writer.write_table(row_group)
    fs.move(temp_path, path)
    return fs.get_file_info(path).size

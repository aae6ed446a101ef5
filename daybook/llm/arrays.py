"""NumPy and Arrow helpers for code that runs on executors.

Ragged arrays are stored as flat ``values`` plus ``offsets``, with row ``i`` at
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_size: int,
    row_sizes_fn: Callable[[pa.RecordBatch], Sequence[int]],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by total size. A batch may exceed ``max_size`` by at most one row."""
    buffered, remaining = [], max_size
    for batch in batches:
        offsets = lengths_to_offsets(row_sizes_fn(batch))
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)),
                batch.num_rows,
            )
            buffered.append(batch.slice(start, end - start))
            remaining = remaining - (offsets[end] - offsets[start])
            start = end
            if remaining <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining = [], max_size
    if buffered:
        yield pa.concat_batches(buffered)
    # Python workers are reused across tasks, so Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by the byte size of the ``text`` column plus a fixed per-row overhead."""
    return split_batches(
        batches, max_bytes, lambda batch: pc.add(pc.binary_length(batch["text"]), 64)
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sort_within_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the length of the run of equal values containing it."""
    lengths = np.diff(np.flatnonzero(run_start_mask(values)), append=len(values))
    return np.repeat(lengths, lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on large arrays."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_selected_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """For each row of the ragged array ``indices``, concatenate the lists it selects."""
    selected = lists.take(indices)
    return list_array(
        selected.flatten(), lengths_to_offsets(selected.value_lengths())[offsets]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the distinct words, word ids and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    encoded = parts.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[lengths_to_offsets(parts.value_lengths())]
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def to_normalized_code_points(
    texts: Sequence[str], keep_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of code points, padding each with a space on both sides.

    Characters matching ``keep_char`` are lowercased and all others become spaces, so character
    positions are preserved.
    """
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    is_present = np.zeros(code_points.max(initial=0) + 1, bool)
    is_present[code_points] = True
    lookup = np.full(len(is_present), SPACE, np.uint32)
    for code_point in np.flatnonzero(is_present).tolist():
        if keep_char(chr(code_point)):
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup[code_points], lengths_to_offsets([len(text) + 2 for text in texts])

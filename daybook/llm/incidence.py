"""Task-local block operations on the sparse incidence matrix of documents by word n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.llm import arrays

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hashing n-grams uses many times the input size in memory, so cap the text bytes per batch.
MAX_BATCH_BYTES = 1 << 20
# Columns with more entries than this are heavy and are never expanded into row pairs.
MAX_LIGHT_COLUMN_ENTRIES = 16
_DENSE_BLOCK_COLUMNS = 2048
_COLUMN_BLOCK_ENTRIES = 200_000
_EARLY_GRAMS, _GRAMS_PER_EARLY_GRAM = 2, 50


@dataclass(frozen=True)
class JaccardSimilarity:
    """Tests for Jaccard similarity >= ``threshold`` on word n-grams of length ``words``."""

    words: int
    threshold: Fraction

    def rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit n-gram hashes as values and row offsets."""
        vocabulary, word_ids, offsets = arrays.split_words(pc.ascii_lower(texts))
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        # Zero-pad each text so that one with fewer than n words still produces a single n-gram.
        n_words = np.diff(offsets)
        starts = offsets + np.arange(len(offsets)) * self.words
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        padded[arrays.ranges(starts[:-1], n_words)] = word_hashes[word_ids]
        ngrams = np.zeros(starts[-1], np.uint64)
        for shift in range(self.words):
            ngrams = (ngrams + padded[shift : shift + len(ngrams)]) * _HASH_MULTIPLIER
            ngrams ^= ngrams >> 32

        ngram_counts = np.maximum(n_words - self.words + 1, n_words > 0)
        ngrams = ngrams[arrays.ranges(starts[:-1], ngram_counts)].view(np.int64)
        offsets = arrays.lengths_to_offsets(ngram_counts)
        arrays.sort_within_rows(ngrams, offsets)
        is_first = arrays.run_start_mask(ngrams)
        is_first[offsets[:-1][ngram_counts > 0]] = True
        return ngrams[is_first], arrays.lengths_to_offsets(is_first)[offsets]

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap at which two sets of these sizes meet the threshold."""
        ratio = self.threshold / (1 + self.threshold)
        return -(-(size + other_size) * ratio.numerator // ratio.denominator)

    def least_early_overlap(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the number of shared n-grams that the prefixes are sized to detect.

        One is enough for an exact result. Requiring more prunes pairs that only share a passage.
        """
        return _EARLY_GRAMS + smaller_size // _GRAMS_PER_EARLY_GRAM

    @property
    def prefix_share(self) -> float:
        return float(1 - self.threshold) + 1 / _GRAMS_PER_EARLY_GRAM

    def prefix_end(self, size: np.ndarray | Column) -> np.ndarray | Column:
        """Return the exclusive prefix end, allowing for unshared n-grams and the prefix overlap."""
        return size * self.prefix_share + _EARLY_GRAMS

    def smallest_partner(self, size: Column) -> Column:
        """Return the minimum size of a set that can be similar to a set of this size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return _int_div(size.cast("long") * numerator + denominator - 1, denominator)

    def largest_partner(
        self, size: Column, position: Column, n_light: Column
    ) -> Column:
        """Return the maximum partner size that needs the heavy-column entry at ``position``.

        A pair only needs its first shared heavy column, and only if too few shared light columns
        precede it. The overlap is therefore bounded by those light columns plus the n-grams from
        ``position`` onward.
        """
        light_overlap = F.least(
            n_light, _int_div(size, _GRAMS_PER_EARLY_GRAM) + _EARLY_GRAMS - 1
        )
        max_overlap = F.least(size - position + light_overlap, size).cast("long")
        numerator, denominator = self.threshold.as_integer_ratio()
        return _int_div(max_overlap * (numerator + denominator), numerator) - size


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def build_prefix_candidates(
    docs: pa.RecordBatch,
    similarity: JaccardSimilarity,
    counters: np.ndarray,
    max_counter_value: int,
) -> pa.RecordBatch:
    """Return the entries that may fall within each row's prefix.

    Columns whose counter is at most ``max_counter_value`` are marked for exact counting and always
    included. If they do not fill the prefix, other columns follow, ordered by counter and hash. A
    counted entry's ``position`` is provisionally set to the row's number of counted entries.
    """
    ngrams, offsets = similarity.rows(docs["text"])
    estimates = counters[ngrams & len(counters) - 1]
    sort_keys = estimates.astype(np.int64) << 31 | np.arange(len(ngrams))
    arrays.sort_within_rows(sort_keys, offsets)
    sizes = np.diff(offsets)
    n_counted = np.diff(
        arrays.lengths_to_offsets(estimates <= max_counter_value)[offsets]
    )
    lengths = (
        np.ceil(similarity.prefix_end(sizes)).astype(np.int64).clip(n_counted, sizes)
    )
    positions = arrays.ranges(np.zeros_like(lengths), lengths)
    n_counted = n_counted.repeat(lengths)
    return pa.record_batch(
        {
            "column": ngrams[
                sort_keys[arrays.ranges(offsets[:-1], lengths)] % (1 << 31)
            ],
            "doc_id": docs["doc_id"].to_numpy().repeat(lengths),
            "size": sizes.astype(np.int32).repeat(lengths),
            "position": np.maximum(positions, n_counted).astype(np.int32),
            "is_counted": positions < n_counted,
        }
    )


def split_column_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch entries sorted by column so that no column spans two blocks."""
    remainder = []
    for batch in arrays.split_batches(
        batches, _COLUMN_BLOCK_ENTRIES, lambda rows: np.ones(len(rows), int)
    ):
        block = pa.concat_batches([*remainder, batch])
        columns = block["column"].to_numpy()
        last_column_start = int(columns.searchsorted(columns[-1]))
        yield block.slice(0, last_column_start)
        remainder = [block.slice(last_column_start)]
    yield from remainder


def compute_prefix_products(
    block: pa.RecordBatch, similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Yield the terms of a column block times its transpose, each with its column's ``pivot``.

    The length and positional filters drop a term if the sizes of rows ``left`` and ``right``, or
    their remaining n-grams, rule out the required overlap. Across all columns, a similar pair
    produces at least ``needed`` terms.
    """
    columns, doc_ids, sizes, positions, pivots = (
        block[name].to_numpy().astype(np.int64)
        for name in ("column", "doc_id", "size", "position", "pivot")
    )
    for a, b in _pairs_within_runs(columns):
        min_overlap = similarity.least_overlap(sizes[a], sizes[b])
        min_size = np.minimum(sizes[a], sizes[b])
        min_terms = np.minimum(min_overlap, similarity.least_early_overlap(min_size))
        remaining = np.minimum(sizes[a] - positions[a], sizes[b] - positions[b])
        left, right = np.sort([doc_ids[a], doc_ids[b]], axis=0)
        terms = {"left": left, "right": right, "needed": min_terms, "pivot": pivots[a]}
        yield pa.record_batch(terms).filter(
            (min_size >= min_overlap) & (remaining + min_terms > min_overlap)
        )


def find_similar_pairs(
    rows: pa.ListArray, similarity: JaccardSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of all similar n-gram rows, using the full overlap matrix."""
    ngrams = rows.flatten().to_numpy()
    sizes = rows.value_lengths().to_numpy().astype(np.int64)
    overlaps = _compute_overlaps(ngrams, arrays.lengths_to_offsets(sizes))
    matches_by_row = [
        np.flatnonzero(
            overlaps[row, row + 1 :] >= similarity.least_overlap(size, sizes[row + 1 :])
        )
        for row, size in enumerate(sizes)
    ]
    left = np.repeat(
        np.arange(len(sizes), dtype=np.int32),
        [len(matches) for matches in matches_by_row],
    )
    return left, left + 1 + np.concatenate(matches_by_row, dtype=np.int32)


def _compute_overlaps(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the pairwise overlap matrix. Only its upper triangle is valid.

    Light columns are accumulated pair by pair, and heavy columns are multiplied in dense blocks.
    """
    n_rows = len(offsets) - 1
    rows = arrays.offsets_to_row_indices(offsets)[np.argsort(ngrams, kind="stable")]
    ngrams = np.sort(ngrams)
    is_light = arrays.run_lengths(ngrams) <= MAX_LIGHT_COLUMN_ENTRIES

    overlaps = np.zeros((n_rows, n_rows), np.int32)
    light_rows = rows[is_light]
    for a, b in _pairs_within_runs(ngrams[is_light]):
        np.add.at(overlaps.ravel(), light_rows[a] * n_rows + light_rows[b], np.int32(1))

    rows = rows[~is_light]
    columns = np.cumsum(arrays.run_start_mask(ngrams[~is_light])) - 1
    for start in range(0, columns.max(initial=-1) + 1, _DENSE_BLOCK_COLUMNS):
        block_slice = slice(
            *columns.searchsorted([start, start + _DENSE_BLOCK_COLUMNS])
        )
        block = np.zeros((n_rows, columns[block_slice][-1] - start + 1), np.float32)
        block[rows[block_slice], columns[block_slice] - start] = 1
        overlaps += (block @ block.T).astype(np.int32)
    return overlaps


def _pairs_within_runs(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs of equal values in a sorted array, batched by index distance."""
    left = np.arange(len(values))
    for distance in count(1):
        left = left[left + distance < len(values)]
        left = left[values[left] == values[left + distance]]
        if not len(left):
            return
        yield left, left + distance

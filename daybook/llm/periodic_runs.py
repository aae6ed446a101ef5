"""Detect periodic runs (back-to-back word repeats) with Kruskal's algorithm on a suffix array.

Adjacent suffixes in the suffix array are connected by an edge weighted by their longest common
prefix (LCP). Merging edges in decreasing LCP order builds components of suffixes that share at
least that many words, each with a sorted set of positions. If two positions become adjacent in a
component and their distance is at most the LCP, the words from the first position onward repeat
with that distance as their smallest period. Every run is found this way, from its first word and
the word one period later.

Runs never span documents, so no shuffle is needed. Most suffixes differ within their first few
words, and only the rest reach the union-find step.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import arrays
from daybook.llm.corpus import text_or_empty

MIN_RUN_WORDS = 12

_RUN_FIELDS = ("start", "length", "period")
_MAX_BATCH_BYTES = 256 << 10
_BLOCK_POSITIONS = 1024


def find_periodic_runs(docs: DataFrame, *, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return each row's ``doc_id``, its ``runs``, and its text with those runs ``collapsed``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``,
    a ``length`` and its smallest ``period``. It spans at least ``min_words`` words and two periods,
    and cannot be extended in either direction. Runs may overlap or nest, and are sorted by start,
    then period. ``collapsed`` drops the words after each run's first period and joins the rest with
    single spaces.

    A null or blank text has no runs and collapses to an empty string. Texts of any length are
    searched in full, in near-linear time. Rows without an id and duplicate rows are processed like
    any other, and empty input returns an empty DataFrame.
    """
    result_df = docs.select(
        F.col("doc_id").cast("long"), _detect_runs(min_words).alias("found")
    )
    return result_df.select("doc_id", "found.*")


def collapse_periodic_runs(
    docs: DataFrame, *, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Collapse runs in ``text``, keeping all rows and columns. Texts without runs are unchanged."""
    result = _detect_runs(min_words)
    return docs.withColumn(
        "text",
        F.when(F.size(result["runs"]) > 0, result["collapsed"]).otherwise(
            F.col("text")
        ),
    )


def _detect_runs(min_words: int) -> Column:
    # The two suffixes that identify a run share all but one period of it, so at least half.
    min_lcp = max((min_words + 1) // 2, 1)

    @F.arrow_udf(
        "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    def detect_runs_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in arrays.split_text_batches(batches, _MAX_BATCH_BYTES):
            vocabulary, word_ids, offsets = arrays.split_words(batch["text"])
            symbols, text_starts = _concat_with_sentinels(
                word_ids, offsets, len(vocabulary)
            )
            candidates = _iter_runs(symbols, _iter_lcp_edges(symbols, min_lcp))
            valid_runs = sorted(run for run in candidates if run[1] >= min_words)
            starts, lengths, periods = (
                np.array(valid_runs, np.int64).reshape(-1, 3).T.copy()
            )
            row_indices = text_starts.searchsorted(starts, "right") - 1
            starts -= text_starts[row_indices]
            runs = pa.StructArray.from_arrays([starts, lengths, periods], _RUN_FIELDS)
            runs = arrays.list_array(
                runs, row_indices.searchsorted(np.arange(len(offsets)))
            )

            flat_starts = offsets[row_indices] + starts
            keep_mask = ~_coverage_mask(
                len(word_ids), flat_starts + periods, flat_starts + lengths
            )
            kept_words = vocabulary.take(word_ids[keep_mask]).cast(pa.string())
            kept_words = arrays.list_array(
                kept_words, arrays.lengths_to_offsets(keep_mask)[offsets]
            )
            results = {"runs": runs, "collapsed": pc.binary_join(kept_words, " ")}
            yield pa.record_batch(results).to_struct_array()

    return detect_runs_udf(text_or_empty())


def _concat_with_sentinels(
    word_ids: np.ndarray, offsets: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts into one symbol array, and return it with their start offsets.

    Each text gets a disjoint symbol range and a unique end sentinel.
    """
    text_indices = np.arange(len(offsets))
    symbols = arrays.offsets_to_row_indices(offsets) * vocab_size + word_ids
    return np.insert(symbols, offsets[1:], -text_indices[1:]), offsets + text_indices


def _iter_lcp_edges(
    symbols: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (tree id, left, right, LCP) for adjacent suffixes with an LCP of at least ``min_lcp``.

    Connected edges form a tree. Edges are grouped by tree, then sorted by decreasing LCP.
    """
    left, right = _find_adjacent_suffixes(symbols, min_lcp)
    tree_ids = np.cumsum(left != np.roll(right, 1))
    lcps = np.empty(len(left), np.int64)
    text_order = right.argsort()
    # Kasai's algorithm: advancing one position reduces the LCP by at most one.
    text = memoryview(symbols)
    lcp_view = memoryview(lcps)
    end = 0
    for edge, left_pos, right_pos in _iter_rows(
        text_order, left[text_order], right[text_order]
    ):
        end = max(end, right_pos + min_lcp)
        while text[end] == text[end - right_pos + left_pos]:
            end += 1
        lcp_view[edge] = end - right_pos
    order = np.lexsort([-lcps, tree_ids])
    return _iter_rows(tree_ids[order], left[order], right[order], lcps[order])


def _iter_rows(*columns: np.ndarray) -> Iterator[tuple[int, ...]]:
    return zip(*map(memoryview, columns))


def _find_adjacent_suffixes(
    symbols: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of adjacent suffixes that share at least ``min_lcp`` leading symbols.

    Builds the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.
    """
    suffixes = symbols.argsort()
    ranks = np.empty(len(symbols), np.int64)
    active = np.arange(len(symbols))
    keys = symbols[suffixes]
    prefix_len = 1
    matches = active[:0]
    while len(active):
        is_first = arrays.run_start_mask(keys)
        ranks[suffixes[active]] = np.maximum.accumulate(active * is_first)
        if prefix_len == min_lcp:
            matches = active[~is_first]
        active = active[~(is_first & np.append(is_first[1:], True))]
        step = (
            min(prefix_len, min_lcp - prefix_len)
            if prefix_len < min_lcp
            else prefix_len
        )
        tied = suffixes[active]
        keys = ranks[tied] * len(symbols) + ranks[tied + step]
        order = keys.argsort()
        suffixes[active], keys, prefix_len = tied[order], keys[order], prefix_len + step
    return suffixes[matches - 1], suffixes[matches]


def _iter_runs(
    symbols: np.ndarray, edges: Iterable[tuple[int, int, int, int]]
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, period) for every run, holding one tree's components at a time."""
    text = memoryview(symbols)
    parents = memoryview(np.arange(len(symbols)))
    current_tree_id, components = None, {}

    def find_root(node: int) -> int:
        while (parent := parents[node]) != node:
            parents[node] = node = parents[parent]
        return node

    for tree_id, a, b, lcp in edges:
        if tree_id != current_tree_id:
            current_tree_id, components = tree_id, {}
        a, b = find_root(a), find_root(b)
        larger = components.pop(a, None) or _Positions(a)
        smaller = components.pop(b, None) or _Positions(b)
        if larger.size < smaller.size:
            a, b, larger, smaller = b, a, smaller, larger
        parents[b], components[a] = a, larger
        for first, second in larger.absorb(smaller):
            if second - first <= lcp and text[first - 1] != text[second - 1]:
                yield first, second - first + lcp, second - first


class _Positions:
    """A sorted set of positions, stored in blocks so that insertions shift few elements."""

    __slots__ = ("size", "_blocks", "_borders")

    def __init__(self, position: int):
        self.size = 1
        self._blocks = [[position]]
        self._borders = []

    def absorb(self, other: "_Positions") -> list[tuple[int, int]]:
        """Merge in ``other``, and return the adjacent pairs with one position from each set."""
        blocks, pairs, last_added = self._blocks, [], None
        for position in chain.from_iterable(other._blocks):
            block_idx = bisect_right(self._borders, position)
            block = blocks[block_idx]
            insert_idx = bisect_left(block, position)
            if insert_idx and block[insert_idx - 1] != last_added:
                pairs.append((block[insert_idx - 1], position))
            elif pairs and pairs[-1][0] == last_added:
                pairs.pop()
            if insert_idx < len(block):
                pairs.append((position, block[insert_idx]))
            elif block_idx < len(self._borders):
                pairs.append((position, self._borders[block_idx]))
            block.insert(insert_idx, last_added := position)
            if len(block) > 2 * _BLOCK_POSITIONS:
                blocks[block_idx : block_idx + 1] = (
                    block[:_BLOCK_POSITIONS],
                    block[_BLOCK_POSITIONS:],
                )
                self._borders.insert(block_idx, block[_BLOCK_POSITIONS])
        self.size += other.size
        return pairs


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0

"""Vectorized byte-level BPE encoding and decoding.

Each task deduplicates the words in a large batch of documents and builds an inverted index from
mergeable token pairs to their positions in those words. Merges are applied in rank order, each to
all of its positions at once, and only the adjacent pairs are reindexed. Each distinct word is
therefore encoded once per batch, and no shuffle is needed.
"""

import base64
import heapq
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import count, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Regex, normalizers

from daybook.llm import arrays
from daybook.llm.corpus import select_texts

# Pre-tokenization pattern that the public byte-level vocabularies were trained with.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for word separators, tokens removed by a merge, and the rank of an unmergeable pair.
_NO_RANK = np.iinfo(np.int32).max
_MAX_BATCH_ELEMENTS = 100_000
# A noncharacter, which Unicode guarantees will never be assigned.
_UNASSIGNED_CHAR = "\uffff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    pattern: str = WORD_PATTERN,
    slab_bytes: int = 6 << 20,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and ``token_ids``, using ranks as token ids.

    Each match of ``pattern`` is encoded independently. A match found in the vocabulary becomes a
    single token. Otherwise the lowest-ranked adjacent pair is merged, leftmost first, until no
    merge applies. There are no special tokens. For parity with the tokenizer libraries, characters
    newer than their Unicode version are treated as unassigned. ``with_decoded`` adds the same
    column as ``decode`` without a second Python worker per task.

    Null or empty text produces no ids. Texts and words are never truncated, and duplicate rows and
    rows with a null id are encoded like any other. Empty input gives empty output. Memory usage
    scales with the batch size, ``slab_bytes``.
    """
    vocabulary = _Vocabulary(ranks)
    splitter = _Splitter(pattern, _find_unsupported_characters())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, slab_bytes):
            for chunk in _encoded(batch, splitter, vocabulary):
                yield vocabulary.with_decoded(chunk) if with_decoded else chunk
            # Arrow's pool retains freed memory, which would count towards the executor's limit.
            pa.default_memory_pool().release_unused()

    schema = "doc_id long, token_ids array<int>" + ", decoded binary" * with_decoded
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    The result is null if the array is null, or contains a null or an id that is not in ``ranks``.
    """
    vocabulary = _Vocabulary(ranks)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(vocabulary.with_decoded, _split_list_batches(batches, "token_ids"))

    df = encoded_df.drop("decoded").withColumn(
        "token_ids", F.col("token_ids").cast("array<int>")
    )
    return df.mapInArrow(
        decode_batches, StructType([*df.schema]).add("decoded", "binary")
    )


def _encoded(
    batch: pa.RecordBatch, splitter: "_Splitter", vocabulary: "_Vocabulary"
) -> Iterator[pa.RecordBatch]:
    word_to_id, word_ids = splitter.split(batch["text"])
    merger = _BpeMerger([word.encode() for word in word_to_id], vocabulary)
    word_to_id.clear()
    word_tokens = merger.run()
    for chunk in _split_list_batches(
        [pa.record_batch({"doc_id": batch["doc_id"], "words": word_ids})], "words"
    ):
        offsets = arrays.lengths_to_offsets(chunk["words"].value_lengths())
        token_ids = arrays.concat_selected_lists(
            word_tokens, chunk["words"].flatten(), offsets
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "token_ids": token_ids})


def _split_list_batches(
    batches: Iterable[pa.RecordBatch], list_col: str
) -> Iterator[pa.RecordBatch]:
    return arrays.split_batches(
        batches, _MAX_BATCH_ELEMENTS, lambda batch: _list_lengths(batch[list_col]) + 16
    )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


@cache
def _find_unsupported_characters() -> str:
    """Return the characters that are assigned in ``regex`` but unassigned in ``tokenizers``."""
    assigned = regex.sub(
        r"[\p{Cn}\p{Co}\p{Cs}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    return normalizers.Replace(Regex(r"\P{Cn}+"), "").normalize_str(assigned)


class _Splitter:
    """Regex pre-tokenizer that treats ``unsupported_chars`` as unassigned code points."""

    def __init__(self, pattern: str, unsupported_chars: str):
        self._pattern = regex.compile(pattern)
        self._masks = str.maketrans(
            unsupported_chars, _UNASSIGNED_CHAR * len(unsupported_chars)
        )

    def split(self, texts: pa.Array) -> tuple[dict[str, int], pa.ListArray]:
        """Return a word-to-id mapping and each text as a list of word ids."""
        word_to_id, word_ids = _dictionary_encode_words(texts, self._pattern.findall)
        # Unsupported characters are rare, and the distinct words are cheaper to scan than the texts.
        seen_chars = set("".join(filterfalse(str.isascii, word_to_id)))
        if self._masks.keys().isdisjoint(map(ord, seen_chars)):
            return word_to_id, word_ids
        return _dictionary_encode_words(texts, self._masked_words)

    def _masked_words(self, text: str) -> Iterable[str]:
        if (masked := text.translate(self._masks)) == text:
            return self._pattern.findall(text)
        return (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        )


def _dictionary_encode_words(
    texts: pa.Array, find_words: Callable[[str], Iterable[str]]
) -> tuple[dict[str, int], pa.ListArray]:
    word_to_id = defaultdict(count().__next__)
    rows = (map(word_to_id.__getitem__, find_words(text.as_py())) for text in texts)
    return word_to_id, pa.array(
        [np.fromiter(row, np.int32) for row in rows], pa.list_(pa.int32())
    )


class _Vocabulary:
    """Token lookup tables, keyed by id, by bytes, and by each pair that merges into the token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        self.ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (_NO_RANK << 32 | _NO_RANK, _NO_RANK)]
        ).T.copy()

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_RANK
        ).astype(np.int32)

    def with_decoded(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = batch["token_ids"].flatten()
        in_range = pc.and_(
            pc.greater_equal(token_ids, 0), pc.less(token_ids, len(self._tokens))
        )
        token_bytes = pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(_list_lengths(batch["token_ids"])),
            self._tokens.take(pc.if_else(in_range, token_ids, None)),
            mask=batch["token_ids"].is_null(),
        )
        return batch.append_column("decoded", pc.binary_join(token_bytes, b""))


class _BpeMerger:
    """Applies BPE merges to words stored in a single doubly linked list of tokens.

    A pair is identified by its rank and the position of its left token.
    """

    def __init__(self, words: Sequence[bytes], vocabulary: _Vocabulary):
        word_ranks = np.array(
            [vocabulary.ranks.get(word, _NO_RANK) for word in words], np.int32
        )
        words = [
            word if rank == _NO_RANK else b"."
            for word, rank in zip(words, word_ranks.tolist())
        ]
        self._vocabulary = vocabulary
        self._gaps = arrays.lengths_to_offsets(
            [len(word) + 1 for word in words]
        ).astype(np.int32)
        self._tokens = vocabulary.of_byte[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        self._tokens[self._gaps[:-1][word_ranks != _NO_RANK] + 1] = word_ranks[
            word_ranks != _NO_RANK
        ]
        self._tokens[self._gaps] = _NO_RANK

        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._rank_at = np.full(len(positions), _NO_RANK, np.int32)
        self._positions_of: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for chunk in np.array_split(positions[:-1], 8):
            self._index(chunk)

    def run(self) -> pa.ListArray:
        """Apply all merges and return each word's token ids."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._positions_of.pop(rank))
            # Skip stale index entries whose pair has changed since it was indexed.
            positions = positions[self._rank_at[positions] == rank]
            if len(positions):
                self._merge(
                    self._mergeable_together(arrays.distinct(positions), rank), rank
                )
        remaining = np.flatnonzero(self._tokens != _NO_RANK)
        return arrays.list_array(
            self._tokens[remaining], remaining.searchsorted(self._gaps)
        )

    def _index(self, positions: np.ndarray) -> None:
        right = self._tokens[self._after[positions]]
        self._rank_at[positions] = ranks = self._vocabulary.merged(
            self._tokens[positions], right
        )
        order = ranks.argsort()[: np.count_nonzero(ranks != _NO_RANK)]
        positions, ranks = positions[order], ranks[order]
        run_starts = np.flatnonzero(arrays.run_start_mask(ranks))
        for rank, (start, end) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts.tolist(), None])
        ):
            if rank not in self._positions_of:
                self._positions_of[rank] = []
                heapq.heappush(self._due, rank)
            self._positions_of[rank].append(positions[start:end])

    def _mergeable_together(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Filter sorted positions to those that sequential BPE would merge before any other pair."""
        is_first_in_word = arrays.run_start_mask(self._gaps.searchsorted(positions))
        if is_first_in_word.all():
            return positions
        # Where occurrences overlap, as in a run of the same letter, merge every second one.
        indices = np.arange(len(positions))
        overlaps = self._before[positions] == np.roll(positions, 1)
        candidates = positions[
            (indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0
        ]

        new_tokens = np.full(len(candidates), rank)
        next_positions = self._after[self._after[candidates]]
        left = np.where(
            candidates == np.roll(next_positions, 1),
            rank,
            self._tokens[self._before[candidates]],
        )
        new_ranks = self._vocabulary.merged(
            np.r_[left, new_tokens], np.r_[new_tokens, self._tokens[next_positions]]
        )
        if new_ranks.min() > rank:
            return candidates
        # A merge creates a lower-ranked pair, which takes priority over later occurrences in the
        # same word, so requeue those.
        self._index(positions[~is_first_in_word])
        return positions[is_first_in_word]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._after[positions]
        next_positions = self._after[right_positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._rank_at[right_positions] = _NO_RANK
        self._after[positions], self._before[next_positions] = next_positions, positions
        self._index(np.concatenate([self._before[positions], positions]))

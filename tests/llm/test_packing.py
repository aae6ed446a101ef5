"""Sequence packing preserves the tokenizer's ids and matches a list-based reference packer."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm.corpus import read_table
from daybook.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from daybook.llm.queries import (
    BYTE_TOKENIZER_FILE,
    packed_pieces,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    random_text,
    with_edge_case_rows,
)


def reference_bin_packing(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[tuple[int, int]]:
    """Return each piece's best-fit bin and offset. Open bins are listed most recently used first."""
    bin_sizes, open_bins, placements = [], [], []
    for length in lengths:
        candidates = [n for n in open_bins if bin_sizes[n] + length <= capacity]
        best_bin = max(candidates, key=bin_sizes.__getitem__, default=len(bin_sizes))
        bin_sizes += [0] * (not candidates)
        placements.append((best_bin, bin_sizes[best_bin]))
        bin_sizes[best_bin] += length
        open_bins = [n for n in open_bins if n != best_bin]
        if bin_sizes[best_bin] < capacity:
            if len(open_bins) == max_open_bins:
                open_bins.remove(max(open_bins, key=bin_sizes.__getitem__))
            open_bins.insert(0, best_bin)
    return placements


def split_into_pieces(rows: list[tuple], capacity: int, end_id: int) -> list[tuple]:
    """Split documents from the end, returning (doc_id, piece, start, length, ids) tuples."""
    encode = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER_FILE)).encode
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def collect_validated_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequence = sequences[row.sequence_id]
        assert (
            row.offset
            == sum(piece.length for piece in sequence)
            <= capacity - row.length
        )
        sequence.append(row)
    return sequences


def make_pieces_df(spark, lengths: list[int | None]):
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    return make_df(spark, rows, "doc_id long, piece int, length long")


@given(st.lists(st.integers(1, 20), max_size=200), st.integers(1, 6))
@settings(deadline=None)
def test_bitset_bin_packing_matches_linear_scan(lengths, max_open_bins):
    assert list(
        map(OpenBins(20, max_open_bins).place, lengths)
    ) == reference_bin_packing(lengths, 20, max_open_bins)


def test_edge_case_rows_round_trip_through_sequences(spark):
    random = Random(24)
    texts = [random_text(random, random.randint(1, 60)) for _ in range(100)]
    rows = with_edge_case_rows(
        enumerate([*EDGE_CASE_TEXTS, *(" a" * n for n in (62, 63, 64, 127)), *texts])
    )
    path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows), path, end_id=70_000, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, open_bins=3)
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        split_into_pieces(rows[:-1], 64, 70_000)
    )
    assert {row[0]: row[1:] for row in assemble_sequences(packed_df).collect()} == {
        sequence_id: (
            sum(row.length for row in sequence),
            b"".join(row.ids for row in sequence),
            [(row.offset, row.doc_id, row.start, row.length) for row in sequence],
        )
        for sequence_id, sequence in collect_validated_sequences(
            packed_rows, 64
        ).items()
    }


def test_lanes_are_packed_in_arrival_order_with_ties_broken_by_id(spark):
    lengths = Random(25).choices(range(1, 31), k=500)
    packed_rows = pack_pieces(
        make_pieces_df(spark, lengths), capacity=30, open_bins=5
    ).collect()
    packed_rows.sort(key=lambda row: (abs(row.length - 15), -row.length, row.doc_id))
    for lane in range(n_lanes := 25):
        lane_rows = [row for row in packed_rows if row.sequence_id % n_lanes == lane]
        expected = reference_bin_packing([row.length for row in lane_rows], 30, 5)
        assert [
            (row.sequence_id // n_lanes, row.offset) for row in lane_rows
        ] == expected
    assert len(packed_rows) == 500 and {(row.row, row.lane) for row in packed_rows} == {
        ("extra", "extra")
    }


def test_packing_is_efficient_and_independent_of_partitioning(spark):
    random = Random(26)
    lengths = [int(random.lognormvariate(6.5, 1)) % 2048 + 1 for _ in range(6000)] + [
        700
    ] * 3000
    pieces_df = make_pieces_df(spark, lengths)
    packed_rows = sorted(pack_pieces(pieces_df, open_bins=256).collect())
    assert (
        len(collect_validated_sequences(packed_rows, 2048)) < 1.05 * sum(lengths) / 2048
    )
    assert (
        sorted(pack_pieces(pieces_df.repartition(7), open_bins=256).collect())
        == packed_rows
    )


def test_packed_pieces_on_sample_documents(spark, sample_folder):
    rows = (
        read_table(spark, sample_folder, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in split_into_pieces(rows, 2048, 0)
    ]
    packed_rows = packed_pieces(spark, sample_folder).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 2048)
    assert len(collect_validated_sequences(packed_rows, 2048)) <= min_sequences + 2


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 2048"):
        pack_pieces(make_pieces_df(spark, [5, length]))


def test_empty_table(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, []),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=0,
    )
    assert assemble_sequences(pack_pieces(pieces_df)).isEmpty()

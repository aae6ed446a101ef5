"""Misdated version detection matches an exhaustive search, regardless of chunk size."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise, product
from random import Random

import pytest

from daybook.config import MAX_BROADCAST_ROWS, ROWS_PER_CELL, VERSIONS_PER_CHUNK
from daybook.operators import rises
from daybook.operators.rises import find_longest_non_decreasing
from daybook.plans.quality.log_checks import misdated_versions
from daybook.session import default_settings
from tests.tables import as_tuples, row_multiset, query, version, write_tables


def kept_by_trying_all_subsets(saves: list[tuple]) -> list[tuple]:
    for size in range(len(saves), 0, -1):
        for subset in combinations(saves, size):
            if all(earlier[1] <= later[1] for earlier, later in pairwise(subset)):
                return list(subset)


def kept_by_trying_all_successors(saves: list[tuple]) -> list[tuple]:
    def select_longest(candidates: list[list]) -> list:
        return min(candidates, key=lambda seq: (-len(seq), seq[0]), default=[])

    subsequences = []
    for save in reversed(saves):
        subsequences.append(
            [
                save,
                *select_longest([seq for seq in subsequences if seq[0][1] >= save[1]]),
            ]
        )
    return select_longest(subsequences)


def expected_rows(source: str, find_subsequence) -> Counter:
    sql = """SELECT DISTINCT region, user_id, version, updated_at FROM profile_versions
             WHERE updated_at IS NOT NULL ORDER BY version"""
    histories, rows = {}, []
    for region, user_id, *save in as_tuples(query(source, sql)):
        histories.setdefault((region, user_id), []).append(tuple(save))
    for user_key, saves in histories.items():
        valid_saves = find_subsequence(saves)
        for version_no, updated_at in set(saves) - set(valid_saves):
            earliest = max((t for n, t in valid_saves if n < version_no), default=None)
            latest = min((t for n, t in valid_saves if n > version_no), default=None)
            rows.append((*user_key, version_no, updated_at, earliest, latest))
    return Counter(rows)


def make_history(user_id: int, offsets) -> list[dict]:
    start = datetime(2020, 1, 1)
    return [
        version(
            version_no,
            user_id=user_id,
            updated_at=start + timedelta(microseconds=offset),
        )
        for version_no, offset in enumerate(offsets, start=1)
    ]


@pytest.mark.parametrize("chunk_size", ["2", "4096"])
def test_all_short_histories_match_brute_force(spark, tmp_path, chunk_size):
    patterns = product(range(4), repeat=6)
    versions = [
        row
        for user_id, offsets in enumerate(patterns)
        for row in make_history(user_id, offsets)
    ]
    source = write_tables(tmp_path, profile_versions=versions)
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with default_settings(
        spark, {VERSIONS_PER_CHUNK: chunk_size, **no_coalesce_settings}
    ):
        actual = row_multiset(misdated_versions(spark, source))
    assert actual == expected_rows(source, kept_by_trying_all_subsets)


def test_long_histories_with_outlier_shifted_and_random_timestamps(spark, tmp_path):
    rng = Random(5)
    patterns = [
        [rng.randrange(300) if rng.random() < 0.1 else n for n in range(300)],
        [n + 1000 if 100 <= n < 170 else n for n in range(300)],
        [n - 150 if 200 <= n < 290 else n for n in range(300)],
        [rng.randrange(40) for _ in range(300)],
        range(300, 0, -1),
    ]
    versions = [
        row
        for user_id, offsets in enumerate(patterns)
        for row in make_history(user_id, offsets)
    ]
    source = write_tables(tmp_path, profile_versions=versions)
    with default_settings(spark, {VERSIONS_PER_CHUNK: "8", MAX_BROADCAST_ROWS: "0"}):
        actual = row_multiset(misdated_versions(spark, source))
    assert actual == expected_rows(source, kept_by_trying_all_successors)


def test_locally_out_of_order_history_needs_few_waves(spark, tmp_path, monkeypatch):
    original_cells, wave_counts = rises._cells, []

    def cells_spy(*args):
        cells_df = original_cells(*args)
        wave_counts.append(cells_df.selectExpr("max(wave) + 1").first()[0])
        return cells_df

    monkeypatch.setattr(rises, "_cells", cells_spy)
    # Timestamps are reversed within each block of four versions, crossing chunk boundaries.
    source = write_tables(
        tmp_path, profile_versions=make_history(1, [n ^ 3 for n in range(800)])
    )
    with default_settings(spark, {VERSIONS_PER_CHUNK: "8", ROWS_PER_CELL: "40"}):
        actual = row_multiset(misdated_versions(spark, source))
    assert actual == expected_rows(source, kept_by_trying_all_successors)
    assert 0 < sum(wave_counts) <= 3


def test_longest_subsequence_for_groups_spanning_many_cells(spark):
    rng = Random(6)
    groups = [
        [rng.randrange(25) for _ in range(400)],
        [n + rng.randrange(40) for n in range(400)],
        [n % 70 for n in range(300)],
        [7] * 200,
        range(200, 0, -1),
        [1],
    ]
    rows = [
        (key, *pair) for key, values in enumerate(groups) for pair in enumerate(values)
    ]
    expected = [
        (key, index)
        for key, values in enumerate(groups)
        for index, _ in kept_by_trying_all_successors(list(enumerate(values)))
    ]
    df = spark.createDataFrame(rows, "key long, number long, value long")
    with default_settings(spark, {ROWS_PER_CELL: "100"}):
        assert row_multiset(
            find_longest_non_decreasing(df, ["key"], "number", "value")
        ) == Counter(expected)


def test_dirty_log_matches_reference(awkward_session, dirty_folder):
    actual = row_multiset(misdated_versions(awkward_session, dirty_folder))
    assert actual and actual == expected_rows(
        dirty_folder, kept_by_trying_all_successors
    )

"""Erasure either purges a user's rows from every file or fails, and erased users never reappear."""

import shutil

import pytest

from daybook import jobs
from daybook.plans.maintenance.erasure import closed_account_erasure
from daybook.sources.stored import StoredTable
from tests.stops import interrupt_after_commit
from tests.tables import (
    row_multiset,
    day,
    make_delivery,
    find_files_with_user,
    version,
    write_tables,
)

EXPECTED_ERASURE_COUNTS = {
    ("profile_versions", "eu", 4, 2, 2, 1),
    ("profile_versions", "us", 1, 0, 1, 0),
    ("profile_feed", "eu", 2, 2, 0, 1),
    ("profile_feed", None, 1, 0, 1, 0),
    *((f"profile_daily{suffix}", "eu", 20, 10, 10, 1) for suffix in ("", "_inferred")),
    *((f"status_daily{suffix}", "eu", 30, 10, 20, 1) for suffix in ("", "_inferred")),
    *((f"profile_daily{suffix}", "us", 10, 0, 10, 0) for suffix in ("", "_inferred")),
    *((f"status_daily{suffix}", "us", 10, 0, 10, 0) for suffix in ("", "_inferred")),
}
DOWNSTREAM_JOBS = [
    jobs.status_daily_refresh,
    jobs.validity_intervals_merge,
    jobs.bitemporal_status_history,
    jobs.version_log_validation,
    jobs.stream_current_profile,
    jobs.stream_study_intervals,
    jobs.stream_status_headcount,
]


@pytest.fixture
def source(tmp_path) -> str:
    """Write inputs where EU user 2's account is closed, US user 2's is open and user 3 never had one."""
    users = [("eu", 1), ("eu", 2), ("eu", 2), ("us", 2), ("eu", 3)]
    accounts = [{"region": region, "id": id_} for region, id_ in users[:-1]]
    null_version_row = make_delivery(2, None, user_id=2)
    null_region_row = make_delivery(3, user_id=2, region=None)
    return write_tables(
        tmp_path,
        profile_versions=[
            version(created="2021-12-22", region=r, user_id=id_) for r, id_ in users
        ],
        profile_feed=[make_delivery(1, user_id=2), null_version_row, null_region_row],
        earlier_user_accounts=accounts,
        user_accounts=[accounts[0], accounts[3]],
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_daily_tables_are_read_only_to_count_remaining_rows(
    spark, source, output, monkeypatch
):
    commits_read, original_read = [], StoredTable.read

    def spy_read(table, commit=None):
        if "date" in (df := original_read(table, commit)).columns:
            commits_read.append(table.last_number())
        return df

    monkeypatch.setattr(StoredTable, "read", spy_read)
    assert (
        set(row_multiset(closed_account_erasure(spark, source, output=output)))
        == EXPECTED_ERASURE_COUNTS
    )
    assert commits_read == [2, 2, 2, 2]


def test_restart_completes_interrupted_erasure(spark, source, output):
    with interrupt_after_commit("ledger/status_daily", 2):
        closed_account_erasure(spark, source, output=output)
    for _ in range(2):
        assert (
            set(row_multiset(closed_account_erasure(spark, source, output=output)))
            == EXPECTED_ERASURE_COUNTS
        )
        assert not find_files_with_user(output, "eu", 2)

"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import pytest

from daybook.jobs import JOBS
from tests.dirty_data import generate_dirty_tables
from tests.stops import interrupt_after_commit
from tests.tables import (
    add_file,
    assert_matches_reference_sql,
    make_delivery,
    version,
    write_tables,
)


def write_tables_with_holdback(tmp_path, streamed_table: str):
    """Write all tables, withholding a third of one. Return the folder and the withheld rows."""
    tables = generate_dirty_tables(seed=2)
    first_batch, second_batch, withheld_rows = (
        tables[streamed_table][part::3] for part in range(3)
    )
    source = write_tables(tmp_path / "input", **{**tables, streamed_table: first_batch})
    add_file(source, streamed_table, second_batch)
    return source, withheld_rows


@pytest.mark.parametrize(
    ("name", "streamed", "table"),
    [
        ("stream_daily_saves", "profile_feed", "daily_saves"),
        ("stream_labelled_versions", "profile_versions", "labelled_versions"),
    ],
)
def test_committed_batch_is_not_reapplied_after_restart(
    awkward_session, tmp_path, name, streamed, table
):
    source, late_rows = write_tables_with_holdback(tmp_path, streamed)
    options = {"output": str(tmp_path / "output"), "files_per_batch": 1}
    with interrupt_after_commit(table, 2):
        JOBS[name](awkward_session, source, **options)
    for _ in range(2):
        add_file(source, streamed, late_rows)
    assert_matches_reference_sql(
        JOBS[name](awkward_session, source, **options), source, name
    )


def test_late_versions_insert_delete_and_restore_study_intervals(spark, tmp_path):
    versions = [version(1, exam_id=1), version(3, "2020-03-01", exam_id=2)]
    source = write_tables(tmp_path / "input", profile_versions=versions)

    def run_batch(*deliveries: dict) -> list[tuple]:
        add_file(source, "profile_feed", list(deliveries))
        result_df = JOBS["stream_study_intervals"](
            spark, source, output=str(tmp_path / "output")
        )
        return sorted((row.version, str(row.end_date)) for row in result_df.collect())

    assert run_batch(make_delivery(5, 2, "2020-02-01", exam_id=2)) == [
        (1, "2020-01-31"),
        (2, "2022-01-31"),
    ]
    assert run_batch(make_delivery(9, 2, "2020-02-01", exam_id=1)) == [
        (1, "2020-02-29"),
        (3, "2022-01-31"),
    ]
    assert run_batch(make_delivery(7, 2, "2020-02-01", exam_id=7)) == [
        (1, "2020-02-29"),
        (3, "2022-01-31"),
    ]

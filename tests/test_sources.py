"""Test input schema enforcement and atomic writes to stored tables."""

import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daybook.config import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, MAX_LOOKUP_BYTES
from daybook.plans.history.semesters import exam_milestones
from daybook.session import (
    CHECKPOINT_DIR,
    are_few,
    default_settings,
    resolve_output_folder,
)
from daybook.sources.inputs import InputError, Inputs
from daybook.sources.schemas import SCHEMAS
from daybook.sources.stored import StoredTable
from tests.tables import (
    add_file,
    assert_matches_reference_sql,
    row_multiset,
    day,
    version,
    write_tables,
)


def test_extra_columns_are_dropped_and_narrow_types_widened(awkward_session):
    raw_df = awkward_session.sql(
        "SELECT 'x' AS note, 7 AS l_orderkey, TIMESTAMP '2018-11-04 00:30:00.5Z' AS l_shipdate"
    )
    conformed_df = Inputs(awkward_session, lineitem=raw_df).table("lineitem")
    assert dict(conformed_df.dtypes) == SCHEMAS["lineitem"].columns
    assert list(row_multiset(conformed_df)) == [
        (7, datetime(2018, 11, 4, 0, 30, 0, 500_000))
    ]


def test_all_input_errors_are_reported_at_once(spark, tmp_path):
    inputs = Inputs(
        spark, str(tmp_path), lineitem=spark.sql("SELECT '7' AS l_orderkey")
    )
    with pytest.raises(InputError) as exc_info:
        inputs.require(["lineitem", "orders"])
    assert str(exc_info.value).splitlines() == [
        "lineitem: l_orderkey must be bigint but is string; "
        "l_shipdate must be timestamp_ntz but is missing",
        f"orders: cannot be read from '{tmp_path}'",
    ]


def test_jobs_read_catalog_tables(spark, dirty_folder):
    spark.sql("CREATE DATABASE profiles")
    for name in ("profile_versions", "exams"):
        spark.catalog.createTable(f"profiles.{name}", f"{dirty_folder}/{name}.parquet")
    result_df = exam_milestones(spark, "catalog:spark_catalog.profiles")
    assert_matches_reference_sql(result_df, dirty_folder, "exam_milestones")


def test_lookups_are_broadcast_only_within_size_limit(spark, dirty_folder, capsys):
    def is_broadcast(max_bytes: str) -> bool:
        settings = {
            MAX_LOOKUP_BYTES: max_bytes,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with default_settings(spark, settings):
            result_df = exam_milestones(spark, dirty_folder)
            assert_matches_reference_sql(result_df, dirty_folder, "exam_milestones")
            result_df.explain()
        return "BroadcastExchange" in capsys.readouterr().out

    assert is_broadcast("1000000")
    assert not is_broadcast("10")


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    source = write_tables(tmp_path, profile_versions=[version()])

    def get_fingerprint() -> str:
        return Inputs(spark, source).fingerprint(["profile_versions"])

    initial_fingerprint = get_fingerprint()
    assert get_fingerprint() == initial_fingerprint
    add_file(source, "profile_versions", [version(2)])
    two_file_fingerprint = get_fingerprint()
    assert two_file_fingerprint != initial_fingerprint

    # Rewrite one file in place, leaving its size and the directory's mtime unchanged.
    file = Path(source, "profile_versions.parquet", "part-0.parquet")
    file.write_bytes(file.read_bytes().replace(b"student", b"Student"))
    os.utime(file, (0, file.stat().st_mtime + 1))
    assert get_fingerprint() != two_file_fingerprint


def test_in_memory_inputs_have_distinct_fingerprints(spark):
    one_row_fingerprint, two_row_fingerprint = (
        Inputs(spark, orders=spark.range(n)).fingerprint(["orders"]) for n in (1, 2)
    )
    assert one_row_fingerprint != two_row_fingerprint


def test_wide_rows_exceed_broadcast_byte_limit(spark):
    wide_df = spark.range(10).selectExpr("id", "array(repeat('x', 1000)) AS texts")
    with default_settings(spark, {MAX_BROADCAST_BYTES: "5000"}):
        assert are_few(wide_df.select("id")) and not are_few(wide_df)


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(settings: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured_session = make_cluster_session({CHECKPOINT_DIR: "/shared/"})
    assert resolve_output_folder(configured_session).startswith("/shared/daybook")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        resolve_output_folder(make_cluster_session({}))


def test_default_setting_persists_until_last_context_exits(spark):
    first_context, second_context = (
        default_settings(spark, {MAX_LOOKUP_BYTES: "1"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_LOOKUP_BYTES) == "1"
    assert spark.conf.get(MAX_LOOKUP_BYTES, None) is None


def test_default_setting_does_not_override_explicit_value(spark):
    with default_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("max_broadcast_rows", ["0", "100"])
def test_patches_preserve_existing_files_and_earlier_commits(
    spark, tmp_path, max_broadcast_rows
):
    table = StoredTable(spark, str(tmp_path), ["region", "year"])
    rows = [
        (region, year, "old")
        for region in ("eu", "", "01", "a/b")
        for year in (1, 2, 3)
    ]
    initial_df = spark.createDataFrame(rows, "region string, year long, value string")
    first_commit = table.write(initial_df)
    table.put(
        initial_df.filter("year > 1").withColumn("value", F.lit("new")),
        ["region", "year"],
    )
    table.patch(
        initial_df.limit(0),
        initial_df.filter("year = 3").drop("value"),
        reason="emptied",
    )
    table.put(initial_df.limit(0), ["region", "year"])
    expected = [
        (r, year, "new" if year == 2 else "old") for r, year, _ in rows if year != 3
    ]
    with default_settings(spark, {MAX_BROADCAST_ROWS: max_broadcast_rows}):
        assert sorted(row_multiset(table.read()).elements()) == sorted(expected)
    assert sorted(row_multiset(table.read(first_commit)).elements()) == sorted(rows)
    assert (table.current().number, table.notes()) == (3, {"reason": "emptied"})
    assert set(first_commit.writes) < set(table.current().writes)

    table.compact()
    assert sorted(row_multiset(table.read()).elements()) == sorted(expected)
    assert (list(table.current().writes.values()), table.notes()) == (
        [0],
        {"reason": "emptied"},
    )


def test_interval_delete_removes_only_matching_days(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    daily_df = spark.range(8).selectExpr(
        "id % 2 AS key", "DATE '2020-01-01' + int(id div 2) AS date"
    )
    table.write(daily_df)
    deleted_intervals = [(1, day("2020-01-02"), day("2020-01-03"))]
    table.patch(
        daily_df.limit(0),
        spark.createDataFrame(deleted_intervals, ["key", "start_date", "end_date"]),
    )
    remaining_rows = sorted(table.read().select("key", F.day("date")).collect())
    assert remaining_rows == [(0, 1), (0, 2), (0, 3), (0, 4), (1, 1), (1, 4)]


def test_failed_write_is_never_visible(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    failing_df = spark.range(10).selectExpr(
        "if(id = 9, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        table.write(failing_df)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.write(failing_df)
    assert table.read().count() == 3


def test_purge_deletes_only_writers_own_folders(spark, tmp_path):
    (other_run_write_id,) = (
        StoredTable(spark, str(tmp_path)).write(spark.range(1)).writes
    )
    table = StoredTable(spark, str(tmp_path))
    table.write(spark.range(2))
    (current_write_id,) = table.write(spark.range(3)).writes
    assert table.purge() == [f"{tmp_path}/data/write_id={other_run_write_id}"]
    remaining_write_ids = {
        folder.name.removeprefix("write_id=")
        for folder in (tmp_path / "data").iterdir()
    }
    assert remaining_write_ids == {other_run_write_id, current_write_id}


def test_rollback_reverts_only_writers_own_commits(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).write(spark.range(1))
    initial_files = sorted(tmp_path.rglob("*.*"))
    table = StoredTable(spark, str(tmp_path))
    table.put(spark.range(2), ["id"])
    table.compact()
    table.take_back()
    assert table.read().count() == 1 and sorted(tmp_path.rglob("*.*")) == initial_files

"""Stored tables stay correct and minimize shuffles when changes are too large to broadcast."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from daybook.config import LOG_BYTES_PER_PARTITION, MAX_BROADCAST_ROWS
from daybook.model import feed
from daybook.operators import key_sets
from daybook.plans.quality.log_checks import version_log_validation
from daybook.session import checkpointed, default_settings
from daybook.sources import day_files
from daybook.sources.inputs import Inputs
from daybook.sources.stored import StoredTable
from tests.tables import (
    assert_matches_reference_sql,
    row_multiset,
    day,
    make_delivery,
    query,
    version,
    write_tables,
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def source(tmp_path) -> str:
    """Write 60 users and a feed with corrections for 20 and late-arriving versions for 20 more."""
    return write_tables(
        tmp_path,
        profile_versions=[version(created="2021-12-01", user_id=n) for n in range(60)],
        profile_feed=[
            make_delivery(
                n,
                1 + n % 2,
                "2021-12-20",
                "2021-12-01",
                user_id=n,
                occupation_text="new",
            )
            for n in range(40)
        ],
    )


@pytest.fixture
def many_keys(spark, monkeypatch):
    """Disable key broadcasts and shrink the key filter so it yields many false positives."""
    monkeypatch.setattr(key_sets, "_N_WORDS", 1)
    with default_settings(spark, {MAX_BROADCAST_ROWS: "0"}):
        yield


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every subsequent checkpoint and Spark Parquet write."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        captured_plans.append(explain_plan(df))
        return original_checkpoint(df)

    def parquet_spy(writer, *args, **options):
        captured_plans.append(explain_plan(writer._df))
        return original_parquet(writer, *args, **options)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return captured_plans


def explain_plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_operator_inputs(operator: str, plan: str) -> list[str]:
    """Return the input columns of each occurrence of `operator` in a formatted plan."""
    return re.findall(rf"^\(\d+\) {operator}\nInput \[\d+\]: (.*)", plan, re.MULTILINE)


def test_large_delete_set_is_not_broadcast_regardless_of_file_size(
    spark, output, many_keys
):
    table = StoredTable(spark, output)
    table.write(spark.range(100).selectExpr("id AS key", "'old' AS value"))
    table.put(spark.range(30).selectExpr("id AS key", "'new' AS value"), ["key"])
    assert row_multiset(table.read()) == {
        (n, "new" if n < 30 else "old"): 1 for n in range(100)
    }
    assert "key#" not in "".join(
        get_operator_inputs("BroadcastExchange", explain_plan(table.read()))
    )


def test_patched_table_is_read_without_shuffling_daily_rows(spark, output):
    table = StoredTable(spark, output, ["part"])
    daily_df = spark.range(1200, numPartitions=2).selectExpr(
        "id div 100 % 3 AS key",
        "DATE '2020-01-01' + int(id % 100) AS date",
        "id % 2 AS part",
    )
    table.write(daily_df)
    for start, end in [("2020-01-10", "2020-03-20"), ("2020-03-01", "2020-04-01")]:
        deleted_ranges = [
            (1, day(start), day(end)),
            (2, day("2019-01-01"), day("2021-01-01")),
        ]
        deletes_df = spark.createDataFrame(
            deleted_ranges, ["key", "start_date", "end_date"]
        )
        table.patch(daily_df.filter("key = 1"), deletes_df)
    expected = row_multiset(table.read())
    with default_settings(spark, {MAX_BROADCAST_ROWS: "0"}):
        assert row_multiset(table.read()) == expected
        shuffle_inputs = get_operator_inputs("Exchange", explain_plan(table.read()))
    assert shuffle_inputs and not re.search(r"\bdate#", "".join(shuffle_inputs))
    assert row_multiset(table.count_by("key")) == {
        (0, 400): 1,
        (1, 4 * (17 + 68 + 100)): 1,
    }


@pytest.mark.parametrize("writer", ["parquet-cpp", "parquet-mr"])
def test_intervals_are_stored_as_one_row_per_day(spark, output, monkeypatch, writer):
    monkeypatch.setattr(day_files, "_DAYS_PER_ROW_GROUP", 50)
    if writer == "parquet-mr":
        monkeypatch.setattr(day_files, "_as_known_to_arrow", lambda uri: None)
    cases = [
        ("x" * 5000, 1, "2020-03-01"),
        (None, None, "2020-01-01"),
        ("", 3, "2019-01-01"),
    ]
    intervals_df = spark.createDataFrame(
        [
            (region, text, number, day("2020-01-01"), day(end))
            for region in ("eu", "", "01", "a/b", "50% = x:y")
            for text, number, end in cases * 2
        ],
        "region string, text string, number long, start_date date, end_date date",
    )
    sorted_df = intervals_df.coalesce(2).sortWithinPartitions("region")
    daily_rows = day_files.DailyRows(sorted_df, ["region", "date", "text", "number"])
    table = StoredTable(spark, output, ["region"])
    table.write(daily_rows)
    assert row_multiset(table.read()) == row_multiset(daily_rows.rows())
    footers = [pq.read_metadata(path) for path in Path(output).rglob("*.parquet")]
    assert sum(footer.num_rows for footer in footers) == 5 * 2 * (61 + 1)
    assert all(footer.created_by.startswith(writer) for footer in footers)


def test_large_feed_is_applied_without_shuffling_log(spark, dirty_folder, many_keys):
    merged_df = feed.apply_feed(Inputs(spark, dirty_folder)).log
    assert "version#" not in "".join(
        get_operator_inputs("Exchange", explain_plan(merged_df))
    )
    assert_matches_reference_sql(
        merged_df.distinct(), dirty_folder, "version_log", after_feed=True
    )


def test_validation_parallelism_scales_with_log_size(spark, tmp_path, output):
    log = [version(user_id=n % 1000) for n in range(1100)]
    source = write_tables(tmp_path, profile_versions=log)
    settings = {
        LOG_BYTES_PER_PARTITION: str(
            Inputs(spark, source).size("profile_versions") // 20
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with default_settings(spark, settings):
        report_df = version_log_validation(spark, source, output=output)
    assert (
        assert_matches_reference_sql(report_df, source, "version_log_validation") == 100
    )
    assert len(list(Path(output).rglob("verdict=clean/*.parquet"))) == 20

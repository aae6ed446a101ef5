"""Chunked operators match an unchunked window function partitioned by key."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook.config import MAX_BROADCAST_ROWS, ROWS_PER_CHUNK, VERSIONS_PER_CHUNK
from daybook.operators import chunks
from daybook.operators.chunks import CHUNK, Ordering
from daybook.operators.intervals import expand_daily
from daybook.operators.versions import drop_unchanged, with_validity
from daybook.session import default_settings
from tests.tables import row_multiset, day

BY_NUMBER = Ordering(["key"], ["number"], codes=["value"])
ORDERINGS = {
    "number": BY_NUMBER,
    "number with free text": Ordering(["key"], ["number"]),
    "time": Ordering(["key"], ["time", "number"]),
    "at": Ordering(["key"], ["at", "number"]),
}


@pytest.fixture(params=[1, 5], ids="chunks of {}".format)
def log(spark, request):
    random = Random(7)
    numbers_by_key = {
        "dense": range(1, 40),
        "sparse": sorted(random.sample(range(1, 300), 20)),
        "starts late": [23, 24, 10**6],
        "below one": range(-8, 8),
        "single": [1],
    }
    rows = [
        (
            key,
            n,
            datetime(2020, 1, 1) + timedelta(seconds=n // 2),
            random.choice(["a", "", None]),
        )
        for key in numbers_by_key
        for n in numbers_by_key[key]
    ]
    rows += random.choices(rows, k=40)
    df = spark.createDataFrame(
        rows, "key string, number long, time timestamp_ntz, value string"
    )
    chunk_conf = {
        VERSIONS_PER_CHUNK: str(request.param),
        ROWS_PER_CHUNK: str(4 * request.param),
    }
    with default_settings(spark, chunk_conf):
        yield df.withColumn("at", F.col("time").cast("timestamp"))


def assert_matches_window(result_df, column, log_df, window_expr):
    expected_df = log_df.distinct().select("key", "number", window_expr)
    assert row_multiset(result_df.select("key", "number", column)) == row_multiset(
        expected_df
    )


def unchunked_window():
    return Window.partitionBy("key").orderBy("number")


@pytest.mark.parametrize("ordering", ORDERINGS.values(), ids=ORDERINGS)
def test_next_and_previous_match_lead_and_lag(log, ordering):
    for name, operator, window_fn in [
        ("next", chunks.with_next, F.lead),
        ("previous", chunks.with_previous, F.lag),
    ]:
        actual = F.concat_ws("|", f"{name}.number", f"{name}.value")
        expected = F.concat_ws(
            "|", *(window_fn(c).over(unchunked_window()) for c in ("number", "value"))
        )
        assert_matches_window(
            operator(log, ordering, ["number", "value"]), actual, log, expected
        )


def test_hot_keys_are_chunked_when_broadcast_limit_is_exceeded(spark, log):
    with default_settings(spark, {MAX_BROADCAST_ROWS: "0"}):
        result_df = chunks.with_next(log, ORDERINGS["time"], ["number"])
    assert {("dense",), ("sparse",)} <= set(
        row_multiset(result_df.filter(F.col(CHUNK) > 0).select("key"))
    )
    assert_matches_window(
        result_df, "next.number", log, F.lead("number").over(unchunked_window())
    )


def test_chained_operator_reuses_existing_chunks(log):
    filtered_df = (
        chunks.with_previous(log, BY_NUMBER, ["value"])
        .drop("previous")
        .filter("value = 'a'")
    )
    result_df = chunks.with_next(filtered_df, BY_NUMBER, ["number"])
    assert_matches_window(
        result_df,
        "next.number",
        log.filter("value = 'a'"),
        F.lead("number").over(unchunked_window()),
    )


def test_last_known_value(log):
    result_df = chunks.with_last_known(log, BY_NUMBER, ["value"])
    assert_matches_window(
        result_df,
        "last_known.value",
        log,
        F.last("value", True).over(unchunked_window()),
    )


def test_key_minimum(log):
    value = F.when(F.col("value") == "a", -F.col("number"))
    result_df = chunks.with_key_minimum(log.distinct(), BY_NUMBER, "least", value)
    assert_matches_window(
        result_df, "least", log, F.min(value).over(Window.partitionBy("key"))
    )


def test_per_key_rows_are_replicated_to_every_chunk(log):
    replicated_df = chunks.replicate_per_chunk(
        log.select("key").distinct(), log, BY_NUMBER
    )
    assert (
        chunks.with_chunk(log, BY_NUMBER).join(replicated_df, ["key", CHUNK]).count()
        == log.count()
    )


@pytest.mark.parametrize("ordering", list(ORDERINGS)[:3])
@pytest.mark.parametrize(
    "number", ["id + 1", "7L"], ids=["many versions", "many copies"]
)
def test_skewed_key_is_distributed_across_tasks(spark, number, ordering):
    log_df = spark.range(300_000).selectExpr(
        "if(id < 100000, -1, id div 20) AS key",
        f"if(id < 100000, {number}, id % 20 + 1) AS number",
        "TIMESTAMP_NTZ '2020-01-01' AS time",
        "'text' AS value",
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    chunk_conf = {VERSIONS_PER_CHUNK: "1000", ROWS_PER_CHUNK: "2000"}
    with default_settings(spark, {**chunk_conf, **no_coalesce_conf}):
        result_df = chunks.with_next(log_df, ORDERINGS[ordering], ["number"])
        rows_per_task = Counter(
            dict(result_df.groupBy(F.spark_partition_id()).count().collect())
        )
    assert rows_per_task.total() == log_df.distinct().count()
    assert max(rows_per_task.values()) < 0.2 * rows_per_task.total()


def test_free_text_avoids_collect_set_and_heavy_duplicates_are_dropped_early(
    spark, capsys
):
    def explain_plan(number_expr: str) -> str:
        log_df = spark.range(200_000).selectExpr("1 AS key", f"{number_expr} AS number")
        chunks.with_previous(
            log_df.selectExpr("*", "hex(number) text"), BY_NUMBER, ["text"]
        ).explain()
        return capsys.readouterr().out

    unique_plan = explain_plan("id")
    duplicates_plan = explain_plan("id % 2")
    assert "collect_set" not in unique_plan + duplicates_plan
    assert "functions=[])" in duplicates_plan and "functions=[])" not in unique_plan


def test_operators_compose_on_price_changelog(spark):
    updates = [(1, 1, 9.5), (2, 2, 9.5), (3, 3, 8.0), (4, 3, 7.0)]
    prices_df = spark.createDataFrame(
        [
            ("tea", revision, datetime(2024, 1, day_of_month), price)
            for revision, day_of_month, price in updates
        ],
        "product string, revision int, changed_at timestamp_ntz, price double",
    )
    by_revision = Ordering(keys=["product"], by=["revision"])
    changes_df = drop_unchanged(prices_df, by_revision, tracked=["price"])
    intervals_df = with_validity(
        changes_df, by_revision, "changed_at", run_date=day("2024-01-04")
    )
    daily_df = expand_daily(intervals_df).select(F.day("date"), "revision", "price")
    assert sorted(daily_df.collect()) == [
        (1, 1, 9.5),
        (2, 1, 9.5),
        (3, 4, 7.0),
        (4, 4, 7.0),
    ]

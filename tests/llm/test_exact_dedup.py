"""Test that block-based deduplication finds the same groups as full-text comparison."""

import time
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from daybook.llm import exact_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    largest_group_share,
    with_edge_case_rows,
)


def brute_force_dedup(texts: list[str | None]) -> dict:
    groups, expected = defaultdict(list), {}
    for doc_id, text in enumerate(texts):
        groups[b"".join((text or "").encode().split())].append(doc_id)
    for ids in groups.values():
        canonical_id = min(ids, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        expected.update(
            {doc_id: (canonical_id, len(ids), doc_id == canonical_id) for doc_id in ids}
        )
    return expected


def test_edge_case_rows_and_nearly_identical_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 30_000,
        "a" * 30_000 + "b",
        "a" * 4096,
        "a" * 8192,
        "a " * 30_001,
    ]
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, with_edge_case_rows(enumerate(texts)))
    )
    assert collect_by_id(result_df) == brute_force_dedup(texts)
    assert result_df.count() == len(texts)


@pytest.mark.parametrize(
    "buckets", [2, 1 << 30], ids=["colliding hashes", "distinct hashes"]
)
def test_result_is_independent_of_hash_collisions_and_salting(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", buckets)
    monkeypatch.setattr(exact_dedup, "_COPIES_TO_SPREAD", 20)
    monkeypatch.setattr(exact_dedup, "_MAX_SPREAD_CONTENTS", 3)
    rng = Random(3)
    texts = ["".join(rng.choices("aé \n", k=rng.randint(0, 8))) for _ in range(400)]
    texts += ["aé aé aé"] * 200
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, enumerate(texts)), block_bytes=3
    )
    assert collect_by_id(result_df) == brute_force_dedup(texts)


def test_multi_megabyte_texts_differing_in_last_byte(spark):
    body = Random(28).randbytes(3 << 19).hex()
    texts = [f"{body}x", f"{body}y", f"{body} x", f"{body}\ty", body, f"{body}z"]
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, enumerate(texts))
    )
    assert collect_by_id(result_df) == brute_force_dedup(texts)


def test_block_splitting_scales_linearly_with_text_length(spark):
    def time_block_split(n_texts: int) -> float:
        text_expr = f"repeat(lpad(string(id), 16, 'x'), {(1 << 20) // n_texts}) AS text"
        docs_df = spark.range(n_texts, numPartitions=1).selectExpr(
            "id AS doc_id", text_expr
        )
        blocks_df = exact_dedup._blocks(docs_df, 4096)
        start_time = time.perf_counter()
        assert blocks_df.agg(F.count("*"), F.sum(F.length("content"))).first() == (
            4096,
            16 << 20,
        )
        return time.perf_counter() - start_time

    assert min(time_block_split(1) for _ in range(3)) < 3 * min(
        time_block_split(1024) for _ in range(3)
    )


def test_input_is_scanned_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = spark.range(10).selectExpr(
        "id AS doc_id", "repeat(string(id % 4), 5000) AS text"
    )
    assert (
        exact_dedup.find_exact_duplicates(
            docs_df.mapInArrow(count_rows, docs_df.schema)
        ).count()
        == 10
    )
    assert rows_read.value == 2 * 10


def test_heavily_duplicated_text_does_not_skew_buckets(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', string(id)) text"
    )
    assert (
        largest_group_share(
            exact_dedup._with_bucket(exact_dedup._blocks(docs_df, 64)), "bucket"
        )
        < 0.01
    )


def test_drop_keeps_all_columns_of_longest_duplicate(spark):
    docs_df = make_documents_df(
        spark, [(1, "ab"), (2, "a b"), (3, "a\tb"), (4, "AB"), (4, "AB")]
    )
    assert (
        sorted(exact_dedup.drop_exact_duplicates(docs_df).collect())
        == sorted(docs_df.collect())[1::2]
    )


def test_empty_table(spark):
    assert exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).isEmpty()

"""Shards are balanced by byte size, contiguously numbered and deterministic."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

from xxhash import xxh64_intdigest

from daybook.llm.queries import balanced_shards
from daybook.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    assert all(row.size == len((row.text or "").encode()) + 16 for row in rows)
    shards = [[row for row in rows if row.shard == shard] for shard in range(n_shards)]
    assert sum(map(len, shards)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards
    )
    boundaries = list(
        accumulate(sum(row.size for row in shard_rows) for shard_rows in shards)
    )
    target_size = boundaries[-1] / n_shards
    tolerance = max(0.001 * target_size, max(row.size for row in rows) / 2)
    assert all(
        abs(boundary - target_size * n) <= tolerance
        for n, boundary in enumerate(boundaries, start=1)
    )


def test_only_oversized_groups_are_split_across_shards(spark):
    random = Random(13)
    texts = [random_text(random, random.randint(1, 20)) for _ in range(1000)] * 3
    texts.append(random_text(random, 150))
    texts += ["one text on a third of all rows, far too much for a shard"] * 1500
    docs_df = make_documents_df(spark, enumerate(texts))
    rows = assign_shards(docs_df, 12).collect()
    assert_balanced_and_contiguous(rows, 12)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[-1]
    ]
    assert sorted(assign_shards(docs_df.repartition(5), 12).collect()) == sorted(rows)


def test_shard_boundaries_match_global_sort(spark, tmp_path):
    random = Random(36)
    texts = [random_text(random, random.randint(3, 40)) for _ in range(3000)]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(
        balanced_shards(spark, str(tmp_path)).collect(), key=lambda row: row[4:6]
    )

    # Spark seeds xxhash64 with 42.
    sorted_ids = sorted(
        range(3000), key=lambda n: xxh64_intdigest(texts[n].encode(), 42)
    )
    expected = [
        (n, len(texts[n]) + 16, zlib.crc32(texts[n].encode()), "bytes")
        for n in sorted_ids
    ]
    assert [row[:4] for row in actual] == expected
    byte_offsets = list(accumulate((size for _, size, _, _ in expected), initial=0))
    tolerance = max(size for _, size, _, _ in expected) / 2
    shard_start = 0
    for shard in range(40):
        target = byte_offsets[-1] * shard / 40
        assert shard_start in [
            n
            for n, offset in enumerate(byte_offsets)
            if abs(offset - target) <= tolerance
        ]
        slots = [row.slot for row in actual if row.shard == shard]
        assert slots == list(range(len(slots)))
        shard_start += len(slots)
    assert shard_start == 3000


def test_write_shards_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    input_rows = with_edge_case_rows(enumerate([*EDGE_CASE_TEXTS, "last"]))
    write_shards(make_documents_df(spark, input_rows), str(tmp_path / "shards"), 40)
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert {(row.key, row.row, row.run) for row in rows} == {("extra",) * 3}
    assert_balanced_and_contiguous(rows, 40)


def test_single_shard_and_empty_table(spark):
    docs_df = make_documents_df(spark, enumerate("abc"))
    assert_balanced_and_contiguous(
        assign_shards(docs_df, 1, runs_per_shard=1).collect(), 1
    )
    assert assign_shards(make_documents_df(spark, []), 40).isEmpty()

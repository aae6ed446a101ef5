"""Test decontamination against a brute-force sliding-window search."""

import re
from random import Random

import pytest

from daybook.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_df,
    random_text,
    with_edge_case_rows,
)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = min(len(item_words), 10)
        windows = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if n
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in windows:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    starts = sorted(
        pos for pos in matched_positions if pos - 1 not in matched_positions
    )
    ends = sorted(
        pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
    )
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        list(zip(starts, ends)),
    )


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 4000], ids=["one scan", "several scans"]
)
def test_contamination_matches_brute_force(spark, max_broadcast_bytes):
    rng = Random(1)
    question = random_text(rng, 25)
    other = random_text(rng, 14)
    items = [
        (9, question),
        (10, question),
        (10, question),
        (2, other),
        (3, "ÄÖÜ İSTANBUL"),
    ]
    items += [(4, "42"), (5, None), (6, "?!"), (None, "without an id")]
    texts = [
        *EDGE_CASE_TEXTS,
        "äöü İstanbul",
        "Without an ID, and 42, 42.",
        " ".join(question.split()[:9]),
        " ".join(question.split()[5:15]),
        f"{random_text(rng, 20_000)} {other}",
        f"{question.upper().replace(' ', ',_')} so {other} {other}",
    ]
    result_df = find_contamination(
        make_documents_df(spark, with_edge_case_rows(enumerate(texts))),
        make_benchmark_df(spark, items),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert collect_by_id(result_df) == {
        n: brute_force_contamination(text, items) for n, text in enumerate(texts)
    }


def test_removes_contaminated_spans_or_documents(spark):
    texts = ["¿ Keep THIS, cut me out! And-this. Cut me", " Clean. ", None]
    docs_df = make_documents_df(spark, enumerate(texts, start=1))
    benchmark_df = make_benchmark_df(spark, [(1, "cut me out")])
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df, window_words=2)
    assert collect_by_id(cleaned_df) == {
        1: ("¿ Keep THIS, And-this. ",),
        2: (" Clean. ",),
        3: ("",),
    }
    assert (
        sorted(drop_contaminated(docs_df, benchmark_df).collect())
        == sorted(docs_df.collect())[1:]
    )


def test_empty_tables(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_by_id(result_df) == {1: (2, 0, [], [])}

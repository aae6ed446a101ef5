"""Test that decision diagrams give the same counts as applying the filters sequentially."""

import re
from collections import Counter
from itertools import pairwise, permutations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.llm.decision_diagram import DecisionDiagram, adjacent_swap_permutations
from daybook.llm.filter_audit import audit_filters, compute_document_stats
from daybook.llm.queries import filter_interactions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    random_text,
    with_edge_case_rows,
)


def apply_filters_sequentially(
    evaluated_rows: list[tuple], orders: list[tuple]
) -> Counter:
    """Return the expected audit rows by applying the filters one at a time in each order.

    ``evaluated_rows`` holds each row's group key, the set of filters it fails, and its loss flags.
    """
    rows, n_losses = [], len(evaluated_rows[0][2])
    for group in {group for group, _, _ in evaluated_rows}:
        group_rows, steps, shapley = (
            [row[1:] for row in evaluated_rows if row[0] == group],
            [],
            Counter(),
        )
        for order in orders:
            remaining = group_rows
            for step, name in enumerate(order, start=1):
                removed = [flags for failures, flags in remaining if name in failures]
                remaining = [
                    (failures, flags)
                    for failures, flags in remaining
                    if name not in failures
                ]
                failing = [failures for failures, _ in group_rows if name in failures]
                losses = [sum(flags[n] for flags in removed) for n in range(n_losses)]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({name}),
                )
                steps.append((name, (group, "".join(order), step, *counts, *losses)))
                shapley[name] += len(removed)
        rows += [(*row, shapley[name]) for name, row in steps]
    return Counter(rows)


def test_filter_interactions_with_edge_case_rows(spark, tmp_path):
    rng = Random(23)
    texts = [
        " ".join(rng.choices(random_text(rng, n_distinct, letters).split(), k=n_words))
        for letters in ("abcdé", "abcdefghijklmnopqrsT", "abcdefghijklmnopqrstuvwxyzÄ|")
        for n_distinct in (30, 60, 500)
        for n_words in (49, 50, 80)
    ]
    boundary_texts = [
        "A" + "é" * 19,
        "A" + "🩺" * 18,
        "\v".join(str(n % 65) for n in range(100)),
    ]
    texts = rng.choices([*EDGE_CASE_TEXTS, *texts], k=150) + boundary_texts
    sources = rng.choices([None, "", "web", "web", "Web"], k=len(texts))
    rows = with_edge_case_rows(
        zip(rng.sample(range(-99, 99), len(texts)), texts, sources)
    )
    labels = {n: rng.choices([0, 1, None], k=2) for n in range(-60, 300)}
    tables = {
        "documents": make_df(spark, rows, "doc_id long, text string, source string"),
        "labels": make_df(
            spark,
            with_edge_case_rows((n, *flags) for n, flags in labels.items()) * 2,
            "doc_id long, quality int, toxic int",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    def evaluate_filters(doc_id: int | None, text: str, source: str | None) -> tuple:
        words = text.encode().split()
        same_text_ids = [
            n
            for n, other_text, _ in rows
            if n is not None and (other_text or "") == text
        ]
        failures = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": not set(text).isdisjoint("#$%&*|"),
            "E": doc_id is not None and doc_id > min(same_text_ids),
        }
        flags = [flag == 1 for flag in labels.get(doc_id, (0, 0))]
        return source or "", set(filter(failures.get, failures)), flags

    actual = Counter(map(tuple, filter_interactions(spark, str(tmp_path)).collect()))
    evaluated_rows = [
        evaluate_filters(doc_id, text or "", source) for doc_id, text, source in rows
    ]
    assert actual == apply_filters_sequentially(
        evaluated_rows, list(permutations("ABCDE"))
    )
    assert len(actual) == 3 * 120 * 5


def test_explicit_orders_with_many_filters_and_null_conditions(spark):
    names = "abcdefghijkl"
    orders = [tuple(Random(seed).sample(names, len(names))) for seed in range(5)]
    df = spark.range(2000).selectExpr(
        "nullif(id, 0) AS mask", "id % 2 AS counts", "'x' AS part"
    )
    filters = {name: F.col("mask") % (n + 3) == 0 for n, name in enumerate(names)}
    audit_rows = audit_filters(df, filters, F.col("counts"), orders=orders).collect()
    assert all(row.filter == row.filter_order[row.step - 1] for row in audit_rows)
    evaluated_rows = [
        (
            str(id_ % 2),
            {name for n, name in enumerate(names) if id_ and not id_ % (n + 3)},
            [],
        )
        for id_ in range(2000)
    ]
    actual = Counter(
        (row.part, "".join(row.filter_order), row.step, *row[4:]) for row in audit_rows
    )
    assert actual == apply_filters_sequentially(evaluated_rows, orders)
    with pytest.raises(ValueError, match="too many orders"):
        audit_filters(df, filters, F.col("part"))
    with pytest.raises(ValueError, match="every filter once"):
        audit_filters(df, filters, F.col("part"), orders=["abc"])


@given(
    st.dictionaries(st.integers(0, 63), st.tuples(st.integers(1, 3)), min_size=1),
    st.lists(st.integers(0, 4), max_size=20),
)
@settings(deadline=None)
def test_swaps_preserve_mask_counts_and_deduplicate_nodes(counts, swaps):
    diagram = DecisionDiagram(counts, 6)
    for level in swaps:
        diagram.swap(level)
    nodes_by_mask = {0: diagram.root}
    for bit in diagram.order:
        nodes = set(nodes_by_mask.values())
        assert len({(node.passed, node.failed) for node in nodes}) == len(nodes)
        assert sum(node.counts[0] for node in nodes_by_mask.values()) == sum(
            map(sum, counts.values())
        )
        nodes_by_mask = {
            mask | failed << bit: branch
            for mask, node in nodes_by_mask.items()
            for failed, branch in enumerate([node.passed, node.failed])
            if branch
        }
    assert {mask: leaf.counts for mask, leaf in nodes_by_mask.items()} == counts


def test_consecutive_permutations_differ_by_one_adjacent_swap():
    orders = adjacent_swap_permutations(5)
    assert sorted(map(tuple, orders)) == list(permutations(range(5)))
    for before, after in pairwise(orders):
        low, high = (n for n in range(5) if before[n] != after[n])
        assert high == low + 1


def test_empty_table(spark):
    stats_df = compute_document_stats(make_documents_df(spark, []))
    assert audit_filters(
        stats_df, {"short": F.col("n_words") < 5}, F.lit("all")
    ).isEmpty()

"""Measure what each document filter removes under every possible filter order.

All filters are evaluated once per document to produce a failure bitmask. Masks are pre-aggregated
per corpus subset (``part``) before the shuffle, so the row count per subset is bounded regardless
of its size. The counts are loaded into a count-weighted decision diagram. Swapping adjacent levels
moves the diagram from one filter order to the next, and its all-pass path gives per-step metrics.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.corpus import WHITE_SPACE, text_or_empty
from daybook.llm.decision_diagram import (
    Counts,
    DecisionDiagram,
    adjacent_swap_permutations,
)
from daybook.llm.groups import with_group_aggregates
from daybook.session import checkpointed

_MAX_FILTERS, _MAX_FILTERS_IN_ALL_ORDERS = 16, 8
_METRICS = ("kept", "removed", "redundant", "unique_fails")


def compute_document_stats(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return each row's ``doc_id``, text statistics commonly used by filters, and ``extra_columns``.

    The statistics are ``n_chars``, ``n_capitals`` (A-Z), ``n_words`` and ``n_distinct_words``
    (split on ASCII whitespace), and ``is_later_copy``, which is true if a document with a smaller
    ID has the same SHA-256 text digest. Text is read once and never shuffled.

    Null text is treated as empty, and text is never truncated. Every row is returned. Repeats of
    the same row are not later copies of each other. A row with a null ID cannot be ordered, so it
    is never a later copy and never makes another row one. Empty input produces an empty result.
    """
    text = text_or_empty()
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), WHITE_SPACE[1:], text
    )
    words = F.array_remove(F.split(normalized, " "), "")
    without_capitals = F.regexp_replace(text, "[A-Z]+", "")
    stats = docs.select(
        F.col("doc_id").cast("long"),
        F.length(text).cast("long").alias("n_chars"),
        (F.octet_length(text) - F.octet_length(without_capitals))
        .cast("long")
        .alias("n_capitals"),
        F.size(words).cast("long").alias("n_words"),
        F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.struct(*(column.alias(name) for name, column in extra_columns.items())).alias(
            "carried"
        ),
    )
    with_first_id = with_group_aggregates(
        checkpointed(stats), ["digest"], first=(F.min, F.col("doc_id"))
    )
    is_later_copy = (F.col("doc_id") > F.col("first")).eqNullSafe(True)
    return with_first_id.select(
        *stats.columns[:-2], is_later_copy.alias("is_later_copy"), "carried.*"
    )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    *,
    losses: Mapping[str, Column] | None = None,
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Return metrics per ``part``, ``filter_order`` and 1-based ``step``, with the step's ``filter``.

    ``filters`` maps each filter name to its failure condition. ``orders`` lists permutations of
    those names and defaults to all of them. Each metric is a row count within the part:

    - ``kept`` and ``removed``: rows remaining after the step, and rows removed by it.
    - ``redundant``: rows that fail the filter but were removed by an earlier step.
    - ``unique_fails``: rows that fail only this filter.
    - One column per entry in ``losses``: rows removed by the step that match that condition.
    - ``shapley``: rows removed by the filter, summed over the orders. If all permutations are used,
      dividing by their number gives the filter's Shapley value for the removed rows.

    Null conditions are treated as false, and a null part as an empty string. Duplicate rows are
    counted separately. Zero counts are reported, but empty input produces an empty result.
    """
    filter_names, losses = list(filters), losses or {}
    index_orders = _orders_to_indices(filter_names, orders)
    metric_names = [*_METRICS, *losses, "shapley"]

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step_columns = {
            "filter_order": pa.array(
                [
                    [filter_names[i] for i in order]
                    for order in index_orders
                    for _ in order
                ]
            ),
            "step": np.tile(
                np.arange(1, len(filter_names) + 1, dtype=np.int32), len(index_orders)
            ),
            "filter": pa.array(
                [filter_names[i] for order in index_orders for i in order]
            ),
        }
        for batch in batches:
            for part_name, masks in zip(batch["part"], batch["masks"]):
                counts_by_mask = {
                    mask: tuple(counts) for mask, *counts in masks.as_py()
                }
                metrics = dict(
                    zip(metric_names, _compute_metrics(counts_by_mask, index_orders))
                )
                part_names = pa.repeat(part_name, len(step_columns["step"]))
                yield pa.record_batch({"part": part_names, **step_columns, **metrics})

    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters.values())
    )
    keys = [
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"),
    ]
    counts = F.array(F.count("*"), *map(F.count_if, losses.values())).alias("counts")
    metrics_ddl = ", ".join(f"`{name}` long" for name in metric_names)
    schema = f"part string, filter_order array<string>, step int, filter string, {metrics_ddl}"
    return (
        df.groupBy(keys)
        .agg(counts)
        .groupBy("part")
        .agg(
            F.collect_list(F.array_prepend("counts", F.col("mask").cast("long"))).alias(
                "masks"
            )
        )
        .mapInArrow(audit_batches, schema)
    )


def _orders_to_indices(
    names: list[str], orders: Sequence[Sequence[str]] | None
) -> list[list[int]]:
    if not 1 <= len(names) <= _MAX_FILTERS:
        raise ValueError(f"Give from 1 to {_MAX_FILTERS} filters.")
    if orders is None and len(names) > _MAX_FILTERS_IN_ALL_ORDERS:
        raise ValueError(
            f"{len(names)} filters have too many orders. Name those that you want."
        )
    if orders is None:
        return adjacent_swap_permutations(len(names))
    if not orders or any(sorted(order) != sorted(names) for order in orders):
        raise ValueError("Give at least one order, and name every filter once in each.")
    return [[names.index(name) for name in order] for order in orders]


def _compute_metrics(
    counts_by_mask: Mapping[int, Counts], orders: list[list[int]]
) -> list[np.ndarray]:
    """Return one array per metric, by order and step. Each mask's first count is its row count."""
    diagram = DecisionDiagram(counts_by_mask, n_bits := len(orders[0]))
    zero_counts = (0,) * len(diagram.root.counts)
    steps = []
    for order in orders:
        diagram.reorder(order)
        steps += (
            [node.counts if node else zero_counts for node in nodes]
            for nodes in diagram.all_pass_path()
        )
    (kept, *_), (removed, *loss_counts), (unique_fails, *_) = (
        np.array(steps, np.int64).transpose(1, 2, 0).copy()
    )

    filter_indices = np.ravel(orders)
    total_removed = np.zeros(n_bits, np.int64)
    np.add.at(total_removed, filter_indices, removed)
    fail_counts = sum(
        (mask >> np.arange(n_bits) & 1) * counts[0]
        for mask, counts in counts_by_mask.items()
    )
    return [
        kept,
        removed,
        fail_counts[filter_indices] - removed,
        unique_fails,
        *loss_counts,
        total_removed[filter_indices],
    ]

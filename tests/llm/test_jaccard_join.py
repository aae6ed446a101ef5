"""Test that the blocked matrix product finds the same components and links as brute force."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import arrays, incidence, jaccard_join
from daybook.llm.components import connected_components
from daybook.llm.incidence import JaccardSimilarity
from daybook.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    with_edge_case_rows,
)


def shingles(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, 1))
        if words
    }


def brute_force_similar_pairs(
    shingle_sets: list[set], percent: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def connected_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(components[node]) for node in nodes}


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def make_near_duplicate_texts() -> list[str | None]:
    """Generate clusters near the threshold, a chain of edits, a shared passage, and short texts."""
    rng = Random(5)
    cluster_base = random_text(rng, 150)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 5000)
    texts = [
        apply_random_edits(rng, cluster_base, rng.randint(0, 4)) for _ in range(150)
    ]
    for size in (12, 40, 90, 300):
        base = random_text(rng, size)
        texts += [apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(8)]
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts += chain + [f"{passage} {random_text(rng, n)}" for n in range(25)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 20),
        "Two words",
        "two\nWORDS",
        "two",
        "X",
    ]
    rng.shuffle(texts)
    return [*EDGE_CASE_TEXTS, *texts, cluster_base]


@pytest.mark.parametrize(
    ("words", "percent", "options"),
    [
        (3, 90, {"rows_per_block": 8}),
        (5, 80, {"counter_bits": 10}),
        (2, 70, {"counted_share": 1}),
        (3, 90, {"rows_per_block": 32, "count_links": True}),
    ],
    ids=["small blocks", "few counters", "all columns counted", "counted links"],
)
def test_components_match_brute_force(spark, words, percent, options):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, words) for text in texts]
    links = brute_force_similar_pairs(shingle_sets, percent)
    roots = connected_component_roots(range(len(shingle_sets)), links)
    degrees = np.bincount(np.ravel(links), None, len(shingle_sets))
    docs_df = make_documents_df(spark, with_edge_case_rows(enumerate(texts)))
    actual = collect_by_id(
        find_near_duplicates(docs_df, words=words, threshold=percent / 100, **options)
    )
    n_columns = 3 if options.get("count_links") else 2
    assert actual == {
        n: (len(shingle_set), roots[n], degrees[n])[:n_columns]
        for n, shingle_set in enumerate(shingle_sets)
    }


@given(
    st.lists(
        st.lists(st.sampled_from("abcdef"), min_size=1, max_size=12),
        min_size=1,
        max_size=30,
    ),
    st.integers(1, 3),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.integers(1, 60),
)
@settings(deadline=None)
def test_pruning_bounds_keep_all_similar_pairs(
    word_lists, shingle_size, percent, block_entries
):
    texts = list(map(" ".join, word_lists))
    similarity = JaccardSimilarity(shingle_size, Fraction(percent, 100))
    links = brute_force_similar_pairs(
        [shingles(text, shingle_size) for text in texts], percent
    )
    rows = arrays.list_array(*similarity.rows(pa.array(texts)))
    assert list(zip(*incidence.find_similar_pairs(rows, similarity))) == links

    docs_batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    entries = incidence.build_prefix_candidates(
        docs_batch, similarity, np.arange(1, 9), 0
    ).sort_by("column")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(incidence, "_COLUMN_BLOCK_ENTRIES", block_entries)
        term_counts = Counter(
            (term["left"], term["right"], term["needed"])
            for block in incidence.split_column_blocks(
                [entries.append_column("pivot", entries[1])]
            )
            for batch in incidence.compute_prefix_products(block, similarity)
            for term in batch.to_pylist()
        )
    assert set(links) <= {
        (a, b) for (a, b, min_overlap), n in term_counts.items() if n >= min_overlap
    }


@pytest.fixture
def rows_in_tiles(monkeypatch) -> list[int]:
    """Record the number of rows sent to tiles in each ``_tile_links`` call."""
    row_counts = []
    original_tile_links = jaccard_join._tile_links

    def tile_links_spy(assignments_df, similarity):
        row_counts.append(
            assignments_df.selectExpr("sum(last - first + 1)").first()[0] or 0
        )
        return original_tile_links(assignments_df, similarity)

    monkeypatch.setattr(jaccard_join, "_tile_links", tile_links_spy)
    return row_counts


def test_shared_passages_yield_few_candidates_even_if_counters_miss_them(
    spark, rows_in_tiles
):
    rng = Random(4)
    passages = [random_text(rng, 20) for _ in range(80)]
    texts = [
        " ".join([*rng.sample(passages, 2), random_text(rng, 100)]) for _ in range(1000)
    ]
    assert (
        drop_near_duplicates(
            make_documents_df(spark, enumerate(texts)), counter_bits=10
        ).count()
        == 1000
    )
    assert sum(rows_in_tiles) < 50


def test_large_near_duplicate_cluster_scales_linearly(spark, rows_in_tiles):
    base = random_text(Random(6), 100)
    docs_df = make_documents_df(spark, [(n, f"{base} {n}") for n in range(2000)])
    assert [
        row.doc_id
        for row in drop_near_duplicates(docs_df, rows_per_block=100).collect()
    ] == [0]
    assert sum(rows_in_tiles) < 3 * 2000


def make_templated_texts(
    rng: Random, template: str, suffix_lengths: list[int]
) -> list[str]:
    return [f"{template} {random_text(rng, n_words)}" for n_words in suffix_lengths]


def test_tile_rows_scale_linearly_with_templated_documents(spark, rows_in_tiles):
    """Cover three templates: no links, links only to the bare template, and one with a decoy."""
    rng, row_counts = Random(29), []
    unlinked_template, hub_template, decoy_template = (
        random_text(rng, 100) for _ in range(3)
    )
    # The decoy has the template's rarer words early enough in its prefix to become the host of
    # all the template's documents, but is similar to none of them.
    decoy = " ".join([*decoy_template.split()[:50], *unlinked_template.split()[:40]])
    for n in (200, 400):
        texts = make_templated_texts(
            rng, unlinked_template, [7, 10] * n
        ) + make_templated_texts(rng, decoy_template, [8] * n)
        texts += [
            f"{decoy} {unlinked_template[-45:]}",
            hub_template,
            *make_templated_texts(rng, hub_template, [10] * n),
        ]
        options = {"words": 3, "threshold": 0.9, "rows_per_block": 16}
        assert (
            drop_near_duplicates(
                make_documents_df(spark, enumerate(texts)), **options
            ).count()
            == 3 * n + 2
        )
        row_counts.append(sum(rows_in_tiles) - sum(row_counts))
    assert row_counts[1] <= 2.2 * row_counts[0]


def test_templated_documents_below_threshold_are_pruned_before_tiling(
    spark, rows_in_tiles
):
    rng = Random(30)
    docs_df = make_documents_df(
        spark, enumerate(make_templated_texts(rng, random_text(rng, 100), [10] * 4000))
    )
    assert drop_near_duplicates(docs_df, words=3, threshold=0.9).count() == 4000
    assert sum(rows_in_tiles) == 0


def make_slot_filled_texts(rng: Random, n_texts: int) -> list[str]:
    """Fill each of a template's 25 slots with one of three words, so that no shingle is rare."""
    slots = [(random_text(rng, 7), random_text(rng, 3).split()) for _ in range(25)]
    return [
        " ".join(f"{fixed} {rng.choice(values)}" for fixed, values in slots)
        for _ in range(n_texts)
    ]


def test_overlapping_candidate_groups_are_compared_once(spark, rows_in_tiles):
    """The input also has a large cluster of linked near-duplicates, which needs no second pass."""
    rng = Random(38)
    slot_texts = make_slot_filled_texts(rng, 600)
    slot_texts += [
        " ".join(a.split()[:160] + b.split()[160:])
        for a, b in zip(slot_texts, slot_texts[1:41])
    ]
    texts = slot_texts + make_templated_texts(rng, random_text(rng, 100), [1] * 200)
    shingle_sets = [shingles(text, 3) for text in texts]
    roots = connected_component_roots(
        range(len(shingle_sets)), brute_force_similar_pairs(shingle_sets, 90)
    )
    assert 601 < len(set(roots.values())) < 641
    options = {"words": 3, "threshold": 0.9, "rows_per_block": 32}
    actual = collect_by_id(
        find_near_duplicates(make_documents_df(spark, enumerate(texts)), **options)
    )
    assert actual == {
        n: (len(shingle_set), roots[n]) for n, shingle_set in enumerate(shingle_sets)
    }
    assert rows_in_tiles[1] <= len(slot_texts) * (len(slot_texts) // 32 + 2)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (1, 75)])
def test_banding_preserves_links_between_partial_templates(spark, words, percent):
    rng, texts = Random(31), []
    templates = [random_text(rng, n_words).split() for n_words in (30, 110)]
    for template in rng.choices(templates, k=500):
        trim_start, trim_end, suffix_length = (
            rng.randint(0, len(template) // 4) for _ in range(3)
        )
        texts += make_templated_texts(
            rng,
            " ".join(template[trim_start : len(template) - trim_end]),
            [suffix_length],
        )
    shingle_sets = [shingles(text, words) for text in texts]
    roots = connected_component_roots(
        range(len(shingle_sets)), brute_force_similar_pairs(shingle_sets, percent)
    )
    assert 50 < len(set(roots.values())) < 450
    options = {"words": words, "threshold": percent / 100, "rows_per_block": 16}
    actual = collect_by_id(
        find_near_duplicates(make_documents_df(spark, enumerate(texts)), **options)
    )
    assert actual == {
        n: (len(shingle_set), roots[n]) for n, shingle_set in enumerate(shingle_sets)
    }


def test_groups_with_little_overlap_are_not_merged(spark):
    groups = {0: range(10), 9: range(9, 19), 100: range(100, 110), 101: range(101, 111)}
    rows = [
        (n, group_id, True, 1, 1, n)
        for group_id, members in groups.items()
        for n in members
    ]
    schema = "doc_id long, family long, is_host boolean, class_size long, load long, root long"
    merged_df = jaccard_join._merge_groups_if_cheaper(
        spark.createDataFrame(rows, schema).coalesce(1)
    )
    assert Counter(row.family for row in merged_df.collect()) == {0: 10, 9: 10, 100: 11}


def test_connected_components_when_edges_exceed_task_limit(spark):
    rng = Random(7)
    nodes = rng.sample(range(-(10**6), 10**6), 300)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[50:150]),
    ]
    edges += [tuple(rng.sample(nodes[150:], 2)) for _ in range(70)]
    rng.shuffle(edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=50
    )
    expected = {
        node: (root,)
        for node, root in connected_component_roots(nodes, edges).items()
        if node != root
    }
    assert collect_by_id(result_df) == expected


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()

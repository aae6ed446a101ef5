"""Tests for the LLM queries and the corpus pipeline on the sample tables."""

import html
import re
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from daybook.definitions import render_definition
from daybook.llm import queries
from daybook.llm.corpus import SMALL_BATCH_CONF, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_edge_case_rows,
)
from tests.tables import as_tuples, row_multiset

NATIVE_QUERIES = [
    queries.benchmark_contamination,
    queries.shared_line_removal,
    queries.exact_copies,
    queries.balanced_shards,
]
QUERIES_WITH_REFERENCE_SQL = [
    *NATIVE_QUERIES[:3],
    queries.near_copies,
    queries.filter_interactions,
]


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL, ids=lambda f: f.__name__)
def test_query_matches_reference_sql(spark, sample_folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        expected = connection.sql(render_definition(query.__name__)).to_arrow_table()
    actual = query(spark, sample_folder).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert Counter(as_tuples(actual)) == Counter(as_tuples(expected))


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda f: f.__name__)
def test_query_plan_has_no_python_udfs_or_cross_joins(
    spark, sample_folder, capsys, query
):
    query(spark, sample_folder).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_toxicity_recall_and_precision_on_held_out_documents(
    spark, larger_sample_folder
):
    labels_df = read_table(spark, larger_sample_folder, "labels")
    scored_df = queries.toxicity_scores(spark, larger_sample_folder).where("held_out")
    confusion = row_multiset(
        scored_df.join(labels_df, "doc_id").select("toxic", "predicted")
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.9
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) > 0.95


def test_language_accuracy_on_held_out_documents(spark, sample_folder):
    predictions_df = queries.document_languages(spark, sample_folder).where("held_out")
    joined_df = predictions_df.join(
        read_table(spark, sample_folder, "documents"), "doc_id"
    )
    match_counts = row_multiset(joined_df.selectExpr("lang = lang_pred"))
    assert match_counts[True,] / match_counts.total() > 0.95


def test_page_texts_extracts_article_text(spark, sample_folder):
    expected = {}
    for page_id, url, page_html in read_table(spark, sample_folder, "pages").collect():
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page_html)[0]
        )
        text = " ".join(html.unescape(article).split())
        expected[page_id] = (url, text, len(text))
    assert collect_by_id(queries.page_texts(spark, sample_folder)) == expected


def test_token_records_are_contiguous(spark, sample_folder):
    rows = sorted(queries.token_record_files(spark, sample_folder).collect())
    assert len(rows) == read_table(spark, sample_folder, "documents").count()
    assert [row.start for row in rows] == [0] + [
        row.start + row.n_tokens for row in rows[:-1]
    ]


def test_every_pipeline_stage_takes_effect(spark, sample_folder, tmp_path):
    encoded_df = corpus_pipeline.run(spark, sample_folder, output=str(tmp_path))
    rows = set(read_table(spark, sample_folder, "documents").collect())
    for name, _ in corpus_pipeline.STAGES[:-1]:
        previous_rows, rows = rows, set(
            spark.read.parquet(str(tmp_path / name)).collect()
        )
        assert rows < previous_rows and len(rows) > 0.8 * len(previous_rows)
    assert sorted(collect_by_id(encoded_df)) == sorted(row.doc_id for row in rows)
    assert all(spark.conf.get(name, None) is None for name in SMALL_BATCH_CONF)


@pytest.mark.parametrize(
    ("rows", "kept_ids"),
    [
        ([], []),
        (
            with_edge_case_rows(enumerate(EDGE_CASE_TEXTS)),
            [None, 2, *range(4, len(EDGE_CASE_TEXTS))],
        ),
    ],
    ids=["empty table", "odd rows"],
)
def test_pipeline_stages_handle_edge_case_tables(
    spark, sample_folder, tmp_path, rows, kept_ids
):
    docs_df = input_df = make_documents_df(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        stage(spark, docs_df, sample_folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    assert Counter(row.doc_id for row in docs_df.collect()) == Counter(kept_ids)

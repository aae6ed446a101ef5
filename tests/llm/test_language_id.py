"""Test the string kernel against an n-gram set reference, and the model on held-out documents."""

import zlib
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from numpy.testing import assert_allclose

from daybook.llm import language_id
from daybook.llm.language_id import identify_languages, train_language_model
from daybook.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_df,
    with_edge_case_rows,
)

# Synthetic languages. The first two differ only in the order of their letters.
SYLLABLES = {"aa": "ka to mi ru se", "bb": "ak tom ir use", "cc": "жа ло ни ку"}


def generate_language_text(rng: Random, language: str, n_words: int) -> str:
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def reference_kernel(texts: list[str], landmarks: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {''.join(c if c.isalpha() else ' ' for c in text.lower())} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    rows = list(map(extract_ngrams, texts))
    columns = list(map(extract_ngrams, landmarks))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in columns] for a in rows]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    languages = rng.choices(list(SYLLABLES), [20, 3, 1], k=400)
    texts = [
        generate_language_text(rng, language, rng.randint(3, 60))
        for language in languages
    ]
    rows = list(zip(range(400), texts, languages))
    rows += [
        (900, None, "aa"),
        (901, "123", "digits"),
        (902, "kato", None),
        (None, "kato", "lost"),
    ]
    docs_df = make_df(spark, [*rows, rows[0]], "doc_id long, text string, lang string")
    return train_language_model(docs_df, n_landmarks=40)


def test_cosine_kernel_matches_reference():
    texts = ["abab", "Ba, ab!", "ÄäÖ жа", "b"]
    ((ngram_hashes, offsets),) = language_id._iter_ngram_hashes(texts)
    rows = [ngram_hashes[start:end] for start, end in pairwise(offsets)]
    kernel = language_id._cosine_kernel(
        rows, rows[:2], language_id._build_column_index(np.union1d(*rows[:2]))
    )
    assert_allclose(kernel, reference_kernel(texts, texts[:2]))


def test_document_languages_matches_kernel_ridge_regression_on_landmarks(
    spark, tmp_path, monkeypatch
):
    rng = Random(35)
    samples = []
    original_training_sample = language_id.training_sample
    languages = rng.choices(list(SYLLABLES), k=700)
    texts = [
        generate_language_text(rng, language, rng.randint(2, 6))
        for language in languages
    ]
    docs_df = make_df(
        spark,
        zip(range(700), texts, languages),
        "doc_id long, text string, lang string",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    def training_sample_spy(*args):
        samples.append(original_training_sample(*args))
        return samples[-1]

    monkeypatch.setattr(language_id, "training_sample", training_sample_spy)
    actual = sorted(document_languages(spark, str(tmp_path)).collect())
    ((examples, labels),), held_out = samples, [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in range(700)
    ]
    assert set(examples) == {
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    }
    assert len(examples) > len(landmarks := examples[:512])

    kernel = reference_kernel(examples, landmarks)
    targets = np.equal.outer(labels, list(SYLLABLES))
    normal_matrix = kernel.T @ kernel + 0.01 * kernel[: len(landmarks)]
    scores = (
        reference_kernel(texts, landmarks)
        @ np.linalg.lstsq(normal_matrix, kernel.T @ targets)[0]
    )
    predicted = [list(SYLLABLES)[best_index] for best_index in scores.argmax(axis=1)]
    assert [(row.held_out, row.lang_pred) for row in actual] == list(
        zip(held_out, predicted)
    )
    assert_allclose(
        [row.score for row in actual], scores.max(axis=1).clip(0, 1), atol=1e-4
    )


def test_ties_break_alphabetically_by_language(spark):
    rows = [(1, "kato", "zz"), (2, "kato", "mm"), (3, "kato", "nn")]
    docs_df = make_df(spark, rows, "doc_id long, text string, lang string")
    actual = collect_by_id(identify_languages(docs_df, train_language_model(docs_df)))
    assert list(actual.values()) == [("mm", pytest.approx(1 / 3, abs=0.01))] * 3


def test_classifies_held_out_documents(spark, model):
    rng = Random(10)
    languages = rng.choices(list(SYLLABLES), k=1000)
    texts = [
        generate_language_text(rng, language, rng.randint(4, 40))
        for language in languages
    ]
    actual = collect_by_id(
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
    )
    assert model.languages == list(SYLLABLES)
    assert [actual[n][0] for n in range(len(texts))] == languages


def test_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "1 " * 200_000 + generate_language_text(Random(11), "cc", 20),
    ]
    actual = collect_by_id(
        identify_languages(
            make_documents_df(spark, with_edge_case_rows(enumerate(texts))), model
        )
    )
    assert [actual[n] for n in range(6)] == [("und", 0)] * 6
    assert all(
        actual[n][0] in SYLLABLES and 0 <= actual[n][1] <= 1
        for n in range(6, len(texts))
    )
    assert actual[None] == actual[len(texts) - 1] and actual[None][0] == "cc"


def test_empty_tables(spark):
    empty_df = make_df(spark, [], "doc_id long, text string, lang string")
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).isEmpty()
    assert collect_by_id(
        identify_languages(make_documents_df(spark, [(1, "kato")]), empty_model)
    ) == {1: ("und", 0)}

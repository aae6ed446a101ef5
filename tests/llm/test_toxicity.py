"""Check the CRF against brute-force enumeration and the toxicity model on held-out documents."""

from itertools import groupby, product
from random import Random

import numpy as np
import pytest
from numpy.testing import assert_allclose

from daybook.llm import crf, queries, toxicity
from daybook.llm.corpus import read_table
from daybook.llm.training_sample import training_sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_df,
    random_text,
    with_edge_case_rows,
)

# Made-up insults.
INSULTS = ["zwixy", "vyxquat", "jowzer", "qwazzle"]


@pytest.mark.parametrize("transition", [-2.0, 0.0, 3.0])
def test_forward_backward_matches_brute_force(monkeypatch, transition):
    monkeypatch.setattr(crf, "_TOKENS_AT_ONCE", 10)
    offsets = np.cumsum([0, 0, 1, 7, 0, 2, 9, 4, 0])
    scores = np.random.default_rng(1).normal(0, 3, offsets[-1])
    marginals, transitions, log_partition = [], 0, 0
    for chain in filter(len, np.split(scores, offsets)):
        tags = np.array(list(product([0, 1], repeat=len(chain))))
        transition_counts = (tags[:, 1:] & tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ chain + transition * transition_counts)
        marginals += list(weights @ tags / weights.sum())
        transitions += weights @ transition_counts / weights.sum()
        log_partition += np.log(weights.sum())
    actual = crf.forward_backward(scores, offsets, transition)
    assert_allclose(actual.marginals, marginals)
    assert_allclose(actual[1:], [transitions, log_partition])


def test_loss_and_gradient_match_brute_force(monkeypatch):
    random = np.random.default_rng(2)
    penalty = 0.1
    objectives = []
    offsets = np.cumsum([0, 3, 0, 1, 6, 5])
    features = np.array([[0, 1, 2, 3], [4, 4, 5, 5]])
    words = random.integers(0, 4, offsets[-1])
    labels = random.random(offsets[-1]) < 0.5

    def brute_force_loss(weights: np.ndarray) -> float:
        *feature_weights, bias, transition = weights
        loss = penalty / 2 * weights @ weights
        for chain, gold_tags in zip(
            np.split(words, offsets), np.split(labels, offsets)
        ):
            scores = [
                bias + sum(feature_weights[n] for n in features[:, word])
                for word in chain
            ]
            tags = np.array(
                [gold_tags, *product([False, True], repeat=len(chain))], bool
            )
            path_scores = tags @ scores + transition * (tags[:, 1:] & tags[:, :-1]).sum(
                axis=1
            )
            loss += np.logaddexp.reduce(path_scores[1:]) - path_scores[0]
        return loss

    def numerical_gradient(weights: np.ndarray) -> list[float]:
        steps = np.eye(len(weights)) * 1e-5
        return [
            (brute_force_loss(weights + s) - brute_force_loss(weights - s)) / 2e-5
            for s in steps
        ]

    def minimize_to_convergence(objective, start, scale, minimize=crf.minimize):
        objectives.append(objective)
        return minimize(objective, start, scale, tolerance=1e-12)

    monkeypatch.setattr(crf, "minimize", minimize_to_convergence)
    fitted_weights = crf.fit(features, words, offsets, labels, penalty)
    for weights in random.normal(0, 2, (3, 8)):
        loss, gradient = objectives[0](weights)
        assert_allclose(
            [loss, *gradient],
            [brute_force_loss(weights), *numerical_gradient(weights)],
            atol=1e-6,
        )
    assert_allclose(numerical_gradient(np.hstack(fitted_weights)), 0, atol=1e-3)


def test_toxicity_scores_match_word_by_word_reference(
    spark, sample_folder, monkeypatch
):
    model = queries.toxicity_model(spark, sample_folder)
    feature_weights = dict(zip(model.features.to_pylist(), model.weights.features))
    transition_matrix = np.array([[1, 1], [1, np.exp(model.weights.transition)]])

    def unary_potentials(word: str) -> np.ndarray:
        feature_names = [word, *(f"{word[:n]}-{n}" for n in (4, 5, 6))]
        return np.exp(
            [
                0,
                model.weights.bias
                + sum(feature_weights.get(name, 0) for name in feature_names),
            ]
        )

    def pass_messages(chain: list[np.ndarray]) -> np.ndarray:
        messages = [np.ones(2)]
        for potential in chain[:-1]:
            messages.append(
                transition_matrix
                @ (messages[-1] * potential)
                / (messages[-1] @ potential)
            )
        return np.array(messages)

    def reference_score(text: str) -> float:
        words = [
            "".join(chars)
            for is_word, chars in groupby(text.lower(), str.isalnum)
            if is_word
        ]
        if not (chain := list(map(unary_potentials, words))):
            return 0
        beliefs = pass_messages(chain) * chain * pass_messages(chain[::-1])[::-1]
        marginals = beliefs[:, 1] / beliefs.sum(axis=1)
        n_toxic_words = max(marginals[marginals >= 0.1].sum(), marginals.max())
        return 1 / (1 + np.exp(-model.curve @ [np.log1p(n_toxic_words), 1]))

    monkeypatch.setattr(queries, "toxicity_model", lambda *_: model)
    actual = collect_by_id(queries.toxicity_scores(spark, sample_folder))
    docs = read_table(spark, sample_folder, "documents").collect()
    expected = [reference_score(row.text or "") for row in docs]
    assert_allclose([actual[row.doc_id][1] for row in docs], expected, atol=1e-9)
    assert [actual[row.doc_id][2] for row in docs] == [
        score >= 0.7 for score in expected
    ]
    assert min(expected) < 0.7 < max(expected)


@pytest.fixture(scope="module")
def labelled() -> list[tuple[int, str, int]]:
    random = Random(8)
    vocabulary = random_text(random, 400).split()
    rows = []
    for doc_id in range(600):
        words = random.choices(vocabulary, k=random.randint(5, 120))
        is_toxic = doc_id % 5 == 0
        for insult in random.choices(INSULTS, k=random.randint(2, 4) * is_toxic):
            words.insert(random.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark, labelled):
    near_duplicates = [(1000 + n, f"zwixy jowzer bystander {n}", 1) for n in range(12)]
    edge_cases = [
        (2000, None, 1),
        (2001, "zwixy", None),
        (None, "plain", 1),
        labelled[0],
    ]
    train_df = make_df(
        spark,
        labelled[:400] + near_duplicates + edge_cases,
        "doc_id long, text string, toxic int",
    )
    return toxicity.train_toxicity_model(train_df, train_df)


def test_drop_toxic_filters_held_out_documents(spark, labelled, model):
    docs_df = make_documents_df(spark, [row[:2] for row in labelled[400:]])
    retained_ids = {row.doc_id for row in toxicity.drop_toxic(docs_df, model).collect()}
    assert retained_ids == {doc_id for doc_id, _, toxic in labelled[400:] if not toxic}


def test_edge_case_rows_and_span_offsets(spark, labelled, model):
    long_clean_text = " ".join(text for _, text, toxic in labelled if not toxic)
    toxic_texts = [f"{long_clean_text} jowzer zwixy", "🩺İ Zwixy, JOWZER! fine qwazzle"]
    texts = [*EDGE_CASE_TEXTS, "bystander bystander", long_clean_text, *toxic_texts]
    actual = collect_by_id(
        toxicity.score_toxicity(
            make_documents_df(spark, with_edge_case_rows(enumerate(texts))), model
        )
    )
    assert actual.pop(None) == actual[len(texts) - 1]
    assert [actual[n] for n in range(5)] == [(0, [])] * 5
    assert [
        text for n, text in enumerate(texts) if not 0 <= actual[n][0] < 0.7
    ] == toxic_texts
    spans = [
        [text[start:end] for start, end in actual[n][1]] for n, text in enumerate(texts)
    ]
    assert list(filter(None, spans)) == [["jowzer zwixy"], ["Zwixy, JOWZER", "qwazzle"]]


def test_train_on_annotated_spans(spark):
    examples = [
        ("you zwixy one", [(4, 9)]),
        ("zwixy you", [(0, 5)]),
        ("you are the one", []),
    ] * 20
    docs_df = make_documents_df(spark, [(1, "the zwixy"), (2, "are you")])
    actual = collect_by_id(
        toxicity.score_toxicity(docs_df, toxicity.train_on_spans(examples))
    )
    assert actual[1][0] > 0.7 > actual[2][0] and actual[1][1] == [(4, 9)]


def test_empty_tables(spark):
    empty_df = make_df(spark, [], "doc_id long, text string, toxic int")
    untrained_model = toxicity.train_toxicity_model(empty_df, empty_df)
    assert toxicity.score_toxicity(empty_df, untrained_model).isEmpty()
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, [(1, "zwixy")]), untrained_model
    )
    assert collect_by_id(scored_df) == {1: (0, [])}


def test_training_sample_is_bounded_balanced_and_untruncated(spark):
    df = spark.range(1000).selectExpr(
        "id AS doc_id",
        "lpad(string(id), if(id = 0, 5000, 10)) AS text",
        "id < 20 AS label",
    )
    texts, labels = training_sample(df, df, max_documents=100, max_bytes=900)
    assert [len(text) for text in texts] == [10] * 90 and sum(labels) == 19

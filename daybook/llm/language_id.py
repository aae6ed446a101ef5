"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams of length one to four
that two texts share, normalized so that a text has kernel value 1 with itself. One one-vs-rest
regression is fitted per language, using the Nyström approximation with a few landmark texts.

The kernel is a dot product of binary presence vectors, so the landmarks and their coefficients are
combined into a weight matrix once. Scoring a batch of texts then takes a single product with its
sparse presence matrix.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import arrays
from daybook.llm.corpus import select_texts
from daybook.llm.training_sample import training_sample

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# The n-gram hash and the text's index in its batch are packed into 32 bits for fast sorting.
_NGRAM_HASH_BITS = 22
_TEXTS_PER_BATCH = 256
_MAX_BATCH_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint32(2654435761)


class LanguageModel(NamedTuple):
    """Linear model with a ``weights`` row per language and a column per n-gram in ``grams``."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    n_landmarks: int = 512,
    ridge: float = 0.01,
    max_documents: int = 6000,
    max_bytes: int = 24 << 20,
) -> LanguageModel:
    """Fit a language identification model on the ``text`` and ``lang`` columns.

    The training sample is balanced across languages and capped at ``max_documents`` documents and
    ``max_bytes`` in total. Its first ``n_landmarks`` documents are the landmarks. Rows with no
    language, no id or no letters are ignored. If none remain, the model always predicts ``und``.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = zip(*training_sample(docs, labels, max_documents, max_bytes))
    sample = [(text, language) for text, language in sample if _has_letter(text)]
    if not sample:
        return LanguageModel(
            [UNDETERMINED], np.zeros(0, np.uint32), np.zeros((1, 0), np.float32)
        )
    languages = sorted({language for _, language in sample})
    targets = np.array(
        [[language == label for label in languages] for _, language in sample], float
    )
    ngram_sets = [
        ngrams[start:end]
        for ngrams, offsets in _iter_ngram_hashes([text for text, _ in sample])
        for start, end in pairwise(offsets)
    ]
    landmarks = ngram_sets[:n_landmarks]
    ngrams = arrays.distinct(np.concatenate(landmarks))
    column_index = _build_column_index(ngrams)

    kernel = _cosine_kernel(ngram_sets, landmarks, column_index)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[: len(landmarks)])
    whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    features = kernel @ whitening
    normal_matrix = features.T @ features + ridge * np.eye(features.shape[1])
    coefficients = whitening @ np.linalg.solve(normal_matrix, features.T @ targets)

    weights = np.zeros((len(languages), len(ngrams)))
    for landmark, landmark_coefs in zip(landmarks, coefficients):
        weights[:, column_index[landmark]] += landmark_coefs[:, None] / np.sqrt(
            len(landmark)
        )
    return LanguageModel(languages, ngrams, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the predicted language's regression output, clipped to [0, 1]. Ties are broken
    alphabetically. Null texts and texts without letters get ``und`` with score 0. Texts are never
    truncated, and duplicate rows and rows with a null id are scored like any other. Empty input
    produces empty output. No shuffle is required.
    """

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_index = _build_column_index(model.grams)
        weights = np.pad(model.weights, ((0, 0), (0, 1)))
        labels = pa.array([*model.languages, UNDETERMINED])
        for batch in arrays.split_text_batches(batches, _MAX_BATCH_BYTES):
            texts = batch["text"].to_pylist()
            raw_scores = np.hstack(
                [
                    _apply_weights(weights, column_index[ngrams], offsets)
                    for ngrams, offsets in _iter_ngram_hashes(texts)
                ]
            )
            has_letter = np.array([_has_letter(text) for text in texts])
            predictions = labels.take(
                np.where(has_letter, raw_scores.argmax(axis=0), len(labels) - 1)
            )
            scores = np.where(has_letter, raw_scores.max(axis=0).clip(0, 1), 0.0)
            yield pa.record_batch(
                [batch["doc_id"], predictions, scores], ["doc_id", "lang_pred", "score"]
            )

    return select_texts(docs).mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double"
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _iter_ngram_hashes(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct n-gram hashes and row offsets per batch, with one non-empty row per text."""
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        batch = texts[start : start + _TEXTS_PER_BATCH]
        code_points, offsets = arrays.to_normalized_code_points(
            batch, _is_letter_or_mark
        )
        row_keys = np.arange(len(batch) + 1, dtype=np.uint32) << _NGRAM_HASH_BITS
        rows = np.repeat(row_keys[:-1], np.diff(offsets))
        hashes = np.ones(len(code_points), np.uint32)
        keys = []
        for shift in range(_MAX_NGRAM_LENGTH):
            count = len(code_points[shift:])
            hashes = (hashes[:count] ^ code_points[shift:]) * _HASH_MULTIPLIER
            is_within_text = rows[:count] == rows[shift:]
            keys.append(
                arrays.distinct(
                    (rows[:count] | hashes >> 32 - _NGRAM_HASH_BITS)[is_within_text]
                )
            )
        keys = arrays.distinct(np.concatenate(keys))
        yield keys & (1 << _NGRAM_HASH_BITS) - 1, np.searchsorted(keys, row_keys)


def _build_column_index(ngrams: np.ndarray) -> np.ndarray:
    """Map each hash to its index in ``ngrams``, or to ``len(ngrams)`` if out of vocabulary."""
    column_index = np.full(1 << _NGRAM_HASH_BITS, len(ngrams), np.int32)
    column_index[ngrams] = np.arange(len(ngrams))
    return column_index


def _cosine_kernel(
    ngram_sets: list[np.ndarray], landmarks: list[np.ndarray], column_index: np.ndarray
) -> np.ndarray:
    presence_bits = np.zeros(
        (column_index.max() + 1, (len(landmarks) + 7) // 8), np.uint8
    )
    for i, landmark in enumerate(landmarks):
        presence_bits[column_index[landmark], i // 8] |= 128 >> i % 8
    overlaps = [
        np.unpackbits(
            presence_bits[column_index[ngrams]], axis=1, count=len(landmarks)
        ).sum(0, np.int32)
        for ngrams in ngram_sets
    ]
    return overlaps / np.sqrt(
        np.outer(list(map(len, ngram_sets)), list(map(len, landmarks)))
    )


def _apply_weights(
    weights: np.ndarray, columns: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Multiply ``weights`` by L2-normalized presence vectors given as CSR columns and offsets."""
    sums = [
        np.add.reduceat(language_weights[columns], offsets[:-1])
        for language_weights in weights
    ]
    return sums / np.sqrt(np.diff(offsets))

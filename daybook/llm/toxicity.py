"""Detect toxic spans and score documents with a linear-chain conditional random field (CRF).

Each document is one sequence of words, each tagged toxic or clean. A word's features are the word
itself and its prefixes of four to six characters, which generalize to unlabelled inflections. The
model is trained on a bounded sample, and inference runs map-side without a shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import arrays, crf
from daybook.llm.corpus import text_or_empty
from daybook.llm.training_sample import training_sample

TOXICITY_THRESHOLD = 0.7

_PREFIX_LENGTHS = (6, 5, 4)
_SLAB_BYTES, _FOLDED_BYTES = 1 << 20, 256 << 10
_FIELD_PENALTY = 0.1
_CURVE_PENALTY = 0.05
_NEGLIGIBLE_WEIGHT = 0.01
# Smaller marginals are not summed; otherwise a long enough clean text would score as toxic.
_MIN_ADDED_MARGINAL = 0.1
# A cue's minimum toxic document count, and minimum lift (rate in toxic vs. clean documents).
_MIN_CUE_DOCUMENTS, _MIN_CUE_LIFT = 3, 4
# Benign words can share a prefix with a cue, so a toxic word must reach this lift on its own.
_MIN_WORD_LIFT = 10


class ToxicityModel(NamedTuple):
    """CRF weights and the logistic calibration that maps expected toxic word counts to scores."""

    features: pa.Array
    weights: crf.Weights
    curve: np.ndarray


class _Tokens(NamedTuple):
    """Tokenized texts, with each token's vocabulary index and character offsets."""

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 4000,
    max_bytes: int = 16 << 20
) -> ToxicityModel:
    """Train the model on document-level ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    Token labels are inferred first. All tokens in clean documents are clean, and tokens in toxic
    documents are toxic if they have a cue: a feature that discriminates toxic from clean documents.
    Training uses at most ``max_documents`` labelled documents totalling at most ``max_bytes``. Null
    labels are ignored. Unless both classes are present, the model flags nothing as toxic.
    """
    labels = labels.select("doc_id", (F.col("toxic").cast("int") == 1).alias("label"))
    texts, is_toxic = training_sample(docs, labels, max_documents, max_bytes)
    tokens = _tokenize(texts)
    is_toxic = np.array(is_toxic, bool)
    model = _fit(tokens, _infer_token_labels(tokens, is_toxic), is_toxic)
    pa.default_memory_pool().release_unused()
    return model


def train_on_spans(
    examples: Sequence[tuple[str, Sequence[tuple[int, int]]]],
) -> ToxicityModel:
    """Train the model on hand-annotated texts, each paired with the offsets of its toxic spans."""
    tokens = _tokenize([text for text, _ in examples])
    token_labels = np.zeros(len(tokens.words), bool)
    for row, (_, spans) in enumerate(examples):
        row_slice = slice(*tokens.offsets[row : row + 2])
        for start, end in spans:
            token_labels[row_slice] |= (tokens.starts[row_slice] < end) & (
                tokens.ends[row_slice] > start
            )
    return _fit(tokens, token_labels, np.array([bool(spans) for _, spans in examples]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and toxic ``spans``.

    Word marginals are summed into an expected toxic word count, and the score is the probability
    that a labelled document with that count is toxic. A span is a run of words with marginals
    above 0.5, given as zero-based character offsets with an exclusive end.

    Null texts and texts without words score 0. Texts are never truncated. Rows with a null id and
    duplicate rows are scored like any other, and empty input gives empty output.
    """
    scored_df = docs.select(
        F.col("doc_id").cast("long"), _predict_toxicity(model).alias("toxicity")
    )
    return scored_df.select("doc_id", "toxicity.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.filter(_predict_toxicity(model)["score"] < threshold)


def _predict_toxicity(model: ToxicityModel) -> Column:
    @F.arrow_udf("score double, spans array<struct<start: int, end: int>>")
    def predict(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for chunk in arrays.split_text_batches(batches, _SLAB_BYTES):
            tokens = _tokenize(chunk["text"])
            marginals = _compute_marginals(tokens, model.features, model.weights)
            scores = _logistic(model.curve @ _calibration_features(tokens, marginals))
            results = [
                scores * (np.diff(tokens.offsets) > 0),
                _extract_spans(tokens, marginals > 0.5),
            ]
            yield pa.StructArray.from_arrays(results, ["score", "spans"])

    return predict(text_or_empty())


def _tokenize(texts: Sequence[str] | pa.Array) -> _Tokens:
    normalized = []
    token_spans = [np.zeros((0, 2), np.int32)]
    counts = []
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    for chunk in arrays.split_text_batches([batch], _FOLDED_BYTES):
        code_points, text_offsets = arrays.to_normalized_code_points(
            chunk["text"].to_pylist(), str.isalnum
        )
        bounds = np.flatnonzero(np.diff(code_points != arrays.SPACE)).reshape(-1, 2)
        n_tokens = np.diff(np.searchsorted(bounds[:, 0], text_offsets))
        normalized.append(code_points.tobytes().decode("utf-32-le"))
        token_spans.append(
            (bounds - text_offsets[:-1, None].repeat(n_tokens, axis=0)).astype(np.int32)
        )
        counts += n_tokens.tolist()
    vocabulary, words, _ = arrays.split_words(pa.array(normalized, pa.string()))
    return _Tokens(
        vocabulary,
        words,
        arrays.lengths_to_offsets(counts),
        *np.concatenate(token_spans).T
    )


def _feature_names(vocabulary: pa.Array) -> pa.Array:
    """Return the full words, followed by their prefixes of each length."""
    prefixes = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, n), str(n), "-"
        )
        for n in _PREFIX_LENGTHS
    )
    return pa.concat_arrays([vocabulary, *prefixes])


def _reshape_by_word(feature_values: np.ndarray) -> np.ndarray:
    return feature_values.reshape(1 + len(_PREFIX_LENGTHS), -1)


def _fit(
    tokens: _Tokens, token_labels: np.ndarray, is_toxic: np.ndarray
) -> ToxicityModel:
    if not token_labels.any():
        all_clean_weights = crf.Weights(np.zeros(0), -np.inf, 0.0)
        return ToxicityModel(
            pa.array([], pa.string()), all_clean_weights, np.array([0, -np.inf])
        )
    dict_encoded = _feature_names(tokens.vocabulary).dictionary_encode()
    features = _reshape_by_word(dict_encoded.indices.to_numpy())
    weights = crf.fit(
        features, tokens.words, tokens.offsets, token_labels, _FIELD_PENALTY
    )
    keep_mask = np.abs(weights.features) > _NEGLIGIBLE_WEIGHT
    names = dict_encoded.dictionary.filter(keep_mask)
    weights = weights._replace(features=weights.features[keep_mask])
    inputs = _calibration_features(tokens, _compute_marginals(tokens, names, weights))

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = coefs @ inputs
        l2_grad = _CURVE_PENALTY * coefs
        loss = np.sum(np.logaddexp(0, logits) - logits * is_toxic) + l2_grad @ coefs / 2
        return loss, inputs @ (_logistic(logits) - is_toxic) + l2_grad

    return ToxicityModel(
        names, weights, crf.minimize(loss_and_gradient, np.zeros(2), np.ones(2))
    )


def _compute_marginals(
    tokens: _Tokens, features: pa.Array, weights: crf.Weights
) -> np.ndarray:
    indices = (
        pc.index_in(_feature_names(tokens.vocabulary), features)
        .fill_null(-1)
        .to_numpy()
    )
    scores = (
        _reshape_by_word(np.append(weights.features, 0)[indices]).sum(axis=0)
        + weights.bias
    )
    return crf.forward_backward(
        scores[tokens.words], tokens.offsets, weights.transition
    ).marginals


def _calibration_features(tokens: _Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return each text's log-scaled expected toxic word count and an intercept term."""
    rows = arrays.offsets_to_row_indices(tokens.offsets)
    n_texts = len(tokens.offsets) - 1
    expected = np.zeros(n_texts)
    np.add.at(expected, rows, marginals * (marginals >= _MIN_ADDED_MARGINAL))
    np.maximum.at(expected, rows, marginals)
    return np.stack([np.log1p(expected), np.ones(n_texts)])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_spans(tokens: _Tokens, is_toxic: np.ndarray) -> pa.ListArray:
    indices = np.flatnonzero(is_toxic)
    # The run id is constant across consecutive toxic tokens in a text and increases between runs.
    run_ids = (
        indices
        - np.arange(len(indices))
        + np.searchsorted(tokens.offsets, indices, "right")
    )
    first = indices[arrays.run_start_mask(run_ids)]
    last = indices[arrays.run_start_mask(run_ids[::-1])[::-1]]
    spans = pa.StructArray.from_arrays(
        [tokens.starts[first], tokens.ends[last]], ["start", "end"]
    )
    return arrays.list_array(spans, np.searchsorted(first, tokens.offsets))


def _infer_token_labels(tokens: _Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Infer token-level labels from document-level labels."""
    rows = arrays.offsets_to_row_indices(tokens.offsets)
    if is_toxic[rows].all() or not is_toxic[rows].any():
        return np.zeros(len(rows), bool)
    features = _reshape_by_word(
        _feature_names(tokens.vocabulary).dictionary_encode().indices.to_numpy()
    )
    row_idx, word_idx = np.divmod(arrays.distinct(rows << 32 | tokens.words), 1 << 32)
    n_toxic, n_clean = np.zeros((2, features.max() + 1))

    def has_min_lift(min_lift: float) -> np.ndarray:
        return n_toxic / is_toxic.sum() >= min_lift * n_clean / (~is_toxic).sum()

    pairs = []
    for feature_group in features:
        doc_idx, feature_idx = np.divmod(
            arrays.distinct(row_idx << 32 | feature_group[word_idx]), 1 << 32
        )
        n_toxic += np.bincount(feature_idx, is_toxic[doc_idx], len(n_toxic))
        n_clean += np.bincount(feature_idx, ~is_toxic[doc_idx], len(n_clean))
        is_candidate = has_min_lift(_MIN_CUE_LIFT) & (n_toxic >= _MIN_CUE_DOCUMENTS)
        pairs.append(
            np.stack([feature_idx, doc_idx])[
                :, is_candidate[feature_idx] & is_toxic[doc_idx]
            ]
        )
    feature_idx, doc_idx = np.hstack(pairs)
    ids, candidate_idx = np.unique(feature_idx, return_inverse=True)
    doc_sizes = np.bincount(row_idx, minlength=len(is_toxic))
    is_word = np.isin(ids, features[0])
    is_cue = np.zeros(len(n_toxic), bool)
    is_cue[
        ids[
            _choose_cues(
                candidate_idx, doc_idx, n_clean[ids], is_word, is_toxic, doc_sizes
            )
        ]
    ] = True
    # Treat a prefix shared by several cue words as a cue, to catch their rarer inflections.
    n_cue_words = np.bincount(
        features[:, is_cue[features].any(axis=0)].ravel(), None, len(n_toxic)
    )
    is_cue |= (n_cue_words >= 2) & has_min_lift(_MIN_CUE_LIFT)
    is_toxic_word = (
        is_cue[features].any(axis=0) & has_min_lift(_MIN_WORD_LIFT)[features[0]]
    )
    return is_toxic_word[tokens.words] & is_toxic[rows]


def _choose_cues(
    candidate_idx: np.ndarray,
    doc_idx: np.ndarray,
    n_clean: np.ndarray,
    is_word: np.ndarray,
    is_toxic: np.ndarray,
    doc_sizes: np.ndarray,
) -> list[int]:
    """Greedily select cues from (candidate feature, toxic document containing it) pairs.

    A cue must cover toxic documents that no earlier cue covers, with a likelihood ratio against
    chance of at least the number of documents. Alternatively, a full word qualifies if it reaches
    that ratio when its largest document overlap with any one cue is counted only once. This rejects
    benign words from heavily duplicated toxic texts. Candidates are selected in order of precision,
    so an overly short prefix has no documents left to cover.
    """
    n_toxic = np.bincount(candidate_idx, minlength=len(n_clean))
    cues = []
    is_uncovered = is_toxic.copy()
    max_overlap = np.ones(len(n_clean))

    def log_likelihood_ratio(count: np.ndarray, doc_mask: np.ndarray) -> np.ndarray:
        base_rate = (doc_sizes[doc_mask].sum() + 1) / (
            doc_sizes[doc_mask | ~is_toxic].sum() + 2
        )
        rate = np.clip(count / np.maximum(count + n_clean, 1), base_rate, 1 - 1e-9)
        llr = count * np.log(rate / base_rate) + n_clean * np.log(
            (1 - rate) / (1 - base_rate)
        )
        return np.where(count >= _MIN_CUE_DOCUMENTS, llr, 0)

    while True:
        n_uncovered = np.bincount(candidate_idx, is_uncovered[doc_idx], len(n_clean))
        n_independent = (n_toxic - max_overlap + 1) * is_word
        best_llr = np.maximum(
            log_likelihood_ratio(n_uncovered, is_uncovered),
            log_likelihood_ratio(n_independent, is_toxic),
        )
        is_significant = best_llr >= np.log(len(is_toxic))
        if not is_significant.any():
            return cues
        cues.append(int(np.argmax(is_significant * n_toxic / (n_clean + 1))))
        has_cue = (
            np.bincount(doc_idx[candidate_idx == cues[-1]], minlength=len(is_toxic)) > 0
        )
        is_uncovered &= ~has_cue
        max_overlap = np.maximum(
            max_overlap, np.bincount(candidate_idx, has_cue[doc_idx], len(n_clean))
        )

"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams weighted by TF-IDF. The weights are learned by FTRL-Proximal
(McMahan et al., 2013), whose L1 penalty leaves most of them at zero. Probabilities are calibrated
by temperature scaling on a separate calibration split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct

from officepulse.llm.arrays import (
    code_points,
    count_features,
    list_array,
    offsets,
    parent_indices,
    concat_ranges,
    slices,
    window_hashes,
)
from officepulse.llm.corpus import stored, select_texts, text_or_empty
from officepulse.llm.training import (
    MAX_SAMPLE_BYTES,
    is_held_out,
    map_texts,
    training_sample,
    limit_sample_bytes,
)
from officepulse.workspace import release, ensure_parallelism

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3)
FEATURE_BITS = 18
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and resource limits.

    Attributes:
        max_examples: maximum number of labelled documents, split evenly across languages.
        max_bytes: maximum total size of the sampled texts.
        calibration_share: one in this many examples per language is reserved for calibration.
        alpha, beta: FTRL's learning rate for a weight is ``alpha / (beta + its gradients' norm)``.
        l1, l2: elastic net regularization strengths.
        max_languages: maximum number of labels, each of which uses up to 3 MB during training.
    """

    max_examples: int = 6_000
    max_bytes: int = MAX_SAMPLE_BYTES
    calibration_share: int = 5
    batch_size: int = 16
    epochs: int = 2
    min_steps: int = 200
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    max_languages: int = 500


class SparseVectors(NamedTuple):
    """Sparse rows stored as flat ``features`` and ``values`` arrays, with per-row ``counts``."""

    features: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> SparseVectors:
        """Select rows by index."""
        entries = concat_ranges(offsets(self.counts)[rows], self.counts[rows])
        return SparseVectors(
            self.features[entries], self.values[entries], self.counts[rows]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute a logit per row and language, given one row of ``weights`` per language."""
        rows = parent_indices(self.counts)
        n_rows = len(self.counts)
        logits = [
            np.bincount(rows, coefs[self.features] * self.values, n_rows)
            for coefs in weights
        ]
        return np.column_stack(logits)


class LanguageModel(NamedTuple):
    """A fitted model. ``columns`` maps features to columns of ``weights``; column 0 is all zeros."""

    languages: list[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the most likely language of each text and its probability."""
        labels = pa.repeat(UNDETERMINED, len(texts))
        probabilities = np.zeros(len(texts))
        if self.languages:
            vectors = tf_idf(texts, self.idf)
            logits = vectors._replace(features=self.columns[vectors.features]).times(
                self.weights
            )
            labels = pa.array(self.languages).take(logits.argmax(axis=1))
            probabilities = np.exp(log_softmax(logits / self.temperature).max(axis=1))
        has_letter = pc.match_substring_regex(texts, _LETTER)
        return {
            "lang_pred": pc.if_else(has_letter, labels, UNDETERMINED),
            "score": pc.if_else(has_letter, probabilities, 0.0),
        }


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    characters = code_points(pc.utf8_lower(texts))
    return count_features(
        (window_hashes(*characters, n) for n in NGRAM_LENGTHS), FEATURE_BITS
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    """Compute L2-normalized TF-IDF vectors from log-scaled n-gram counts."""
    rows, features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    values /= np.sqrt(np.bincount(rows, values * values))[rows]
    return SparseVectors(features, values, np.bincount(rows, minlength=len(texts)))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature over ``docs``, pre-aggregating per partition.

    An extra feature, present in every document, counts the documents in the same pass.
    """
    n_features = (1 << FEATURE_BITS) + 1

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features, np.int64)
        for chunk in slices(batches):
            np.add.at(counts, _ngram_counts(chunk["text"])[1], 1)
            counts[-1] += len(chunk)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = select_texts(docs).mapInArrow(
        count_doc_frequencies, "feature long, documents long"
    )
    features, doc_counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    frequencies = np.zeros(n_features)
    frequencies[features.to_numpy()] = doc_counts.to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def fit_ftrl(
    vectors: SparseVectors, targets: np.ndarray, n_features: int, config: TrainingConfig
) -> np.ndarray:
    """Fit a row of ``n_features`` weights for each column of the one-hot ``targets``."""
    linear_acc, grad_sq_sum = np.zeros((2, targets.shape[1], n_features), np.float32)

    def compute_weights(columns: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = linear_acc[:, columns] - linear_acc[:, columns].clip(
            -config.l1, config.l1
        )
        inverse_lr = (config.beta + np.sqrt(grad_sq_sum[:, columns])) / config.alpha
        return -soft_thresholded / (inverse_lr + config.l2)

    n_batches = -(-len(targets) // config.batch_size)
    rng = np.random.default_rng(0)
    for _ in range(max(config.epochs, config.min_steps // n_batches)):
        for rows in np.array_split(rng.permutation(len(targets)), n_batches):
            batch = vectors.take(rows)
            active_ids, local_ids = np.unique(batch.features, return_inverse=True)
            weights = compute_weights(active_ids)
            logits = batch._replace(features=local_ids).times(weights)
            errors = np.exp(log_softmax(logits)) - targets[rows]
            entry_grads = (
                np.repeat(error, batch.counts) * batch.values for error in errors.T
            )
            gradient = np.array(
                [
                    np.bincount(local_ids, grads, len(active_ids))
                    for grads in entry_grads
                ]
            )
            prev_norm = np.sqrt(grad_sq_sum[:, active_ids])
            grad_sq_sum[:, active_ids] += gradient**2
            inverse_lr_delta = (
                np.sqrt(grad_sq_sum[:, active_ids]) - prev_norm
            ) / config.alpha
            linear_acc[:, active_ids] += gradient - inverse_lr_delta * weights
    return compute_weights(slice(None))


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 if there are no examples.

    Laplace smoothing of the targets prevents overconfidence on a small, error-free sample.
    """
    n_examples, n_classes = targets.shape
    if not n_examples:
        return 1.0
    smoothed = (targets * n_examples + 1) / (n_examples + n_classes)
    candidates = np.geomspace(0.1, 10, 201)
    return float(
        min(candidates, key=lambda t: -(smoothed * log_softmax(logits / t)).sum())
    )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the documents that contain a letter, have a ``lang`` and are not held out.

    Document frequencies are computed over all of them, and the weights are fitted on a bounded
    sample. If no document qualifies, the model predicts ``und`` for every text.
    """
    is_eligible = ~is_held_out() & col("lang").isNotNull() & col("text").rlike(_LETTER)
    train_docs = docs.select("doc_id", "text", "lang").filter(is_eligible)
    idf = inverse_document_frequencies(train_docs)

    def vectorize(texts: pa.Array) -> dict[str, pa.Array]:
        features, values, counts = tf_idf(texts, idf)
        entries = {"features": features.astype(np.int32), "values": values}
        return {name: list_array(flat, counts) for name, flat in entries.items()}

    labels = train_docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = stored(
        training_sample(train_docs, labels, config.max_examples, balanced=True)
    )
    capped_sample = limit_sample_bytes(sample, config.max_bytes)
    examples = map_texts(
        capped_sample, vectorize, "features array<int>, values array<float>"
    )
    model = fit_language_model(examples.toArrow(), idf, config)
    release(sample)
    # Return the freed examples' memory to the OS so a long-running job does not retain it.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return model


def fit_language_model(
    examples: pa.Table, idf: np.ndarray, config: TrainingConfig
) -> LanguageModel:
    """Fit weights and temperature to rows of ``rank``, ``label``, ``features`` and ``values``."""
    columns = np.zeros(len(idf), np.int32)
    order = np.argsort(examples["rank"].to_numpy())
    languages, class_ids = np.unique(
        examples["label"].take(order).to_pylist(), return_inverse=True
    )
    if not len(languages):
        return LanguageModel([], idf, columns, np.zeros((0, 1), np.float32), 1.0)
    if len(languages) > config.max_languages:
        raise ValueError(f"there are more than {config.max_languages} languages")
    features = [row.values.to_numpy() for row in examples["features"]]
    values = [row.values.to_numpy() for row in examples["values"]]
    for row in features:
        columns[row] = 1
    seen_features = np.flatnonzero(columns)
    columns[seen_features] = np.arange(len(seen_features))

    def select_vectors(mask: np.ndarray) -> SparseVectors:
        rows = order[mask]
        return SparseVectors(
            np.concatenate(
                [np.empty(0, np.int32), *(columns[features[row]] for row in rows)]
            ),
            np.concatenate([np.empty(0, np.float32), *(values[row] for row in rows)]),
            np.array([len(values[row]) for row in rows], np.int64),
        )

    targets = np.eye(len(languages), dtype=np.float32)[class_ids]
    is_calibration = (targets.cumsum(axis=0) * targets).sum(
        axis=1
    ) % config.calibration_share == 0
    weights = fit_ftrl(
        select_vectors(~is_calibration),
        targets[~is_calibration],
        len(seen_features),
        config,
    )
    temperature = fit_temperature(
        select_vectors(is_calibration).times(weights), targets[is_calibration]
    )
    is_nonzero = weights.any(axis=0)
    columns[seen_features] = is_nonzero * np.cumsum(is_nonzero)
    pruned_weights = np.pad(weights[:, is_nonzero], ((0, 0), (1, 0)))
    return LanguageModel(languages.tolist(), idf, columns, pruned_weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and confidence ``score``.

    Predictions use the full text and no other column. A null text, or one without a letter, gets
    ``und`` with score 0. Ties go to the language that sorts first. Duplicate rows and null IDs are
    preserved, and empty input returns no rows.
    """
    return _with_language_prediction(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, predicted to be in a ``wanted`` language with at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. Texts without a letter are always dropped.
    A model with no languages keeps all other texts, or raises ``ValueError`` if ``wanted`` is set.
    """
    if not model.languages:
        if wanted is not None:
            raise ValueError("the model has learned no language, so none can be chosen")
        return docs.filter(col("text").rlike(_LETTER))
    prediction = col("guess")
    is_wanted = prediction["lang_pred"].isin(
        model.languages if wanted is None else wanted
    )
    is_confident = (prediction["score"] >= min_score) & (prediction["score"] > 0)
    return (
        _with_language_prediction(docs, model)
        .filter(is_wanted & is_confident)
        .select("row.*")
    )


def _with_language_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predict = LanguageModel(*broadcast_model.value).predict
        chunks = slices([pa.record_batch({"text": texts})])
        predictions = [pa.record_batch(predict(chunk["text"])) for chunk in chunks]
        return pa.concat_batches(predictions).to_struct_array()

    text = make_valid_utf8(text_or_empty())
    return ensure_parallelism(docs).select(
        struct("*").alias("row"), predict_language(text).alias("guess")
    )

"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a small latent vector, and each pair of terms in a text adds the
dot product of their vectors. The model can therefore learn that an insult and a group name are
toxic together but harmless apart, which a linear model cannot, at a cost linear in text length.

Every hashed term has parameters. A lasso penalty on the weights and a group lasso penalty on the
vectors keep most of them at zero. A term's vector can be non-zero even when its weight is zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from officepulse.llm.arrays import (
    count_features,
    is_in_term,
    list_array,
    offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
    sigmoid,
    span_hashes,
    spans,
    sums_per_text,
)
from officepulse.llm.corpus import stored, select_texts
from officepulse.llm.training import (
    MAX_SAMPLE_BYTES,
    binary_labels,
    map_texts,
    training_sample,
    limit_sample_bytes,
)
from officepulse.workspace import release

TERM_BITS = 28
STEM_BYTES = 4
# Non-ASCII separators, such as curly quotes, dashes and no-break spaces.
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

# Random initialisation scale for the vector of a term that occurs in every text, and the initial
# AdaGrad accumulator value, which damps a vector's first updates.
_START_SCALE, _FACTOR_INERTIA = 0.1, 100.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the factorization machine.

    Attributes:
        max_examples, max_bytes: size limits for the labelled training sample.
        factors: latent vector dimension. With 0 the model is plain logistic regression.
        epochs, min_steps, batch_size, learning_rate: AdaGrad optimiser settings.
        weight_penalty, factor_penalty: regularisation strengths, relative to the summed loss. Both
            scale with the square root of a term's document frequency, as sampling noise does. The
            factor penalty also scales with the number of terms in each of those texts, since the
            many pairs in a long text could overfit any label.
    """

    max_examples: int = 20_000
    max_bytes: int = MAX_SAMPLE_BYTES
    factors: int = 8
    epochs: int = 3
    min_steps: int = 200
    batch_size: int = 64
    learning_rate: float = 0.5
    weight_penalty: float = 0.4
    factor_penalty: float = 0.015


class TermBags(NamedTuple):
    """Sparse document-term matrix: term ``columns``, ``values`` and entry ``counts`` per text."""

    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def of_texts(self, rows: np.ndarray) -> TermBags:
        """Select the bags at the given row indices."""
        entries = concat_ranges(offsets(self.counts)[rows], self.counts[rows])
        return TermBags(self.columns[entries], self.values[entries], self.counts[rows])

    def of_terms(self, term_mask: np.ndarray) -> TermBags:
        """Keep only the terms selected by ``term_mask`` and reindex their columns."""
        entry_mask = term_mask[self.columns]
        columns = offsets(term_mask)[self.columns[entry_mask]]
        return TermBags(
            columns, self.values[entry_mask], sums_per_text(entry_mask, self.counts)
        )


class FactorizationMachine(NamedTuple):
    """A weight and a row of ``factors`` for each of the hashed ``terms``; all others are zero."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, bags: TermBags) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-odds and the sum of its terms' latent vectors.

        Pairwise interactions equal half the difference between the squared sum and sum of squares.
        """
        num_texts = len(bags.counts)
        has_vector = self.factors.any(axis=1)
        linear = np.bincount(
            parent_indices(bags.counts),
            self.weights[bags.columns] * bags.values,
            num_texts,
        )
        columns, values, counts = bags.of_terms(has_vector)
        vectors = self.factors[has_vector][columns] * values[:, None]
        rows = parent_indices(counts)
        vector_sums = _sum_by(rows, vectors, num_texts)
        interactions = _l2_norms(vector_sums) ** 2 - np.bincount(
            rows, _l2_norms(vectors) ** 2, num_texts
        )
        return self.bias + linear + interactions / 2, vector_sums


def _sum_by(keys: np.ndarray, matrix: np.ndarray, num_groups: int) -> np.ndarray:
    sums = [np.bincount(keys, column, num_groups) for column in matrix.T]
    return np.reshape(sums, (matrix.shape[1], num_groups)).T


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and feature value of each distinct term in each text.

    Terms are lower-cased words and their prefixes, which act as stems shared by inflected forms.
    The value is a saturating term frequency: 1 for a single occurrence, approaching 2 for many.
    """
    data, bounds = raw_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
    )
    starts, lengths, counts = spans(is_in_term(data), bounds)
    words = span_hashes(data, starts, lengths)
    stems = ~span_hashes(data, starts, np.minimum(lengths, STEM_BYTES))
    rows, hashes, term_freqs = count_features(
        [(words, counts), (stems, counts)], TERM_BITS
    )
    return rows, hashes.astype(np.int32), (2 - 1 / term_freqs).astype(np.float32)


def bags_of_terms(texts: pa.Array, terms: pd.Index) -> TermBags:
    """Vectorise texts over the vocabulary ``terms``, dropping out-of-vocabulary terms."""
    rows, hashes, values = hashed_terms(texts)
    columns = terms.get_indexer(hashes)
    in_vocab = columns >= 0
    return TermBags(
        columns[in_vocab],
        values[in_vocab],
        np.bincount(rows[in_vocab], minlength=len(texts)),
    )


class _AdaGradTrainer:
    """Proximal AdaGrad on the regularised logistic loss. A step updates only its batch's terms.

    A term's penalty is split evenly across its occurrences, so each epoch applies it in full.
    """

    def __init__(
        self, holders: np.ndarray, labels: np.ndarray, training: TrainingConfig
    ):
        initial_factors = np.random.default_rng(0).standard_normal(
            (len(holders), training.factors), "f4"
        )
        initial_factors *= _START_SCALE * np.sqrt(holders / len(labels))[:, None]
        self.bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
        self.weights = np.zeros(len(holders))
        self.factors = initial_factors
        self._training = training
        self._per_use = 1 / np.sqrt(holders)
        self._bias_squares = 1.0
        self._weight_squares = np.ones(len(holders))
        self._factor_squares = np.full(len(holders), _FACTOR_INERTIA)

    def step(self, bags: TermBags, labels: np.ndarray, lr: float) -> None:
        columns, terms = pd.factorize(bags.columns)
        bags = bags._replace(columns=columns)
        model = FactorizationMachine(
            terms, self.bias, self.weights[terms], self.factors[terms]
        )
        logits, vector_sums = model.logits(bags)
        errors = sigmoid(logits) - labels
        self._bias_squares += errors.sum() ** 2
        self.bias -= lr * errors.sum() / np.sqrt(self._bias_squares)
        self._step_weights(terms, bags, errors, lr)
        self._step_factors(terms, bags, errors, vector_sums, lr)

    def _step_weights(
        self, terms: np.ndarray, bags: TermBags, errors: np.ndarray, lr: float
    ) -> None:
        gradient = np.bincount(
            bags.columns, np.repeat(errors, bags.counts) * bags.values
        )
        penalty = (
            self._training.weight_penalty
            * self._per_use[terms]
            * np.bincount(bags.columns)
        )
        self._weight_squares[terms] += gradient**2
        step_sizes = lr / np.sqrt(self._weight_squares[terms])
        updated = self.weights[terms] - step_sizes * gradient
        self.weights[terms] = updated - updated.clip(
            -step_sizes * penalty, step_sizes * penalty
        )

    def _step_factors(
        self,
        terms: np.ndarray,
        bags: TermBags,
        errors: np.ndarray,
        vector_sums: np.ndarray,
        lr: float,
    ) -> None:
        bag_sizes = np.repeat(bags.counts, bags.counts)
        approx_grad_norms = (
            np.repeat(np.abs(errors) * _l2_norms(vector_sums), bags.counts)
            * bags.values
        )
        penalty = np.bincount(bags.columns, bag_sizes) * self._per_use[terms]
        penalty *= self._training.factor_penalty
        # All vectors of a text move in the same direction, so more terms require smaller steps.
        self._factor_squares[terms] += np.bincount(
            bags.columns, bag_sizes * approx_grad_norms**2
        )
        is_active = self.factors[terms].any(axis=1) | (
            np.bincount(bags.columns, approx_grad_norms) > penalty
        )
        terms, (columns, values, counts) = terms[is_active], bags.of_terms(is_active)
        vectors = self.factors[terms]
        rows = parent_indices(counts)
        other_term_sums = vector_sums[rows] - vectors[columns] * values[:, None]
        gradient = _sum_by(
            columns, (errors[rows] * values)[:, None] * other_term_sums, len(terms)
        )
        step_sizes = lr / np.sqrt(self._factor_squares[terms])
        updated = vectors - step_sizes[:, None] * gradient
        thresholds = step_sizes * penalty[is_active]
        scales = 1 - thresholds / np.maximum(_l2_norms(updated), thresholds)
        self.factors[terms] = updated * scales[:, None]


def fit_factorization_machine(
    terms: np.ndarray, bags: TermBags, labels: np.ndarray, training: TrainingConfig
) -> FactorizationMachine:
    """Fit parameters for all ``terms``, decaying the learning rate over the last half of steps."""
    rng = np.random.default_rng(0)
    num_batches = -(-len(labels) // training.batch_size)
    epochs = num_batches and max(training.epochs, training.min_steps // num_batches)
    epoch_batches = (
        np.array_split(rng.permutation(len(labels)), num_batches) for _ in range(epochs)
    )
    doc_freqs = np.zeros(len(terms))
    np.add.at(doc_freqs, bags.columns, 1)
    trainer = _AdaGradTrainer(doc_freqs, labels, training)
    for step, rows in enumerate(chain.from_iterable(epoch_batches)):
        lr_decay = min(1, 2 * (1 - step / (epochs * num_batches)))
        trainer.step(
            bags.of_texts(rows), labels[rows], lr_decay * training.learning_rate
        )
    is_nonzero = (trainer.weights != 0) | trainer.factors.any(axis=1)
    return FactorizationMachine(
        terms[is_nonzero],
        trainer.bias,
        trainer.weights[is_nonzero],
        trainer.factors[is_nonzero],
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train on a bounded sample of ``labels`` (``doc_id``, ``toxic``) outside the held-out fold.

    With no training examples, the model scores every text as 1/3.
    """

    def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
        rows, hashes, values = hashed_terms(texts)
        counts = np.bincount(rows, minlength=len(texts))
        return {
            "terms": list_array(hashes, counts),
            "values": list_array(values, counts),
        }

    sample = stored(
        training_sample(docs, binary_labels(labels, "toxic"), training.max_examples)
    )
    capped_sample = limit_sample_bytes(sample, training.max_bytes)
    examples = map_texts(
        capped_sample, extract_features, "terms array<int>, values array<float>"
    ).toArrow()
    release(sample)
    examples = examples.sort_by("rank")
    hashes, values = (examples[name].combine_chunks() for name in ("terms", "values"))
    terms = hashes.flatten().dictionary_encode()
    counts = hashes.value_lengths().to_numpy()
    bags = TermBags(terms.indices.to_numpy(), values.flatten().to_numpy(), counts)
    return fit_factorization_machine(
        terms.dictionary.to_numpy(), bags, examples["label"].to_numpy(), training
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return each row's ``doc_id`` and its probability of being toxic as ``score``.

    The score depends only on the text and uses all of it, so a long text cannot dilute an insult.
    Null and empty texts get the model's base rate. Duplicate rows and null ids are preserved,
    identical texts get identical scores, and empty input returns no rows.
    """
    terms = pd.Index(model.terms)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": sigmoid(model.logits(bags_of_terms(texts, terms))[0])}

    return map_texts(select_texts(docs, "doc_id"), score_batch, "score double")

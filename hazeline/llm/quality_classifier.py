"""A quality classifier trained with positive-unlabeled (PU) learning.

Given the class ``prior`` (the fraction of good documents), the negative risk can be estimated
without negative labels: it is the loss of labeling the whole corpus negative, minus ``prior`` times
the loss of labeling trusted documents negative. Overfitting drives this estimate below zero, so it
is clamped at zero (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator",
2017). With logistic loss and a linear model the risk is convex, and a few Newton steps minimize it.
Each step is one full pass over the features of all documents, with no sampling.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from hazeline.llm.quality_features import NUM_FEATURES, extract_text_features
from hazeline.llm.staging import materialize
from hazeline.llm.tasks import sum_over_rows
from hazeline.llm.texts import Texts, with_text_columns
from hazeline.llm.trust import label_trusted_texts
from hazeline.storage.scratch import scratch_scope

_NUM_WEIGHTS = NUM_FEATURES + 1
_SCORE_BIN_EDGES = np.linspace(-1, 2, 601)

# Takes a statistic of (features, fold) and its shape; returns its sums over trusted and all documents.
Aggregator = Callable[[Callable, tuple[int, ...]], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """Weights for ``extract_text_features`` (intercept last) and the positive class prior."""

    weights: np.ndarray
    prior: float


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    penalty: float = 1e-4,
    max_passes: int = 40,
) -> QualityModel:
    """Fit a classifier using the documents listed in ``trusted`` (by ``doc_id``) as positives.

    All of ``docs`` is used as unlabeled data, and the trusted documents should be representative of
    its good ones. ``prior`` is estimated if not given. ``penalty`` is the L2 regularization
    strength. Null texts are treated as empty. With no trusted documents, every text scores 0.5.
    """
    with_features = with_text_columns(
        label_trusted_texts(docs, trusted),
        col("text"),
        lambda texts: [Texts.packed(extract_text_features(texts))],
        "features binary",
    )
    # Assign folds by content so that duplicate documents can't leak across folds.
    fold = pmod(xxhash64("features"), lit(2)).alias("fold")
    with scratch_scope():
        examples = materialize(with_features.select("features", "trusted", fold))
        return fit_from_aggregates(
            partial(_sum_by_label, examples), prior, penalty, max_passes
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is good, based only on its full ``text``.

    Null and empty texts get the same score. Ids are not used, so rows with null ids and duplicate
    rows are preserved. Empty input returns an empty result. Does not shuffle.
    """

    def predict(texts: Texts) -> Sequence:
        return [
            _sigmoid(
                (_with_intercept(extract_text_features(texts)) * model.weights).sum(
                    axis=1
                )
            )
        ]

    return with_text_columns(docs, col("text"), predict, "score double")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _sum_by_label(
    examples: DataFrame, statistic: Callable, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        features = (
            Texts.of(batch["features"]).data.view(np.float32).reshape(-1, NUM_FEATURES)
        )
        is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
        fold = batch["fold"].to_numpy()
        masks = (is_trusted, ~is_trusted)
        return np.stack(
            [statistic(_with_intercept(features[mask]), fold[mask]) for mask in masks]
        )

    trusted_sum, untrusted_sum = sum_over_rows(examples, aggregate_batch, (2, *shape))
    return trusted_sum, trusted_sum + untrusted_sum


def fit_from_aggregates(
    aggregate: Aggregator, prior: float | None, penalty: float, max_passes: int
) -> QualityModel:
    """Fit the model from statistics summed over the examples."""

    def compute_moments(rows: np.ndarray, fold: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                fold_rows.T @ fold_rows
                for fold_rows in (rows[fold == 0], rows[fold == 1])
            ]
        )

    trusted_moments, corpus_moments = aggregate(
        compute_moments, (2, _NUM_WEIGHTS, _NUM_WEIGHTS)
    )
    counts = trusted_moments[:, -1, -1].sum(), corpus_moments[:, -1, -1].sum()
    if not counts[0]:
        return QualityModel(np.zeros(_NUM_WEIGHTS), 0.5 if prior is None else prior)
    if prior is None:
        prior = _estimate_prior(aggregate, trusted_moments, corpus_moments)
    return QualityModel(
        _minimise_risk(aggregate, counts, prior, penalty, max_passes), prior
    )


def _estimate_prior(
    aggregate: Aggregator, trusted_moments: np.ndarray, corpus_moments: np.ndarray
) -> float:
    """Estimate the fraction of good documents with best-bin estimation (Garg et al. 2021).

    In a score range with only good documents, the fraction of the corpus in that range is ``prior``
    times the fraction of trusted documents. The score is a least-squares density ratio estimate,
    cross-fitted so that each fold is scored by the model of the other. Two standard errors are
    subtracted because overestimating the prior lets bad documents through, while underestimating it
    only scales the scores of good documents down slightly.
    """
    fold_weights = []
    for trusted, corpus in zip(trusted_moments[::-1], corpus_moments[::-1]):
        num_trusted = max(trusted[-1, -1], 1)
        num_docs = max(corpus[-1, -1], 1)
        ridge = np.diag([*[1e-3 + 1 / num_trusted] * NUM_FEATURES, 1e-9])
        fold_weights.append(
            np.linalg.solve(corpus / num_docs + ridge, trusted[-1] / num_trusted)
        )

    def compute_histogram(rows: np.ndarray, fold: np.ndarray) -> np.ndarray:
        scores = (rows * np.array(fold_weights)[fold]).sum(axis=1)
        return np.bincount(
            np.searchsorted(_SCORE_BIN_EDGES, scores),
            minlength=len(_SCORE_BIN_EDGES) + 1,
        )

    trusted, corpus = (
        np.cumsum(counts[::-1])
        for counts in aggregate(compute_histogram, (len(_SCORE_BIN_EDGES) + 1,))
    )
    has_trusted = trusted > 0
    trusted_fraction, corpus_fraction = (
        cumulative[has_trusted] / cumulative[-1] for cumulative in (trusted, corpus)
    )
    uncertainty = trusted[-1] ** -0.5 + corpus[-1] ** -0.5
    best_bin = np.argmin((corpus_fraction + uncertainty) / trusted_fraction)
    estimate = min(1.0, corpus_fraction[best_bin] / trusted_fraction[best_bin])
    return float(
        max(
            estimate / 2,
            estimate - 2 * np.sqrt(estimate * (1 - estimate) / trusted[-1]),
        )
    )


def _loss_terms(rows: np.ndarray, fold: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Stack the Hessian, the gradients for all-positive and all-negative labels, and both losses."""
    logits = rows @ weights
    probs = _sigmoid(logits)
    weighted_rows = rows * np.sqrt(probs * (1 - probs))[:, None]
    losses = np.zeros(_NUM_WEIGHTS)
    losses[:2] = np.logaddexp(0, -logits).sum(), np.logaddexp(0, logits).sum()
    return np.vstack(
        [weighted_rows.T @ weighted_rows, (probs - 1) @ rows, probs @ rows, losses]
    )


def _minimise_risk(
    aggregate: Aggregator,
    counts: tuple[float, float],
    prior: float,
    penalty: float,
    max_passes: int,
) -> np.ndarray:
    """Minimize the positive risk plus the clamped negative risk with Newton's method.

    ``max(0, r)`` is the maximum of ``multiplier * r`` over multipliers in [0, 1]. Each step uses the
    multiplier that brings the linearized negative risk closest to 0, and is halved if the risk
    increases.
    """
    best_weights = np.zeros(_NUM_WEIGHTS)
    best_risk = np.inf
    step, multiplier = np.zeros(_NUM_WEIGHTS), 1.0
    for _ in range(max_passes):
        weights = best_weights + step
        sums = aggregate(
            partial(_loss_terms, weights=weights), (_NUM_WEIGHTS + 3, _NUM_WEIGHTS)
        )
        pos_terms = prior * sums[0] / counts[0]
        neg_terms = sums[1] / counts[1] - pos_terms
        neg_risk = neg_terms[-1, 1]
        neg_gradient = neg_terms[-2]
        risk = pos_terms[-1, 0] + max(0.0, neg_risk) + penalty / 2 * weights @ weights
        if abs(best_risk - risk) < 1e-3 * risk:
            return weights if risk < best_risk else best_weights
        if risk > best_risk:
            step = step / 2
            continue
        best_weights, best_risk = weights, risk
        hessian = (pos_terms + multiplier * neg_terms)[
            :_NUM_WEIGHTS
        ] + penalty * np.eye(_NUM_WEIGHTS)
        gradients = np.column_stack([pos_terms[-3] + penalty * weights, neg_gradient])
        pos_step, neg_step = np.linalg.solve(hessian, gradients).T
        multiplier = np.clip(
            (neg_risk - neg_gradient @ pos_step) / max(neg_gradient @ neg_step, 1e-12),
            0,
            1,
        )
        step = -(pos_step + multiplier * neg_step)
    return best_weights

"""Logistic regression with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

The unlabelled rows contain a known fraction of positives, the class prior. With no labelled
negatives, the negative-class risk is estimated as the loss from treating all unlabelled rows as
negative, minus the contribution of the positives among them. True risk cannot be negative, so a
negative estimate indicates overfitting and is clipped to zero.

Clipping is applied separately on each side of the decision boundary. Otherwise the model could
offset a high loss on predicted negatives with an impossible negative loss on predicted positives.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskloom.llm.adam import Adam


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, which has one entry per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> SparseRows:
        """Return the transpose of the matrix."""
        return SparseRows(self.shape[::-1], self.columns, self.rows, self.values)


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities with the sigmoid function."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def non_negative_risk(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative logistic risk estimate and its gradient with respect to ``logits``."""
    sample_weights = np.where(
        is_positive, prior / is_positive.sum(), 1 / (~is_positive).sum()
    )
    pos_weights = sample_weights * is_positive
    neg_weights = np.where(is_positive, -sample_weights, sample_weights)
    predictions = (logits > 0).astype(np.intp)
    neg_risks = np.maximum(
        np.bincount(predictions, neg_weights * np.logaddexp(0, logits), 2), 0
    )
    risk = (pos_weights * np.logaddexp(0, -logits)).sum() + neg_risks.sum()
    probs = logistic(logits)
    return (
        risk,
        pos_weights * (probs - 1) + (neg_risks > 0)[predictions] * neg_weights * probs,
    )


def fit_weights(
    features: SparseRows,
    is_positive: np.ndarray,
    prior: float,
    l1_penalties: np.ndarray,
    n_steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Fit one weight per feature from positive and unlabelled rows.

    Features with a positive L1 penalty are constrained to non-negative weights, so uninformative
    ones get a weight of exactly zero. The other features are unregularised and unconstrained.
    """
    weights = np.zeros(features.shape[1])
    is_penalised = l1_penalties > 0
    optimiser = Adam([weights], learning_rate, n_steps)
    for _ in range(n_steps):
        _, logit_gradients = non_negative_risk(
            features.times(weights), is_positive, prior
        )
        optimiser.step([features.transposed().times(logit_gradients) + l1_penalties])
        np.maximum(weights, 0, out=weights, where=is_penalised)
    return weights

"""Weak supervision: a label model, and a sparse linear scorer trained on its posteriors."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

ABSTAIN, ACCEPT, REJECT = 0, 1, 2
SLOT_BITS = 22
_PRIOR_COUNT = 0.1
_L2_PENALTY = 0.1
_LEAST_GAIN, _LEAST_CURVE = 12.0, 0.25
_FEATURES_PER_ROUND, _MOST_ROUNDS = 12, 30


class LabelModel(NamedTuple):
    """The prior probability of a bad document, and ``emissions[is_bad, labeller, vote]``.

    Emission probabilities are conditional on the labeller voting. An abstention carries no
    evidence, so its likelihood is 1.
    """

    prior: float
    emissions: np.ndarray

    def posterior(self, votes: np.ndarray, reviews: np.ndarray) -> np.ndarray:
        """Return the probability of a bad document per row of votes. Reviews override votes."""
        likelihood = self.emissions[:, np.arange(votes.shape[1]), votes].prod(axis=2)
        joint = likelihood * [[1 - self.prior], [self.prior]]
        return np.where(
            reviews == ABSTAIN, joint[1] / joint.sum(axis=0), reviews == REJECT
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        p_good = (1 - self.prior) * self.emissions[0]
        p_bad = self.prior * self.emissions[1]
        correct = p_good[:, ACCEPT] + p_bad[:, REJECT]
        incorrect = p_good[:, REJECT] + p_bad[:, ACCEPT]
        return correct / (correct + incorrect)


def fit_label_model(
    votes: np.ndarray, reviews: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit vote patterns and their counts by expectation-maximisation (Dawid and Skene, 1979).

    An unreviewed document is initially labelled bad if at least two labellers reject it.
    """
    one_hot_votes = np.eye(3)[votes]
    p_bad = (
        np.where(
            reviews == ABSTAIN, (votes == REJECT).sum(axis=1) >= 2, reviews == REJECT
        )
        * 1.0
    )
    for _ in range(500):
        class_counts = np.array([1 - p_bad, p_bad]) * counts
        vote_counts = np.tensordot(class_counts, one_hot_votes, 1) + _PRIOR_COUNT
        vote_counts[..., ABSTAIN] = vote_counts[..., ACCEPT] + vote_counts[..., REJECT]
        prior = (class_counts[1].sum() + _PRIOR_COUNT) / (counts.sum() + 1)
        model = LabelModel(prior, vote_counts / vote_counts[..., [ABSTAIN]])
        prev_p_bad = p_bad
        p_bad = model.posterior(votes, reviews)
        if np.allclose(prev_p_bad, p_bad, atol=1e-7):
            break
    return model


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format: document index, hashed feature slot and value per entry."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class LinearScorer(NamedTuple):
    """Logistic regression with ``weights`` for the sorted ``slots`` and 0 for all other slots."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseFeatures, n_rows: int) -> np.ndarray:
        """Return the predicted probability that each document is bad."""
        in_model = np.isin(features.slots, self.slots, kind="table")
        weights = self.weights[np.searchsorted(self.slots, features.slots[in_model])]
        sums = np.bincount(
            features.rows[in_model], weights * features.values[in_model], n_rows
        )
        return _sigmoid(self.bias + sums)


def fit_scorer(
    feature_chunks: Sequence[SparseFeatures],
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> LinearScorer:
    """Fit soft ``targets`` by forward selection, until a score test finds no significant features.

    The feature matrix is passed as ``feature_chunks`` so that no step has to copy all of it.
    """
    selected_slots = np.empty(0, np.int64)
    design = np.ones((len(targets), 1))
    weights = np.zeros(1)
    for _ in range(_MOST_ROUNDS):
        weights = _fit_newton(design, weights, targets, sample_weights)
        predicted = _sigmoid(design @ weights)
        residuals = targets - predicted
        variances = predicted * (1 - predicted)
        new_slots = _select_significant_slots(
            feature_chunks,
            sample_weights * residuals,
            sample_weights * variances,
            selected_slots,
        )
        if not len(new_slots):
            break
        new_columns = np.zeros((len(targets), len(new_slots)))
        for rows, slots, values in feature_chunks:
            matches = np.flatnonzero(np.isin(slots, new_slots, kind="sort"))
            new_columns[rows[matches], np.searchsorted(new_slots, slots[matches])] = (
                values[matches]
            )
        selected_slots = np.append(selected_slots, new_slots)
        design = np.hstack((design, new_columns))
        weights = np.append(weights, np.zeros(len(new_slots)))
    order = np.argsort(selected_slots)
    return LinearScorer(weights[0], selected_slots[order], weights[1:][order])


def _select_significant_slots(
    feature_chunks: Sequence[SparseFeatures],
    residuals: np.ndarray,
    variances: np.ndarray,
    selected_slots: np.ndarray,
) -> np.ndarray:
    """Return the unselected feature slots that best explain the remaining false negatives.

    Only features that indicate a bad document are selected, so an out-of-distribution text is not
    classified as bad.
    """
    gradient, hessian_diag = np.zeros((2, 1 << SLOT_BITS), np.float32)
    residuals = residuals.astype(np.float32)
    variances = variances.astype(np.float32)
    for rows, slots, values in feature_chunks:
        np.add.at(gradient, slots, values * residuals[rows])
        np.add.at(hessian_diag, slots, values * values * variances[rows])
    gradient[selected_slots] = 0
    candidates = np.flatnonzero(gradient > 1)
    gain = gradient[candidates] ** 2 / (hessian_diag[candidates] + _LEAST_CURVE)
    top_idx = np.argsort(-gain)[:_FEATURES_PER_ROUND]
    return np.sort(candidates[top_idx[gain[top_idx] > _LEAST_GAIN]])


def _fit_newton(
    design: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Minimise L2-regularised cross-entropy by Newton's method with backtracking line search."""

    def compute_loss(trial_weights: np.ndarray) -> float:
        logits = design @ trial_weights
        penalty = _L2_PENALTY * trial_weights @ trial_weights / 2
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    for _ in range(50):
        predicted = _sigmoid(design @ weights)
        current_loss = compute_loss(weights)
        gradient = (
            design.T @ (sample_weights * (predicted - targets)) + _L2_PENALTY * weights
        )
        hessian = (design.T * (sample_weights * predicted * (1 - predicted))) @ design
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-3:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights

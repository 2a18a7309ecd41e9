"""Brute-force reference implementations for verifying numerical results computed in Spark."""

import numpy as np


def probabilities(inputs, weights):
    """Return the logistic model's predicted probabilities. The first weight is the intercept."""
    return 0.5 + 0.5 * np.tanh((weights[0] + inputs @ weights[1:]) / 2)


def fit_logistic_weights(inputs, labels, c, penalize_intercept=False):
    """Minimise ``c * log_loss + ||weights||^2 / 2`` to convergence using damped Newton steps."""
    design = np.column_stack([np.ones(len(inputs)), inputs])
    penalty = np.diag([float(penalize_intercept)] + [1.0] * inputs.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(500):
        p = probabilities(inputs, weights)
        gradient = c * design.T @ (p - labels) + penalty @ weights
        step = np.linalg.solve(
            c * (design.T * (p * (1 - p))) @ design + penalty, gradient
        )
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            return weights
    raise AssertionError("Newton's method did not converge")


def pairwise_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.sign(margins).mean() + 1) / 2


def impute_and_standardize(inputs, train_rows):
    """Median-impute and standardize each column using statistics from ``train_rows``."""
    imputed = np.where(
        np.isnan(inputs), np.nanmedian(inputs[train_rows], axis=0), inputs
    )
    scale = np.where(
        np.ptp(imputed[train_rows], axis=0) == 0, 1, imputed[train_rows].std(axis=0)
    )
    return (imputed - imputed[train_rows].mean(axis=0)) / scale


def build_patient_inputs(features, train_rows):
    """Build the seven model inputs from a pandas feature matrix."""
    numeric = features[
        ["age_at_dx", "value_max", "value_min", "n_readings", "slope", "n_events"]
    ].to_numpy(float)
    sex = features.sex.map({"M": 1.0, "K": 0.0})
    return np.column_stack(
        [
            impute_and_standardize(numeric, train_rows),
            sex.fillna(float(sex[train_rows].mean() > 0.5)),
        ]
    )


def assign_unshuffled_folds(labels, n_folds=5):
    """Assign each row to a stratified fold without shuffling. Rows must be in key order."""
    labels = np.asarray(labels)
    round_robin_folds = np.arange(len(labels)) % n_folds
    folds = np.empty(len(labels), dtype=int)
    for label in np.unique(labels):
        folds[labels == label] = np.sort(round_robin_folds[np.sort(labels) == label])
    return folds


def is_within_rank_error(estimate, values, probability, error):
    """Return whether an approximate quantile is within the given relative rank error."""
    sorted_values, n = np.sort(values), len(values)
    low, high = np.clip(
        [np.floor((probability - error) * n), np.ceil((probability + error) * n) + 1],
        1,
        n,
    )
    return sorted_values[int(low) - 1] <= estimate <= sorted_values[int(high) - 1]


def is_mean_close(values, expected):
    """Return whether the sample mean is within five standard errors of the expected value."""
    deviations = np.asarray(values, dtype=float) - expected
    return abs(deviations.mean()) <= 5 * deviations.std() / np.sqrt(len(deviations))

"""Weak supervision: combine the votes of noisy labelling rules into a probability, without labelled data.

Each row has a latent class, good or bad. Each rule either abstains or votes, and its votes are correct with a per-rule
probability, its *accuracy*. Expectation-maximisation estimates the accuracies from the agreement between rules.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from cohortkit.functions.numbers import sigmoid

GOOD, BAD, ABSTAIN = 1, -1, 0
MAX_RULES = 12

_INITIAL_ACCURACY = 0.7
# Prevent label switching: assume no rule is perfect or worse than chance, and that bad rows are not the majority.
_ACCURACY_BOUNDS = (0.5, 0.99)
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


def vote(good: Column | None = None, bad: Column | None = None) -> Column:
    """Build a rule's vote: ``BAD`` if ``bad``, else ``GOOD`` if ``good``, or ``ABSTAIN`` if both are false or null."""
    always_false = lit(False)
    return (
        when(always_false if bad is None else bad, BAD)
        .when(always_false if good is None else good, GOOD)
        .otherwise(ABSTAIN)
    )


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a row is good, and the estimated accuracy of each rule."""

    prior: float
    accuracies: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, votes: Mapping[str, Column], prior: float | None = None
    ) -> "LabelModel":
        """Estimate the accuracies from all rows, and the ``prior`` unless it is given.

        If the input is empty or a rule always abstains, the estimate keeps its initial value of 0.7.

        The likelihood depends only on the row count of each vote pattern. Spark computes these counts in one pass,
        leaving at most ``3 ** MAX_RULES`` patterns to iterate over.
        """
        if not 1 <= len(votes) <= MAX_RULES:
            raise ValueError(f"expected 1 to {MAX_RULES} rules, got {len(votes)}")
        pattern_counts = df.groupBy(*votes.values()).count().toArrow()
        *vote_columns, counts = (column.to_numpy() for column in pattern_counts.columns)
        prior, *accuracies = _maximise_likelihood(
            np.column_stack(vote_columns), counts, prior
        ).tolist()
        return cls(prior, dict(zip(votes, accuracies)))

    def probability(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row is good. It is at least 0.5 unless a rule votes ``BAD``."""
        weighted_votes = (
            votes[name] * _logit(accuracy) for name, accuracy in self.accuracies.items()
        )
        return sigmoid(sum(weighted_votes, lit(_logit(self.prior))))


def _maximise_likelihood(
    patterns: np.ndarray, counts: np.ndarray, prior: float | None
) -> np.ndarray:
    """Run expectation-maximisation and return the prior followed by each rule's accuracy.

    The prior is estimated as the accuracy of a rule that always votes ``GOOD``.
    """
    votes = np.column_stack([np.full(len(patterns), GOOD), patterns])
    n_votes = counts @ (votes != ABSTAIN)
    estimates = np.full(votes.shape[1], _INITIAL_ACCURACY)
    is_trainable = n_votes > 0
    if prior is not None:
        estimates[0], is_trainable[0] = prior, False
    for _ in range(_MAX_ITERATIONS):
        n_good = counts / (1 + np.exp(-votes @ np.log(estimates / (1 - estimates))))
        n_correct = n_good @ (votes == GOOD) + (counts - n_good) @ (votes == BAD)
        prev_estimates = estimates
        estimates = np.where(
            is_trainable,
            (n_correct / np.maximum(n_votes, 1)).clip(*_ACCURACY_BOUNDS),
            estimates,
        )
        if np.abs(estimates - prev_estimates).max() < _TOLERANCE:
            break
    return estimates


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))

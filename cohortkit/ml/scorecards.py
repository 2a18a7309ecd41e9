"""Logistic scorecards: manually specified models stored in a table with one row per model and feature."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from cohortkit.frames import collect_bounded
from cohortkit.functions.numbers import sigmoid
from cohortkit.ml.classifier import PREDICTION, SCORE

MAX_TERMS = 10_000


class Term(NamedTuple):
    """The scorecard parameters for one feature. ``fill_value`` is used when the feature is null or has no column."""

    feature: str
    fill_value: float
    center: float
    spread: float
    weight: float

    @property
    def usable(self) -> bool:
        """Whether ``spread`` is nonzero and all numeric fields are finite. Other terms are excluded from scoring."""
        return self.spread != 0 and all(map(math.isfinite, self[1:]))

    def adds(self, value: Column | float) -> Column | float:
        """Return the term's contribution to the log-odds for the given feature value."""
        return self.weight * (value - self.center) / self.spread


@dataclass(frozen=True)
class ScoreCard:
    """A logistic model. The intercept is stored as a regular term whose feature matches no input column."""

    terms: Sequence[Term] = ()

    def log_odds(self, features: Collection[str]) -> Column:
        """Return the sum of the term contributions, given the names of the available feature columns."""
        matched = [term for term in self.terms if term.feature in features]
        constant = sum(
            (
                term.adds(term.fill_value)
                for term in self.terms
                if term.feature not in features
            ),
            0.0,
        )
        return sum(
            (
                term.adds(coalesce(term.feature, lit(term.fill_value)))
                for term in matched
            ),
            lit(constant),
        )


def load_score_cards(
    terms_df: DataFrame, max_terms: int = MAX_TERMS
) -> dict[str, ScoreCard]:
    """Load scorecards keyed by model name. They become literals in the query plan, so scoring needs no join."""
    rows = sorted(
        collect_bounded(
            terms_df.select("model_name", *Term._fields), max_terms, "score card terms"
        )
    )
    return {
        name: ScoreCard([term for row in model_rows if (term := Term(*row[1:])).usable])
        for name, model_rows in groupby(rows, key=lambda row: row.model_name)
    }


def prediction_columns(log_odds: Column) -> list[Column]:
    """Return the ``score`` (probability) and ``prediction`` (1 if the log-odds are positive) columns."""
    return [
        sigmoid(log_odds).alias(SCORE),
        (log_odds > 0).cast("long").alias(PREDICTION),
    ]

"""Preprocessing stages. Each learns a few statistics from training rows and applies them as a plain projection.

MLlib's built-in stages give different results: its imputer uses an approximate lower median and rejects strings, its
scaler uses the sample standard deviation, and its encoder drops the last category.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from cohortkit.errors import CohortKitError
from cohortkit.frames import collect_bounded
from cohortkit.functions.numbers import finite_or_null
from cohortkit.operators.categories import get_distinct_categories, compute_mode
from cohortkit.operators.matrix import column_medians, column_moments

MAX_INDICATOR_COLUMNS = 1_000


class ColumnEstimator(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Learns one statistic for each of its input columns."""

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(columns))


class ColumnModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Applies one learned statistic to each of its columns."""

    statistics = Param(
        Params._dummy(), "statistics", "what was learned about each column"
    )

    def __init__(self, column_stats: Mapping[str, object] | None = None):
        super().__init__()
        self._set(statistics=dict(column_stats or {}))

    @property
    def learned(self) -> dict:
        """The fitted statistic for each column, or None for a column that had no training values."""
        return self.getOrDefault(self.statistics)


class ImputerModel(ColumnModel):
    """Imputes missing values. Columns with a float fill value become doubles, and NaN and infinity count as missing."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def impute(name: str, fill_value: object) -> Column:
            value = (
                finite_or_null(col(name).cast("double"))
                if isinstance(fill_value, float)
                else name
            )
            return coalesce(value, lit(fill_value))

        return dataset.withColumns(
            {
                name: impute(name, fill_value)
                for name, fill_value in self.learned.items()
            }
        )


class MedianImputer(ColumnEstimator):
    """Learns each numeric column's exact median."""

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        medians = column_medians(dataset, self.getInputCols())
        return ImputerModel({name: medians.get(name) for name in self.getInputCols()})


class ModeImputer(ColumnEstimator):
    """Learns each column's most frequent value, choosing the smallest on a tie."""

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        return ImputerModel(
            {name: compute_mode(dataset, name) for name in self.getInputCols()}
        )


class StandardizerModel(ColumnModel):
    """Centers and scales each column. A column with no fitted statistics becomes null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def standardize(
            name: str, center: float | None = None, scale: float | None = None
        ) -> Column:
            return (finite_or_null(name) - lit(center)) / lit(scale)

        return dataset.withColumns(
            {
                name: standardize(name, *stats or ())
                for name, stats in self.learned.items()
            }
        )


class Standardizer(ColumnEstimator):
    """Learns each column's mean and population standard deviation. A constant column gets a scale of 1."""

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        column_stats = dict.fromkeys(self.getInputCols())
        for name, moments in column_moments(dataset, self.getInputCols()).items():
            if not math.isfinite(moments.deviation):
                raise CohortKitError(
                    f"{name} cannot be scaled: its values run from {moments.low} to {moments.high}"
                )
            is_constant = moments.low == moments.high or moments.deviation == 0
            column_stats[name] = (
                (moments.low, 1.0) if is_constant else (moments.mean, moments.deviation)
            )
        return StandardizerModel(column_stats)


class DropFirstEncoderModel(ColumnModel):
    """Replaces each column with one-hot ``<column>_<category>`` indicators. An unseen category fails the query."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicators = {}
        for name, categories in self.learned.items():
            value = col(name).cast("string")
            unseen_error = raise_error(
                concat(lit(f"{name} has a category that no training row has: "), value)
            )
            validated = when(
                value.isNotNull() & ~value.isin(categories), unseen_error
            ).otherwise(value)
            indicators |= {
                f"{name}_{category}": (validated == category).cast("double")
                for category in categories[1:]
            }
        return dataset.withColumns(indicators).drop(*self.learned)


class DropFirstEncoder(ColumnEstimator):
    """Learns each column's sorted categories for one-hot encoding. The first category gets no indicator.

    Fitting fails if there are more than ``max_categories`` in total. For high-cardinality columns, use
    ``one_hot_encode_long``.
    """

    maxCategories = Param(
        Params._dummy(), "maxCategories", "the most categories of all columns together"
    )

    def __init__(
        self, columns: Sequence[str] = (), max_categories: int = MAX_INDICATOR_COLUMNS
    ):
        super().__init__(columns)
        self._set(maxCategories=max_categories)

    def _fit(self, dataset: DataFrame) -> DropFirstEncoderModel:
        columns = self.getInputCols()
        limit = self.getOrDefault(self.maxCategories)
        rows = sorted(
            collect_bounded(
                get_distinct_categories(dataset, columns), limit, "categories"
            )
        )
        return DropFirstEncoderModel(
            {
                name: [row.category for row in rows if row.column_name == name]
                for name in columns
            }
        )


def build_preprocessor(
    numeric: Sequence[str], categorical: Sequence[str] = (), flags: Sequence[str] = ()
) -> Pipeline:
    """Build the standard preprocessing pipeline for a feature table.

    Numeric columns are median-imputed and standardized. Categorical columns are mode-imputed and one-hot encoded.
    ``flags`` are already 0/1 indicators, so they are only mode-imputed.
    """
    stages = [
        MedianImputer(numeric),
        Standardizer(numeric),
        ModeImputer([*categorical, *flags]),
    ]
    return Pipeline(
        stages=[
            stage
            for stage in (*stages, DropFirstEncoder(categorical))
            if stage.getInputCols()
        ]
    )

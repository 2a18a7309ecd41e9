"""Base class and shared helpers for classifier inputs, prediction columns and training parallelism."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from cohortkit.errors import MissingTableError
from cohortkit.session import get_driver_heap_bytes
from cohortkit.sources import files

SCORE, PREDICTION = "score", "prediction"

_BREAK_EVEN_ROWS = 5_000
_MIN_PARTITION_ROWS = 20_000
_MAX_PARTITION_ROWS = 500_000
_HEAP_BYTES_PER_FOLD = 2**30


class Classifier(
    Estimator, HasInputCols, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base estimator of a 0/1 label from named features. Settings are ``Param``s, so MLlib can tune and save it."""

    def __init__(self, features: Sequence[str], label: str):
        super().__init__()
        self._set(inputCols=list(features), labelCol=label)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved classifier and its preprocessing stages. Raise ``MissingTableError`` if ``path`` has no model."""
    if not files.exists(spark, files.join(path, "metadata")):
        raise MissingTableError(f"no saved model was found at {path}")
    return PipelineModel.load(str(path))


def has_both_classes(df: DataFrame, label: str) -> bool:
    """Return whether the 0/1 label column contains both classes, which is required to fit a classifier."""
    return tuple(df.agg(F.min(label), F.max(label)).first()) == (0, 1)


def input_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles.

    Nulls become 0. After preprocessing, only features with no training values are null, and they have no effect.
    """
    zero = lit(0.0)
    return array(*(coalesce(name, zero) for name in features))


def predicted_class(score: Column) -> Column:
    """Return 1 if the probability is above 0.5, otherwise 0."""
    return (score > 0.5).cast("long")


def with_prediction(df: DataFrame, score: Column) -> DataFrame:
    """Add the ``score`` column and the ``prediction`` derived from it."""
    return df.withColumn(SCORE, score).withColumn(
        PREDICTION, predicted_class(col(SCORE))
    )


def choose_training_partitions(n_rows: int, n_cores: int = 1) -> int:
    """Choose the number of partitions for an iterative fit.

    Each iteration has a per-partition aggregation cost as well as a per-row cost, so for small inputs the partition
    count grows with the square root of the row count. Large inputs use all ``n_cores``, with extra partitions as
    needed to limit task size.
    """
    n_tasks = min(n_cores, n_rows // _MIN_PARTITION_ROWS)
    return max(
        2,
        math.ceil(math.sqrt(n_rows / _BREAK_EVEN_ROWS)),
        n_tasks,
        math.ceil(n_rows / _MAX_PARTITION_ROWS),
    )


def choose_fold_parallelism(
    spark: SparkSession, n_rows: int, model_bytes: int = 0
) -> int:
    """Choose just enough concurrent folds to keep all cores busy, capped so their models fit in the driver heap."""
    target_parallelism = math.ceil(
        2 * spark.sparkContext.defaultParallelism / choose_training_partitions(n_rows)
    )
    return max(
        1,
        min(
            target_parallelism,
            get_driver_heap_bytes(spark) // max(_HEAP_BYTES_PER_FOLD, model_bytes),
        ),
    )

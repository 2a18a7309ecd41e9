"""Jobs that split patients into training and test sets and preprocess their raw features into model inputs.

Statistics are always fitted on labelled patients (label 0 or 1) and applied to all patients.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from cohortkit.frames import collect_bounded, create_local_df, union_with_source
from cohortkit.functions.draws import DEFAULT_SEED
from cohortkit.ml.preprocessing import (
    ImputerModel,
    ModeImputer,
    StandardizerModel,
    build_preprocessor,
)
from cohortkit.operators.categories import one_hot_encode_long
from cohortkit.operators.matrix import missing_cells
from cohortkit.operators.ranking import get_top_n
from cohortkit.operators.splits import TEST, TRAIN, Holdout, train_test_split
from cohortkit.plans.clinical import (
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    PATIENT,
    is_labelled,
    build_patient_features,
    with_sex_indicator,
)
from cohortkit.sources.catalog import PREPROCESSOR_STATISTICS, REGISTRY
from cohortkit.sources.parquet import read_cohort, read_table, write_table, write_tables
from cohortkit.sources.scratch import (
    materialize,
    resolve_output_folder,
    releases_scratch,
)

__all__ = [
    "stratified_split",
    "impute_mode",
    "one_hot_encode",
    "preprocessor_statistics",
    "preprocessed_matrix",
    "prepare_training_sets",
]

PATIENT_TEST_SIZE = 0.2
CATEGORICAL_COLUMNS = ("sex", "icd10")


class InputStatistics(NamedTuple):
    """Imputation and scaling statistics for one feature. All are None if the feature had no training values."""

    feature: str
    fill_value: float | None = None
    center: float | None = None
    spread: float | None = None


def stratified_split(
    spark: SparkSession,
    input_dir: str,
    test_size: float = PATIENT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split labelled patients into training and test sets of exact size, stratified by label."""
    labelled = read_table(spark, input_dir, REGISTRY).where(is_labelled())
    return labelled.select(
        PATIENT, "label", split_patients(labelled, test_size, seed).name.alias("split")
    )


def impute_mode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute a missing sex or diagnosis code with the column's mode, and flag the imputed values."""
    registry = read_table(spark, input_dir, REGISTRY)
    imputer = ModeImputer(CATEGORICAL_COLUMNS).fit(registry.where(is_labelled()))
    flags = [
        (isnull(name) & (mode is not None)).alias(f"{name}_imputed")
        for name, mode in imputer.learned.items()
    ]
    return imputer.transform(registry.select(PATIENT, *CATEGORICAL_COLUMNS, *flags))


def one_hot_encode(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """One-hot encode each patient's sex and diagnosis code, dropping the first category of each.

    A value not seen among labelled patients produces null indicators, or fails the job if ``strict`` is set.
    """
    registry = read_table(spark, input_dir, REGISTRY)
    return one_hot_encode_long(
        registry, registry.where(is_labelled()), PATIENT, CATEGORICAL_COLUMNS, strict
    )


@releases_scratch
def preprocessor_statistics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write each model input's imputation and scaling statistics for reuse by downstream jobs."""
    labelled = materialize(
        build_raw_model_inputs(spark, input_dir).where(is_labelled())
    )
    table = _build_statistics_table(labelled, fit_statistics(labelled))
    return write_table(
        table, resolve_output_folder(spark, output_dir), PREPROCESSOR_STATISTICS.name
    )


def preprocessed_matrix(
    spark: SparkSession, input_dir: str, statistics_dir: str | None = None
) -> DataFrame:
    """Return the seven imputed and scaled model inputs for every patient.

    The statistics are fitted here unless ``statistics_dir`` points to the output of ``preprocessor_statistics``.
    """
    features = build_raw_model_inputs(spark, input_dir)
    if statistics_dir is None:
        features = materialize(features)
        statistics = fit_statistics(features.where(is_labelled()))
    else:
        statistics = load_statistics(spark, statistics_dir)
    return apply_statistics(features, statistics).select(
        PATIENT, "label", *MODEL_INPUTS
    )


@releases_scratch
def prepare_training_sets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_size: float = PATIENT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    preview_rows: int = 50,
) -> DataFrame:
    """Write preprocessed training and test sets of labelled patients, and return their union with a ``split`` column.

    Both are imputed and scaled using statistics fitted on the training set only. Also writes a preview of the first
    training rows and the statistics, so the folder can be the ``statistics_dir`` of ``preprocessed_matrix``.
    """
    cohort = read_cohort(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    is_test = split_patients(cohort.registry, test_size, seed).is_test
    labelled = materialize(
        with_sex_indicator(build_patient_features(cohort)).where(is_labelled())
    )
    statistics = fit_statistics(labelled.where(~is_test))
    inputs = apply_statistics(labelled, statistics).select(
        PATIENT, "label", *MODEL_INPUTS
    )
    tables = {
        "training_set": inputs.where(~is_test),
        "test_set": inputs.where(is_test),
        "training_preview": get_top_n(inputs.where(~is_test), [PATIENT], preview_rows),
        PREPROCESSOR_STATISTICS.name: _build_statistics_table(
            labelled.where(~is_test), statistics
        ),
    }
    stored = write_tables(spark, tables, folder)
    combined = union_with_source(
        {TRAIN: stored["training_set"], TEST: stored["test_set"]}, "split"
    )
    return combined.select(PATIENT, "label", "split", *MODEL_INPUTS)


def build_raw_model_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the feature matrix with sex encoded as an indicator, before imputation and scaling."""
    return with_sex_indicator(build_patient_features(read_cohort(spark, input_dir)))


def split_patients(
    registry: DataFrame, test_size: float = PATIENT_TEST_SIZE, seed: int = DEFAULT_SEED
) -> Holdout:
    """Return the stratified train/test split of labelled patients shared by all cohort models."""
    return train_test_split(
        registry.where(is_labelled()), PATIENT, test_size, seed, stratify="label"
    )


def build_patient_preprocessor() -> Pipeline:
    """Build a pipeline that median-imputes and standardises the six numeric inputs and mode-imputes ``sex_m``."""
    return build_preprocessor(NUMERIC_INPUTS, flags=["sex_m"])


def fit_statistics(train_df: DataFrame) -> list[InputStatistics]:
    """Fit the ``build_patient_preprocessor`` pipeline on ``train_df`` and return each model input's statistics."""
    medians, scales, modes = (
        stage.learned for stage in build_patient_preprocessor().fit(train_df).stages
    )
    return [
        (
            InputStatistics(name)
            if fill is None
            else InputStatistics(name, fill, *scales.get(name, (0.0, 1.0)))
        )
        for name, fill in (medians | modes).items()
    ]


def load_statistics(spark: SparkSession, folder: str) -> list[InputStatistics]:
    """Load the statistics that ``preprocessor_statistics`` wrote to ``folder``."""
    statistics_df = read_table(spark, folder, PREPROCESSOR_STATISTICS).select(
        *InputStatistics._fields
    )
    return [
        InputStatistics(*row)
        for row in collect_bounded(statistics_df, len(MODEL_INPUTS), "model inputs")
    ]


def apply_statistics(
    features: DataFrame, statistics: Sequence[InputStatistics]
) -> DataFrame:
    """Impute and scale the raw model inputs. An input that had no training values becomes null in every row."""
    imputed = ImputerModel(
        {stats.feature: stats.fill_value for stats in statistics}
    ).transform(features)
    return StandardizerModel(
        {stats.feature: (stats.center, stats.spread) for stats in statistics}
    ).transform(imputed)


def _build_statistics_table(
    train_df: DataFrame, statistics: Sequence[InputStatistics]
) -> DataFrame:
    schema = "feature string, fill_value double, center double, spread double"
    table = create_local_df(train_df.sparkSession, statistics, schema).join(
        missing_cells(train_df, MODEL_INPUTS), "feature"
    )
    return table.select(*PREPROCESSOR_STATISTICS.columns).coalesce(1)

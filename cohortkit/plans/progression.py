"""Jobs that train and evaluate fast-progression classifiers on patient features.

The preprocessor and classifier are always fitted on the training set only. A job returns an empty DataFrame if either
class has too few patients. Random forests are fitted on at most ``max_training_rows`` training patients; this limit
does not apply to splits, statistics, scores or metrics.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, when

from cohortkit.frames import (
    materialize_locally,
    warn_and_create_empty_df,
    create_local_df,
    union_with_source,
)
from cohortkit.functions.draws import DEFAULT_SEED
from cohortkit.ml.classifier import (
    PREDICTION,
    SCORE,
    choose_fold_parallelism,
    has_both_classes,
)
from cohortkit.ml.forest import MAX_TRAINING_ROWS, ForestClassifier
from cohortkit.ml.logistic import INTERCEPT, LogisticClassifier
from cohortkit.operators.matrix import missing_cells
from cohortkit.operators.metrics import accuracy, area_under_roc, classification_report
from cohortkit.operators.splits import TRAIN, Holdout, assign_folds
from cohortkit.plans.clinical import (
    MODEL_INPUTS,
    PATIENT,
    RAW_INPUTS,
    build_early_patient_features,
    is_labelled,
    build_patient_features,
    with_sex_indicator,
)
from cohortkit.plans.features import feature_matrix
from cohortkit.plans.preparation import (
    PATIENT_TEST_SIZE,
    apply_statistics,
    fit_statistics,
    build_patient_preprocessor,
    build_raw_model_inputs,
    split_patients,
)
from cohortkit.plans.synthesis import build_synthetic_cohort
from cohortkit.session import map_concurrently, map_values_concurrently
from cohortkit.sources.parquet import read_cohort, write_table
from cohortkit.sources.scratch import (
    materialize,
    resolve_output_folder,
    releases_scratch,
)

__all__ = [
    "train_progression_models",
    "logistic_coefficients",
    "logistic_odds_ratios",
    "logistic_patient_scores",
    "forest_patient_scores",
    "forest_walkthrough",
    "cohort_cross_validation",
    "first_year_model_check",
    "synthetic_signal_recovery",
    "measure_signal",
]

_TOO_FEW_TO_TRAIN = "both labels must occur among the training patients"
_TOO_FEW_TO_TEST = (
    "both labels must occur among the training patients and among the test patients"
)


@releases_scratch
def train_progression_models(
    spark: SparkSession,
    input_dir: str,
    test_size: float = PATIENT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train logistic regression and random forest models on one stratified split and evaluate them on the test set.

    Returns each model's per-class and averaged precision, recall, F1 and support, plus its accuracy and ROC AUC.
    """
    cohort = read_cohort(spark, input_dir)
    holdout = split_patients(cohort.registry, test_size, seed)
    if not _has_both_classes_per_split(holdout):
        schema = "model string, entry string, precision double, recall double, f1 double, support bigint"
        return warn_and_create_empty_df(
            spark,
            f"{schema}, accuracy double, roc_auc double, n_train bigint",
            _TOO_FEW_TO_TEST,
        )

    scores = _score_both_models(
        materialize(build_patient_features(cohort)),
        holdout,
        _build_forest(seed, max_training_rows),
    )
    reports = classification_report(scores, "label", PREDICTION, ["model"]).where(
        col("entry") != "accuracy"
    )
    metrics = _evaluate_models(scores, holdout.n_rows)
    return materialize_locally(
        reports.join(metrics.select("model", "accuracy", "roc_auc", "n_train"), "model")
    )


def logistic_coefficients(
    spark: SparkSession, input_dir: str, c: float = 1.0, max_iter: int = 1000
) -> DataFrame:
    """Fit logistic regression on all labelled patients and return its coefficients for the preprocessed inputs."""
    return _fit_logistic_weights(spark, input_dir, c, max_iter).drop("spread")


def logistic_odds_ratios(
    spark: SparkSession, input_dir: str, c: float = 1.0, max_iter: int = 1000
) -> DataFrame:
    """Return the logistic regression coefficients as odds ratios of fast progression, for clinical interpretation.

    ``odds_ratio`` corresponds to an increase of ``step`` in the feature's original unit, holding the others constant.
    The step is one standard deviation, or female to male for the sex indicator.
    """
    weights = _fit_logistic_weights(spark, input_dir, c, max_iter).where(
        col("feature") != INTERCEPT
    )
    return weights.select(
        "feature", col("spread").alias("step"), exp("weight").alias("odds_ratio")
    )


def logistic_patient_scores(
    spark: SparkSession,
    input_dir: str,
    c: float = 1.0,
    test_size: float = PATIENT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit logistic regression on the training set and score all ``train``, ``test`` and ``unlabelled`` patients."""
    return _score_all_patients(
        spark, input_dir, LogisticClassifier(MODEL_INPUTS, "label", c), test_size, seed
    )


def forest_patient_scores(
    spark: SparkSession,
    input_dir: str,
    n_estimators: int = 100,
    max_depth: int | None = None,
    test_size: float = PATIENT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit a random forest on the training set and score all ``train``, ``test`` and ``unlabelled`` patients."""
    forest = _build_forest(
        seed, max_training_rows, n_estimators=n_estimators, max_depth=max_depth
    )
    return _score_all_patients(spark, input_dir, forest, test_size, seed)


@releases_scratch
def forest_walkthrough(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_size: float = PATIENT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train a random forest from raw features, writing the output of each stage for inspection.

    Writes the feature matrix, its missing value counts, the preprocessed training matrix, and the returned summary:
    each feature's missing value count and ranked importance, plus the model's ROC AUC on the test set.
    """
    holdout = split_patients(read_cohort(spark, input_dir).registry, test_size, seed)
    folder = resolve_output_folder(spark, output_dir)
    features = feature_matrix(spark, input_dir, folder)
    missing_counts = write_table(
        missing_cells(features, RAW_INPUTS), folder, "missing_cells"
    )
    if not _has_both_classes_per_split(holdout):
        schema = "feature string, n_missing bigint, importance double, importance_rank int, test_auc double"
        return warn_and_create_empty_df(spark, schema, _TOO_FEW_TO_TEST)

    train_df, test_df = _preprocess(features, holdout.is_test)
    train_df = write_table(train_df, folder, "training_matrix")
    forest = _build_forest(seed, max_training_rows).fit(train_df)
    test_auc = (
        _evaluate_models(
            _materialize_scores({"forest": forest.transform(test_df)}), holdout.n_rows
        )
        .first()
        .roc_auc
    )

    importances = create_local_df(
        spark,
        forest.ranked_importances(),
        "feature string, importance double, importance_rank int",
    )
    input_missing_counts = missing_counts.replace("sex", "sex_m", "feature").select(
        "feature", "n_missing"
    )
    summary = input_missing_counts.join(importances, "feature").withColumn(
        "test_auc", lit(test_auc)
    )
    return write_table(summary, folder, "feature_importances")


@releases_scratch
def cohort_cross_validation(
    spark: SparkSession, input_dir: str, n_folds: int = 5
) -> DataFrame:
    """Return logistic regression accuracy and ROC AUC for each stratified fold, refitting the preprocessor per fold."""
    cohort = read_cohort(spark, input_dir)
    folds = assign_folds(
        cohort.registry.where(is_labelled()), PATIENT, "label", n_folds
    )
    if not folds.all_have_both_classes:
        schema = (
            "fold int, n_train bigint, n_test bigint, accuracy double, roc_auc double"
        )
        return warn_and_create_empty_df(
            spark, schema, "both labels must occur in every fold"
        )

    features = materialize(build_patient_features(cohort).where(is_labelled()))
    parallelism = choose_fold_parallelism(spark, folds.n_rows)
    scores = map_concurrently(
        spark,
        lambda fold: _score_logistic(features, folds.fold == fold),
        range(n_folds),
        parallelism,
    )
    return materialize_locally(
        _evaluate_models(_materialize_scores(dict(enumerate(scores))), folds.n_rows)
    ).withColumnRenamed("model", "fold")


@releases_scratch
def first_year_model_check(
    spark: SparkSession,
    input_dir: str,
    test_size: float = PATIENT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare logistic regression models trained on ``full`` and ``first_year`` history, using the same split.

    The full history partly leaks the target. The difference in metrics is the performance that would not be
    achievable for a newly diagnosed patient.
    """
    cohort = read_cohort(spark, input_dir)
    holdout = split_patients(cohort.registry, test_size, seed)
    if not _has_both_classes_per_split(holdout):
        schema = "history string, n_train bigint, n_test bigint, accuracy double, roc_auc double"
        return warn_and_create_empty_df(spark, schema, _TOO_FEW_TO_TEST)

    feature_sets = {
        "full": build_patient_features(cohort),
        "first_year": build_early_patient_features(cohort),
    }
    scores = map_values_concurrently(
        spark,
        lambda features: _score_logistic(materialize(features), holdout.is_test),
        feature_sets,
    )
    return materialize_locally(
        _evaluate_models(_materialize_scores(scores), holdout.n_rows)
    ).withColumnRenamed("model", "history")


def synthetic_signal_recovery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Write a synthetic cohort the size of the registry and measure how well both classifiers recover its signal.

    This exercises the cohort jobs end to end on data with a known ground truth.
    """
    folder = resolve_output_folder(spark, output_dir)
    build_synthetic_cohort(spark, input_dir, folder, seed)
    return measure_signal(spark, folder, seed, max_training_rows)


@releases_scratch
def measure_signal(
    spark: SparkSession,
    input_dir: str,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return both classifiers' accuracy and ROC AUC on a stored cohort, plus the number of missing feature values."""
    cohort = read_cohort(spark, input_dir)
    holdout = split_patients(cohort.registry, seed=seed)
    if not _has_both_classes_per_split(holdout):
        schema = "model string, n_train bigint, n_test bigint, n_missing bigint, accuracy double, roc_auc double"
        return warn_and_create_empty_df(spark, schema, _TOO_FEW_TO_TEST)

    features = materialize(build_patient_features(cohort))
    total_missing = (
        missing_cells(features, features.columns)
        .where(col("feature") == "total")
        .select("n_missing")
    )
    metrics = _evaluate_models(
        _score_both_models(features, holdout, _build_forest(seed, max_training_rows)),
        holdout.n_rows,
    )
    return materialize_locally(
        metrics.select(
            "model",
            "n_train",
            "n_test",
            total_missing.scalar().alias("n_missing"),
            "accuracy",
            "roc_auc",
        )
    )


def _build_forest(
    seed: int, max_training_rows: int, **hyperparams: int | None
) -> ForestClassifier:
    return ForestClassifier(
        MODEL_INPUTS,
        "label",
        PATIENT,
        seed=seed,
        max_training_rows=max_training_rows,
        **hyperparams,
    )


def _has_both_classes_per_split(holdout: Holdout) -> bool:
    return holdout.trains_on_both_classes and holdout.tests_on_both_classes


@releases_scratch
def _fit_logistic_weights(
    spark: SparkSession, input_dir: str, c: float, max_iter: int
) -> DataFrame:
    schema = "feature string, weight double, spread double"
    classifier = LogisticClassifier(MODEL_INPUTS, "label", c, max_iter)
    labelled_df = materialize(
        build_raw_model_inputs(spark, input_dir).where(is_labelled())
    )
    if not has_both_classes(labelled_df, "label"):
        return warn_and_create_empty_df(spark, schema, _TOO_FEW_TO_TRAIN)
    statistics = fit_statistics(labelled_df)
    scales = {stats.feature: stats.spread for stats in statistics}
    if None in scales.values():
        return warn_and_create_empty_df(
            spark,
            schema,
            "every model input must have a value for some labelled patient",
        )
    weights = classifier.fit(apply_statistics(labelled_df, statistics)).coefficients
    return create_local_df(
        spark,
        [(name, weight, scales.get(name)) for name, weight in weights.items()],
        schema,
    )


def _score_all_patients(
    spark: SparkSession,
    input_dir: str,
    classifier: Estimator,
    test_size: float,
    seed: int,
) -> DataFrame:
    cohort = read_cohort(spark, input_dir)
    holdout = split_patients(cohort.registry, test_size, seed)
    if not holdout.trains_on_both_classes:
        schema = "patient_id string, label bigint, split string, score double, prediction bigint"
        return warn_and_create_empty_df(spark, schema, _TOO_FEW_TO_TRAIN)

    split = when(is_labelled(), holdout.name).otherwise("unlabelled")
    patients = materialize(
        with_sex_indicator(build_patient_features(cohort)).withColumn("split", split)
    )
    model = Pipeline(stages=[build_patient_preprocessor(), classifier]).fit(
        patients.where(col("split") == TRAIN)
    )
    return model.transform(patients).select(
        PATIENT, "label", "split", SCORE, PREDICTION
    )


def _preprocess(features: DataFrame, is_test: Column) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, both preprocessed with statistics fitted on the training set."""
    labelled_df = (
        with_sex_indicator(features)
        .where(is_labelled())
        .select(PATIENT, "label", *MODEL_INPUTS)
    )
    preprocessed_df = (
        build_patient_preprocessor()
        .fit(labelled_df.where(~is_test))
        .transform(labelled_df)
    )
    return preprocessed_df.where(~is_test), preprocessed_df.where(is_test)


def _score_logistic(features: DataFrame, is_test: Column) -> DataFrame:
    train_df, test_df = _preprocess(features, is_test)
    return LogisticClassifier(MODEL_INPUTS, "label").fit(train_df).transform(test_df)


def _score_both_models(
    features: DataFrame, holdout: Holdout, forest: ForestClassifier
) -> DataFrame:
    train_df, test_df = _preprocess(features, holdout.is_test)
    classifiers = {
        "logistic": LogisticClassifier(MODEL_INPUTS, "label"),
        "forest": forest,
    }
    scores = map_values_concurrently(
        features.sparkSession,
        lambda classifier: classifier.fit(train_df).transform(test_df),
        classifiers,
    )
    return _materialize_scores(scores)


def _materialize_scores(scores_by_model: Mapping[object, DataFrame]) -> DataFrame:
    """Union the models' test scores and materialize the result to avoid recomputing it for each metric."""
    return materialize(
        union_with_source(scores_by_model, "model").select(
            "model", "label", SCORE, PREDICTION
        )
    )


def _evaluate_models(scores: DataFrame, n_labelled: int) -> DataFrame:
    """Compute ``n_train``, ``n_test``, ``accuracy`` and ``roc_auc`` for each ``model``."""
    accuracy_df = accuracy(scores, "label", PREDICTION, ["model"]).withColumnRenamed(
        "n_judged", "n_test"
    )
    auc_df = area_under_roc(scores, "label", SCORE, ["model"]).withColumnRenamed(
        "auc", "roc_auc"
    )
    n_train = (n_labelled - col("n_test")).alias("n_train")
    return accuracy_df.join(auc_df, "model").select(
        "model", n_train, "n_test", "accuracy", "roc_auc"
    )

"""Jobs that evaluate tracked training runs on their holdout sets, and query and compare runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, count, lit, struct, when

from cohortkit.functions.columns import all_not_null, recode
from cohortkit.functions.numbers import is_finite
from cohortkit.operators.joins import join_entities
from cohortkit.operators.metrics import (
    accuracy,
    area_under_roc,
    classification_report,
    confusion_counts,
)
from cohortkit.operators.records import get_first_records, get_last_records
from cohortkit.settings import SETTING_CONSTRAINTS
from cohortkit.sources.appending import append_new
from cohortkit.sources.catalog import HOLDOUT_SCORES, RUN_METRICS, RUN_PARAMS, RUNS
from cohortkit.sources.parquet import append_rows, read_table, get_table_path
from cohortkit.sources.scratch import materialize, resolve_output_folder
from cohortkit.sources.tracking import FINISHED

__all__ = [
    "holdout_accuracy",
    "confusion_matrix",
    "class_report",
    "roc_auc",
    "approx_roc_auc",
    "record_holdout_metrics",
    "run_overview",
    "best_run_per_experiment",
    "cv_winner",
    "run_param_checks",
]

RUN = "run_id"
SCORE_TIE_TOLERANCE = 1e-9


def holdout_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each run's holdout accuracy, with counts of evaluated and skipped samples."""
    return accuracy(
        read_table(spark, input_dir, HOLDOUT_SCORES), "label", "prediction", [RUN]
    )


def confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each run's holdout samples by true and predicted class."""
    counts = confusion_counts(
        read_table(spark, input_dir, HOLDOUT_SCORES), "label", "prediction", [RUN]
    )
    return counts.withColumnRenamed("n", "n_cases")


def class_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall, F1 and support, plus averages and overall accuracy."""
    return classification_report(
        read_table(spark, input_dir, HOLDOUT_SCORES), "label", "prediction", [RUN]
    )


def roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC, regardless of the number of distinct scores."""
    return area_under_roc(
        read_table(spark, input_dir, HOLDOUT_SCORES), "label", "score", [RUN]
    )


def approx_roc_auc(
    spark: SparkSession, input_dir: str, resolution: float = 0.001
) -> DataFrame:
    """Estimate each run's ROC AUC from rounded scores, for monitoring very large test sets."""
    return area_under_roc(
        read_table(spark, input_dir, HOLDOUT_SCORES),
        "label",
        "score",
        [RUN],
        resolution,
    )


def record_holdout_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    evaluated_at: str = "2026-04-01 00:00:00",
) -> DataFrame:
    """Append each tracked run's holdout accuracy to the output metrics table as the next step of that metric.

    Previously logged metrics are also deduplicated and appended. The job is idempotent for a given ``evaluated_at``.
    Returns the full table, with ``is_new`` flagging rows added by an evaluation.
    """
    path = get_table_path(resolve_output_folder(spark, output_dir), "recorded_metrics")
    logged_metrics = (
        read_table(spark, input_dir, RUN_METRICS)
        .distinct()
        .withColumn("is_new", lit(False))
    )
    stored_metrics = append_new(logged_metrics, path, RUN_METRICS.columns)

    eval_ts = lit(evaluated_at).cast("timestamp_ntz")
    eval_state = (
        stored_metrics.where(col("metric") == "accuracy")
        .groupBy(RUN)
        .agg(
            F.max("step").alias("last_step"),
            bool_or(col("is_new") & (col("ts") == eval_ts)).alias("evaluated"),
        )
    )
    new_metrics = (
        holdout_accuracy(spark, input_dir)
        .where(col("n_judged") > 0)
        .join(read_table(spark, input_dir, RUNS), RUN, "left_semi")
        .join(eval_state, RUN, "left")
        .where(~col("evaluated").eqNullSafe(True))
        .select(
            RUN,
            lit("accuracy").alias("metric"),
            eval_ts.alias("ts"),
            col("accuracy").alias("value"),
            coalesce(col("last_step") + 1, lit(0)).alias("step"),
            lit(True).alias("is_new"),
        )
    )
    append_rows(new_metrics, path)
    return spark.read.schema(stored_metrics.schema).parquet(path)


def run_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per tracked run with its duration, main parameters and latest metrics."""
    param_names = ["n_estimators", "max_depth", "min_samples_split", "C", "test_size"]
    metric_names = ["accuracy", "cv_best_score"]
    duration_seconds = (
        (col("end_time") - col("start_time")).cast("decimal(19, 6)").cast("double")
    )
    return (
        read_table(spark, input_dir, RUNS)
        .select(
            RUN, "experiment", "run_name", "status", duration_seconds.alias("seconds")
        )
        .join(
            pivot_run_params(read_table(spark, input_dir, RUN_PARAMS), param_names),
            RUN,
            "left",
        )
        .join(
            pivot_latest_metrics(
                read_table(spark, input_dir, RUN_METRICS), metric_names
            ),
            RUN,
            "left",
        )
    )


def best_run_per_experiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the finished run with the highest accuracy per experiment, breaking ties by earliest start time."""
    accuracies = pivot_latest_metrics(
        read_table(spark, input_dir, RUN_METRICS), ["accuracy"]
    )
    runs = _read_finished_runs(spark, input_dir).join(accuracies, RUN)
    best_runs = get_first_records(
        runs,
        ["experiment"],
        [-col("accuracy"), "start_time", RUN],
        count("*").alias("n_runs"),
    )
    return best_runs.select(
        "experiment", "n_runs", RUN, "run_name", "model_path", "accuracy"
    )


def cv_winner(spark: SparkSession, input_dir: str, n_folds: int = 5) -> DataFrame:
    """Return the finished run with the highest mean accuracy across all folds for each hyperparameter search.

    A search consists of the runs sharing an experiment and run name. Scores within floating-point tolerance are
    treated as equal, and ties are broken by earliest start time.
    """
    is_fold_metric = (
        (col("metric") == "fold_accuracy")
        & col("step").between(0, n_folds - 1)
        & is_finite("value")
    )
    fold_metrics = (
        read_table(spark, input_dir, RUN_METRICS).where(is_fold_metric).drop("metric")
    )
    latest_metrics = get_last_records(fold_metrics, [RUN, "step"], ["ts", "value"])
    scores = (
        latest_metrics.groupBy(RUN)
        .agg(when(count("*") == n_folds, avg("value")).alias("cv_score"))
        .dropna()
    )

    search_keys = ["experiment", "run_name"]
    runs = (
        _read_finished_runs(spark, input_dir)
        .select(*search_keys, RUN, "start_time")
        .where(all_not_null("run_name"))
    )
    candidates = materialize(runs.join(scores, RUN))
    best_scores = candidates.groupBy(*search_keys).agg(
        count("*").alias("n_candidates"), F.max("cv_score").alias("best_score")
    )
    top_runs = join_entities(candidates, best_scores, search_keys).where(
        col("best_score") - col("cv_score") <= SCORE_TIE_TOLERANCE
    )
    return get_first_records(top_runs, search_keys, ["start_time", RUN]).select(
        *search_keys, "n_candidates", RUN, "cv_score"
    )


def run_param_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return logged run parameters that are malformed (``type``) or out of bounds (``range``)."""
    violated_rule = recode(
        "param",
        {
            name: constraint.fault(col("value"))
            for name, constraint in SETTING_CONSTRAINTS.items()
        },
    )
    params = read_table(spark, input_dir, RUN_PARAMS).where(
        col("param").isin(*SETTING_CONSTRAINTS)
    )
    return params.withColumn("rule", violated_rule).where(all_not_null("rule"))


def pivot_run_params(params: DataFrame, param_names: Sequence[str]) -> DataFrame:
    """Pivot the given parameters to one row per run, with string values and lowercase column names."""
    agg_exprs = [
        F.max(when(col("param") == name, col("value"))).alias(name.lower())
        for name in param_names
    ]
    return params.where(col("param").isin(*param_names)).groupBy(RUN).agg(*agg_exprs)


def pivot_latest_metrics(metrics: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Pivot the given metrics to one row per run, taking the last finite value ordered by step, timestamp and value."""
    sort_key = struct("step", "ts", "value")
    agg_exprs = [
        F.max(when(col("metric") == name, sort_key))["value"].alias(name)
        for name in metric_names
    ]
    return (
        metrics.where(col("metric").isin(*metric_names) & is_finite("value"))
        .groupBy(RUN)
        .agg(*agg_exprs)
    )


def _read_finished_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        read_table(spark, input_dir, RUNS)
        .where(col("status") == FINISHED)
        .drop("status", "end_time")
    )

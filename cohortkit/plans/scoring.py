"""Jobs that apply the stored logistic regression scorecards to the cohort."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from cohortkit.frames import create_local_df
from cohortkit.functions.numbers import round_to
from cohortkit.ml.classifier import PREDICTION, SCORE
from cohortkit.ml.scorecards import (
    MAX_TERMS,
    ScoreCard,
    load_score_cards,
    prediction_columns,
)
from cohortkit.operators.metrics import area_under_roc
from cohortkit.plans.clinical import (
    MODEL_INPUTS,
    PATIENT,
    is_labelled,
    build_patient_features,
    with_sex_indicator,
)
from cohortkit.sources.catalog import FAST, FEMALE, MALE, RISK_MODELS
from cohortkit.sources.parquet import read_cohort, read_table, write_table
from cohortkit.sources.scratch import materialize, resolve_output_folder

__all__ = ["score_cohort", "risk_model_validation"]

_RANKING_DECIMALS = 9


def score_cohort(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Write every patient's probability of fast progression and predicted class for each scorecard."""
    scorecards = load_score_cards(read_table(spark, input_dir, RISK_MODELS), max_terms)
    scores = apply_scorecards(
        build_patient_features(read_cohort(spark, input_dir)), scorecards
    )
    folder = resolve_output_folder(spark, output_dir)
    return write_table(
        scores.select("model_name", PATIENT, SCORE, PREDICTION), folder, "cohort_scores"
    )


def risk_model_validation(
    spark: SparkSession, input_dir: str, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Evaluate each scorecard against the known outcomes, for ``all`` labelled patients and by sex.

    Scores are rounded before ranking so that floating-point summation order cannot break ties.
    """
    scorecards = load_score_cards(read_table(spark, input_dir, RISK_MODELS), max_terms)
    labelled_df = materialize(
        build_patient_features(read_cohort(spark, input_dir)).where(is_labelled())
    )
    overall_group, sex = lit("all"), col("sex")
    subgroups = when(sex.isin(MALE, FEMALE), array(overall_group, sex)).otherwise(
        array(overall_group)
    )
    scores = apply_scorecards(labelled_df, scorecards).withColumn(
        "subgroup", explode(subgroups)
    )

    group_cols = ["model_name", "subgroup"]
    metrics = scores.groupBy(*group_cols).agg(
        count("*").alias("n_patients"),
        count_if(col("label") == FAST).alias("n_fast"),
        avg(SCORE).alias("mean_score"),
        avg((col(PREDICTION) == col("label")).cast("double")).alias("accuracy"),
    )
    auc_df = area_under_roc(
        scores.withColumn(SCORE, round_to(SCORE, _RANKING_DECIMALS)),
        "label",
        SCORE,
        group_cols,
    )
    model_subgroups = [
        (name, subgroup) for name in scorecards for subgroup in ("all", MALE, FEMALE)
    ]
    return (
        create_local_df(spark, model_subgroups, "model_name string, subgroup string")
        .join(metrics, group_cols, "left")
        .join(auc_df.select(*group_cols, "auc"), group_cols, "left")
        .fillna(0, ["n_patients", "n_fast"])
    )


def apply_scorecards(
    features: DataFrame, scorecards: Mapping[str, ScoreCard]
) -> DataFrame:
    """Return one row per patient and scorecard, adding ``model_name``, ``score`` and ``prediction``."""
    model_names = array(*map(lit, scorecards)).cast("array<string>")
    log_odds = array(
        *(scorecard.log_odds(MODEL_INPUTS) for scorecard in scorecards.values())
    ).cast("array<double>")
    exploded_log_odds = explode(map_from_arrays(model_names, log_odds)).alias(
        "model_name", "log_odds"
    )
    scored_df = with_sex_indicator(features).select(
        *features.columns, exploded_log_odds
    )
    return scored_df.select(
        *features.columns, "model_name", *prediction_columns(col("log_odds"))
    )

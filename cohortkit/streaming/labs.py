"""Streaming jobs for lab results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortkit.ml.scorecards import (
    MAX_TERMS,
    ScoreCard,
    load_score_cards,
    prediction_columns,
)
from cohortkit.operators.history import reading_summary, with_slope
from cohortkit.plans.clinical import (
    PATIENT,
    get_analyte_readings,
    with_days_since_diagnosis,
)
from cohortkit.plans.stores import MessageStore
from cohortkit.sources.catalog import ALC, LAB_FEED, LABS, REGISTRY, RISK_MODELS
from cohortkit.sources.parquet import read_table
from cohortkit.sources.scratch import resolve_output_folder
from cohortkit.streaming.runner import read_stream, run_stream, upsert_stream

__all__ = ["stream_lab_ingest", "stream_alc_features", "stream_risk_scores"]

_READING_FEATURES = ("value_max", "value_min", "n_readings", "slope")


def stream_lab_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Append valid lab messages to a typed table and quarantine invalid ones, deduplicating redeliveries.

    Returns the accepted messages.
    """
    messages = read_stream(spark, input_dir, LAB_FEED)
    folder = resolve_output_folder(spark, output_dir)
    store = MessageStore(spark, folder, LABS)
    run_stream(messages, store.take, folder, "lab_ingest", poll_every)
    return store.read()


def stream_alc_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain ALC features for each registered patient: min, max, reading count, latest sample time and slope."""
    features = _aggregate_alc_features(spark, input_dir)
    return upsert_stream(
        features,
        PATIENT,
        resolve_output_folder(spark, output_dir),
        "alc_features",
        poll_every,
    )


def stream_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll_every: str | None = None,
    model_name: str = "score_card_labs",
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Rescore patients with a stored score card as their new ALC readings arrive.

    Features not derived from ALC are imputed with the card's fill values. A card with no terms gives probability 0.5.
    """
    terms = read_table(spark, input_dir, RISK_MODELS).where(
        col("model_name") == model_name
    )
    log_odds = (
        load_score_cards(terms, max_terms)
        .get(model_name, ScoreCard())
        .log_odds(_READING_FEATURES)
    )
    features = _aggregate_alc_features(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.select(PATIENT, "n_readings", *prediction_columns(log_odds))

    return upsert_stream(
        features, PATIENT, folder, "risk_scores", poll_every, finish=score_batch
    )


def _aggregate_alc_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate streaming ALC readings by patient. State size per patient is constant, regardless of reading count."""
    readings = get_analyte_readings(read_stream(spark, input_dir, LABS), ALC.code)
    static_readings = get_analyte_readings(read_table(spark, input_dir, LABS), ALC.code)
    aligned = with_days_since_diagnosis(
        readings,
        read_table(spark, input_dir, REGISTRY),
        "sample_date",
        profile=static_readings,
    )
    summaries = aligned.groupBy(PATIENT).agg(
        *reading_summary("value"), F.max("sample_date").alias("last_sample")
    )
    return with_slope(summaries).select(
        PATIENT, "value_max", "value_min", "n_readings", "last_sample", "slope"
    )

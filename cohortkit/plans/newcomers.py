"""Jobs that score newly reported patients from the first year of their history."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from cohortkit.frames import warn_and_create_empty_df
from cohortkit.ml.classifier import PREDICTION, SCORE, has_both_classes, load_model
from cohortkit.ml.logistic import LogisticClassifier
from cohortkit.operators.history import HISTORY_FEATURES
from cohortkit.operators.records import get_last_records
from cohortkit.operators.validation import (
    ERRORS,
    TYPED,
    parse_and_validate,
    split_valid_invalid,
)
from cohortkit.plans.clinical import (
    MODEL_INPUTS,
    PATIENT,
    build_early_patient_features,
    is_labelled,
    with_sex_indicator,
)
from cohortkit.plans.preparation import build_patient_preprocessor
from cohortkit.session import map_concurrently
from cohortkit.sources import files
from cohortkit.sources.catalog import (
    CONTACT_FEED,
    CONTACTS,
    LAB_FEED,
    LABS,
    REGISTRY,
    REGISTRY_FEED,
)
from cohortkit.sources.parquet import (
    QUARANTINE,
    Cohort,
    read_cohort,
    read_table,
    write_table,
    write_tables,
)
from cohortkit.sources.scratch import (
    materialize,
    resolve_output_folder,
    releases_scratch,
)
from cohortkit.sources.spec import TableSpec

__all__ = ["score_new_patients", "rescore_new_patients"]

NEW_PATIENT_SCORES = "new_patient_scores"

# A new patient's outcome is not known yet, so the label is excluded from validation.
_UNLABELLED_RECORD = TableSpec(
    REGISTRY.name, tuple(field for field in REGISTRY.fields if field.name != "label")
)
_SCHEMA = (
    "patient_id string, report_id bigint, value_max double, value_min double, n_readings bigint, slope double, "
    "n_events bigint, score double, prediction bigint"
)


@releases_scratch
def score_new_patients(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an early progression model on the register tables, then score unregistered patients in the feeds.

    The model is a logistic regression on first-year features, saved with its preprocessing stages to
    ``models/early_progression``. The feeds are not used for training. See ``rescore_new_patients`` for scoring.
    """
    registers = read_cohort(spark, input_dir)
    feeds = _read_feeds(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    train_df = materialize(
        with_sex_indicator(build_early_patient_features(registers)).where(is_labelled())
    )
    if not (
        has_both_classes(train_df, "label")
        and all(train_df.agg(*map(count, MODEL_INPUTS)).first())
    ):
        empty_df = warn_and_create_empty_df(
            spark,
            _SCHEMA,
            "training needs both labels, and a value of every model input",
        )
        return write_table(empty_df, folder, NEW_PATIENT_SCORES)

    model_path = files.join(folder, "models", "early_progression")
    pipeline = Pipeline(
        stages=[build_patient_preprocessor(), LogisticClassifier(MODEL_INPUTS, "label")]
    )
    pipeline.fit(train_df).write().overwrite().save(model_path)
    return _score_and_write_patients(
        registers, feeds, load_model(spark, model_path), folder
    )


@releases_scratch
def rescore_new_patients(
    spark: SparkSession, input_dir: str, model_path: str, output_dir: str | None = None
) -> DataFrame:
    """Score reported but unregistered patients with a saved model, and write their scores and raw features.

    Each patient's record is their latest valid report. Their history is the union of their register rows and their
    valid, deduplicated contact and lab messages. Invalid reports and messages are quarantined with their
    validation errors.
    """
    registers = read_cohort(spark, input_dir)
    feeds = _read_feeds(spark, input_dir)
    return _score_and_write_patients(
        registers,
        feeds,
        load_model(spark, model_path),
        resolve_output_folder(spark, output_dir),
    )


def _read_feeds(spark: SparkSession, folder: str) -> Cohort:
    return Cohort(
        *(
            read_table(spark, folder, spec)
            for spec in (REGISTRY_FEED, CONTACT_FEED, LAB_FEED)
        )
    )


def _score_and_write_patients(
    registers: Cohort, feeds: Cohort, model: PipelineModel, folder: str
) -> DataFrame:
    spark = registers.registry.sparkSession
    reports, invalid_reports = split_valid_invalid(feeds.registry, _UNLABELLED_RECORD)
    (contacts, invalid_contacts), (labs, invalid_labs) = _split_valid_invalid(
        feeds.contacts, CONTACTS
    ), _split_valid_invalid(feeds.labs, LABS)
    patients = get_last_records(reports, [PATIENT], ("sent_at", "report_id")).join(
        registers.registry, PATIENT, "left_anti"
    )
    patients, contacts, labs = map_concurrently(
        spark, materialize, [patients, contacts, labs]
    )

    history = Cohort(
        patients,
        registers.contacts.unionByName(contacts),
        registers.labs.unionByName(labs),
    )
    features = build_early_patient_features(history).join(
        patients.select(PATIENT, "report_id"), PATIENT
    )
    scored = model.transform(
        with_sex_indicator(features).withColumn("raw", struct(*HISTORY_FEATURES))
    )

    invalid = {
        REGISTRY_FEED: invalid_reports,
        CONTACT_FEED: invalid_contacts,
        LAB_FEED: invalid_labs,
    }
    tables = {
        files.join(QUARANTINE, f"unscored_{spec.name}"): df.distinct()
        for spec, df in invalid.items()
    }
    tables[NEW_PATIENT_SCORES] = scored.select(
        PATIENT, "report_id", "raw.*", SCORE, PREDICTION
    )
    return write_tables(spark, tables, folder)[NEW_PATIENT_SCORES]


def _split_valid_invalid(
    messages: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated valid messages in the register table's schema, and invalid messages with their ``errors``."""
    validated = parse_and_validate(messages, spec)
    is_valid = col(ERRORS) == ""
    valid_rows = (
        validated.where(is_valid)
        .select("message_id", f"{TYPED}.*")
        .distinct()
        .drop("message_id")
    )
    return valid_rows, validated.where(~is_valid).drop(TYPED)

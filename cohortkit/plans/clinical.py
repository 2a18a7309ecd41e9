"""Shared transformations for the cohort jobs: lab readings, patient labels, follow-up days and features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from cohortkit.functions.columns import all_not_null, recode
from cohortkit.functions.numbers import is_finite
from cohortkit.operators.history import (
    DAY,
    HISTORY_FEATURES,
    align_to_index_time,
    select_history_features,
    summarize_history,
)
from cohortkit.operators.validation import split_valid_invalid
from cohortkit.sources.catalog import ALC, FAST, FEMALE, MALE, STABLE
from cohortkit.sources.parquet import Cohort

PATIENT = "patient_id"
PATIENT_COLUMNS = (PATIENT, "sex", "age_at_dx", "label")
NUMERIC_INPUTS = ("age_at_dx", *HISTORY_FEATURES)
RAW_INPUTS = (*NUMERIC_INPUTS, "sex")
MODEL_INPUTS = (*NUMERIC_INPUTS, "sex_m")
FIRST_YEAR_DAYS = 365


def is_labelled() -> Column:
    """Return a condition that is true for patients labelled stable or fast-progressing."""
    return col("label").isin(STABLE, FAST)


def label_counts() -> list[Column]:
    """Return aggregate expressions that count rows labelled stable and rows labelled fast-progressing."""
    label = col("label")
    return [
        count_if(label == STABLE).alias("n_stable"),
        count_if(label == FAST).alias("n_fast"),
    ]


def cohort_aggregates() -> list[Column]:
    """Return aggregates for patient count, mean age and the percentage of labelled patients with fast progression."""
    pct_fast = 100 * avg(when(is_labelled(), col("label")))
    return [
        count("*").alias("n_patients"),
        avg("age_at_dx").alias("mean_age"),
        pct_fast.alias("pct_fast"),
    ]


def split_valid_invalid_cohort(cohort: Cohort) -> tuple[Cohort, Cohort]:
    """Split each table into valid rows and invalid rows with ``errors``. Each row is validated independently."""
    valid_dfs, invalid_dfs = zip(
        *(split_valid_invalid(df, spec) for spec, df in cohort.by_spec().items())
    )
    return Cohort(*valid_dfs), Cohort(*invalid_dfs)


def get_analyte_readings(labs: DataFrame, code: str) -> DataFrame:
    """Return the patient ID, sample date and value of each finite result for one analyte."""
    return labs.where((col("code") == code) & is_finite("value")).select(
        PATIENT, "sample_date", "value"
    )


def with_days_since_diagnosis(
    facts: DataFrame,
    registry: DataFrame,
    time_col: str,
    *patient_columns: str,
    profile: DataFrame | None = None
) -> DataFrame:
    """Inner join facts to the registry, adding ``day`` (days since diagnosis) and any ``patient_columns``."""
    patients = registry.select(PATIENT, "dx_date", *patient_columns)
    return align_to_index_time(
        facts, patients, PATIENT, time_col, "dx_date", profile
    ).drop("dx_date")


def get_alc_points(labs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the patient ID, label, ``day`` and value of each lymphocyte (ALC) reading with a non-null ``day``."""
    dated_labs = labs.where(all_not_null("sample_date"))
    dated_patients = registry.where(all_not_null("dx_date"))
    points = with_days_since_diagnosis(
        get_analyte_readings(dated_labs, ALC.code),
        dated_patients,
        "sample_date",
        "label",
    )
    return points.select(PATIENT, "label", DAY, "value")


def build_patient_summaries(
    cohort: Cohort, code: str = ALC.code, lab_profile: DataFrame | None = None
) -> DataFrame:
    """Build one mergeable history summary per registered patient."""
    readings = with_days_since_diagnosis(
        get_analyte_readings(cohort.labs, code),
        cohort.registry,
        "sample_date",
        profile=lab_profile,
    )
    patients = cohort.registry.select(*PATIENT_COLUMNS, "dx_date")
    return summarize_history(patients, cohort.contacts, readings, PATIENT, "value")


def build_patient_features(cohort: Cohort, code: str = ALC.code) -> DataFrame:
    """Build one row per registered patient with sex, age, label, four features of one analyte and contact count."""
    return select_history_features(
        build_patient_summaries(cohort, code), PATIENT_COLUMNS
    )


def build_early_patient_features(
    cohort: Cohort, window_days: int = FIRST_YEAR_DAYS, code: str = ALC.code
) -> DataFrame:
    """Like ``build_patient_features``, but for the first ``window_days`` days from diagnosis. Excludes undated rows."""
    in_window = col(DAY).between(0, window_days - 1)
    contacts = with_days_since_diagnosis(
        cohort.contacts.select(PATIENT, "contact_date"), cohort.registry, "contact_date"
    )
    readings = with_days_since_diagnosis(
        get_analyte_readings(cohort.labs, code), cohort.registry, "sample_date"
    )
    patients = cohort.registry.select(*PATIENT_COLUMNS)
    summaries = summarize_history(
        patients, contacts.where(in_window), readings.where(in_window), PATIENT, "value"
    )
    return select_history_features(summaries, PATIENT_COLUMNS)


def with_sex_indicator(features: DataFrame) -> DataFrame:
    """Add ``sex_m``: 1 for male, 0 for female and null for any unrecognized code."""
    return features.withColumn("sex_m", recode("sex", {MALE: 1.0, FEMALE: 0.0}))

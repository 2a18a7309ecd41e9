"""Jobs that join contacts and lab results to patients, and sort and aggregate them per patient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, to_date, when

from cohortkit.functions.columns import all_not_null, recode
from cohortkit.functions.numbers import finite_or_null, is_finite
from cohortkit.operators.history import DAY, reading_summary, value_summary, with_slope
from cohortkit.operators.joins import join_entities, summarize_by_key
from cohortkit.operators.ranking import number_rows
from cohortkit.operators.records import join_first_record
from cohortkit.plans.clinical import PATIENT, with_days_since_diagnosis
from cohortkit.sources.catalog import (
    ADMITTED,
    ALC,
    B2M,
    CONTACT_FEED,
    CONTACTS,
    LABS,
    OUTPATIENT,
    PROGNOSIS_NAMES,
    REGISTRY,
    REGISTRY_FEED,
)
from cohortkit.sources.parquet import read_table, write_table
from cohortkit.sources.scratch import resolve_output_folder

__all__ = [
    "labs_since_diagnosis",
    "follow_up_contacts",
    "labs_with_prognosis",
    "first_record_lookup",
    "analyte_summary",
    "analyte_slopes",
    "contact_counts",
    "contact_timeline",
    "visit_lab_panel",
]


def labs_since_diagnosis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each registered patient's lab results with sex, label and days since diagnosis."""
    labs = read_table(spark, input_dir, LABS).select(
        PATIENT, "sample_date", "code", "value"
    )
    aligned = with_days_since_diagnosis(
        labs, read_table(spark, input_dir, REGISTRY), "sample_date", "sex", "label"
    )
    return aligned.withColumnRenamed(DAY, "days_since_dx")


def follow_up_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return contacts at or after the patient's diagnosis timestamp, with days since diagnosis."""
    contacts = read_table(spark, input_dir, CONTACTS).where(
        all_not_null("contact_date")
    )
    aligned = with_days_since_diagnosis(
        contacts, read_table(spark, input_dir, REGISTRY), "contact_date"
    )
    return aligned.where(col(DAY) >= 0).select(
        *CONTACTS.columns, col(DAY).alias("days_since_dx")
    )


def labs_with_prognosis(
    spark: SparkSession, input_dir: str, name: str = B2M.name
) -> DataFrame:
    """Filter lab results by exact analyte name and join each registered patient's sex and prognosis name."""
    labs = read_table(spark, input_dir, LABS).where(col("name") == name)
    prognosis = recode("label", PROGNOSIS_NAMES).alias("prognosis")
    patients = read_table(spark, input_dir, REGISTRY).select(PATIENT, "sex", prognosis)
    return join_entities(
        labs.select(PATIENT, "sample_date", "value", "unit"), patients, PATIENT
    )


def first_record_lookup(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Look up the first known patient record for each contact feed message.

    Uses the registry row if there is one, falling back to the earliest report in the registry feed. A contact with
    neither is marked ``unmatched``, or fails the job if ``strict`` is set.
    """
    registry = read_table(spark, input_dir, REGISTRY).withColumn(
        "found_in", lit(REGISTRY.name)
    )
    reports = read_table(spark, input_dir, REGISTRY_FEED).withColumn(
        "found_in", lit(REGISTRY_FEED.name)
    )
    records = registry.unionByName(reports, allowMissingColumns=True).drop(
        "sex", "age_at_dx", "icd10"
    )
    messages = (
        read_table(spark, input_dir, CONTACT_FEED)
        .select("message_id", PATIENT)
        .distinct()
    )
    # Registry rows take precedence because their sent_at is null, and nulls sort first.
    joined = join_first_record(
        messages, records, PATIENT, ["sent_at", "report_id"], strict
    )
    joined = joined.fillna("unmatched", ["found_in"])
    return joined.select(
        "message_id", PATIENT, "found_in", "report_id", "dx_date", "label"
    )


def analyte_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the max, min and count of finite results per patient and analyte."""
    labs = read_table(spark, input_dir, LABS).where(all_not_null(PATIENT, "code"))
    return labs.groupBy(PATIENT, "code").agg(*value_summary(finite_or_null("value")))


def analyte_slopes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the daily slope per registered patient and analyte, with the range of days used in the fit."""
    labs = read_table(spark, input_dir, LABS).where(
        all_not_null("code", "sample_date") & is_finite("value")
    )
    diagnosed_patients = read_table(spark, input_dir, REGISTRY).where(
        all_not_null("dx_date")
    )

    def summarize(readings: DataFrame, profile: DataFrame) -> DataFrame:
        aligned = with_days_since_diagnosis(
            readings, diagnosed_patients, "sample_date", profile=profile
        )
        return aligned.groupBy(PATIENT, "code").agg(*reading_summary("value"))

    summaries = summarize_by_key(
        labs.select(PATIENT, "code", "sample_date", "value"), PATIENT, summarize
    )
    return with_slope(summaries).select(
        PATIENT, "code", "n_points", "first_day", "last_day", "slope"
    )


def contact_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each registered patient's contacts, in total and by type. Patients without contacts get zeros."""
    n_events = count("*")
    n_outpatient, n_admitted = (
        count_if(col("contact_type") == kind) for kind in (OUTPATIENT, ADMITTED)
    )
    counts = (
        read_table(spark, input_dir, CONTACTS)
        .groupBy(PATIENT)
        .agg(
            n_events.alias("n_events"),
            n_outpatient.alias("n_outpatient"),
            n_admitted.alias("n_admitted"),
            (n_events - n_outpatient - n_admitted).alias("n_other"),
        )
    )
    patients = read_table(spark, input_dir, REGISTRY).select(PATIENT, "label")
    return patients.join(counts, PATIENT, "left").fillna(0, counts.columns[1:])


def contact_timeline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all contacts sorted by patient and time, with global and per-patient row numbers."""
    sort_columns = ["contact_date", "contact_id", "contact_type", "diagnosis"]
    timeline = number_rows(
        read_table(spark, input_dir, CONTACTS),
        PATIENT,
        sort_columns,
        "row_no",
        "visit_no",
    )
    return write_table(
        timeline, resolve_output_folder(spark, output_dir), "contact_timeline"
    )


def visit_lab_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each patient's visit dates to the count and mean of same-day ALC and B2M results.

    Both sides are aggregated by patient and date before the join, so same-day contacts do not duplicate results.
    """
    contacts = read_table(spark, input_dir, CONTACTS).where(
        all_not_null(PATIENT, "contact_date")
    )
    visits = contacts.groupBy(PATIENT, to_date("contact_date").alias("visit_date")).agg(
        count("*").alias("n_contacts")
    )

    agg_exprs = []
    for short_name, analyte in (("alc", ALC), ("b2m", B2M)):
        value = when(col("code") == analyte.code, col("value"))
        agg_exprs += [
            count(value).alias(f"n_{short_name}"),
            avg(value).alias(f"{short_name}_mean"),
        ]
    readings = read_table(spark, input_dir, LABS).where(
        col("code").isin(ALC.code, B2M.code) & is_finite("value")
    )
    panels = readings.groupBy(PATIENT, to_date("sample_date").alias("visit_date")).agg(
        *agg_exprs
    )
    return visits.join(panels, [PATIENT, "visit_date"], "left").fillna(
        0, ["n_alc", "n_b2m"]
    )

"""Streaming jobs that maintain cohort-level aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from cohortkit.functions.columns import all_not_null
from cohortkit.functions.dates import month_start
from cohortkit.operators.joins import join_entities
from cohortkit.plans.clinical import PATIENT, is_labelled, label_counts
from cohortkit.plans.stores import RegistryStore
from cohortkit.sources import files
from cohortkit.sources.catalog import (
    ADMITTED,
    CONTACTS,
    FAST,
    FEMALE,
    MALE,
    REGISTRY,
    REGISTRY_FEED,
)
from cohortkit.sources.parquet import read_table
from cohortkit.sources.scratch import resolve_output_folder
from cohortkit.sources.versioned import KeyedTable
from cohortkit.streaming.runner import read_stream, run_stream, upsert_stream

__all__ = ["stream_monthly_contacts", "stream_cohort_summary"]

_TOTALS = ("n_patients", "n_ages", "age_sum", "n_labelled", "n_fast")
_SUMMARY_SCHEMA = (
    "sex_group string, n_patients bigint, mean_age double, pct_fast double, "
    "n_ages bigint, age_sum decimal(38, 0), n_labelled bigint, n_fast bigint, registry_version string"
)


def stream_monthly_contacts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain contact counts per calendar month for registered patients: total, by label, and admissions.

    Late-arriving contacts are counted in the month of their contact date.
    """

    def prepare_contacts(df: DataFrame) -> DataFrame:
        month = month_start("contact_date").alias("month_start")
        return df.where(all_not_null("contact_date")).select(
            PATIENT, month, "contact_type"
        )

    labels = read_table(spark, input_dir, REGISTRY).select(PATIENT, "label")
    static_contacts = prepare_contacts(read_table(spark, input_dir, CONTACTS))
    contacts = join_entities(
        prepare_contacts(read_stream(spark, input_dir, CONTACTS)),
        labels,
        PATIENT,
        profile=static_contacts,
    )
    counts = contacts.groupBy("month_start").agg(
        count("*").alias("n_contacts"),
        *label_counts(),
        count_if(col("contact_type") == ADMITTED).alias("n_admitted"),
    )
    return upsert_stream(
        counts,
        "month_start",
        resolve_output_folder(spark, output_dir),
        "monthly_contacts",
        poll_every,
    )


def stream_cohort_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain patient count, mean age and fast progression percentage by sex as registry reports arrive.

    Reports are upserted into a stored registry. Each micro-batch adds its new records to the running totals and
    retracts the records they replace, so a correction can also move a patient to another group.

    The totals record the registry version they were computed from. If it is stale, for example after a failure
    between the two writes, they are fully recomputed. This ensures that each batch is applied exactly once.
    """
    reports = read_stream(spark, input_dir, REGISTRY_FEED)
    folder = resolve_output_folder(spark, output_dir)
    registry = RegistryStore(spark, folder)
    summary = KeyedTable(
        spark, files.join(folder, "cohort_summary"), "sex_group", _SUMMARY_SCHEMA
    )

    def process_batch(batch_df: DataFrame) -> None:
        upserted = registry.apply(batch_df)
        replaced = upserted.where(col("replaced").isNotNull()).select("replaced.*")
        deltas = _compute_aggregate_deltas(upserted, 1).union(
            _compute_aggregate_deltas(replaced, -1)
        )
        summary.replace(
            _summarize(
                summary.read().select(*deltas.columns).union(deltas), registry.version()
            )
        )

    registry.start_from(read_table(spark, input_dir, REGISTRY))
    if summary.read().where(col("registry_version") == registry.version()).isEmpty():
        summary.replace(
            _summarize(
                _compute_aggregate_deltas(registry.read(), 1), registry.version()
            )
        )
    run_stream(reports, process_batch, folder, "cohort_summary", poll_every)
    return summary.read().select("sex_group", "n_patients", "mean_age", "pct_fast")


def _compute_aggregate_deltas(records: DataFrame, sign: int) -> DataFrame:
    """Return each record's delta to its group's totals. ``sign`` is 1 to add records or -1 to retract them."""
    sex, age = col("sex"), col("age_at_dx")
    return records.select(
        when(sex.isin(MALE, FEMALE), sex).otherwise("other"),
        lit(sign),
        when(age.isNotNull(), sign),
        age.cast("decimal(20, 0)") * sign,
        when(is_labelled(), sign),
        when(col("label") == FAST, sign),
    ).toDF("sex_group", *_TOTALS)


def _summarize(partial_totals: DataFrame, registry_version: str) -> DataFrame:
    totals = partial_totals.groupBy("sex_group").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _TOTALS)
    )
    derived_cols = {
        "mean_age": try_divide(col("age_sum").cast("double"), "n_ages"),
        "pct_fast": 100 * try_divide("n_fast", "n_labelled"),
        "registry_version": lit(registry_version),
    }
    return totals.where(col("n_patients") > 0).withColumns(derived_cols)

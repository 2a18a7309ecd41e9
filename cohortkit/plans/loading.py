"""Jobs that load register tables into a store and keep them up to date. All are safe to rerun after an interruption."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    spark_partition_id,
    when,
)

from cohortkit.errors import InvalidRowsError
from cohortkit.frames import create_local_df, union_with_source
from cohortkit.operators.ranking import nulls_last
from cohortkit.operators.validation import describe_columns
from cohortkit.plans.clinical import PATIENT, split_valid_invalid_cohort
from cohortkit.plans.stores import CohortStore, FeatureStore, RegistryStore
from cohortkit.session import map_concurrently
from cohortkit.sources import files
from cohortkit.sources.catalog import CONTACT_FEED, LAB_FEED, REGISTRY, REGISTRY_FEED
from cohortkit.sources.danish import danish_extract, rename_to_danish
from cohortkit.sources.parquet import (
    QUARANTINE,
    read_cohort,
    read_table,
    get_table_path,
    write_table,
    write_tables,
)
from cohortkit.sources.scratch import (
    resolve_output_folder,
    releases_scratch,
    resolve_separate_output_folder,
)

__all__ = [
    "import_danish_extract",
    "export_danish_extract",
    "publish_cohort_tables",
    "load_cohort",
    "cohort_load_gate",
    "registry_upsert",
    "feature_matrix_refresh",
]

log = logging.getLogger(__name__)


def import_danish_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a register extract, mapping its Danish table and column names to those the other jobs read.

    Rows are not validated or modified. Returns the number of rows written per table.
    """
    with danish_extract(spark, input_dir) as cohort:
        stored = write_tables(
            spark, cohort.by_name(), resolve_output_folder(spark, output_dir)
        )
    return union_with_source(
        {name: df.agg(count("*").alias("n_stored")) for name, df in stored.items()},
        "table_name",
    )


def export_danish_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three register tables with Danish table and column names, along with a manifest.

    Rows are not validated or modified, and contacts are sorted by patient and date. The ``manifest`` is computed
    from the written tables and lists each column's position, data type, and row, null and distinct counts.
    """
    cohort = read_cohort(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    # Use the source partition ID as the last sort key so that a skewed (patient, date) key can span several tasks.
    tagged = cohort.contacts.withColumn("_source", spark_partition_id())
    contacts = tagged.orderBy(*nulls_last([PATIENT, "contact_date", "_source"])).drop(
        "_source"
    )
    stored = write_tables(
        spark, rename_to_danish(cohort._replace(contacts=contacts)), folder
    )
    column_profiles = {
        name: describe_columns(spark.read.parquet(get_table_path(folder, name)))
        for name in stored
    }
    return write_table(
        union_with_source(column_profiles, "table_name"), folder, "manifest"
    )


def publish_cohort_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid rows of the three register tables, and quarantine the rest with their validation errors.

    The output folder can be the input to any other cohort job. Returns per-table counts from the written data.
    """
    cohort = read_cohort(spark, input_dir)
    folder = resolve_separate_output_folder(spark, input_dir, output_dir)
    valid, invalid = split_valid_invalid_cohort(cohort)
    stored = write_tables(spark, valid.by_name() | invalid.by_name(QUARANTINE), folder)

    def compute_counts(name: str) -> DataFrame:
        parts = {True: stored[name], False: stored[files.join(QUARANTINE, name)]}
        is_published = col("published")
        return union_with_source(
            {flag: df.select(PATIENT) for flag, df in parts.items()}, "published"
        ).agg(
            count("*").alias("n_read"),
            count_if(is_published).alias("n_published"),
            count_if(~is_published).alias("n_quarantined"),
            count_distinct(when(is_published, col(PATIENT))).alias("n_patients"),
        )

    return union_with_source(
        {name: compute_counts(name) for name in cohort.by_name()}, "table_name"
    )


def load_cohort(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the three tables of a cohort store, or reject the entire load if any row is invalid."""
    results = CohortStore(spark, resolve_output_folder(spark, output_dir)).load(
        read_cohort(spark, input_dir)
    )
    rows = [(result.table, result.n_rows) for result in results]
    return create_local_df(spark, rows, "table_name string, n_stored bigint")


def cohort_load_gate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a batch's valid rows, then try to load the full batch, which is rejected if any row is invalid.

    Either way, the store ends up with all valid rows. Returns one row per attempt and table, with the input and
    invalid row counts, whether the load was accepted, and the stored row count after the attempt.
    """
    cohort = read_cohort(spark, input_dir)
    store = CohortStore(spark, resolve_output_folder(spark, output_dir))
    valid_cohort, _ = split_valid_invalid_cohort(cohort)
    rows = []
    for attempt, batch in enumerate((valid_cohort, cohort), start=1):
        try:
            results, accepted = store.load(batch), True
        except InvalidRowsError as exc:
            log.warning("Load %d was refused: %s", attempt, exc)
            results, accepted = exc.verdicts, False
        stored_counts = map_concurrently(spark, lambda df: df.count(), store.read())
        for result, n_stored in zip(results, stored_counts):
            rows.append(
                (
                    attempt,
                    result.table,
                    result.n_rows,
                    result.n_invalid,
                    accepted,
                    n_stored,
                )
            )
    schema = "attempt int, table_name string, n_offered bigint, n_invalid bigint, accepted boolean, n_stored bigint"
    return create_local_df(spark, rows, schema)


def registry_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections and new patients from the registry feed into the stored registry.

    An empty store is initialised from the registry table. Each patient's latest valid report replaces their entire
    record, and ``outcome`` indicates whether the record was ``kept``, ``updated`` or ``inserted``.
    """
    reports = read_table(spark, input_dir, REGISTRY_FEED)
    store = RegistryStore(spark, resolve_output_folder(spark, output_dir))
    store.start_from(read_table(spark, input_dir, REGISTRY))
    store.apply(reports)
    return store.read()


@releases_scratch
def feature_matrix_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored feature matrix from the contact and lab feeds, matching a full rebuild.

    An empty store is initialised from the register tables, which are not read again after that. ``refreshed`` flags
    patients with a contact or reading added by the feeds.
    """
    feeds = read_table(spark, input_dir, CONTACT_FEED), read_table(
        spark, input_dir, LAB_FEED
    )
    store = FeatureStore(spark, resolve_output_folder(spark, output_dir))
    store.start_from(read_cohort(spark, input_dir))
    store.apply(*feeds)
    return store.read()

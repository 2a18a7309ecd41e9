"""State stores that the loading and streaming jobs persist between runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from cohortkit.errors import MissingTableError
from cohortkit.operators.history import (
    SUMMARY_SCHEMA,
    select_history_features,
    merge_summaries,
)
from cohortkit.operators.records import get_last_records
from cohortkit.operators.validation import (
    ERRORS,
    TYPED,
    ValidationResult,
    validate_tables,
    parse_and_validate,
    raise_if_invalid,
    split_valid_invalid,
)
from cohortkit.plans.clinical import PATIENT, PATIENT_COLUMNS, build_patient_summaries
from cohortkit.session import map_concurrently
from cohortkit.sources import files
from cohortkit.sources.appending import append_messages, read_messages
from cohortkit.sources.catalog import CONTACTS, LABS, REGISTRY, REGISTRY_FEED
from cohortkit.sources.parquet import (
    QUARANTINE,
    Cohort,
    read_cohort,
    get_table_path,
    write_tables,
)
from cohortkit.sources.scratch import checkpoint, materialize
from cohortkit.sources.spec import TableSpec
from cohortkit.sources.versioned import KeyedTable, VersionStore

_PATIENT_SCHEMA = "patient_id string, sex string, age_at_dx bigint, label bigint"
_BASELINE_SCHEMA = f"{_PATIENT_SCHEMA}, dx_date timestamp_ntz, {SUMMARY_SCHEMA}"
_MATRIX_SCHEMA = (
    f"{_PATIENT_SCHEMA}, value_max double, value_min double, n_readings bigint, slope double, n_events bigint, "
    "refreshed boolean"
)


class CohortStore:
    """Store for the three register tables, which are replaced atomically and only if all pass validation."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = files.join(folder, "cohort")
        self._versions = VersionStore(spark, self._root)

    def load(self, cohort: Cohort) -> list[ValidationResult]:
        """Replace the tables, or raise ``InvalidRowsError``. A rejected or interrupted load leaves them unchanged."""
        validation_results = validate_tables(self._spark, cohort.by_spec())
        raise_if_invalid(validation_results)
        with self._versions.commit() as folder:
            write_tables(self._spark, cohort.by_name(), folder)
        return validation_results

    def current_folder(self) -> str:
        """Return the folder of the latest committed load, which can be used as the input of any cohort job."""
        committed_folders = self._versions.current()
        if not committed_folders:
            raise MissingTableError(f"no cohort has been loaded into {self._root}")
        return committed_folders[-1]

    def read(self) -> Cohort:
        """Read the tables from the latest committed load."""
        return read_cohort(self._spark, self.current_folder())


class MessageStore:
    """Deduplicated store for one text feed. Valid messages are stored parsed; invalid ones are quarantined raw."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self._spark, self._spec = spark, spec
        self._accepted = get_table_path(files.join(folder, "accepted"), spec.name)
        self._rejected = get_table_path(
            files.join(folder, QUARANTINE), f"{spec.name}_messages"
        )

    def take(self, messages: DataFrame) -> None:
        """Append messages that are not already stored. Assumes redelivered messages are exact duplicates."""
        parsed_df = checkpoint(parse_and_validate(messages.distinct(), self._spec))
        dfs_by_path = {
            self._accepted: parsed_df.where(col(ERRORS) == "").select(
                "message_id", "sent_at", f"{TYPED}.*"
            ),
            self._rejected: parsed_df.where(col(ERRORS) != "").drop(TYPED),
        }
        map_concurrently(
            self._spark,
            lambda path: append_messages(dfs_by_path[path], path, "message_id"),
            dfs_by_path,
        )

    def read(self) -> DataFrame:
        """Read all accepted messages."""
        schema = f"message_id bigint, sent_at timestamp_ntz, {self._spec.schema}"
        return read_messages(self._spark, self._accepted, schema)


class RegistryStore:
    """Store for the registry, updated by incoming reports. The final state is independent of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{REGISTRY_FEED.schema}, outcome string"
        self._records = KeyedTable(
            spark, files.join(folder, "registry"), PATIENT, schema
        )
        self._quarantine = get_table_path(
            files.join(folder, QUARANTINE), REGISTRY_FEED.name
        )

    def start_from(self, registry: DataFrame) -> None:
        """Initialize the store from ``registry`` without validation. No-op if already initialized."""
        if not self._records.exists():
            default_metadata = {
                "report_id": lit(None),
                "sent_at": lit(None),
                "outcome": lit("kept"),
            }
            self._records.replace(registry.withColumns(default_metadata))

    def apply(self, reports: DataFrame) -> DataFrame:
        """Upsert each patient's latest valid report if newer than the stored record, and quarantine invalid reports.

        Returns the upserted records with the previous record in ``replaced``, which is null for new patients.
        """
        valid_df, invalid_df = split_valid_invalid(reports, REGISTRY)
        append_messages(invalid_df.distinct(), self._quarantine, "report_id")

        order_cols = ("sent_at", "report_id")
        latest_df = get_last_records(valid_df, [PATIENT], order_cols)
        # Filter to the reported patients first so that a small batch avoids shuffling the entire store.
        matched_df = self._records.read().join(latest_df, PATIENT, "left_semi")
        previous_record = struct(*REGISTRY.columns).alias("replaced")
        existing_df = matched_df.select(
            PATIENT,
            struct(*order_cols).alias("stored_recency"),
            "outcome",
            previous_record,
        )
        is_newer = col("outcome").isNull() | (
            struct(*order_cols) > col("stored_recency")
        )
        outcome = when(col("outcome") != "inserted", "updated").otherwise("inserted")
        upserts = materialize(
            latest_df.join(existing_df, PATIENT, "left")
            .where(is_newer)
            .withColumn("outcome", outcome)
        )
        self._records.upsert(upserts)
        return upserts

    def version(self) -> str:
        """Return the identifier of the store's current version."""
        return self._records.version()

    def read(self) -> DataFrame:
        """Read each patient's current record, with its source ``report_id`` and its ``outcome``."""
        return self._records.read().select(*REGISTRY.columns, "report_id", "outcome")


class FeatureStore:
    """Store for the feature matrix built from the register tables and all contact and lab messages accepted since.

    A patient's row is always recomputed from their baseline summary and all their accepted messages, not incremented.
    This makes updates idempotent: replaying a batch or retrying after a failure at any point cannot double count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._baseline = KeyedTable(
            spark, files.join(folder, "register_summaries"), PATIENT, _BASELINE_SCHEMA
        )
        self._matrix = KeyedTable(
            spark, files.join(folder, "features"), PATIENT, _MATRIX_SCHEMA
        )
        self._contacts = MessageStore(spark, folder, CONTACTS)
        self._labs = MessageStore(spark, folder, LABS)

    def start_from(self, cohort: Cohort) -> None:
        """Initialize the baseline summaries and feature matrix from ``cohort``. No-op if already initialized."""
        if not self._baseline.exists():
            self._baseline.replace(build_patient_summaries(cohort))
        if not self._matrix.exists():
            self._matrix.replace(
                _build_feature_rows(self._baseline.read(), refreshed=False)
            )

    def apply(self, contact_messages: DataFrame, lab_messages: DataFrame) -> None:
        """Ingest the messages and upsert the features of the affected patients."""
        batches = {self._contacts: contact_messages, self._labs: lab_messages}
        map_concurrently(self._spark, lambda store: store.take(batches[store]), batches)

        patient_ids = (
            contact_messages.select(PATIENT)
            .union(lab_messages.select(PATIENT))
            .distinct()
        )
        baseline = materialize(
            self._baseline.read().join(patient_ids, PATIENT, "left_semi")
        )
        deltas = build_patient_summaries(
            Cohort(baseline, self._contacts.read(), self._labs.read())
        )
        non_empty_deltas = deltas.where(col("n_events") + col("n_readings") > 0)
        self._matrix.upsert(
            _build_feature_rows(
                merge_summaries(non_empty_deltas, baseline, PATIENT), refreshed=True
            )
        )

    def read(self) -> DataFrame:
        """Read each patient's current features. ``refreshed`` flags the rows that messages have updated."""
        return self._matrix.read()


def _build_feature_rows(summaries: DataFrame, refreshed: bool) -> DataFrame:
    return select_history_features(summaries, PATIENT_COLUMNS).withColumn(
        "refreshed", lit(refreshed)
    )

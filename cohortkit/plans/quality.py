"""Read-only jobs that report on the data quality of the register tables and their feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from cohortkit.frames import union_with_source
from cohortkit.functions.columns import all_not_null
from cohortkit.operators.joins import join_entities
from cohortkit.operators.validation import (
    check_schema,
    conform_to_schema,
    count_violations,
    find_violations,
)
from cohortkit.plans.clinical import PATIENT
from cohortkit.session import map_concurrently
from cohortkit.sources.catalog import (
    CONTACT_FEED,
    CONTACTS,
    LAB_FEED,
    LABS,
    REGISTRY,
    REGISTRY_FEED,
)
from cohortkit.sources.parquet import require_table_path, read_table
from cohortkit.sources.spec import TableSpec

__all__ = [
    "schema_check",
    "conform_lab_feed",
    "conform_contact_feed",
    "registry_violations",
    "history_violation_counts",
    "linkage_audit",
    "contact_id_reuse",
]

_FEEDS = {REGISTRY: REGISTRY_FEED, CONTACTS: CONTACT_FEED, LABS: LAB_FEED}


def schema_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the stored column types of each register table and its feed with the register's declared schema.

    No casts are applied, so a feed column that fails the check must be cast before it can be loaded.
    """
    specs_by_table = {
        table.name: spec for spec, feed in _FEEDS.items() for table in (spec, feed)
    }

    def check_table(name: str) -> DataFrame:
        return check_schema(
            spark.read.parquet(require_table_path(spark, input_dir, name)),
            specs_by_table[name],
        )

    return union_with_source(
        dict(zip(specs_by_table, map_concurrently(spark, check_table, specs_by_table))),
        "table_name",
    )


def conform_lab_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate lab messages, cast them to the lab table's schema and list their rule violations."""
    return _conform_feed(spark, input_dir, LABS)


def conform_contact_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate contact messages, cast them to the contact table's schema and list their rule violations."""
    return _conform_feed(spark, input_dir, CONTACTS)


def registry_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each registry record's rule violations with the offending values, so they can be corrected."""
    return find_violations(read_table(spark, input_dir, REGISTRY), REGISTRY, PATIENT)


def history_violation_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows and patients that fail each validation rule of the contact and lab tables."""
    counts = {
        spec.name: count_violations(read_table(spark, input_dir, spec), spec, PATIENT)
        for spec in (CONTACTS, LABS)
    }
    return union_with_source(counts, "table_name").withColumnRenamed(
        "n_keys", "n_patients"
    )


def linkage_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the contact and lab rows included in follow-up, and the excluded rows by reason.

    The first matching reason applies: null patient id, unregistered id, null event or diagnosis date, or an event
    before diagnosis. Also counts distinct unregistered ids and patients with no rows.
    """
    registry = read_table(spark, input_dir, REGISTRY)
    audits = {
        spec.name: _audit_linkage(
            read_table(spark, input_dir, spec), time_col, registry
        )
        for spec, time_col in ((CONTACTS, "contact_date"), (LABS, "sample_date"))
    }
    return union_with_source(audits, "table_name")


def contact_id_reuse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate contact ids and classify each as ``repeat`` (identical rows) or ``collision`` (differing rows)."""
    contacts = read_table(spark, input_dir, CONTACTS).where(all_not_null("contact_id"))
    versions = contacts.groupBy(*CONTACTS.columns).agg(count("*").alias("copies"))
    counts_by_id = versions.groupBy("contact_id").agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_versions"),
        count_distinct(PATIENT).alias("n_patients"),
    )
    duplicate_kind = when(col("n_versions") == 1, "repeat").otherwise("collision")
    return counts_by_id.where(col("n_rows") > 1).withColumn("kind", duplicate_kind)


def _conform_feed(spark: SparkSession, input_dir: str, spec: TableSpec) -> DataFrame:
    messages = (
        read_table(spark, input_dir, _FEEDS[spec])
        .select("message_id", *spec.columns)
        .distinct()
    )
    return conform_to_schema(messages, spec, keep=["message_id"])


def _audit_linkage(history: DataFrame, time_col: str, registry: DataFrame) -> DataFrame:
    patients = registry.select(PATIENT, "dx_date", lit(True).alias("in_registry"))
    joined_df = join_entities(
        history.select(PATIENT, time_col), patients, PATIENT, "left"
    )
    is_follow_up = col(time_col) >= col("dx_date")
    counts_by_id = joined_df.groupBy(PATIENT, "in_registry").agg(
        count("*").alias("n"),
        count_if(~is_follow_up).alias("before"),
        count_if(is_follow_up).alias("after"),
    )

    n_rows = col("n")
    n_before_dx = col("before")
    n_follow_up = col("after")
    is_registered = col("in_registry").isNotNull()
    is_unregistered = col(PATIENT).isNotNull() & ~is_registered
    row_counts = {
        "n_rows": n_rows,
        "n_no_id": when(col(PATIENT).isNull(), n_rows),
        "n_unregistered": when(is_unregistered, n_rows),
        "n_undated": when(is_registered, n_rows - n_before_dx - n_follow_up),
        "n_before_dx": n_before_dx,
        "n_follow_up": n_follow_up,
    }
    totals = counts_by_id.agg(
        *(
            coalesce(F.sum(count_expr), lit(0)).alias(name)
            for name, count_expr in row_counts.items()
        ),
        count_if(is_unregistered).alias("n_unregistered_ids"),
        count_if(is_registered).alias("n_patients_with"),
    )
    n_registered = registry.agg(count("*")).scalar()
    return totals.withColumn(
        "n_patients_without", n_registered - col("n_patients_with")
    ).drop("n_patients_with")

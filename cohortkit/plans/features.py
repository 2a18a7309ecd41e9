"""Feature engineering jobs that aggregate each patient's history into one row, the input to all cohort models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortkit.functions.numbers import is_finite
from cohortkit.operators.history import (
    align_to_index_time,
    select_history_features,
    summarize_history,
)
from cohortkit.operators.joins import join_entities
from cohortkit.operators.matrix import missing_cells
from cohortkit.operators.ranking import get_top_n
from cohortkit.plans.clinical import (
    FIRST_YEAR_DAYS,
    PATIENT,
    PATIENT_COLUMNS,
    RAW_INPUTS,
    build_early_patient_features,
    build_patient_features,
    build_patient_summaries,
    get_analyte_readings,
    split_valid_invalid_cohort,
)
from cohortkit.sources.catalog import ALC, CUSTOMERS, ORDER_LINES, ORDERS
from cohortkit.sources.parquet import (
    QUARANTINE,
    Cohort,
    read_cohort,
    read_table,
    write_table,
    write_tables,
)
from cohortkit.sources.scratch import resolve_output_folder

__all__ = [
    "feature_matrix",
    "validated_feature_matrix",
    "first_year_features",
    "feature_preview",
    "missing_profile",
    "customer_order_features",
]

FEATURE_MATRIX = "feature_matrix"


def feature_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    code: str = ALC.code,
) -> DataFrame:
    """Write one feature row per registered patient.

    The features are the max, min, count and daily slope of the patient's finite results for the analyte ``code``,
    and their contact count. The full history is used, including duplicate rows and samples taken before diagnosis.
    Patients without history get 0 for the counts and null for the other features.
    """
    features = build_patient_features(read_cohort(spark, input_dir), code)
    return write_table(
        features, resolve_output_folder(spark, output_dir), FEATURE_MATRIX
    )


def validated_feature_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    code: str = ALC.code,
) -> DataFrame:
    """Build and write the feature matrix from valid, deduplicated rows.

    Invalid rows are quarantined with their validation errors so that they can be corrected at the source.
    """
    valid, invalid = split_valid_invalid_cohort(read_cohort(spark, input_dir))
    deduplicated = Cohort(
        valid.registry, valid.contacts.distinct(), valid.labs.distinct()
    )
    summaries = build_patient_summaries(
        deduplicated, code, lab_profile=get_analyte_readings(valid.labs, code)
    )
    tables = {
        FEATURE_MATRIX: select_history_features(summaries, PATIENT_COLUMNS),
        **invalid.by_name(QUARANTINE),
    }
    return write_tables(spark, tables, resolve_output_folder(spark, output_dir))[
        FEATURE_MATRIX
    ]


def first_year_features(
    spark: SparkSession,
    input_dir: str,
    days: int = FIRST_YEAR_DAYS,
    code: str = ALC.code,
) -> DataFrame:
    """Build patient features from the first year after diagnosis to prevent data leakage from later follow-up."""
    return build_early_patient_features(read_cohort(spark, input_dir), days, code)


def feature_preview(spark: SparkSession, input_dir: str, limit: int = 50) -> DataFrame:
    """Return the first ``limit`` rows of the feature matrix before preprocessing, ordered by patient ID.

    The patient IDs are collected first and pushed down to the scans, so only their history is read and aggregated.
    """
    cohort = read_cohort(spark, input_dir)
    patient_ids = [
        row[PATIENT]
        for row in get_top_n(
            cohort.registry.select(PATIENT), [PATIENT], limit
        ).collect()
    ]
    filtered_cohort = Cohort(
        *(table.where(col(PATIENT).isin(patient_ids)) for table in cohort)
    )
    return get_top_n(build_patient_features(filtered_cohort), [PATIENT], limit)


def missing_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the missing values that preprocessing must impute, per raw model input and in total."""
    return missing_cells(
        build_patient_features(read_cohort(spark, input_dir)), RAW_INPUTS
    )


def customer_order_features(
    spark: SparkSession, input_dir: str, return_flag: str = "R"
) -> DataFrame:
    """Build history features for customers from their orders and returned quantities.

    These mirror the patient features: the first order date is the index time, orders are the events, and the
    quantities of order lines with ``return_flag`` are the readings, timestamped by ship date.
    """
    customer_key = "c_custkey"
    orders = read_table(spark, input_dir, ORDERS).withColumnsRenamed(
        {"o_custkey": customer_key, "o_orderkey": "order"}
    )
    lines = read_table(spark, input_dir, ORDER_LINES).withColumnRenamed(
        "l_orderkey", "order"
    )
    returns = lines.where(
        (col("l_returnflag") == return_flag) & is_finite("l_quantity")
    ).drop("l_returnflag")

    first_orders = orders.groupBy(customer_key).agg(
        F.min("o_orderdate").alias("first_order")
    )
    order_customers = join_entities(
        orders.select("order", customer_key), first_orders, customer_key
    )
    readings = align_to_index_time(
        returns, order_customers, "order", "l_shipdate", "first_order"
    )
    summaries = summarize_history(
        read_table(spark, input_dir, CUSTOMERS),
        orders,
        readings,
        customer_key,
        "l_quantity",
    )
    return select_history_features(summaries, CUSTOMERS.columns)

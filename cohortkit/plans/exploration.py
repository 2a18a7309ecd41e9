"""Jobs that compute the data for the cohort's charts. Rendering is left to downstream consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cohortkit.functions.columns import all_not_null, recode
from cohortkit.functions.numbers import is_finite
from cohortkit.functions.text import format_metric
from cohortkit.operators.distributions import (
    approximate_quantiles,
    box_stats,
    histogram,
    find_outliers,
)
from cohortkit.operators.history import count_events
from cohortkit.operators.joins import join_entities
from cohortkit.operators.metrics import area_under_roc
from cohortkit.operators.ranking import get_top_n
from cohortkit.plans.clinical import PATIENT, cohort_aggregates, is_labelled
from cohortkit.plans.trajectories import alc_trend
from cohortkit.session import map_concurrently
from cohortkit.sources.catalog import (
    ALC,
    CONTACTS,
    FAST,
    LABS,
    PROGNOSIS_NAMES,
    REGISTRY,
    STABLE,
)
from cohortkit.sources.parquet import read_cohort, read_table, write_table
from cohortkit.sources.scratch import (
    materialize,
    resolve_output_folder,
    releases_scratch,
)

__all__ = [
    "cohort_explorer_report",
    "analyte_comparison_report",
    "cohort_summary",
    "age_histogram",
    "visit_box_stats",
    "analyte_catalog",
    "lab_box_stats",
    "lab_outliers",
    "approx_lab_quartiles",
    "registry_preview",
    "contact_preview",
    "lab_preview",
]

PREVIEW_ROWS = 100
AGE_BIN_YEARS = 5


@releases_scratch
def cohort_explorer_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cohort's chart tables and previews, and return a single row of summary metrics.

    The output tables include the age distribution, visit and lab box plot statistics, a preview of each source table,
    and ``headline``, which is written last and includes the pooled ALC trend line.
    """
    cohort = read_cohort(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    builders = {
        "lab_box_stats": lambda: lab_box_stats(spark, input_dir),
        "visit_box_stats": lambda: visit_box_stats(spark, input_dir),
        "alc_trend": lambda: alc_trend(spark, input_dir),
        "analyte_catalog": lambda: analyte_catalog(spark, input_dir),
        "age_histogram": lambda: age_histogram(spark, input_dir),
        "registry_preview": lambda: registry_preview(spark, input_dir),
        "contact_preview": lambda: contact_preview(spark, input_dir),
        "lab_preview": lambda: lab_preview(spark, input_dir),
    }
    tables = dict(
        zip(
            builders,
            map_concurrently(
                spark,
                lambda name: write_table(builders[name](), folder, name),
                builders,
            ),
        )
    )

    def get_median_visits(label: int) -> Column:
        return (
            tables["visit_box_stats"]
            .where(col("label") == label)
            .select("median")
            .scalar()
        )

    pooled_trend = tables["alc_trend"].where(col("scope") == "all")
    summary = cohort.registry.agg(*cohort_aggregates()).withColumns(
        {
            "median_visits_stable": get_median_visits(STABLE),
            "median_visits_fast": get_median_visits(FAST),
            "n_analyte_names": tables["analyte_catalog"].agg(count("*")).scalar(),
            "n_points": pooled_trend.select("n_points").scalar(),
            "trend_slope": pooled_trend.select("slope").scalar(),
            "trend_intercept": pooled_trend.select("intercept").scalar(),
        }
    )
    return write_table(summary, folder, "headline")


@releases_scratch
def analyte_comparison_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    name: str = ALC.name,
) -> DataFrame:
    """Write one analyte's box plot statistics and outliers, and compare its values by prognosis for each sex.

    ``share_fast_higher`` is the exact ROC AUC: the fraction of (fast, stable) result pairs where the fast value is
    higher, with ties weighted 0.5. A value of 0.5 means no difference. Pairs are counted without a cross join.
    """
    labs = materialize(
        _read_labs_with_sex_and_label(spark, input_dir, name, "sample_date")
    )
    folder = resolve_output_folder(spark, output_dir)
    builders = {
        "analyte_box_stats": _compute_box_stats,
        "analyte_outliers": _find_outliers,
    }
    stats, _ = map_concurrently(
        spark, lambda table: write_table(builders[table](labs), folder, table), builders
    )

    def get_median(label: int) -> Column:
        return F.max(when(col("prognosis") == PROGNOSIS_NAMES[label], col("median")))

    medians = stats.groupBy("sex").agg(
        get_median(STABLE).alias("median_stable"), get_median(FAST).alias("median_fast")
    )
    comparison = (
        area_under_roc(labs, "label", "value", ["sex"])
        .join(medians, "sex")
        .select(
            "sex",
            col("n_negative").alias("n_stable"),
            col("n_positive").alias("n_fast"),
            "median_stable",
            "median_fast",
            col("auc").alias("share_fast_higher"),
        )
    )
    return write_table(comparison, folder, "analyte_comparison")


def cohort_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cohort's size, mean age and fast-progression percentage, as numbers and formatted strings."""
    registry = read_table(spark, input_dir, REGISTRY)
    stats = registry.agg(
        *cohort_aggregates(), count_if(is_labelled()).alias("n_labelled")
    )
    return stats.select(
        "n_patients",
        "mean_age",
        "n_labelled",
        "pct_fast",
        format_metric("mean_age", 1, " år").alias("mean_age_text"),
        format_metric("pct_fast", 1, " %").alias("pct_fast_text"),
    )


def age_histogram(
    spark: SparkSession, input_dir: str, width: int = AGE_BIN_YEARS
) -> DataFrame:
    """Count patients by sex and age at diagnosis, using the same age bins for each sex."""
    patients = read_table(spark, input_dir, REGISTRY).where(all_not_null("sex"))
    return histogram(patients, "age_at_dx", ["sex"], width).withColumnRenamed(
        "n", "n_patients"
    )


def visit_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics of contacts per patient by label, excluding patients with no contacts."""
    patients = read_table(spark, input_dir, REGISTRY).where(all_not_null("label"))
    visit_counts = patients.join(
        count_events(read_table(spark, input_dir, CONTACTS), PATIENT), PATIENT
    )
    return box_stats(visit_counts, "n_events", ["label"])


def analyte_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count lab rows and distinct patients per analyte name, for registered patients only."""
    labs = read_table(spark, input_dir, LABS).where(all_not_null("name"))
    counts_by_patient = labs.groupBy(PATIENT, "name").agg(count("*").alias("n"))
    registered_counts = counts_by_patient.join(
        read_table(spark, input_dir, REGISTRY), PATIENT, "left_semi"
    )
    return registered_counts.groupBy("name").agg(
        F.sum("n").alias("n_rows"), count("*").alias("n_patients")
    )


def lab_box_stats(
    spark: SparkSession, input_dir: str, name: str | None = None
) -> DataFrame:
    """Compute exact box plot statistics by analyte, sex and prognosis, optionally filtered by analyte ``name``."""
    return _compute_box_stats(_read_labs_with_sex_and_label(spark, input_dir, name))


def lab_outliers(
    spark: SparkSession, input_dir: str, name: str | None = None
) -> DataFrame:
    """Return box plot outliers within each analyte, sex and prognosis, optionally filtered by analyte ``name``."""
    return _find_outliers(
        _read_labs_with_sex_and_label(spark, input_dir, name, "sample_date")
    )


def approx_lab_quartiles(
    spark: SparkSession, input_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each analyte's quartiles in a single pass with bounded rank error, for quick box plots."""
    labs = read_table(spark, input_dir, LABS).where(all_not_null("code"))
    return approximate_quantiles(labs, "value", ["code"], rank_error)


def registry_preview(
    spark: SparkSession, input_dir: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` raw registry rows, ordered by patient ID."""
    return _build_preview(read_table(spark, input_dir, REGISTRY), "dx_date", limit)


def contact_preview(
    spark: SparkSession, input_dir: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` raw contact rows, ordered by patient ID and contact date."""
    return _build_preview(read_table(spark, input_dir, CONTACTS), "contact_date", limit)


def lab_preview(
    spark: SparkSession, input_dir: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` raw lab rows, ordered by patient ID and sample date."""
    return _build_preview(read_table(spark, input_dir, LABS), "sample_date", limit)


def _build_preview(df: DataFrame, time_col: str, limit: int) -> DataFrame:
    return get_top_n(
        df, [PATIENT, time_col, *df.drop(PATIENT, time_col).columns], limit
    )


def _compute_box_stats(results: DataFrame) -> DataFrame:
    stats = box_stats(results, "value", ["name", "sex", "label"])
    return stats.withColumn(
        "label", recode("label", PROGNOSIS_NAMES)
    ).withColumnRenamed("label", "prognosis")


def _find_outliers(results: DataFrame) -> DataFrame:
    outliers = find_outliers(results, "value", ["name", "sex", "label"])
    return outliers.select(
        PATIENT, "sample_date", "name", "value", "sex", "label", "side"
    )


def _read_labs_with_sex_and_label(
    spark: SparkSession, input_dir: str, name: str | None, *lab_columns: str
) -> DataFrame:
    analyte_filter = all_not_null("name") if name is None else col("name") == name
    labs = read_table(spark, input_dir, LABS).where(analyte_filter & is_finite("value"))
    patients = read_table(spark, input_dir, REGISTRY).where(
        all_not_null("sex") & is_labelled()
    )
    results = labs.select(PATIENT, "name", "value", *lab_columns)
    return join_entities(results, patients.select(PATIENT, "sex", "label"), PATIENT)

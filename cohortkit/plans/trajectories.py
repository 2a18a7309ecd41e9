"""Jobs that analyze cohort-wide absolute lymphocyte count (ALC) trajectories by time since diagnosis.

The input is ALC data *points*: finite, dated readings for registered patients with a diagnosis date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from cohortkit.functions.columns import explode_records
from cohortkit.functions.draws import DEFAULT_SEED
from cohortkit.functions.numbers import bin_start
from cohortkit.operators.distributions import QUARTILES, quantiles
from cohortkit.operators.history import DAY
from cohortkit.operators.sampling import sample_per_group
from cohortkit.operators.trends import linear_fit, with_fitted
from cohortkit.plans.clinical import PATIENT, get_alc_points, is_labelled, label_counts
from cohortkit.sources.catalog import FAST, LABS, REGISTRY, STABLE
from cohortkit.sources.parquet import read_table
from cohortkit.sources.scratch import materialize

__all__ = [
    "alc_trend",
    "alc_aligned_series",
    "alc_density_grid",
    "alc_scatter_sample",
    "alc_trajectory_bands",
]


def alc_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a linear regression of ALC on days since diagnosis for ``all``, ``stable`` and ``fast`` patients."""
    scopes = {
        "all": None,
        "stable": col("label") == STABLE,
        "fast": col("label") == FAST,
    }
    fits = explode_records(
        {"scope": scope, "line": linear_fit(DAY, "value", condition)}
        for scope, condition in scopes.items()
    )
    return _read_alc_points(spark, input_dir).agg(fits).select("scope", "line.*")


def alc_aligned_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each point with its days since diagnosis and its fitted value from the pooled regression."""
    series = with_fitted(_read_alc_points(spark, input_dir), DAY, "value")
    return series.select(
        PATIENT, "label", col(DAY).alias("days_since_dx"), "value", "fitted"
    )


def alc_density_grid(
    spark: SparkSession, input_dir: str, days: int = 30, height: float = 5.0
) -> DataFrame:
    """Compute a 2D histogram of points by day and ALC. Unlike a scatter plot, it scales to any cohort size."""
    bin_cols = bin_start(DAY, days).alias("day_start"), bin_start(
        "value", height
    ).alias("value_start")
    return (
        _read_alc_points(spark, input_dir)
        .groupBy(*bin_cols)
        .agg(count("*").alias("n_points"), *label_counts())
    )


def alc_scatter_sample(
    spark: SparkSession, input_dir: str, size: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a uniform, reproducible sample of points for each label, small enough for a scatter plot."""
    points = _read_alc_points(spark, input_dir, is_labelled()).withColumnRenamed(
        DAY, "days_since_dx"
    )
    sample = sample_per_group(points, ["label"], size, seed)
    return sample.select(
        "label",
        "draw_no",
        col("n_rows").alias("n_points"),
        PATIENT,
        "days_since_dx",
        "value",
    )


def alc_trajectory_bands(
    spark: SparkSession, input_dir: str, days: int = 90
) -> DataFrame:
    """Compute exact ALC quartiles per follow-up period for stable and fast-progressing patients."""
    group_cols = ["label", "day_start"]
    follow_up = _read_alc_points(spark, input_dir, is_labelled()).where(col(DAY) >= 0)
    points = materialize(
        follow_up.withColumn("day_start", bin_start(DAY, days)).drop(DAY)
    )
    patient_counts = points.groupBy(*group_cols).agg(
        count_distinct(PATIENT).alias("n_patients")
    )
    return (
        quantiles(points, "value", group_cols)
        .join(patient_counts, group_cols)
        .select(*group_cols, "n", "n_patients", *QUARTILES)
    )


def _read_alc_points(
    spark: SparkSession, input_dir: str, patients: Column | None = None
) -> DataFrame:
    registry = read_table(spark, input_dir, REGISTRY)
    return get_alc_points(
        read_table(spark, input_dir, LABS),
        registry if patients is None else registry.where(patients),
    )

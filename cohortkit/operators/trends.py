"""Ordinary least-squares trend lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from cohortkit.functions.numbers import is_finite


def linear_fit(x: str, y: str, where: Column | None = None) -> Column:
    """Return an aggregate struct of ``n_points``, ``slope``, ``intercept`` and ``r2``, fitted to the finite points.

    ``where`` filters the rows, so fits on overlapping subsets can share one pass. The coefficients and ``r2`` are
    null unless there are at least two distinct x values. Otherwise, ``r2`` is 1 if y is constant.
    """
    is_valid = is_finite(x) & is_finite(y)
    if where is not None:
        is_valid &= where
    xs, ys = (when(is_valid, col(name).cast("double")) for name in (x, y))
    has_distinct_x = F.min(xs) < F.max(xs)
    covariance = covar_pop(xs, ys)
    x_variance = var_pop(xs)
    y_variance = var_pop(ys)
    slope = when(has_distinct_x, try_divide(covariance, x_variance))
    r_squared = when(F.min(ys) == F.max(ys), 1.0).otherwise(
        try_divide(slope * covariance, y_variance)
    )
    return struct(
        count(xs).alias("n_points"),
        slope.alias("slope"),
        (avg(ys) - slope * avg(xs)).alias("intercept"),
        when(has_distinct_x, r_squared).alias("r2"),
    )


def fit_trend_line(
    df: DataFrame, x: str, y: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``linear_fit`` fields as columns, per group or over all rows if ``group_cols`` is empty."""
    return (
        df.groupBy(*group_cols)
        .agg(linear_fit(x, y).alias("_line"))
        .select(*group_cols, "_line.*")
    )


def with_fitted(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a single line to all rows and add each row's predicted value as ``fitted``."""
    fit = fit_trend_line(df, x, y).first()
    slope, intercept = (
        lit(coefficient).cast("double") for coefficient in (fit.slope, fit.intercept)
    )
    return df.withColumn("fitted", intercept + slope * col(x))

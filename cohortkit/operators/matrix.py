"""Reshaping and summarising tables with many numeric feature columns.

Summaries unpivot the table and group by column, which keeps the query plan the same size for any number of columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    forall,
    get,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    median,
    posexplode,
    size,
    stddev_pop,
    when,
)

from cohortkit.frames import create_local_df
from cohortkit.functions.columns import explode_records
from cohortkit.functions.numbers import finite_or_null, is_finite
from cohortkit.operators.distributions import quantile_sketch, quantiles

_BRACKET_ERROR = 0.002
_MAX_VALUES_PER_TASK = 100_000


def array_columns(array_col: str, names: Sequence[str]) -> list[Column]:
    """Expand an array into named double columns, replacing non-finite values with null.

    If the array length does not match ``names``, all columns are null because the positions are unreliable.
    """
    elements = col(array_col)
    valid_array = when(size(elements) == len(names), elements.cast("array<double>"))
    return [
        finite_or_null(get(valid_array, position)).alias(name)
        for position, name in enumerate(names)
    ]


def is_complete(array_col: str, length: int) -> Column:
    """Return whether the array has exactly ``length`` elements, all finite."""
    return (size(array_col) == length) & forall(array_col, is_finite)


def missing_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature``, ``n_cells`` and ``n_missing`` (null or NaN) for each column, plus a ``total`` row."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    missing_flags = [
        isnull(name) | isnan(name) if name in float_cols else isnull(name)
        for name in columns
    ]
    counts = df.agg(
        count("*").alias("n"), array(*map(count_if, missing_flags)).alias("missing")
    )

    n = col("n")
    missing_counts = [col("missing")[position] for position in range(len(columns))]
    records = [
        {"feature": name, "n_cells": n, "n_missing": n_missing}
        for name, n_missing in zip(columns, missing_counts)
    ]
    return counts.select(
        explode_records(
            [
                *records,
                {
                    "feature": "total",
                    "n_cells": n * len(columns),
                    "n_missing": sum(missing_counts),
                },
            ]
        )
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Compute ``mean``, ``deviation`` (population stddev), ``low`` and ``high`` for each column with finite values."""
    moments = (
        _unpivot_finite(df, columns)
        .groupBy("position")
        .agg(
            avg("value").alias("mean"),
            stddev_pop("value").alias("deviation"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    return {columns[row.position]: row for row in moments.collect()}


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column with finite values.

    A quantile sketch first bounds each median. Clamping a column to its bounds preserves the median but maps over
    99% of the values to the two bounds, so map-side aggregation collapses them before the shuffle.
    If few values can lie within the bounds, one task computes each median; otherwise values are ranked in blocks.
    """
    unpivoted_df = _unpivot_finite(df, columns)
    bounds_agg = quantile_sketch(
        "value", [0.5 - _BRACKET_ERROR, 0.5 + _BRACKET_ERROR], _BRACKET_ERROR
    )
    sketches = (
        unpivoted_df.groupBy("position")
        .agg(bounds_agg.alias("ends"), count("*").alias("n"))
        .collect()
    )
    bounds_by_position = {sketch.position: sketch.ends for sketch in sketches}
    lower_bounds, upper_bounds = zip(
        *(
            bounds_by_position.get(position, (0.0, 0.0))
            for position in range(len(columns))
        )
    )

    lower, upper = (
        get(lit(list(bounds)), "position") for bounds in (lower_bounds, upper_bounds)
    )
    clamped_df = unpivoted_df.withColumn(
        "value", least(greatest("value", lower), upper)
    )
    if all(
        4 * _BRACKET_ERROR * sketch.n <= _MAX_VALUES_PER_TASK for sketch in sketches
    ):
        medians = clamped_df.groupBy("position").agg(median("value").alias("median"))
    else:
        medians = quantiles(clamped_df, "value", ["position"], {"median": 0.5})
    return {columns[row.position]: row.median for row in medians.collect()}


def approximate_column_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Estimate the ``median`` of each ``feature`` in one pass, with exact ``n`` (finite values) and ``n_missing``."""
    stats = (
        _unpivot(df, columns)
        .withColumn("value", finite_or_null("value"))
        .groupBy("position")
        .agg(
            count("value").alias("n"),
            count_if(isnull("value")).alias("n_missing"),
            quantile_sketch("value", 0.5, rank_error).alias("median"),
        )
    )
    features = create_local_df(
        df.sparkSession, enumerate(columns), "position int, feature string"
    )
    return (
        features.join(stats, "position", "left")
        .drop("position")
        .fillna(0, ["n", "n_missing"])
    )


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        posexplode(array(*columns).cast("array<double>")).alias("position", "value")
    )


def _unpivot_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _unpivot(df, columns).where(is_finite("value"))

"""Histograms, quantiles and box plot statistics per group.

Exact quantiles use Hazen's method, as box plots do: quantile p of n sorted values is at the 1-based position
n*p + 0.5, clamped to 1..n and interpolated. This gives the standard median. Spark's ``percentile`` uses a different
method and holds all of a group's values in a single task's memory.

Null, NaN and infinite values are ignored throughout. Nulls in a grouping column form their own group.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from cohortkit.functions.columns import any_of
from cohortkit.functions.numbers import bin_start, is_finite
from cohortkit.operators.joins import join_entities
from cohortkit.operators.ranking import BLOCK, assign_range_blocks, exclusive_prefix_sum
from cohortkit.sources.scratch import checkpoint, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

_GROUP = "_group"
_VALUE = "_value"
_COPIES = "_copies"


def histogram(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    width: float,
    origin: float = 0,
) -> DataFrame:
    """Return ``bin_start``, ``bin_end`` and the count ``n`` for each non-empty bin. All groups share the same edges."""
    start = bin_start(value_col, width, origin).alias("bin_start")
    counts = (
        df.where(is_finite(value_col))
        .groupBy(*group_cols, start)
        .agg(count("*").alias("n"))
    )
    return counts.select(
        *group_cols, "bin_start", (col("bin_start") + width).alias("bin_end"), "n"
    )


def quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the count ``n`` and exact quantiles per group, using the keys of ``probabilities`` as column names."""
    return _quantiles_from_counts(
        _count_values(df, value_col, group_cols), probabilities
    ).select(f"{_GROUP}.*", "n", *probabilities)


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    rank_error: float,
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute approximate quantiles and exact ``n``, ``value_min`` and ``value_max`` per group in a single pass."""
    summary = (
        df.where(is_finite(value_col))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            F.min(value_col).alias("value_min"),
            quantile_sketch(value_col, list(probabilities.values()), rank_error).alias(
                "_estimates"
            ),
            F.max(value_col).alias("value_max"),
        )
    )
    estimates = [
        col("_estimates")[position].alias(name)
        for position, name in enumerate(probabilities)
    ]
    return summary.select(*group_cols, "n", "value_min", *estimates, "value_max")


def quantile_sketch(
    value_col: str, probabilities: float | list[float], rank_error: float
) -> Column:
    """Return an aggregate that estimates quantiles to within ``rank_error * n`` ranks, for n values.

    The sketch is configured with half that error to allow for rank rounding.
    """
    if not 0 < rank_error < 1:
        raise ValueError(
            f"the rank error must be strictly between 0 and 1, got {rank_error}"
        )
    return percentile_approx(value_col, probabilities, math.ceil(2 / rank_error))


def box_stats(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n``, quartiles, whisker ends and ``n_outliers`` per group.

    Outliers are more than 1.5 IQR below Q1 or above Q3. Whiskers extend to the most extreme non-outlier values.
    """
    value_counts = _count_values(df, value_col, group_cols)
    # Replicate each group's quartiles per block so that a large group does not skew the join.
    quartiles = _quantiles_from_counts(value_counts, QUARTILES).join(
        value_counts.select(_GROUP, BLOCK).distinct(), _GROUP
    )
    is_inlier = _outlier_side(col(_VALUE)).isNull()
    stats = (
        value_counts.join(quartiles, [_GROUP, BLOCK])
        .groupBy(_GROUP, "n", *QUARTILES)
        .agg(
            F.min(when(is_inlier, col(_VALUE))).alias("whisker_low"),
            F.max(when(is_inlier, col(_VALUE))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col(_COPIES))).alias("n_outliers"),
        )
    )
    return stats.select(f"{_GROUP}.*", "*").drop(_GROUP)


def find_outliers(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that ``box_stats`` counts as outliers, with ``side`` set to ``low`` or ``high``."""
    quartiles = _quantiles_from_counts(
        _count_values(df, value_col, group_cols), QUARTILES
    ).select(_GROUP, "q1", "q3")
    keyed_df = df.where(is_finite(value_col)).withColumn(_GROUP, struct(*group_cols))
    flagged_df = join_entities(keyed_df, materialize(quartiles), _GROUP).withColumn(
        "side", _outlier_side(col(value_col))
    )
    return flagged_df.where(col("side").isNotNull()).select(*df.columns, "side")


def _count_values(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each distinct value per group, and range-partition the result into blocks.

    The grouping columns are packed into a struct, which acts as a null-safe join key.
    """
    finite_df = df.where(is_finite(value_col))
    value_counts = finite_df.groupBy(
        *group_cols, col(value_col).cast("double").alias(_VALUE)
    ).agg(count("*").alias(_COPIES))
    return checkpoint(
        assign_range_blocks(value_counts, *group_cols, _VALUE).select(
            struct(*group_cols).alias(_GROUP), BLOCK, _VALUE, _COPIES
        )
    )


def _quantiles_from_counts(
    value_counts: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles, using block sizes to find and sort only the blocks that contain them."""
    group_window = Window.partitionBy(_GROUP)
    offset = col("_offset")
    block_sizes = value_counts.groupBy(_GROUP, BLOCK).agg(F.sum(_COPIES).alias("_size"))
    blocks = block_sizes.withColumns(
        {
            "_offset": exclusive_prefix_sum("_size", group_window.orderBy(BLOCK)),
            "n": F.sum("_size").over(group_window),
        }
    )
    contains_quantile = any_of(
        _quantile_position(p).between(offset, offset + col("_size") + 1)
        for p in probabilities.values()
    )
    n_smaller = offset + exclusive_prefix_sum(
        _COPIES, Window.partitionBy(_GROUP, BLOCK).orderBy(_VALUE)
    )
    ranked_df = value_counts.join(
        blocks.where(contains_quantile), [_GROUP, BLOCK]
    ).withColumn("_smaller", n_smaller)
    return ranked_df.groupBy(_GROUP, "n").agg(
        *(
            _value_at(_quantile_position(p)).alias(name)
            for name, p in probabilities.items()
        )
    )


def _quantile_position(probability: float) -> Column:
    return least(greatest(col("n") * probability + 0.5, lit(1.0)), col("n"))


def _value_at(position: Column) -> Column:
    """Interpolate the value at ``position``. The value at rank k is the largest with fewer than k values below it."""
    lower, upper = (
        F.max(when(col("_smaller") < rank, col(_VALUE)))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * (position - floor(position))


def _outlier_side(value: Column) -> Column:
    q1, q3 = col("q1"), col("q3")
    fence_distance = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    return when(value < q1 - fence_distance - FENCE_TOLERANCE, "low").when(
        value > q3 + fence_distance + FENCE_TOLERANCE, "high"
    )

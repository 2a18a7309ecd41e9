"""Numeric column expressions. Null input always produces null output."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import exp, isnan, least, lit, rint, when

from cohortkit.functions.columns import ColumnOrName, as_column


def is_finite(column: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite.

    Spark orders NaN above infinity, so a range check excludes both and supports Parquet predicate pushdown.
    """
    return as_column(column).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    value = as_column(column)
    return when(is_finite(value), value)


def clip_lower(column: ColumnOrName, low: float) -> Column:
    """Clip values to a minimum of ``low``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(column)
    return when(value < low, low).otherwise(value)


def clip_to_int(column: ColumnOrName, low: int, high: int) -> Column:
    """Clip values to ``[low, high]`` and truncate to an integer. NaN becomes null."""
    value = as_column(column)
    return when(
        ~isnan(value) & value.isNotNull(), least(clip_lower(value, low), lit(high))
    ).cast("long")


def round_to(column: ColumnOrName, decimals: int) -> Column:
    """Round a measurement half to even at ``decimals`` places, avoiding the string conversion in ``bround``."""
    return rint(as_column(column) * 10**decimals) / 10**decimals


def bin_start(column: ColumnOrName, width: float, origin: float = 0) -> Column:
    """Return the lower edge of the value's bin, using fixed-width bins aligned to ``origin``.

    Subtracting the remainder is exact for both integers and doubles, whereas dividing and flooring is not.
    """
    if not width > 0:
        raise ValueError(f"the bin width must be above 0, got {width}")
    shifted = as_column(column) - origin
    remainder = shifted % width
    return shifted - remainder - when(remainder < 0, width).otherwise(0) + origin


def sigmoid(column: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-as_column(column)))

"""String parsing and formatting. Parsers are stricter than a cast and return null for invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, length, lit, repeat, when

from cohortkit.functions.columns import ColumnOrName, as_column
from cohortkit.functions.numbers import finite_or_null

# Anchor with \z because $ would also match before a trailing newline. Year 0000 is invalid.
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER = r"\A *[+-]?[0-9]+ *\z"


def parse_timestamp(column: ColumnOrName) -> Column:
    """Parse a valid timestamp formatted as ``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``HH:MM:SS``."""
    return _cast_matching(column, _TIMESTAMP, "timestamp_ntz")


def parse_number(column: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional sign, decimal point, exponent and surrounding spaces."""
    return finite_or_null(_cast_matching(column, _NUMBER, "double"))


def parse_whole_number(column: ColumnOrName, dtype: str = "bigint") -> Column:
    """Parse an integer with an optional sign and surrounding spaces. Use ``dtype="double"`` to accept any length."""
    return _cast_matching(column, _INTEGER, dtype)


def make_id(prefix: str, number: ColumnOrName, width: int = 1) -> Column:
    """Build an ID from a prefix and a number zero-padded to ``width`` digits. Longer numbers are not truncated."""
    digits = as_column(number).cast("string")
    return concat(lit(prefix), repeat(lit("0"), width - length(digits)), digits)


def format_metric(column: ColumnOrName, decimals: int, suffix: str = "") -> Column:
    """Format a value for display with a fixed number of decimals, such as ``69.5 %``."""
    value = as_column(column).cast("double")
    return when(
        value.isNotNull(), concat(format_string(f"%.{decimals}f", value), lit(suffix))
    )


def _cast_matching(column: ColumnOrName, pattern: str, dtype: str) -> Column:
    text = as_column(column)
    return when(text.rlike(pattern), text.try_cast(dtype))

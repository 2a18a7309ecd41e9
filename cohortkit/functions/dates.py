"""Date arithmetic on ``TIMESTAMP_NTZ`` columns. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, extract, lit, pmod, trunc

from cohortkit.functions.columns import ColumnOrName, as_column


def days_since(timestamp: ColumnOrName, origin: ColumnOrName) -> Column:
    """Return elapsed 24-hour days, rounded down: two hours later is 0 even across midnight, one hour earlier is -1.

    ``datediff`` would count calendar dates, and ``timestampdiff`` would round towards zero.
    """
    elapsed = as_column(timestamp) - as_column(origin)
    whole_days = extract(lit("DAY"), elapsed)
    return whole_days - (elapsed < expr("INTERVAL 1 DAY") * whole_days).cast("long")


def add_days(timestamp: ColumnOrName, days: ColumnOrName) -> Column:
    """Add whole days to a timestamp, preserving its time of day."""
    return as_column(timestamp) + expr("INTERVAL 24 HOURS") * as_column(days)


def from_epoch_nanoseconds(column: ColumnOrName) -> Column:
    """Convert nanoseconds since the Unix epoch to a timestamp, rounded down to the microsecond."""
    nanoseconds = as_column(column)
    microseconds = call_function(
        "div", nanoseconds - pmod(nanoseconds, 1000), lit(1000)
    )
    return (
        expr("TIMESTAMP_NTZ '1970-01-01'")
        + expr("INTERVAL 1 MICROSECOND") * microseconds
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's calendar month as a date."""
    return trunc(as_column(timestamp).cast("date"), "month")

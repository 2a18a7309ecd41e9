"""Aggregation of each entity's events and readings into one row of features.

The intermediate form is a *summary*: counts, minima, maxima and centred moments. Summaries of different parts of a
history can be merged, so a stored summary can be updated incrementally without rereading the history.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    regr_avgx,
    regr_avgy,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    when,
)

from cohortkit.functions.columns import ColumnOrName
from cohortkit.functions.dates import days_since
from cohortkit.operators.joins import join_entities

DAY = "day"
HISTORY_FEATURES = ("value_max", "value_min", "n_readings", "slope", "n_events")
SUMMARY_SCHEMA = (
    "value_max double, value_min double, n_readings bigint, n_points bigint, first_day bigint, last_day bigint, "
    "mean_day double, mean_value double, day_squares double, cross_products double, n_events bigint"
)


def align_to_index_time(
    facts: DataFrame,
    entities: DataFrame,
    key: str,
    time_col: str,
    index_time_col: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join facts to their entities and add ``day``, the whole days from ``index_time_col`` to ``time_col``.

    Unmatched facts are dropped, and ``day`` is null if either time is null. See ``join_entities`` for ``profile``.
    """
    return join_entities(facts, entities, key, profile=profile).withColumn(
        DAY, days_since(time_col, index_time_col)
    )


def value_summary(value_col: ColumnOrName) -> list[Column]:
    """Return aggregates for the maximum, minimum and count of readings."""
    return [
        F.max(value_col).alias("value_max"),
        F.min(value_col).alias("value_min"),
        count(value_col).alias("n_readings"),
    ]


def reading_summary(value_col: str, day_col: str = DAY) -> list[Column]:
    """Return the aggregates that summarise finite readings. Spark prunes any that the query does not use.

    Only readings with a non-null day, called *points*, contribute to the moments.
    """
    return [
        *value_summary(value_col),
        count(day_col).alias("n_points"),
        F.min(day_col).alias("first_day"),
        F.max(day_col).alias("last_day"),
        regr_avgx(value_col, day_col).alias("mean_day"),
        regr_avgy(value_col, day_col).alias("mean_value"),
        regr_sxx(value_col, day_col).alias("day_squares"),
        regr_sxy(value_col, day_col).alias("cross_products"),
    ]


def with_slope(summaries: DataFrame) -> DataFrame:
    """Add the least-squares ``slope`` per day: 0 if all points are on the same day, and null if there are none."""
    is_single_day = col("first_day") == col("last_day")
    return summaries.withColumn(
        "slope",
        when(is_single_day, 0.0).otherwise(try_divide("cross_products", "day_squares")),
    )


def count_events(
    events: DataFrame, key: str, output_col: str = "n_events"
) -> DataFrame:
    """Count the rows per key, including duplicates."""
    return events.groupBy(key).agg(count("*").alias(output_col))


def summarize_history(
    entities: DataFrame,
    events: DataFrame,
    readings: DataFrame,
    key: str,
    value_col: str,
) -> DataFrame:
    """Add the summary columns to each entity. ``readings`` must have finite values and a ``day`` column.

    Both fact tables are aggregated before the join to avoid fan-out. Partial aggregation reduces a hot key to a
    single row per task.
    """
    return (
        entities.join(
            readings.groupBy(key).agg(*reading_summary(value_col)), key, "left"
        )
        .join(count_events(events, key), key, "left")
        .fillna(0, ["n_readings", "n_points", "n_events"])
    )


def merge_summaries(summaries: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Merge each row of ``summaries`` with its matching row in ``updates``, giving the summary of both histories.

    The moments are corrected for the difference between the two means (Chan, Golub and LeVeque, 1979), which avoids
    the precision loss of raw sums of squares.
    """
    joined_df = summaries.join(
        updates.select(key, struct("*").alias("_other")), key, "left"
    )

    def get_pair(name: str) -> tuple[Column, Column]:
        return coalesce(name, lit(0)), coalesce(f"_other.{name}", lit(0))

    def total(name: str) -> Column:
        return operator.add(*get_pair(name))

    def delta(name: str) -> Column:
        return operator.sub(*get_pair(name))

    n_existing, n_update = get_pair("n_points")
    update_weight = try_divide(n_update, n_existing + n_update)
    day_correction = n_existing * update_weight * delta("mean_day")
    merged_cols = {
        **{
            name: greatest(name, f"_other.{name}") for name in ("value_max", "last_day")
        },
        **{name: least(name, f"_other.{name}") for name in ("value_min", "first_day")},
        **{name: total(name) for name in ("n_readings", "n_points", "n_events")},
        **{
            name: get_pair(name)[0] - update_weight * delta(name)
            for name in ("mean_day", "mean_value")
        },
        "day_squares": total("day_squares") + day_correction * delta("mean_day"),
        "cross_products": total("cross_products")
        + day_correction * delta("mean_value"),
    }
    return joined_df.withColumns(merged_cols).drop("_other")


def select_history_features(
    summaries: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols`` followed by the five history features."""
    return with_slope(summaries).select(*passthrough_cols, *HISTORY_FEATURES)

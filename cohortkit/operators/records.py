"""Deduplication to one record per key.

These operators use aggregations rather than window functions, so hot keys are reduced before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from cohortkit.errors import UnmatchedKeyError
from cohortkit.functions.columns import ColumnOrName
from cohortkit.operators.joins import join_entities


def get_first_records(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the first row of each group in ascending ``order``, with any ``extra_aggs`` computed over the group."""
    return _select_record_per_group(min_by, df, group_cols, order, extra_aggs)


def get_last_records(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the last row of each group in ascending ``order``, with any ``extra_aggs`` computed over the group."""
    return _select_record_per_group(max_by, df, group_cols, order, extra_aggs)


def join_first_record(
    df: DataFrame,
    records: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    strict: bool = False,
) -> DataFrame:
    """Left join each row to the first record for its key, so that duplicate keys never cause fan-out.

    Unmatched rows get nulls, or raise ``UnmatchedKeyError`` if ``strict`` is set.
    """
    first_records = get_first_records(records, [key], order).withColumn(
        "_matched", lit(True)
    )
    joined_df = join_entities(df, first_records, key, "left")
    if strict:
        unmatched_row = (
            joined_df.where(col("_matched").isNull()).select(*df.columns).first()
        )
        if unmatched_row is not None:
            raise UnmatchedKeyError(
                f"no record matches the {key} of {unmatched_row.asDict()}"
            )
    return joined_df.drop("_matched")


def _select_record_per_group(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    record = struct(*(name for name in df.columns if name not in group_cols))
    deduplicated_df = df.groupBy(*group_cols).agg(
        agg_func(record, struct(*order)).alias("_record"), *extra_aggs
    )
    return deduplicated_df.select(
        *(
            "_record.*" if name == "_record" else name
            for name in deduplicated_df.columns
        )
    )

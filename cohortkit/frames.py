"""Helpers for unioning DataFrames and moving small tables between the Python driver and Spark."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cohortkit.errors import TooManyRowsError

log = logging.getLogger(__name__)


def union_with_source(
    dfs_by_source: Mapping[object, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames with the same columns, prepending ``source_col`` with each DataFrame's mapping key."""
    tagged_dfs = (
        df.select(lit(source).alias(source_col), "*")
        for source, df in dfs_by_source.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), tagged_dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow makes it a local relation, which needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def materialize_locally(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame on the driver so that it no longer depends on its source tables."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def warn_and_create_empty_df(
    spark: SparkSession, schema: str, reason: str
) -> DataFrame:
    """Log ``reason`` as a warning and return an empty DataFrame, for jobs with insufficient input."""
    log.warning("The result is empty: %s", reason)
    return create_local_df(spark, [], schema)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows. Raise ``TooManyRowsError`` rather than truncate if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(
            f"expected at most {limit} {description}, but there are more"
        )
    return rows

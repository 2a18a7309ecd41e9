"""Idempotent writes to append-only tables.

Incoming rows are deduplicated against the target table, so a partial write can be completed by retrying with the same
rows. There is no expiring state, so data can arrive arbitrarily late.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from cohortkit.frames import create_local_df
from cohortkit.functions.dates import month_start
from cohortkit.sources import files
from cohortkit.sources.parquet import append_rows

_MONTH_COLUMN = "sent_month"


def append_new(df: DataFrame, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Append rows whose key is not already in the table, and return the full table. Keys must be non-null."""
    spark = df.sparkSession
    reader = spark.read.schema(df.schema)
    new_rows = (
        df.join(reader.parquet(path), list(key_cols), "left_anti")
        if files.exists(spark, path)
        else df
    )
    append_rows(new_rows.select(*df.columns), path)
    return reader.parquet(path)


def append_messages(
    messages: DataFrame, path: str, key_col: str, sent_at_col: str = "sent_at"
) -> None:
    """Append messages idempotently, like ``append_new``. Redeliveries must keep their original send timestamp.

    The table is partitioned by send month, and deduplication scans only the partitions present in the batch,
    so the cost per batch does not grow with the table, even if a message arrives years late.
    """
    spark = messages.sparkSession
    new_rows = messages.withColumn(_MONTH_COLUMN, month_start(sent_at_col))
    if files.exists(spark, path):
        # Use dates because they round-trip through Python unchanged; timestamps are subject to time zone conversion.
        sent_date = col(sent_at_col).cast("date")
        months, min_date, max_date = new_rows.agg(
            collect_set(_MONTH_COLUMN), F.min(sent_date), F.max(sent_date)
        ).first()
        in_batch_range = col(_MONTH_COLUMN).isin(months) & sent_date.between(
            min_date, max_date
        )
        new_rows = new_rows.join(
            spark.read.schema(new_rows.schema).parquet(path).where(in_batch_range),
            key_col,
            "left_anti",
        )
    append_rows(
        new_rows.select(*messages.columns, _MONTH_COLUMN), path, [_MONTH_COLUMN]
    )


def read_messages(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table written by ``append_messages``, or return an empty DataFrame if ``path`` does not exist."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop(_MONTH_COLUMN)

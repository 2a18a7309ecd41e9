"""Readers and writers for plain Parquet tables."""

import secrets
from collections.abc import Mapping, Sequence
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cohortkit.errors import MissingColumnError, MissingTableError
from cohortkit.session import map_concurrently
from cohortkit.sources import files
from cohortkit.sources.catalog import COHORT_TABLES
from cohortkit.sources.spec import TableSpec

QUARANTINE = "quarantine"

_MAX_FILES_TO_CHECK = 4


class Cohort(NamedTuple):
    """The three linked register tables."""

    registry: DataFrame
    contacts: DataFrame
    labs: DataFrame

    def by_spec(self) -> dict[TableSpec, DataFrame]:
        """Return the tables keyed by table spec."""
        return dict(zip(COHORT_TABLES, self))

    def by_name(self, subfolder: str = "") -> dict[str, DataFrame]:
        """Return the tables keyed by name, with an optional subfolder prefix, for use with ``write_tables``."""
        return {
            files.join(subfolder, spec.name): df for spec, df in self.by_spec().items()
        }


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return files.join(folder, f"{name}.parquet")


def require_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the table's path if it exists, otherwise raise ``MissingTableError`` with the expected location."""
    path = get_table_path(folder, name)
    if not files.exists(spark, path):
        raise MissingTableError(
            f"table '{name}' was not found at {path}; check the folder or create the table first"
        )
    return path


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, raising ``MissingColumnError`` if a column is missing.

    Like Spark, this assumes that all files in a table share a schema, so only a few files are checked.
    """
    df = spark.read.schema(spec.schema).parquet(
        require_table_path(spark, folder, spec.name)
    )
    for path in map(unquote, islice(df._jdf.inputFiles(), _MAX_FILES_TO_CHECK)):
        file_cols = {
            name.lower() for name in files.read_parquet_column_names(spark, path)
        }
        # Partition columns are encoded in the path rather than stored in the file.
        if missing_cols := [
            name
            for name in spec.columns
            if name.lower() not in file_cols and f"/{name}=" not in path
        ]:
            raise MissingColumnError(spec.name, missing_cols, path)
    return df


def read_cohort(spark: SparkSession, folder: str) -> Cohort:
    """Read the registry, contacts and lab results tables."""
    return Cohort(*(read_table(spark, folder, spec) for spec in COHORT_TABLES))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table in overwrite mode and return a DataFrame backed by the written files."""
    path = get_table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write multiple tables concurrently using ``write_table``."""
    written_tables = map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, written_tables))


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table, creating it if needed. Concurrent writers are not supported.

    By default, Hadoop stages every write under the same attempt ID, so an append would also commit files left
    behind by a killed write. Using a random attempt ID for each write excludes those files.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    writer = df.write.option("mapreduce.job.application.attempt.id", attempt_id)
    writer.mode("append").partitionBy(*partition_by).parquet(path)

"""Categorical column operations. Strings are compared exactly and sorted by code point. Only null counts as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from cohortkit.errors import UnseenCategoryError
from cohortkit.functions.columns import all_not_null, explode_records
from cohortkit.operators.joins import join_entities
from cohortkit.sources.scratch import materialize


def compute_mode(df: DataFrame, column: str) -> object | None:
    """Return the column's most frequent value (the smallest on a tie), or None if it has no non-null values."""
    counts_df = (
        df.where(all_not_null(column)).groupBy(col(column).alias("value")).count()
    )
    mode_row = counts_df.orderBy(desc("count"), "value").first()
    return None if mode_row is None else mode_row.value


def get_distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name`` and ``category`` for each distinct non-null value of each column, cast to string."""
    return (
        _unpivot(df, [], columns)
        .dropna()
        .distinct()
        .withColumnRenamed("value", "category")
    )


def one_hot_encode_long(
    df: DataFrame,
    train_df: DataFrame,
    key: str,
    columns: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """One-hot encode columns in long format: ``key``, ``column_name``, ``category`` and ``indicator``.

    Categories come from ``train_df``, with each column's first category dropped. Null and unseen values produce null
    indicators; with ``strict``, an unseen value raises ``UnseenCategoryError``. Categories are never collected to the
    driver, so there is no cardinality limit.
    """
    categories_df = materialize(get_distinct_categories(train_df, columns))
    lookup_df = categories_df.select(
        "column_name", col("category").alias("value"), lit(True).alias("known")
    )
    long_df = _unpivot(df, [key], columns)
    joined_df = join_entities(long_df, lookup_df, ["column_name", "value"], "left")
    if strict:
        unseen = joined_df.where(
            col("value").isNotNull() & col("known").isNull()
        ).first()
        if unseen is not None:
            raise UnseenCategoryError(
                f"{key} {unseen[key]!r} has {unseen.column_name} {unseen.value!r}, which no training row has"
            )

    first_categories_df = categories_df.groupBy("column_name").agg(
        F.min("category").alias("category")
    )
    encoded_categories_df = categories_df.join(
        first_categories_df, ["column_name", "category"], "left_anti"
    )
    indicator = when(col("known"), (col("value") == col("category")).cast("double"))
    expanded_df = join_entities(
        joined_df, encoded_categories_df, "column_name", profile=long_df
    )
    return expanded_df.select(
        key, "column_name", "category", indicator.alias("indicator")
    )


def _unpivot(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.select(
        *id_cols,
        explode_records(
            {"column_name": name, "value": col(name).cast("string")} for name in columns
        ),
    )

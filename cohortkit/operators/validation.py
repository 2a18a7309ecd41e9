"""Validate DataFrames against their table specs.

Each column is checked against up to four rules: ``required`` (not null), ``type`` (parses to the declared type),
``set`` (one of the allowed values) and ``range`` (within bounds and not NaN). Nulls violate only ``required``.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    get,
    isnan,
    isnull,
    lit,
    struct,
    when,
)

from cohortkit.errors import InvalidRowsError
from cohortkit.frames import create_local_df
from cohortkit.functions.columns import any_of, explode_records
from cohortkit.functions.text import parse_number, parse_timestamp, parse_whole_number
from cohortkit.session import map_concurrently
from cohortkit.sources.spec import Field, TableSpec

ERRORS, TYPED = "errors", "typed"

_PARSERS = {
    "string": col,
    "bigint": parse_whole_number,
    "double": parse_number,
    "timestamp_ntz": parse_timestamp,
}


class ValidationRule(NamedTuple):
    """A validation rule for one column. ``broken`` is the violation condition and is never null."""

    column: str
    name: str
    broken: Column

    @property
    def label(self) -> str:
        """The rule identifier used in error lists, such as ``sex:set``."""
        return f"{self.column}:{self.name}"


class ValidationResult(NamedTuple):
    """Validation summary for a table. ``broken`` maps each violated rule to its number of failing rows."""

    table: str
    n_rows: int
    n_invalid: int
    broken: Mapping[str, int]

    def __str__(self) -> str:
        details = ", ".join(
            f"{label} in {count}" for label, count in self.broken.items()
        )
        return f"{self.table} has {self.n_invalid} invalid rows of {self.n_rows} ({details})"


def build_rules(spec: TableSpec) -> list[ValidationRule]:
    """Build the validation rules for a table whose columns already have their declared types."""
    return [
        rule
        for field in spec.fields
        for rule in _build_field_rules(field, col(field.name))
    ]


def violates_any(rules: Iterable[ValidationRule]) -> Column:
    """Return a condition that is true when a row violates any rule."""
    return any_of(rule.broken for rule in rules)


def format_errors(rules: Iterable[ValidationRule]) -> Column:
    """Format a row's violated rule labels as a sorted, comma-separated string, empty for valid rows."""
    return concat_ws(
        ",",
        *(
            when(rule.broken, rule.label)
            for rule in sorted(rules, key=lambda rule: rule.label)
        ),
    )


def split_valid_invalid(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows. Invalid rows keep their original values and gain an ``errors`` column."""
    rules = build_rules(spec)
    is_invalid = violates_any(rules)
    return df.where(~is_invalid), df.where(is_invalid).withColumn(
        ERRORS, format_errors(rules)
    )


def parse_and_validate(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse and validate raw string columns, adding ``typed`` and ``errors``.

    ``typed`` is a struct of the spec's columns in their declared types, with nulls where parsing fails. Set and
    range rules apply to the typed values, which are parsed only once.
    """
    typed_struct = struct(
        *(_PARSERS[field.dtype](field.name).alias(field.name) for field in spec.fields)
    )
    rules = []
    for field in spec.fields:
        value = col(TYPED)[field.name]
        rules += _build_field_rules(field, value)
        if field.dtype != "string":
            rules.append(
                ValidationRule(
                    field.name, "type", col(field.name).isNotNull() & value.isNull()
                )
            )
    return df.withColumn(TYPED, typed_struct).withColumn(ERRORS, format_errors(rules))


def conform_to_schema(
    df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse strings to their declared types, add ``errors`` and ``valid``, and drop extra columns not in ``keep``."""
    return parse_and_validate(df, spec).select(
        *keep, f"{TYPED}.*", ERRORS, (col(ERRORS) == "").alias("valid")
    )


def find_violations(df: DataFrame, spec: TableSpec, key_col: str) -> DataFrame:
    """Return one row per violation, with the key, ``column_name``, ``rule`` and the value as a string in ``found``."""
    rules = build_rules(spec)
    checks = explode_records(
        {
            "column_name": column,
            "rule": name,
            "found": col(column).cast("string"),
            "_broken": is_violated,
        }
        for column, name, is_violated in rules
    )
    return (
        df.where(violates_any(rules))
        .select(key_col, checks)
        .where("_broken")
        .drop("_broken")
    )


def count_violations(df: DataFrame, spec: TableSpec, key_col: str) -> DataFrame:
    """Return ``n_rows``, ``n_failed`` and ``n_keys`` (distinct failing keys) for every rule, including those that pass.

    The table is scanned once. Valid rows are aggregated into one group, so only the keys of invalid rows are shuffled.
    """
    rules = build_rules(spec)
    counts_by_key = df.groupBy(
        when(violates_any(rules), col(key_col)).alias("key")
    ).agg(
        F.count("*").alias("n"),
        array(*(count_if(rule.broken) for rule in rules)).alias("failed"),
    )
    rule_stats = [
        {
            "column_name": rule.column,
            "rule": rule.name,
            "n_rows": coalesce(F.sum("n"), lit(0)),
            "n_failed": coalesce(F.sum(get("failed", index)), lit(0)),
            "n_keys": F.count(when(get("failed", index) > 0, col("key"))),
        }
        for index, rule in enumerate(rules)
    ]
    return counts_by_key.agg(explode_records(rule_stats))


def validate_table(df: DataFrame, spec: TableSpec) -> ValidationResult:
    """Count total rows, invalid rows and violations per rule in a single pass."""
    rules = build_rules(spec)
    conditions = [violates_any(rules), *(rule.broken for rule in rules)]
    n_rows, n_invalid, *rule_counts = df.agg(
        F.count("*"), *map(count_if, conditions)
    ).first()
    return ValidationResult(
        spec.name,
        n_rows,
        n_invalid,
        {rule.label: n for rule, n in zip(rules, rule_counts) if n},
    )


def validate_tables(
    spark: SparkSession, tables: Mapping[TableSpec, DataFrame]
) -> list[ValidationResult]:
    """Validate tables concurrently and return one result per table."""
    return map_concurrently(
        spark, lambda spec: validate_table(tables[spec], spec), tables
    )


def raise_if_invalid(results: Sequence[ValidationResult]) -> None:
    """Raise ``InvalidRowsError`` if any table has invalid rows, listing each failing table, column and rule.

    Call this before writing. A check in the write's query plan would fail only after the existing output was deleted.
    """
    if any(result.n_invalid for result in results):
        raise InvalidRowsError(results)


def check_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compare declared and actual column types without casting or scanning any data.

    Column names must match exactly. Timestamps with and without a time zone are treated as the same type.
    """
    actual = {name: _type_name(dtype) for name, dtype in df.dtypes}
    expected = {field.name: _type_name(field.dtype) for field in spec.fields}
    rows = [
        (name, dtype, actual.get(name), dtype == actual.get(name))
        for name, dtype in expected.items()
    ]
    schema = "column_name string, expected_type string, actual_type string, ok boolean"
    return create_local_df(df.sparkSession, rows, schema)


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column: name, 1-based position, ``data_type``, ``n_rows``, ``n_null`` and exact ``n_distinct``.

    All NaNs count as one distinct value, as do 0.0 and -0.0.
    """
    column_stats = (
        {
            "column_name": name,
            "column_no": position,
            "data_type": dtype,
            "n_rows": F.count("*"),
            "n_null": count_if(isnull(name)),
            "n_distinct": count_distinct(name),
        }
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return df.agg(explode_records(column_stats))


def _build_field_rules(field: Field, value: Column) -> list[ValidationRule]:
    rules = []
    if field.required:
        rules.append(ValidationRule(field.name, "required", col(field.name).isNull()))
    if field.allowed is not None:
        rules.append(
            ValidationRule(
                field.name, "set", value.isin(*field.allowed).eqNullSafe(False)
            )
        )
    range_violations = []
    if field.minimum is not None:
        range_violations.append(value < field.minimum)
    if field.maximum is not None:
        range_violations.append(value > field.maximum)
    if range_violations and field.dtype == "double":
        range_violations.append(isnan(value))
    if range_violations:
        rules.append(
            ValidationRule(
                field.name, "range", any_of(range_violations).eqNullSafe(True)
            )
        )
    return rules


def _type_name(dtype: str) -> str:
    return "timestamp" if dtype == "timestamp_ntz" else dtype

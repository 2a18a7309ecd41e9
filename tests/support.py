"""Helpers for building small tables and comparing results."""

import io
import math
from contextlib import redirect_stdout
from importlib import import_module
from importlib.util import find_spec
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def add_file(data_dir, spec, rows):
    """Add a Parquet file to the table in ``data_dir``, atomically so that readers never see a partial file."""
    table_dir = Path(data_dir) / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.dtype]) for field in spec.fields]
    )
    records = pa.Table.from_pylist(
        [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
    )
    pq.write_table(records, table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            pattern = (
                table_path if table_path.is_file() else table_path / "**" / "*.parquet"
            )
            connection.execute(
                f"CREATE TABLE {table_path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def to_sorted_pandas(df, *sort_columns):
    """Convert a Spark DataFrame to pandas, sorted by ``sort_columns``."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def fail_once(monkeypatch, target, name, on_call=1):
    """Patch a function to raise ``Stopped`` right after call number ``on_call`` completes."""
    original = getattr(target, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == on_call:
            raise Stopped(f"stopped after {name}")
        return result

    monkeypatch.setattr(target, name, failing_wrapper)


def get_reference_sql(job):
    """Return the job's reference SQL query, or None if it has none."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def collect_sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match, ignoring order. Floats may differ by ``tolerance``, and NaN equals NaN."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row}, expected {expected_row}"


def assert_matches_sql(result_df, job, data_dir):
    """Assert that a job's result matches its reference SQL in column names, types and rows."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, get_reference_sql(job))
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names}, expected {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types}, expected {expected.schema.types}"
    assert_same_rows(actual, expected)


def get_physical_plan(df):
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def largest_partition_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row):
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]

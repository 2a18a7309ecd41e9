import numpy as np
import pytest

from cohortkit.frames import create_local_df
from cohortkit.operators import matrix
from cohortkit.operators.matrix import (
    array_columns,
    column_medians,
    is_complete,
    missing_cells,
)
from tests.support import INF, NAN, assert_same_rows


def test_array_columns_return_null_for_wrong_length_or_non_finite_values(spark):
    arrays = [[1.0, 2.0], [NAN, 2.0], [None, INF], [1.0], [1.0, 2.0, 3.0], None]
    df = create_local_df(spark, enumerate(arrays), "id int, xs array<double>")
    expected = [
        (0, 1.0, 2.0),
        (1, None, 2.0),
        *((row_id, None, None) for row_id in range(2, 6)),
    ]
    assert_same_rows(df.select("id", *array_columns("xs", ["a", "b"])), expected)
    assert_same_rows(df.where(is_complete("xs", 2)).select("id"), [(0,)])


@pytest.mark.parametrize("n_rows", [1, 2, 3, 250, 501, 30_000])
@pytest.mark.parametrize("values_per_task", [0, 100_000])
def test_column_medians_are_exact(
    spark, as_if_large, monkeypatch, n_rows, values_per_task
):
    monkeypatch.setattr(matrix, "_MAX_VALUES_PER_TASK", values_per_task)
    rng = np.random.default_rng(n_rows)
    columns = {
        "smooth": rng.normal(size=n_rows),
        "tied": rng.integers(0, 3, n_rows).astype(float),
        "gap": np.arange(n_rows) % 2 * 1e6 + rng.random(n_rows),
    }
    rows = [(*values, None) for values in zip(*columns.values())] + [
        (NAN, None, INF, NAN)
    ]
    df = create_local_df(
        spark, rows, "smooth double, tied double, gap double, absent double"
    ).repartition(9)
    expected = {name: np.median(values) for name, values in columns.items()}
    assert column_medians(df, df.columns) == pytest.approx(expected, rel=1e-14)


def test_missing_cells_counts_nan_only_in_numeric_columns(spark):
    df = create_local_df(
        spark, [("NaN", NAN), ("", None), (None, 1.0)], "text string, number double"
    )
    assert_same_rows(
        missing_cells(df, df.columns),
        [("text", 3, 1), ("number", 3, 2), ("total", 6, 3)],
    )

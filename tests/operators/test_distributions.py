import numpy as np
import pytest

from cohortkit.frames import create_local_df
from cohortkit.operators.distributions import (
    approximate_quantiles,
    box_stats,
    histogram,
    find_outliers,
    quantiles,
)
from tests.brute_force import is_within_rank_error
from tests.support import INF, NAN, assert_same_rows


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(0)
    return {
        "distinct": rng.lognormal(size=20_001),
        "tied": rng.integers(0, 4, size=5_000).astype(float),
        "one": np.array([3.0]),
        "two": np.array([-1.0, 1.0]),
        None: np.array([5.0, 6.0, 9.0]),
    }


@pytest.fixture(scope="module")
def table(spark, groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return create_local_df(
        spark,
        rows + [("one", NAN), ("one", INF), ("nothing", None)],
        "g string, x double",
    )


def test_quantiles_match_numpy_hazen_method(as_if_large, table, groups):
    probabilities = {
        "lowest": 0.0,
        "p10": 0.1,
        "median": 0.5,
        "q3": 0.75,
        "highest": 1.0,
    }
    expected = [
        (
            name,
            len(values),
            *np.quantile(values, list(probabilities.values()), method="hazen").tolist(),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(quantiles(table, "x", ["g"], probabilities), expected)


def test_quantiles_without_groups(spark):
    assert_same_rows(quantiles(spark.range(1, 5), "id", []), [(4, 1.5, 2.5, 3.5)])


def test_approximate_quantiles_are_within_rank_error(table, groups):
    estimates = approximate_quantiles(
        table.repartition(16), "x", ["g"], rank_error=0.001
    ).collect()
    assert {row.g for row in estimates} == set(groups)
    for row in estimates:
        values = groups[row.g]
        assert (row.n, row.value_min, row.value_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert is_within_rank_error(estimate, values, probability, 0.001)


def test_box_stats_and_outliers_are_consistent_including_null_group(spark, as_if_large):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 100.0]
    df = create_local_df(
        spark,
        [("a", x) for x in values] + [(None, -x) for x in values],
        "g string, x double",
    )
    expected = [
        ("a", 8, 2.5, 4.5, 6.5, 1.0, 7.0, 1),
        (None, 8, -6.5, -4.5, -2.5, -7.0, -1.0, 1),
    ]
    assert_same_rows(box_stats(df, "x", ["g"]), expected)
    assert_same_rows(
        find_outliers(df, "x", ["g"]), [("a", 100.0, "high"), (None, -100.0, "low")]
    )


def test_value_on_tukey_fence_is_not_an_outlier(spark):
    df = create_local_df(
        spark, [(x / 10,) for x in (1, 2, 3, 4, 5, 6, 7, 12.5)], "x double"
    )
    assert box_stats(df, "x", []).first().whisker_high == 1.25


def test_histogram_bins_include_lower_edge(spark):
    df = create_local_df(
        spark,
        [("a", -1), ("a", 0), ("a", 4), ("b", 5), ("b", None)],
        "g string, x bigint",
    )
    assert_same_rows(
        histogram(df, "x", ["g"], 5), [("a", -5, 0, 1), ("a", 0, 5, 2), ("b", 5, 10, 1)]
    )
    with pytest.raises(ValueError, match="width"):
        histogram(df, "x", ["g"], 0)

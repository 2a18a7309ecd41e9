from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from cohortkit.errors import CohortKitError
from cohortkit.frames import create_local_df
from cohortkit.operators.splits import (
    apportion,
    assign_folds,
    fold_sizes,
    train_test_split,
)
from cohortkit.session import session_settings
from tests.brute_force import is_mean_close, assign_unshuffled_folds


def make_labelled_df(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).withColumn(
        "label", (col("id") >= n_negative).cast("long")
    )


def get_holdout_ids(df, **options):
    return {
        row.id
        for row in df.where(train_test_split(df, "id", **options).is_test).collect()
    }


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((75, 25), {0: 15, 1: 5}),
        ((15, 15), {0: 3, 1: 3}),
        ((2, 2), {0: 1}),
        ((1, 0), {0: 1}),
        ((0, 0), {}),
    ],
)
def test_stratified_holdout_has_exact_class_counts(spark, sizes, expected):
    df = make_labelled_df(spark, *sizes)
    holdout = train_test_split(df, "id", 0.2, stratify="label")
    assert Counter(row.label for row in df.where(holdout.is_test).collect()) == expected
    assert (holdout.n_test, holdout.n_train) == (
        sum(expected.values()),
        df.where(~holdout.is_test).count(),
    )


@pytest.mark.parametrize(
    ("n_rows", "test_size", "expected"),
    [(569, 0.25, 143), (100, 0.07, 7), (3, 0.99, 3)],
)
def test_holdout_size_is_rounded_up_without_float_error(
    spark, n_rows, test_size, expected
):
    assert len(get_holdout_ids(spark.range(n_rows), test_size=test_size)) == expected


def test_holdout_is_unbiased_and_deterministic_per_seed(spark):
    df = make_labelled_df(spark, 6_000, 4_000)
    holdout_ids = get_holdout_ids(df, test_size=0.2)
    assert is_mean_close(list(holdout_ids), 4_999.5)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert get_holdout_ids(df.orderBy(desc("id")), test_size=0.2) == holdout_ids
    assert 300 < len(get_holdout_ids(df, test_size=0.2, seed=7) & holdout_ids) < 500


@pytest.mark.parametrize("test_size", [0, 1, -0.1, 1.5, float("nan"), "0.2"])
def test_holdout_rejects_invalid_test_size(spark, test_size):
    with pytest.raises(ValueError, match="test_size"):
        train_test_split(spark.range(10), "id", test_size)


def test_stratified_holdout_rejects_null_labels(spark):
    df = create_local_df(spark, [(1, 0), (2, None)], "id int, label int")
    with pytest.raises(CohortKitError, match="null label"):
        train_test_split(df, "id", 0.5, stratify="label")


@pytest.mark.parametrize(
    "labels", [[0, 1] * 3, [1] * 3, [0, 0, 1] * 67, [2, 0, 1, 0, 0, 0, 0] * 30 + [3]]
)
def test_folds_are_contiguous_within_each_class(spark, as_if_large, labels):
    df = create_local_df(
        spark,
        [(f"{n:04d}", label) for n, label in enumerate(labels)],
        "id string, label int",
    )
    folds = assign_folds(df.repartition(3), "id", "label")
    assert [
        row[0] for row in df.select(folds.fold).collect()
    ] == assign_unshuffled_folds(labels).tolist()


@settings(database=None)
@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=5), st.fractions(0, 1))
def test_apportion_is_exact_and_proportional(sizes, fraction):
    total = int(fraction * sum(sizes))
    quotas = apportion(total, dict(enumerate(sizes)))
    assert sum(quotas.values()) == total
    assert all(
        abs(quotas[stratum] * sum(sizes) - total * size) < sum(sizes)
        for stratum, size in enumerate(sizes)
    )


@settings(database=None)
@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=5), st.integers(2, 10))
def test_fold_sizes_differ_by_at_most_one(class_sizes, n_folds):
    sizes_per_class = list(fold_sizes(dict(enumerate(class_sizes)), n_folds).values())
    assert list(map(sum, sizes_per_class)) == class_sizes
    assert all(
        max(sizes) - min(sizes) <= 1
        for sizes in [*sizes_per_class, list(map(sum, zip(*sizes_per_class)))]
    )

import numpy as np
import pytest

from cohortkit.functions.draws import SeededRandom
from tests.brute_force import is_mean_close


def make_random_table(spark, seed, n_partitions):
    rng = SeededRandom(seed, ["id"])
    columns = {
        "uniform": rng.uniform("a", 2, 4),
        "integer": rng.integer("b", 2, 14),
        "normal": rng.normal("c", 70, 9),
        "exponential": rng.exponential("d"),
        "choice": rng.choice("e", {0: 5, 1: 3, 2: 2}),
    }
    return (
        spark.range(50_000)
        .repartition(n_partitions)
        .withColumns(columns)
        .orderBy("id")
        .toArrow()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def drawn(spark):
    return make_random_table(spark, 42, 2)


def test_samples_match_expected_distributions(drawn):
    assert drawn.uniform.between(2, 4).all() and is_mean_close(drawn.uniform, 3)
    assert set(drawn.integer) == set(range(2, 15)) and is_mean_close(drawn.integer, 8)
    assert is_mean_close(drawn.normal, 70) and is_mean_close(
        (drawn.normal - 70) ** 2, 81
    )
    assert is_mean_close(drawn.exponential, 1)
    assert all(
        is_mean_close(drawn.choice == option, probability)
        for option, probability in enumerate([0.5, 0.3, 0.2])
    )


def test_samples_are_uncorrelated_with_each_other_and_with_key(drawn):
    correlations = drawn.assign(previous=np.roll(drawn.uniform, 1)).corr().to_numpy()
    assert np.abs(correlations - np.identity(len(correlations))).max() < 0.02


def test_samples_depend_on_seed_but_not_partitioning(spark, drawn):
    assert make_random_table(spark, 42, 7).equals(drawn)
    assert not (make_random_table(spark, 43, 2).uniform == drawn.uniform).any()


@pytest.mark.parametrize("seed", [1.5, "42", None, True])
def test_rejects_non_integer_seed(seed):
    with pytest.raises(ValueError, match="seed"):
        SeededRandom(seed, ["id"])

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor

from cohortkit.frames import create_local_df
from cohortkit.operators.ranking import (
    BLOCK,
    STRATUM,
    RankedStrata,
    get_top_n,
    number_rows,
)
from tests.support import NAN, assert_same_rows, largest_partition_share


@pytest.mark.parametrize("hot_group", ["a", "m", "z", None])
def test_number_rows_matches_sort_order_when_duplicates_span_blocks(
    spark, as_if_large, hot_group
):
    rng = random.Random(1)
    rows = [
        (rng.choice([*"abcmnoxyz", "", None]), rng.choice([*range(30), None]))
        for _ in range(1000)
    ]
    rows += [(hot_group, 5)] * 1500
    numbered_df = number_rows(
        create_local_df(spark, rows, "g string, t int").repartition(16),
        "g",
        ["t"],
        "overall",
        "within",
    )

    group_counts, expected = Counter(), []
    for row_number, (group, time) in enumerate(
        sorted(rows, key=lambda row: [(x is None, x) for x in row]), start=1
    ):
        group_counts[group] += 1
        expected.append(
            (row_number, None if group is None else group_counts[group], group, time)
        )
    assert [tuple(row) for row in numbered_df.collect()] == expected
    assert largest_partition_share(numbered_df) < 0.3


def test_get_top_n_sorts_nan_after_numbers_and_nulls_last(spark):
    df = create_local_df(spark, [(None,), (NAN,), (2.0,), (-1.0,), (2.0,)], "x double")
    assert_same_rows(get_top_n(df, ["x"], 4), [(1, -1.0), (2, 2.0), (3, 2.0), (4, NAN)])


def test_ranked_strata_looks_up_rows_by_rank(spark):
    df = spark.range(100).select(
        "id", (col("id") % 2).alias(STRATUM), floor(col("id") / 7).alias(BLOCK)
    )
    strata = RankedStrata(df, ["id"])
    assert strata.sizes == {0: 50, 1: 50}
    rows_by_position = strata.rows_at([(0, 1), (0, 50), (1, 4), (1, 5)])
    assert {position: row.id for position, row in rows_by_position.items()} == {
        (0, 1): 0,
        (0, 50): 98,
        (1, 4): 7,
        (1, 5): 9,
    }
    with pytest.raises(IndexError):
        strata.rows_at([(0, 51)])

import random

import numpy as np
from pyspark.sql.functions import col

from cohortkit.frames import create_local_df
from cohortkit.operators.history import (
    select_history_features,
    merge_summaries,
    summarize_history,
)
from cohortkit.operators.trends import fit_trend_line, with_fitted
from tests.support import NAN, assert_same_rows


def summarize(spark, readings):
    entities_df = spark.range(30).select(col("id").alias("key"))
    readings_df = create_local_df(
        spark, readings, "key bigint, day bigint, value double"
    )
    return summarize_history(entities_df, readings_df, readings_df, "key", "value")


def test_merged_partial_summaries_match_full_summary(spark):
    rng = random.Random(3)
    readings = [
        (rng.randrange(28), rng.choice([None, 5, 5, rng.randrange(900)]), rng.random())
        for _ in range(120)
    ]
    first_df, second_df, third_df = (
        summarize(spark, readings[offset::3]) for offset in range(3)
    )
    assert_same_rows(
        merge_summaries(merge_summaries(first_df, second_df, "key"), third_df, "key"),
        summarize(spark, readings),
    )


def test_slope_is_numerically_stable_with_large_offsets(spark):
    readings = [(0, 10**8 + day, 10**9 + day / 4) for day in range(8)]
    merged_df = merge_summaries(
        summarize(spark, readings[:3]), summarize(spark, readings[3:]), "key"
    )
    assert_same_rows(
        select_history_features(merged_df, ["key"]).where("key = 0").select("slope"),
        [(0.25,)],
        tolerance=1e-7,
    )


def test_trend_line_matches_numpy_and_handles_degenerate_cases(spark):
    xs = [0.0, 1.0, 2.0, 5.0]
    ys = [1.0, 2.0, 2.5, 9.0]
    points = [("noisy", x, y) for x, y in zip(xs, ys)] + [
        ("noisy", None, 4.0),
        ("noisy", 3.0, NAN),
    ]
    points += [
        ("flat", 1.0, 0.1),
        ("flat", 2.0, 0.1),
        ("upright", 1.0, 1.0),
        ("upright", 1.0, 2.0),
    ]
    expected = [
        (
            "noisy",
            4,
            *np.polyfit(xs, ys, 1).tolist(),
            float(np.corrcoef(xs, ys)[0, 1] ** 2),
        ),
        ("flat", 2, 0.0, 0.1, 1.0),
        ("upright", 2, None, None, None),
    ]
    df = create_local_df(spark, points, "g string, x double, y double")
    assert_same_rows(fit_trend_line(df, "x", "y", ["g"]), expected)
    assert_same_rows(
        with_fitted(df.where("g = 'upright'"), "x", "y").select("fitted"),
        [(None,), (None,)],
    )

"""Tests for column expressions. The malformed dates and numbers are synthetic test data."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.frames import create_local_df
from cohortkit.functions.columns import recode
from cohortkit.functions.dates import (
    add_days,
    days_since,
    from_epoch_nanoseconds,
    month_start,
)
from cohortkit.functions.numbers import (
    clip_lower,
    bin_start,
    clip_to_int,
    finite_or_null,
    round_to,
    sigmoid,
)
from cohortkit.functions.text import (
    format_metric,
    make_id,
    parse_number,
    parse_timestamp,
    parse_whole_number,
)
from tests.support import INF, NAN


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, dtype, values):
        df = create_local_df(spark, [(value,) for value in values], f"x {dtype}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=1, max_size=50))
def test_days_since_floors_elapsed_time(spark, pairs):
    origin = datetime(2020, 3, 28, 23)
    offsets = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-24, -1, 0, 2, 24)
        for micros in (-1, 0, 1)
    ]
    pairs = pairs + [(origin + offset, origin) for offset in offsets]
    df = create_local_df(
        spark, pairs, "time timestamp_ntz, origin timestamp_ntz"
    ).select(days_since("time", "origin"))
    assert [row[0] for row in df.collect()] == [
        (time - start).days for time, start in pairs
    ]


def test_add_days_preserves_time_of_day_across_dst_transition(spark):
    df = create_local_df(
        spark,
        [(datetime(2020, 3, 28, 2, 30), 1), (None, 1)],
        "time timestamp_ntz, n bigint",
    )
    assert [row[0] for row in df.select(add_days("time", "n")).collect()] == [
        datetime(2020, 3, 29, 2, 30),
        None,
    ]


def test_nanoseconds_round_down_to_microseconds(evaluate):
    expected = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2020, 3, 29, 2, 30, 0, 1),
        None,
    ]
    assert (
        evaluate(
            from_epoch_nanoseconds("x"), "bigint", [-1, 1_585_449_000_000_001_999, None]
        )
        == expected
    )


def test_month_start(evaluate):
    assert evaluate(
        month_start("x"), "timestamp_ntz", [datetime(2020, 2, 29, 23, 59)]
    ) == [date(2020, 2, 1)]


@pytest.mark.parametrize(
    ("build", "values", "expected"),
    [
        (
            finite_or_null,
            [1.5, -0.0, NAN, INF, -INF, None],
            [1.5, 0.0, None, None, None, None],
        ),
        (lambda x: clip_lower(x, 1.0), [0.2, 3.0, None], [1.0, 3.0, None]),
        (
            lambda x: clip_to_int(x, 40, 95),
            [12.0, 69.9, 130.0, INF, NAN, None],
            [40, 69, 95, 95, None, None],
        ),
        (
            lambda x: round_to(x, 2),
            [15.4449, 0.125, 0.375, -2.718, None],
            [15.44, 0.12, 0.38, -2.72, None],
        ),
        (
            lambda x: bin_start(x, 5),
            [0.0, 4.99, 5.0, -1e-20, -5.0, -5.1],
            [0.0, 0.0, 5.0, -5.0, -5.0, -10.0],
        ),
        (lambda x: bin_start(x, 5, origin=2), [1.0, 2.0, 8.0], [-3.0, 2.0, 7.0]),
        (sigmoid, [0.0, 1e4, -1e4], [0.5, 1.0, 0.0]),
        (
            lambda x: format_metric(x, 1, " %"),
            [33.333, 1234.0, None],
            ["33.3 %", "1234.0 %", None],
        ),
    ],
)
def test_numeric_expressions(evaluate, build, values, expected):
    assert evaluate(build("x"), "double", values) == expected


def test_make_id_pads_without_truncating(evaluate):
    assert evaluate(make_id("SYNT-", "x", 5), "bigint", [1, 123456, None]) == [
        "SYNT-00001",
        "SYNT-123456",
        None,
    ]


def test_recode_returns_null_for_unmapped_values(evaluate):
    assert evaluate(recode("x", {0: "no", 1: "yes"}), "bigint", [0, 1, 2, None]) == [
        "no",
        "yes",
        None,
        None,
    ]


def test_parse_timestamp_accepts_only_valid_iso_timestamps(evaluate):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2026-03-29T02:30:00": datetime(2026, 3, 29, 2, 30),
    }
    invalid = [
        "2026-02-30",
        "2026-03",
        "2026-01-05\n",
        "2026-01-05 24:00:00",
        "0000-01-01",
        "epoch",
        "",
        None,
    ]
    assert evaluate(parse_timestamp("x"), "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_number_accepts_only_finite_decimals(evaluate):
    valid = {" 3.96 ": 3.96, "+3.75": 3.75, "3.22E+00": 3.22, "7.": 7.0, "-.5": -0.5}
    invalid = [
        "29,92",
        "<0.5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        ".",
        "",
        None,
    ]
    assert evaluate(parse_number("x"), "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_whole_number(evaluate):
    assert evaluate(parse_whole_number("x"), "string", [" -12 ", "1.0", "9" * 30]) == [
        -12,
        None,
        None,
    ]
    assert evaluate(parse_whole_number("x", "double"), "string", ["9" * 30]) == [1e30]

import pytest

from cohortkit.errors import InvalidRowsError
from cohortkit.frames import create_local_df
from cohortkit.operators.validation import (
    validate_table,
    check_schema,
    parse_and_validate,
    conform_to_schema,
    raise_if_invalid,
    split_valid_invalid,
    count_violations,
    find_violations,
)
from cohortkit.sources.spec import Field, TableSpec
from tests.support import INF, NAN, assert_same_rows

SPEC = TableSpec(
    "people",
    (
        Field("id", "string"),
        Field("kind", "string", required=False, allowed=("a", "b")),
        Field("age", "bigint", minimum=18, maximum=120),
        Field("level", "double", minimum=0),
    ),
)


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        ("ok", "a", 18, 0.0),
        ("", None, 120, INF),
        ("p", "A", 17, NAN),
        ("p", "b", 121, -0.01),
        (None,) * 4,
    ]
    return create_local_df(spark, rows, SPEC.schema)


def test_split_valid_invalid_lists_all_violations_per_row(people):
    valid_df, invalid_df = split_valid_invalid(people, SPEC)
    assert_same_rows(valid_df.select("id"), [("ok",), ("",)])
    errors = [
        "age:range,kind:set,level:range",
        "age:range,level:range",
        "age:required,id:required,level:required",
    ]
    assert sorted(row.errors for row in invalid_df.collect()) == errors


def test_find_violations_includes_invalid_value(people):
    violations_df = find_violations(people, SPEC, "id").where("column_name = 'age'")
    expected = [
        ("p", "age", "range", "17"),
        ("p", "age", "range", "121"),
        (None, "age", "required", None),
    ]
    assert_same_rows(violations_df, expected)


def test_count_violations_reports_rows_and_distinct_keys(people):
    counts_df = count_violations(people, SPEC, "id").where("column_name = 'level'")
    assert_same_rows(
        counts_df, [("level", "range", 5, 2, 1), ("level", "required", 5, 1, 0)]
    )


def test_raise_if_invalid_reports_table_column_and_rule(people):
    raise_if_invalid([validate_table(people.where("id = 'ok'"), SPEC)])
    with pytest.raises(
        InvalidRowsError, match="people has 3 invalid rows of 5 .*age:range in 2"
    ):
        raise_if_invalid([validate_table(people, SPEC)])


def test_strings_are_cast_before_range_checks(spark):
    rows = [("p", "a", " 40", "12.5", "extra"), ("q", "a", "17", "abc", "extra")]
    raw_df = create_local_df(
        spark, rows, "id string, kind string, age string, level string, other string"
    )
    expected = [
        ("p", "a", 40, 12.5, "", True),
        ("q", "a", 17, None, "age:range,level:type", False),
    ]
    assert_same_rows(conform_to_schema(raw_df, SPEC), expected)
    validated_df = parse_and_validate(raw_df, SPEC)
    assert_same_rows(validated_df.select("typed.*"), [row[:4] for row in expected])
    assert_same_rows(
        validated_df.drop("typed"), [(*rows[0], ""), (*rows[1], "age:range,level:type")]
    )


def test_check_schema_requires_exact_types_and_column_names(spark):
    df = create_local_df(
        spark, [], "id string, Kind string, age string, level double, other int"
    )
    expected = [
        ("id", "string", "string", True),
        ("kind", "string", None, False),
        ("age", "bigint", "string", False),
        ("level", "double", "double", True),
    ]
    assert_same_rows(check_schema(df, SPEC), expected)

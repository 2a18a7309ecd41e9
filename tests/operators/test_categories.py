import pytest

from cohortkit.errors import UnseenCategoryError
from cohortkit.frames import create_local_df
from cohortkit.operators.categories import one_hot_encode_long, compute_mode
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    return create_local_df(
        spark, enumerate(["M", "K", None, None, "X"]), "id int, sex string"
    )


def test_compute_mode_ignores_nulls_and_breaks_ties_by_smallest_value(rows):
    assert compute_mode(rows, "sex") == "K"
    assert compute_mode(rows.where("sex IS NULL"), "sex") is None


def test_one_hot_encoding_drops_first_category_and_returns_null_for_unknown_values(
    rows,
):
    expected = [
        (0, "sex", "M", 1.0),
        (1, "sex", "M", 0.0),
        *((row_id, "sex", "M", None) for row_id in (2, 3, 4)),
    ]
    assert_same_rows(
        one_hot_encode_long(rows, rows.where("id < 4"), "id", ["sex"]), expected
    )
    assert one_hot_encode_long(rows, rows.where("id = 0"), "id", ["sex"]).isEmpty()


def test_strict_one_hot_encoding_rejects_unseen_categories_but_allows_nulls(rows):
    train_df = rows.where("id < 4")
    assert (
        one_hot_encode_long(train_df, train_df, "id", ["sex"], strict=True).count() == 4
    )
    with pytest.raises(UnseenCategoryError, match="id 4 has sex 'X'"):
        one_hot_encode_long(rows, train_df, "id", ["sex"], strict=True)

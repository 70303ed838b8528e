"""Tests for the filter, column, join and ordering operators."""

import pytest
from pyspark.sql.functions import col

from filmloom.operators import columns, filters
from filmloom.operators.joins import join_with_suffixes, left_enrich
from filmloom.operators.ordering import dedup_keep_first, head_rows, slice_rows
from tests.rows import make_df
from tests.support import assert_same_rows

NAN = float("nan")


@pytest.mark.parametrize(
    ("operator", "arguments", "expected"),
    [
        (filters.filter_equals, ("a", "x"), [0, 1, 2]),
        (filters.filter_outside_domain, ("a", ["x"]), [3, 4]),
        (filters.filter_not_null, ("b",), [0, 1, 4]),
        (filters.filter_missing, ("a",), [3]),
        (filters.filter_missing, ("a", True), [3, 4]),
        (filters.filter_mismatch, ("a", "b"), [1, 2, 3]),
        (filters.filter_range, ("n", 1, 4), [2, 3]),
        (filters.filter_unmatched, ("b", ["x", "z"]), [1, 4]),
        (lambda df: filters.drop_where(df, col("b") == "x"), (), [1, 2, 3, 4]),
    ],
)
def test_filters_handle_nulls(spark, operator, arguments, expected):
    rows = [(0, "x", "x"), (1, "x", "y"), (2, "x", None), (3, None, None), (4, "", "")]
    filtered_df = operator(
        make_df(spark, "n int, a string, b string", rows), *arguments
    )
    assert [row.n for row in filtered_df.collect()] == expected


def test_column_names_with_dots_are_treated_literally(spark):
    df = columns.prefix_columns(
        make_df(spark, "id int, `0.5` double", [(1, None)]), "r_", ["id"]
    )
    df = columns.select_columns(columns.fill_nulls(df, 0, ["r_0.5"]), ["r_0.5", "id"])
    assert df.first().asDict() == {"r_0.5": 0, "id": 1}
    assert columns.rename_columns(df, {"id": "r_0.5", "r_0.5": "id"}).columns == [
        "id",
        "r_0.5",
    ]
    assert columns.drop_columns(df, ["r_0.5"]).columns == ["id"]


@pytest.mark.parametrize("operator", [columns.drop_columns, columns.rename_columns])
def test_unknown_column_raises_error(spark, operator):
    with pytest.raises(columns.MissingColumnError, match="gone"):
        operator(spark.range(1), {"gone": "new"})


def test_fill_zero_from_replaces_only_zeros(spark):
    df = make_df(
        spark, "own int, other double", [(0, 90), (100, 90), (None, 90), (0, None)]
    )
    assert columns.fill_zero_from(df, "own", "other").collect() == [
        (90,),
        (100,),
        (None,),
        (None,),
    ]


def test_joins_suffix_shared_columns_and_never_match_null_keys(spark):
    left_df = make_df(
        spark, "id string, title string, n int", [("x", "a", 1), ("x", "b", 2), (None,)]
    )
    right_df = make_df(spark, "id string, title string", [("x", "c"), (None, "d")])
    joined_df = join_with_suffixes(
        left_df, right_df, "id", ("_l", "_r"), spread_by=["n"]
    )
    assert joined_df.columns == ["id", "title_l", "n", "title_r"]
    assert_same_rows(joined_df, [("x", "a", 1, "c"), ("x", "b", 2, "c")])
    enriched_df = left_enrich(
        left_df.drop("title"), right_df.toDF("key", "title"), "id", "key", ["n"]
    )
    assert_same_rows(enriched_df, [("x", 1, "c"), ("x", 2, "c"), (None, None, None)])


def test_dedup_head_and_slice_respect_sort_order(spark):
    df = make_df(
        spark, "id string, pos int", [(None, 9), ("x", 4), (None, 7), ("x", 0)]
    )
    assert_same_rows(dedup_keep_first(df, ["id"], ["pos"]), [("x", 0), (None, 7)])
    assert_same_rows(head_rows(df, 2, ["pos"]), [(1, "x", 0), (2, "x", 4)])
    assert_same_rows(slice_rows(df, 3, 5, ["pos"]), [(3, None, 9)])
    assert slice_rows(df, 4, 1, ["pos"]).isEmpty()

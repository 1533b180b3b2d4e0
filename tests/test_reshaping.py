import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from statlas.errors import MissingColumnError
from statlas.operators.columns import blank_to_null, drop_columns, move_to_front
from statlas.operators.joins import (
    carry_forward,
    join_dimension,
    merge_outer,
    semi_join,
)
from statlas.operators.reshape import pivot_mean, unpivot_columns
from statlas.operators.selection import first_per_key, last_per_key, top_k
from tests.comparison import assert_rows


def test_blank_to_null_handles_special_characters_in_column_names(table):
    df = table(
        "`a.b` string, `pop_65+` double, n int", ("", float("nan"), 0), (" ", 0.0, None)
    )
    assert_rows(blank_to_null(df), [(None, None, 0), (" ", 0.0, None)])
    assert move_to_front(df, ["n"]).columns == ["n", "a.b", "pop_65+"]


def test_drop_columns_raises_on_missing_column(table):
    with pytest.raises(MissingColumnError, match="extract has no column b"):
        drop_columns(table("a int"), ["a", "b"], "extract")


def test_unpivot_keeps_nulls_and_casts_mixed_types(table):
    wide_df = table("id string, a int, b string", ("x", 1, None))
    assert_rows(
        unpivot_columns(wide_df, ["id"], {"a": 2010, "b": 2011}, "year", "value"),
        [("x", 2010, 1.0), ("x", 2011, None)],
    )


def test_pivot_averages_duplicates_and_keeps_declared_columns(table):
    rows = [
        ("x", "a", 1.0),
        ("x", "a", 3.0),
        ("only nulls", "a", None),
        (None, "a", 1.0),
        ("other label", "c", 1.0),
    ]
    wide_df = pivot_mean(
        table("id string, label string, value double", *rows),
        ["id"],
        F.col("label"),
        "value",
        {"a": "A", "b": "B"},
    )
    assert wide_df.columns == ["id", "A", "B"]
    assert_rows(wide_df, [("x", 2.0, None)])


@pytest.mark.parametrize("partitions", [1, 5])
def test_first_and_last_per_key_keep_rows_intact(table, partitions):
    df = table(
        "name string, code string, position int",
        ("Beta", "A", 2),
        (None, "A", 1),
        ("Alpha", "A", 3),
        ("X", None, 9),
    )
    df = df.repartition(partitions)
    assert_rows(
        first_per_key(df, ["code"], ["position"]), [(None, "A", 1), ("X", None, 9)]
    )
    assert_rows(
        last_per_key(df, ["code"], ["position"]), [("Alpha", "A", 3), ("X", None, 9)]
    )
    assert_rows(last_per_key(df, ["code"]), [("Beta", "A", 2), ("X", None, 9)])


def test_top_k_puts_nulls_last(table):
    df = table("name string, score int", (None, 2), ("b", 2), ("a", None), ("c", 1))
    assert_rows(
        top_k(df, "score", 3, ["name"]), [("b", 2), (None, 2), ("c", 1)], ordered=True
    )


def test_null_safe_join_is_opt_in(table):
    fact_df = table("code string", ["A"], ["A"], [""], ["B"], [None])
    dim_df = table("code string, name string", ("A", "Alpha"), (None, "Nobody"))
    non_null_key_rows = [("A", "Alpha"), ("A", "Alpha"), ("", None), ("B", None)]
    assert_rows(
        join_dimension(fact_df, dim_df, ["code"]), [*non_null_key_rows, (None, None)]
    )
    assert_rows(
        join_dimension(fact_df, dim_df, ["code"], match_nulls=True),
        [*non_null_key_rows, (None, "Nobody")],
    )
    assert_rows(semi_join(dim_df, fact_df, ["code"]), [("A", "Alpha")])


def test_merge_outer_keeps_all_rows_and_suffixes_conflicting_columns(table):
    tables = {
        "demo": table("id int, births double", (1, 7.0)),
        "edu": table("id int, expenditure double", (2, 4.0)),
        "health": table("id int, expenditure double", (2, 9.0), (3, None)),
    }
    merged_df = merge_outer(tables, ["id"])
    assert merged_df.columns == ["id", "births", "expenditure", "expenditure_health"]
    assert_rows(
        merged_df, [(1, 7.0, None, None), (2, None, 4.0, 9.0), (3, None, None, None)]
    )


def test_merge_outer_rejects_duplicate_keys_and_missing_key_columns(table):
    with pytest.raises(SparkRuntimeException, match="repeats a key"):
        merge_outer(
            {"a": table("id int, x int", (1, 1), (1, 2)), "b": table("id int, y int")},
            ["id"],
        ).collect()
    with pytest.raises(MissingColumnError, match="b has no column id"):
        merge_outer({"a": table("id int"), "b": table("y int")}, ["id"])


def test_rows_are_carried_forward_until_superseded_or_expired(table):
    result_df = carry_forward(
        table("id string, year int", ("a", 2000), ("a", 2001), ("a", 2010)),
        ["id"],
        "year",
        2,
        "as_of",
    )
    as_of_years = {2000: [2000], 2001: [2001, 2002, 2003], 2010: [2010, 2011, 2012]}
    assert_rows(
        result_df,
        [
            ("a", year, as_of)
            for year, valid_years in as_of_years.items()
            for as_of in valid_years
        ],
    )

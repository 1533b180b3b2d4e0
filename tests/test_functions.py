from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from statlas.catalog import STANDARD_CATALOG, Catalog
from statlas.errors import MissingColumnError, TooManyRowsError
from statlas.functions.csv_text import matches_type, split_fields, split_header
from statlas.functions.names import make_unique_column_names, quoted, text_literal
from statlas.functions.statistics import correlation, sorted_median
from statlas.functions.values import (
    first_number,
    map_codes,
    safe_ratio,
    truncate,
    utc_date,
)
from statlas.operators.small_tables import collect_bounded
from statlas.sources.tables import read_table
from tests.comparison import assert_rows

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def apply(table):
    """Return a helper that applies a column function to the given values and collects the results."""

    def evaluate(column_fn, data_type, values):
        df = table(f"value {data_type}", *([value] for value in values))
        return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_truncate_rounds_toward_zero_and_returns_null_out_of_range(apply):
    values = [2011.75, -7.9, 3000000000.9, 2.0**63, NAN, INFINITY, None]
    assert apply(lambda value: truncate(value, "int"), "double", values) == [
        2011,
        -7,
        *[None] * 5,
    ]
    assert apply(lambda value: truncate(value, "bigint"), "double", values) == [
        2011,
        -7,
        3000000000,
        *[None] * 4,
    ]
    assert apply(lambda value: truncate(value, "int"), "string", ["7.75", "seven"]) == [
        7,
        None,
    ]


def test_first_number(apply):
    assert apply(first_number, "string", ["decile10", "a1b2", "none", None]) == [
        10,
        1,
        None,
        None,
    ]


def test_unknown_codes_map_to_null(apply):
    assert apply(
        lambda code: map_codes(code, {"FE": "female"}), "string", ["FE", "fe", None]
    ) == ["female", None, None]


def test_safe_ratio_is_null_unless_denominator_is_positive(apply):
    assert apply(
        lambda value: safe_ratio(F.lit(1.0), value), "double", [4.0, 0.0, -1.0, None]
    ) == [0.25, *[None] * 3]


def test_utc_date_ignores_session_time_zone(apply, settings):
    timestamps = [
        datetime(2025, 1, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    with settings({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert apply(utc_date, "timestamp", timestamps) == [
            date(2025, 1, 1),
            date(1969, 12, 31),
        ]


def test_median_of_sorted_arrays(apply):
    assert apply(
        sorted_median, "array<double>", [[1.0, 2.0, 3.0, 10.0], [1.0, 2.0, 9.0], []]
    ) == [2.5, 2.0, None]


def test_correlation_is_null_for_constants_and_single_rows(table):
    rows = [("line", x, -2 * x) for x in (1.0, 2.0, 5.0)] + [
        ("flat", x, 0.1 * x / x) for x in (1.0, 2.0, 3.0)
    ]
    grouped = table(
        "name string, x double, y double", *rows, ("single", 1.0, 1.0)
    ).groupBy("name")
    assert_rows(
        grouped.agg(correlation("x", "y")),
        [("line", -1.0), ("flat", None), ("single", None)],
    )


def test_splits_csv_lines_into_fields(apply):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'back\\,in"side""x, "spaced"': ["back\\", 'in"side""x', ' "spaced"'],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
        'a,"open': None,
        'a,"still open""': None,
        '"closed"early,b': None,
    }
    assert apply(split_fields, "string", expected) == list(expected.values())
    assert apply(split_header, "string", ['\ufeff"a,b",c']) == [["a,b", "c"]]


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "double",
            ["1", "-1.5", "+.5", "5.", "1E-3"],
            ["12,5", "<0.1", " 1", "1\n", "1d", "Infinity", ".", "1e"],
        ),
        ("int", ["+007", "-2147483648"], ["2147483648", "1.0", "1 "]),
        ("bigint", ["9223372036854775807"], ["9223372036854775808"]),
        ("boolean", ["tRuE", "FALSE"], ["yes", "1", "truefalse"]),
    ],
)
def test_matches_type_accepts_only_supported_formats(
    apply, data_type, accepted, refused
):
    results = apply(
        lambda field: matches_type(field, data_type), "string", accepted + refused
    )
    assert results == [True] * len(accepted) + [False] * len(refused)


def test_escapes_special_characters_in_sql_identifiers_and_literals(spark):
    text = "it's a.b `c` \\ ${spark.master} \n"
    row = (
        spark.range(1)
        .selectExpr(f"{text_literal(text)} AS {quoted('a.b `c`')}")
        .first()
    )
    assert row.asDict() == {"a.b `c`": text}


def test_labels_map_to_unique_column_names():
    names = make_unique_column_names(["A.B", "a.b", "A B", "Year"], reserved=["year"])
    assert names == {"A.B": "A_B", "a.b": "a_b_2", "A B": "A_B_3", "Year": "Year_2"}


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(TooManyRowsError, match="more than 2 ids"):
        collect_bounded(spark.range(3), 2, "ids")


def test_standard_catalog_matches_input_catalog(spark, small_dir):
    assert list(
        Catalog.from_table(read_table(spark, small_dir, "indicator_catalog"))
    ) == list(STANDARD_CATALOG)
    with pytest.raises(MissingColumnError, match="happiness"):
        STANDARD_CATALOG.select(["gdp", "happiness"])

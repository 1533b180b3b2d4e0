from collections import defaultdict

import numpy as np
import pytest

from statlas.jobs import data_quality
from statlas.operators.profiling import (
    audit_tables,
    profile_columns,
    summarize,
    table_shapes,
)
from tests.comparison import assert_rows, run_sql


def assert_close_count(estimate: int, values: list) -> None:
    exact_count = len(set(values) - {None})
    assert abs(estimate - exact_count) <= max(2, 0.1 * exact_count)


def assert_close_quantiles(estimates: dict[float, float], values: list[float]) -> None:
    sorted_values = np.sort(values)
    for quantile, estimate in estimates.items():
        assert (
            np.searchsorted(sorted_values, estimate, "left")
            <= (quantile + 0.01) * len(values) + 1
        )
        assert (
            np.searchsorted(sorted_values, estimate, "right")
            >= (quantile - 0.01) * len(values) - 1
        )


def test_summary_matches_hand_computed_statistics(table):
    df = table(
        "name string, gdp double, nothing int",
        *zip("baBba", [1.0, 2.0, 3.0, 10.0, None], [None] * 5)
    )
    expected = [
        ("name", "string", "B", "b", 3, None, None, None, None, None, 5, 0.0),
        (
            "gdp",
            "double",
            "1.0",
            "10.0",
            4,
            4.0,
            (50 / 3) ** 0.5,
            1.75,
            2.5,
            4.75,
            5,
            20.0,
        ),
        ("nothing", "int", None, None, 0, None, None, None, None, None, 5, 100.0),
    ]
    assert_rows(summarize(df, exact=True), expected, ordered=True)


def test_exact_distinct_count_normalizes_signed_zeros_and_keeps_bigint_precision(table):
    df = table(
        "zero double, big bigint, flag boolean",
        (0.0, 2**60, True),
        (-0.0, 2**60 + 1, True),
    )
    assert [
        row.distinct_count for row in profile_columns(df, exact=True).collect()
    ] == [1, 2, 1]


def test_control_totals_and_shapes(table):
    tables = {"t": table("name string, n bigint", ("a", 2**62), (None, 2**62))}
    assert_rows(
        audit_tables(tables),
        [
            ("t", "name", 1, "string", 2, 1, None),
            ("t", "n", 2, "bigint", 2, 2, 2.0**63),
        ],
    )
    assert_rows(table_shapes(tables), [("t", 2, 2)])


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_panel_profile_is_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    panel = run_sql(data_dir, "country_indicators")
    profile = data_quality.profile_panel_approx(spark, data_dir).collect()
    assert [row.column_name for row in profile] == panel.column_names
    for row in profile:
        values = panel[row.column_name].drop_null().to_pylist()
        assert (row.row_count, row.null_count) == (
            panel.num_rows,
            panel.num_rows - len(values),
        )
        assert_close_count(row.distinct_count, values)
        if not values:
            assert row[4:] == (0, *[None] * 9)
        elif row.column_type == "string":
            assert row[5:] == (min(values), max(values), *[None] * 7)
        else:
            expected_stats = (
                min(values),
                max(values),
                np.mean(values),
                np.std(values, ddof=1),
            )
            assert (row.min_number, row.max_number, row.avg, row.std) == pytest.approx(
                expected_stats
            )
            assert_close_quantiles({0.25: row.q25, 0.5: row.q50, 0.75: row.q75}, values)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_indicator_distributions_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cells_by_key = defaultdict(list)
    for cell in run_sql(data_dir, "indicator_cells").to_pylist():
        if cell["indicator_code"] is not None and cell["value"] is not None:
            cells_by_key[cell["indicator_code"], cell["year"]].append(
                (cell["country_code"], cell["value"])
            )
    for row in data_quality.indicator_distribution_approx(spark, data_dir).collect():
        countries, values = zip(*cells_by_key.pop((row.indicator_code, row.year)))
        assert row.value_count == len(values)
        assert_close_count(row.approx_countries, countries)
        assert_close_quantiles({0.1: row.p10, 0.5: row.p50, 0.9: row.p90}, values)
    assert not cells_by_key

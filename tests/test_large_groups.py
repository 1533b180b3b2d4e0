"""Check that operators that split large groups match a plain sort, both above and below the size threshold."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from statlas.operators import quantiles
from statlas.operators.ordering import (
    rank_descending,
    with_offset_columns,
    with_global_row_number,
)
from statlas.operators.quantiles import (
    aggregate_with_quantiles,
    summarize_columns,
    weighted_percentiles,
)
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")
parametrize_max_group_rows = pytest.mark.parametrize(
    "max_group_rows", [10, 1_000_000], ids=["split", "whole"]
)


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[tuple[int, float, int]]]:
    """Return (id, value, weight) rows by group, covering several value distributions that are hard to partition."""
    rng = random.Random(1)
    group_values = {
        None: [rng.choice([0.0, 0.0, 7.5, rng.gauss(0, 50)]) for _ in range(1500)],
        "narrow": [1e9 + rng.randrange(400) * 2e-7 for _ in range(400)],
        "wide": [
            rng.choice([-1, 1]) * 10.0 ** rng.uniform(-300, 300) for _ in range(301)
        ],
        "constant": [3.0] * 50,
        "pair": [1.0, 2.0],
        "single": [5e-324],
    }
    ids = iter(rng.sample(range(10_000), 10_000))
    return {
        name: [(next(ids), value, rng.randint(1, 4)) for value in values]
        for name, values in group_values.items()
    }


@pytest.fixture
def rows(table, groups):
    flat_rows = [
        (name, *row) for name, group_rows in groups.items() for row in group_rows
    ]
    return table("name string, id int, value double, weight bigint", *flat_rows)


def test_global_row_numbers_follow_sort_order_across_partitions(spark):
    numbered_df = with_global_row_number(spark.range(5000).orderBy(F.desc("id")))
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows(
        numbered_df,
        [(5000 - row_number, row_number) for row_number in range(1, 5001)],
        ordered=True,
    )


@parametrize_max_group_rows
@pytest.mark.parametrize("offset", [-1, 1])
def test_lag_lead_and_row_numbers(rows, groups, max_group_rows, offset):
    expected = []
    for name, group_rows in groups.items():
        numbered = dict(enumerate(sorted(group_rows), 1))
        expected += [
            (name, row[0], n, numbered.get(n + offset, [None, None])[1])
            for n, row in numbered.items()
        ]
    result_df = with_offset_columns(
        rows,
        ["name"],
        ["id"],
        offset,
        {"value": "other"},
        number="n",
        max_group_rows=max_group_rows,
    )
    assert_rows(result_df.select("name", "id", "n", "other"), expected)


@parametrize_max_group_rows
def test_tied_values_have_same_rank(rows, groups, max_group_rows):
    expected = [
        (
            name,
            *row,
            1 + sum(other[1] > row[1] for other in group_rows),
            len(group_rows),
        )
        for name, group_rows in groups.items()
        for row in group_rows
    ]
    result_df = rank_descending(
        rows,
        ["name"],
        "value",
        ["id"],
        rank="rank",
        size="size",
        max_group_rows=max_group_rows,
    )
    assert_rows(result_df, expected)


@parametrize_max_group_rows
@pytest.mark.parametrize("frequency", [None, "weight"])
def test_interpolated_quantiles(rows, groups, table, max_group_rows, frequency):
    levels = {"lowest": 0.0, "q25": 0.25, "median": 0.5, "highest": 1.0}
    input_df = rows.unionByName(
        table(rows.schema.toDDL(), ("pair", 0, None, 1), ("blank", 0, None, 1))
    )
    result_df = aggregate_with_quantiles(
        input_df,
        ["name"],
        [F.count("value")],
        "value",
        levels,
        frequency=frequency,
        max_group_rows=max_group_rows,
    )
    stats_by_group = {name: stats for name, *stats in result_df.collect()}
    assert stats_by_group.pop("blank") == [0, None, None, None, None]
    assert stats_by_group.keys() == groups.keys()
    for name, group_rows in groups.items():
        values = [
            value
            for _, value, weight in group_rows
            for _ in range(weight if frequency else 1)
        ]
        assert stats_by_group[name] == pytest.approx(
            [len(group_rows), *np.quantile(values, list(levels.values()))],
            rel=3e-16,
            abs=0,
        )


@parametrize_max_group_rows
def test_summarizes_multiple_columns(rows, groups, max_group_rows):
    labels = {"id": "first", "value": "second", "blank": "third"}
    expected = [
        (
            name,
            label,
            len(values),
            *(float(statistic(values)) for statistic in (np.mean, min, max, np.median)),
        )
        for name, group_rows in groups.items()
        for label, values in zip(["first", "second"], zip(*group_rows))
    ]
    input_df = rows.withColumn("blank", F.lit(None))
    assert_rows(
        summarize_columns(
            input_df, ["name"], labels, "column", max_group_rows=max_group_rows
        ),
        expected,
    )


@parametrize_max_group_rows
def test_weighted_percentiles_compare_large_weights_exactly(
    rows, groups, max_group_rows
):
    scale = 2**60
    percents = [10, 50, 90, 100]
    expected = {}
    for name, group_rows in groups.items():
        values, weights = zip(
            *sorted(
                (value, weight * scale + row_id % 2)
                for row_id, value, weight in group_rows
            )
        )
        cumulative_weights = list(accumulate(weights))
        for percent in percents:
            expected[name, percent] = next(
                v
                for v, total in zip(values, cumulative_weights)
                if total * 100 >= cumulative_weights[-1] * percent
            )
    scaled_df = rows.withColumn("weight", F.col("weight") * scale + F.col("id") % 2)
    actual = weighted_percentiles(
        scaled_df, ["name"], "value", "weight", percents, max_group_rows=max_group_rows
    ).collect()
    assert len(actual) == len(expected)
    assert {(name, percent): value for name, percent, value in actual} == expected


def test_compress_points_reduces_large_dense_group_to_row_limit(spark):
    points_df = spark.range(300_000).selectExpr(
        "'all' AS name", "70 + id / 1e6 AS _value", "1L AS _weight"
    )
    assert (
        quantiles._compress_points(points_df, ["name"], [0.5], 50_000).count() <= 50_000
    )

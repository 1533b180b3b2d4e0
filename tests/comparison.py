"""Helpers for comparing Spark results with expected rows and with each job's reference SQL."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from statlas.jobs.sql import expected_sql

INPUT_TABLES = (
    "raw_indicators",
    "raw_surveys",
    "indicator_catalog",
    "indicator_revisions",
    "indicator_csv_lines",
    "survey_csv_lines",
)


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        return connection.sql(expected_sql(query_name)).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot reorder rows with different keys."""
    exact = tuple(repr(value) for value in row if not isinstance(value, float))
    rounded = tuple(
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    )
    return exact, rounded


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    *,
    ordered: bool = False,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, within floating-point tolerance."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected_rows = list(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _comparable_rows(table: pa.Table) -> list[tuple]:
    """Collect rows, parsing numeric min and max values in summaries because engines format numbers differently."""
    rows = collect_rows(table)
    if table.column_names[:4] != ["column_name", "column_type", "min", "max"]:
        return rows
    return [
        (
            name,
            dtype,
            *(
                text if dtype == "string" or text is None else float(text)
                for text in (low, high)
            ),
            *rest,
        )
        for name, dtype, low, high, *rest in rows
    ]


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that a job's result has the same columns, types and rows as the named reference query."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query_name)
    assert _column_types(actual) == _column_types(expected)
    assert_rows(_comparable_rows(actual), _comparable_rows(expected))


def final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_csv_records(directory: Path) -> list[list[str]]:
    """Read a directory's CSV part files in name order with Python's `csv` module, skipping headers."""
    records = []
    for path in sorted(directory.glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    return records


def file_modification_times(directory: Path) -> dict[Path, int]:
    """Map each data file under `directory` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}

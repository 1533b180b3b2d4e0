"""Scalar expressions that return null instead of raising on invalid values."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from statlas.functions.names import column, quoted

MICROS_PER_DAY = 86_400_000_000


def truncate(value: Column, integer_type: str) -> Column:
    """Truncate toward zero. Return null if the value is missing or overflows `integer_type`."""
    double_value = value.try_cast("double")
    # Without this check, the cast would saturate 2^63 to the maximum bigint, 2^63 - 1.
    return F.when(double_value < 2.0**63, double_value.try_cast(integer_type))


def first_number(text: Column) -> Column:
    """Extract the first sequence of digits as an int (10 for `decile10`), or null if there are no digits."""
    return F.regexp_extract(text, "[0-9]+", 0).try_cast("int")


def map_codes(code: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up a code in `mapping`. Return null for unknown or null codes."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), code
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def clamp(
    value: Column, min_value: Column | float, max_value: Column | float
) -> Column:
    """Clamp a value to a range, preserving nulls."""
    return (
        F.when(value < min_value, min_value)
        .when(value > max_value, max_value)
        .otherwise(value)
    )


def sum_columns(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, map(column, columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true, treating null as false."""
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all of the columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def any_not_null(columns: Iterable[str]) -> Column:
    """Return true if any of the columns is non-null. The columns must have the same type."""
    return F.expr(f"coalesce({', '.join(map(quoted, columns))}) IS NOT NULL")


def evaluate_once(value: Column) -> Column:
    """Wrap an expression so that downstream filters reference its result instead of re-evaluating it.

    Predicate pushdown moves a filter below a projection by inlining the projected expressions into it.
    Spark does not do this across a generator, so the value is exploded from a single-element array.
    """
    return F.explode(F.array(value))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))

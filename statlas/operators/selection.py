"""Select rows by sort order: the first or last row per key, or the top k."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_row")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` with nulls first. The remaining columns break ties.

    Uses an aggregation instead of a window, so each task shuffles at most one row per key.
    """
    return _select_row_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the last row per key, sorted by `order_by`. See `first_per_key`."""
    return _select_row_per_key(df, keys, order_by, F.max)


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last, the convention for all reports."""
    return [F.asc_nulls_last(name) for name in columns]


def top_k(
    df: DataFrame, by: str, k: int, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows in descending order of `by`. Each task keeps only its local top `k`."""
    return df.orderBy(F.desc_nulls_last(by), *asc_nulls_last(*tie_breakers)).limit(k)

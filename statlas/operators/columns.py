"""Helpers for validating, dropping, reordering and cleaning columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from statlas.errors import MissingColumnError
from statlas.functions.names import quoted

_NULL_IF_BLANK = {
    "string": "if({0} != '', {0}, NULL)",
    "double": "nanvl({0}, NULL)",
    "float": "nanvl({0}, NULL)",
}


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnError` listing the missing columns."""
    existing = set(df.columns)
    if missing := [name for name in names if name not in existing]:
        raise MissingColumnError(f"{table_name} has no column {', '.join(missing)}")
    return df


def drop_columns(
    df: DataFrame, names: Sequence[str], table_name: str = "the table"
) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raise an error if a column does not exist."""
    return require_columns(df, names, table_name).drop(*names)


def move_to_front(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    remaining = [
        name for name in require_columns(df, names).columns if name not in names
    ]
    return df.selectExpr(*map(quoted, [*names, *remaining]))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Normalise NaN and empty strings to null, so missing values have a single representation downstream."""
    return df.selectExpr(
        *(
            f"{_NULL_IF_BLANK.get(dtype, '{0}').format(quoted(name))} AS {quoted(name)}"
            for name, dtype in df.dtypes
        )
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)

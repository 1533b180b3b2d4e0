"""Pivot and unpivot DataFrames between long and wide formats."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlas.functions.names import quoted
from statlas.functions.values import all_not_null


def double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles. `columns` may be empty."""
    elements_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)
    return F.expr(f"CAST(array({elements_sql}) AS ARRAY<DOUBLE>)")


def unpivot_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    labels: Mapping[str, str | int],
    label_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot to one row per input row and column in `labels`, keeping nulls. Requires no shuffle.

    `labels` maps each column to its output label. Unlike with `DataFrame.unpivot`, labels can be
    numeric and the value columns need not share a type.
    """
    long_df = df.select(
        *id_columns,
        F.posexplode(double_array(list(labels))).alias("_position", value_column),
    )
    label = F.get(F.lit(list(labels.values())), F.col("_position"))
    return long_df.select(*id_columns, label.alias(label_column), value_column)


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    label_expr: Column,
    value_column: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key with a mean column per label. `columns` maps labels to output column names.

    `label_expr` may combine several columns. Rows with a null key, a null value or an unlisted label are ignored,
    so keys with no values are omitted. Conditional aggregation takes one shuffle, whereas `pivot` would take two.
    """
    label = F.col("_label")
    filtered_df = df.withColumn("_label", label_expr).filter(
        label.isin(*columns) & all_not_null([*keys, value_column])
    )
    means = (
        F.avg(F.when(label == category, F.col(value_column))).alias(name)
        for category, name in columns.items()
    )
    return filtered_df.groupBy(*keys).agg(*means)

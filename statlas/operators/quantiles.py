"""Exact quantiles for groups of any size.

Spark's exact `percentile` buffers a group's values in a single task, so it is applied directly only to groups
known to be small. Larger groups are compressed first: values are counted in logarithmic bins, and each bin
that contains no target rank is replaced by one point with the bin's total weight. This preserves the requested
quantiles and shuffles only bin totals. Compression repeats with finer bins until the groups are small enough.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlas.functions.names import quoted
from statlas.functions.statistics import array_mean, sorted_median
from statlas.functions.values import any_of
from statlas.operators.joins import join_dimension
from statlas.operators.ordering import has_large_group
from statlas.operators.reshape import unpivot_columns
from statlas.sources.workspace import checkpoint, materialize

MAX_QUANTILE_ROWS = 50_000
MAX_IN_MEMORY_VALUES = 500_000

# Bins per doubling of the value in each pass. A bin in the last pass spans fewer than 2^19 distinct doubles,
# so three passes bound the group size for any distribution.
_BINS_PER_DOUBLING = (2**6, 2**20, 2**34)
# Adding this to log2 of any positive double gives a positive number.
_EXPONENT_BIAS = 1075


def _bin_index(value: Column, bins_per_doubling: int) -> Column:
    """Return a logarithmic bin index that is monotonically non-decreasing in `value`."""
    magnitude = F.rint((F.log2(F.abs(value)) + _EXPONENT_BIAS) * bins_per_doubling)
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * magnitude)


def _with_cumulative_weight(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each point's exclusive and inclusive cumulative weights and its group's total weight."""
    window = Window.partitionBy(*keys).orderBy("_value")
    cumulative_weight = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_weight = F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return points_df.withColumns(
        {
            "_below": cumulative_weight - F.col("_weight"),
            "_through": cumulative_weight,
            "_total": total_weight,
        }
    )


def _merge_non_quantile_bins(
    points_df: DataFrame,
    keys: Sequence[str],
    levels: Iterable[float],
    bins_per_doubling: int,
) -> DataFrame:
    binned_df = points_df.withColumn(
        "_bin", _bin_index(F.col("_value"), bins_per_doubling)
    )
    bins_df = binned_df.groupBy(*keys, "_bin").agg(
        F.min("_value").alias("_value"),
        F.max("_value").alias("_highest"),
        F.sum("_weight").alias("_weight"),
    )
    total_weight = F.col("_total").cast("double")
    # Allow two ranks for the neighbours of an interpolated position, plus rounding error on large totals.
    tolerance = 2 + total_weight * 1e-12
    contains_target_rank = any_of(
        (level * total_weight).between(
            F.col("_below") - tolerance, F.col("_through") + tolerance
        )
        for level in levels
    )
    needs_refinement = contains_target_rank & (F.col("_value") < F.col("_highest"))
    bins_df = checkpoint(
        _with_cumulative_weight(bins_df, keys).withColumn("_open", needs_refinement)
    )
    target_bins_df = materialize(bins_df.filter("_open").select(*keys, "_bin"))
    target_points_df = join_dimension(
        binned_df, target_bins_df, [*keys, "_bin"], "left_semi", match_nulls=True
    )
    return target_points_df.select(*points_df.columns).unionByName(
        bins_df.filter("NOT _open").select(*points_df.columns)
    )


def _compress_points(
    points_df: DataFrame, keys: Sequence[str], levels: Sequence[float], max_rows: int
) -> DataFrame:
    """Reduce each group to a small set of distinct weighted points, preserving the quantiles at `levels`."""
    for bins_per_doubling in _BINS_PER_DOUBLING:
        merged_df = _merge_non_quantile_bins(points_df, keys, levels, bins_per_doubling)
        points_df = checkpoint(
            merged_df.groupBy(*keys, "_value").agg(F.sum("_weight").alias("_weight"))
        )
        if not has_large_group(points_df, keys, max_rows):
            break
    return points_df


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    value_column: str,
    quantiles: Mapping[str, float],
    *,
    frequency: str | None = None,
    max_group_rows: int = MAX_QUANTILE_ROWS,
) -> DataFrame:
    """Compute `df.groupBy(keys).agg(aggregates)` plus exact, linearly interpolated quantiles of `value_column`.

    `quantiles` maps output column names to levels from 0 to 1. `frequency` names a column of frequency
    weights. Null values are ignored. `df` is scanned more than once, so it should be cheap to read.
    """
    levels = list(quantiles.values())
    weight = F.col(frequency) if frequency else F.lit(1)
    weighted_df = df.withColumns(
        {"_value": F.col(value_column).cast("double"), "_weight": weight.cast("bigint")}
    )
    quantiles_expr = F.percentile("_value", levels, F.col("_weight")).alias(
        "_quantiles"
    )
    points_df = weighted_df.filter(F.col("_value").isNotNull()).select(
        *keys, "_value", "_weight"
    )
    if has_large_group(points_df, keys, max_group_rows):
        quantiles_df = (
            _compress_points(points_df, keys, levels, max_group_rows)
            .groupBy(*keys)
            .agg(quantiles_expr)
        )
        result_df = join_dimension(
            df.groupBy(*keys).agg(*aggregates), quantiles_df, keys, match_nulls=True
        )
    else:
        result_df = weighted_df.groupBy(*keys).agg(*aggregates, quantiles_expr)
    quantile_columns = {
        name: F.get("_quantiles", index) for index, name in enumerate(quantiles)
    }
    return result_df.withColumns(quantile_columns).drop("_quantiles")


def summarize_columns(
    df: DataFrame,
    keys: Sequence[str],
    labels: Mapping[str, str | int],
    label_column: str,
    *,
    max_group_rows: int = MAX_QUANTILE_ROWS,
) -> DataFrame:
    """Return count, mean, min, max and exact median, with one row per group and column that has non-null values.

    `labels` maps each column to its output label. If all groups are small, each column is collected into
    an array, which avoids unpivoting the rows and sorting the long-format result.
    """
    if not labels or has_large_group(
        df, keys, min(max_group_rows, MAX_IN_MEMORY_VALUES // len(labels))
    ):
        long_df = unpivot_columns(df, keys, labels, label_column, "value").filter(
            "value IS NOT NULL"
        )
        aggregates = [
            F.expr(f"{name}(value) AS {name}")
            for name in ("count", "mean", "min", "max")
        ]
        return aggregate_with_quantiles(
            long_df,
            [*keys, label_column],
            aggregates,
            "value",
            {"median": 0.5},
            max_group_rows=max_group_rows,
        )
    arrays_sql = ", ".join(
        f"sort_array(collect_list(double({quoted(name)})))" for name in labels
    )
    arrays_df = df.groupBy(*keys).agg(F.expr(f"array({arrays_sql})").alias("columns"))
    values = F.col("values")
    return (
        arrays_df.selectExpr(*keys, "posexplode_outer(columns) AS (index, values)")
        .filter(F.size(values) > 0)
        .select(
            *keys,
            F.get(F.lit(list(labels.values())), "index").alias(label_column),
            F.size(values).cast("bigint").alias("count"),
            array_mean(values).alias("mean"),
            F.array_min(values).alias("min"),
            F.array_max(values).alias("max"),
            sorted_median(values).alias("median"),
        )
    )


def weighted_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    percents: Sequence[int],
    *,
    max_group_rows: int = MAX_QUANTILE_ROWS,
) -> DataFrame:
    """For each group and `percent`, return the smallest value whose cumulative weight reaches that percentage.

    Weights must be positive integers. They are summed as decimals so that comparisons are exact.
    """
    points_df = df.filter(F.col(value_column).isNotNull()).select(
        *keys,
        F.col(value_column).alias("_value"),
        F.col(weight_column).cast("decimal(38, 0)").alias("_weight"),
    )
    if has_large_group(points_df, keys, max_group_rows):
        points_df = _compress_points(
            points_df, keys, [percent / 100 for percent in percents], max_group_rows
        )
    candidates_df = _with_cumulative_weight(points_df, keys).withColumn(
        "percent", F.explode(F.lit(list(percents)))
    )
    target = F.col("_total") * F.col("percent")
    reaches_target = (F.col("_below") * 100 < target) & (
        target <= F.col("_through") * 100
    )
    return candidates_df.filter(reaches_target).select(
        *keys, "percent", F.col("_value").alias(value_column)
    )

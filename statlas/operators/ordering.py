"""Skew-tolerant row numbers, lag/lead and ranks.

A window function processes each group in a single task, so these operators check group sizes first and use
windows only for small groups. Large groups are range-partitioned by a global sort, and the same results
are derived from each row's global row number.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlas.operators.joins import join_dimension
from statlas.operators.small_tables import create_local_df
from statlas.sources.workspace import checkpoint, materialize

MAX_WINDOW_ROWS = 250_000

# `monotonically_increasing_id` stores the row counter in this many low bits and the partition ID above them.
_ROW_BITS = 33

Transform = Callable[[DataFrame], DataFrame]


def _find_large_groups(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > max_rows)
        .drop("_rows")
    )


def has_large_group(df: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    """Return whether any group has more than `max_rows` rows."""
    return not _find_large_groups(df, keys, max_rows).isEmpty()


def _apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    transform_small: Transform,
    transform_large: Transform,
) -> DataFrame:
    """Apply `transform_small` to groups of at most `max_rows` rows and `transform_large` to the rest."""
    checkpointed_df = checkpoint(df)
    if not has_large_group(checkpointed_df, keys, max_rows):
        return transform_small(checkpointed_df)
    hot_keys_df = materialize(_find_large_groups(checkpointed_df, keys, max_rows))
    small_groups_df, large_groups_df = (
        join_dimension(checkpointed_df, hot_keys_df, keys, how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    return transform_small(small_groups_df).unionByName(
        transform_large(large_groups_df)
    )


def with_global_row_number(
    sorted_df: DataFrame, output_column: str = "place"
) -> DataFrame:
    """Add a 1-based global row number to a sorted DataFrame, preserving its order and partitioning.

    Each partition numbers its own rows, offset by the total size of the preceding partitions. The rows are
    checkpointed first so that recomputing the sort cannot change the partition boundaries. Only one row per
    partition is collected and broadcast.
    """
    row_id = F.col("_row_id")
    indexed_df = checkpoint(
        sorted_df.withColumn("_row_id", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_partition", F.shiftright(row_id, _ROW_BITS))
    partition_sizes = sorted(indexed_df.groupBy("_partition").count().collect())
    partition_starts = accumulate((size for _, size in partition_sizes), initial=1)
    offsets = [
        (partition, start - (partition << _ROW_BITS))
        for (partition, _), start in zip(partition_sizes, partition_starts)
    ]
    offsets_df = create_local_df(
        sorted_df.sparkSession, offsets, "_partition bigint, _shift bigint"
    )
    numbered_df = indexed_df.join(F.broadcast(offsets_df), "_partition").withColumn(
        output_column, row_id + F.col("_shift")
    )
    return numbered_df.drop("_partition", "_row_id", "_shift")


def _with_group_start_and_size(
    numbered_df: DataFrame, keys: Sequence[str], start: str, size: str
) -> DataFrame:
    group_stats_df = numbered_df.groupBy(*keys).agg(
        F.min("_place").alias(start), F.count("*").alias(size)
    )
    return join_dimension(numbered_df, group_stats_df, keys, match_nulls=True)


def with_offset_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    offset: int,
    columns: Mapping[str, str],
    *,
    number: str | None = None,
    max_group_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add columns from the row at the given `offset` within each group: -1 is `lag` and 1 is `lead`.

    `columns` maps source columns to output names. `number`, if given, names an output column for the
    1-based row number within the group. Null keys form their own group.
    """

    def offset_with_window(groups_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        groups_df = groups_df.withColumns(
            {
                name: F.lead(source, offset).over(window)
                for source, name in columns.items()
            }
        )
        return (
            groups_df.withColumn(number, F.row_number().over(window).cast("bigint"))
            if number
            else groups_df
        )

    def offset_with_global_sort(groups_df: DataFrame) -> DataFrame:
        groups_df = with_global_row_number(
            groups_df.orderBy(*keys, *order_by), "_place"
        )
        row_number = F.col("_place")
        offset_columns = (F.col(source).alias(name) for source, name in columns.items())
        shifted_df = groups_df.select(
            *keys, (row_number - offset).alias("_place"), *offset_columns
        )
        if number:
            groups_df = _with_group_start_and_size(
                groups_df, keys, "_start", "_size"
            ).withColumn(number, row_number - F.col("_start") + 1)
        return join_dimension(
            groups_df, shifted_df, [*keys, "_place"], match_nulls=True
        ).drop("_place", "_start", "_size")

    return _apply_by_group_size(
        df, keys, max_group_rows, offset_with_window, offset_with_global_sort
    )


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    id_columns: Sequence[str],
    *,
    rank: str,
    size: str,
    max_group_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add each row's rank within its group, by descending `value_column`, and the group size.

    Ties share a rank and leave a gap, as in SQL `RANK`. `id_columns` uniquely identify rows within a group,
    which lets the sort spread a long run of tied values across partitions.
    """

    def rank_with_window(groups_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(F.desc(value_column))
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return groups_df.withColumns(
            {
                rank: F.rank().over(window).cast("bigint"),
                size: F.count("*").over(unbounded_window),
            }
        )

    def rank_with_global_sort(groups_df: DataFrame) -> DataFrame:
        groups_df = with_global_row_number(
            groups_df.orderBy(*keys, F.desc(value_column), *id_columns), "_place"
        )
        value_counts_df = groups_df.groupBy(*keys, value_column).agg(
            F.min("_place").alias("_tie_start"), F.count("*").alias("_tied")
        )
        ties_df = value_counts_df.filter(F.col("_tied") > 1)
        groups_df = join_dimension(
            _with_group_start_and_size(groups_df, keys, "_start", size),
            ties_df,
            [*keys, value_column],
            match_nulls=True,
        )
        rank_expr = F.coalesce("_tie_start", "_place") - F.col("_start") + 1
        return groups_df.select(*df.columns, rank_expr.alias(rank), size)

    return _apply_by_group_size(
        df, keys, max_group_rows, rank_with_window, rank_with_global_sort
    )

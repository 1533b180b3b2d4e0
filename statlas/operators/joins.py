"""Join operators that handle skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from statlas.functions.names import column, quoted
from statlas.functions.values import all_not_null
from statlas.operators.columns import require_columns, union_all


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a fact table with skewed keys to a dimension that has one row per key.

    There is no broadcast hint, because dimensions grow with the data. Spark broadcasts the dimension when
    its size is below the threshold; otherwise, adaptive query execution splits skewed partitions across
    tasks. That optimisation is skipped when the join shares its shuffle with an upstream or downstream
    aggregation, which is common here. A null-safe join uses different partitioning expressions, so it never
    shares a shuffle. Unless `match_nulls` is set, null keys are filtered from the dimension and match nothing.
    """
    if not match_nulls:
        dimension = dimension.filter(all_not_null(keys))
    aliases = {key: f"_dimension_{key}" for key in keys}
    join_condition = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    return facts.join(dimension.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose join key exists in `other`, deduplicating its keys before any shuffle."""
    return join_dimension(df, other.select(*keys).distinct(), keys, "left_semi")


def _single_non_null_value(field: StructField) -> Column:
    """Aggregate a column with at most one non-null value per group. `max` needs half the memory of `first`."""
    name = quoted(field.name)
    agg_sql = (
        f"max({name})"
        if isinstance(field.dataType, NumericType)
        else f"first({name}, true)"
    )
    return F.expr(f"{agg_sql} AS {name}")


def merge_outer(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer merge of tables that each have one row per key.

    Conflicting column names are suffixed with an underscore and the table's tag. Chained outer joins would
    shuffle the growing result once per table, so the tables are unioned and merged in a single aggregation.
    Duplicate keys within a table fail the query instead of silently dropping rows.
    """
    value_columns: list[str] = []
    tagged_tables = []
    for index, (tag, table) in enumerate(tables.items()):
        require_columns(table, keys, tag)
        renamed = table.withColumnsRenamed(
            {name: f"{name}_{tag}" for name in table.columns if name in value_columns}
        )
        value_columns += [name for name in renamed.columns if name not in keys]
        tagged_tables.append(
            renamed.withColumn("_table_bit", F.lit(1 << index).cast("bigint"))
        )
    if len(set(value_columns)) < len(value_columns):
        raise ValueError(f"column names still clash after tagging: {value_columns}")

    unioned = union_all(tagged_tables)
    # Repartition first: each map task reads one table, so partial aggregation would buffer full-width rows and merge none.
    merged = (
        (unioned.repartition(*keys) if keys else unioned)
        .groupBy(*keys)
        .agg(
            (F.count("*") == F.bit_count(F.bit_or("_table_bit"))).alias("_keys_unique"),
            *(_single_non_null_value(unioned.schema[name]) for name in value_columns),
        )
    )
    uniqueness_check = F.assert_true(
        "_keys_unique", f"a table to merge repeats a key ({', '.join(keys)})"
    )
    return merged.filter(uniqueness_check.isNull()).drop("_keys_unique")


def carry_forward(
    df: DataFrame, keys: Sequence[str], period: str, max_age: int, as_of: str
) -> DataFrame:
    """Forward-fill each row for up to `max_age` whole periods, stopping before the next row for its key.

    `df` has one row per key and period, such as a year. The result has one row per key and `as_of` period,
    which turns an as-of join into an equi-join with `join_dimension` and avoids a range join.
    """
    start = F.col(period)
    next_start = F.lead(start).over(Window.partitionBy(*keys).orderBy(start))
    intervals = df.withColumn("_last_period", F.least(start + max_age, next_start - 1))
    return intervals.withColumn(
        as_of, F.explode(F.sequence(start, "_last_period"))
    ).drop("_last_period")

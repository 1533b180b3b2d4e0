"""Table profiling and audit statistics, with one result row per column."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField

from statlas.functions.names import quoted
from statlas.operators.columns import union_all
from statlas.operators.quantiles import aggregate_with_quantiles
from statlas.operators.small_tables import local_copy_if_small
from statlas.sources.workspace import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
PROFILE_COLUMNS = (
    "column_name",
    "column_type",
    "row_count",
    "null_count",
    "distinct_count",
    "min_text",
    "max_text",
    "min_number",
    "max_number",
    "avg",
    "std",
    *QUARTILES,
)
AUDIT_SCHEMA = (
    "table_name string, column_name string, ordinal int, column_type string, row_count bigint, filled_count bigint, "
    "total double"
)

# 2^12 HyperLogLog registers give a 1.6% standard error; the quantile accuracy limits rank error to 0.1%.
SKETCH_LOG_REGISTERS = 12
QUANTILE_ACCURACY = 1000

StatisticsBuilder = Callable[[StructField], dict[str, str]]


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _struct_sql(field_exprs: Mapping[str, str]) -> str:
    return (
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in field_exprs.items())})"
    )


def _aggregate_column_stats(
    df: DataFrame, build_stat_exprs: StatisticsBuilder, keys: Sequence[str] = ()
) -> DataFrame:
    """Evaluate each column's SQL aggregates in a single pass and return them as one row per group and column."""
    fields = [field for field in df.schema.fields if field.name not in keys]
    stats_array = F.expr(
        f"array({', '.join(_struct_sql(build_stat_exprs(field)) for field in fields)})"
    )
    stats_df = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), stats_array.alias("_columns")
    )
    position = F.col("_position")
    return stats_df.select(
        *keys, "row_count", F.posexplode_outer("_columns").alias("_position", "_column")
    ).select(
        *keys,
        F.get(F.lit([field.name for field in fields]), position).alias("column_name"),
        (position + 1).alias("ordinal"),
        F.get(
            F.lit([field.dataType.simpleString() for field in fields]), position
        ).alias("column_type"),
        "row_count",
        "_column.*",
    )


def _control_total_exprs(field: StructField) -> dict[str, str]:
    name = quoted(field.name)
    total_sql = f"sum(double({name}))" if _is_numeric(field) else "double(NULL)"
    return {"filled_count": f"count({name})", "total": total_sql}


def _basic_stat_exprs(field: StructField) -> dict[str, str]:
    name = quoted(field.name)
    text_aggs = {"min_text": "min", "max_text": "max"}
    numeric_aggs = {
        "min_number": "min",
        "max_number": "max",
        "avg": "avg",
        "std": "stddev_samp",
    }
    is_numeric = _is_numeric(field)
    return {
        "null_count": f"count(*) - count({name})",
        **{
            key: "string(NULL)" if is_numeric else f"string({agg}({name}))"
            for key, agg in text_aggs.items()
        },
        **{
            key: f"{agg}(double({name}))" if is_numeric else "double(NULL)"
            for key, agg in numeric_aggs.items()
        },
    }


def _make_statistics_builder(
    distinct_count_template: str, quartiles_template: str
) -> StatisticsBuilder:
    """Return a builder for the basic statistics plus a distinct count and quartiles.

    Both SQL templates are formatted with the column `name` and the quartile `levels`.
    """

    def build_stat_exprs(field: StructField) -> dict[str, str]:
        template_args = {
            "name": quoted(field.name),
            "levels": f"array({', '.join(map(str, QUARTILES.values()))})",
        }
        return {
            **_basic_stat_exprs(field),
            "distinct_count": distinct_count_template.format(**template_args),
            "quartiles": (
                quartiles_template.format(**template_args)
                if _is_numeric(field)
                else "CAST(NULL AS ARRAY<DOUBLE>)"
            ),
        }

    return build_stat_exprs


_APPROX_STATISTICS = _make_statistics_builder(
    f"hll_sketch_estimate(hll_sketch_agg(nvl2({{name}}, xxhash64({{name}}), NULL), {SKETCH_LOG_REGISTERS}))",
    f"percentile_approx(double({{name}}), {{levels}}, {QUANTILE_ACCURACY})",
)
# Hashing treats 0.0 and -0.0 as one distinct value, and likewise all NaNs.
_IN_MEMORY_STATISTICS = _make_statistics_builder(
    "bigint(size(collect_set(nvl2({name}, xxhash64({name}), NULL))))",
    "percentile(double({name}), {levels})",
)


def _value_struct_sql(ordinal: int, field: StructField) -> str:
    """Build SQL for a struct holding a column's ordinal and value.

    The value is stored as a double for quartiles and, where that could be lossy, as text for distinct counts.
    """
    name = quoted(field.name)
    number_sql = f"double({name})" if _is_numeric(field) else "double(NULL)"
    text_sql = (
        "string(NULL)" if isinstance(field.dataType, DoubleType) else f"string({name})"
    )
    return _struct_sql(
        {"ordinal": str(ordinal), "number": number_sql, "text": text_sql}
    )


def _exact_distribution(df: DataFrame) -> DataFrame:
    """Compute exact distinct counts and quartiles for all columns from a single frequency table."""
    structs_sql = ", ".join(
        _value_struct_sql(ordinal, field)
        for ordinal, field in enumerate(df.schema.fields, 1)
    )
    values_df = df.selectExpr(f"inline(array({structs_sql}))").filter(
        "number IS NOT NULL OR text IS NOT NULL"
    )
    frequencies_df = checkpoint(values_df.groupBy("ordinal", "number", "text").count())
    aggregates = [F.count("*").alias("distinct_count")]
    return aggregate_with_quantiles(
        frequencies_df, ["ordinal"], aggregates, "number", QUARTILES, frequency="count"
    )


def profile_columns(df: DataFrame, *, exact: bool = False) -> DataFrame:
    """Return counts, min, max, mean, sample stddev, distinct count and quartiles per column, in schema order.

    By default, distinct counts and quartiles are approximated with fixed-size sketches in a single scan.
    With `exact` they are computed exactly, which costs a second scan and a shuffle of the distinct values
    unless the table is small enough for a single in-memory aggregation.
    """
    local_df = local_copy_if_small(df) if exact else None
    if exact and local_df is None:
        # The distribution has at most one row per column, so it is safe to broadcast.
        profile_df = _aggregate_column_stats(df, _basic_stat_exprs).join(
            F.broadcast(_exact_distribution(df)), "ordinal", "left"
        )
        profile_df = profile_df.fillna({"distinct_count": 0})
    else:
        quartiles = {
            name: F.get("quartiles", index) for index, name in enumerate(QUARTILES)
        }
        profile_df = (
            _aggregate_column_stats(local_df, _IN_MEMORY_STATISTICS)
            if exact
            else _aggregate_column_stats(df, _APPROX_STATISTICS)
        ).withColumns(quartiles)
    return profile_df.orderBy("ordinal").select(*PROFILE_COLUMNS)


def summarize(df: DataFrame, *, exact: bool = False) -> DataFrame:
    """Return `profile_columns` in a compact display format, with min and max as text and nulls as a percentage."""

    def format_min_max(stat_name: str) -> Column:
        numeric_value = F.col(f"{stat_name}_number")
        integer_value = F.when(
            F.col("column_type").isin("int", "bigint"), numeric_value.try_cast("bigint")
        )
        return F.coalesce(
            f"{stat_name}_text",
            integer_value.cast("string"),
            numeric_value.cast("string"),
        ).alias(stat_name)

    null_percentage = F.try_divide(
        F.col("null_count").cast("decimal(20, 0)") * 100, F.col("row_count")
    )
    return profile_columns(df, exact=exact).select(
        "column_name",
        "column_type",
        format_min_max("min"),
        format_min_max("max"),
        F.col("distinct_count").alias("approx_unique"),
        "avg",
        "std",
        *QUARTILES,
        F.col("row_count").alias("count"),
        F.round(null_percentage, 2).cast("double").alias("null_percentage"),
    )


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return control totals per table and column: ordinal, type, row count, non-null count and numeric sum."""
    return union_all(
        _aggregate_column_stats(df, _control_total_exprs).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def audit_groups(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return control totals per table, group and numeric column: row count, non-null count and sum."""

    def audit_table(name: str, df: DataFrame) -> DataFrame:
        numeric_df = df.selectExpr(
            *keys, *(quoted(field.name) for field in df.schema if _is_numeric(field))
        )
        return _aggregate_column_stats(numeric_df, _control_total_exprs, keys).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(audit_table(name, df) for name, df in tables.items()).drop(
        "ordinal", "column_type"
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and column count of each table."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )

"""The country-year panel: one row per surveyed country and year, with a column per measure.

`from_extract` builds the panel directly, with two shuffles of wide-format series. `from_topics` builds the same
rows from topic tables that were stored or delivered separately.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from statlas.catalog import Catalog
from statlas.errors import MissingInputError
from statlas.functions.names import make_unique_column_names, quoted, text_literal
from statlas.operators.columns import move_to_front, require_columns
from statlas.operators.joins import merge_outer
from statlas.operators.reshape import double_array
from statlas.operators.small_tables import collect_bounded
from statlas.plans import indicators, topics
from statlas.plans.geography import join_geography
from statlas.schema import GEOGRAPHY_COLUMNS, PANEL_KEY

_OTHER_SERIES = ""


def from_extract(
    extract: DataFrame, catalog: Catalog, geography: DataFrame
) -> DataFrame:
    """Build the panel of catalog measures, with one row per surveyed country and year that has a value in `extract`.

    Series outside the catalog produce rows but no columns, so an analysis of a few measures sees the same rows as
    the full panel. These series are collapsed into one placeholder code to reduce shuffle volume.
    """
    code = F.col("indicator_code")
    recoded = extract.withColumn(
        "indicator_code",
        F.when(code.isin(catalog.codes), code).otherwise(_OTHER_SERIES),
    )
    by_country = _collect_series_by_country(
        indicators.to_series(recoded), catalog.codes
    )
    # With one row per country on both sides, this join has no hot key and reuses the aggregate's shuffle.
    with_geography = by_country.join(geography, "country_code")
    return _explode_years(
        with_geography,
        ["country_code", *GEOGRAPHY_COLUMNS],
        catalog.codes,
        catalog.measures,
    )


def year_counts(extract: DataFrame, geography: DataFrame) -> DataFrame:
    """Return each panel country's geography and row `count` without building the panel."""
    has_value = [f"int(count({name}) > 0)" for name in indicators.year_columns(extract)]
    counts = extract.groupBy("country_code").agg(
        F.expr(" + ".join(["0L", *has_value])).alias("count")
    )
    return counts.filter("count > 0").join(geography, "country_code")


def pivot_all_indicators(extract: DataFrame) -> DataFrame:
    """Pivot the extract to one row per country and year, with a column of means for each indicator code.

    Columns are sorted by code, named by `make_unique_column_names`, and store the original code as a comment.
    Raises an error if the number of codes exceeds `spark.sql.pivotMaxValues`.
    """
    max_columns = int(extract.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    code_rows = collect_bounded(
        extract.select("indicator_code").dropna().distinct(),
        max_columns,
        "indicator codes",
    )
    codes = sorted(code for (code,) in code_rows)
    columns = make_unique_column_names(codes, reserved=PANEL_KEY)
    by_country = _collect_series_by_country(indicators.to_series(extract), codes)
    pivoted = _explode_years(by_country, ["country_code"], codes, columns.values())
    measure_fields = (
        StructField(name, DoubleType(), metadata={"comment": code})
        for code, name in columns.items()
    )
    return pivoted.to(
        StructType([*(pivoted.schema[name] for name in PANEL_KEY), *measure_fields])
    )


def _collect_series_by_country(series: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Collect each country's series (one per indicator) into a `_values` array indexed by code, then year.

    Series are sorted by their code's position in `codes`, and gaps between them are padded with nulls.
    A map lookup would instead scan all of a country's series once per code.

    `_years` is aligned with the yearly values and is null where the country has no data. Filtering out empty years
    later, with a predicate on all measures, would make Spark infer a constraint for every subset of them.
    """
    years = indicators.year_columns(series)
    codes_sql = f"CAST(array({', '.join(map(text_literal, codes))}) AS ARRAY<STRING>)"
    years_sql = f"CAST(array({', '.join(map(str, years.values()))}) AS ARRAY<INT>)"
    code_position = F.expr(f"int(array_position({codes_sql}, indicator_code))")
    entry = F.struct(
        code_position.alias("place"), double_array(list(years)).alias("yearly")
    )
    # Repartition before collect_list, since partial aggregation would not reduce the shuffle size.
    grouped = (
        series.select("country_code", entry.alias("entry"))
        .repartition("country_code")
        .groupBy("country_code")
    )
    padding = "array_repeat(CAST(NULL AS ARRAY<DOUBLE>), entry.place - if(i = 0, 0, shown[i - 1].place) - 1)"
    has_value = "exists(series, entry -> entry.yearly[i] IS NOT NULL)"
    return (
        grouped.agg(F.collect_list("entry").alias("series"))
        .selectExpr(
            "*", "sort_array(filter(series, entry -> entry.place > 0)) AS shown"
        )
        .selectExpr(
            "country_code",
            f"flatten(transform(shown, (entry, i) -> concat({padding}, array(entry.yearly)))) AS _values",
            f"transform({years_sql}, (year, i) -> if({has_value}, year, NULL)) AS _years",
        )
    )


def _explode_years(
    by_country: DataFrame,
    id_columns: Sequence[str],
    codes: Sequence[str],
    measures: Iterable[str],
) -> DataFrame:
    exploded = by_country.selectExpr(
        "*", "posexplode_outer(_years) AS (_position, year)"
    ).filter("year IS NOT NULL")
    indexes = map(codes.index, codes)
    exprs = (
        f"get(get(_values, {index}), _position) AS {quoted(name)}"
        for index, name in zip(indexes, measures)
    )
    return exploded.selectExpr("year", *id_columns, *exprs)


def merge_topics(
    tables: Mapping[str, DataFrame], names: Sequence[str] = topics.WIDE_TOPICS
) -> DataFrame:
    """Full outer join the named topic tables on year and country, in the order of `names`."""
    if missing := [name for name in names if name not in tables]:
        raise MissingInputError(f"topic table {', '.join(missing)} was not given")
    tagged = {
        topics.TOPIC_TAGS.get(name, name): require_columns(
            tables[name], PANEL_KEY, name
        )
        for name in names
    }
    return merge_outer(tagged, PANEL_KEY)


def from_topics(
    tables: Mapping[str, DataFrame], catalog: Catalog, geography: DataFrame
) -> DataFrame:
    """Build the panel from all seven topic tables."""
    wide_tables = {
        name: topics.to_wide(table, catalog, name) for name, table in tables.items()
    }
    merged = merge_topics(wide_tables, list(topics.TOPIC_TAGS))
    return move_to_front(
        join_geography(merged, geography), [*PANEL_KEY, *GEOGRAPHY_COLUMNS]
    )

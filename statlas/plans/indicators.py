"""Transformations between the three formats of the indicator data.

* The *extract* has one row per reported series, with a column per year such as `y2015`. It may contain duplicates.
* *Series* have the same year columns but one row per country and indicator, with duplicates averaged.
* *Long* rows hold one year each.

Filters, joins and shuffles run on the first two formats where possible, since they have far fewer rows.
"""

import re
from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlas.catalog import Catalog
from statlas.operators.columns import blank_to_null, require_columns
from statlas.operators.joins import semi_join
from statlas.operators.reshape import unpivot_columns
from statlas.schema import SERIES_KEY, SERIES_LABELS

ALL_YEARS = range(10_000)
_YEAR_COLUMN = re.compile("y[0-9]{4}")


def years_after(year: int) -> range:
    return range(year + 1, ALL_YEARS.stop)


def year_columns(wide_df: DataFrame) -> dict[str, int]:
    """Map each year column name to its year, in ascending order."""
    return {
        name: int(name[1:])
        for name in sorted(wide_df.columns)
        if _YEAR_COLUMN.fullmatch(name)
    }


def filter_by_catalog(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep rows whose indicator code exactly matches a catalog code."""
    return df.filter(F.col("indicator_code").isin(catalog.codes))


def clean(
    raw_indicators: DataFrame,
    catalog: Catalog | None = None,
    years: Container[int] = ALL_YEARS,
) -> DataFrame:
    """Select the label and year columns, converting missing values to null and optionally filtering by catalog.

    Codes are filtered before cleaning so that the predicate can be pushed down to the file scan.
    """
    df = require_columns(raw_indicators, SERIES_LABELS, "raw_indicators")
    if catalog is not None:
        df = filter_by_catalog(df, catalog)
    year_exprs = [
        f"double({name}) AS {name}"
        for name, year in year_columns(df).items()
        if year in years
    ]
    return blank_to_null(df.selectExpr(*SERIES_LABELS, *year_exprs))


def filter_surveyed_countries(
    df: DataFrame, surveyed_countries: DataFrame
) -> DataFrame:
    """Keep rows whose country appears in `surveyed_countries`, which may contain duplicate keys."""
    return semi_join(df, surveyed_countries, ["country_code"])


def to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot the year columns into `year` and `value`, keeping null values and all other columns."""
    years = year_columns(wide_df)
    id_columns = [name for name in wide_df.columns if name not in years]
    return unpivot_columns(wide_df, id_columns, years, "year", "value").withColumn(
        "year", F.col("year").cast("int")
    )


def to_observations(wide_df: DataFrame) -> DataFrame:
    """Unpivot with `to_long` and drop rows with a null value."""
    return to_long(wide_df).filter("value IS NOT NULL")


def to_series(extract: DataFrame) -> DataFrame:
    """Average duplicate series per year, dropping rows with a null country or indicator code.

    Partial aggregation runs before the shuffle, so even a heavily duplicated series shuffles only one row per
    task. The result has at most one row per country and indicator.
    """
    means = [F.expr(f"avg({name}) AS {name}") for name in year_columns(extract)]
    valid_rows = extract.filter(
        "country_code IS NOT NULL AND indicator_code IS NOT NULL"
    )
    return (
        valid_rows.groupBy(*SERIES_KEY).agg(*means)
        if means
        else valid_rows.select(*SERIES_KEY).distinct()
    )

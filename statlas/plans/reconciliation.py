"""Source reconciliation: compare a new delivery with the extract, and the extract with the surveys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlas.functions.values import all_not_null, finite_or_null
from statlas.operators.joins import join_dimension
from statlas.plans import indicators
from statlas.plans.timeseries import observed_points
from statlas.schema import OBSERVATION_KEY, SERIES_KEY
from statlas.sources.workspace import materialize

# Differences within this tolerance, relative to max(abs(old value), 1), are treated as rounding error.
CHANGE_TOLERANCE = 1e-9


def find_delivery_changes(extract: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return observations in the long-format `delivery` whose mean value differs from the extract's.

    Infinite values are treated as null. The join is at series level, which avoids unpivoting the extract.
    """
    old, new = F.col("old_value"), F.col("new_value")
    by_key = delivery.filter(all_not_null(OBSERVATION_KEY)).groupBy(*OBSERVATION_KEY)
    new_values = by_key.agg(F.avg(finite_or_null(F.col("value"))).alias("new_value"))
    finite_columns = {
        name: finite_or_null(F.col(name)) for name in indicators.year_columns(extract)
    }
    series = indicators.to_series(extract.withColumns(finite_columns))
    old_values = series.select(
        *SERIES_KEY, F.map_from_entries(observed_points(series)).alias("by_year")
    )

    change_type = (
        F.when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "removed")
        .when(
            F.abs(new - old) > CHANGE_TOLERANCE * F.greatest(F.abs(old), F.lit(1.0)),
            "changed",
        )
    )
    joined = join_dimension(new_values, old_values, SERIES_KEY).withColumn(
        "old_value", F.col("by_year")[F.col("year")]
    )
    return joined.select(
        *OBSERVATION_KEY, change_type.alias("change"), old, new
    ).filter("change IS NOT NULL")


def _normalize_text(name: str) -> Column:
    """Trim and lowercase a string column, converting empty results to null."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def suggest_country_matches(extract: DataFrame, surveys: DataFrame) -> DataFrame:
    """Suggest a survey country code for each (code, name) pair in the extract whose code is not in the surveys.

    Matches on the normalized code, falling back to any of a country's normalized names. Candidates are ranked by
    survey row count, with ties broken by the lowest code. They are reduced to one row per join key first, so a
    name shared by many countries does not fan out the join.
    """
    country_columns = ["country_code", "country_name"]
    match_keys = {
        "code": _normalize_text("country_code"),
        "name": _normalize_text("country_name"),
    }
    variants = materialize(
        surveys.filter("country_code IS NOT NULL")
        .groupBy(*country_columns)
        .count()
        .withColumns(match_keys)
    )
    countries = variants.groupBy("country_code").agg(
        (-F.sum("count")).alias("standing")
    )

    unmatched = join_dimension(
        extract.groupBy(*country_columns).count(),
        countries,
        ["country_code"],
        "left_anti",
    ).withColumns(match_keys)
    for key in match_keys:
        best_match = F.struct(
            F.lit(key).alias("basis"),
            F.count("*").alias("candidate_count"),
            F.min(F.struct("standing", "country_code"))["country_code"].alias(
                "matched_code"
            ),
        )
        candidates = join_dimension(
            variants.select(key, "country_code").distinct(), countries, ["country_code"]
        )
        unmatched = join_dimension(
            unmatched, candidates.groupBy(key).agg(best_match.alias(f"by_{key}")), [key]
        )

    with_match = unmatched.withColumn("link", F.coalesce("by_code", "by_name"))
    suggestions = with_match.select(
        *country_columns, F.col("count").alias("series_rows"), "link.*"
    )
    return suggestions.fillna({"basis": "none", "candidate_count": 0})

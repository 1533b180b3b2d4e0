"""The five standard analyses of the panel and the wide survey table, and their combined report."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlas.functions.values import all_not_null, safe_ratio
from statlas.operators.columns import union_all
from statlas.operators.joins import join_dimension
from statlas.operators.ordering import with_offset_columns
from statlas.operators.profiling import summarize
from statlas.operators.quantiles import aggregate_with_quantiles
from statlas.operators.selection import asc_nulls_last, top_k
from statlas.operators.small_tables import FEW_ROWS, create_local_df
from statlas.schema import PANEL_TABLE, SURVEY_KEY, SURVEY_TABLE
from statlas.sources.workspace import checkpoint

TREND_REGION = "Latin America & Caribbean"
TREND_AFTER_YEAR = 2010
SNAPSHOT_YEAR = 2015
RISER_COUNT = 10
LEADER_COUNT = 15


def regional_trend(
    panel: DataFrame, region: str = TREND_REGION, after_year: int = TREND_AFTER_YEAR
) -> DataFrame:
    """Return a region's mean GDP and unemployment for each year after `after_year`, ordered by year."""
    filtered = panel.filter(
        (F.col("region_name") == region) & (F.col("year") > after_year)
    )
    means = (
        F.avg("gdp").alias("average_gdp"),
        F.avg("unemp").alias("average_unemployment"),
    )
    return filtered.groupBy("region_name", "year").agg(*means).orderBy("year")


def regional_inequality(surveys: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the mean Gini and mean poverty line per region, ordered by Gini descending.

    The means are defined over the many-to-many join of estimates and panel rows on country. To avoid that join,
    both sides are pre-aggregated to one row per country, and the panel row count is used as a weight.
    """
    return weighted_inequality(
        surveys, panel.groupBy("country_code", "region_code", "region_name").count()
    )


def weighted_inequality(surveys: DataFrame, year_counts: DataFrame) -> DataFrame:
    """Compute `regional_inequality` from each country's geography and panel row `count`."""
    measures = ("gini", "poverty_line")
    totals = surveys.groupBy("country_code").agg(
        *(F.sum(name).alias(f"{name}_sum") for name in measures),
        *(F.count(name).alias(f"{name}_count") for name in measures),
    )
    weights = year_counts.filter("region_code IS NOT NULL")

    def weighted_mean(name: str) -> Column:
        total, count = (
            F.sum(F.col("count") * F.col(f"{name}_{suffix}"))
            for suffix in ("sum", "count")
        )
        return safe_ratio(total, count).alias(f"average_{name}")

    by_region = (
        totals.join(weights, "country_code")
        .groupBy("region_name")
        .agg(*map(weighted_mean, measures))
    )
    return by_region.orderBy(
        F.desc_nulls_last("average_gini"), *asc_nulls_last("region_name")
    )


def health_spend_risers(panel: DataFrame, k: int = RISER_COUNT) -> DataFrame:
    """Return the `k` largest health spending increases between consecutive observations, regardless of year gaps.

    Rows are partitioned by country name. Any number of codes may share a name or have a null name, so the
    partition size is unbounded.
    """
    spending = panel.filter("expenditure_health IS NOT NULL").select(
        "country_name",
        "year",
        "country_code",
        F.col("expenditure_health").alias("health_expenditure"),
    )
    lag_columns = {"health_expenditure": "prev_year_expenditure"}
    lagged = with_offset_columns(
        spending, ["country_name"], ["year", "country_code"], -1, lag_columns
    )
    increase = F.col("health_expenditure") - F.col("prev_year_expenditure")
    increases = lagged.withColumn("expenditure_increase", increase).filter(
        "expenditure_increase IS NOT NULL"
    )
    return top_k(
        increases, "expenditure_increase", k, ["country_name", "year", "country_code"]
    ).drop("country_code")


def decile_ratio_leaders(
    poverty_surveys: DataFrame, k: int = LEADER_COUNT
) -> DataFrame:
    """Return the `k` estimates with the highest ratio of top to bottom decile share."""
    label_columns = ("country_name", "survey_year", "poverty_line")
    ratio = safe_ratio(F.col("decile10"), F.col("decile1")).alias("top_to_bottom_ratio")
    ratios = poverty_surveys.filter("decile1 > 0 AND decile10 IS NOT NULL").select(
        *label_columns, ratio
    )
    return top_k(ratios, "top_to_bottom_ratio", k, label_columns)


def top_decile_ratio_candidates(surveys: DataFrame, k: int = LEADER_COUNT) -> DataFrame:
    """Pre-filter cleaned estimates for `decile_ratio_leaders`, adding each survey key's top and bottom deciles.

    Every key has at least one estimate, so only the top `k` keys by ratio are needed, including ties. These keys
    are broadcast unless there are too many ties at the cutoff.
    """
    means = (F.avg(name).alias(name) for name in ("decile1", "decile10"))
    by_key = surveys.filter(all_not_null(SURVEY_KEY)).groupBy(*SURVEY_KEY).agg(*means)
    ratios = by_key.withColumn(
        "ratio", safe_ratio(F.col("decile10"), F.col("decile1"))
    ).filter("ratio IS NOT NULL")
    top_rows = top_k(ratios, "ratio", k + FEW_ROWS).collect()
    cutoff = top_rows[:k][-1].ratio if top_rows[:k] else None
    if len(top_rows) < k + FEW_ROWS or (
        cutoff is not None and top_rows[-1].ratio < cutoff
    ):
        ratios = F.broadcast(
            create_local_df(surveys.sparkSession, top_rows, ratios.schema.toDDL())
        )
    estimates = surveys.select(*SURVEY_KEY, "poverty_line")
    return join_dimension(
        estimates, ratios.filter(F.col("ratio") >= cutoff), SURVEY_KEY, "inner"
    )


def regional_snapshot(panel: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Return each region's country count, mean and exact median GDP, and female labour share range for `year`."""
    countries = checkpoint(
        panel.filter(F.col("year") == year).select(
            "region_name", "gdp", "labor_force_fem"
        )
    )
    aggregates = [
        F.count("*").alias("num_countries"),
        F.avg("gdp").alias("avg_gdp"),
        F.min("labor_force_fem").alias("min_female_labor_force"),
        F.max("labor_force_fem").alias("max_female_labor_force"),
    ]
    return aggregate_with_quantiles(
        countries, ["region_name"], aggregates, "gdp", {"median_gdp": 0.5}
    ).select(
        "region_name",
        "num_countries",
        "avg_gdp",
        "median_gdp",
        "min_female_labor_force",
        "max_female_labor_force",
    )


def regional_snapshot_profile(panel: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Return exact summary statistics for each `regional_snapshot` column to show variation across regions."""
    return summarize(regional_snapshot(panel, year), exact=True)


class Analysis(NamedTuple):
    """A standard analysis, its input tables and columns, and the result columns included in the report."""

    run: Callable[..., DataFrame]
    reads: dict[str, list[str]]
    label: str
    figure: str
    year: str | None = None


STANDARD_ANALYSES = {
    "regional_trend": Analysis(
        regional_trend,
        reads={PANEL_TABLE: ["region_name", "year", "gdp", "unemp"]},
        label="region_name",
        figure="average_gdp",
        year="year",
    ),
    "regional_inequality": Analysis(
        regional_inequality,
        reads={
            SURVEY_TABLE: ["country_code", "gini", "poverty_line"],
            PANEL_TABLE: ["country_code", "region_code", "region_name"],
        },
        label="region_name",
        figure="average_gini",
    ),
    "health_spend_risers": Analysis(
        health_spend_risers,
        reads={
            PANEL_TABLE: ["country_name", "country_code", "year", "expenditure_health"]
        },
        label="country_name",
        figure="expenditure_increase",
        year="year",
    ),
    "decile_ratio_leaders": Analysis(
        decile_ratio_leaders,
        reads={
            SURVEY_TABLE: [
                "country_name",
                "survey_year",
                "poverty_line",
                "decile1",
                "decile10",
            ]
        },
        label="country_name",
        figure="top_to_bottom_ratio",
        year="survey_year",
    ),
    "regional_snapshot_profile": Analysis(
        regional_snapshot_profile,
        reads={PANEL_TABLE: ["region_name", "year", "gdp", "labor_force_fem"]},
        label="column_name",
        figure="avg",
    ),
}


def format_report_lines(ranked_results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the standard analysis results into one report line per row. Each result must have a `place` column."""

    def select_report_columns(name: str, result: DataFrame) -> DataFrame:
        analysis = STANDARD_ANALYSES[name]
        return result.select(
            F.lit(name).alias("analysis"),
            F.col("place").cast("int"),
            F.col(analysis.label).alias("label"),
            (F.col(analysis.year) if analysis.year else F.lit(None))
            .cast("int")
            .alias("year"),
            F.col(analysis.figure).alias("figure"),
        )

    return union_all(
        select_report_columns(name, result) for name, result in ranked_results.items()
    )

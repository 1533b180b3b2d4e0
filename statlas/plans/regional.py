"""Summaries and comparisons of the indicators by region.

Regions can be heavily skewed, so every transformation uses either partial aggregation or an operator
that splits large groups. Countries with a null region name are grouped into one region.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlas.catalog import POPULATION_MEASURES, Catalog
from statlas.functions.statistics import correlation
from statlas.functions.values import all_not_null, map_codes, safe_ratio, sum_columns
from statlas.operators.joins import join_dimension
from statlas.operators.ordering import rank_descending
from statlas.operators.quantiles import summarize_columns
from statlas.plans import indicators, timeseries
from statlas.schema import SERIES_KEY
from statlas.sources.workspace import checkpoint

# Maps each age band's output column to its panel column prefix.
AGE_BANDS = {
    "children": "pop_0_14",
    "working_age": "pop_15_64",
    "elderly": "pop_65_plus",
}


def _with_region_name(series: DataFrame, geography: DataFrame) -> DataFrame:
    """Add `region_name` to each series, keeping only surveyed countries."""
    return join_dimension(
        series,
        geography.select("country_code", "region_name"),
        ["country_code"],
        "inner",
    )


def gdp_unemployment_correlation(panel: DataFrame, after_year: int) -> DataFrame:
    """Correlate GDP with unemployment per region, using country-years after `after_year` that have both values."""
    pairs = panel.filter((F.col("year") > after_year) & all_not_null(["gdp", "unemp"]))
    return pairs.groupBy("region_name").agg(
        F.count("*").alias("pair_count"),
        F.count_distinct("country_code").alias("country_count"),
        correlation("gdp", "unemp").alias("correlation"),
    )


def measure_summary(series: DataFrame, geography: DataFrame) -> DataFrame:
    """Return the count, mean, exact median, min and max of country values per region, indicator and year."""
    keys = ["region_name", "indicator_code"]
    years = indicators.year_columns(series)
    regional_series = checkpoint(
        _with_region_name(series, geography).drop("country_code")
    )
    return summarize_columns(regional_series, keys, years, "year").select(
        *keys,
        F.col("year").cast("int"),
        F.col("count").alias("country_count"),
        *(
            F.col(statistic).alias(f"{statistic}_value")
            for statistic in ("mean", "median", "min", "max")
        ),
    )


def population_rollup(panel: DataFrame) -> DataFrame:
    """Aggregate population size and age structure per year, at region and world level.

    Only countries with all six population measures are included. World totals are rolled up from the
    regional totals, so the panel is aggregated only once.
    """
    bands = {
        name: sum_columns([f"{prefix}_female", f"{prefix}_male"])
        for name, prefix in AGE_BANDS.items()
    }
    female_population = sum_columns(f"{prefix}_female" for prefix in AGE_BANDS.values())
    metrics = {"country_count": F.lit(1), **bands, "women": female_population}
    sums = (F.sum(metric).alias(name) for name, metric in metrics.items())
    region_totals = (
        panel.filter(all_not_null(POPULATION_MEASURES))
        .groupBy("region_name", "year")
        .agg(*sums)
    )
    totals = region_totals.groupingSets(
        [["region_name", "year"], ["year"]], "region_name", "year"
    ).agg(
        F.when(F.grouping("region_name") == 1, "world")
        .otherwise("region")
        .alias("scope"),
        *(F.sum(name).alias(name) for name in metrics),
    )
    population = sum_columns(AGE_BANDS)
    return totals.select(
        "scope",
        "region_name",
        "year",
        "country_count",
        *AGE_BANDS,
        population.alias("population"),
        safe_ratio(sum_columns(["children", "elderly"]), F.col("working_age")).alias(
            "dependency_ratio"
        ),
        safe_ratio(F.col("women"), population).alias("female_share"),
    )


def latest_ranks(series: DataFrame, geography: DataFrame) -> DataFrame:
    """Rank countries within their region by their latest value of each indicator."""
    latest = _with_region_name(timeseries.latest(series), geography).select(
        *SERIES_KEY, "region_name", "year", "value"
    )
    partition_keys = ["region_name", "indicator_code"]
    return rank_descending(
        latest,
        partition_keys,
        "value",
        ["country_code"],
        rank="region_rank",
        size="peer_count",
    )


def completeness(
    series: DataFrame, geography: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the share of surveyed countries reporting a value per region, indicator and year, including zero shares."""
    keys = ["region_name", "indicator_code"]
    years = indicators.year_columns(series)
    counts = F.array(*map(F.count, years)).cast("array<bigint>").alias("counts")
    reported = _with_region_name(series, geography).groupBy(*keys).agg(counts)
    region_sizes = geography.groupBy("region_name").agg(
        F.count("*").alias("country_count")
    )
    expected = region_sizes.withColumn(
        "indicator_code", F.explode(F.lit(catalog.codes))
    )
    exploded_years = F.posexplode(F.lit(list(years.values())).cast("array<int>")).alias(
        "index", "year"
    )
    reporting_count = F.zeroifnull(F.get("counts", "index"))
    grid = join_dimension(expected, reported, keys, match_nulls=True).select(
        "*", exploded_years
    )
    return grid.select(
        *keys,
        "year",
        map_codes(F.col("indicator_code"), catalog.topic_by_code).alias("topic"),
        "country_count",
        reporting_count.alias("reporting_count"),
        (reporting_count / F.col("country_count")).alias("completeness"),
    )

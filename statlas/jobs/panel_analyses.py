"""Jobs that run country and regional analyses directly on the extracts."""

from pyspark.sql import DataFrame, SparkSession

from statlas.catalog import POPULATION_MEASURES
from statlas.jobs.support import Inputs
from statlas.operators.correlation import correlation_table
from statlas.operators.joins import join_dimension
from statlas.plans import analyses, economy, indicators, regional, timeseries
from statlas.plans.analyses import (
    RISER_COUNT,
    SNAPSHOT_YEAR,
    TREND_AFTER_YEAR,
    TREND_REGION,
)
from statlas.plans.indicators import years_after
from statlas.plans.panel import from_extract, year_counts


def regional_trend(
    spark: SparkSession,
    data_dir: str,
    region: str = TREND_REGION,
    after_year: int = TREND_AFTER_YEAR,
) -> DataFrame:
    """Compute mean GDP and unemployment per year for one region.

    Countries are weighted equally. A year after `after_year` is included if the region has at least one panel row
    for it.
    """
    inputs = Inputs(spark, data_dir)
    countries_df = inputs.geography.filter(inputs.geography["region_name"] == region)
    extract_df = join_dimension(
        inputs.extract(inputs.catalog, years_after(after_year)),
        countries_df,
        ["country_code"],
        "left_semi",
    )
    panel_df = from_extract(
        extract_df, inputs.catalog.select(["gdp", "unemp"]), countries_df
    )
    return analyses.regional_trend(panel_df, region, after_year)


def regional_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean Gini and poverty line per region, weighting each estimate by its country's panel year count.

    Countries without indicators or without a region code are excluded. Results are sorted by descending mean Gini.
    """
    inputs = Inputs(spark, data_dir)
    return analyses.weighted_inequality(
        inputs.surveys, year_counts(inputs.extract(inputs.catalog), inputs.geography)
    )


def health_spend_risers(
    spark: SparkSession, data_dir: str, k: int = RISER_COUNT
) -> DataFrame:
    """Return the top `k` increases in health spending between a country's consecutive observations.

    Gaps between observations are ignored. Countries are keyed by name and may appear more than once. For a fixed
    interval, see `health_spend_five_year_risers`.
    """
    return analyses.health_spend_risers(
        Inputs(spark, data_dir).panel_with(["expenditure_health"]), k
    )


def health_spend_five_year_risers(
    spark: SparkSession, data_dir: str, k: int = RISER_COUNT
) -> DataFrame:
    """Return the top `k` countries by increase in health spending over five calendar years.

    Each country code is ranked by its largest increase between observations exactly five years apart.
    """
    return economy.top_health_spend_increases(
        Inputs(spark, data_dir).panel_with(["expenditure_health"]), 5, k
    )


def regional_snapshot(
    spark: SparkSession, data_dir: str, year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Compute each region's country count, mean and median GDP, and female labour share for one year.

    The country count includes every panel row for the year, even if its GDP is null. The median is exact.
    """
    return analyses.regional_snapshot(
        Inputs(spark, data_dir).panel(["gdp", "labor_force_fem"], [year]), year
    )


def regional_snapshot_profile(
    spark: SparkSession, data_dir: str, year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Compute summary statistics for each column of the regional snapshot.

    Returns one row per column with its min, max, mean, standard deviation and quartiles, showing the spread across
    regions.
    """
    panel_df = Inputs(spark, data_dir).panel(["gdp", "labor_force_fem"], [year])
    return analyses.regional_snapshot_profile(panel_df, year)


def gdp_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GDP per capita for every country-year with a non-null GDP.

    The population is the sum of the six age and gender groups. The result is null if any group is missing.
    """
    return economy.gdp_per_capita(
        Inputs(spark, data_dir).panel_with(economy.INCOME_MEASURES)
    )


def gdp_unemployment_correlation(
    spark: SparkSession, data_dir: str, after_year: int = TREND_AFTER_YEAR
) -> DataFrame:
    """Compute the correlation between GDP and unemployment in each region.

    Uses country-years after `after_year` where both are non-null. The result is null if either is constant.
    """
    panel_df = Inputs(spark, data_dir).panel_with(
        ["gdp", "unemp"], years_after(after_year)
    )
    return regional.gdp_unemployment_correlation(panel_df, after_year)


def regional_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median, min and max of every indicator per region and year.

    Each surveyed country contributes one value, unweighted. The median is exact.
    """
    inputs = Inputs(spark, data_dir)
    return regional.measure_summary(inputs.series(), inputs.geography)


def regional_population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up population size and age structure per year to regional and world totals.

    Only countries that report all six population groups are included, so that the numerators and denominators of
    the dependency ratio and female share cover the same countries.
    """
    return regional.population_rollup(
        Inputs(spark, data_dir).panel_with(POPULATION_MEASURES)
    )


def latest_indicator_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's latest value of every indicator within its region.

    Values are ranked in descending order and ties share a rank. The year is included because the latest values may
    come from different years.
    """
    inputs = Inputs(spark, data_dir)
    return regional.latest_ranks(inputs.series(), inputs.geography)


def indicator_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observation with its absolute and relative change from the previous observation.

    The previous observation may be several years earlier; its year is included and the change is not annualised.
    """
    return timeseries.changes(Inputs(spark, data_dir).series_in_scope())


def fill_indicator_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing years in every series by linear interpolation.

    Interpolated rows are flagged. Series are not extrapolated beyond their first or last observation.
    """
    return timeseries.fill_gaps(Inputs(spark, data_dir).series_in_scope())


def indicator_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    after_year: int = TREND_AFTER_YEAR,
    horizon: int = 2030,
) -> DataFrame:
    """Fit a linear trend to every series and project it to the horizon year.

    A series needs at least five observations after `after_year`. Forecasts are not clipped to a plausible range.
    """
    inputs = Inputs(spark, data_dir)
    forecast_df = timeseries.trend_forecast(
        inputs.series(years_after(after_year)), after_year, horizon
    )
    return indicators.filter_surveyed_countries(forecast_df, inputs.surveys)


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise indicator correlations over the country-years where both values are non-null.

    Returns one row per pair of catalogued codes. The correlation is null if the indicators have no overlapping
    observations or either is constant.
    """
    inputs = Inputs(spark, data_dir)
    codes = {indicator.measure: indicator.code for indicator in sorted(inputs.catalog)}
    return correlation_table(inputs.panel(), codes).toDF(
        "indicator_a", "indicator_b", "pair_count", "correlation"
    )

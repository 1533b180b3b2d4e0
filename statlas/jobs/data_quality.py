"""Data quality jobs for the inputs: rule violations, conflicts, coverage, outliers and profiling."""

from pyspark.sql import DataFrame, SparkSession

from statlas.jobs.support import Inputs
from statlas.operators.columns import blank_to_null
from statlas.operators.profiling import profile_columns
from statlas.plans import quality, reconciliation, regional, timeseries
from statlas.sources.tables import repartition_if_small


def validate_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find survey rows with missing keys or implausible values, returning one row per rule violation.

    The table builds do not filter these rows out, so use this to find data that could distort an analysis. Valid
    rows are omitted.
    """
    return quality.find_rule_violations(
        blank_to_null(Inputs(spark, data_dir).raw_surveys)
    )


def survey_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate survey keys and report whether their deciles differ.

    The wide survey table averages deciles per key. Where they differ, this mixes distributions, such as income and
    consumption.
    """
    return quality.find_duplicate_keys(Inputs(spark, data_dir).surveys)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country and region codes with conflicting attributes, and the variant kept in the dimension tables.

    Each spelling or assignment is listed with its row count, to highlight cases where a rare variant is kept over
    a common one because it appears first.
    """
    return quality.dimension_conflicts(Inputs(spark, data_dir).surveys)


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicator cells that were reported with conflicting values.

    The panel silently averages these values. Each cell is listed with its range and mean, for all countries,
    surveyed or not.
    """
    inputs = Inputs(spark, data_dir)
    return quality.conflicting_observations(inputs.extract(inputs.catalog))


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's coverage in both sources and the reason for any exclusion from the panel.

    The status is `in_panel`, `no_survey` or `no_indicators`. Misspelled codes appear as separate countries.
    """
    inputs = Inputs(spark, data_dir)
    return quality.country_coverage(
        inputs.extract(), inputs.surveys, inputs.catalog.codes
    )


def link_unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching surveyed country for each indicator series with a misspelled or missing country code.

    These series are excluded from the panel. Each spelling is listed with its row count, so that those affecting
    the most rows can be fixed first.
    """
    inputs = Inputs(spark, data_dir)
    return reconciliation.suggest_country_matches(inputs.extract(), inputs.surveyed)


def indicator_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of surveyed countries that report a value, per region, indicator and year.

    Combinations with no data are included with a share of zero. Use this to judge how reliable a regional mean is.
    """
    inputs = Inputs(spark, data_dir)
    return regional.completeness(inputs.series(), inputs.geography, inputs.catalog)


def indicator_outliers(
    spark: SparkSession, data_dir: str, limit: float = timeseries.OUTLIER_SCORE
) -> DataFrame:
    """Find outliers within each country's indicator series.

    An outlier has a modified z-score beyond `limit`, based on the series' median and median absolute deviation
    (MAD). A series needs at least eight observations.
    """
    return timeseries.outliers(Inputs(spark, data_dir).series_in_scope(), limit)


def profile_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the cleaned surveys with exact statistics.

    Returns one row per column with its null count, distinct count, minimum and maximum, plus the mean, standard
    deviation and quartiles for numeric columns.
    """
    return profile_columns(
        repartition_if_small(Inputs(spark, data_dir).surveys.drop("row_id")), exact=True
    )


def profile_panel_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every panel column in a single pass, with approximate distinct counts and quartiles.

    Counts, minimums, maximums, means and standard deviations are exact. Distinct counts are typically within 2% and
    quartiles within 0.1% of their rank.
    """
    return profile_columns(Inputs(spark, data_dir).panel())


def indicator_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate country coverage and value percentiles per indicator and year.

    Indicators outside the catalog are included, which helps when choosing which to add. The value count is exact
    and includes duplicates.
    """
    return quality.value_distributions(
        repartition_if_small(Inputs(spark, data_dir).extract())
    )

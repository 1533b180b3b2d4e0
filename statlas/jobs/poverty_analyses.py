"""Jobs that run poverty and inequality analyses on the survey data."""

from pyspark.sql import DataFrame, SparkSession

from statlas.jobs.support import Inputs
from statlas.plans import analyses, geography, poverty, surveys


def decile_ratio_leaders(
    spark: SparkSession, data_dir: str, k: int = analyses.LEADER_COUNT
) -> DataFrame:
    """Return the `k` estimates with the highest top-to-bottom decile ratio.

    Only estimates with a positive bottom decile share are included. A survey may appear once for each of its estimates.
    """
    inputs = Inputs(spark, data_dir)
    candidates_df = geography.join_geography(
        analyses.top_decile_ratio_candidates(inputs.surveys, k),
        geography.countries(inputs.surveyed),
    )
    return analyses.decile_ratio_leaders(candidates_df, k)


def decile_inequality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bottom-40 share, top-10 share, their ratio and the Lorenz-curve Gini for each survey.

    These are derived from the deciles alone, so they can be used to cross-check the reported Gini. A survey key must
    have all ten shares, none of them negative.
    """
    return poverty.inequality_measures(
        surveys.mean_deciles(Inputs(spark, data_dir).surveys)
    )


def surveys_with_indicators(
    spark: SparkSession, data_dir: str, max_age: int = poverty.MAX_AGE_YEARS
) -> DataFrame:
    """Enrich each estimate with GDP, unemployment and health spending using an as-of join on year.

    All three come from the latest panel row with a non-null GDP, from the survey year or up to `max_age` years
    earlier. Unmatched estimates are kept with nulls.
    """
    inputs = Inputs(spark, data_dir)
    return poverty.with_latest_indicators(
        inputs.surveys, inputs.panel_with(poverty.CONTEXT_MEASURES), max_age
    )


def regional_poverty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the poverty headcount and rate per region, year and poverty line.

    Each country is represented by its latest national survey of the past five years and weighted by its population.
    The years run from 2000 to 2023.
    """
    inputs = Inputs(spark, data_dir)
    return poverty.regional_rates(inputs.national_surveys, inputs.geography)


def poverty_spell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual change in the poverty rate within each spell (a sequence of comparable surveys).

    Rates from different survey designs are not comparable, so changes are measured only within a spell, from its
    first year to its last.
    """
    return poverty.spell_changes(Inputs(spark, data_dir).surveys)


def regional_welfare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted consumption percentiles per region from pooled country deciles.

    Each country's latest complete national survey contributes ten equally sized population groups. Percentiles are
    not interpolated.
    """
    inputs = Inputs(spark, data_dir)
    return poverty.regional_welfare_quantiles(inputs.national_surveys, inputs.geography)


def inequality_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's inequality into within-country and between-country components.

    Uses the mean log deviation of consumption, which is additively decomposable. Inequality within a decile is not
    captured.
    """
    inputs = Inputs(spark, data_dir)
    return poverty.inequality_decomposition(inputs.national_surveys, inputs.geography)


def growth_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumption growth per decile over a spell of comparable surveys, showing how growth was distributed."""
    return poverty.growth_incidence(Inputs(spark, data_dir).national_surveys)

"""Poverty and inequality analyses of the cleaned surveys.

Deduplication keeps the row with the highest `row_id` for each key, which is the latest revision.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlas.functions.statistics import array_mean
from statlas.functions.values import all_not_null, first_number, safe_ratio, sum_columns
from statlas.operators.joins import carry_forward, join_dimension
from statlas.operators.quantiles import weighted_percentiles
from statlas.operators.selection import last_per_key
from statlas.plans.geography import join_geography
from statlas.schema import DECILES, SURVEY_KEY
from statlas.sources.workspace import checkpoint

MAX_AGE_YEARS = 5
REPORTING_YEARS = range(2000, 2024)
CONTEXT_MEASURES = ("gdp", "unemp", "expenditure_health")
SPELL_KEY = (
    "country_code",
    "reporting_level",
    "welfare_type",
    "survey_comparability",
    "poverty_line",
)


def filter_national(surveys: DataFrame) -> DataFrame:
    """Keep national-level estimates with a non-null country code and survey year."""
    return surveys.filter(
        (F.col("reporting_level") == "national")
        & all_not_null(["country_code", "survey_year"])
    )


def with_latest_indicators(
    surveys: DataFrame, panel: DataFrame, max_age: int = MAX_AGE_YEARS
) -> DataFrame:
    """As-of join each estimate to the latest panel row with a non-null GDP, looking back up to `max_age` years."""
    indicator_year = F.col("year").alias("indicator_year")
    indicators = panel.filter("gdp IS NOT NULL").select(
        "country_code", indicator_year, *CONTEXT_MEASURES
    )
    by_survey_year = carry_forward(
        indicators, ["country_code"], "indicator_year", max_age, "survey_year"
    )
    estimates = surveys.select(
        "row_id", "country_code", "survey_year", "headcount", "gini"
    )
    return join_dimension(estimates, by_survey_year, ["country_code", "survey_year"])


def regional_rates(
    surveys: DataFrame,
    geography: DataFrame,
    years: range = REPORTING_YEARS,
    max_age: int = MAX_AGE_YEARS,
) -> DataFrame:
    """Compute the population in poverty and the population-weighted poverty rate per region, year and poverty line.

    Few countries survey every year, so each survey is forward-filled until the next one, for up to `max_age` years.
    """
    series_key = ["country_code", "poverty_line"]
    valid_surveys = filter_national(surveys).filter(
        all_not_null(["poverty_line", "headcount"])
        & (F.col("reporting_pop") > 0)
        & F.col("survey_year").between(years[0] - max_age, years[-1])
    )
    estimates = valid_surveys.select(
        *series_key, "survey_year", "row_id", "headcount", "reporting_pop"
    )
    deduplicated = last_per_key(estimates, [*series_key, "survey_year"], ["row_id"])
    forward_filled = carry_forward(
        join_geography(deduplicated, geography),
        series_key,
        "survey_year",
        max_age,
        "year",
    )
    poor_people = F.sum(F.col("headcount") * F.col("reporting_pop"))
    return (
        forward_filled.filter(F.col("year").between(years[0], years[-1]))
        .groupBy("region_name", "year", "poverty_line")
        .agg(
            F.count("*").alias("country_count"),
            F.try_sum("reporting_pop").alias("population"),
            poor_people.alias("poor_people"),
            safe_ratio(poor_people, F.sum(F.col("reporting_pop").cast("double"))).alias(
                "poverty_rate"
            ),
        )
    )


def inequality_measures(wide_deciles: DataFrame) -> DataFrame:
    """Compute the bottom-40 share, top-10 share, their ratio and the Lorenz curve Gini for each survey key.

    Shares are normalized to sum to 1. The trapezoidal rule counts each decile's share once for itself and twice
    for each higher decile, so the Gini reduces to a weighted sum of the shares.
    """
    total = sum_columns(DECILES)
    valid_rows = wide_deciles.filter((F.least(*DECILES) >= 0) & (total > 0))
    bottom_share = sum_columns(DECILES[:4]) / total
    top_share = F.col(DECILES[-1]) / total
    doubled_area = sum(
        (2 * deciles_above + 1) * F.col(name)
        for deciles_above, name in enumerate(reversed(DECILES))
    )
    return valid_rows.select(
        *SURVEY_KEY,
        bottom_share.alias("bottom40_share"),
        top_share.alias("top10_share"),
        safe_ratio(top_share, bottom_share).alias("top10_to_bottom40"),
        (1 - doubled_area / total / len(DECILES)).alias("lorenz_gini"),
    )


def spell_changes(surveys: DataFrame) -> DataFrame:
    """Compute the annualized poverty rate change from start to end of each spell (a series of comparable surveys)."""
    required = [*SPELL_KEY, "survey_year", "headcount"]
    deduplicated = last_per_key(
        surveys.filter(all_not_null(required)).select(*required, "row_id"),
        [*SPELL_KEY, "survey_year"],
        ["row_id"],
    )
    spells = deduplicated.groupBy(*SPELL_KEY).agg(
        F.count("*").alias("year_count"),
        F.min("survey_year").alias("first_year"),
        F.max("survey_year").alias("last_year"),
        F.min_by("headcount", "survey_year").alias("first_headcount"),
        F.max_by("headcount", "survey_year").alias("last_headcount"),
    )
    elapsed_years = F.col("last_year").cast("bigint") - F.col("first_year")
    annual_change = safe_ratio(
        F.col("last_headcount") - F.col("first_headcount"), elapsed_years
    )
    return spells.filter("year_count >= 2").withColumn("annual_change", annual_change)


def _decile_consumption(surveys: DataFrame) -> DataFrame:
    """Keep complete national distributions and convert each decile share to per capita consumption."""
    is_complete = " AND ".join(
        f"{name} > 0" for name in ("reporting_pop", "reporting_pce", *DECILES)
    )
    consumption = {
        name: F.expr(f"{len(DECILES)} * {name} * reporting_pce") for name in DECILES
    }
    return filter_national(surveys).filter(is_complete).withColumns(consumption)


def latest_distributions(surveys: DataFrame, geography: DataFrame) -> DataFrame:
    """Return each country's latest complete national distribution: region, population and `consumption` per decile."""
    order_columns = ["survey_year", "row_id"]
    candidates = _decile_consumption(surveys).select(
        "country_code", *order_columns, "reporting_pop", *DECILES
    )
    latest = join_geography(
        last_per_key(candidates, ["country_code"], order_columns), geography
    )
    return latest.select(
        "region_name", "reporting_pop", F.array(*DECILES).alias("consumption")
    )


def regional_welfare_quantiles(surveys: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute population-weighted consumption percentiles (10, 20, ..., 90) per region from pooled country deciles."""
    countries = checkpoint(latest_distributions(surveys, geography))
    deciles = countries.withColumn("consumption", F.explode("consumption"))
    percentiles = weighted_percentiles(
        deciles, ["region_name"], "consumption", "reporting_pop", range(10, 100, 10)
    )
    country_counts = countries.groupBy("region_name").agg(
        F.count("*").alias("country_count")
    )
    return join_dimension(
        percentiles, country_counts, ["region_name"], match_nulls=True
    )


def inequality_decomposition(surveys: DataFrame, geography: DataFrame) -> DataFrame:
    """Decompose each region's mean log deviation of consumption into within- and between-country components."""
    countries = latest_distributions(surveys, geography).withColumns(
        {
            "mean": array_mean(F.col("consumption")),
            "mean_log": array_mean(
                F.transform("consumption", lambda value: F.ln(value))
            ),
        }
    )

    def population_weighted_mean(value: Column) -> Column:
        population = F.col("reporting_pop").cast("double")
        return F.sum(population * value) / F.sum(population)

    within = population_weighted_mean(F.ln("mean") - F.col("mean_log"))
    between = F.ln(population_weighted_mean(F.col("mean"))) - population_weighted_mean(
        F.ln("mean")
    )
    return countries.groupBy("region_name").agg(
        F.count("*").alias("country_count"),
        within.alias("within_countries"),
        between.alias("between_countries"),
        (within + between).alias("mean_log_deviation"),
    )


def growth_incidence(surveys: DataFrame) -> DataFrame:
    """Compute annualized consumption growth per decile over each spell of comparable national surveys."""
    spell_key = ["country_code", "welfare_type", "survey_comparability"]
    distributions = _decile_consumption(surveys).filter(all_not_null(spell_key))
    revisions = distributions.select(*spell_key, "survey_year", "row_id", *DECILES)
    survey_struct = F.struct("survey_year", *DECILES)
    spells = last_per_key(revisions, [*spell_key, "survey_year"], ["row_id"]).groupBy(
        *spell_key
    )
    endpoints = spells.agg(
        F.min(survey_struct).alias("opening"), F.max(survey_struct).alias("closing")
    )
    exponent = "try_divide(1, bigint(closing.survey_year) - opening.survey_year)"
    growth = endpoints.filter("opening.survey_year < closing.survey_year").selectExpr(
        *spell_key,
        "opening.survey_year AS first_year",
        "closing.survey_year AS last_year",
        *(
            f"power(closing.{name} / opening.{name}, {exponent}) - 1 AS {name}"
            for name in DECILES
        ),
    )
    by_decile = growth.unpivot(
        [*spell_key, "first_year", "last_year"],
        list(DECILES),
        "decile",
        "annual_growth",
    )
    return by_decile.withColumn("decile", first_number(F.col("decile")))

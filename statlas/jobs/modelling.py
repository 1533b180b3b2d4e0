"""Jobs that fit a model to the panel and return its estimates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlas.jobs.support import Inputs, Outputs
from statlas.models import development, imputation, mobility, nowcast, regression
from statlas.models.development import PROFILE_MEASURES, PROFILE_YEAR, Profiles
from statlas.plans import economy, indicators
from statlas.sources.csv_files import export_csv, write_csv
from statlas.sources.tables import write_table

logger = logging.getLogger(__name__)


def _load_profiles(spark: SparkSession, data_dir: str, year: int) -> Profiles:
    return Profiles.from_panel(
        Inputs(spark, data_dir).panel_with(PROFILE_MEASURES, [year]), year
    )


def development_index(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR
) -> DataFrame:
    """Compute a development score per country as the first principal component of five measures.

    The measures are standardised, so their units do not matter, and the score correlates positively with life
    expectancy. Countries missing any measure are excluded.
    """
    return development.index(_load_profiles(spark, data_dir, year))


def cluster_countries(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR, k: int = 5
) -> DataFrame:
    """Cluster countries by development profile, as an alternative to geographic regions.

    Uses k-means on five standardised measures. Cluster assignments are deterministic.
    """
    return development.cluster_profiles(_load_profiles(spark, data_dir, year), k)


def similar_countries(
    spark: SparkSession, data_dir: str, year: int = PROFILE_YEAR, k: int = 5
) -> DataFrame:
    """Find each country's `k` nearest neighbours by development profile.

    Uses Euclidean distance over five standardised measures. The search is exact, and ties are broken by ascending
    country code.
    """
    return development.find_nearest_peers(_load_profiles(spark, data_dir, year), k)


def life_expectancy_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of female life expectancy on income, health spending, physicians and schooling.

    Uses least squares over all complete country-years, with income measured as log GDP per capita.
    Returns one row per term.
    """
    target = "life_expectancy_female"
    predictors = ["expenditure_health", "physicians", "sec_enrol"]
    panel_df = Inputs(spark, data_dir).panel_with(
        [target, *predictors, *economy.INCOME_MEASURES]
    )
    training_df = economy.with_gdp_per_capita(panel_df).withColumn(
        "log_gdp_per_capita", F.log("gdp_per_capita")
    )
    return regression.least_squares(
        training_df, target, ["log_gdp_per_capita", *predictors]
    )


def health_spend_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress female life expectancy on health spending per region, with country and year fixed effects.

    Only within-country variation net of region-wide changes is used, so rich countries' higher levels of both
    variables do not confound the estimate.
    """
    inputs = Inputs(spark, data_dir)
    target = "life_expectancy_female"
    predictor = "expenditure_health"
    years = list(indicators.year_columns(inputs.raw_indicators).values())
    return regression.two_way_fixed_effects(
        inputs.panel_with([target, predictor]), target, predictor, years
    )


def income_mobility(
    spark: SparkSession, data_dir: str, base_year: int = 2015, steps: int = 25
) -> DataFrame:
    """Project each region's annual income class shares from the observed transitions between classes.

    GDP per capita is bucketed into four classes. Transition probabilities are pooled over all countries and years
    and assumed to be constant.
    """
    income_df = economy.gdp_per_capita(
        Inputs(spark, data_dir).panel_with(economy.INCOME_MEASURES)
    )
    return mobility.project_class_shares(income_df, base_year, steps)


def poverty_nowcast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poverty_line: float = nowcast.POVERTY_LINE,
) -> DataFrame:
    """Predict a poverty rate for every country-year from the indicators, and write the holdout error as CSV.

    National surveys at `poverty_line` supply the labels. Every fifth year is held out, and the holdout error is
    compared with a constant baseline.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    predictions_df = nowcast.predict(
        inputs.panel(nowcast.MEASURES), inputs.national_surveys, poverty_line
    )
    errors_df = export_csv(
        nowcast.held_out_error(predictions_df), outputs.path("nowcast_errors")
    )
    logger.info(
        "mean absolute error on %d held-out rows: %s, against %s for a constant prediction",
        *errors_df.first()
    )
    return predictions_df


def impute_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the imputed panel as Parquet, and each indicator's holdout error as CSV.

    Observed values are preserved. To measure imputation accuracy, 10% of them are held out from the model and
    estimated as if they were missing.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    imputed_df = write_table(
        imputation.impute(inputs.series_in_scope(), inputs.catalog),
        outputs.path("imputed_panel"),
    )
    write_csv(imputation.held_out_errors(imputed_df), outputs.path("imputation_errors"))
    return imputed_df

"""Predict poverty rates from indicators for years without a survey.

The model is a logistic regression with the rate as a fractional label, so its predictions lie between 0 and 1.
Every fifth year's labels are excluded from training and held out for evaluation.
"""

import math
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlas.functions.statistics import array_mean
from statlas.functions.values import clamp, finite_or_null, safe_ratio, sum_columns
from statlas.plans import economy, poverty
from statlas.schema import PANEL_KEY
from statlas.sources.workspace import checkpoint

POVERTY_LINE = 2.25
TEST_EVERY_YEARS = 5
RIDGE_PENALTY = 1e-3
# Clip standardised features to this many standard deviations so that one outlier cannot dominate the fit.
MAX_Z_SCORE = 4.0

_RAW_FEATURES = (
    "life_expectancy_female",
    "birth_rate",
    "vulnerable_emp",
    "sec_enrol",
    "physicians",
)
MEASURES = (*economy.INCOME_MEASURES, "urban_pop", "rural_pop", *_RAW_FEATURES)


def _features() -> dict[str, Column]:
    return {
        "log_income": F.log("gdp_per_capita"),
        "urban_share": safe_ratio(
            F.col("urban_pop"), sum_columns(["urban_pop", "rural_pop"])
        ),
        **{name: F.col(name) for name in _RAW_FEATURES},
    }


def _fill_from_nearest_years(name: str) -> Column:
    """Fill nulls with the mean of the country's forward- and backward-filled values, or whichever exists."""
    country_window = Window.partitionBy("country_code")
    forward_fill = F.last(name, ignorenulls=True).over(country_window.orderBy("year"))
    backward_fill = F.last(name, ignorenulls=True).over(
        country_window.orderBy(F.desc("year"))
    )
    return F.coalesce(
        (forward_fill + backward_fill) / 2, forward_fill, backward_fill
    ).alias(name)


def _build_examples(
    panel: DataFrame, surveys: DataFrame, poverty_line: float
) -> DataFrame:
    """Build the features, label and split for each panel row."""
    labels = (
        poverty.filter_national(surveys)
        .filter(F.col("poverty_line") == poverty_line)
        .groupBy(F.col("survey_year").alias("year"), "country_code")
        .agg(F.avg("headcount").alias("label"))
    )
    features = {name: finite_or_null(feature) for name, feature in _features().items()}
    is_held_out = F.col("year") % TEST_EVERY_YEARS == 0
    return (
        economy.with_gdp_per_capita(panel)
        .withColumns(features)
        .select(*PANEL_KEY, *map(_fill_from_nearest_years, features))
        .join(labels, list(PANEL_KEY), "left")
        .withColumn(
            "split",
            F.when(F.isnull("label"), "unlabelled")
            .when(is_held_out, "test")
            .otherwise("train"),
        )
        .withColumn("target", F.when(~is_held_out, clamp(F.col("label"), 0.0, 1.0)))
    )


def _with_z_scores(
    examples: DataFrame, scales: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Standardise each feature using its mean and a standard deviation signed so its z-score rises with poverty.

    Since all z-scores share that orientation, a feature a country never reports is imputed as the mean of the others.
    """
    z_scores = {
        name: clamp((F.col(name) - mean) / signed_stddev, -MAX_Z_SCORE, MAX_Z_SCORE)
        for name, (mean, signed_stddev) in scales.items()
    }
    return (
        examples.withColumns(z_scores)
        .withColumn(
            "stand_in", F.zeroifnull(array_mean(F.array_compact(F.array(*scales))))
        )
        .withColumns({name: F.coalesce(name, "stand_in") for name in scales})
    )


def _fit(examples: DataFrame, features: list[str]) -> Column:
    """Fit the model to the training rows and return its prediction as an expression."""
    training = examples.filter("split = 'train'").select(
        "target", array_to_vector(F.array(*features)).alias("features")
    )
    model = GeneralizedLinearRegression(
        family="binomial", labelCol="target", regParam=RIDGE_PENALTY, tol=1e-2
    ).fit(training)
    terms = (
        F.col(name) * weight
        for name, weight in zip(features, model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def predict(
    panel: DataFrame, surveys: DataFrame, poverty_line: float = POVERTY_LINE
) -> DataFrame:
    """Return the `split`, surveyed rate (`label`) and `predicted_headcount` for each panel row.

    If labels are constant or no feature is usable, predict the mean training label, or 0.5 if there are no labels.
    """
    examples = checkpoint(_build_examples(panel, surveys, poverty_line))
    names = list(_features())
    stat_exprs = (
        f"array(avg({name}), stddev_pop({name}), covar_pop({name}, target))"
        for name in names
    )
    training_stats = examples.filter("split = 'train'").selectExpr(
        "avg(target)", "min(target) < max(target)", *stat_exprs
    )
    mean_label, labels_vary, *feature_stats = training_stats.first()
    scales = {
        name: (mean, math.copysign(stddev, covariance))
        for name, (mean, stddev, covariance) in zip(names, feature_stats)
        if stddev and covariance
    }
    if labels_vary and scales:
        examples = _with_z_scores(examples, scales)
        prediction = _fit(examples, list(scales))
    else:
        prediction = F.lit(0.5 if mean_label is None else mean_label)
    return examples.select(
        *PANEL_KEY, "split", "label", prediction.alias("predicted_headcount")
    )


def held_out_error(predictions: DataFrame) -> DataFrame:
    """Compare the mean absolute holdout error with a baseline that predicts the mean training label."""
    (baseline,) = predictions.filter("split = 'train'").agg(F.avg("label")).first()
    return predictions.filter("split = 'test'").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.col("label") - F.col("predicted_headcount"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("label") - F.lit(baseline).cast("double"))).alias(
            "constant_error"
        ),
    )

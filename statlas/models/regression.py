"""Least squares via normal equations aggregated in Spark, whose size is independent of the row count."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlas.functions.values import all_not_null
from statlas.operators.moments import column_moments
from statlas.operators.small_tables import create_local_df

# Standardised predictors with an eigenvalue below this are treated as linearly dependent.
COLLINEARITY_TOLERANCE = 1e-12
# The slope is not identifiable if the predictor's mean squared residual on the fixed effects is below this.
MIN_RESIDUAL_VARIANCE = 1e-10


def least_squares(df: DataFrame, target: str, predictors: Sequence[str]) -> DataFrame:
    """Fit ordinary least squares on complete rows and return one row per term, with the row count and R squared.

    Coefficients and R squared are null if the solution is not unique. R squared is also null for a constant target.
    """
    columns = [*predictors, target]
    moments = column_moments(df.where(all_not_null(columns)), columns)
    coefficients, r_squared = [None] * len(columns), None
    # Solve on correlations to avoid ill-conditioning from predictors on very different scales.
    corr_xx = moments.correlation[:-1, :-1]
    corr_xy = moments.correlation[:-1, -1]
    if (
        np.isfinite(moments.covariance).all()
        and np.linalg.eigvalsh(corr_xx)[0] > COLLINEARITY_TOLERANCE
    ):
        standardised_slopes = np.linalg.solve(corr_xx, corr_xy)
        slopes = standardised_slopes * moments.deviation[-1] / moments.deviation[:-1]
        coefficients = [
            float(moments.mean[-1] - slopes @ moments.mean[:-1]),
            *slopes.tolist(),
        ]
        r_squared = (
            float(standardised_slopes @ corr_xy) if moments.deviation[-1] > 0 else None
        )
    rows = [
        (term, value, moments.count, r_squared)
        for term, value in zip(["intercept", *predictors], coefficients)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "term string, coefficient double, row_count bigint, r_squared double",
    )


def _build_normal_equations(
    panel: DataFrame, target: str, predictor: str, years: Sequence[int]
) -> DataFrame:
    """Demean by country, then aggregate the normal equation terms by region and year.

    `overlap` has an entry per year: the count of countries observed in both years, each weighted by 1 / its year count.
    """
    country_window = Window.partitionBy("country_code")
    demeaned = panel.where(all_not_null([target, predictor])).select(
        "region_name",
        "year",
        (F.col(predictor) - F.avg(predictor).over(country_window)).alias("x"),
        (F.col(target) - F.avg(target).over(country_window)).alias("y"),
        F.collect_list("year").over(country_window).alias("country_years"),
    )
    overlaps = ", ".join(
        f"sum(int(array_contains(country_years, {year})) / size(country_years))"
        for year in years
    )
    x, y = F.col("x"), F.col("y")
    return demeaned.groupBy("region_name", "year").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("year") == F.array_min("country_years")).alias(
            "new_countries"
        ),
        F.sum(x).alias("x"),
        F.sum(y).alias("y"),
        F.sum(x * x).alias("xx"),
        F.sum(x * y).alias("xy"),
        F.expr(f"CAST(array({overlaps}) AS ARRAY<DOUBLE>)").alias("overlap"),
    )


def _solve_slope(equations: pd.DataFrame, years: Sequence[int]) -> float | None:
    """Solve for one region's slope by partialling the year effects out of both sums of products."""
    year_indices = [years.index(year) for year in equations["year"]]
    gram_matrix = (
        np.diag(equations["row_count"])
        - np.stack(equations["overlap"])[:, year_indices]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    row_count = equations["row_count"].sum()
    sum_squares = equations["xx"].sum()
    # Year effects are identified only up to a constant per connected set of countries, so drop the null space.
    is_identified = eigenvalues > COLLINEARITY_TOLERANCE * row_count
    basis = eigenvectors[:, is_identified] / np.sqrt(eigenvalues[is_identified])
    x, y = equations[["x", "y"]].to_numpy().T @ basis
    residual_sum_squares = sum_squares - x @ x
    has_slope = residual_sum_squares >= max(
        MIN_RESIDUAL_VARIANCE * row_count, COLLINEARITY_TOLERANCE * sum_squares
    )
    return (equations["xy"].sum() - x @ y) / residual_sum_squares if has_slope else None


def two_way_fixed_effects(
    panel: DataFrame, target: str, predictor: str, years: Sequence[int]
) -> DataFrame:
    """Compute the exact slope of `target` on `predictor` per region, with country and year fixed effects.

    Demeaning by country removes any number of country effects. In an unbalanced panel the year effects
    cannot be removed the same way, so their normal equations are aggregated instead: one row per region
    and year, regardless of the number of countries. `years` must list all years in the panel.
    """

    def solve_region(equations: pd.DataFrame) -> pd.DataFrame:
        counts = equations[["row_count", "new_countries"]].sum()
        return pd.DataFrame(
            [
                (
                    equations["region_name"].iloc[0],
                    *counts,
                    _solve_slope(equations, years),
                )
            ]
        )

    result_schema = (
        "region_name string, row_count bigint, country_count bigint, slope double"
    )
    return (
        _build_normal_equations(panel, target, predictor, years)
        .groupBy("region_name")
        .applyInPandas(solve_region, result_schema)
    )

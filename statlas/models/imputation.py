"""Panel imputation, with a tenth of the observed values held out for evaluation.

On a signed log scale, each value is modelled as

    the indicator's year effect, shared by all countries
    + the country's residual, interpolated between its training years and held constant outside them.

If a country has no training values for an indicator, its level is predicted from the most strongly correlated
indicator that it does have (the donor). Held-out values are removed before fitting to prevent leakage. The model
has only a few parameters per indicator and year; all other data stays in each country's row.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlas.catalog import Catalog
from statlas.functions.statistics import array_mean
from statlas.functions.values import clamp, finite_or_null, map_codes, safe_ratio
from statlas.operators.correlation import pairwise_moments
from statlas.operators.profiling import QUANTILE_ACCURACY
from statlas.operators.small_tables import create_local_df
from statlas.plans import indicators, timeseries
from statlas.schema import OBSERVATION_KEY
from statlas.sources.workspace import checkpoint

HOLDOUT_MODULUS = 10
MIN_DONOR_COUNTRIES = 10

_PARAMETER_SCHEMA = """
    indicator_code string, number int, lowest double, highest double, typical_level double,
    year_effects array<double>, donors array<struct<code: string, intercept: double, slope: double>>
"""


def _is_held_out(year: Column, ordinal: Column) -> Column:
    """Flag holdout years, staggered by indicator so that no country-year is held out entirely."""
    return (year + ordinal) % HOLDOUT_MODULUS == 0


def _to_log_scale(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def _from_log_scale(value: Column) -> Column:
    return F.signum(value) * F.expm1(F.abs(value))


def _point(year: Column, value: Column) -> Column:
    return F.struct(year.alias("year"), value.alias("value"))


def _collect_by_indicator(value: Column) -> Column:
    return F.map_from_entries(F.collect_list(F.struct("indicator_code", value)))


def _aggregate_by_country(series: DataFrame, ordinals: dict[str, int]) -> DataFrame:
    """Return one row per country with its panel years and per-indicator observations, training points and level."""
    training_points = F.filter(
        "observations",
        lambda point: ~_is_held_out(point["year"], F.col("number"))
        & finite_or_null(point["value"]).isNotNull(),
    )
    enriched = (
        series.withColumn("observations", timeseries.observed_points(series))
        .withColumn("number", map_codes(F.col("indicator_code"), ordinals))
        .withColumn(
            "visible",
            F.transform(
                training_points,
                lambda point: _point(point["year"], _to_log_scale(point["value"])),
            ),
        )
        .withColumn("level", array_mean(F.col("visible.value")))
        .withColumn("observed", F.map_from_entries("observations"))
    )
    return enriched.groupBy("country_code").agg(
        F.array_distinct(F.flatten(F.collect_list("observations.year"))).alias(
            "panel_years"
        ),
        _collect_by_indicator(F.struct("observed", "visible", "level")).alias("series"),
        _collect_by_indicator(F.col("level")).alias("levels"),
    )


def _rank_donors(countries: DataFrame, codes: Sequence[str]) -> dict[str, list[tuple]]:
    """Regress each indicator's level on each eligible donor's level and return the fits, best first."""
    names = [f"level{index}" for index in range(len(codes))]
    levels = countries.select(
        *(F.col("levels")[code].alias(name) for code, name in zip(codes, names))
    )
    is_eligible = (
        f"pair_count >= {MIN_DONOR_COUNTRIES} AND variance_a > 0 AND variance_b > 0"
    )
    fits = defaultdict(list)
    for pair in pairwise_moments(levels, names).filter(is_eligible).collect():
        unexplained_fraction = round(
            1 - pair.covariance**2 / pair.variance_a / pair.variance_b, 9
        )
        for target, donor in ("ab", "ba"):
            slope = pair.covariance / pair[f"variance_{donor}"]
            intercept = pair[f"mean_{target}"] - slope * pair[f"mean_{donor}"]
            fits[codes[pair[target]]].append(
                (unexplained_fraction, codes[pair[donor]], intercept, slope)
            )
    return {code: [fit[1:] for fit in sorted(fits[code])] for code in codes}


def _fit(countries: DataFrame, ordinals: dict[str, int], years: range) -> DataFrame:
    """Fit one row of parameters per indicator, defaulting to zeros if it has no training values."""
    points = countries.select(
        F.explode("series").alias("indicator_code", "own")
    ).select("indicator_code", "own.level", F.inline("own.visible"))
    summary = points.groupBy("indicator_code", "year").agg(
        F.avg(F.col("value") - F.col("level")).alias("effect"),
        F.avg("level").alias("level"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    yearly_stats = defaultdict(dict)
    for row in summary.collect():
        yearly_stats[row.indicator_code][row.year] = row
    donors = _rank_donors(countries, list(ordinals))

    def build_parameter_row(code: str) -> tuple:
        rows = yearly_stats[code].values()
        return (
            code,
            ordinals[code],
            min((row.lowest for row in rows), default=0.0),
            max((row.highest for row in rows), default=0.0),
            sum(row.level for row in rows) / max(len(rows), 1),
            [
                yearly_stats[code][year].effect if year in yearly_stats[code] else 0.0
                for year in years
            ],
            donors[code],
        )

    return create_local_df(
        countries.sparkSession, map(build_parameter_row, ordinals), _PARAMETER_SCHEMA
    )


def _year_effect(year: Column, years: range) -> Column:
    return F.get("year_effects", year - years.start)


def _with_residual_points(grid: DataFrame, years: range) -> DataFrame:
    """Add the `points` to interpolate: the training residuals, padded with a point beyond each end of `years`."""

    def to_residual(point: Column) -> Column:
        return _point(
            point["year"], point["value"] - _year_effect(point["year"], years)
        )

    def predict_level(donor: Column) -> Column:
        return donor["intercept"] + donor["slope"] * F.col("levels")[donor["code"]]

    fallback_level = F.coalesce(
        F.get(F.array_compact(F.transform("donors", predict_level)), 0), "typical_level"
    )

    def build_padding(year: int, position: int) -> Column:
        nearest_residual = F.try_element_at("departures", F.lit(position))["value"]
        return F.array(
            _point(F.lit(year), F.coalesce(nearest_residual, fallback_level))
        )

    points = F.concat(
        build_padding(years.start - 1, 1), "departures", build_padding(years.stop, -1)
    )
    residuals = F.coalesce(F.transform("own.visible", to_residual), F.array())
    return grid.withColumn("departures", residuals).withColumn("points", points)


def impute(series: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the `observed` value, `is_hidden` holdout flag and `estimate` for each panel row and indicator."""
    ordinals = {code: ordinal for ordinal, code in enumerate(sorted(catalog.codes), 1)}
    source_years = indicators.year_columns(series).values()
    years = range(min(source_years, default=0), max(source_years, default=0) + 1)
    countries = checkpoint(_aggregate_by_country(series, ordinals))
    # The parameters are safe to broadcast: one row per catalogued indicator.
    grid = (
        countries.withColumn("indicator_code", F.explode(F.lit(list(ordinals))))
        .withColumn("own", F.col("series")[F.col("indicator_code")])
        .drop("series")
        .join(F.broadcast(_fit(countries, ordinals, years)), "indicator_code")
    )
    year, observed = F.col("year"), F.col("observed")
    prediction = _from_log_scale(
        clamp(
            F.col("value") + _year_effect(year, years),
            F.col("lowest"),
            F.col("highest"),
        )
    )
    return (
        timeseries.interpolate(_with_residual_points(grid, years))
        .filter(F.array_contains("panel_years", year))
        .withColumn("observed", F.col("own.observed")[year])
        .withColumn(
            "is_hidden", observed.isNotNull() & _is_held_out(year, F.col("number"))
        )
        .withColumn(
            "estimate",
            F.coalesce(
                F.when(~F.col("is_hidden"), finite_or_null(observed)), prediction
            ),
        )
        .select(*OBSERVATION_KEY, "observed", "is_hidden", "estimate")
    )


def held_out_errors(imputed: DataFrame) -> DataFrame:
    """Compare each indicator's median absolute holdout error with a baseline that predicts its training median.

    Infinite values are excluded from both the training and holdout sets. Medians are approximate.
    """

    def approx_median(value: Column) -> Column:
        return F.percentile_approx(value, 0.5, QUANTILE_ACCURACY)

    observed = F.col("observed")
    finite_rows = imputed.filter(finite_or_null(observed).isNotNull())
    baselines = (
        finite_rows.filter(~F.col("is_hidden"))
        .groupBy("indicator_code")
        .agg(approx_median(observed).alias("guess"))
    )
    # The baselines are safe to broadcast: one row per catalogued indicator.
    holdout = finite_rows.filter("is_hidden").join(
        F.broadcast(baselines), "indicator_code", "left"
    )
    errors = holdout.groupBy("indicator_code").agg(
        F.count("*").alias("hidden_count"),
        approx_median(F.abs(observed - F.col("estimate"))).alias("model_error"),
        approx_median(F.abs(observed - F.col("guess"))).alias("guess_error"),
    )
    return errors.withColumn(
        "error_ratio", safe_ratio(F.col("model_error"), F.col("guess_error"))
    )

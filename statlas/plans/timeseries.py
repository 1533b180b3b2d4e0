"""Time series analysis of each country's indicators.

A series is one row with a column per year (see `indicators.to_series`). Adjacent observations are therefore
in the same row, so nothing here needs a window, a sort or a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlas.functions.statistics import sorted_median
from statlas.functions.values import safe_ratio
from statlas.plans import indicators
from statlas.schema import OBSERVATION_KEY, SERIES_KEY

# Modified z-score constants: the factor that makes the median absolute deviation (MAD) comparable to a
# standard deviation, and the conventional outlier threshold.
MAD_TO_SIGMA = 0.6745
OUTLIER_SCORE = 3.5
MIN_OUTLIER_POINTS = 8
MIN_OUTLIER_MAD = 1e-9

MIN_TREND_POINTS = 5


def observed_points(series: DataFrame) -> Column:
    """Return a series' non-null observations as an array of (year, value) structs, oldest first."""
    years = indicators.year_columns(series)
    structs_sql = ", ".join(
        f"struct({year} AS year, {name} AS value)" for name, year in years.items()
    )
    all_points = F.expr(
        f"CAST(array({structs_sql}) AS ARRAY<STRUCT<year: INT, value: DOUBLE>>)"
    )
    return F.filter(all_points, lambda point: point["value"].isNotNull())


def _with_points(series: DataFrame) -> DataFrame:
    return series.select(*SERIES_KEY, observed_points(series).alias("points"))


def _explode_points(df: DataFrame) -> DataFrame:
    """Explode `points` into one row per element, adding `point` and `index` columns."""
    # A non-outer explode would make Spark evaluate `points` a second time to check for an empty array.
    return df.select("*", F.posexplode_outer("points").alias("index", "point")).filter(
        "point IS NOT NULL"
    )


def latest(series: DataFrame) -> DataFrame:
    """Return the year and value of each series' latest observation."""
    latest_points = series.select(
        *SERIES_KEY, F.slice(observed_points(series), -1, 1).alias("points")
    )
    return _explode_points(latest_points).select(*SERIES_KEY, "point.*")


def changes(series: DataFrame) -> DataFrame:
    """Return each observation with the previous non-null observation, the absolute change and the growth factor."""
    previous = F.get("points", F.col("index") - 1)
    value = F.col("point.value")
    return _explode_points(_with_points(series)).select(
        *SERIES_KEY,
        "point.*",
        previous["year"].alias("prev_year"),
        previous["value"].alias("prev_value"),
        (value - previous["value"]).alias("abs_change"),
        safe_ratio(value, previous["value"]).alias("growth_factor"),
    )


def interpolate(df: DataFrame) -> DataFrame:
    """Expand the `points` column to one row per year from the first point to the last.

    Missing years are linearly interpolated and flagged with `is_filled`.
    """
    other_columns = [name for name in df.columns if name != "points"]
    start = F.col("point")
    end = F.col("next_point")
    year = F.col("year")
    segments = _explode_points(df).select(
        *other_columns, start, F.get("points", F.col("index") + 1).alias("next_point")
    )
    last_year = F.coalesce(end["year"] - 1, start["year"])
    fraction = (year - start["year"]) / (end["year"] - start["year"])
    is_filled = year != start["year"]
    value = F.when(
        is_filled, start["value"] + (end["value"] - start["value"]) * fraction
    ).otherwise(start["value"])
    yearly = segments.withColumn(
        "year", F.explode(F.sequence(start["year"], last_year))
    )
    return yearly.select(
        *other_columns, year, value.alias("value"), is_filled.alias("is_filled")
    )


def fill_gaps(series: DataFrame) -> DataFrame:
    """Interpolate missing years between each series' first and last observation, without extrapolating."""
    return interpolate(_with_points(series))


def outliers(series: DataFrame, limit: float = OUTLIER_SCORE) -> DataFrame:
    """Return observations whose absolute modified z-score within their series exceeds `limit`.

    Medians are used because a single spike can inflate the mean and standard deviation enough to go undetected.
    Short series and series with a near-zero MAD are skipped.
    """
    values = F.col("points.value")
    median = F.col("series_median")
    mad = F.col("series_mad")
    deviations = F.transform(values, lambda value: F.abs(value - median))
    has_min_points = F.size("points") >= MIN_OUTLIER_POINTS
    with_stats = (
        _with_points(series)
        .withColumn(
            "series_median", F.when(has_min_points, sorted_median(F.sort_array(values)))
        )
        .withColumn("series_mad", sorted_median(F.sort_array(deviations)))
    )
    score = F.when(
        mad >= MIN_OUTLIER_MAD, MAD_TO_SIGMA * (F.col("point.value") - median) / mad
    )
    scored = _explode_points(with_stats).select(
        *SERIES_KEY, "point.*", median, mad, score.alias("score")
    )
    return scored.filter(F.abs("score") > limit)


def trend_forecast(series: DataFrame, after_year: int, forecast_year: int) -> DataFrame:
    """Fit a linear trend to each series' observations after `after_year` and extrapolate it to `forecast_year`.

    The input is already partitioned by series key, so the aggregation adds no shuffle.
    """
    recent = (
        indicators.to_observations(series)
        .select(*OBSERVATION_KEY, "value")
        .filter(F.col("year") > after_year)
    )
    fits = recent.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("obs_count"),
        F.max("year").alias("last_year"),
        F.avg("year").alias("mean_year"),
        F.avg("value").alias("mean_value"),
        F.regr_slope("value", "year").alias("slope"),
    )

    def predict(year: Column) -> Column:
        return F.col("mean_value") + F.col("slope") * (year - F.col("mean_year"))

    return fits.filter(F.col("obs_count") >= MIN_TREND_POINTS).select(
        *SERIES_KEY,
        "obs_count",
        "last_year",
        predict(F.col("last_year")).alias("trend_last"),
        predict(F.lit(forecast_year)).alias(f"forecast_{forecast_year}"),
    )

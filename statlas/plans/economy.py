"""Per-country measures derived from the panel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlas.catalog import POPULATION_MEASURES
from statlas.functions.values import safe_ratio, sum_columns
from statlas.operators.selection import top_k
from statlas.schema import PANEL_KEY

# Panel columns used to compute GDP per capita.
INCOME_MEASURES = ("gdp", *POPULATION_MEASURES)


def with_gdp_per_capita(panel: DataFrame) -> DataFrame:
    """Add `population` and `gdp_per_capita`. Both are null if any of the six population measures is null."""
    with_population = panel.withColumn("population", sum_columns(POPULATION_MEASURES))
    return with_population.withColumn(
        "gdp_per_capita", safe_ratio(F.col("gdp"), F.col("population"))
    )


def gdp_per_capita(panel: DataFrame) -> DataFrame:
    """Return GDP per capita for each country-year with a non-null GDP; null where the population is unknown."""
    per_capita = with_gdp_per_capita(panel.filter("gdp IS NOT NULL"))
    return per_capita.select(
        *PANEL_KEY, "region_name", "gdp", "population", "gdp_per_capita"
    )


def top_health_spend_increases(
    panel: DataFrame, years_apart: int = 5, k: int = 10
) -> DataFrame:
    """Return the `k` countries with the largest health spending increase over exactly `years_apart` years.

    Both windows are partitioned by country, with at most one row per year, so the partitions stay small.
    """
    spending = panel.filter("expenditure_health IS NOT NULL").select(
        "country_code",
        "country_name",
        "year",
        F.col("expenditure_health").alias("health_expenditure"),
    )
    country_window = Window.partitionBy("country_code")
    lagged = F.first("health_expenditure").over(
        country_window.orderBy("year").rangeBetween(-years_apart, -years_apart)
    )
    increases = (
        spending.withColumn("earlier_expenditure", lagged)
        .withColumn(
            "expenditure_increase",
            F.col("health_expenditure") - F.col("earlier_expenditure"),
        )
        .filter("expenditure_increase IS NOT NULL")
    )
    rank = F.row_number().over(
        country_window.orderBy(F.desc("expenditure_increase"), "year")
    )
    max_increases = (
        increases.withColumn("_standing", rank)
        .filter("_standing = 1")
        .drop("_standing")
    )
    return top_k(max_increases, "expenditure_increase", k, ["country_code"])

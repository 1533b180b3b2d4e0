"""A Markov chain of yearly income class transitions, projected forward for each region."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlas.functions.names import double_literal
from statlas.sources.workspace import checkpoint

# Lower bounds of GDP per capita for the second, third and fourth income classes.
CLASS_THRESHOLDS = (1000, 4000, 13000)
CLASSES = range(1, len(CLASS_THRESHOLDS) + 2)


def _count_transitions(incomes: DataFrame, base_year: int) -> DataFrame:
    """Count total and base-year rows by region, income class and next year's class (null if unknown)."""
    income_class = sum(
        (
            (F.col("gdp_per_capita") >= threshold).cast("int")
            for threshold in CLASS_THRESHOLDS
        ),
        1,
    )
    next_year_window = (
        Window.partitionBy("country_code").orderBy("year").rangeBetween(1, 1)
    )
    return (
        incomes.filter("gdp_per_capita IS NOT NULL")
        .withColumn("origin", income_class)
        .withColumn("destination", F.first("origin").over(next_year_window))
        .groupBy("region_name", "origin", "destination")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(F.col("year") == base_year).alias("starters"),
        )
    )


def _transition_matrix(counts: DataFrame) -> np.ndarray:
    """Estimate transition probabilities. A class with no observed transitions is an absorbing state."""
    transitions = np.zeros((len(CLASSES), len(CLASSES)))
    totals = (
        counts.filter("destination IS NOT NULL")
        .groupBy("origin", "destination")
        .sum("moves")
    )
    for origin, destination, count in totals.collect():
        transitions[origin - 1, destination - 1] = count
    transitions += np.diag(transitions.sum(axis=1) == 0)
    return transitions / transitions.sum(axis=1, keepdims=True)


def project_class_shares(incomes: DataFrame, base_year: int, steps: int) -> DataFrame:
    """Return each region's income class shares in `base_year` and after each of `steps` yearly transitions."""
    counts = checkpoint(_count_transitions(incomes, base_year))
    probabilities = _transition_matrix(counts)
    initial_shares = (
        F.try_divide(
            F.sum(F.when(F.col("origin") == origin, F.col("starters")).otherwise(0)),
            F.sum("starters"),
        )
        for origin in CLASSES
    )
    regions = (
        counts.filter("starters > 0")
        .groupBy("region_name")
        .agg(F.array(*initial_shares).alias("start"))
    )

    def build_outcome_sql(step: int, income_class: int) -> str:
        """Build a SQL struct with the probability of being in `income_class` at `step`, by origin class."""
        by_origin = ", ".join(
            map(
                double_literal,
                np.linalg.matrix_power(probabilities, step)[:, income_class - 1],
            )
        )
        return f"struct({step} AS step, {income_class} AS income_class, array({by_origin}) AS chance)"

    outcomes = ", ".join(
        build_outcome_sql(step, income_class)
        for step in range(steps + 1)
        for income_class in CLASSES
    )
    share = sum(
        F.get("start", index) * F.get("chance", index) for index in range(len(CLASSES))
    )
    projected = regions.selectExpr("*", f"inline(array({outcomes}))")
    return projected.select("region_name", "step", "income_class", share.alias("share"))

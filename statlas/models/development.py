"""Development scores, clusters and nearest peers based on country profiles.

A profile consists of five measures for one year, each standardised over the countries that have all five. Infinite
values cannot be standardised and are treated as missing, so countries with one are excluded from the results.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlas.operators.clustering import k_means
from statlas.operators.moments import Moments, column_moments
from statlas.operators.neighbours import nearest_neighbours
from statlas.sources.workspace import checkpoint

PROFILE_MEASURES = (
    "birth_rate",
    "life_expectancy_female",
    "vulnerable_emp",
    "labor_force_fem",
    "expenditure_health",
)
PROFILE_YEAR = 2015
# The measure whose weight is made positive, so that a higher score means more developed.
SIGN_MEASURE = "life_expectancy_female"


class Profiles(NamedTuple):
    """One standardised row per country, and the moments of the measures before standardising."""

    rows: DataFrame
    moments: Moments

    @classmethod
    def from_panel(cls, panel: DataFrame, year: int = PROFILE_YEAR) -> Profiles:
        all_finite = " AND ".join(
            f"abs({name}) < double('Infinity')" for name in PROFILE_MEASURES
        )
        complete_rows = panel.filter(F.col("year") == year).filter(all_finite)
        rows = checkpoint(
            complete_rows.select("country_code", "region_name", *PROFILE_MEASURES)
        )
        moments = column_moments(rows, PROFILE_MEASURES)
        return cls(moments.standardize(rows), moments)


def index(profiles: Profiles) -> DataFrame:
    """Score each country on the first principal component of the profiles."""
    eigenvalues, eigenvectors = np.linalg.eigh(profiles.moments.correlation)
    top_components = eigenvectors[:, eigenvalues >= eigenvalues[-1] - 1e-12]
    # If the largest eigenvalues tie, use the direction in their eigenspace closest to the SIGN_MEASURE axis.
    weights = top_components @ top_components[PROFILE_MEASURES.index(SIGN_MEASURE)]
    weights = (
        weights / np.linalg.norm(weights) if weights.any() else top_components[:, 0]
    )
    score = sum(
        F.col(name) * weight for name, weight in zip(PROFILE_MEASURES, weights.tolist())
    )
    return profiles.rows.select("country_code", "region_name", score.alias("score"))


def cluster_profiles(profiles: Profiles, k: int) -> DataFrame:
    """Return each country's k-means cluster and its squared distance to the cluster mean."""
    return k_means(
        profiles.rows, "country_code", PROFILE_MEASURES, k, profiles.moments.count
    )


def find_nearest_peers(profiles: Profiles, k: int) -> DataFrame:
    """Return each country's `k` nearest neighbours, excluding itself, ranked by distance."""
    neighbours = nearest_neighbours(profiles.rows, "country_code", PROFILE_MEASURES, k)
    return neighbours.withColumnsRenamed(
        {"rank": "peer_rank", "neighbour": "peer_code"}
    )

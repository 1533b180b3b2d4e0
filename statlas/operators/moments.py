"""Means and covariances of a small set of columns, used for standardisation and linear models."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlas.functions.statistics import has_variation


class Moments(NamedTuple):
    """Row count, column means and population covariance matrix. Constant columns have exactly zero covariance."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 for entries involving a constant column."""
        scale = np.where(self.deviation > 0, self.deviation, 1.0)
        return self.covariance / np.outer(scale, scale)

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace each column with its z-score, or with 0 if it is constant."""
        return df.withColumns(
            {
                name: (
                    (F.col(name) - float(mean)) / float(stddev)
                    if stddev > 0
                    else F.lit(0.0)
                )
                for name, mean, stddev in zip(self.columns, self.mean, self.deviation)
            }
        )


def column_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the `Moments` of a small set of columns, which must not contain nulls."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    count, means, has_variance, pair_covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(has_variation(F.min(name), F.max(name)) for name in columns)),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in pairs)),
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), pair_covariance in zip(pairs, pair_covariances):
        if has_variance[i] and has_variance[j]:
            covariance[i, j] = covariance[j, i] = pair_covariance
    return Moments(
        tuple(columns), count, np.array([mean or 0.0 for mean in means]), covariance
    )

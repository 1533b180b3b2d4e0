"""Deterministic k-means whose result is independent of partitioning.

MLlib samples initial centres per partition, so the same table can cluster differently when its storage layout
changes. Here, k-means|| (Bahmani et al., 2012) samples by a hash of each row's id. Every step uses the full
dataset: sampling candidates, building the weighted summary for the restarts, selecting the best initialisation,
and Lloyd's iterations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlas.functions.names import double_literal

SAMPLING_ROUNDS = 5
OVERSAMPLING_FACTOR = 8
SEED_RESTARTS = 30
MAX_ITERATIONS = 1000
CONVERGENCE_THRESHOLD = 0.01
# A point within this squared distance of a centre is treated as equal to it, allowing for rounding error.
_SQUARED_DISTANCE_TOLERANCE = 1e-24


class _Assignment(NamedTuple):
    """The centres and means of the non-empty clusters, and the number of reassigned points."""

    centres: np.ndarray
    means: np.ndarray
    moved: int


@dataclass(frozen=True)
class _Points:
    """Distributed k-means operations over all points. Each pass collects a bounded number of rows."""

    rows: DataFrame
    id_column: str
    features: Sequence[str]

    def squared_distances(self, centres: np.ndarray) -> Column:
        centres_sql = ", ".join(
            f"array({', '.join(map(double_literal, centre))})" for centre in centres
        )
        distance_sql = " + ".join(
            f"pow({name} - _centre[{axis}], 2)"
            for axis, name in enumerate(self.features)
        )
        return F.expr(f"transform(array({centres_sql}), _centre -> {distance_sql})")

    def gap(self, centres: np.ndarray) -> Column:
        return F.array_min(self.squared_distances(centres))

    def closest(self, centres: np.ndarray) -> Column:
        distances = self.squared_distances(centres)
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def candidates(self, sample_size: int) -> np.ndarray:
        """Sample candidate centres, weighted by squared distance to the nearest existing candidate.

        A cluster with no candidate yet, however small, gains a larger share of the weight in each round.
        """
        centres = np.empty((0, len(self.features)))
        for round_index in range(SAMPLING_ROUNDS):
            uniform = (
                F.shiftrightunsigned(F.xxhash64(F.lit(round_index), self.id_column), 12)
                + 0.5
            ) / 2**52
            priority = (self.gap(centres) if round_index else F.lit(1.0)) / -F.log(
                uniform
            )
            ranked = self.rows.withColumn("_pull", priority).orderBy(
                F.desc("_pull"), self.id_column
            )
            sampled = [
                point
                for score, *point in ranked.select("_pull", *self.features).take(
                    sample_size
                )
                if score > 0
            ]
            centres = np.unique(np.vstack([centres, *sampled]), axis=0)
            if len(sampled) < sample_size:
                break
        return centres

    def summary(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and count of the points nearest to each candidate."""
        groups = self.rows.withColumn("_candidate", self.closest(candidates)).groupBy(
            "_candidate"
        )
        _, means, counts = zip(
            *sorted(
                groups.agg(F.array(*map(F.avg, self.features)), F.count("*")).collect()
            )
        )
        # Round here and below so that floating-point noise in distributed sums cannot affect the result.
        return np.round(means, 9), np.array(counts, float)

    def cheapest(self, solutions: list[np.ndarray]) -> np.ndarray:
        """Return the solution with the lowest mean squared distance from each point to its nearest centre."""
        costs = self.rows.agg(
            F.array(*(F.avg(self.gap(centres)) for centres in solutions))
        ).first()[0]
        return solutions[np.argmin(np.float32(costs))]

    def top_up(self, centres: np.ndarray, k: int) -> np.ndarray:
        """Add the farthest points as centres until there are `k` or every point coincides with a centre."""
        while len(centres) < k:
            distances = self.rows.withColumn("_gap", self.gap(centres))
            distance, *farthest = (
                distances.orderBy(F.desc("_gap"), self.id_column)
                .select("_gap", *self.features)
                .first()
            )
            if distance < _SQUARED_DISTANCE_TOLERANCE:
                break
            centres = np.vstack([centres, farthest])
        return centres

    def assign(self, centres: np.ndarray, previous_centres: np.ndarray) -> _Assignment:
        """Assign each point to its nearest centre and count reassignments relative to `previous_centres`."""
        cluster_stats = (
            self.rows.withColumns(
                {
                    "cluster": self.closest(centres),
                    "earlier": self.closest(previous_centres),
                }
            )
            .groupBy("cluster")
            .agg(
                F.array(*map(F.avg, self.features)),
                F.count_if(F.col("cluster") != F.col("earlier")),
            )
        )
        cluster_ids, means, reassigned_counts = zip(*sorted(cluster_stats.collect()))
        return _Assignment(
            centres[list(cluster_ids)], np.array(means), sum(reassigned_counts)
        )


def _generate_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the distinct solutions of several weighted k-means++ runs; fewer than `k` points give fewer centres."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def run_local_k_means() -> np.ndarray:
        centres, sampling_weights = points[:0], weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            labels = squared_distances(centres).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            means = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            if np.array_equal(means, centres):
                break
            centres = means
        return np.unique(centres, axis=0)

    return list(
        {
            centres.tobytes(): centres
            for centres in (run_local_k_means() for _ in range(SEED_RESTARTS))
        }.values()
    )


def _fit_until_converged(points: _Points, k: int, count: int) -> _Assignment:
    summary = points.summary(points.candidates(OVERSAMPLING_FACTOR * k))
    initial_centres = points.cheapest(_generate_initial_centres(*summary, k))
    current = points.assign(initial_centres, initial_centres)
    for _ in range(MAX_ITERATIONS):
        new_centres = points.top_up(current.means, k)
        updated = points.assign(new_centres, current.centres)
        if (
            len(new_centres) == len(current.centres)
            and updated.moved <= CONVERGENCE_THRESHOLD * count
        ):
            return current
        current = updated
    raise ArithmeticError(f"the clusters did not settle in {MAX_ITERATIONS} iterations")


def k_means(
    df: DataFrame, id_column: str, features: Sequence[str], k: int, count: int
) -> DataFrame:
    """Return each row's `cluster_id` and its `squared_distance` to the cluster mean.

    The features must be standardised and `count` is the number of rows. `df` is scanned once per iteration,
    until updating the centres to the cluster means would reassign at most `CONVERGENCE_THRESHOLD * count` rows.
    """
    points = _Points(df, id_column, features)
    origin = np.zeros((1, len(features)))
    centres, means, _ = (
        _fit_until_converged(points, k, count)
        if count
        else _Assignment(origin, origin, 0)
    )
    distance = F.get(points.squared_distances(means), "cluster_id").alias(
        "squared_distance"
    )
    return df.withColumn("cluster_id", points.closest(centres)).select(
        id_column, "cluster_id", distance
    )

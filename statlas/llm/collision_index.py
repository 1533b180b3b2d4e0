"""Query-aware locality-sensitive hashing by collision counting (Gan et al., 2012; Huang et al., 2015).

Each hash function is a random projection, stored as a sorted array. A vector collides with a query if its
projection falls in a bucket centred on the query's. Nearby vectors collide in more projections than distant
ones, so only candidates that reach a collision threshold are scored exactly. Increasing the search radius needs
no rehashing: the buckets widen, and only the newly covered entries are counted.
"""

import math
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

# Bucket half-width as a multiple of the radius. Wider buckets separate distances slightly better but cost more to count.
BUCKET_WIDTH_FACTOR = 1.0
INITIAL_RADIUS = 1 / 8
RADIUS_GROWTH_FACTOR = 2


class LSHConfig(NamedTuple):
    """LSH parameters: number of projections, false-negative rate at the search radius, and random seed."""

    projections: int = 128
    miss_rate: float = 0.05
    seed: int = 0

    def collision_threshold(self) -> int:
        """Return the collision count that a vector at the search radius reaches with probability `1 - miss_rate`.

        The threshold is independent of the radius.
        """
        collision_prob = 2 * NormalDist().cdf(BUCKET_WIDTH_FACTOR) - 1
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.floor(
            NormalDist(self.projections * collision_prob, stddev).inv_cdf(
                self.miss_rate
            )
        )


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling keeps cosines exact and avoids over/underflow."""
    scaled = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    )
    return scaled, np.sqrt((scaled * scaled).sum(axis=-1))


class CollisionIndex:
    """A cosine similarity index over one block of finite, non-zero vectors."""

    def __init__(self, vectors: np.ndarray, config: LSHConfig):
        self._vectors, self._norms = _scale_vectors(vectors)
        self._threshold = config.collision_threshold()
        self._directions = np.random.default_rng(config.seed).standard_normal(
            (config.projections, vectors.shape[1])
        )
        projected = self._directions @ self._vectors.T / self._norms
        order = np.argsort(projected, axis=1)
        # Shift the sorted projections into disjoint ranges of one array, so one search call covers every bucket.
        self._extent = np.abs(projected).max() + 1
        self._origins = 2 * self._extent * np.arange(config.projections)
        self._axis = (
            np.take_along_axis(projected, order, axis=1) + self._origins[:, None]
        ).ravel()
        self._rows = order.ravel().astype(np.min_scalar_type(len(vectors)))

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for the `k` nearest neighbours and return all scored rows and their cosines, most similar first.

        The radius, a distance between unit vectors, grows until it contains `k` scored rows. Ties are broken by
        row order. Rows flagged in the `excluded` mask are never returned.
        """
        query, norm = _scale_vectors(query)
        centres = self._directions @ query / norm
        collisions = np.zeros(len(excluded), np.int64)
        cosines = np.full(len(excluded), -np.inf)
        is_pending = ~excluded
        low = high = self._locate(centres)
        radius = INITIAL_RADIUS
        while is_pending.any():
            new_low, new_high = self._locate(
                centres - BUCKET_WIDTH_FACTOR * radius
            ), self._locate(centres + BUCKET_WIDTH_FACTOR * radius)
            new_rows = [
                self._rows[start:stop]
                for start, stop in zip(new_low + high, low + new_high, strict=True)
            ]
            collisions += np.bincount(
                np.concatenate(new_rows), minlength=len(collisions)
            )
            low, high = new_low, new_high

            candidates = np.flatnonzero(is_pending & (collisions >= self._threshold))
            cosines[candidates] = np.einsum(
                "ij,j->i", self._vectors[candidates], query
            ) / (self._norms[candidates] * norm)
            is_pending[candidates] = False
            kth_cosine = np.partition(cosines, -k)[-k] if k <= len(cosines) else -np.inf
            kth_distance = math.sqrt(max(2 - 2 * kth_cosine, 0))
            if kth_distance <= radius:
                break
            radius = min(RADIUS_GROWTH_FACTOR * radius, kth_distance)

        scored_rows = np.flatnonzero(np.isfinite(cosines))
        ranked_rows = scored_rows[np.argsort(-cosines[scored_rows], kind="stable")]
        return ranked_rows, cosines[ranked_rows]

    def _locate(self, values: np.ndarray) -> list[int]:
        return np.searchsorted(
            self._axis, np.clip(values, -self._extent, self._extent) + self._origins
        ).tolist()

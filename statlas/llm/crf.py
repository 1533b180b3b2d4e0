"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

With two labels, each message is a scalar: the log-odds of label 1. Sequences are concatenated into one array and
delimited by offsets.
"""

from dataclasses import dataclass

import numpy as np

from statlas.llm.training import minimise, sigmoid

FIRST_SEGMENT_LENGTH = 128


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission score `features @ weights` for label 1 and self-transition score `stickiness`."""

    weights: np.ndarray
    stickiness: float

    def marginals(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given emission scores `features @ weights`."""
        forward, backward = self._beliefs(emissions, offsets)
        return sigmoid(forward + backward - emissions)

    def _beliefs(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward log-odds at each position. Both include that position's emission score."""
        return (
            self._forward(emissions, offsets),
            self._forward(emissions[::-1], len(emissions) - offsets[::-1])[::-1],
        )

    def _forward(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the forward pass, vectorised across segments to avoid one NumPy call per position on long sequences.

        The pass repeats, doubling the segment length, until the messages between segments stop changing. The result
        then exactly matches a sequential pass. Convergence is fast because a position's influence decays with distance.
        """
        beliefs = emissions.copy()
        segment_length = FIRST_SEGMENT_LENGTH
        while True:
            split_points = np.setdiff1d(
                np.arange(0, len(emissions), segment_length), offsets
            )
            segment_offsets = np.union1d(offsets, split_points)
            positions = segment_offsets[:-1]
            ends = segment_offsets[1:]
            while (has_next := positions + 1 < ends).any():
                positions = positions[has_next] + 1
                ends = ends[has_next]
                beliefs[positions] = emissions[positions] + self._message(
                    beliefs[positions - 1]
                )
            boundary_beliefs = emissions[split_points] + self._message(
                beliefs[split_points - 1]
            )
            if np.array_equal(boundary_beliefs, beliefs[split_points]):
                return beliefs
            beliefs[split_points], segment_length = boundary_beliefs, 2 * segment_length

    def _message(self, belief: np.ndarray) -> np.ndarray:
        return np.logaddexp(belief + self.stickiness, 0) - np.logaddexp(
            belief, self.stickiness
        )

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the negative log-likelihood gradient w.r.t. weights and stickiness: expected minus observed counts."""
        emissions = features @ self.weights
        forward, backward = self._beliefs(emissions, offsets)
        right = np.delete(np.arange(len(labels)), offsets[:-1])
        left_beliefs = forward[right - 1]
        right_beliefs = backward[right]
        same_label_prob = sigmoid(
            self.stickiness
            + np.logaddexp(left_beliefs + right_beliefs, 0)
            - np.logaddexp(left_beliefs, right_beliefs)
        )
        weight_gradient = (sigmoid(forward + backward - emissions) - labels) @ features
        return np.append(
            weight_gradient,
            (same_label_prob - (labels[right - 1] == labels[right])).sum(),
        )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float,
    steps: int,
) -> LinearChainCRF:
    """Fit a CRF by maximising the log-likelihood minus `l2_penalty / 2 * ||params||^2`. Sequences must be non-empty."""

    def gradient(params: np.ndarray) -> np.ndarray:
        return (
            LinearChainCRF(params[:-1], params[-1]).gradient(features, labels, offsets)
            + l2_penalty * params
        )

    params = minimise(gradient, np.zeros(features.shape[1] + 1), steps, rate=0.2)
    return LinearChainCRF(params[:-1], float(params[-1]))

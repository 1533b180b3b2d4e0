"""Correlations across many columns with missing values, using pairwise-complete observations.

Each task aggregates its partition into one set of column-by-column matrices, and only those are shuffled. Rows are
never exploded into pairs.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlas.functions.statistics import pearson, has_variation
from statlas.operators.small_tables import create_local_df

_SIDES = ("a", "b")
_PARTIAL_SCHEMA = """
    a long, b long, count double, products double,
    mean_a double, squares_a double, lowest_a double, highest_a double,
    mean_b double, squares_b double, lowest_b double, highest_b double
"""


class _PairwiseMomentAccumulator:
    """Running moments of all column pairs. Entry [a, b] describes column b over rows where a and b are non-null."""

    def __init__(self, num_columns: int):
        self.count, self.mean, self.squares, self.products = np.zeros(
            (4, num_columns, num_columns)
        )
        self.lowest, self.highest = np.full((2, num_columns, num_columns), np.nan)

    def add(self, values: np.ndarray) -> None:
        """Accumulate a batch with NaN for missing values. Sums are centred per pair to stay precise despite outliers."""
        count, mean, squares, products = np.zeros((4, *self.count.shape))
        for a, column in enumerate(values.T):
            rows = values[~np.isnan(column)]
            if not len(rows):
                continue
            is_present = ~np.isnan(rows)
            count[a] = is_present.sum(axis=0)
            divisor = np.maximum(count[a], 1)
            mean[a] = np.where(is_present, rows, 0).sum(axis=0) / divisor
            centred = np.where(is_present, rows - mean[a], 0)
            squares[a] = np.einsum("rb,rb->b", centred, centred)
            means_a = rows[:, a] @ is_present / divisor
            products[a] = rows[:, a] @ centred - means_a * centred.sum(axis=0)
            self.lowest[a] = np.fmin(self.lowest[a], np.fmin.reduce(rows))
            self.highest[a] = np.fmax(self.highest[a], np.fmax.reduce(rows))
        self._merge(count, mean, squares, products)

    def _merge(
        self,
        count: np.ndarray,
        mean: np.ndarray,
        squares: np.ndarray,
        products: np.ndarray,
    ) -> None:
        """Merge a batch's centred sums using the parallel update of Chan, Golub and LeVeque."""
        delta = mean - self.mean
        batch_weight = count / np.maximum(self.count + count, 1)
        self.squares += squares + self.count * batch_weight * delta**2
        self.products += products + self.count * batch_weight * delta * delta.T
        self.mean += batch_weight * delta
        self.count += count

    def to_frame(self) -> pd.DataFrame:
        a, b = np.nonzero(np.triu(self.count, 1))
        columns = {
            "a": a,
            "b": b,
            "count": self.count[a, b],
            "products": self.products[a, b],
        }
        column_stats = {
            "mean": self.mean,
            "squares": self.squares,
            "lowest": self.lowest,
            "highest": self.highest,
        }
        for name, matrix in column_stats.items():
            columns[f"{name}_a"] = matrix[b, a]
            columns[f"{name}_b"] = matrix[a, b]
        return pd.DataFrame(columns)


def _merge_partial_moments(partials: DataFrame) -> DataFrame:
    """Merge partial moments (one row per pair and partition), correcting for each mean's offset from the global mean."""
    count = F.col("count")
    pair_window = Window.partitionBy(*_SIDES)
    mean_deltas = {
        f"shift_{side}": F.col(f"mean_{side}")
        - F.sum(count * F.col(f"mean_{side}")).over(pair_window) / F.col("pair_count")
        for side in _SIDES
    }

    def merge_mean(side: str) -> Column:
        return (F.sum(count * F.col(f"mean_{side}")) / F.sum(count)).alias(
            f"mean_{side}"
        )

    def merge_moment(sum_column: str, left: str, right: str) -> Column:
        return F.sum(
            F.col(sum_column) + count * F.col(f"shift_{left}") * F.col(f"shift_{right}")
        ) / F.sum(count)

    def merge_variance(side: str) -> Column:
        values_vary = has_variation(F.min(f"lowest_{side}"), F.max(f"highest_{side}"))
        return (
            F.when(values_vary, merge_moment(f"squares_{side}", side, side))
            .otherwise(0.0)
            .alias(f"variance_{side}")
        )

    return (
        partials.withColumn("pair_count", F.sum(count).over(pair_window).cast("bigint"))
        .withColumns(mean_deltas)
        .groupBy(*_SIDES, "pair_count")
        .agg(
            *map(merge_mean, _SIDES),
            *map(merge_variance, _SIDES),
            merge_moment("products", *_SIDES).alias("covariance"),
        )
    )


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count, means, variances and covariance of each column pair with at least one complete row.

    `a` and `b` are indices into `columns`, with a < b. A column constant over those rows has exactly zero variance.
    """

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accumulator = _PairwiseMomentAccumulator(len(columns))
        with np.errstate(invalid="ignore", over="ignore"):
            for batch in batches:
                accumulator.add(np.ascontiguousarray(batch.to_numpy(float)))
        yield accumulator.to_frame()

    return _merge_partial_moments(
        df.select(*columns).mapInPandas(aggregate_partition, _PARTIAL_SCHEMA)
    )


def correlation_table(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair in `labels`, which maps column names to output labels.

    Each pair uses the rows where both values are non-null. The correlation is null if either is constant on those rows.
    """
    pairs = [
        (a, b, label_a, label_b)
        for (a, label_a), (b, label_b) in combinations(enumerate(labels.values()), 2)
    ]
    pairs_df = create_local_df(
        df.sparkSession, pairs, "a long, b long, label_a string, label_b string"
    )
    # The moments are safe to broadcast: at most one row per column pair.
    return pairs_df.join(
        F.broadcast(pairwise_moments(df, list(labels))), ["a", "b"], "left"
    ).select(
        "label_a",
        "label_b",
        F.coalesce("pair_count", F.lit(0)).alias("pair_count"),
        pearson(F.col("covariance"), F.col("variance_a"), F.col("variance_b")).alias(
            "correlation"
        ),
    )

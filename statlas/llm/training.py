"""Bounded, deterministic sampling of training data, and the optimiser used to fit models."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlas.functions.names import column
from statlas.functions.values import map_codes
from statlas.llm.words import sanitise_text
from statlas.operators.small_tables import collect_bounded
from statlas.sources.workspace import materialize

MAX_STRATA = 500


class SampleLimits(NamedTuple):
    """The maximum number of rows and bytes of text in a training sample.

    For models that keep per-line state, each line break counts as an extra `line_bytes` bytes.
    """

    rows: int
    text_bytes: int
    line_bytes: int = 0


def bounded_sample(
    examples: DataFrame, limits: SampleLimits, per: Sequence[str] = ()
) -> DataFrame:
    """Sample distinct rows of `examples`, stratified by the `per` columns, applying `limits` to each stratum.

    Adds the sampling key `ticket`, a hash of `text`. Texts are never truncated, so any that exceed an eighth of the
    byte limit are excluded. A first pass measures each stratum, so the second can filter it to about twice the
    limit before the shuffle. Raises an error if there are more than `MAX_STRATA` strata.
    """
    row_bytes = F.octet_length("text") + 1
    sample_key = F.col("ticket")
    if limits.line_bytes:
        row_bytes += (
            F.regexp_count("text", F.lit("\n")).cast("long") * limits.line_bytes
        )
    eligible = examples.filter(row_bytes <= limits.text_bytes // 8).withColumns(
        {"ticket": F.xxhash64("text"), "stratum": F.xxhash64(F.lit(0), *per)}
    )
    target_rows = F.least(F.lit(limits.rows), limits.text_bytes / F.avg(row_bytes))
    rates_df = eligible.groupBy("stratum").agg(
        2 * target_rows / F.approx_count_distinct(sample_key)
    )
    rates = dict(collect_bounded(rates_df, MAX_STRATA, f"values of {', '.join(per)}"))
    sampling_rate = map_codes(F.col("stratum"), rates) if rates else F.lit(1.0)
    sampled = eligible.filter(sample_key / 2.0**64 + 0.5 <= sampling_rate).distinct()

    cumulative_window = Window.partitionBy("stratum").orderBy(
        sample_key, *examples.columns
    )
    within_limits = (F.count("*").over(cumulative_window) <= limits.rows) & (
        F.sum(row_bytes).over(cumulative_window) <= limits.text_bytes
    )
    return (
        sampled.withColumn("fits", within_limits)
        .filter("fits")
        .select(*examples.columns, sample_key)
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    limits: SampleLimits,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return a bounded sample of `text`, `label` and `ticket` from the documents labelled 0 or 1 in `labels`.

    IDs are sampled first, so at most `limits.rows` labels are broadcast and the corpus is never shuffled.
    Null IDs and other label values are ignored; a document with both labels yields one example per label.
    """
    join_key = column(id_column).alias("id")
    valid_labels = labels.select(
        join_key, column(label_column).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    matched_labels = valid_labels.distinct().join(
        docs.select(join_key).distinct(), "id"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("id"), "label").limit(
        limits.rows
    )
    examples = docs.select(join_key, column(text_column).alias("text")).join(
        F.broadcast(sampled_labels), "id"
    )
    sample = bounded_sample(
        materialize(examples.select(sanitise_text("text").alias("text"), "label")),
        limits,
    )
    return sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run full-batch Adam with a learning rate that decays linearly to zero, clipping parameters below at `floor`."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params = np.maximum(params - rate * (1 - step / (steps + 1)) * direction, floor)
    return params

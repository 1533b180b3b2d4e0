"""Deduplication and aggregation helpers shared by the streaming queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    Unlike `dropDuplicates`, this uses partial aggregation before the shuffle, so a heavily duplicated row does not
    cause skew. Batches are identified by `current_timestamp`, which is constant within a batch and keeps the same
    value when the batch is replayed.
    """
    grouped = stream_df.withColumn("_batch", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all remaining columns."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )

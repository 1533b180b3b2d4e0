"""Group near-duplicate candidates into pools so that every candidate pair shares at least one pool."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlas.llm.batches import apply_kernel
from statlas.llm.selection import broadcast_ids_if_small
from statlas.llm.superminhash import shingle_sets
from statlas.operators.joins import join_dimension
from statlas.sources.workspace import materialize


def pool_candidates(texts: DataFrame, bucket_entries: DataFrame) -> DataFrame:
    """Return distinct (`id`, `text`, `pool`) rows such that ids sharing a `bucket` in `bucket_entries` share a pool.

    Near duplicates collide in many buckets, so buckets are merged to avoid shuffling the same text repeatedly. Each
    bucket is keyed by its minimum id, the `leader`, and assigned to the pool of the smallest id that shares any
    bucket with that leader.
    """
    id_ranges = bucket_entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    shared_buckets = broadcast_ids_if_small(
        id_ranges.filter("leader < last").select("bucket", "leader")
    )
    bucket_members = (
        join_dimension(bucket_entries, shared_buckets, ["bucket"], "inner")
        .select("leader", "id")
        .dropna()
        .distinct()
    )
    leader_to_pool = (
        bucket_members.groupBy("id")
        .agg(F.min("leader").alias("pool"))
        .withColumnRenamed("id", "leader")
    )
    pool_members = (
        join_dimension(bucket_members, leader_to_pool, ["leader"], "inner")
        .select("pool", "id")
        .distinct()
    )
    return materialize(
        join_dimension(
            texts.select("id", "text"),
            broadcast_ids_if_small(pool_members),
            ["id"],
            "inner",
        ).distinct()
    )


def rare_shingle_buckets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return (`id`, `bucket`) rows such that every similar pair among the distinct `texts` shares a bucket.

    Uses prefix filtering. With each text's shingles ranked by descending frequency, the overlap of two texts is at
    most the rank of their rarest shared shingle. A shingle is therefore used as a bucket only if its rank (`reach`)
    meets the required overlap. Boilerplate shared by many pages sorts too early to generate candidates.
    """

    def kernel(batch: pa.Array) -> list:
        return [
            [shingles.view(np.int64) for shingles in shingle_sets(batch, shingle_words)]
        ]

    def can_meet_threshold(other_size_column: str) -> Column:
        union_size = F.col("size") + F.col(other_size_column) - F.col("reach")
        return (
            F.col("reach") * threshold.denominator >= union_size * threshold.numerator
        )

    with_shingles = apply_kernel(
        texts, F.col("text"), "shingles array<bigint>", lambda: kernel
    )
    with_sizes = with_shingles.withColumns(
        {"text_hash": F.xxhash64("text"), "size": F.size("shingles").cast("long")}
    )
    postings = with_sizes.select(
        "id", "text_hash", "size", F.explode("shingles").alias("bucket")
    )
    shared_shingles = materialize(
        postings.groupBy("bucket").count().filter("count > 1")
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("id", "text_hash").orderBy(F.desc("count"), "bucket"))
        .cast("long")
    )
    ranked = join_dimension(postings, shared_shingles, ["bucket"], "inner").withColumn(
        "reach", rank
    )
    rare_shingles = materialize(
        ranked.filter(can_meet_threshold("reach")).drop("text_hash", "count")
    )

    # In a similar pair, the smaller text must pass the filter against its own size, and the larger text against
    # the size of the smallest such text in the bucket.
    min_sizes = (
        rare_shingles.filter(can_meet_threshold("size"))
        .groupBy("bucket")
        .agg(F.min("size").alias("smallest"))
    )
    return (
        join_dimension(rare_shingles, min_sizes, ["bucket"], "inner")
        .filter(can_meet_threshold("smallest"))
        .select("id", "bucket")
    )

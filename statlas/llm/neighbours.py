"""Approximate nearest neighbours by cosine similarity, using a collision-counting LSH index per vector block."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statlas.functions.names import column
from statlas.llm.collision_index import CollisionIndex, LSHConfig
from statlas.operators.joins import join_dimension
from statlas.sources.workspace import materialize

BLOCK_BYTES = 32 * 2**20
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "neighbour_id": pa.int64(), "cosine": pa.float64()}
)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    lsh_config: LSHConfig = LSHConfig(),
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate top `k` per query as `query_id`, 1-based `rank`, `neighbour_id` and exact `cosine`.

    Both inputs are hash-partitioned by integer id into blocks of about `block_bytes` in memory, so identical vectors
    do not cause skew. Every vector is indexed, and each query block is searched against each vector block.

    A query never matches its own id, and returns all other vectors if there are at most `k`. Ties are broken by
    ascending id. Rows with a null id are dropped, as are vectors that are null, zero or have a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate ids are resolved by keeping the smallest
    vector. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_block(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(vector_block):
            return _RESULT_SCHEMA.empty_table()
        ids, matrix = _unpack(vector_block.sort_by("id"))
        index = CollisionIndex(matrix, lsh_config)
        results = []
        for query_id, query in zip(*_unpack(query_block), strict=True):
            rows, cosines = index.search(query, k, excluded=ids == query_id)
            results.append(
                (np.full(len(rows[:k]), query_id), ids[rows[:k]], cosines[:k].copy())
            )
        return pa.table(
            [np.concatenate(values) for values in zip(*results, strict=True)],
            _RESULT_SCHEMA,
        )

    valid_queries, valid_vectors = (
        materialize(_get_valid_vectors(df, id_column, vector_column))
        for df in (queries, vectors)
    )
    query_block_counts = valid_queries.groupBy("length").agg(
        _block_count(0, block_bytes).alias("query_blocks")
    )
    vector_block_counts = valid_vectors.groupBy("length").agg(
        _block_count(lsh_config.projections, block_bytes).alias("vector_blocks")
    )
    block_counts = materialize(query_block_counts.join(vector_block_counts, "length"))

    def group_by_block_pair(df: DataFrame, block_column: str, other_block_column: str):
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_block_column}s") - 1)
        )
        replicated = join_dimension(df, block_counts, ["length"], "inner").select(
            "id",
            "vector",
            "length",
            F.pmod(F.xxhash64("id"), f"{block_column}s").alias(block_column),
            other_block_ids.alias(other_block_column),
        )
        return replicated.groupBy("length", "query_block", "vector_block")

    cogrouped = group_by_block_pair(
        valid_queries, "query_block", "vector_block"
    ).cogroup(group_by_block_pair(valid_vectors, "vector_block", "query_block"))
    candidates = cogrouped.applyInArrow(
        search_block, "query_id bigint, neighbour_id bigint, cosine double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("cosine"), "neighbour_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "neighbour_id", "cosine"
    ).filter(F.col("rank") <= k)


def _get_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one finite, non-zero `vector` per `id`, with its dimension as `length`."""
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return (
        valid_vectors.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )


def _block_count(num_projections: int, block_bytes: int) -> Column:
    """Return the number of blocks a group needs, assuming 8 bytes per component and 16 per projection."""
    return F.ceil(F.sum(8 * F.col("length") + 16 * num_projections) / block_bytes)


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), pc.list_flatten(table["vector"]).to_numpy().astype(
        np.float64
    ).reshape(len(table), -1)

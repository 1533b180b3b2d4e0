"""Exact verification of near-duplicate candidates in bounded-size blocks, without materializing candidate pairs.

Candidates are grouped into pools, within which any pair may be similar. Each task compares the full shingle sets in
one block of a pool and emits one edge per document, to the smallest node connected to it in that block.

A pool too large for one block is split into several, with a few anchor documents replicated to all of them.
Documents connected to a majority of the anchors are in the same component regardless of block, and need no further
comparison. Only the remaining unanchored documents (`is_stray`) are compared with all other blocks of their pool.
A pool with many unanchored documents, such as many clusters of pages sharing a template, is first split into finer
pools by its rare shingles. The cost of a large group of near duplicates or templated pages is therefore linear in
its size, and no connection is missed.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlas.llm.pools import pool_candidates, rare_shingle_buckets
from statlas.llm.ragged import lengths_to_offsets, offsets_to_segment_ids
from statlas.llm.superminhash import shingle_sets
from statlas.llm.union_find import find_roots
from statlas.operators.columns import union_all
from statlas.operators.joins import join_dimension
from statlas.sources.workspace import materialize

BLOCK_BYTES = 4 * 2**20
# Shorter texts count as this size, which limits a block to about a thousand documents.
MIN_TEXT_BYTES = 4096
NUM_ANCHORS = 15
# With up to this many unanchored blocks, comparing against the whole pool shuffles less than counting its shingles.
FEW_STRAY_BLOCKS = 4
SHINGLES_PER_BATCH = 2048
MEMBER_KEY = ("pool", "id", "text_hash")


def find_similar_pairs(
    sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of non-empty sets whose Jaccard similarity is at least `threshold`.

    Intersection sizes come from multiplying the incidence matrix by its transpose, using only shared elements.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_first = np.append(True, np.diff(elements[order]) != 0)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = offsets_to_segment_ids(lengths_to_offsets(sizes))[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, columns.max(initial=-1) + 1, SHINGLES_PER_BATCH):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + SHINGLES_PER_BATCH])
        )
        incidence = np.zeros(
            (len(sets), columns[batch_slice][-1] - start + 1), np.float32
        )
        incidence[rows[batch_slice], columns[batch_slice] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    min_overlaps = -(
        np.add.outer(sizes, sizes)
        * -threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )
    return np.nonzero(np.triu(overlaps >= min_overlaps, 1))


def build_verified_edges(
    candidates: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    block_bytes: int,
    *,
    refine: bool = True,
) -> DataFrame:
    """Return (`node`, `root`) edges that connect all similar pairs within each pool.

    Documents are connected only if a chain of similar pairs joins them. `candidates` must have distinct rows of
    `pool`, `id` and `text`, and is scanned several times. If `refine` is false, pools are never split into finer
    pools, regardless of how many unanchored documents they contain.
    """

    def find_block_components(block_rows: pa.Table) -> pa.Table:
        sets = shingle_sets(block_rows["text"], shingle_words)
        nodes, node_indices = np.unique(
            block_rows["node"].to_numpy(), return_inverse=True
        )
        left, right = find_similar_pairs(sets, threshold)
        roots = find_roots(len(nodes), node_indices[left], node_indices[right])[
            node_indices
        ]
        anchor_counts = np.bincount(
            roots[block_rows["is_anchor"].to_numpy()], minlength=len(nodes)
        )
        with_roots = block_rows.drop_columns("text").append_column(
            "root", pa.array(nodes[roots])
        )
        return with_roots.append_column(
            "is_stray", pa.array(2 * anchor_counts[roots] <= anchor_counts.sum())
        )

    def compare_within_blocks(assignments: DataFrame, *block_keys: str) -> DataFrame:
        schema = f"{assignments.drop('text').schema.toNullable().toDDL()}, root bigint, is_stray boolean"
        return assignments.groupBy("pool", *block_keys).applyInArrow(
            find_block_components, schema
        )

    texts = candidates.withColumn("text_hash", F.xxhash64("text"))
    block_edges = materialize(
        compare_within_blocks(_block_seats(texts, block_bytes), "block")
    )
    split_pool_members = block_edges.filter(
        (F.col("blocks") > 1) & (F.col("block") == _assign_block("blocks"))
    )
    num_unanchored_blocks = _block_count(F.col("weight"), block_bytes).alias(
        "stray_blocks"
    )
    unresolved_pools = (
        split_pool_members.filter("is_stray").groupBy("pool").agg(num_unanchored_blocks)
    )
    needs_refinement = F.lit(refine) & (F.col("stray_blocks") > FEW_STRAY_BLOCKS)
    any_to_refine, any_to_compare = unresolved_pools.agg(
        F.bool_or(needs_refinement), F.bool_or(~needs_refinement)
    ).first()

    edge_dfs = [block_edges]
    if any_to_compare:
        assignments = _stray_seats(
            join_dimension(
                split_pool_members,
                unresolved_pools.filter(~needs_refinement),
                ["pool"],
                "inner",
            )
        )
        edge_dfs.append(
            compare_within_blocks(
                join_dimension(assignments, texts, MEMBER_KEY, "inner"),
                "block",
                "stray_block",
            )
        )
    if any_to_refine:
        docs_to_refine = materialize(
            join_dimension(
                candidates,
                unresolved_pools.filter(needs_refinement),
                ["pool"],
                "left_semi",
            )
            .drop("pool")
            .distinct()
        )
        refined_candidates = pool_candidates(
            docs_to_refine,
            rare_shingle_buckets(docs_to_refine, shingle_words, threshold),
        )
        edge_dfs.append(
            build_verified_edges(
                refined_candidates, shingle_words, threshold, block_bytes, refine=False
            )
        )
    return union_all([edges.select("node", "root") for edges in edge_dfs])


def _assign_block(block_count_column: str) -> Column:
    return F.pmod("text_hash", block_count_column)


def _all_block_ids(block_count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_column) - 1)


def _block_count(row_bytes: Column, block_bytes: int) -> Column:
    return F.least(F.ceil(F.sum(row_bytes) / block_bytes), F.count(row_bytes))


def _block_seats(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each candidate to one `block` of its pool by hash, and replicate anchors to all of the pool's `blocks`."""
    weighted = candidates.withColumn(
        "weight", F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_BYTES))
    )
    num_blocks = _block_count(F.col("weight"), block_bytes)
    # Limit a pool's anchors to about half a block.
    anchor_interval = F.greatest(2 * num_blocks, F.ceil(F.count("*") / NUM_ANCHORS))
    pools = weighted.groupBy("pool").agg(
        num_blocks.alias("blocks"), anchor_interval.alias("anchor_gap")
    )
    is_anchor = F.pmod(F.xxhash64("text_hash", "pool"), "anchor_gap") == 0
    block_ids = F.when(is_anchor, _all_block_ids("blocks")).otherwise(
        F.array(_assign_block("blocks"))
    )
    return join_dimension(weighted, pools, ["pool"], "inner").select(
        *weighted.columns,
        "blocks",
        F.col("id").alias("node"),
        is_anchor.alias("is_anchor"),
        F.explode(block_ids).alias("block"),
    )


def _stray_seats(members: DataFrame) -> DataFrame:
    """Pair each of a pool's `stray_blocks` with each of its `blocks`, using each text's current root as its node."""

    def make_block_pair(block: Column, unanchored_block: Column) -> Column:
        return F.struct(block.alias("block"), unanchored_block.alias("stray_block"))

    member_pairs = F.transform(
        _all_block_ids("stray_blocks"),
        lambda block_id: make_block_pair(_assign_block("blocks"), block_id),
    )
    unanchored_pairs = F.transform(
        _all_block_ids("blocks"),
        lambda block_id: make_block_pair(block_id, _assign_block("stray_blocks")),
    )
    block_pairs = F.when(
        F.col("is_stray"), F.concat(member_pairs, unanchored_pairs)
    ).otherwise(member_pairs)
    return members.select(
        *MEMBER_KEY,
        F.col("root").alias("node"),
        F.lit(False).alias("is_anchor"),
        F.inline(block_pairs),
    )

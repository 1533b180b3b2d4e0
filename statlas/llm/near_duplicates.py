"""Near-duplicate detection: SuperMinHash signatures, LSH banding, exact verification and union-find.

A single pass computes each text's fingerprint and band keys. Documents with identical shingle sets are
deduplicated before any comparison, and only the remaining texts that share a band are read again.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from statlas.functions.names import column
from statlas.llm.batches import apply_kernel
from statlas.llm.pools import pool_candidates
from statlas.llm.ragged import to_list_array
from statlas.llm.selection import IdSet, find_duplicate_ids
from statlas.llm.superminhash import band_keys, choose_band_params, shingle_sets
from statlas.llm.union_find import connected_components
from statlas.llm.verification import BLOCK_BYTES, build_verified_edges
from statlas.llm.words import sanitise_text
from statlas.operators.joins import join_dimension
from statlas.sources.workspace import materialize


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents share an edge if the Jaccard similarity of their word shingle sets is greater than or equal to
    `threshold`. Every edge is verified on the full sets. Banding misses a pair exactly at the threshold with
    probability below `miss_rate`, and more similar pairs far less often.

    Null or blank texts have no shingles or edges. A text shorter than `shingle_words` forms a single shingle, and
    long texts are not truncated. All rows with duplicate ids are returned, and shingle sets with the same minimum id
    are connected. Rows with a null id have no edges or component. Other columns are ignored. Empty input returns an
    empty result.
    """
    texts = docs.select(
        column(id_column).cast("long").alias("id"),
        sanitise_text(text_column).alias("text"),
    )
    signatures = materialize(
        _compute_signatures(
            texts, shingle_words, *choose_band_params(threshold, miss_rate)
        )
    )
    by_fingerprint = signatures.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    nodes = materialize(
        by_fingerprint.agg(
            F.min("id").alias("node"), F.first("buckets").alias("buckets")
        )
    )

    candidates = pool_candidates(
        texts,
        nodes.select(F.col("node").alias("id"), F.explode("buckets").alias("bucket")),
    )
    edges = build_verified_edges(
        candidates,
        shingle_words,
        Fraction(threshold).limit_denominator(10_000),
        block_bytes,
    )
    with_node = join_dimension(signatures, nodes.drop("buckets"), ["fingerprint"])
    return join_dimension(with_node, connected_components(edges), ["node"]).select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("root", "node", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **kwargs
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group. `kwargs` are passed to `group_near_duplicates`.

    Rows with a null id or no words are kept. A duplicate id is kept if any of its rows would be, and its rows are
    deduplicated by text.
    """
    groups = group_near_duplicates(
        docs, id_column=id_column, text_column=text_column, **kwargs
    )
    by_id = groups.groupBy(column(id_column).alias("id")).agg(
        F.max("component_id").alias("component_id")
    )
    filtered_docs = IdSet(by_id.filter("id != component_id").select("id")).discard(
        docs, id_column
    )
    if not (duplicate_ids := find_duplicate_ids(docs, id_column)):
        return filtered_docs
    deduplicated = duplicate_ids.keep(filtered_docs, id_column).dropDuplicates(
        [id_column, text_column]
    )
    return duplicate_ids.discard(filtered_docs, id_column).union(deduplicated)


def _compute_signatures(
    texts: DataFrame, shingle_words: int, num_bands: int, band_width: int
) -> DataFrame:
    """Replace each text with its shingle count, band keys and `fingerprint` (null if it has no id or no shingles)."""

    def kernel(batch: pa.Array) -> list:
        doc_shingles = shingle_sets(batch, shingle_words)
        buckets = to_list_array(
            band_keys(doc_shingles, num_bands, band_width).ravel(),
            np.arange(len(doc_shingles) + 1) * num_bands,
        )
        return [
            [len(shingles) for shingles in doc_shingles],
            [xxh3_128_digest(shingles) for shingles in doc_shingles],
            buckets,
        ]

    output_schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    signatures = apply_kernel(texts, F.col("text"), output_schema, lambda: kernel).drop(
        "text"
    )
    return signatures.withColumn(
        "fingerprint",
        F.expr("if(id IS NOT NULL AND n_shingles > 0, fingerprint, NULL)"),
    )

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statlas.llm import queries, selection
from statlas.llm.sharding import bucket_count, fisher_yates, write_shards
from statlas.sources.tables import read_table
from tests.comparison import assert_rows


def collect_ordered_doc_ids(shards_df) -> list[int]:
    return [row.doc_id for row in shards_df.orderBy("shard", "slot").collect()]


def test_query_assigns_each_document_once_to_balanced_shards(spark, small_dir):
    result_df = queries.shuffled_shards(spark, small_dir)
    expected_df = read_table(spark, small_dir, "documents").selectExpr(
        "doc_id", "octet_length(text) + 8", "crc32(text)"
    )
    assert_rows(result_df.select("doc_id", "size", "text_crc32"), expected_df.collect())
    slots_by_shard = dict(
        result_df.groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect()
    )
    assert sorted(slots_by_shard) == list(range(24))
    assert all(
        slots in (list(range(8)), list(range(9))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert len(counts) == 24 and all(880 < count < 1120 for count in counts.values())


def test_order_is_random_and_depends_only_on_seed(spark, tmp_path, many_partitions):
    docs_df = spark.range(2000).selectExpr("id AS doc_id", "'same text' AS text")
    baseline_order, same_seed_order, other_seed_order = (
        collect_ordered_doc_ids(
            write_shards(df, str(tmp_path / name), 7, seed=seed, bucket_bytes=10_000)
        )
        for name, df, seed in [
            ("first", docs_df, 1),
            ("again", docs_df.repartition(3), 1),
            ("other", docs_df, 2),
        ]
    )
    assert baseline_order == same_seed_order and sorted(baseline_order) == list(
        range(2000)
    )
    assert (
        np.abs(
            np.corrcoef([baseline_order, other_seed_order, range(2000)]) - np.eye(3)
        ).max()
        < 0.08
    )
    for file in (tmp_path / "first").glob("shard=*/*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read()["slot"]) > 0).all()


@pytest.mark.parametrize("max_broadcast_ids", [0, 10])
def test_heavily_duplicated_row_is_spread_across_shards(
    spark, tmp_path, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", max_broadcast_ids)
    docs_df = spark.range(3000).selectExpr(
        "least(id, 2000) AS doc_id", "'text' AS text"
    )
    order = np.array(
        collect_ordered_doc_ids(
            write_shards(docs_df, str(tmp_path / "out"), 10, bucket_bytes=10_000)
        )
    )
    assert sorted(order) == [*range(2000), *[2000] * 1000]
    assert all(
        60 < count < 140 for count in (order == 2000).reshape(10, 300).sum(axis=1)
    )


def test_preserves_edge_case_rows_with_more_shards_than_rows(
    odd_docs, odd_rows, tmp_path
):
    shards_df = write_shards(odd_docs, str(tmp_path / "out"), 24)
    assert_rows(
        shards_df.select("doc_id", "text", "_bucket", "slot"),
        [(*row, "extra", 0) for row in odd_rows],
    )


@pytest.mark.parametrize(
    "bulk",
    [
        "repeat('x', 8000)",
        "binary(repeat('x', 8000))",
        "array_repeat(50000, 2000)",
        "map(1, repeat('x', 8000))",
    ],
)
def test_large_extra_column_increases_bucket_count(spark, bulk):
    docs_df = spark.range(100).selectExpr(
        "id AS doc_id", "'text' AS text", f"if(id > 0, {bulk}, NULL) AS `a.b`"
    )
    assert bucket_count(docs_df.drop("a.b"), 80_000) == 1
    assert 10 <= bucket_count(docs_df, 80_000) <= 20


def test_token_id_rows_do_not_require_text_column(spark, tmp_path):
    tokens_df = spark.range(50).selectExpr(
        "id AS doc_id", "sequence(0, id) AS token_ids"
    )
    shards_df = write_shards(tokens_df, str(tmp_path / "out"), 4, bucket_bytes=2000)
    assert (
        shards_df.select(*tokens_df.columns).orderBy("doc_id").collect()
        == tokens_df.collect()
    )


def test_empty_input_returns_no_rows(docs, tmp_path):
    shards_df = write_shards(docs(), str(tmp_path / "out"), 3)
    assert (shards_df.columns, shards_df.count()) == (
        ["doc_id", "text", "shard", "slot"],
        0,
    )

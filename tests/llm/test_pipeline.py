import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statlas.llm import sql
from statlas.sources.tables import read_table
from tests.llm.corpus import sql_rows


def test_each_stage_processes_previous_stage_output(spark, medium_dir, tmp_path):
    result = (
        corpus_pipeline.run(spark, medium_dir, str(tmp_path))
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    documents = set(read_table(spark, medium_dir, "documents").collect())
    language_filtered, quality_filtered, deduplicated, decontaminated = (
        set(spark.read.parquet(str(tmp_path / name)).collect())
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    )
    assert (
        documents
        >= language_filtered
        > quality_filtered
        > deduplicated
        > decontaminated
    )
    assert len(language_filtered) >= 0.99 * len(documents)

    labels = dict(
        read_table(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )
    label_matches = [
        (row in quality_filtered) == labels[row.doc_id]
        for row in language_filtered
        if row.doc_id in labels
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        >= 0.8 * len(quality_filtered)
    )

    contaminated_ids = {
        doc_id
        for doc_id, *_, contaminated in sql_rows(
            medium_dir, sql.BENCHMARK_CONTAMINATION
        )
        if contaminated
    }
    assert decontaminated == {
        row for row in deduplicated if row.doc_id not in contaminated_ids
    }
    assert sorted(result) == sorted(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in decontaminated
    )


@pytest.mark.parametrize(
    "name, null_texts, repeats",
    [
        ("language_id", 0, 2),
        ("quality", 0, 2),
        ("near_dedup", 1, 1),
        ("decontamination", 1, 2),
        ("bpe", 1, 2),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, odd_docs, name, null_texts, repeats
):
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    docs_df = odd_docs.withColumns(
        {column: F.lit(None).cast("string") for column in ("lang", "source", "n_chars")}
    )
    result_df = stage(spark, docs_df, small_dir)
    ids = [row.doc_id for row in result_df.select("doc_id").collect()]
    assert (ids.count(0), ids.count(50)) == (null_texts, repeats)
    assert name == "bpe" or tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    assert stage(spark, docs_df.filter("false"), small_dir).count() == 0

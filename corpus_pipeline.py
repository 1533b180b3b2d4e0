"""Corpus pipeline: language ID, quality filtering, near-deduplication, decontamination and tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the full output of the previous stage back from Parquet. The models are trained on the tables in
the data directory, so a stage's decision on a document does not depend on what earlier stages filtered out.

The filters return the columns of `documents` unchanged and drop any others. Nulls outside the text column do not
affect filtering, long texts are not truncated, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlas.llm import bpe, queries
from statlas.llm.decontamination import find_contamination
from statlas.llm.language import identify_language
from statlas.llm.near_duplicates import drop_near_duplicates
from statlas.llm.quality import score_quality
from statlas.session import build_session
from statlas.sources import filesystem
from statlas.sources.tables import read_table, repartition_if_small, write_table
from statlas.sources.workspace import new_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has an ambiguous language. Duplicates are kept."""
    identified_df = identify_language(
        repartition_if_small(docs), queries.language_dictionaries(spark, sf_dir)
    )
    return identified_df.filter(~F.col("language_rejected")).select(*DOCUMENT_COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including null and blank texts. Duplicates are kept."""
    scored_df = score_quality(
        repartition_if_small(docs), queries.quality_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("quality") >= queries.MIN_QUALITY).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest ID in each near-duplicate cluster. Texts without words are kept."""
    return drop_near_duplicates(repartition_if_small(docs).select(*DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null texts and duplicates are kept.
    """
    scanned_df = find_contamination(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )
    return scanned_df.filter(F.size("leaked_spans") == 0).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and the decoded bytes. Null texts have no tokens."""
    decoded_df = bpe.encode_and_decode(repartition_if_small(docs), offsets=False)
    return decoded_df.select("doc_id", *queries.token_digests(), "token_ids")


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each to a new subdirectory named after it, and return the final result."""
    output_root = output_dir or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in PIPELINE_STAGES:
        docs = write_table(
            stage_fn(spark, docs, sf_dir),
            filesystem.join(output_root, stage_name),
            replace=False,
        )
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    print(f"{run(build_session(), *sys.argv[1:]).count()} documents tokenized")

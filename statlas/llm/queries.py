"""Queries that run each corpus operator on the tables in a data directory and return compact, auditable results.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding). Documents marked `held_out` in a result are excluded from
training, so they can be used for unbiased evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlas.llm import bpe
from statlas.llm.crf import LinearChainCRF
from statlas.llm.decontamination import find_contamination, count_leaked_words
from statlas.llm.language import identify_language, train_dictionaries
from statlas.llm.licenses import scan_licenses
from statlas.llm.near_duplicates import group_near_duplicates
from statlas.llm.neighbours import nearest_neighbours
from statlas.llm.quality import score_quality, train_quality
from statlas.llm.sharding import write_shards
from statlas.llm.token_files import read_token_files, write_token_files
from statlas.llm.toxicity import score_toxicity, train_toxicity
from statlas.sources.tables import read_table, repartition_if_small
from statlas.sources.workspace import new_folder

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
QUERY_ID_MODULUS = 50


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_language_held_out() -> Column:
    return _assign_fold(4) == 2


def _is_label_held_out() -> Column:
    return _assign_fold(5) == 0


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_label_held_out())


def _select_predictions(
    scored: DataFrame, score_column: str, threshold: float
) -> DataFrame:
    predicted = (F.col(score_column) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        F.col(score_column).alias("score"),
        predicted,
    )


def language_dictionaries(spark: SparkSession, data_dir: str) -> dict[str, bytes]:
    """Train the language identification dictionaries on a 75% split of the documents."""
    return train_dictionaries(
        _read_documents(spark, data_dir).filter(~_is_language_held_out())
    )


def quality_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Train the quality model on an 80% split of the labels."""
    return train_quality(
        _read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 of the space-separated `token_ids` and of `decoded_bytes`."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    ]


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's exact license name ("base") matches, all matched labels and maximum containment."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    offsets = F.flatten(matches["places"])
    return scan_licenses(repartition_if_small(_read_documents(spark, data_dir))).select(
        "doc_id",
        "n_words",
        F.size(offsets).cast("long").alias("n_base"),
        F.array_min(offsets).alias("first_word"),
        F.array_max(offsets).alias("last_word"),
        format_labels(
            F.filter(matches, lambda match: F.size(match["places"]) > 0)
        ).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["containment"]), F.lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words overlapping the benchmark, and the count and digest of matched items."""
    contamination = find_contamination(
        repartition_if_small(_read_documents(spark, data_dir)),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        count_leaked_words(F.col("leaked_spans")).alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (F.size("leaked_spans") > 0).alias("contaminated"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files with end token id 0, and read back each document's offset and checksum."""
    token_dir = output_dir or new_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir), token_dir, end_id=0, special_tokens=True
    )
    stored_docs = read_token_files(spark, token_dir, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its margin as `score`, and a low-confidence `rejected` flag."""
    predictions = identify_language(
        repartition_if_small(_read_documents(spark, data_dir)),
        language_dictionaries(spark, data_dir),
    )
    return predictions.select(
        "doc_id",
        _is_language_held_out().alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_margin").alias("score"),
        F.col("language_rejected").alias("rejected"),
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_shards: int = 24,
) -> DataFrame:
    """Write the corpus as shuffled shards of equal row counts, and read back each document's position and checksum.

    `size` is the text length in bytes plus 8 bytes for the id. Changing the shard count reassigns the rows, so
    `grown_shard` is always null.
    """
    stored_docs = write_shards(
        _read_documents(spark, data_dir),
        output_dir or new_folder(spark, "shards"),
        num_shards,
    )
    text = F.coalesce("text", F.lit(""))
    return stored_docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity(docs, _read_training_labels(spark, data_dir))
    return _select_predictions(
        score_toxicity(repartition_if_small(docs), model), "toxicity", MIN_TOXICITY
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using two-word shingles, and flag the document to keep in each group."""
    groups = group_near_duplicates(
        repartition_if_small(_read_documents(spark, data_dir)), shingle_words=2
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode every document, returning digests of the token ids and the decoded bytes."""
    decoded = bpe.encode_and_decode(
        repartition_if_small(_read_documents(spark, data_dir))
    )
    chars_covered = F.coalesce(
        F.try_element_at("token_ends", F.lit(-1)), F.lit(0)
    ).cast("long")
    return decoded.select(
        "doc_id", *token_digests(), chars_covered.alias("n_chars_covered")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score (the expected fraction of good text) and predicted label."""
    scored = score_quality(
        repartition_if_small(_read_documents(spark, data_dir)),
        quality_model(spark, data_dir),
    )
    return _select_predictions(scored, "quality", MIN_QUALITY)


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of `QUERY_ID_MODULUS`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), embeddings, k
    )
    return neighbours.withColumnsRenamed({"neighbour_id": "vec_id", "cosine": "score"})

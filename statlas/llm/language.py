"""Compression-based language identification.

Each language is represented by a text sample, used as a raw-content zstandard dictionary. A text is assigned the
language whose dictionary compresses it best, and is rejected when the margin over the runner-up is too small.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlas.functions.names import column
from statlas.llm.batches import Kernel, apply_kernel
from statlas.llm.training import SampleLimits, bounded_sample
from statlas.llm.words import sanitise_text
from statlas.operators.columns import union_all
from statlas.sources.workspace import materialize

UNDETERMINED = "und"
TRAINING_LIMITS = SampleLimits(rows=2_000, text_bytes=2**20)
DICTIONARY_BYTES = 2**17
PASSAGE_WORDS = 50
COMPRESSION_LEVEL = 5
# Long texts compress mostly against their own content. Compress in chunks so the dictionary still affects the size.
CHUNK_BYTES = 2048
# zstd stores a block uncompressed if it barely shrinks. Padding ensures that even very short texts are compressed.
PADDING = b" " * 32
_LETTER_OR_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def _extract_words(text: str) -> list[bytes]:
    """Split text into lowercase words, dropping ASCII digits and punctuation, which are common to all languages."""
    return text.lower().encode().translate(_LETTER_OR_SPACE).split()


def train_dictionaries(
    docs: DataFrame,
    *,
    limits: SampleLimits = TRAINING_LIMITS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    language_column: str = "lang",
    text_column: str = "text",
) -> dict[str, bytes]:
    """Build a compression dictionary per language from the distinct passages of a sample capped by `limits`.

    Documents may quote other languages, and a foreign passage in a dictionary would misclassify texts containing
    it. Such passages are filtered out by two-fold cross-validation: each fold is classified with the other's
    dictionaries.

    Rows with a null language or no letters are ignored. Fails if there are more than `training.MAX_STRATA` languages.
    """
    examples = docs.select(
        column(language_column).cast("string").alias("language"),
        sanitise_text(text_column).alias("text"),
    )
    valid_examples = examples.filter(
        examples.language.isNotNull() & examples.text.rlike(r"\p{L}")
    )
    sample = bounded_sample(valid_examples, limits, per=["language"])
    split_docs = apply_kernel(
        sample, F.col("text"), "passages array<string>", lambda: _split_passages
    )
    passages = materialize(
        split_docs.select(
            F.col("language").alias("label"), F.explode("passages").alias("text")
        ).distinct()
    )
    folds = [passages.filter(F.crc32("text") % 2 == fold_id) for fold_id in (0, 1)]
    fold_dictionaries = [
        _build_dictionaries(fold, F.lit(True), dictionary_bytes) for fold in folds
    ]
    predictions = union_all(map(identify_language, folds, reversed(fold_dictionaries)))
    return _build_dictionaries(
        predictions, F.col("language") == F.col("label"), dictionary_bytes
    )


def _split_passages(texts: pa.Array) -> list:
    def chunk_words(words: list[bytes]) -> list[bytes]:
        return [
            b" ".join(words[start : start + PASSAGE_WORDS])
            for start in range(0, len(words), PASSAGE_WORDS)
        ]

    return [[chunk_words(_extract_words(text)) for text in texts.to_pylist()]]


def _build_dictionaries(
    passages: DataFrame, is_native: Column, dictionary_bytes: int
) -> dict[str, bytes]:
    """Concatenate each label's `is_native` passages in hash order, falling back to all its passages if none qualify."""

    def build_dictionary(group: pa.Table) -> pa.Table:
        selected = (group.filter(group["is_native"]) or group).sort_by("ticket")
        content = " ".join(["", *selected["text"].to_pylist(), ""]).encode()
        return pa.table(
            {"label": group["label"][:1], "content": [content[:dictionary_bytes]]}
        )

    flagged = passages.select(
        "label",
        "text",
        F.xxhash64("text").alias("ticket"),
        is_native.alias("is_native"),
    )
    dictionaries = flagged.groupBy("label").applyInArrow(
        build_dictionary, "label string, content binary"
    )
    return {language: bytes(content) for language, content in dictionaries.collect()}


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=max(len(content), DICTIONARY_BYTES),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _pieces(text: str) -> list[bytes]:
    normalised = b" " + b" ".join(_extract_words(text))
    return [
        normalised[start : start + CHUNK_BYTES] + PADDING
        for start in range(0, len(normalised), CHUNK_BYTES)
    ]


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = 0.01,
    text_column: str = "text",
) -> DataFrame:
    """Append the predicted `language`, its `language_margin` and `language_rejected` (margin below `min_margin`).

    The margin is the relative reduction in compressed size over the runner-up. A single language is compared with
    an empty dictionary. Ties are broken alphabetically and have margin 0. Null texts and texts without letters are
    labelled `und` with margin 0 and rejected, as are all texts if `dictionaries` is empty. Long texts are not
    truncated, duplicate rows are preserved, and empty input returns an empty result.
    """
    languages = sorted(dictionaries)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[language] for language in languages]
    )

    def make_kernel() -> Kernel:
        compressors = [
            _make_compressor(content)
            for content in broadcast_dicts.value + [b""] * (2 - len(languages))
        ]
        labels = np.array(languages or [UNDETERMINED], object)

        def kernel(texts: pa.Array) -> list:
            chunked_docs = [_pieces(text) for text in texts.to_pylist()]
            sizes = np.array(
                [
                    [
                        sum(map(len, map(compressor.compress, doc)))
                        for doc in chunked_docs
                    ]
                    for compressor in compressors
                ]
            )
            language_sizes = sizes[: len(labels)]
            is_identifiable = np.asarray(
                pc.match_substring_regex(texts, r"\p{L}")
            ) & bool(languages)
            margins = (
                1 - language_sizes.min(axis=0) / np.sort(sizes, axis=0)[1]
            ) * is_identifiable
            predictions = np.where(
                is_identifiable, labels[language_sizes.argmin(axis=0)], UNDETERMINED
            )
            return [predictions, margins, ~is_identifiable | (margins < min_margin)]

        return kernel

    output_schema = "language string, language_margin double, language_rejected boolean"
    return apply_kernel(docs, sanitise_text(text_column), output_schema, make_kernel)

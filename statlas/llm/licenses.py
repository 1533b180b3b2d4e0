"""License scanning as an exact set-similarity join of text blocks and templates, using only Spark built-ins.

A block matches a template if it contains a given fraction of the template's distinct words. The join uses prefix
filtering: with both sides sorted by ascending corpus frequency, a matching pair must share a word in their prefixes.
Only template prefixes are indexed, so common words never generate candidates.
"""

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlas.functions.names import column
from statlas.llm.license_templates import TEMPLATES, Template
from statlas.llm.words import lower_ascii, sanitise_text, word_list, words
from statlas.operators.joins import join_dimension
from statlas.operators.small_tables import create_local_df
from statlas.sources.workspace import materialize

MAX_TEMPLATES = 10_000
TEXT_KEY = ("id", "text_hash")
INDEX_SCHEMA = (
    "token bigint, template_rest int, needed int, template int, label string, template_tokens array<bigint>, "
    "phrase array<string>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    threshold: float = 0.8,
    block_words: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_words` and `matches`, an array of all matching (block, template) pairs.

    Blocks overlap by half and templates are limited to half a block, so any template-length passage fits entirely
    in some block. Each match has `block_start`, the `template` index, its `label` and a `containment` of at least
    `threshold`. Verbatim templates require an exact phrase match. `places` lists their start offsets, restricted
    to the first half of the block so that each occurrence is reported once. Word offsets are 0-based.

    Null or empty texts have no words or matches, and long texts are not truncated. Duplicate rows and rows with
    null ids are preserved. Other columns are ignored. Empty input returns an empty result.
    """
    stride = block_words // 2
    phrases = [
        [word.decode() for word in word_list(template.text.encode())]
        for template in templates
    ]
    if not 0 < len(phrases) <= MAX_TEMPLATES or not all(
        0 < len(phrase) <= stride for phrase in phrases
    ):
        raise ValueError(
            f"expected 1 to {MAX_TEMPLATES} templates of 1 to {stride} words"
        )

    text = sanitise_text(text_column)
    texts = docs.select(
        column(id_column).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        words(text).alias("words"),
    )
    vocabulary = _sort_by_frequency(
        texts, {word for phrase in phrases for word in phrase}
    )
    index_rows = _build_prefix_index(
        templates, phrases, vocabulary, Fraction(str(threshold))
    )
    index = create_local_df(docs.sparkSession, index_rows, INDEX_SCHEMA)
    indexed_words = {vocabulary[token - 1] for token, *_ in index_rows}

    candidates = _probe_index(
        _split_into_blocks(texts, vocabulary, indexed_words, block_words, stride), index
    )
    verified = candidates.withColumn("match", _verify_match(stride)).filter(
        "block_start IS NULL OR match IS NOT NULL"
    )
    results = materialize(verified.select(*TEXT_KEY, "n_words", "match"))
    grouped_matches = results.filter("match IS NOT NULL").groupBy(*TEXT_KEY)
    matches = grouped_matches.agg(F.array_sort(F.collect_set("match")).alias("matches"))
    joined = join_dimension(
        results.filter("match IS NULL"), matches, TEXT_KEY, match_nulls=True
    )
    return joined.select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _passes_word_prefilter(word: Column, target_words: Iterable[str]) -> Column:
    """Return a cheap predicate with no false negatives for words that equal a target word after `lower_ascii`."""
    return F.lower(word).isin(
        [F.lower(F.lit(target)) for target in sorted(target_words)]
    )


def _sort_by_frequency(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template words by ascending corpus frequency. A word's 1-based position is its token id."""
    # With a plain explode, Spark would split each text two more times to check that the array is non-empty.
    occurrences = texts.select(F.explode_outer("words").alias("word")).filter(
        _passes_word_prefilter(F.col("word"), vocabulary)
    )
    variant_counts = (
        occurrences.groupBy("word")
        .count()
        .withColumn("word", lower_ascii(F.col("word")))
    )
    frequency = dict(
        variant_counts.filter(F.col("word").isin(vocabulary))
        .groupBy("word")
        .sum("count")
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def _build_prefix_index(
    templates: Sequence[Template],
    phrases: list[list[str]],
    vocabulary: list[str],
    threshold: Fraction,
) -> list[tuple]:
    """Return one index row per template prefix token. The prefix length is the allowed number of missing tokens + 1."""
    word_to_token = {word: token for token, word in enumerate(vocabulary, 1)}
    index_rows = []
    for template_id, (template, phrase) in enumerate(
        zip(templates, phrases, strict=True)
    ):
        tokens = sorted({word_to_token[word] for word in phrase})
        min_overlap = (
            len(tokens) if template.verbatim else math.ceil(threshold * len(tokens))
        )
        metadata = (
            min_overlap,
            template_id,
            template.label,
            tokens,
            phrase if template.verbatim else None,
        )
        prefix = tokens[: len(tokens) - min_overlap + 1]
        index_rows += [
            (token, len(tokens) - position, *metadata)
            for position, token in enumerate(prefix)
        ]
    return index_rows


def _split_into_blocks(
    texts: DataFrame,
    vocabulary: list[str],
    indexed_words: set[str],
    block_words: int,
    stride: int,
) -> DataFrame:
    """Return the blocks containing an indexed word, with sorted `tokens`, plus a null placeholder block per text."""

    def has_indexed_word(word_array: Column) -> Column:
        return F.exists(
            word_array, lambda word: _passes_word_prefilter(word, indexed_words)
        )

    def build_block(start: Column) -> Column:
        word_slice = F.slice("words", start + 1, block_words)
        return F.struct(
            start.cast("long").alias("block_start"), word_slice.alias("block")
        )

    all_blocks = F.transform(
        F.sequence(F.lit(0), F.size("words") - 1, F.lit(stride)), build_block
    )
    candidates = F.when(
        has_indexed_word(F.col("words")),
        F.filter(all_blocks, lambda block: has_indexed_word(block["block"])),
    )
    # Count words before exploding; otherwise every block row would carry a copy of the text's full word array.
    with_counts = texts.withColumn("n_words", F.size("words").cast("long"))
    blocks = with_counts.select(
        *TEXT_KEY, "n_words", F.inline_outer(F.concat(F.array(F.lit(None)), candidates))
    )
    vocab_array = F.lit(vocabulary)
    tokens = F.transform(
        F.array_intersect("block", vocab_array),
        lambda word: F.array_position(vocab_array, word),
    )
    lowercased = blocks.withColumn("block", F.transform("block", lower_ascii))
    return lowercased.withColumn("tokens", F.sort_array(tokens))


def _probe_index(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Left join blocks to templates on the prefix, length and positional filters, keeping unmatched blocks."""
    probes = blocks.select("*", F.posexplode_outer("tokens").alias("position", "probe"))
    min_overlap = F.col("needed")
    block_size = F.array_size("tokens")
    prefix_filter = F.col("probe") == F.col("token")
    length_filter = block_size >= min_overlap
    positional_filter = (
        F.least(block_size - F.col("position"), F.col("template_rest")) >= min_overlap
    )
    return probes.join(
        F.broadcast(index), prefix_filter & length_filter & positional_filter, "left"
    )


def _verify_match(stride: int) -> Column:
    """Verify a candidate pair on its full token sets, returning the match struct or null."""
    overlap = F.array_size(F.array_intersect("tokens", "template_tokens"))
    phrase = F.col("phrase")
    offsets = F.filter(
        F.lit(list(range(stride))),
        lambda i: F.slice("block", i + 1, F.array_size(phrase)) == phrase,
    )
    match = F.struct(
        "block_start",
        "template",
        "label",
        (overlap / F.array_size("template_tokens")).alias("containment"),
        F.transform(offsets, lambda i: F.col("block_start") + i).alias("places"),
    )
    return F.when(
        overlap >= F.col("needed"),
        F.when(phrase.isNull() | (F.size(offsets) > 0), match),
    )

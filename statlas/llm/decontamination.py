"""Benchmark decontamination with an Aho-Corasick automaton.

By default, a window is a word 10-gram from a benchmark question or answer. The automaton's patterns are 5-grams
taken with a stride of six, so every window contains a full pattern and the pattern set is smaller than the
benchmark. A single pass over a document's normalised words finds all pattern matches. The candidate windows
around each are then verified by exact lookup, and matches are mapped back to character spans in the original text.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from statlas.llm.batches import apply_kernel, unique_column_name
from statlas.llm.ragged import lengths_to_offsets
from statlas.llm.words import WORD_PATTERN, lower_ascii, sanitise_text, word_list, words
from statlas.operators.columns import union_all
from statlas.sources.workspace import materialize

# In each Python worker, an automaton and its windows use about 70x the size of its patterns in memory.
MAX_PATTERN_BYTES = 3 * 2**20
SPAN_TYPE = "struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>"
SCAN_FIELDS = (
    f"n_words bigint, leaked_items array<string>, leaked_spans array<{SPAN_TYPE}>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    item_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Append `n_words`, the matched benchmark items as `leaked_items` and the matched text spans as `leaked_spans`.

    Windows are built separately for each of `item_text_columns`, such as a question and an answer; a text shorter
    than `window_words` forms a single window. Item ids are cast to strings (null becomes an empty string),
    deduplicated and sorted. Overlapping or adjacent spans are merged. Spans hold zero-based, end-exclusive word
    and character offsets into the original text.

    Patterns totalling more than `max_pattern_bytes` are sharded across several automata, which gives the same
    result but takes one pass over the documents per shard. Null or empty text in either table has no words, and
    long text is not truncated. Returns one row per input row, including duplicates; empty input gives empty output.
    """
    patterns_df = materialize(
        _build_patterns(benchmark, item_column, item_text_columns, window_words)
    )
    num_shards = math.ceil(
        (patterns_df.agg(F.sum(F.octet_length("pattern"))).first()[0] or 1)
        / max_pattern_bytes
    )

    def scan_shard(shard_id: int) -> DataFrame:
        shard_df = patterns_df.filter(
            F.pmod(F.xxhash64("stretch", "item"), F.lit(num_shards)) == shard_id
        )
        return _scan(
            docs,
            sanitise_text(text_column),
            _PatternMatcher(shard_df.collect(), window_words),
        )

    scanned_df = scan_shard(0)
    if num_shards == 1:
        return scanned_df

    join_key, items_col, spans_col = (
        unique_column_name(docs, name) for name in ("_digest", "_items", "_spans")
    )
    digest = F.sha2(sanitise_text(text_column), 256).alias(join_key)
    remaining_scans = map(scan_shard, range(1, num_shards))
    match_dfs = (
        df.select(digest, "leaked_items", "leaked_spans").filter(
            "size(leaked_items) > 0"
        )
        for df in remaining_scans
    )
    extra_matches_df = (
        union_all([materialize(df) for df in match_dfs])
        .groupBy(join_key)
        .agg(
            F.flatten(F.collect_set("leaked_items")).alias(items_col),
            F.flatten(F.collect_set("leaked_spans")).alias(spans_col),
        )
    )
    merged_cols = {
        "leaked_items": F.sort_array(
            F.array_union("leaked_items", F.coalesce(items_col, F.array()))
        ),
        "leaked_spans": _merge_spans(
            F.concat("leaked_spans", F.coalesce(spans_col, F.array()))
        ),
    }
    return (
        scanned_df.select("*", digest)
        .join(materialize(extra_matches_df), join_key, "left")
        .withColumns(merged_cols)
        .drop(join_key, items_col, spans_col)
    )


def count_leaked_words(spans: Column) -> Column:
    """Return the total number of words in `leaked_spans`."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )


def _build_patterns(
    benchmark: DataFrame,
    item_column: str,
    text_columns: Sequence[str],
    window_words: int,
) -> DataFrame:
    """Return the benchmark's distinct (`item`, `pattern`, `stretch`, `lead`) rows.

    `stretch` spans all windows containing the pattern, and `lead` is the pattern's word offset within it.
    """
    pattern_words = math.ceil(window_words / 2)
    stride = window_words - pattern_words + 1
    word_arrays = F.array(
        *(words(lower_ascii(sanitise_text(name))) for name in text_columns)
    )
    words_df = benchmark.select(
        sanitise_text(item_column).alias("item"), F.explode(word_arrays).alias("words")
    )

    def build_pattern(start: Column) -> Column:
        pattern_offset = F.least(start, F.lit(stride - 1))
        pattern = F.array_join(F.slice("words", start + 1, pattern_words), " ")
        context = F.array_join(
            F.slice("words", start - pattern_offset + 1, pattern_offset + window_words),
            " ",
        )
        return F.struct(
            pattern.alias("pattern"),
            context.alias("stretch"),
            pattern_offset.alias("lead"),
        )

    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - pattern_words, F.lit(0)), F.lit(stride)
    )
    return (
        words_df.filter(F.size("words") > 0)
        .select("item", F.inline(F.transform(starts, build_pattern)))
        .distinct()
    )


def _normalise_words(encoded_words: list[bytes]) -> str:
    """Join and pad the words with spaces, decoding as Latin-1 so that each UTF-8 byte maps to one character."""
    return (b" " + b" ".join(encoded_words) + b" ").decode("latin-1")


class _PatternMatcher:
    """An automaton over one shard of `_build_patterns` rows, with a lookup from each window to its benchmark items."""

    def __init__(self, patterns: Iterable[Row], window_words: int):
        window_specs_by_pattern = defaultdict(set)
        items_by_window = defaultdict(list)
        for item, pattern, context, pattern_offset in patterns:
            context_words = context.encode().split(b" ")
            size = min(window_words, len(context_words))
            for start in range(len(context_words) - size + 1):
                window_specs_by_pattern[pattern].add((pattern_offset - start, size))
                items_by_window[
                    _normalise_words(context_words[start : start + size])
                ].append(item)

        interned: dict[tuple, tuple] = {}
        self._items_of = {
            window: interned.setdefault(tuple(items), tuple(items))
            for window, items in items_by_window.items()
        }
        self._automaton = ahocorasick.Automaton()
        for pattern, window_specs in window_specs_by_pattern.items():
            payload = (pattern.count(" ") + 1, tuple(sorted(window_specs)))
            self._automaton.add_word(
                _normalise_words([pattern.encode()]),
                interned.setdefault(payload, payload),
            )
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[str], list[tuple]]:
        """Return the word count, leaked items and leaked spans of `text`."""
        doc_words = word_list(text)
        occurrences = list(self._occurrences(doc_words))
        if not occurrences:
            return len(doc_words), [], []

        starts, ends, windows = zip(*occurrences, strict=True)
        start_counts, end_counts = (
            np.bincount(positions, minlength=len(doc_words) + 1)
            for positions in (starts, ends)
        )
        word_spans = (
            np.flatnonzero(
                np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
            )
            .reshape(-1, 2)
            .tolist()
        )
        char_spans = [match.span() for match in WORD_PATTERN.finditer(text.decode())]
        spans = [
            (start, end, char_spans[start][0], char_spans[end - 1][1])
            for start, end in word_spans
        ]
        return (
            len(doc_words),
            sorted(set().union(*map(self._items_of.get, set(windows)))),
            spans,
        )

    def _occurrences(self, doc_words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """Yield `(start, end, window)` for each window match, using end-exclusive word offsets."""
        normalised = _normalise_words(doc_words)
        matches = list(self._automaton.iter(normalised)) if self._items_of else []
        space_offsets = (
            lengths_to_offsets([len(word) + 1 for word in doc_words]).tolist()
            if matches
            else []
        )
        for last_byte, (pattern_words, window_specs) in matches:
            pattern_start = bisect_left(space_offsets, last_byte) - pattern_words
            for pattern_offset, size in window_specs:
                start = pattern_start - pattern_offset
                end = pattern_start - pattern_offset + size
                if start >= 0 and end <= len(doc_words):
                    window = normalised[space_offsets[start] : space_offsets[end] + 1]
                    if window in self._items_of:
                        yield start, end, window


def _scan(docs: DataFrame, text: Column, matcher: _PatternMatcher) -> DataFrame:
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(matcher)

    def kernel(texts: pa.Array) -> list:
        return list(
            zip(
                *map(
                    broadcast_matcher.value.scan,
                    texts.cast(pa.large_binary()).to_pylist(),
                )
            )
        )

    return apply_kernel(docs, text, SCAN_FIELDS, lambda: kernel)


def _merge_spans(spans: Column) -> Column:
    """Sort the spans and merge any that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", span["end_word"]).withField(
            "end", span["end"]
        )
        return (
            F.when(span["end_word"] <= last["end_word"], acc)
            .when(
                span["first_word"] <= last["end_word"],
                F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended),
            )
            .otherwise(F.array_append(acc, span))
        )

    return F.aggregate(
        F.sort_array(spans), F.array().cast(f"array<{SPAN_TYPE}>"), merge_span
    )

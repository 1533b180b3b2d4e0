"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

A line's features cover its composition and repetition, along with those of the previous and next lines.
A document's quality is the expected fraction of its characters that belong to good lines.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlas.llm.batches import apply_kernel
from statlas.llm.crf import LinearChainCRF, fit_crf
from statlas.llm.ragged import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    segment_sums,
)
from statlas.llm.training import SampleLimits, labelled_sample
from statlas.llm.words import sanitise_text, word_array

# 19 features each for the current, previous and next line.
NUM_FEATURES = 3 * 19
TRAINING_LIMITS = SampleLimits(
    rows=10_000, text_bytes=24 * 2**20, line_bytes=4 * NUM_FEATURES
)
TRAINING_CHAIN_LINES = 64
LINES_PER_BATCH = 2**14
PROSE_PUNCTUATION = ".,'’。、，"
SHORT_WORD_CHARACTERS = 3
_PLAIN, _CAPITAL, _DIGIT, _PROSE_MARK, _SYMBOL = _KINDS = range(5)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM" or character.isspace():
        return _CAPITAL if category == "Lu" else _PLAIN
    if category[0] == "N":
        return _DIGIT
    return _PROSE_MARK if character in PROSE_PUNCTUATION else _SYMBOL


def _character_features(lines: list[str], lengths: np.ndarray) -> list[np.ndarray]:
    """Compute per-line ratios of capitals, digits, punctuation and symbols, plus first- and last-character flags."""
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<i4")
    kind_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    kind_lookup[unique_code_points] = [
        _classify_character(chr(code_point)) for code_point in unique_code_points
    ]
    kinds = kind_lookup[code_points]
    offsets = lengths_to_offsets(lengths)
    counts = [
        np.diff(np.searchsorted(np.flatnonzero(kinds == kind), offsets))
        for kind in _KINDS
        if kind != _PLAIN
    ]
    ratios = [count / (lengths + 4) for count in counts]
    return [
        *ratios,
        *np.sqrt(ratios),
        kinds[offsets[:-1]] == _CAPITAL,
        kinds[offsets[1:] - 1] == _PROSE_MARK,
    ]


def _word_features(lines: list[str]) -> list[np.ndarray]:
    """Compute per-line ratios of short words, words repeated within the line and consecutive duplicate words."""
    words, offsets = word_array(pa.array(lines, pa.large_string()))
    word_ids = words.indices.to_numpy()
    line_ids = offsets_to_segment_ids(offsets)
    keys = line_ids * len(words.dictionary) + word_ids
    is_short = (
        pc.utf8_length(words.dictionary).to_numpy()[word_ids] <= SHORT_WORD_CHARACTERS
    )
    masks = (
        is_short,
        np.diff(np.sort(keys), prepend=-1) == 0,
        np.diff(keys, prepend=-1) == 0,
    )
    ratios = [
        np.bincount(line_ids[mask], minlength=len(lines)) / (np.diff(offsets) + 1)
        for mask in masks
    ]
    return [*ratios, *np.sqrt(ratios)]


class _Lines:
    """The non-blank lines of a batch of texts, flattened into a single sequence."""

    def __init__(self, texts: pa.Array):
        documents = [
            list(filter(None, map(str.strip, text.split("\n"))))
            for text in texts.to_pylist()
        ]
        self._lines = list(chain.from_iterable(documents))
        self.bounds = lengths_to_offsets([len(document) for document in documents])
        self.lengths = np.array([len(line) for line in self._lines], np.int64)
        self._repeated = [
            counts[line] > 1
            for document in documents
            for counts in [Counter(document)]
            for line in document
        ]
        self._follows = np.diff(offsets_to_segment_ids(self.bounds), prepend=-1) == 0

    def features(self) -> Iterator[np.ndarray]:
        """Yield one feature row per line, batched to limit memory since a row is much larger than a short line."""
        for start in range(0, max(len(self._lines), 1), LINES_PER_BATCH):
            lookback = min(start, 1)
            window = slice(start - lookback, start + LINES_PER_BATCH + 1)
            line_features = self._own_features(window)
            has_previous = self._follows[window, None]
            rows = np.hstack(
                [
                    line_features,
                    np.roll(line_features, 1, axis=0) * has_previous,
                    np.roll(line_features * has_previous, -1, axis=0),
                ]
            )
            yield rows[lookback : lookback + LINES_PER_BATCH]

    def _own_features(self, window: slice) -> np.ndarray:
        lines = self._lines[window]
        lengths = self.lengths[window]
        base_features = [
            np.ones(len(lines)),
            np.log1p(lengths) / 8,
            self._repeated[window],
        ]
        return np.column_stack(
            [
                *base_features,
                *_character_features(lines, lengths),
                *_word_features(lines),
            ]
        )


def _feature_rows(texts: pa.Array) -> list[pa.Array]:
    lines = _Lines(texts)
    features = np.concatenate(list(lines.features()), dtype=np.float32)
    return [
        to_list_array(features.ravel(), lines.bounds * NUM_FEATURES),
        np.diff(lines.bounds),
    ]


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    limits: SampleLimits = TRAINING_LIMITS,
    penalty: float = 0.1,
    steps: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LinearChainCRF:
    """Fit the line-level CRF on a sample of the labelled documents, capped by `limits`.

    Lines inherit their document's label, so single-document sequences would contain no label transitions to learn
    from. The documents are instead concatenated in random order and split into sequences that span several of them.
    With no training examples, every line scores 0.5.
    """
    sample = labelled_sample(docs, labels, label_column, limits, id_column, text_column)
    with_features = apply_kernel(
        sample,
        F.col("text"),
        "features array<float>, lines bigint",
        lambda: _feature_rows,
    )
    rows = (
        with_features.drop("text")
        .toArrow()
        .sort_by([("ticket", "ascending"), ("label", "ascending")])
    )
    line_labels = np.repeat(rows["label"].to_numpy(), rows["lines"].to_numpy())
    features = (
        pc.list_flatten(rows["features"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(line_labels), NUM_FEATURES)
    )
    sequence_offsets = np.append(
        np.arange(0, len(line_labels), TRAINING_CHAIN_LINES), len(line_labels)
    )
    return fit_crf(features, line_labels, sequence_offsets, penalty, steps)


def score_quality(
    docs: DataFrame, model: LinearChainCRF, *, text_column: str = "text"
) -> DataFrame:
    """Append `line_quality` (each non-blank line's probability of being good) and its length-weighted mean, `quality`.

    Null, empty or blank texts have no lines and quality 0. Long texts are not truncated, duplicate rows are
    preserved, and empty input returns an empty result.
    """

    def kernel(texts: pa.Array) -> list:
        lines = _Lines(texts)
        line_scores = model.marginals(
            np.concatenate([rows @ model.weights for rows in lines.features()]),
            lines.bounds,
        )
        quality = segment_sums(line_scores * lines.lengths, lines.bounds) / np.maximum(
            segment_sums(lines.lengths, lines.bounds), 1
        )
        return [quality, to_list_array(line_scores, lines.bounds)]

    return apply_kernel(
        docs,
        sanitise_text(text_column),
        "quality double, line_quality array<double>",
        lambda: kernel,
    )

"""Toxicity scoring with multiple-instance learning: a document is toxic if any of its sentences is.

Sentences are scored by a logistic model over the hashed character n-grams of their words, and the scores are
combined per document with noisy-OR. Training uses only document labels, but must attribute each toxic document
to one of its sentences, which lets the model identify toxic sentences at inference time.

Weights are non-negative, so padding an insult with friendly words does not hide it. A sentence with no predictive
features scores exactly 0, so length alone never makes a text toxic. Labels that no sentence explains are
attributed to a leak term, a small per-document probability.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlas.llm.batches import Kernel, apply_kernel, iter_slices
from statlas.llm.ragged import (
    lengths_to_offsets,
    to_list_array,
    distinct,
    flatten,
    offsets_to_segment_ids,
    segment_sums,
    utf8_bytes,
)
from statlas.llm.training import SampleLimits, labelled_sample, minimise, sigmoid
from statlas.llm.words import sanitise_text, word_array

# Consecutive matches cover the whole text. A full stop ends a sentence unless it is inside a number or an address.
SENTENCE_PATTERN = re.compile(r"(?:[^.!?。！？\n]++|[.!?](?=\S))*+.?\s*+", re.DOTALL)
NGRAM_BYTES = range(4, 9)
SLOT_BITS = 20
TRAINING_LIMITS = SampleLimits(rows=20_000, text_bytes=24 * 2**20)
MIN_LOG_LIKELIHOOD_RATIO = 3.0
START_LOG_ODDS, MIN_LOG_ODDS = -6.0, -16.0


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters in log-odds: the leak term, the sentence bias and a weight for each n-gram hash slot."""

    leak: float
    bias: float
    slots: np.ndarray
    weights: np.ndarray


class _Sentences:
    """The flattened sentences of a batch of texts, their words, and the n-gram slots of each distinct word."""

    def __init__(self, texts: pa.Array):
        sentences_per_text = [
            SENTENCE_PATTERN.findall(text) for text in texts.to_pylist()
        ]
        self.texts = pa.array(
            chain.from_iterable(sentences_per_text), pa.large_string()
        )
        self.bounds = lengths_to_offsets(
            [len(sentences) for sentences in sentences_per_text]
        )
        words, self.word_bounds = word_array(self.texts)
        self.words, self.has_words = (
            words.indices.to_numpy(),
            np.diff(self.word_bounds) > 0,
        )
        self.slots, self.slot_bounds = _ngram_slots(words.dictionary)


def _ngram_slots(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots of all n-grams and each word's offsets into them.

    Words are padded with spaces, and an n-gram that includes the last letter must also include the trailing space.
    This distinguishes a harmless word from longer words that have it as a prefix.
    """
    data, bounds = utf8_bytes(
        pc.binary_join_element_wise(
            "", pc.utf8_lower(vocabulary).cast(pa.string()), "", " "
        )
    )
    padded = np.append(data, np.zeros(8, np.uint8))
    next_eight_bytes = np.ndarray(len(data), "<u8", padded, strides=1)
    ngrams = next_eight_bytes[:, None] & np.array(
        [256**length - 1 for length in NGRAM_BYTES], np.uint64
    )
    bytes_left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    is_valid = np.column_stack(
        [(bytes_left == length) | (bytes_left > length + 1) for length in NGRAM_BYTES]
    )
    slots = (ngrams[is_valid] * np.uint64(0x9E3779B97F4A7C15)) >> (64 - SLOT_BITS)
    return (
        slots.astype(np.int32),
        lengths_to_offsets(np.count_nonzero(is_valid, axis=1))[bounds],
    )


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents that contain each slot within a partition."""
    counts = np.zeros((2, 2**SLOT_BITS), np.int32)
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        sentences = _Sentences(rows["text"])
        slots, word_bounds = flatten(
            to_list_array(sentences.slots, sentences.slot_bounds).take(sentences.words)
        )
        slots_per_doc = np.split(
            slots, word_bounds[sentences.word_bounds[sentences.bounds[1:-1]]]
        )
        for label, doc_slots in zip(
            rows["label"].to_pylist(), slots_per_doc, strict=True
        ):
            counts[label, distinct(doc_slots)] += 1
    used_slots = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "slot": used_slots,
            "clean": counts[0, used_slots],
            "toxic": counts[1, used_slots],
        }
    )


def _select_predictive_slots(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots that occur mostly in toxic documents and their log-likelihood ratios against the base rate."""
    counts = (
        sample.mapInArrow(_count_slots, "slot bigint, clean int, toxic int")
        .groupBy("slot")
        .sum("clean", "toxic")
    )
    slots, clean, toxic = (
        values.to_numpy() for values in counts.toArrow().sort_by("slot").columns
    )
    base_rate = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    toxic_rate = (toxic + base_rate) / (toxic + clean + 1)
    log_likelihood_ratios = toxic * np.log(toxic_rate / base_rate) + clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    is_predictive = (toxic_rate >= (1 + base_rate) / 2) & (
        log_likelihood_ratios >= MIN_LOG_LIKELIHOOD_RATIO
    )
    return slots[is_predictive], log_likelihood_ratios[is_predictive]


def _build_sentence_bags(sample: DataFrame, slots: np.ndarray) -> pa.Table:
    """Return each document's label and `suspects`: sentences containing any of `slots`, as lists of feature indices."""

    def kernel(texts: pa.Array) -> list:
        sentences = _Sentences(texts)
        is_predictive = np.isin(sentences.slots, slots)
        word_features = to_list_array(
            np.searchsorted(slots, sentences.slots[is_predictive]),
            lengths_to_offsets(is_predictive)[sentences.slot_bounds],
        )
        features, word_bounds = flatten(word_features.take(sentences.words))
        bounds = word_bounds[sentences.word_bounds]
        has_features = np.diff(bounds) > 0
        return [
            to_list_array(
                to_list_array(features, bounds).filter(has_features),
                lengths_to_offsets(has_features)[sentences.bounds],
            )
        ]

    bags = apply_kernel(
        sample, F.col("text"), "suspects array<array<int>>", lambda: kernel
    )
    return (
        bags.drop("text")
        .toArrow()
        .sort_by([("ticket", "ascending"), ("label", "ascending")])
    )


def _hazards(bias: float, weight_sums: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that each sentence is non-toxic. These are additive under noisy-OR."""
    return np.logaddexp(0, bias + weight_sums) - np.logaddexp(0, bias)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    bound: SampleLimits = TRAINING_LIMITS,
    toxic_weight: float = 3.0,
    penalty: float = 5.0,
    steps: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a sentence-level model from document labels, using a sample limited by `bound`.

    A false negative costs `toxic_weight` times as much as a false positive. The L2 `penalty` on a weight decreases
    as its n-gram's log-likelihood ratio grows, which favours a stem shared by many insults over individual words.
    If there are no toxic examples, the model scores every text 0.
    """
    sample = labelled_sample(docs, labels, label_column, bound, id_column, text_column)
    slots, log_likelihood_ratios = _select_predictive_slots(sample)
    bags = _build_sentence_bags(sample, slots)
    is_toxic = bags["label"].to_numpy() == 1
    if not is_toxic.any():
        return ToxicityModel(-np.inf, MIN_LOG_ODDS, slots, np.zeros(len(slots)))
    candidate_sentences = bags["suspects"].combine_chunks()
    doc_indices = candidate_sentences.value_parent_indices().to_numpy()
    features, bounds = flatten(candidate_sentences.flatten())
    sentence_indices = offsets_to_segment_ids(bounds)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        (leak, bias), weights = params[:2], params[2:]
        weight_sums = np.bincount(sentence_indices, weights[features], len(doc_indices))
        hazard = np.logaddexp(0, leak) + np.bincount(
            doc_indices, _hazards(bias, weight_sums), len(is_toxic)
        )
        grad_hazard = np.where(is_toxic, toxic_weight * (1 + 1 / np.expm1(-hazard)), 1)
        grad_sums = grad_hazard[doc_indices] * sigmoid(bias + weight_sums)
        grad_bias = grad_sums.sum() - grad_hazard[doc_indices].sum() * sigmoid(bias)
        grad_weights = (
            np.bincount(features, grad_sums[sentence_indices], len(slots))
            + penalty * weights / log_likelihood_ratios**2
        )
        return np.append([grad_hazard.sum() * sigmoid(leak), grad_bias], grad_weights)

    initial_params, floor = (
        np.append([log_odds, log_odds], np.zeros(len(slots)))
        for log_odds in (START_LOG_ODDS, MIN_LOG_ODDS)
    )
    params = minimise(compute_gradient, initial_params, steps, rate=0.2, floor=floor)
    return ToxicityModel(*params[:2].tolist(), slots, params[2:])


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    sentence_threshold: float = 0.25,
    text_column: str = "text",
) -> DataFrame:
    """Append `toxicity`, the probability that at least one sentence is toxic, and `toxic_sentences`.

    `toxic_sentences` lists every sentence scoring at least `sentence_threshold`, with zero-based character offsets
    `start` and `end` (exclusive). Null or empty texts and sentences without words score 0. Long texts are not
    truncated, every row is scored independently (including duplicates), and empty input produces empty output.
    """

    def make_kernel() -> Kernel:
        slot_weights = np.bincount(model.slots, model.weights, 2**SLOT_BITS)

        def kernel(texts: pa.Array) -> list:
            sentences = _Sentences(texts)
            word_weights = segment_sums(
                slot_weights[sentences.slots], sentences.slot_bounds
            )
            hazards = _hazards(
                model.bias,
                segment_sums(word_weights[sentences.words], sentences.word_bounds),
            )
            leak_hazards = np.logaddexp(0, model.leak) * (
                segment_sums(sentences.has_words, sentences.bounds) > 0
            )
            toxicity = -np.expm1(
                -leak_hazards - segment_sums(hazards, sentences.bounds)
            )
            return [
                toxicity,
                _toxic_spans(sentences, -np.expm1(-hazards), sentence_threshold),
            ]

        return kernel

    schema = "toxicity double, toxic_sentences array<struct<start: bigint, end: bigint, score: double>>"
    return apply_kernel(docs, sanitise_text(text_column), schema, make_kernel)


def _toxic_spans(
    sentences: _Sentences, scores: np.ndarray, threshold: float
) -> pa.Array:
    is_toxic = (scores >= threshold) & sentences.has_words
    char_offsets = lengths_to_offsets(pc.utf8_length(sentences.texts).to_numpy())
    starts = (
        char_offsets[:-1]
        - char_offsets[sentences.bounds[offsets_to_segment_ids(sentences.bounds)]]
    )[is_toxic]
    ends = (
        starts
        + pc.utf8_length(
            pc.utf8_rtrim_whitespace(sentences.texts.filter(is_toxic))
        ).to_numpy()
    )
    spans = pa.StructArray.from_arrays(
        [starts, ends, scores[is_toxic]], ["start", "end", "score"]
    )
    return to_list_array(spans, lengths_to_offsets(is_toxic)[sentences.bounds])

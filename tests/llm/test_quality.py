from itertools import product

import numpy as np
import pytest

from statlas.llm import crf, queries
from statlas.llm.crf import LinearChainCRF
from statlas.llm.quality import (
    NUM_FEATURES,
    LINES_PER_BATCH,
    score_quality,
    train_quality,
)
from statlas.operators.small_tables import create_local_df
from statlas.sources.tables import read_table
from tests.llm.corpus import DOCS_SCHEMA, prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int, words: int) -> str:
    """Generate a synthetic, deliberately corrupted line of text."""
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        "\n".join(
            (prose if seed % 3 else junk)(9 * seed + line, 5 + seed % 40)
            for line in range(1 + seed % 5)
        )
        for seed in range(150)
    ]
    labels = [
        *((seed, int(seed % 3 > 0)) for seed in range(150)),
        (None, 1),
        (1, None),
        (150, 0),
        (150, 0),
    ]
    return train_quality(
        create_local_df(spark, enumerate([*texts, None]), DOCS_SCHEMA),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )


def test_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    crf_model = LinearChainCRF(rng.normal(size=3), 0.9)
    features = rng.normal(size=(10, 3))
    labels = rng.integers(2, size=10)
    offsets = np.array([0, 1, 7, 10])
    marginals, gradient = [], np.zeros(4)
    for doc_slice in map(slice, offsets, offsets[1:]):
        label_sequences = np.array(
            [labels[doc_slice], *product((0, 1), repeat=len(labels[doc_slice]))]
        )
        observed_counts, *feature_counts = np.column_stack(
            [
                label_sequences @ features[doc_slice],
                (label_sequences[:, 1:] == label_sequences[:, :-1]).sum(axis=1),
            ]
        )
        weights = np.exp(
            feature_counts @ np.append(crf_model.weights, crf_model.stickiness)
        )
        marginals += list(weights @ label_sequences[1:] / weights.sum())
        gradient += weights @ feature_counts / weights.sum() - observed_counts
    assert crf_model.marginals(features @ crf_model.weights, offsets) == pytest.approx(
        marginals
    )
    assert crf_model.gradient(features, labels, offsets) == pytest.approx(gradient)


@pytest.mark.parametrize("stickiness", [-2.0, 0.0, 3.0, 40.0])
def test_segmented_marginals_match_unsegmented_on_long_sequences(
    monkeypatch, stickiness
):
    crf_model = LinearChainCRF(np.zeros(1), stickiness)
    offsets = np.array([0, 0, 5, 128, 129, 2500, 3000, 3000])
    emissions = np.random.default_rng(0).normal(scale=0.2, size=offsets[-1])
    segmented = crf_model.marginals(emissions, offsets)
    monkeypatch.setattr(crf, "FIRST_SEGMENT_LENGTH", len(emissions))
    unsegmented = [
        crf_model.marginals(sequence, np.array([0, len(sequence)]))
        for sequence in np.split(emissions, offsets[1:-1])
    ]
    assert segmented.tolist() == np.concatenate(unsegmented).tolist()


def test_held_out_accuracy(spark, medium_dir):
    result_df = queries.quality_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        result_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.97 and positive_rate_by_label[0] <= 0.1


def test_lines_are_scored_individually_and_weighted_by_length(docs, model):
    lines = [prose(1, 60), prose(2, 30), junk(3, 10), junk(4, 20), prose(5, 40)]
    row = score_quality(docs("\n \n".join(lines)), model).first()
    assert [round(score) for score in row.line_quality] == [1, 1, 0, 0, 1]
    assert row.quality == pytest.approx(
        np.average(row.line_quality, weights=[len(line) for line in lines])
    )


def test_adjacent_lines_affect_score_only_within_same_document(docs, model):
    texts = [
        f"{make_line(1, 30)}\nTA ri!\n{make_line(2, 30)}" for make_line in (prose, junk)
    ] + ["TA ri!", prose(3, 30), "TA ri!"]
    rows = sorted(score_quality(docs(*texts).coalesce(1), model).collect())
    assert rows[0].line_quality[1] > rows[1].line_quality[1]
    assert rows[2].quality == pytest.approx(rows[4].quality)


def test_line_context_is_preserved_across_feature_batches(docs):
    crf_model = LinearChainCRF(
        np.random.default_rng(0).normal(scale=0.3, size=NUM_FEATURES), 0.5
    )
    text = f"{prose(1, 6)}\n{junk(2, 3)}\n17\n" * (LINES_PER_BATCH + 50)
    scores_by_repeat = np.reshape(
        score_quality(docs(text), crf_model).first().line_quality, (-1, 3)
    )
    assert len(scores_by_repeat) == LINES_PER_BATCH + 50
    assert (
        np.ptp(scores_by_repeat[20:-20], axis=0).max()
        < 1e-9
        < np.ptp(scores_by_repeat[20])
    )


def test_handles_edge_case_rows(odd_docs, odd_rows, model):
    rows = (
        score_quality(odd_docs, model)
        .select("doc_id", "quality", "line_quality")
        .collect()
    )
    assert len(rows) == len(odd_rows) and all(0 <= row.quality <= 1 for row in rows)
    assert sorted(row for row in rows if not row.line_quality) == [
        (doc_id, 0.0, []) for doc_id in range(3)
    ]


def test_handles_empty_training_set_and_empty_input(docs, odd_docs, table):
    untrained = train_quality(odd_docs, table(LABELS_SCHEMA))
    assert score_quality(docs("any\ntext"), untrained).first().quality == pytest.approx(
        0.5
    )
    assert score_quality(docs(), untrained).count() == 0

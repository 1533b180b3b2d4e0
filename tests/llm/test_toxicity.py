import math

import pytest

from statlas.llm import queries
from statlas.llm.toxicity import score_toxicity, train_toxicity
from statlas.operators.small_tables import create_local_df
from statlas.sources.tables import read_table
from tests.comparison import assert_rows
from tests.llm.corpus import DOCS_SCHEMA, prose

# Synthetic toxic sentence for the tests.
INSULT = "Ta mori gruxblat ne!"
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{prose(seed, 40)} {prose(seed + 500, 5)[:-1]}{' gruxblat' * (seed % 4 == 0)}. {prose(-seed - 900, 30)}"
        for seed in range(160)
    ]
    labels = [
        *((seed, int(seed % 4 == 0)) for seed in range(160)),
        (None, 1),
        (1, None),
        (999, 1),
        (160, 1),
    ]
    docs_df = create_local_df(spark, enumerate([*texts, None]), DOCS_SCHEMA)
    return train_toxicity(docs_df, create_local_df(spark, labels, LABELS_SCHEMA))


def test_held_out_accuracy(spark, medium_dir):
    result_df = queries.toxicity_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        result_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.5 and positive_rate_by_label[0] <= 0.05


def test_locates_toxic_sentence_using_only_document_labels(docs, model):
    texts = [
        prose(1001, 20_000),
        f"Üé. {prose(1002, 20_000)} {INSULT}\n{prose(1003, 50)}",
    ]
    clean, toxic = sorted(score_toxicity(docs(*texts), model).collect())
    assert clean.toxicity < 0.5 < toxic.toxicity and clean.toxic_sentences == []
    assert [toxic.text[span.start : span.end] for span in toxic.toxic_sentences] == [
        INSULT
    ]


def test_document_score_is_noisy_or_of_sentence_scores_and_leak_term(docs, model):
    row = score_toxicity(
        docs("Ta grux 3.5 ri. Mo xblat?\n... Ne su"), model, sentence_threshold=0
    ).first()
    sentences = [row.text[span.start : span.end] for span in row.toxic_sentences]
    assert sentences == ["Ta grux 3.5 ri.", "Mo xblat?", "Ne su"]
    non_toxic_prob = math.prod(1 - span.score for span in row.toxic_sentences) / (
        1 + math.exp(model.leak)
    )
    assert row.toxicity == pytest.approx(1 - non_toxic_prob)


def test_handles_edge_case_rows(odd_docs, odd_rows, model):
    rows = score_toxicity(odd_docs, model).select("doc_id", "toxicity").collect()
    assert len(rows) == len(odd_rows) == len(set(rows)) + 1
    assert sorted(row.doc_id for row in rows if row.toxicity == 0) == [0, 1, 2]
    assert all(0 <= row.toxicity < 0.5 for row in rows)


def test_handles_empty_training_set_and_empty_input(docs, odd_docs, table):
    untrained = train_toxicity(odd_docs, table(LABELS_SCHEMA))
    assert_rows(score_toxicity(docs(INSULT), untrained), [(0, INSULT, 0.0, [])])
    assert score_toxicity(docs(), untrained).count() == 0

import random
from itertools import combinations

import pytest

from statlas.llm import queries, sql
from statlas.llm.decontamination import find_contamination, count_leaked_words
from tests.comparison import assert_rows, final_plan
from tests.llm.corpus import prose, sql_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def test_query_matches_reference_sql(spark, small_dir):
    assert_rows(
        queries.benchmark_contamination(spark, small_dir),
        sql_rows(small_dir, sql.BENCHMARK_CONTAMINATION),
    )


@pytest.mark.parametrize("max_pattern_bytes", [10_000, 150, 40])
def test_single_and_multiple_automata_match_brute_force_search(
    docs, table, max_pattern_bytes
):
    rng = random.Random(1)
    vocabulary = ["a", "b", "ab", "é", "7", "ba"]
    items = [rng.choices(vocabulary, k=rng.randint(2, 9)) for _ in range(14)]
    texts = [rng.choices(vocabulary, k=rng.randint(0, 70)) for _ in range(50)]
    windows = [
        (str(n), words[pos : pos + 4])
        for n, words in enumerate(items)
        for pos in range(max(len(words) - 3, 1))
    ]
    benchmark_df = table(ITEMS_SCHEMA, *enumerate(map(" ".join, items)))
    corpus_df = docs(*map(", ".join, texts))

    for row in find_contamination(
        corpus_df, benchmark_df, window_words=4, max_pattern_bytes=max_pattern_bytes
    ).collect():
        words = texts[row.doc_id]
        matches = [
            (item_id, pos, ngram)
            for item_id, ngram in windows
            for pos in range(len(words))
            if words[pos:][: len(ngram)] == ngram
        ]
        covered_positions = [
            i
            for span in row.leaked_spans
            for i in range(span.first_word, span.end_word)
        ]
        assert covered_positions == sorted(
            {i for _, pos, ngram in matches for i in range(pos, pos + len(ngram))}
        )
        assert row.leaked_items == sorted({item_id for item_id, _, _ in matches})
        for span in row.leaked_spans:
            assert span.end_word not in covered_positions
            assert row.text[span.start : span.end] == ", ".join(
                words[span.first_word : span.end_word]
            )


@pytest.mark.parametrize("width", [1, 2, 7, 10])
def test_excerpt_fully_matches_at_any_offset_unless_shorter_than_window(
    docs, table, width
):
    items = [[f"item{size}word{pos}" for pos in range(size)] for size in range(1, 24)]
    excerpts = [
        (words, words[start:end])
        for words in items
        for start, end in combinations(range(len(words) + 1), 2)
    ]
    corpus_df = docs(*(" ".join(excerpt) for _, excerpt in excerpts))
    result_df = find_contamination(
        corpus_df,
        table(ITEMS_SCHEMA, *enumerate(map(" ".join, items))),
        window_words=width,
    )
    expected = [
        len(excerpt) if len(excerpt) >= min(width, len(words)) else 0
        for words, excerpt in excerpts
    ]
    assert_rows(
        result_df.select("doc_id", count_leaked_words(result_df.leaked_spans)),
        list(enumerate(expected)),
    )


def test_benchmark_within_size_limit_uses_single_pass(docs, table):
    items = [prose(seed, 60) for seed in range(50)]
    limit = sum(map(len, items))
    result_df = find_contamination(
        docs(items[7]), table(ITEMS_SCHEMA, *enumerate(items)), max_pattern_bytes=limit
    )
    assert "Join" not in final_plan(result_df)
    assert result_df.first().leaked_items == ["7"]


def test_matches_questions_and_answers_ignoring_case_and_punctuation(docs, table):
    # Synthetic benchmark item.
    benchmark_df = table(
        "name string, question string, answer string",
        ("q1", "Who built the café?", "Nobody did"),
    )
    corpus_df = docs(
        "🙂 -- WHO built\n the café!!  So: nobody, did.",
        "the café nobody",
        "somebody nobody didn't",
    )
    result_df = find_contamination(
        corpus_df,
        benchmark_df,
        item_column="name",
        item_text_columns=["question", "answer"],
    )
    matched_texts = [
        [row.text[span.start : span.end] for span in row.leaked_spans]
        for row in sorted(result_df.collect())
    ]
    assert matched_texts == [["WHO built\n the café", "nobody, did"], [], []]


@pytest.mark.parametrize("max_pattern_bytes", [10_000, 20])
def test_handles_edge_case_rows_in_corpus_and_benchmark(
    odd_docs, odd_rows, table, max_pattern_bytes
):
    benchmark_df = table(
        ITEMS_SCHEMA,
        (1, None),
        (2, "?!"),
        (None, "same row"),
        (4, "word5002 and"),
        (4, "word5002 and"),
    )
    result_df = find_contamination(
        odd_docs, benchmark_df, max_pattern_bytes=max_pattern_bytes
    )
    leaks_by_doc_id = {7: (["4"], 17), 50: ([""], 1)}
    expected = [
        (doc_id, *leaks_by_doc_id.get(doc_id, ([], 0)), "extra")
        for doc_id, _ in odd_rows
    ]
    assert_rows(
        result_df.selectExpr("doc_id", "leaked_items", "size(leaked_spans)", "_items"),
        expected,
    )


def test_handles_empty_corpus_or_benchmark(docs, table):
    assert find_contamination(docs(), table(ITEMS_SCHEMA, (1, "item"))).count() == 0
    assert_rows(
        find_contamination(docs("some text"), table(ITEMS_SCHEMA)),
        [(0, "some text", 2, [], [])],
    )

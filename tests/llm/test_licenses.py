import random

import pytest

from statlas.llm import queries, sql
from statlas.llm.license_templates import Template
from statlas.llm.licenses import scan_licenses
from statlas.llm.words import WORD_PATTERN
from tests.comparison import assert_rows, final_plan
from tests.llm.corpus import DOCS_SCHEMA, LONG_TEXT, sql_rows


def test_query_matches_reference_sql(spark, small_dir):
    assert_rows(
        queries.license_scan(spark, small_dir), sql_rows(small_dir, sql.LICENSE_SCAN)
    )


@pytest.mark.parametrize("percent", [50, 70, 100])
def test_candidate_filters_keep_all_matching_block_template_pairs(docs, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(40)]
    phrases = [rng.sample(vocabulary, rng.randint(1, 10)) for _ in range(15)]
    texts = [
        rng.choices(vocabulary, range(40, 0, -1), k=rng.randint(1, 90))
        for _ in range(60)
    ]
    expected = [
        (doc_id, start, template_id, overlap / len(phrase))
        for doc_id, words in enumerate(texts)
        for start in range(0, len(words), 10)
        for template_id, phrase in enumerate(phrases)
        if 100 * (overlap := len(set(phrase) & set(words[start : start + 20])))
        >= percent * len(phrase)
    ]
    templates = [Template("any", " ".join(phrase)) for phrase in phrases]
    rows = scan_licenses(
        docs(*map(" ".join, texts)), templates, threshold=percent / 100, block_words=20
    ).collect()
    pairs = [
        (row.doc_id, match.block_start, match.template, match.containment)
        for row in rows
        for match in row.matches
    ]
    assert expected
    assert_rows(pairs, expected)


def test_license_name_matches_once_at_any_offset_and_only_verbatim(docs):
    texts = ["pad " * pos + "GNU general\nPublic-License" for pos in range(70)]
    result_df = scan_licenses(
        docs(
            *texts,
            "license public general gnu",
            "cc by, CC BY",
            f"{LONG_TEXT} mit license",
        )
    )
    positions = [
        [pos for match in row.matches for pos in match.places]
        for row in sorted(result_df.collect())
    ]
    assert positions == [*([pos] for pos in range(70)), [], [0, 2], [180_000]]


def test_finds_every_license_mention_in_long_text(docs):
    result_df = scan_licenses(docs("Under the MIT License, of course. " * 30_000))
    assert_rows(
        result_df.selectExpr("n_words", "size(flatten(matches.places))"),
        [(180_000, 30_000)],
    )


def test_only_ascii_letters_are_lowercased(docs):
    result_df = scan_licenses(
        docs("KÉ", "ké", "\N{KELVIN SIGN}É"), [Template("any", "kÉ", verbatim=True)]
    )
    assert_rows(
        result_df.selectExpr("doc_id", "size(matches)"), [(0, 1), (1, 0), (2, 0)]
    )


def test_detects_reworded_license_notice(docs):
    text = "Redistribution and use, in source or binary form, with or without changes, are permitted provided that the "
    [row] = scan_licenses(docs(text + "following conditions are met")).collect()
    assert [(match.label, match.containment) for match in row.matches] == [
        ("bsd", 17 / 19)
    ]


def test_counts_words_in_edge_case_rows(odd_docs, odd_rows):
    expected = [
        (doc_id, len(WORD_PATTERN.findall(text or "")), []) for doc_id, text in odd_rows
    ]
    assert_rows(scan_licenses(odd_docs), expected)


def test_rows_with_duplicate_or_null_ids_are_matched_independently(table):
    positions_by_text = {
        "MIT License": [0],
        "the Apache License, cc by": [1, 3],
        "mit": [],
        None: [],
    }
    rows = [
        (doc_id, text) for doc_id in (1, 1, None, None) for text in positions_by_text
    ]
    result_df = scan_licenses(table(DOCS_SCHEMA, *rows)).selectExpr(
        "doc_id", "sort_array(flatten(matches.places))"
    )
    assert_rows(result_df, [(doc_id, positions_by_text[text]) for doc_id, text in rows])


def test_empty_input_returns_no_rows(docs):
    assert scan_licenses(docs()).count() == 0


def test_rejects_template_longer_than_half_a_block(docs):
    with pytest.raises(ValueError, match="1 to 2 words"):
        scan_licenses(docs("text"), [Template("long", "one two three")], block_words=4)


def test_plan_uses_broadcast_hash_join_and_no_python_udfs(docs):
    plan = final_plan(scan_licenses(docs("MIT License")))
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )

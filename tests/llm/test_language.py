import pytest
from pyspark.sql import functions as F

from statlas.llm import queries
from statlas.llm.language import identify_language, train_dictionaries
from statlas.llm.training import SampleLimits, bounded_sample
from statlas.sources.tables import read_table
from tests.comparison import assert_rows, final_plan
from tests.llm.corpus import prose

SYLLABLES = {"aa": "ta ri mo ne su ka", "bb": "sch pf ung ei ch ö"}
RESULT_COLUMNS = ("language", "language_margin", "language_rejected")


@pytest.fixture
def dictionaries(table):
    rows = [
        (lang, prose(seed, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    invalid_rows = [(None, "no language"), ("cc", None), ("dd", "12")]
    return train_dictionaries(table("lang string, text string", *rows, *invalid_rows))


def test_held_out_accuracy(spark, medium_dir):
    result_df = queries.document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    accuracy, rejection_rate = (
        result_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(int(rejected))")
        .first()
    )
    assert accuracy >= 0.98 and rejection_rate <= 0.02


def test_accepts_unambiguous_text_of_any_length_and_rejects_unknown_script(
    docs, dictionaries
):
    texts = [prose(99, num_words, SYLLABLES["aa"]) for num_words in (4, 50_000)] + [
        prose(99, 30, SYLLABLES["bb"]).upper()
    ]
    rows = sorted(
        identify_language(docs(*texts, "совсем другое письмо"), dictionaries).collect()
    )
    assert set(dictionaries) == {"aa", "bb"}
    assert [row.language for row in rows if not row.language_rejected] == [
        "aa",
        "aa",
        "bb",
    ]


def test_dictionary_excludes_foreign_language_quotation(docs, table):
    quotation = prose(77, 100, SYLLABLES["bb"])
    rows = [
        (lang, prose(seed, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    trained_dictionaries = train_dictionaries(
        table(
            "lang string, text string", *rows, ("aa", quotation), ("cc", "xyzzy plugh")
        )
    )
    assert set(trained_dictionaries) == {"aa", "bb", "cc"}
    assert (
        identify_language(docs(quotation), trained_dictionaries).first().language
        == "bb"
    )


def test_tie_is_broken_alphabetically_and_marked_rejected(docs):
    dictionary = prose(0, 300).encode()
    assert_rows(
        identify_language(
            docs(prose(1, 50)), {"zz": dictionary, "aa": dictionary}
        ).select(*RESULT_COLUMNS),
        [("aa", 0.0, True)],
    )


def test_handles_edge_case_rows(odd_docs, odd_rows, dictionaries):
    rows = (
        identify_language(odd_docs, dictionaries)
        .select("doc_id", *RESULT_COLUMNS)
        .collect()
    )
    assert len(rows) == len(odd_rows) and all(
        0 <= row.language_margin <= 1 for row in rows
    )
    assert_rows(
        [row for row in rows if row.language == "und"],
        [(doc_id, "und", 0.0, True) for doc_id in range(4)],
    )


def test_handles_single_language_no_languages_and_empty_input(docs, table):
    assert (
        not identify_language(
            docs(prose(1, 50)), {"aa": prose(0, 3000).lower().encode()}
        )
        .first()
        .language_rejected
    )
    assert train_dictionaries(table("lang string, text string")) == {}
    assert_rows(
        identify_language(docs("text"), {}).select(*RESULT_COLUMNS),
        [("und", 0.0, True)],
    )
    assert identify_language(docs(), {"aa": b"some words"}).count() == 0


def test_filtering_on_result_evaluates_udf_once(docs):
    filtered_df = identify_language(
        docs("text").repartition(2), {"aa": b"text"}
    ).filter("language != 'und'")
    assert final_plan(filtered_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "bound, expected", [(SampleLimits(50, 10**6), 50), (SampleLimits(500, 660), 60)]
)
def test_sample_respects_per_stratum_limits_regardless_of_partitioning(
    spark, bound, expected
):
    examples_df = spark.range(3000).select(
        F.expr("if(id < 5, 'rare', 'common') AS lang"),
        F.expr("lpad(least(id, 2000), 10, '0') AS text"),
    )
    sample_df = bounded_sample(examples_df, bound, per=["lang"])
    assert_rows(sample_df.groupBy("lang").count(), [("common", expected), ("rare", 5)])
    assert_rows(
        bounded_sample(examples_df.repartition(3), bound, per=["lang"]),
        sample_df.collect(),
    )

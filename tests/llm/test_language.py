import zlib

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tillstar.llm import queries
from tillstar.llm.language import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)
from tillstar.sources.tables import read_table

# Syllables for three synthetic languages.
LANGUAGE_SYLLABLES = {
    "north": "sk ja fjo ør hv ld ne",
    "south": "ma ri no ta lu ci pe",
    "east": "жи ро ва ск ны то ле",
}


@pytest.fixture(scope="module")
def labelled(spark):
    langs = list(LANGUAGE_SYLLABLES) * 20
    texts = [
        generate_text(seed, 80, LANGUAGE_SYLLABLES[lang])
        for seed, lang in enumerate(langs)
    ]
    return with_conflicting_columns(
        documents(
            spark, [*texts, None, "123", "words"], lang=[*langs, "void", "void", None]
        )
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled, texts_per_language=15, dictionary_bytes=2000)


def test_held_out_documents_are_identified(spark, small_dir):
    labels = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) > 0.97 * len(is_correct)
    assert sum(row.rejected for row in rows) < 0.02 * len(rows)


def test_dictionaries_respect_size_limit_and_ignore_ids_order_and_duplicates(
    labelled, dictionaries
):
    assert {
        lang: len(dictionary) for lang, dictionary in dictionaries.items()
    } == dict.fromkeys(LANGUAGE_SYLLABLES, 2000)
    duplicated_df = labelled.union(labelled).drop("doc_id").repartition(5)
    assert (
        fit_dictionaries(duplicated_df, texts_per_language=15, dictionary_bytes=2000)
        == dictionaries
    )


def test_classifies_edge_case_texts(spark, dictionaries):
    north = generate_text(100, 30, LANGUAGE_SYLLABLES["north"])
    south = generate_text(101, 100_000, LANGUAGE_SYLLABLES["south"])
    cases = [
        *[
            (None, "und", True),
            ("", "und", True),
            ("12 + 3 € 😀", "und", True),
            ("漢字", "east", True),
        ],
        *[
            (north.upper(), "north", False),
            (north.upper(), "north", False),
            (f"{north} {south}", "south", False),
        ],
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for text, _, _ in cases], lang=[None] * len(cases))
    )
    predictions_df = identify_languages(docs, dictionaries).orderBy("doc_id")
    assert (
        list(
            map(tuple, predictions_df.select("text", "lang_pred", "rejected").collect())
        )
        == cases
    )
    identified_df = drop_unidentified(docs, dictionaries)
    assert identified_df.dtypes == docs.dtypes and collect_sorted_rows(
        identified_df, "doc_id"
    ) == [(4,), (5,), (6,)]


def test_identifies_three_word_texts(spark, dictionaries):
    langs = list(LANGUAGE_SYLLABLES) * 50
    docs = documents(
        spark,
        [
            generate_text(1000 + seed, 3, LANGUAGE_SYLLABLES[lang])
            for seed, lang in enumerate(langs)
        ],
        lang=langs,
    )
    assert (
        identify_languages(docs, dictionaries)
        .filter("lang_pred = lang AND NOT rejected")
        .count()
        >= 145
    )


def test_single_language_must_outperform_baseline_compression(spark, dictionaries):
    docs = documents(
        spark,
        [
            generate_text(200, 40, LANGUAGE_SYLLABLES[lang])
            for lang in ("north", "east")
        ],
    )
    predictions_df = identify_languages(docs, {"north": dictionaries["north"]})
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (0, "north", False),
        (1, "north", True),
    ]


def test_language_is_undetermined_without_training_labels(spark):
    assert fit_dictionaries(documents(spark, [])) == {}
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["text"]), {}), "lang_pred", "rejected"
    ) == [("und", True)]

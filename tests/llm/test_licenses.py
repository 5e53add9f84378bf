import random

import pytest

from tests.comparing import assert_matches_sql
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tillstar.llm import queries, sql
from tillstar.llm.licenses import Notice, scan_licenses


def found(spark, texts, **options):
    """Return the license matches for each text as (label, edit distance, matched text) tuples."""
    rows = scan_licenses(documents(spark, texts), **options).orderBy("doc_id").collect()
    return [
        [
            (match.label, match.edits, row.text[match.start : match.end])
            for match in row.notices
        ]
        for row in rows
    ]


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for source_char in source:
        row = [prev_row[0] + 1]
        for index, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def test_exact_match_positions_agree_with_reference_sql(spark, small_dir):
    result_df = queries.license_notices(spark, small_dir)
    assert_matches_sql(
        result_df.drop("labels", "score", "notices"), sql.BASE_LICENSE_PLACES, small_dir
    )
    assert result_df.filter(
        "n_base > 0 AND (score < 1 OR NOT contains(labels, split(base_labels, ',')[0]))"
    ).isEmpty()


def test_span_offsets_refer_to_original_text(spark):
    # The misspellings are intentional.
    texts = [
        "Été… 😀 -- UNDER\n the  *MIT* License.",
        "see the Apachee Licence, Version 2.0",
        "cc-by-nc CC BY-NC",
    ]
    assert found(spark, texts) == [
        [("mit", 0, "UNDER\n the  *MIT* License")],
        [("apache-2", 2, "Apachee Licence, Version 2")],
        [("cc-by-nc", 0, "cc-by-nc"), ("cc-by-nc", 0, "CC BY-NC")],
    ]


def test_similar_phrases_do_not_cause_false_positives(spark):
    texts = [
        "Apache License, Version 1.1",
        "under the MPL license",
        "acc by ncx",
        "under the hood",
        generate_text(1, 500),
    ]
    assert found(spark, texts) == [
        [],
        [("mpl", 0, "under the MPL license")],
        [],
        [],
        [],
    ]


def test_distinguishes_license_names_differing_by_one_letter(spark):
    names = ["AGPL", "BSD", "EPL", "GPL", "ISC", "LGPL", "MIT", "MPL"]
    for edits, spelling in enumerate(["license", "licence"]):
        texts = [f"under the {name} {spelling}" for name in names]
        assert found(spark, texts) == [
            [(name.lower(), edits, text)] for name, text in zip(names, texts)
        ]


def test_short_name_allows_one_edit_only_when_unambiguous(spark):
    # The misspellings are intentional.
    expected = {
        "M1T": ["mit"],
        "GPLv3": ["gpl"],
        "OFL": [],
        "old": [],
        "APL": [],
        "": [],
    }
    matches_per_doc = found(spark, [f"under the {name} license" for name in expected])
    assert [[label for label, _, _ in matches] for matches in matches_per_doc] == list(
        expected.values()
    )


def test_min_edit_distance_matches_brute_force(spark):
    phrase = "under the mit license"
    rng = random.Random(3)
    texts = []
    for _ in range(600):
        # Intentionally corrupt the notice with random edits.
        chars = list(phrase)
        for _ in range(rng.randrange(5)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choice(["", "x", "e", " "])
        texts.append(" ".join(f"so {''.join(chars)} a b".split()))

    def compute_min_distance(words: list[str]) -> int:
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        return min(3, *(edit_distance(span, phrase) for span in spans))

    matches_per_doc = found(spark, texts, notices=[Notice("mit", phrase, 2)])
    assert [
        min([3, *(edits for _, edits, _ in matches)]) for matches in matches_per_doc
    ] == [compute_min_distance(text.split()) for text in texts]
    assert max(map(len, matches_per_doc)) == 1


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "...",
        "cc by nc " * 20_000,
        "cc by nc " * 20_000,
        generate_text(2, 200_000) + " cc by nc",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[None, 1, 2, 3, 3, 4])
    )
    rows = scan_licenses(docs).orderBy("doc_id").collect()
    summary = [
        (
            row.n_words,
            len(row.notices),
            [match.first_word for match in row.notices[-1:]],
        )
        for row in rows
    ]
    assert summary == [(0, 0, [])] * 3 + [(60_000, 20_000, [59_997])] * 2 + [
        (200_003, 1, [200_000])
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_notice_length_must_exceed_max_edits(spark):
    with pytest.raises(ValueError, match="more characters"):
        scan_licenses(documents(spark, []), [Notice("short", "ab", 2)])

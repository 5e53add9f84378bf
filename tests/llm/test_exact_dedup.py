from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tillstar.llm import exact_dedup, queries, sieve, sql
from tillstar.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

LONG_TEXT = generate_text(0, 200_000)
ROWS = [
    *[(1, "same"), (2, "same"), (3, "Same"), (4, "same ")],
    *[
        (5, None),
        (6, ""),
        (7, LONG_TEXT + "a"),
        (8, LONG_TEXT + "b"),
        (9, LONG_TEXT + "a"),
    ],
    *[(10, "repeated row"), (10, "repeated row"), (None, "same"), (None, "no id")],
]


def edge_case_documents(spark):
    return with_conflicting_columns(
        documents(
            spark, [text for _, text in ROWS], doc_id=[doc_id for doc_id, _ in ROWS]
        )
    )


def test_query_matches_reference_sql(spark, small_dir, assert_native):
    result_df = queries.exact_copies(spark, small_dir)
    assert_matches_sql(result_df, sql.EXACT_COPIES, small_dir)
    assert_native(result_df)


def test_only_identical_texts_are_duplicates(spark):
    expected = [
        *[
            (1, 2, 3, False),
            (2, 2, 3, True),
            (None, 2, 3, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
        ],
        *[
            (5, 6, 2, False),
            (6, 6, 2, True),
            (7, 9, 2, False),
            (8, 8, 1, True),
            (9, 9, 2, True),
        ],
        *[(10, 10, 2, False), (10, 10, 2, True), (None, None, 1, True)],
    ]
    assert_same_rows(find_exact_duplicates(edge_case_documents(spark)), expected)


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = edge_case_documents(spark)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "digest") == [
        (doc_id, "theirs") for doc_id in (2, 3, 4, 6, 8, 9, 10, None)
    ]


def test_duplicate_candidates_require_equal_length_and_prefix(spark):
    texts = ["x" * 100 + "a", "x" * 100 + "b", "y" * 101, "x" * 300]
    candidates_df, unique_df = exact_dedup._split_duplicate_candidates(
        documents(spark, texts)
    )
    assert (
        collect_sorted_rows(candidates_df, "doc_id"),
        collect_sorted_rows(unique_df, "doc_id"),
    ) == ([(0,), (1,)], [(2,), (3,)])


def test_hot_key_and_saturated_bloom_filter_do_not_affect_results(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    texts = (
        ["hot"] * 300
        + [f"pair {n // 2}" for n in range(400)]
        + [f"single {n}" for n in range(200)]
    )
    group_sizes_df = (
        find_exact_duplicates(documents(spark, texts))
        .groupBy("group_size")
        .agg(F.count("*"), F.count_if("kept"))
    )
    assert collect_sorted_rows(group_sizes_df) == [
        (1, 200, 200),
        (2, 400, 200),
        (300, 300, 1),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0

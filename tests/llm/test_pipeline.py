from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm.__main__ import main
from tillstar.session import materialize
from tillstar.sources.tables import read_table


def run_stages(spark, docs):
    """Run the pipeline and return a Counter of output document IDs for each stage."""
    stage_id_counts = []
    for _, stage in corpus_pipeline.STAGES:
        input_df, docs = docs, materialize(stage(spark, docs, ""))
        stage_id_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
        assert docs.dtypes == input_df.dtypes or len(stage_id_counts) == len(
            corpus_pipeline.STAGES
        )
    return stage_id_counts


def test_each_stage_handles_edge_case_rows(spark):
    rows = [
        (doc_id, generate_text(doc_id, 100), "en", "ab"[doc_id % 2])
        for doc_id in range(20)
    ]
    rows += [
        *[(20, None, "en", "a"), (21, "", None, None), (22, "12 34", "en", "a")],
        *[
            (23, generate_text(0, 100), "en", "a"),
            (24, replace_random_words(generate_text(1, 100), 0, 1), "en", "b"),
            rows[2],
        ],
        *[
            (None, generate_text(30, 100), None, None),
            (25, generate_text(31, 100_000), "en", "c"),
        ],
    ]
    ids, texts, langs, sources = zip(*rows)
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids, lang=langs, source=sources)
    )
    identified, exact_deduped, near_deduped, mixed, tokenized = run_stages(spark, docs)
    assert Counter(ids) - identified == Counter([20, 21, 22])
    assert identified - exact_deduped == Counter([0, 2])
    assert exact_deduped - near_deduped == Counter([24])
    assert mixed == tokenized == near_deduped + near_deduped - Counter([25])


def test_each_stage_handles_empty_input(spark):
    assert run_stages(spark, documents(spark, [])) == [Counter()] * 5


def test_pipeline_output_tokens_round_trip(spark, tiny_dir):
    rows = corpus_pipeline.run(spark, tiny_dir).collect()
    id_counts = Counter(row.doc_id for row in rows)
    assert all(row.round_trip for row in rows) and set(id_counts.values()) == {1, 2}
    assert len({row.decoded_sha256 for row in rows}) == len(id_counts) > 100


def test_cli_writes_query_result(spark, tiny_dir, tmp_path):
    main(["license_notices", tiny_dir, str(tmp_path / "notices")])
    assert (
        spark.read.parquet(str(tmp_path / "notices")).count()
        == read_table(spark, tiny_dir, "documents").count()
    )

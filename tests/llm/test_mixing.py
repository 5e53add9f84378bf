import random
from collections import Counter, defaultdict

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, with_conflicting_columns
from tillstar.llm import mixing, queries
from tillstar.llm.mixing import weight_by_name, weight_round_robin, mix_sources
from tillstar.sources.tables import read_table

WEIGHTS = {"books": 1, "code": 2, "web": 5}


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped_targets = {
            source: max_epochs * sizes[source]
            for source in remaining
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in remaining
        }
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(["books", "code", "web"], [1, 1, 6], k=400)
    return documents(
        spark, ["word " * rng.randint(1, 60) for _ in sources], source=sources
    )


def build_schedule(docs, **options):
    return mix_sources(
        docs, weight_by_name(WEIGHTS), max_epochs=3, block_tokens=16, **options
    ).schedule.drop("serial")


@pytest.fixture(scope="module")
def pieces(docs):
    return build_schedule(docs).orderBy("slot", "offset").collect()


def test_query_meets_per_source_token_targets(spark, tiny_dir, assert_native):
    sizes = Counter()
    for row in read_table(spark, tiny_dir, "documents").collect():
        sizes[row.source] += len(row.text.encode().split())
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = compute_expected_targets(sizes, weights, 1.5 * sizes.total(), 2)

    result_df = queries.source_mix(spark, tiny_dir)
    sampled_tokens = Counter()
    for row in result_df.collect():
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert dict(sampled_tokens) == pytest.approx(targets, abs=0.5)
    assert_native(result_df)


def test_blocks_are_fully_packed_and_single_source(pieces):
    blocks = defaultdict(list)
    for segment in pieces:
        assert segment.offset == sum(
            previous.tokens for previous in blocks[segment.slot]
        )
        blocks[segment.slot].append(segment)
    assert list(blocks) == list(range(len(blocks)))
    assert all(
        len({segment.source for segment in block}) == 1 for block in blocks.values()
    )
    assert (
        sum(sum(segment.tokens for segment in block) != 16 for block in blocks.values())
        <= 3
    )


def test_every_schedule_prefix_approximates_source_weights(pieces):
    block_counts = Counter()
    for num_slots, source in enumerate(
        {segment.slot: segment.source for segment in pieces}.values(), 1
    ):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - num_slots * weight / 8) < 4
            for name, weight in WEIGHTS.items()
        )


def test_source_is_read_in_shuffled_epochs_without_gaps(pieces):
    code_segments = [segment for segment in pieces if segment.source == "code"]
    tokens_read = Counter()
    for segment in code_segments:
        assert segment.first_token == tokens_read[segment.id, segment.epoch]
        tokens_read[segment.id, segment.epoch] += segment.tokens
    assert [segment.epoch for segment in code_segments] == sorted(
        segment.epoch for segment in code_segments
    )
    first_epoch_ids, second_epoch_ids = (
        [doc_id for doc_id, doc_epoch in tokens_read if doc_epoch == epoch]
        for epoch in (0, 1)
    )
    assert (
        first_epoch_ids != sorted(first_epoch_ids)
        and first_epoch_ids[:10] != second_epoch_ids[:10]
    )


def test_mix_depends_on_seed_but_not_on_partitioning(docs, pieces, as_if_huge):
    assert (
        build_schedule(docs.repartition(5)).orderBy("slot", "offset").collect()
        == pieces
    )
    assert build_schedule(docs, seed=1).orderBy("slot", "offset").collect() != pieces


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x y", "b"),
        (3, "x y", "b"),
        (None, "x\u00a0y\vz", "é"),
    ]
    ids, texts, sources = zip(*rows, (5, "w " * 99_994, None))
    docs = with_conflicting_columns(documents(spark, texts, doc_id=ids, source=sources))
    mix = mix_sources(docs, weight_round_robin([3, 1, 2]), share=1.5, max_epochs=2)
    expected = [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 2, 8, 4),
        (3, 2, 8, 4),
        (5, 99_994, 149_988, 149_988),
        (None, 2, 4, 4),
    ]
    assert collect_sorted_rows(mix.usage(), "id", "size", "target", "taken") == expected
    sampled_df = mix.whole_documents(docs)
    assert (
        sampled_df.dtypes == docs.dtypes
        and collect_sorted_rows(sampled_df, "doc_id")
        == [(3,)] * 4 + [(5,)] + [(None,)] * 2
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(documents(spark, []), weight_round_robin([1])).usage().count() == 0
    )


@pytest.mark.parametrize("places", [1, 2, 6, 100, 2310])
def test_golden_step_visits_every_position_once(places):
    step = mixing._find_golden_step(places)
    assert {slot * step % places for slot in range(places)} == set(range(places))

import pytest

from tillstar.llm import sieve
from tillstar.llm.sieve import BloomFilter


@pytest.mark.parametrize(("keys_per_word", "most_caught"), [(1, 0.001), (10, 0.07)])
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, keys_per_word, most_caught
):
    monkeypatch.setattr(sieve, "WORDS", 1024)
    num_keys = 1024 * keys_per_word
    num_absent_keys = 200_000
    matched_df, unmatched_df = BloomFilter(spark.range(num_keys)).split(
        spark.range(num_keys + num_absent_keys), "id"
    )
    assert unmatched_df.filter(f"id < {num_keys}").isEmpty()
    assert (
        matched_df.count() - num_keys
        == num_absent_keys - unmatched_df.count()
        <= most_caught * num_absent_keys
    )


def test_empty_bloom_filter_matches_nothing(spark):
    matched_df, unmatched_df = BloomFilter(spark.range(0)).split(spark.range(10), "id")
    assert (matched_df.count(), unmatched_df.count()) == (0, 10)

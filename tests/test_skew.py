import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import building
from tests.comparing import assert_same_rows
from tillstar.operators.graphs import page_rank
from tillstar.operators.skew import (
    KeyProfile,
    joined_repeatedly,
    skew_safe_join,
    with_group_totals,
)
from tillstar.plans.mart.facts import validate_sales_by_sku
from tillstar.plans.reports.customers import basket_pairs
from tillstar.session import get_shared_folder
from tillstar.sources.folders import Folder


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the keys are 0, a sixth are null, and the rest are spread out."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 100)
    return spark.range(0, 600, numPartitions=6).withColumn("key", key)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, lopsided, how):
    lookup = spark.range(80).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("value")
    )
    joined = skew_safe_join(lopsided, lookup, ["key"], how)
    assert "_salt" in get_physical_plan(
        joined
    ) and "Broadcast" not in get_physical_plan(joined)
    assert_same_rows(joined, lopsided.join(lookup, "key", how).collect())


def test_rejects_full_outer_join(lopsided):
    with pytest.raises(ValueError, match="full"):
        skew_safe_join(lopsided, lopsided, ["key"], "full")


def test_rejects_mismatched_join_key_types(lopsided):
    with pytest.raises(ValueError, match="same type"):
        skew_safe_join(lopsided, lopsided.select(F.col("key").cast("int")), ["key"])


def test_small_lookup_is_broadcast(spark, lopsided):
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_safe_join(lopsided, spark.range(5).toDF("key"), ["key"])
    )


def test_group_totals_match_window_aggregates(as_if_huge, lopsided):
    aggregates = {
        "rows": F.count("*"),
        "largest": F.max("id"),
        "nothing": F.max(F.when(F.col("id") < 0, 1)),
    }
    expected = lopsided.withColumns(
        {name: agg.over(Window.partitionBy("key")) for name, agg in aggregates.items()}
    )
    assert_same_rows(
        with_group_totals(lopsided, ["key"], aggregates), expected.collect()
    )


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 120_000, numPartitions=24).select(key.alias("key"))
    joined = skew_safe_join(df, spark.range(120_000).toDF("key"), ["key"])
    with_counts = with_group_totals(df, ["key"], {"rows": F.count("*")}).filter(
        F.col("rows") > 0
    )
    for result in (joined, with_counts):
        partition_sizes = [
            count
            for _, count in result.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 30_000


def test_salting_is_deterministic_when_retry_reorders_rows(
    spark, as_if_huge, configure, lopsided
):
    configure("spark.sql.adaptive.enabled", "false")
    configure(
        "spark.sql.optimizer.excludedRules",
        "org.apache.spark.sql.catalyst.optimizer.EliminateSorts",
    )
    lookup = spark.range(100).toDF("key")
    profile = KeyProfile(lopsided)

    def get_partition_ids(df):
        return skew_safe_join(df, lookup, ["key"], "left", profile).select(
            "id", F.spark_partition_id()
        )

    assert_same_rows(
        get_partition_ids(lopsided.sortWithinPartitions(F.desc("id"))),
        get_partition_ids(lopsided).collect(),
    )


def test_uniform_keys_are_not_salted(spark):
    assert KeyProfile(spark.range(120_000)).salts(["id"]) is None


def test_repeated_joins_shuffle_input_once(spark, as_if_huge, lopsided):
    lookup = spark.range(80).toDF("key")
    with joined_repeatedly(lopsided, ["key"]) as join:
        join(lookup).count()
        joined = join(lookup)
        assert_same_rows(joined, lopsided.join(lookup, "key").collect())
        assert (
            "Exchange"
            not in get_physical_plan(joined).partition("InMemoryTableScan")[0]
        )


def test_hot_line_key_requires_one_profile_and_one_extra_scan(
    spark, as_if_huge, configure, monkeypatch, tmp_path
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    lines = building.lines(
        spark, *[{}] * 50, *[{"order_id": str(n)} for n in range(100)]
    )
    lines.write.parquet(str(tmp_path / "input"))
    original_measure = KeyProfile._measure
    measure_calls = []
    monkeypatch.setattr(
        KeyProfile,
        "_measure",
        lambda *args: measure_calls.append(1) or original_measure(*args),
    )
    dates = spark.range(1).select(F.lit(building.DAY).alias("date_id"))
    fact = validate_sales_by_sku(spark.read.parquet(str(tmp_path / "input"))).against(
        dates, building.skus(spark, "s1")
    )
    assert (
        len(measure_calls) == 1
        and get_physical_plan(fact.rows).count(str(tmp_path / "input")) == 1
    )
    assert fact.screened.accepted.count() == 100


def test_basket_pairs_are_not_recomputed(spark, as_if_huge, monkeypatch):
    original_measure = KeyProfile._measure
    profiled_dfs = []
    monkeypatch.setattr(
        KeyProfile,
        "_measure",
        lambda profile, keys: profiled_dfs.append(profile._rows)
        or original_measure(profile, keys),
    )
    pairs = basket_pairs(
        building.lines(
            spark,
            *[
                {"order_id": order_id, "sku_id": sku}
                for order_id in "ABC"
                for sku in "xy"
            ],
        )
    )
    assert pairs.count() == 1 and not any(
        "collect_list" in get_physical_plan(df) for df in (pairs, *profiled_dfs)
    )


def test_page_rank_cleans_up_intermediate_results(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    initial_count = len(shared_folder.names())
    page_rank(
        spark.range(3).toDF("node"),
        spark.range(2).selectExpr("id AS source", "id + 1 AS target", "1 AS weight"),
    )
    assert len(shared_folder.names()) == initial_count + 1

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tillstar.operators.screening import validate_rows
from tillstar.session import materialize, get_shared_folder
from tillstar.sources.store import ConflictError, Store, quarantine_table_name


def test_append_and_replace(spark, store):
    for _ in range(2):
        with store.change() as txn:
            txn.append("grown", spark.range(2))
            txn.replace("renewed", spark.range(2))
    reopened = Store(spark, store.root.path)
    assert collect_sorted_rows(reopened.read("grown")) == [(0,), (0,), (1,), (1,)]
    assert collect_sorted_rows(reopened.read("renewed")) == [(0,), (1,)]
    assert len(store.unused_folders()) == 1


def test_replacing_table_from_itself_preserves_snapshot_isolation(spark, store):
    with store.change() as txn:
        txn.replace("numbers", spark.range(2))
    snapshot_df = store.read("numbers")
    with store.change() as txn:
        txn.replace(
            "numbers", txn.read("numbers").select((F.col("id") + 10).alias("id"))
        )
        assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,)]
    assert collect_sorted_rows(store.read("numbers")) == [(10,), (11,)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]


def test_failed_transaction_rolls_back_and_cleans_up(spark, store):
    with store.change() as txn:
        txn.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="broken row"), store.change() as txn:
        txn.claim_load("job", 1)
        txn.replace("numbers", spark.range(5))
        failing_column = F.when(
            F.col("id") == 7, F.raise_error("broken row")
        ).otherwise(1)
        txn.append("other", spark.range(9).select(failing_column))
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,)]
    assert list(store.snapshot().tables) == ["numbers"]
    assert store.unused_folders() == [] and not store.snapshot().loads


def test_concurrent_writer_cannot_overwrite_earlier_commit(spark, store):
    with pytest.raises(ConflictError), store.change() as slow_txn:
        slow_txn.replace("slow", spark.range(1))
        with store.change() as fast_txn:
            fast_txn.replace("fast", spark.range(2))
    assert list(store.snapshot().tables) == ["fast"]


def test_write_conflict_on_same_table_fails_later_commit(spark, store):
    with pytest.raises(ConflictError, match="numbers"), store.change() as slow_txn:
        slow_txn.replace("numbers", spark.range(1))
        with store.change() as fast_txn:
            fast_txn.replace("numbers", spark.range(2))
    assert store.read("numbers").count() == 2 and store.unused_folders() == []


def test_each_load_is_claimed_once_regardless_of_order(store):
    claimed = []
    for load_id in (1, 2, 5, 2, 4, 5, 3, 1):
        with store.change() as txn:
            claimed += [load_id] * txn.claim_load("job", load_id)
    assert claimed == [1, 2, 5, 4, 3] and store.snapshot().version == 5


def test_compaction_preserves_rows_and_partitions(spark, store):
    with store.change() as txn:
        for size in (1, 2):
            txn.append_parts("numbers", spark.range(size), F.col("id"))
        txn.compact("numbers")
    assert [
        len(folders) for folders in store.snapshot().folders("numbers").values()
    ] == [1, 1]
    assert collect_sorted_rows(store.snapshot().read("numbers", parts=["0"])) == [
        (0,),
        (0,),
    ]


def test_rejected_rows_are_quarantined(spark, store):
    checks = {"odd": F.col("id") % 2 == 1, "large": F.col("id") > 2}
    with store.change() as txn:
        assert collect_sorted_rows(
            txn.append("numbers", validate_rows(spark.range(4), checks))
        ) == [(0,), (2,)]
    assert collect_sorted_rows(
        store.read(quarantine_table_name("numbers")), "row.id", "reason"
    ) == [(1, "odd"), (3, "odd, large")]


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(
        ValueError, match="holds struct<id:bigint>"
    ), store.change() as txn:
        txn.append("numbers", spark.range(1))
        txn.append("numbers", spark.range(1).toDF("other"))


def test_reading_missing_table_requires_schema(spark, store):
    assert store.read("absent", spark.range(1).schema).count() == 0
    with pytest.raises(LookupError):
        store.read("absent")


def test_rollback_preserves_registered_external_files(spark, store, tmp_path):
    external_path = str(tmp_path / "existing")
    spark.range(3).write.parquet(external_path)
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.adopt("numbers", external_path)
        txn.append("numbers", spark.range(1))
        raise InterruptedError
    assert spark.read.parquet(external_path).count() == 3


def test_store_can_be_moved(spark, tmp_path):
    with Store(spark, str(tmp_path / "here")).change() as txn:
        txn.append_parts("numbers", spark.range(3), F.col("id"))
    new_root = (tmp_path / "here").rename(tmp_path / "over there")
    assert collect_sorted_rows(
        Store(spark, str(new_root)).snapshot().read("numbers", parts=["0", "2"])
    ) == [(0,), (2,)]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )

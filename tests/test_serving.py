"""Tests for change data capture and incremental sync of fact table replicas in the warehouse."""

from datetime import date

import pytest
from tests.comparing import collect_sorted_rows
from tillstar.operators.changes import apply_changes, compute_changes
from tillstar.plans.warehouse import copies
from tillstar.schemas import MART_TABLES
from tillstar.session import create_small_dataframe

RUN_DATE = date(2024, 6, 15)
MARCH, APRIL = date(2024, 3, 5), date(2024, 4, 5)
KEY = ["id", "order_date"]


@pytest.fixture
def versions(spark):
    old_rows = [(1, MARCH, None), (2, APRIL, None), (3, APRIL, 5), (4, APRIL, None)]
    new_rows = [(1, MARCH, None), (2, APRIL, 0), (3, APRIL, 5), (5, APRIL, None)]
    return [
        create_small_dataframe(spark, rows, "id int, order_date date, sales int")
        for rows in (old_rows, new_rows)
    ]


def test_apply_changes_produces_new_version_and_is_idempotent(versions):
    old_df, new_df = versions
    changes = compute_changes(old_df, new_df, KEY)
    expected = [
        (2, "update", None, 0),
        (4, "delete", None, None),
        (5, "insert", None, None),
    ]
    assert collect_sorted_rows(changes.drop("order_date")) == expected
    assert (
        collect_sorted_rows(apply_changes(old_df, changes, KEY))
        == collect_sorted_rows(apply_changes(new_df, changes, KEY))
        == collect_sorted_rows(new_df)
    )


def test_sync_replica_is_atomic_and_rewrites_only_changed_partitions(
    store, versions, monkeypatch
):
    old_df, new_df = versions
    copies.initialize_replica(store, "fact", old_df)
    initial_snapshot = store.snapshot()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(copies, "append_by_month", lambda *_: 1 / 0)
        copies.sync_replica(store, "fact", old_df, new_df, KEY)
    assert store.snapshot().tables == initial_snapshot.tables

    copies.sync_replica(store, "fact", old_df, new_df, KEY)
    assert collect_sorted_rows(store.read("fact")) == collect_sorted_rows(new_df)
    assert (
        store.snapshot().folders("fact")["2024-03-01"]
        == initial_snapshot.folders("fact")["2024-03-01"]
    )

from datetime import date, datetime

import pytest

from tests import building
from tests.comparing import collect_sorted_rows
from tillstar.plans.incremental import posts, sales
from tillstar.session import create_small_dataframe
from tillstar.sources.store import quarantine_table_name

APRIL = date(2024, 4, 1)
LATER_TIMESTAMP = datetime(2024, 8, 1)


def test_late_arriving_lines_update_order_exactly_once(spark, store, monkeypatch):
    initial_df = building.lines(
        spark, {"shipping_fee": 10, "total": 208}, {"order_id": "B"}
    )
    late_df = building.lines(
        spark, {"sku_id": "s2", "shipping_fee": 11, "total": 208}, {"order_date": None}
    )
    sales.merge_order_fact(store, initial_df, 1)
    rows_before = collect_sorted_rows(store.read("order_fact"))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sales, "with_order_figures", raise_interrupted)
        sales.merge_order_fact(store, late_df, 2)
    assert collect_sorted_rows(store.read("order_fact")) == rows_before

    for load_id, lines_df in [(2, late_df), (2, late_df), (1, initial_df)]:
        sales.merge_order_fact(store, lines_df, load_id)
    measures = collect_sorted_rows(
        store.read("order_fact"),
        "order_id",
        "sales",
        "shipping_fee",
        "promotion",
        "last_load",
    )
    assert measures == [("A", 200, 11, 3, 2), ("B", 100, 0, 10, 1)]
    assert collect_sorted_rows(
        store.read(quarantine_table_name("order_fact")), "reason"
    ) == [("null_key",)]


def test_duplicate_in_later_load_does_not_create_new_version(spark, store):
    original = {"line_id": 1}
    corrected = {"line_id": 2, "loaded_at": LATER_TIMESTAMP, "return_q": None}
    sales.upsert_latest_lines(store, building.lines(spark, corrected, corrected), 1)
    sales.upsert_latest_lines(store, building.lines(spark, original, corrected), 2)
    assert collect_sorted_rows(
        store.read("latest_lines"), "line_id", "return_q", "versions"
    ) == [(2, None, 2)]


def test_large_upsert_keeps_rows_per_task_bounded(spark, store, small_tasks):
    input_rows = [{"order_id": str(n % 500), "line_id": n} for n in range(600)]
    sales.upsert_latest_lines(
        store, building.lines(spark, *input_rows, *input_rows[:20]), 1
    )
    expected = [(n, 2 if n >= 500 else 1) for n in range(100, 600)]
    assert (
        sorted(collect_sorted_rows(store.read("latest_lines"), "line_id", "versions"))
        == expected
    )
    for table in ("line_versions", "latest_lines"):
        assert (
            max(
                row_count
                for _, row_count in store.read(table)
                .groupBy("_metadata.file_path")
                .count()
                .collect()
            )
            <= 50
        )


def test_refresh_rewrites_only_affected_month_partitions(spark, store):
    sales.refresh_daily_sku_sales(
        store, building.lines(spark, {}, {"order_date": APRIL}), 1
    )
    march_files = (
        store.snapshot().read("daily_sku_sales", parts=["2024-03-01"]).inputFiles()
    )
    for _ in range(2):
        sales.refresh_daily_sku_sales(
            store, building.lines(spark, {"order_date": APRIL, "sku_id": "s2"}), 2
        )
    summary_df = store.read("daily_sku_sales")
    assert march_files and set(march_files) <= set(summary_df.inputFiles())
    assert [folder[-10:] for folder in store.unused_folders()] == ["2024-04-01"]
    expected = [(building.DAY, "s1", 1, 1), (APRIL, "s1", 1, 2), (APRIL, "s2", 1, 2)]
    assert (
        collect_sorted_rows(summary_df, "order_date", "sku_id", "lines", "written_by")
        == expected
    )


def test_post_moves_to_month_partition_of_earlier_capture(spark, store):
    later_capture = (2, "hello", None, None, LATER_TIMESTAMP)
    earlier_capture = (1, "hello", "", "5h", building.DEFAULT_TIMESTAMP)
    for load_id, rows in [
        (1, [later_capture, (3, "", "al", "5h", LATER_TIMESTAMP)]),
        (2, [earlier_capture, later_capture]),
        (2, [earlier_capture, later_capture]),
    ]:
        posts.merge_post_archive(
            store,
            create_small_dataframe(spark, rows, building.SIGHTINGS_SCHEMA),
            load_id,
        )
    assert collect_sorted_rows(store.read("post_archive")) == [
        ("", "hello", None, building.DEFAULT_TIMESTAMP, LATER_TIMESTAMP, 2, 2)
    ]

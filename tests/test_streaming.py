from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests import building
from tests.building import DEFAULT_TIMESTAMP
from tests.comparing import assert_same_rows, collect_sorted_rows
from tillstar.operators.conform import conform_schema
from tillstar.plans.intake.sheets import TRANSACTION_SHEET
from tillstar.schemas import (
    ORDER_LINES,
    PRODUCT_SHEET,
    TRANSACTION_HEADERS,
    TRANSACTIONS,
    WORKBOOKS,
)
from tillstar.sources.folders import Folder
from tillstar.sources.store import quarantine_table_name
from tillstar.sources.tables import read_table
from tillstar.sources.workbooks import scan_workbooks
from tillstar.streaming import held_lines, intake, queries, sales
from tillstar.streaming.running import read_drop_folder, write_to_store


class Inbox:
    """A drop folder and the streaming DataFrame that reads from it."""

    def __init__(self, spark, folder: Path, schema: StructType):
        folder.mkdir()
        self.folder = str(folder)
        self.stream = read_drop_folder(spark, self.folder, schema)

    def deliver(self, df: DataFrame) -> None:
        df.coalesce(1).write.parquet(self.folder, mode="append")


@pytest.mark.parametrize("published", [False, True])
def test_writes_exactly_once_despite_crash_around_commit(
    spark, store, tmp_path, monkeypatch, published
):
    inbox = Inbox(spark, tmp_path / "numbers", spark.range(1).schema)
    original_create_text = Folder.create_text

    def run_stream() -> None:
        query = write_to_store(
            inbox.stream,
            store,
            "copy",
            lambda txn, batch_df, _: txn.append("numbers", batch_df),
        )
        query.awaitTermination()

    def simulate_crash(*args) -> None:
        if published:
            original_create_text(*args)
        raise InterruptedError

    inbox.deliver(spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", simulate_crash)
        run_stream()
    inbox.deliver(spark.range(2, 3))
    run_stream()
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,), (2,)]


def test_order_totals_handle_late_and_duplicate_lines(spark, store, tmp_path):
    inbox = Inbox(spark, tmp_path / "lines", ORDER_LINES)
    first_line = {"line_id": 1}
    null_key_line = {"line_id": 2, "customer_id": None}
    late_line = {"line_id": 3, "loaded_at": DEFAULT_TIMESTAMP + timedelta(days=400)}
    for batch in (
        [late_line, null_key_line],
        [first_line, first_line, late_line, null_key_line],
    ):
        inbox.deliver(building.lines(spark, *batch))
        sales.start_order_totals(store, inbox.stream).awaitTermination()
    assert collect_sorted_rows(
        sales.order_totals(store), "order_id", "lines", "sales", "promotion"
    ) == [("A", 2, 200, 110)]
    assert collect_sorted_rows(
        store.read(quarantine_table_name("order_totals")), "row.line_id"
    ) == [(2,)]


def test_late_line_writes_one_row_and_small_appends_are_compacted(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(sales, "FOLDERS_PER_PART", 2)
    inbox = Inbox(spark, tmp_path / "lines", ORDER_LINES)
    folders_per_run = []
    orders = [{"order_id": f"order {i}"} for i in range(5000)]
    for batch in (orders, [orders[0] | {"line_id": -1}], [orders[0] | {"line_id": -2}]):
        inbox.deliver(building.lines(spark, *batch))
        sales.start_order_totals(store, inbox.stream).awaitTermination()
        folders_per_run.append(store.snapshot().folders("order_sums")["2024-03-01"])
    row_counts = [
        [spark.read.parquet(store.root.resolve(path)).count() for path in paths]
        for paths in folders_per_run
    ]
    assert (
        row_counts == [[5000], [5000, 1], [5000, 1]]
        and folders_per_run[0][0] == folders_per_run[2][0]
    )
    assert collect_sorted_rows(
        sales.order_totals(store).filter("lines > 1"), "order_id", "lines"
    ) == [("order 0", 3)]


def test_skips_duplicate_workbook_uploads(spark, store, tmp_path):
    row = ["A", "ann", "2024-03-05", "s1", 100, 1, 0, 90, 0, 90]
    valid_workbook = building.workbook(
        {"transaction": [list(TRANSACTION_HEADERS), row, row, row[:5]]}
    )
    inbox = Inbox(spark, tmp_path / "uploads", WORKBOOKS)
    for batch in (
        [valid_workbook, valid_workbook, b"not a workbook"],
        [b"not a workbook", valid_workbook],
    ):
        inbox.deliver(building.uploads(spark, *batch))
        intake.start_workbook_intake(store, inbox.stream).awaitTermination()
    assert collect_sorted_rows(store.read("transactions"), "sheet_row") == [(2,), (3,)]
    assert collect_sorted_rows(
        store.read(quarantine_table_name("transactions")), "row.sheet_row"
    ) == [(4,)]
    assert collect_sorted_rows(
        store.read(quarantine_table_name("workbooks")), "reason"
    ) == [("unreadable",)]


def test_streaming_workbook_intake_matches_deduplicated_batch(spark, small_dir):
    uploads_df = read_table(spark, small_dir, "workbooks")
    files_df = uploads_df.selectExpr(
        "sha2(content, 256) AS workbook_id", "'' AS file_name", "content"
    )
    expected_df = conform_schema(
        scan_workbooks(files_df.distinct(), TRANSACTION_SHEET).accepted, TRANSACTIONS
    ).accepted
    assert_same_rows(
        queries.stream_workbook_intake(spark, small_dir), expected_df.collect()
    )


def test_lines_stay_pending_while_product_stream_lags(spark, store, tmp_path):
    lines = Inbox(spark, tmp_path / "lines", ORDER_LINES)
    products = Inbox(spark, tmp_path / "products", PRODUCT_SHEET)
    deadline = DEFAULT_TIMESTAMP + timedelta(days=14)

    def run_stream() -> list[tuple]:
        held_lines.start_lines_await_sku(
            store, lines.stream, products.stream
        ).awaitTermination()
        return collect_sorted_rows(
            held_lines.get_line_outcomes(store), "sku_id", "status", "released_at"
        )

    later_line = {
        "sku_id": "waiting",
        "loaded_at": DEFAULT_TIMESTAMP + timedelta(days=99),
    }
    lines.deliver(
        building.lines(
            spark,
            {"sku_id": "in time"},
            {"sku_id": "too late"},
            {"sku_id": "never"},
            later_line,
        )
    )
    assert run_stream() == []

    late_product = {
        "sku_id": "too late",
        "uploaded_at": deadline + timedelta(microseconds=1),
    }
    products.deliver(
        building.products(
            spark, {"sku_id": "in time", "uploaded_at": deadline}, late_product
        )
    )
    expected = [
        ("in time", "released", deadline),
        ("never", "expired", None),
        ("too late", "expired", None),
    ]
    assert run_stream() == expected

    held_lines.expire_pending_lines(store)
    assert run_stream() == [*expected, ("waiting", "expired", None)]


def test_out_of_order_product_rows_match_single_batch_result(spark, store, tmp_path):
    lines = Inbox(spark, tmp_path / "lines", ORDER_LINES)
    products = Inbox(spark, tmp_path / "products", PRODUCT_SHEET)
    lines.deliver(
        building.lines(
            spark,
            {},
            {"sku_id": "never", "loaded_at": DEFAULT_TIMESTAMP + timedelta(days=50)},
        )
    )

    def ingest_product(day_offset: int) -> list[tuple]:
        products.deliver(
            building.products(
                spark, {"uploaded_at": DEFAULT_TIMESTAMP + timedelta(days=day_offset)}
            )
        )
        held_lines.start_lines_await_sku(
            store, lines.stream, products.stream
        ).awaitTermination()
        return collect_sorted_rows(
            held_lines.get_line_outcomes(store), "line_id", "status", "released_at"
        )

    assert ingest_product(20) == [(1, "expired", None)]
    assert ingest_product(5) == [(1, "released", DEFAULT_TIMESTAMP + timedelta(days=5))]
    assert ingest_product(2) == [(1, "released", DEFAULT_TIMESTAMP + timedelta(days=2))]
    # An upload for an existing SKU still advances the watermark. The already released line is not rewritten.
    assert ingest_product(100) == [
        (1, "released", DEFAULT_TIMESTAMP + timedelta(days=2)),
        (2, "expired", None),
    ]
    assert store.read("released_lines").count() == 2

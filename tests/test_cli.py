import os

import pytest

from tests import building
from tests.comparing import collect_sorted_rows
from tillstar.cli import main
from tillstar.schemas import PRODUCT_HEADERS, TRANSACTION_HEADERS
from tillstar.session import create_small_dataframe


@pytest.fixture
def run(store):
    def run_job(job: str, *args: object) -> int:
        return main([job, "--store", store.root.path, *map(str, args)])

    return run_job


def test_individual_jobs_load_the_mart(spark, store, run, tmp_path, capsys):
    building.products(spark, {}).write.parquet(str(tmp_path / "products"))
    building.lines(spark, {}, {"sku_id": "unknown"}).write.parquet(
        str(tmp_path / "lines")
    )

    assert run("facts", "--parquet", tmp_path / "lines") == 1
    assert run("dim-date", "--run-date", "2024-06-15") == 0
    assert run("dim-sku", "--parquet", tmp_path / "products") == 0
    assert run("facts", "--parquet", tmp_path / "lines", "--deduct", "allocated") == 0
    assert collect_sorted_rows(
        store.read("sales_by_sku"), "sku_id", "sales", "promotion"
    ) == [("s1", 45, 55)]
    assert run("audit") == 0
    assert "dim_date\t731\t6\n" in capsys.readouterr().out


def make_upload_dir(folder, filename: str, *skus: str):
    """Create a folder with one workbook containing product s1 and a separate order for each of ``skus``."""
    transaction_rows = [
        [sku, "ann", "2024-03-05", sku, 100, 1, 0, 90, 0, 90] for sku in skus
    ]
    product_sheet = [list(PRODUCT_HEADERS), ["s1", "cable", "Acme", 7]]
    sheets = {
        "transaction": [list(TRANSACTION_HEADERS), *transaction_rows],
        "product": product_sheet,
    }
    folder.mkdir()
    (folder / filename).write_bytes(building.workbook(sheets))
    return folder


def test_refresh_refuses_to_empty_fact_tables_by_default(store, run, tmp_path):
    bounds_args = ("--bounds", "2024-01-01", "2024-12-31")
    valid_dir = make_upload_dir(tmp_path / "good", "A.XLSX", "s1")
    unknown_sku_dir = make_upload_dir(tmp_path / "unknown", "b.xlsx", "s2")
    assert run("refresh", "--folder", valid_dir, "--run-date", "2030-01-01") == 1
    assert run("refresh", "--folder", valid_dir, *bounds_args) == 0
    assert (
        run(
            "refresh",
            "--folder",
            make_upload_dir(tmp_path / "none", "notes.txt"),
            *bounds_args
        )
        == 1
    )
    assert run("refresh", "--folder", unknown_sku_dir, *bounds_args) == 1
    assert store.snapshot().version == 1 and collect_sorted_rows(
        store.read("sales_by_sku"), "sku_id", "sales"
    ) == [("s1", 90)]
    assert store.unused_folders() == []


def test_saved_pages_are_loaded_exactly_once(store, run, tmp_path):
    def load_pages() -> list[tuple]:
        assert (
            run("saved-pages", "--folder", folder, "--post", "li", "--field", "title=b")
            == 0
        )
        return collect_sorted_rows(
            store.read("saved_posts"), "file_path", "title", "loaded_by"
        )

    folder = tmp_path / "my pages"
    post_html = "<li><b>a\r\nก</b></li>".encode()
    (folder / "x=1").mkdir(parents=True)
    assert load_pages() == []
    for filename, content in {
        "x=1/100% [é].HTM": post_html,
        "empty.html": b"",
        "notes.txt": post_html,
        "a.htmlx": post_html,
    }.items():
        (folder / filename).write_bytes(content)
    first_load_rows = [("x=1/100% [é].HTM", "a\r\nก", 1)]
    assert load_pages() == first_load_rows

    # The second file deliberately has invalid UTF-8 and an earlier modification time than the first.
    (folder / "z.html").write_bytes(b"<li><b>\xff")
    os.utime(folder / "z.html", (1, 1))
    assert (
        load_pages()
        == load_pages()
        == [*first_load_rows, ("z.html", "\N{REPLACEMENT CHARACTER}", 2)]
    )


def test_posts_job_accepts_custom_selectors(spark, store, run, tmp_path):
    page = '<li class="a b"><b>hello</b></li><li class="a"><b>no post</b></li>'
    create_small_dataframe(
        spark, [(1, page)], "page_id long, html string"
    ).write.parquet(str(tmp_path / "pages"))
    assert (
        run(
            "posts",
            "--parquet",
            tmp_path / "pages",
            "--post",
            "li.a.b",
            "--field",
            "title=b",
        )
        == 0
    )
    assert collect_sorted_rows(store.read("posts"), "post_index", "title") == [
        (0, "hello")
    ]


def test_watch_workbooks_ingests_transactions(store, run, tmp_path):
    rows = [
        list(TRANSACTION_HEADERS),
        ["A", "ann", "2024-03-05", "s1", 100, 1, 0, 90, 0, 90],
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "march.xlsx").write_bytes(
        building.workbook({"transaction": rows})
    )
    assert run("watch-workbooks", "--folder", tmp_path / "inbox") == 0
    assert collect_sorted_rows(store.read("transactions"), "order_date", "sales") == [
        (building.DAY, 100)
    ]

"""Command-line interface with one subcommand per job. Failed jobs are logged and exit with status 1."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar import schemas
from tillstar.plans.incremental.posts import merge_post_archive
from tillstar.plans.incremental.sales import (
    merge_order_fact,
    refresh_daily_sku_sales,
    upsert_latest_lines,
)
from tillstar.plans.mart import gate, loads, spellings, uploads
from tillstar.plans.social.pages import (
    SEARCH_RESULTS_LAYOUT,
    PostLayout,
    load_posts,
    load_saved_pages,
)
from tillstar.plans.warehouse import copies, transfers
from tillstar.plans.warehouse.database_mart import DatabaseMart
from tillstar.session import build_session
from tillstar.sources import warehouse
from tillstar.sources.jdbc import Database, create_table
from tillstar.sources.markup import Selector
from tillstar.sources.store import Store
from tillstar.sources.workbooks import read_workbook_folder
from tillstar.streaming import held_lines, intake, sales
from tillstar.streaming.running import read_drop_folder

log = logging.getLogger("tillstar")

Options = argparse.Namespace
Job = Callable[[SparkSession, Options], None]

_QUERY_PACKAGES = [
    "intake",
    "mart",
    "quality",
    "incremental",
    "warehouse",
    "reports",
    "social",
    "models",
]
_MERGE_JOBS = {
    "order_fact": merge_order_fact,
    "latest_lines": upsert_latest_lines,
    "daily_sku_sales": refresh_daily_sku_sales,
    "post_archive": merge_post_archive,
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions that take a ``data_dir`` and return a DataFrame, keyed by name."""
    modules = [
        *(f"tillstar.plans.{package}.queries" for package in _QUERY_PACKAGES),
        "tillstar.streaming.queries",
    ]
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if query_fn.__module__ == module
        and "data_dir" in query_fn.__annotations__
        and query_fn.__annotations__["return"] == "DataFrame"
    }


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _selector(text: str) -> Selector:
    tag, *classes = text.split(".")
    return Selector(tag, " ".join(classes))


_OPTIONS: dict[str, dict] = {
    "store": {"required": True, "help": "folder of the published tables"},
    "table": {"required": True},
    "parquet": {"required": True, "help": "Parquet file or folder to read"},
    "folder": {"required": True, "help": "folder of input files"},
    "run-date": {"type": date.fromisoformat, "help": "YYYY-MM-DD; today by default"},
    "bounds": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": "DAY",
        "help": "the calendar's first and last day",
    },
    "strict": {
        "action": "store_true",
        "help": "publish nothing if any sheet, cell or key is bad",
    },
    "allow-empty": {
        "action": "store_true",
        "help": "publish the facts even if no row is left for them",
    },
    "mart": {"required": True, "help": "store that holds the mart"},
    "upsert": {"action": "store_true", "help": "also update SKUs that changed"},
    "match-date": {
        "action": "store_true",
        "help": "let a line meet only the order of its own date",
    },
    "deduct": {
        "choices": ["full", "allocated"],
        "default": "full",
        "help": "how much promotion a line loses",
    },
    "url": {"required": True, "help": "JDBC URL"},
    "properties": {
        "type": Path,
        "help": "JSON file with connection properties such as user and password",
    },
    "query": {"required": True, "help": "SQL for the database to run"},
    "split-by": {"help": "column whose ranges are read in parallel"},
    "schema": {
        "help": "columns in file order, such as 'id string, day date'; those of dim_sku by default"
    },
    "csv-folder": {"help": "new folder in which to keep the CSV files"},
    "recreate": {"action": "store_true", "help": "start from an empty table"},
    "append": {"action": "store_true", "help": "keep the target's rows"},
    "to": {"required": True, "help": "name of the target table"},
    "format": {
        "help": "jdbc or a connector such as bigquery; the session's catalog by default"
    },
    "option": {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "post": {
        "type": _selector,
        "default": SEARCH_RESULTS_LAYOUT.post,
        "metavar": "TAG.CLASS...",
    },
    "field": {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=TAG.CLASS...",
    },
    "into": {"required": True, "choices": list(_MERGE_JOBS)},
    "load": {
        "required": True,
        "type": int,
        "help": "the load's number; one that was merged before is skipped",
    },
    "every": {"help": "keep running and look for files this often, such as '1 minute'"},
    "keyword": {"required": True},
    "products": {"required": True, "help": "Parquet folder of product rows"},
    "name": {
        "required": True,
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "output": {
        "help": "new folder for the result as Parquet; by default the first rows are shown"
    },
}
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(*option_names: str) -> Callable[[Job], Job]:
    """Register the decorated function as a subcommand of the same name, accepting the given `_OPTIONS`."""

    def register(job_fn: Job) -> Job:
        _JOBS[job_fn.__name__.replace("_", "-")] = (job_fn, option_names)
        return job_fn

    return register


def _build_database(url: str, properties_path: Path | None) -> Database:
    return Database(
        url, json.loads(properties_path.read_text()) if properties_path else {}
    )


def _resolve_schema(options: Options) -> StructType:
    return StructType.fromDDL(options.schema) if options.schema else schemas.DIM_SKU


def _build_post_layout(options: Options) -> PostLayout:
    fields = {name: _selector(selector) for name, selector in options.field}
    return PostLayout(options.post, fields or SEARCH_RESULTS_LAYOUT.fields)


@_register_job(
    "store",
    "folder",
    "run-date",
    "bounds",
    "match-date",
    "deduct",
    "strict",
    "allow-empty",
)
def refresh(spark: SparkSession, options: Options) -> None:
    """Build or refresh the whole mart from a folder of .xlsx workbooks."""
    store = Store(spark, options.store)
    workbooks_df = read_workbook_folder(spark, options.folder)
    refresh_args = (
        options.run_date,
        options.bounds,
        options.match_date,
        options.deduct,
    )
    if options.strict:
        uploads.refresh_strict(store, workbooks_df, *refresh_args)
    else:
        uploads.refresh_from_workbooks(
            store, workbooks_df, *refresh_args, options.allow_empty
        )


@_register_job("store", "run-date", "bounds")
def dim_date(spark: SparkSession, options: Options) -> None:
    """Extend the date dimension to cover this year and the next, or the given bounds."""
    loads.load_dim_date(Store(spark, options.store), options.run_date, options.bounds)


@_register_job("store", "parquet")
def backfill_calendar(spark: SparkSession, options: Options) -> None:
    """Backfill the date dimension for every year that has order lines."""
    loads.backfill_calendar(
        Store(spark, options.store), spark.read.parquet(options.parquet)
    )


@_register_job("store", "parquet", "upsert")
def dim_sku(spark: SparkSession, options: Options) -> None:
    """Load a table of product rows into the SKU dimension."""
    load_fn = loads.upsert_dim_sku if options.upsert else loads.load_dim_sku
    load_fn(Store(spark, options.store), spark.read.parquet(options.parquet))


@_register_job("store", "parquet", "match-date", "deduct")
def facts(spark: SparkSession, options: Options) -> None:
    """Rebuild both fact tables from order lines, quarantining invalid rows."""
    lines_df = spark.read.parquet(options.parquet)
    loads.load_facts(
        Store(spark, options.store), lines_df, options.match_date, options.deduct
    )


@_register_job("store", "parquet", "products", "match-date", "deduct")
def load_case_blind(spark: SparkSession, options: Options) -> None:
    """Load the SKU dimension and both fact tables using case- and accent-insensitive IDs."""
    store = Store(spark, options.store)
    input_dfs = map(spark.read.parquet, (options.parquet, options.products))
    spellings.load_sales(
        store, *input_dfs, match_date=options.match_date, deduct=options.deduct
    )


@_register_job("store", "parquet", "match-date", "deduct")
def facts_if_clean(spark: SparkSession, options: Options) -> None:
    """Rebuild both fact tables from order lines, or fail with a report if any row is invalid."""
    lines_df = spark.read.parquet(options.parquet)
    report_df = gate.load_facts_if_valid(
        Store(spark, options.store), lines_df, options.match_date, options.deduct
    )
    report_df.show(truncate=False)
    if not report_df.first().published:
        raise ValueError("bad rows block the facts")


@_register_job("store", "into", "parquet", "load")
def merge(spark: SparkSession, options: Options) -> None:
    """Merge one batch of order lines or scraped posts into an incremental table."""
    _MERGE_JOBS[options.into](
        Store(spark, options.store), spark.read.parquet(options.parquet), options.load
    )


@_register_job("store", "parquet", "post", "field")
def posts(spark: SparkSession, options: Options) -> None:
    """Extract posts from a table of stored pages."""
    load_posts(
        Store(spark, options.store),
        spark.read.parquet(options.parquet),
        _build_post_layout(options),
    )


@_register_job("store", "folder", "post", "field")
def saved_pages(spark: SparkSession, options: Options) -> None:
    """Append posts from the .html files in a folder, skipping files already loaded."""
    load_saved_pages(
        Store(spark, options.store), options.folder, _build_post_layout(options)
    )


@_register_job("store", "mart")
def export_mart(spark: SparkSession, options: Options) -> None:
    """Export the four mart tables to a warehouse store via CSV, overwriting existing data."""
    transfers.export_mart(Store(spark, options.mart), Store(spark, options.store))


@_register_job("store", "mart", "table")
def follow_fact(spark: SparkSession, options: Options) -> None:
    """Sync a warehouse store's replica of a mart fact table and record the change log."""
    store = Store(spark, options.store)
    fact_df = Store(spark, options.mart).read(options.table)
    if options.table not in store.snapshot().tables:
        copies.initialize_replica(store, options.table, fact_df.limit(0))
    copies.sync_replica(
        store,
        options.table,
        store.read(options.table),
        fact_df,
        schemas.PRIMARY_KEYS[options.table],
    )


@_register_job("store", "url", "properties")
def publish_mart(spark: SparkSession, options: Options) -> None:
    """Publish the store's star schema to a database in one transaction, with primary and foreign keys."""
    snapshot = Store(spark, options.store).snapshot()
    database = _build_database(options.url, options.properties)
    DatabaseMart(spark, database).publish(
        {table: snapshot.read(table) for table in schemas.MART_TABLES}
    )


@_register_job(
    "store", "table", "url", "properties", "query", "schema", "split-by", "csv-folder"
)
def export(spark: SparkSession, options: Options) -> None:
    """Export the result of a database query to a store table via CSV."""
    store = Store(spark, options.store)
    database = _build_database(options.url, options.properties)
    transfers.export_table(
        store,
        options.table,
        database,
        options.query,
        _resolve_schema(options),
        options.split_by,
        options.csv_folder,
    )


@_register_job("store", "table", "folder", "schema")
def load_csv(spark: SparkSession, options: Options) -> None:
    """Overwrite a store table with the rows from a folder of CSV files."""
    transfers.warehouse_load(
        Store(spark, options.store),
        options.table,
        options.folder,
        _resolve_schema(options),
    )


@_register_job("store", "table", "url", "properties", "parquet", "recreate")
def stage(spark: SparkSession, options: Options) -> None:
    """Append order lines to a database staging table, quarantining rejected rows in the store."""
    database = _build_database(options.url, options.properties)
    lines_df = spark.read.parquet(options.parquet)
    if options.recreate:
        create_table(spark, database, options.table, schemas.TRANSACTIONS)
    transfers.append_to_staging(
        database, options.table, lines_df, Store(spark, options.store)
    )


@_register_job("store", "table", "to", "format", "option", "properties", "append")
def publish(spark: SparkSession, options: Options) -> None:
    """Copy a store table to a catalog, warehouse or database table, overwriting it by default."""
    connector_options = dict(options.option)
    if options.format == "jdbc":
        target = warehouse.DatabaseTable(
            _build_database(connector_options["url"], options.properties), options.to
        )
    elif options.format:
        target = warehouse.ConnectorTable(options.format, options.to, connector_options)
    else:
        target = warehouse.CatalogTable(options.to)
    write_fn = warehouse.append_table if options.append else warehouse.replace_table
    write_fn(Store(spark, options.store).read(options.table), target)


@_register_job("store", "table", "parquet")
def adopt(spark: SparkSession, options: Options) -> None:
    """Register existing Parquet files as a store table without copying them."""
    with Store(spark, options.store).change() as txn:
        txn.adopt(options.table, options.parquet)


@_register_job("store", "table")
def compact(spark: SparkSession, options: Options) -> None:
    """Compact the small files left in a table by repeated appends."""
    with Store(spark, options.store).change() as txn:
        txn.compact(options.table)


@_register_job("store")
def audit(spark: SparkSession, options: Options) -> None:
    """Print each table's row and column counts, and list unused folders."""
    store = Store(spark, options.store)
    for table in store.snapshot().tables:
        print(*transfers.load_audit(store, table), sep="\t")
    for folder in store.unused_folders():
        print("unused", folder, sep="\t")


@_register_job("name", "folder", "output")
def query(spark: SparkSession, options: Options) -> None:
    """Run a report, check or model on a folder of <table>.parquet files."""
    result_df = named_queries()[options.name](spark, options.folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


@_register_job("store", "folder", "every")
def watch_workbooks(spark: SparkSession, options: Options) -> None:
    """Stage transactions from each new .xlsx file in a folder."""
    workbooks_df = read_workbook_folder(spark, options.folder, as_stream=True)
    intake.start_workbook_intake(
        Store(spark, options.store), workbooks_df, options.every
    ).awaitTermination()


@_register_job("store", "folder", "every")
def watch_products(spark: SparkSession, options: Options) -> None:
    """Insert new SKUs as Parquet files of product rows arrive."""
    products_df = read_drop_folder(spark, options.folder, schemas.PRODUCT_SHEET)
    intake.start_sku_dimension(
        Store(spark, options.store), products_df, options.every
    ).awaitTermination()


@_register_job("store", "folder", "keyword", "every")
def watch_pages(spark: SparkSession, options: Options) -> None:
    """Append the posts that mention a keyword as Parquet files of pages arrive."""
    store = Store(spark, options.store)
    pages_df = read_drop_folder(spark, options.folder, schemas.SEARCH_PAGES)
    intake.start_keyword_posts(
        store, pages_df, options.keyword, every=options.every
    ).awaitTermination()


@_register_job("store", "folder", "every")
def watch_order_totals(spark: SparkSession, options: Options) -> None:
    """Update order totals as Parquet files of order lines arrive."""
    lines_df = read_drop_folder(spark, options.folder, schemas.ORDER_LINES)
    sales.start_order_totals(
        Store(spark, options.store), lines_df, options.every
    ).awaitTermination()


@_register_job("store", "folder", "every")
def watch_brand_sales(spark: SparkSession, options: Options) -> None:
    """Update daily sales per brand as Parquet files of order lines arrive."""
    lines_df = read_drop_folder(spark, options.folder, schemas.ORDER_LINES)
    sales.start_daily_brand_sales(
        Store(spark, options.store), lines_df, every=options.every
    ).awaitTermination()


@_register_job("store", "folder", "products", "every")
def watch_held_lines(spark: SparkSession, options: Options) -> None:
    """Buffer incoming order lines with an unknown SKU until the matching product row arrives."""
    store = Store(spark, options.store)
    lines_df = read_drop_folder(spark, options.folder, schemas.ORDER_LINES)
    products_df = read_drop_folder(spark, options.products, schemas.PRODUCT_SHEET)
    held_lines.start_lines_await_sku(
        store, lines_df, products_df, every=options.every
    ).awaitTermination()


@_register_job("store")
def expire_held_lines(spark: SparkSession, options: Options) -> None:
    """Expire pending order lines whose SKU has not arrived."""
    held_lines.expire_pending_lines(Store(spark, options.store))


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Load the sales mart and report on it."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job_fn, option_names) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job_fn.__doc__, description=job_fn.__doc__
        )
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        _JOBS[options.job][0](
            SparkSession.getActiveSession() or build_session(), options
        )
    except Exception:
        log.exception("%s failed", options.job)
        return 1
    log.info("%s finished", options.job)
    return 0

"""``python -m tillstar.llm QUERY FOLDER OUTPUT``: run a corpus query and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstar.llm import queries
from tillstar.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query_fn
        for name, query_fn in functions
        if query_fn.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m tillstar.llm", description="Run a corpus query."
    )
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument(
        "folder", help="holds <table>.parquet for documents, pages or embeddings"
    )
    parser.add_argument("output", help="new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries_by_name[options.query](spark, options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()

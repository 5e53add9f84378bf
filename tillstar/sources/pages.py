"""Extract elements and records from any table of stored web pages with an ``html`` column.

Each page is parsed once, in the task that reads it. An element's text is the untrimmed concatenation of its
descendant text nodes, with entities decoded and comments, scripts and styles excluded. Whitespace-only nodes
collapse to a single newline or space. Null and malformed pages never fail a job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillstar.operators.expand import expand_rows
from tillstar.sources import markup
from tillstar.sources.folders import BINARY_FILE_SCHEMA, Folder
from tillstar.sources.markup import Selector


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the .html and .htm files (case-insensitive) in ``folder``.

    Returns ``file_path`` (relative to ``folder``), ``saved_at`` and ``html``. Invalid UTF-8 bytes become U+FFFD.
    Like every Spark reader, this skips empty files and names that start with a dot or an underscore. A file is
    opened only if the query needs ``html`` and the file passes any filters on ``saved_at``.
    """
    root = Folder(spark, folder).path
    reader = spark.read.schema(BINARY_FILE_SCHEMA).options(
        pathGlobFilter="*.[hH][tT][mM]{,[lL]}", recursiveFileLookup=True
    )
    return reader.load(root, format="binaryFile").select(
        F.substr("path", F.lit(len(root) + 2)).alias("file_path"),
        F.col("modificationTime").alias("saved_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
    )


def explode_elements(
    pages: DataFrame, selector: Selector, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Return one row per match: ``element_index`` (document order), ``text`` and ``first_text`` (first direct text)."""
    schema = _build_indexed_schema("element_index", ["text", "first_text"])
    return expand_rows(
        pages.select(*keep, "html"), "html", markup.elements, schema, selector=selector
    )


def explode_first_texts(
    pages: DataFrame, selector: Selector, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Like `explode_elements`, but without the ``text`` column.

    Nested matches duplicate that text, and Spark cannot push column pruning into the Python function.
    """
    schema = _build_indexed_schema("element_index", ["first_text"])
    return expand_rows(
        pages.select(*keep, "html"),
        "html",
        markup.first_texts,
        schema,
        selector=selector,
    )


def extract_records(
    pages: DataFrame,
    container: Selector,
    fields: Mapping[str, Selector],
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return one row per container: ``record_index`` and the text of each field's first match in it, or '' if none."""
    schema = _build_indexed_schema("record_index", list(fields))
    selectors = {"container": container, "fields": list(fields.values())}
    return expand_rows(
        pages.select(*keep, "html"), "html", markup.records, schema, **selectors
    )


def count_elements(
    pages: DataFrame, selector: Selector, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Return one row per page with its match count in ``elements``, including pages with no matches."""
    schema = StructType().add("elements", LongType())
    return expand_rows(
        pages.select(*keep, "html"), "html", markup.count, schema, selector=selector
    )


def _build_indexed_schema(index_col: str, text_cols: Sequence[str]) -> StructType:
    return StructType(
        [
            StructField(index_col, IntegerType()),
            *[StructField(name, StringType()) for name in text_cols],
        ]
    )

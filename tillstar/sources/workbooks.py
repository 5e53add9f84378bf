"""Read sheets from multiple .xlsx workbooks into DataFrames of string cells.

Workbooks are not splittable, so the number of files determines the parallelism. The input is a DataFrame
with a binary ``content`` column, from an uploads table or from `read_workbook_folder`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tillstar.functions.cells import is_missing, null_if_missing
from tillstar.operators.expand import expand_rows
from tillstar.operators.screening import ValidationResult, passthrough_columns
from tillstar.sources import xlsx
from tillstar.sources.folders import BINARY_FILE_SCHEMA

_DECODED_SCHEMA = (
    StructType()
    .add("sheet_name", StringType())
    .add("status", StringType())
    .add("sheet_row", IntegerType())
    .add("cells", ArrayType(StringType()))
)


@dataclass(frozen=True)
class SheetSpec:
    """A sheet to read: its exact name and a mapping from required headers in row 1 to output column names.

    Numbers in ``date_headers`` columns are Excel serial dates. With ``complete_rows_only``, a row must have a value
    for every header in the sheet, required or not; otherwise it needs a value for at least one required header.
    """

    name: str
    headers: Mapping[str, str]
    date_headers: Sequence[str] = ()
    complete_rows_only: bool = False


def read_workbook_folder(
    spark: SparkSession, folder: str, as_stream: bool = False
) -> DataFrame:
    """Recursively read the .xlsx files (case-insensitive) in ``folder`` as an uploads table. IDs are path hashes."""
    reader = (spark.readStream if as_stream else spark.read).schema(BINARY_FILE_SCHEMA)
    files = reader.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.[xX][lL][sS][xX]",
        recursiveFileLookup=True,
    )
    return files.select(
        F.xxhash64("path").alias("workbook_id"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        "content",
    )


def decode_sheets(
    workbooks: DataFrame, sheets: Sequence[SheetSpec], keep: Sequence[str]
) -> DataFrame:
    """Open each workbook once and return the rows of all ``sheets``, passing through the ``keep`` columns.

    Each sheet produces one status row with a null ``sheet_row`` and a ``status`` of ``unreadable``, ``no_sheet``,
    ``missing_header`` or ``ok``. A valid sheet also produces its non-blank rows. Their ``cells`` contain text
    unchanged, numbers as plain decimals, dates as YYYY-MM-DD, cached results for formulas and #N/A for errors.
    """
    return expand_rows(
        workbooks.select(*keep, "content"),
        "content",
        xlsx.sheet_rows,
        _DECODED_SCHEMA,
        sheets={sheet.name: list(sheet.headers) for sheet in sheets},
        date_headers={header for sheet in sheets for header in sheet.date_headers},
    )


def extract_sheet_table(
    decoded_df: DataFrame, sheet: SheetSpec, key: str = "workbook_id"
) -> ValidationResult:
    """Extract one sheet from the output of `decode_sheets` into named columns.

    Missing cells become null, and invalid workbooks are rejected.
    """
    is_valid_sheet = F.col("status") == "ok"
    if sheet.complete_rows_only:
        row_filter = ~F.exists("cells", is_missing)
    else:
        row_filter = ~F.forall(F.slice("cells", 1, len(sheet.headers)), is_missing)
    cell_columns = {
        name: null_if_missing(F.col("cells")[i])
        for i, name in enumerate(sheet.headers.values())
    }
    return ValidationResult(
        rows=decoded_df.filter(
            (F.col("sheet_name") == sheet.name) & (~is_valid_sheet | row_filter)
        ),
        reason=F.when(~is_valid_sheet, F.col("status")),
        columns=passthrough_columns([key, "sheet_row"]) | cell_columns,
        evidence=[
            name
            for name in decoded_df.columns
            if name not in ("status", "sheet_row", "cells")
        ],
    )


def scan_workbooks(workbooks: DataFrame, sheet: SheetSpec) -> ValidationResult:
    """Read one sheet from all ``workbooks`` as ``workbook_id``, ``sheet_row`` and one string column per header."""
    return extract_sheet_table(
        decode_sheets(workbooks, [sheet], keep=["workbook_id", "file_name"]), sheet
    )

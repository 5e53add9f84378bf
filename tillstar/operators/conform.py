"""Conform spreadsheet data to a declared schema: select, rename, cast and validate columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StructField,
    StructType,
    VarcharType,
)

from tillstar.functions.cells import (
    cell_date,
    parse_integer,
    is_missing,
    is_number,
    null_if_missing,
)
from tillstar.operators.screening import (
    ValidationResult,
    any_of,
    concat_reasons,
    passthrough_columns,
)
from tillstar.schemas import strip_varchar_lengths


def map_headers(
    df: DataFrame, header_mapping: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and each mapped header under its new name. Raise ValueError if any is missing."""
    _require_columns(df, [*keep, *header_mapping])
    return df.select(
        *keep,
        *[F.col(f"`{header}`").alias(name) for header, name in header_mapping.items()],
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any of ``columns`` (default: all) is null, empty or a missing-value marker such as N/A."""
    return df.filter(~is_incomplete(columns or df.columns))


def is_incomplete(columns: Sequence[str]) -> Column:
    return any_of(is_missing(F.col(name).cast("string")) for name in columns)


def exceeds_max_length(schema: StructType) -> Column:
    """Check whether any string in a row exceeds its VARCHAR length in ``schema``, measured in code points."""
    varchar_fields = [
        field for field in schema if isinstance(field.dataType, VarcharType)
    ]
    return any_of(
        F.col(field.name).isNotNull() & (F.length(field.name) > field.dataType.length)
        for field in varchar_fields
    )


def has_integer_overflow(schema: StructType) -> Column:
    """Check whether any value in a row overflows its integer type in ``schema``."""
    integer_cols = [
        (F.col(field.name), field.dataType)
        for field in schema
        if isinstance(field.dataType, IntegralType)
    ]
    return any_of(
        value.isNotNull() & value.try_cast(data_type).isNull()
        for value, data_type in integer_cols
    )


def project_columns(schema: StructType) -> dict[str, Column]:
    """Return expressions that cast each column to its declared type, in ``schema`` order."""
    return {
        field.name: F.col(field.name).cast(field.dataType)
        for field in strip_varchar_lengths(schema)
    }


def conform_schema(df: DataFrame, schema: StructType) -> ValidationResult:
    """Cast the string columns named in ``schema`` to their declared types; other columns pass through.

    A row with any invalid cell is rejected with its original values and a reason such as
    ``sales: not_a_number``. See `find_cell_errors` for the validation rules.
    """
    extra_cols = [name for name in df.columns if name not in schema.names]
    reason = concat_reasons(
        F.concat(F.lit(f"{name}: "), F.col(f"_problem_{name}")) for name in schema.names
    )
    typed_cols = {name: F.col(f"_typed_{name}") for name in schema.names}
    return ValidationResult(
        _validate_cells(df, schema),
        reason,
        passthrough_columns(extra_cols) | typed_cols,
        df.columns,
    )


def find_cell_errors(
    df: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Return one row per invalid cell, with the ``keep`` columns, ``column_name``, ``reason`` and ``cell_text``.

    Strings may be missing but not ``too_long``. Dates and numbers fail validation as ``missing``, ``not_a_date``,
    ``not_a_number`` or ``out_of_range``.
    """
    error_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"_problem_{name}").alias("reason"),
            F.col(name).alias("cell_text"),
        )
        for name in schema.names
    ]
    return (
        _validate_cells(df, schema)
        .select(*keep, F.inline(F.array(*error_structs)))
        .filter(F.col("reason").isNotNull())
    )


def _require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"declared columns are absent from the input: {', '.join(missing_cols)}"
        )


def _validate_cells(df: DataFrame, schema: StructType) -> DataFrame:
    _require_columns(df, schema.names)
    typed_df = df.withColumns(
        {f"_typed_{field.name}": _cast_cell(field) for field in schema}
    )
    return typed_df.withColumns(
        {f"_problem_{field.name}": _cell_error_reason(field) for field in schema}
    )


def _cast_cell(field: StructField) -> Column:
    cell = F.col(field.name)
    if isinstance(field.dataType, VarcharType):
        return null_if_missing(cell)
    if isinstance(field.dataType, DateType):
        return cell_date(cell)
    if isinstance(field.dataType, IntegralType):
        return parse_integer(cell, field.dataType)
    raise ValueError(f"cells cannot be read as {field.dataType.simpleString()}")


def _cell_error_reason(field: StructField) -> Column:
    cell = F.col(field.name)
    if isinstance(field.dataType, VarcharType):
        return F.when(F.length(cell) > field.dataType.length, "too_long")
    reason = F.when(F.col(f"_typed_{field.name}").isNotNull(), None).when(
        is_missing(cell), "missing"
    )
    if isinstance(field.dataType, DateType):
        return reason.otherwise("not_a_date")
    return reason.when(is_number(cell), "out_of_range").otherwise("not_a_number")

"""Helpers for passing arbitrarily named input columns through an operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return F.coalesce(named(name).cast("string"), F.lit(""))


def pack_columns(names: Sequence[str]) -> Column:
    """Pack columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct(*map(named, names)).alias("row")


def unpack_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Select the fields of ``row`` followed by ``result_cols``, which replace fields of the same name."""
    passthrough = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in passthrough],
        *[value.alias(name) for name, value in result_cols.items()],
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing columns of the same name."""
    packed = rows.select(pack_columns(rows.columns), struct.alias("added"))
    return unpack_columns(
        packed,
        **{
            name: F.col("added")[name] for name in packed.schema["added"].dataType.names
        },
    )

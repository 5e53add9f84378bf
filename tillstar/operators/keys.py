"""Primary and foreign key checks and insert filters for tables that cannot enforce key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.screening import any_null, any_of, alias_columns
from tillstar.operators.skew import KeyProfile, skew_safe_join, with_group_totals


def filter_new_keys(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows to insert: those in ``incoming_df`` whose key is not in ``existing_df``. Compares keys only."""
    return skew_safe_join(
        incoming_df, existing_df.select(*keys), keys, "left_anti"
    ).select(*incoming_df.columns)


def exclude_seen_values(
    incoming_df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``incoming_df`` with a new value in every one of ``columns``, each checked independently.

    Equivalent to one SQL ``NOT IN`` per column, including null semantics: an empty ``existing_df`` keeps every row,
    a null in it keeps none, and otherwise incoming rows with a null are dropped. Uses anti joins because Spark's
    native ``NOT IN`` broadcasts ``existing_df`` regardless of its size.
    """
    has_null = existing_df.agg(F.bool_or(any_null(columns))).first()[0]
    if has_null is None:
        return incoming_df
    filtered_df = incoming_df.filter(F.lit(not has_null) & ~any_null(columns))
    profile = KeyProfile(filtered_df)
    for column in columns:
        filtered_df = skew_safe_join(
            filtered_df,
            existing_df.select(column).distinct(),
            [column],
            "left_anti",
            profile,
        )
    return filtered_df.select(*incoming_df.columns)


def find_primary_key_violations(
    df: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``row_count``, any extra aggregates and ``has_null``.

    Nearly all keys are valid, so rows are counted first and the aggregates run only on the violations.
    """
    counted_df = with_group_totals(df, keys, {"row_count": F.count("*")})
    violations_df = counted_df.filter((F.col("row_count") > 1) | any_null(keys))
    aggs = {"row_count": F.count("*"), **extra_aggs, "has_null": any_null(keys)}
    return violations_df.groupBy(*keys).agg(*alias_columns(aggs))


def flag_unknown_keys(
    child_df: DataFrame,
    parents: Mapping[str, DataFrame],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Add one flag column per parent table, set to true when the row's foreign key has no matching parent row.

    ``parents`` maps each flag name to the parent's primary key, with its columns named as in ``child_df``.
    A null foreign key is not a violation.
    """
    profile = profile or KeyProfile(child_df)
    for flag_col, parent_df in parents.items():
        joined_df = skew_safe_join(
            child_df,
            parent_df.withColumn("_found", F.lit(True)),
            parent_df.columns,
            "left",
            profile,
        )
        child_df = joined_df.select(
            *child_df.columns,
            (F.col("_found").isNull() & ~any_null(parent_df.columns)).alias(flag_col),
        )
    return child_df


def find_foreign_key_violations(
    child_df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the orphaned rows of ``child_df``, with the flag columns from `flag_unknown_keys`."""
    return flag_unknown_keys(child_df, parents).filter(
        any_of(F.col(flag_col) for flag_col in parents)
    )

"""Helpers for adding result columns to a DataFrame while preserving its existing columns."""

import itertools
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even if ``doc_id`` is null or reused."""
    return {"doc_id": F.col("doc_id").cast("long"), "variant": F.xxhash64("text")}


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for i in itertools.count()
        if (name := f"_{prefix}{i}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: F.col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, /, **keys: Column
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``keys``, adding the lookup's non-key columns.

    ``lookup_df`` must have a column named after each join key, and at most one row per key
    combination. The join is null-safe. Pass a materialised table so that Spark broadcasts it only
    if it is actually small, and can otherwise split skewed partitions.
    """
    key_col = unique_column_name(df, "key")
    value_col = unique_column_name(df, "fact")
    value_fields = [name for name in lookup_df.columns if name not in keys]
    packed_df = lookup_df.select(
        F.struct(*keys).alias(key_col), F.struct(*value_fields).alias(value_col)
    )
    keyed_df = df.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in keys.items()))
    )
    return with_struct_fields(
        keyed_df.join(packed_df, key_col, "left"), F.col(value_col)
    ).drop(key_col, value_col)


def filter_by_annotation(
    df: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Annotate ``df``, filter on ``condition``, and return the original columns unchanged."""
    backup_names = [
        unique_column_name(df, f"saved{i}_") for i in range(len(df.columns))
    ]
    original_cols = (F.col(f"`{name.replace('`', '``')}`") for name in df.columns)
    backup_cols = (
        column.alias(name)
        for column, name in zip(original_cols, backup_names, strict=True)
    )
    return (
        annotate(df.select("*", *backup_cols))
        .filter(condition)
        .select(backup_names)
        .toDF(*df.columns)
    )

"""Deduplicate records by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampNTZType, TimestampType

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, TimestampType, TimestampNTZType)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest record per key, ordered by ``version_cols``, plus any ``extra_aggs``.

    Rows of a key that tie on ``version_cols`` must be exact duplicates. Unlike a window, aggregation
    lets each task shuffle only one row per key, however many versions of a hot key it reads.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(version_cols) == 1 and all(
        isinstance(df.schema[c].dataType, _FIXED_WIDTH_TYPES) for c in value_cols
    ):
        # Keep structs out of the aggregation buffer so Spark uses hash aggregation and skips a sort.
        latest_exprs = [
            F.expr(f"max_by(`{name}`, `{version_cols[0]}`) AS `{name}`")
            for name in value_cols
        ]
        return grouped.agg(*latest_exprs, *extra_aggs)
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias(
        "_newest"
    )
    latest_df = grouped.agg(latest_record, *extra_aggs)
    return latest_df.select(*keys, "_newest.*", *latest_df.columns[len(keys) + 1 :])


def get_latest_records_salted(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    """Run :func:`get_latest_records` on wide rows, splitting the sort across ``num_partitions``.

    Keys are salted first to spread their versions across partitions and avoid skew from hot keys.
    """
    salted_df = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*version_cols), F.lit(num_partitions))
    )
    partial_df = get_latest_records(
        salted_df.repartition(num_partitions, *keys, "_lane"),
        [*keys, "_lane"],
        version_cols,
    )
    return get_latest_records(
        partial_df.drop("_lane").repartition(num_partitions, *keys), keys, version_cols
    )


def filter_newer_records(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    keep_ties: bool,
) -> DataFrame:
    """Keep rows newer than all ``other_df`` rows with the same key, or as new if ``keep_ties``.

    ``other_df`` is the build side of a shuffle hash join and must have only a few rows per key.
    ``df`` is not sorted, and is not shuffled if it is already partitioned by ``keys``.
    """
    aliased_keys = [F.col(key).alias(f"_rival_{key}") for key in keys]
    versions_df = other_df.select(
        *aliased_keys, F.struct(*version_cols).alias("_rival")
    ).hint("shuffle_hash")
    version = F.struct(*version_cols)
    other_version = F.col("_rival")
    key_conditions = [F.col(key) == F.col(f"_rival_{key}") for key in keys]
    return df.join(
        versions_df,
        [
            *key_conditions,
            other_version > version if keep_ties else other_version >= version,
        ],
        "left_anti",
    )

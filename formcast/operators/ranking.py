"""Top-N queries, global ranking and pagination. Every ``sort_order`` must be free of ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.operators.timeline import earlier
from formcast.sources.scratch import materialise

SortOrder = Sequence[Column | str]

# Up to this limit, each task can hold its top rows in memory and a single task can merge them.
_SHALLOW_PAGE_ROWS = 100_000


def top(
    df: DataFrame, sort_order: SortOrder, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1, without a full sort."""
    top_df = df.orderBy(*sort_order).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias(rank_col), "*"
    )


def top_per_group(
    df: DataFrame, group_col: str, sort_order: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1; tasks shuffle only their top rows."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*sort_order))
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= limit
    )


def range_partition_rows(
    df: DataFrame, sort_order: SortOrder, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort rows into roughly equal partitions, regardless of key skew.

    Adds the partition id ``_slice`` and a row id ``_serial`` that is consecutive within a partition.
    Spark samples the range boundaries, so the result is materialised to keep them stable on reuse.
    """
    partition_args = (
        sort_order if num_partitions is None else [num_partitions, *sort_order]
    )
    partitioned_df = df.repartitionByRange(*partition_args).sortWithinPartitions(
        *sort_order
    )
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialise(partitioned_df.withColumns(id_cols))


def with_rank(
    df: DataFrame,
    sort_order: SortOrder,
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Rank all rows from 1 in parallel; only the per-partition counts go through a single task."""
    partitioned_df = range_partition_rows(df, sort_order, num_partitions)
    preceding_count = F.coalesce(
        F.sum(F.count("*")).over(earlier(Window.orderBy("_slice"))), F.lit(0)
    )
    offsets_df = partitioned_df.groupBy("_slice").agg(
        (preceding_count - F.min("_serial") + 1).alias("_shift")
    )
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_slice")
    return joined_df.select(
        (F.col("_serial") + F.col("_shift")).alias(rank_col), *df.columns
    )


def paginate(
    df: DataFrame, sort_order: SortOrder, offset: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` rows starting at ``offset``, with a zero-based ``row_index``."""
    end = offset + limit
    ranked_df = (
        top(df, sort_order, end, "_rank")
        if end <= _SHALLOW_PAGE_ROWS
        else with_rank(df, sort_order, "_rank")
    )
    row_index = F.col("_rank").cast("long") - 1
    return ranked_df.filter(row_index.between(offset, end - 1)).select(
        row_index.alias("row_index"), *df.columns
    )

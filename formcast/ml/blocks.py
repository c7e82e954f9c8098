"""Encode the training rows of multiple folds into blocks for tree training, one byte per input."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.ml import histograms
from formcast.ml.folds import Fold, any_training
from formcast.ml.histograms import (
    BLOCK_ROWS,
    DRAWN_ROWS,
    DRAWS,
    PACKED,
    encode,
    pack,
    pack_draws,
)
from formcast.ml.mllib import compute_bootstrap_counts
from formcast.operators.unions import union_all
from formcast.sources.scratch import Materializer

Cuts = Mapping[Fold, histograms.BinEdges]

# Maximum rows per task: about 200 MB of blocks, cached in memory or spilled to disk.
_MAX_TASK_ROWS = 4_000_000

# Rows per packed shuffle record, small enough to distribute evenly across partitions.
_PACK_ROWS = BLOCK_ROWS // 8


def _task_count(spark: SparkSession, n_rows: int, min_task_rows: int) -> int:
    """Return the task count for the fewest full waves that fit, subject to ``min_task_rows``."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(n_rows / (cores * _MAX_TASK_ROWS))
    return min(math.ceil(n_rows / min_task_rows), cores * waves)


def _with_fold_flags(df: DataFrame, cuts: Cuts, key_sql: str) -> DataFrame:
    inputs = dict.fromkeys(name for edges in cuts.values() for name in edges)
    values_sql = ", ".join(f"double(`{name}`) AS `{name}`" for name in inputs)
    flags = [f"({fold.train}) AS fold_{index}" for index, fold in enumerate(cuts)]
    train_df = any_training(df, list(cuts))
    return train_df.selectExpr(
        f"struct({values_sql}) AS inputs",
        "double(target) AS target",
        f"{key_sql} AS key",
        *flags,
    )


def build_training_blocks(
    df: DataFrame,
    cuts: Cuts,
    models: Sequence[Iterable[int]],
    n_rows: int,
    min_task_rows: int,
) -> RDD:
    """Build training blocks for each fold's ``models``; ``n_rows`` is the total across folds."""
    bin_edges = list(cuts.values())
    packed_df = _with_fold_flags(df, cuts, "0").mapInArrow(
        lambda batches: pack(_PACK_ROWS, encode(bin_edges, batches)), PACKED
    )
    partitioned_df = packed_df.repartition(
        _task_count(df.sparkSession, n_rows, min_task_rows)
    )
    return partitioned_df.rdd.mapPartitions(partial(histograms.merged_blocks, models))


def repartition_deterministically(df: DataFrame, n_partitions: int) -> DataFrame:
    """Hash-partition and sort by ``id`` and ``gameweek`` so the layout depends only on the data."""
    return df.repartition(n_partitions, "id", "gameweek").sortWithinPartitions(
        "id", "gameweek"
    )


def build_bootstrap_blocks(
    df: DataFrame,
    cuts: Cuts,
    n_partitions: Sequence[int],
    n_trees: int,
    seed: int,
    materialize: Materializer,
) -> RDD:
    """Build training blocks for all folds, with each row's bootstrap count for every tree.

    The counts depend on the row's position after :func:`repartition_deterministically` splits its
    fold into ``n_partitions``, so they are generated once, for the positions of the largest fold.
    """
    spark = df.sparkSession
    flagged_df = _with_fold_flags(df, cuts, "struct(id, gameweek)")
    key_type = flagged_df.schema["key"].dataType.simpleString()
    schema = f"fold int, codes binary, target double, key {key_type}"
    encoded_df = flagged_df.mapInArrow(partial(encode, list(cuts.values())), schema)
    encoded_df = materialize(encoded_df.select("fold", "codes", "target", "key.*"))
    partition_id = F.pmod(
        F.hash("id", "gameweek"), F.lit(list(n_partitions))[F.col("fold")]
    )
    sizes_df = encoded_df.groupBy("fold", partition_id).count()
    max_partition_rows, n_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()

    def with_slot(blocks_df: DataFrame) -> DataFrame:
        return blocks_df.withColumn(
            "slot", F.col("block") * max(n_partitions) + F.spark_partition_id()
        )

    def pack_fold(index: int, partition_count: int) -> DataFrame:
        fold_df = repartition_deterministically(
            encoded_df.filter(F.col("fold") == index), partition_count
        ).drop("id", "gameweek")
        return with_slot(fold_df.mapInArrow(partial(pack, DRAWN_ROWS), PACKED))

    counts_df = compute_bootstrap_counts(
        spark.range(0, max(n_partitions) * max_partition_rows, 1, max(n_partitions)),
        n_trees,
        seed,
    )
    packed_counts_df = with_slot(
        counts_df.mapInArrow(partial(pack_draws, DRAWN_ROWS * n_trees), DRAWS)
    )
    folds_df = union_all([pack_fold(*fold) for fold in enumerate(n_partitions)])
    combined_df = folds_df.unionByName(packed_counts_df, allowMissingColumns=True)
    n_slots = max(n_partitions) * math.ceil(max_partition_rows / DRAWN_ROWS)
    # Size for 3x the rows, since bootstrap counts take up to twice as much space as the rows.
    partitioned_df = combined_df.repartitionById(
        min(_task_count(spark, 3 * n_rows, 1), n_slots), "slot"
    )
    sorted_df = partitioned_df.sortWithinPartitions("slot", F.asc_nulls_first("fold"))
    return sorted_df.rdd.mapPartitions(partial(histograms.drawn_blocks, n_trees))

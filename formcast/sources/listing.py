"""Distributed recursive file listing and reading, including hidden and empty files.

Spark's built-in readers skip those files and collect all other file names on the driver. Here each
directory level is a DataFrame, whose folders are repartitioned across tasks to list the next level.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators.unions import union_all
from formcast.sources.files import to_qualified_uri
from formcast.sources.scratch import Materializer, materialise
from formcast.sources.tables import create_local_dataframe
from formcast.sources.task_files import make_content_reader, list_folders

# Target bytes per read task, and the estimated cost in bytes of opening each file.
_BYTES_PER_TASK = 64 << 20
_FILE_OPEN_COST_BYTES = 16 << 10

_LISTING_TASKS_PER_CORE = 4


def list_files(
    spark: SparkSession, folder: str, materializer: Materializer = materialise
) -> DataFrame:
    """Recursively list the ``size`` and relative ``path`` (e.g. ``/a/b``) of files in ``folder``."""
    list_level = partial(list_folders, uri=to_qualified_uri(spark, folder))
    max_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    folders_df = create_local_dataframe(spark, [("",)], "path string")
    file_dfs = []
    while True:
        level_df = materializer(
            folders_df.mapInArrow(
                list_level, "path string, is_folder boolean, size long"
            )
        )
        file_dfs.append(level_df.filter("NOT is_folder").drop("is_folder"))
        folders_df = level_df.filter("is_folder").select("path")
        if (n_folders := folders_df.count()) == 0:
            return union_all(file_dfs)
        folders_df = folders_df.repartition(min(n_folders, max_tasks))


def with_content(files_df: DataFrame, folder: str) -> DataFrame:
    """Add a binary ``content`` column to :func:`list_files` output, null for files since deleted.

    A file is opened only if its row passes the filters on other columns and ``content`` is used.
    """
    spark = files_df.sparkSession
    n_files, n_bytes = files_df.agg(
        F.count("*"), F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)
    ).first()
    min_partitions = min(n_files, spark.sparkContext.defaultParallelism)
    repartitioned_df = files_df.repartition(
        max(math.ceil((n_bytes or 1) / _BYTES_PER_TASK), min_partitions)
    )
    read_content_udf = F.arrow_udf(
        make_content_reader(to_qualified_uri(spark, folder)), "binary"
    )
    return repartitioned_df.withColumn("content", read_content_udf("path"))

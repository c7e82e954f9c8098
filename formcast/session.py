"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 24

# Sorting this many feature rows takes about 200 MB per task.
TASK_ROWS = 250_000

# Partitions may shrink by up to this factor so that every core gets a task.
_MOST_SHRINKAGE = 10

# Bytecode size of the method that Spark generates for a scan of about 30 columns.
_FUSED_METHOD_BYTES = 2500


def start_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. ``master`` defaults to the launcher's."""
    builder = SparkSession.builder.appName("formcast")
    if master is not None:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every expression costs a second per wide plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # 1 MB of shuffled documents explodes into about 70,000 feature rows, so Spark's default
        # 1 MB minimum would leave most cores idle on small inputs. Large inputs are not affected.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value, unless the option is already set.

    Duplicate keys are valid JSON, but Spark rejects them by default. The parser can only be
    configured at session level.
    """
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, "true")


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def wide_steps_apart(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen for wide stages, unless ``hugeMethodLimit`` is set.

    Spark would otherwise fuse their operators into one large method. It runs several times slower
    until it is JIT-compiled, which takes many seconds on every executor for each new plan.
    """
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    is_set = spark.conf.get(conf_key, None) is not None
    with sql_settings(spark, {} if is_set else {conf_key: str(_FUSED_METHOD_BYTES)}):
        yield


def compute_num_partitions(
    spark: SparkSession, n_rows: int, task_rows: int | None = None
) -> int:
    """Return a partition count for ``n_rows`` that averages at most ``task_rows`` per partition.

    Spark sizes tasks by compressed bytes, which is a poor estimate of in-memory row size.
    """
    min_partitions = n_rows / (task_rows or TASK_ROWS)
    parallelism = min(
        spark.sparkContext.defaultParallelism, _MOST_SHRINKAGE * min_partitions
    )
    # With a single partition, Spark loses the partitioning key and may shuffle again for a join.
    return math.ceil(max(min_partitions, parallelism, 2))


def run_together(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Fitting a model leaves executors idle between its short stages, so running several fits at once
    improves utilisation. The threads inherit the caller's job group and scheduler pool.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)

"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from formcast.session import sql_settings
from formcast.sources.files import get_filesystem_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without this, shuffle files stay on disk until their query plan is garbage collected.
_EAGER_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made the context's checkpoint folder as well.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="formcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics, so that it can
    choose correctly between a broadcast join and a shuffle.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique folder path under the checkpoint directory and delete it on exit."""
    folder = new_scratch_path(spark, "work")
    try:
        yield folder
    finally:
        fs, hadoop_path = get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialise` that writes to a :func:`temporary_folder`."""
    with temporary_folder(spark) as folder:
        yield lambda rows: _materialize_to_parquet(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialise` whose tables are deleted on exit.

    The tables are written to a :func:`temporary_folder`. Inside the block, shuffle files are also
    cleaned up as soon as each query finishes.
    """
    with temporary_tables(spark) as materializer, sql_settings(
        spark, _EAGER_SHUFFLE_CLEANUP_CONF
    ):
        yield materializer


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

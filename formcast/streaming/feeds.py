"""File-based streaming sources and a micro-batch job runner."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from formcast.sources.files import size
from formcast.sources.landing import MAX_BATCH_BYTES, stream_reader
from formcast.sources.scratch import new_scratch_path
from formcast.sources.store import Store

REPLAY_BATCHES = 3

# Every micro-batch adds small files to the logs it writes to, so compact after this many batches.
LOADS_PER_COMPACTION = 50

# Keeps per-file overhead low while still allowing a batch to be read in parallel.
_FILES_PER_REPLAY_BATCH = 4


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``folder`` as a stream."""
    reader = stream_reader(spark).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, path: str, schema: StructType, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``batches`` micro-batches to backfill a store.

    Large tables use more batches to keep each near ``MAX_BATCH_BYTES``. A file cannot be split
    across batches, so a table with too few files is first repartitioned into the scratch folder.
    Otherwise it is read in place.
    """
    batches = max(batches, math.ceil(size(spark, path) / MAX_BATCH_BYTES))
    df = spark.read.schema(schema).parquet(path)
    n_files = len(df.inputFiles())
    if n_files < batches:
        n_files = max(df.rdd.getNumPartitions(), batches * _FILES_PER_REPLAY_BATCH)
        path = new_scratch_path(spark, "replay")
        df.repartition(n_files).write.parquet(path)
    return watch_folder(spark, path, schema, math.ceil(n_files / batches))


def start_job(
    store: Store,
    job: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``apply_batch(batch_df, load_id)`` per micro-batch, resuming from the job's checkpoint.

    The query stops after processing all available data, unless a trigger ``interval`` such as
    "1 hour" is given. An interrupted batch is retried with the same ``load_id``, which lets the
    store apply it exactly once. The checkpoint is kept in the store so that the two stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(batch_df, f"{job}-{batch_id:010d}")
        if (batch_id + 1) % LOADS_PER_COMPACTION == 0:
            store.compact_logs()

    writer = stream_df.writeStream.option(
        "checkpointLocation", store.path(f"checkpoints/{job}")
    )
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()

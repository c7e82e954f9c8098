"""Share read-only arrays across tasks, keeping only one copy of large arrays per executor."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from formcast.sources.files import to_absolute_path, to_qualified_uri
from formcast.sources.scratch import new_scratch_path
from formcast.sources.task_files import open_folder

# Limit the broadcast size, because every Python worker holds its own copy.
_BROADCAST_BYTES = 32 << 20


def _write_ipc_file(batch: pa.RecordBatch, sink: pa.NativeFile) -> None:
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)


def _read_arrays(source) -> dict[str, pa.Array]:
    batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values for name in batch.column_names}


def share(spark: SparkSession, arrays: Mapping) -> Callable[[], dict[str, pa.Array]]:
    """Return a loader that gives any task zero-copy access to the named ``arrays``.

    Large arrays are written to a file in shared scratch storage, which must exist until the
    application ends. Spark fetches it once per executor, and the workers memory-map it.
    """
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(a)], a)
        for name, a in arrays.items()
    }
    batch = pa.record_batch(columns)
    if batch.nbytes <= _BROADCAST_BYTES:
        _write_ipc_file(batch, sink := pa.BufferOutputStream())
        broadcast = spark.sparkContext.broadcast(sink.getvalue().to_pybytes())
        return lambda: _read_arrays(broadcast.value)
    path = f"{new_scratch_path(spark, 'arrays')}.arrow"
    file_system, fs_path = open_folder(to_qualified_uri(spark, path))
    with file_system.open_output_stream(fs_path) as file:
        _write_ipc_file(batch, file)
    spark.sparkContext.addFile(to_absolute_path(spark, path))
    return lambda: _read_arrays(pa.memory_map(SparkFiles.get(path.rpartition("/")[2])))

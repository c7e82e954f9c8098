"""Executor-side file I/O for operations that Spark's readers and writers do not support.

Uses Arrow file systems, which support local and mounted paths, HDFS, S3, GCS and Azure. This module
is pickled by value, so the executors do not need this package installed.
"""

import re
import shutil
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and a path within it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def list_folders(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield ``path``, ``is_folder`` and ``size`` for the direct children of each input ``path``.

    All paths are relative to ``uri``.
    """
    fs, root = open_folder(uri)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        if entries := fs.get_file_info(pyarrow.fs.FileSelector(root + folder)):
            yield pa.record_batch(
                {
                    "path": [f"{folder}/{entry.base_name}" for entry in entries],
                    "is_folder": [
                        entry.type == pyarrow.fs.FileType.Directory for entry in entries
                    ],
                    "size": [entry.size or 0 for entry in entries],
                }
            )


def make_content_reader(uri: str) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps paths under ``uri`` to file contents, or null if missing."""

    def read_files(paths: pa.Array) -> pa.Array:
        fs, root = open_folder(uri)

        def read_file(path: str) -> bytes | None:
            with suppress(FileNotFoundError):
                with fs.open_input_stream(root + path, compression=None) as file:
                    return file.read()
            return None

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    return read_files


def copy_files(
    batches: Iterator[pa.RecordBatch], source_uri: str, target_uri: str
) -> Iterator[pa.RecordBatch]:
    """Copy each row's ``path`` under ``source_uri`` to its ``target`` under ``target_uri``."""
    (source_fs, source_root), (target_fs, target_root) = map(
        open_folder, (source_uri, target_uri)
    )
    for batch in batches:
        for row in batch.to_pylist():
            with (
                source_fs.open_input_stream(
                    source_root + row["path"], compression=None
                ) as source,
                target_fs.open_output_stream(
                    target_root + row["target"], compression=None
                ) as target,
            ):
                shutil.copyfileobj(source, target, 1 << 20)
        yield batch

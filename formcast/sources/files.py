"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves to the same location on every executor."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with ``content``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a small file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file to ``target`` without writing a checksum file that could go stale."""
    target_fs, target_path = get_filesystem_and_path(spark, target)
    if target_fs.getUri().getScheme() == "file":
        target_fs = target_fs.getRawFileSystem()
    source_fs, source_path = get_filesystem_and_path(spark, source)
    with (
        closing(source_fs.open(source_path)) as input_stream,
        closing(target_fs.create(target_path, True)) as output_stream,
    ):
        input_stream.transferTo(output_stream)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    entry_names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in entry_names if not name.startswith((".", "_")))


def iter_paths_descending(spark: SparkSession, glob: str) -> Iterator[str]:
    """Iterate over matching paths in descending name order, fetching each lazily from the JVM."""
    fs, pattern = get_filesystem_and_path(spark, glob)
    statuses = fs.globStatus(pattern) or []
    return (statuses[i].getPath().toString() for i in reversed(range(len(statuses))))


def list_completed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subfolders that have a success marker. ``path`` may use ``*`` wildcards."""
    fs, pattern = get_filesystem_and_path(spark, f"{path}/*/{SUCCESS_MARKER}")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().toString() for marker in markers)

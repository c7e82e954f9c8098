"""Read downloaded responses from a landing folder, one response per file.

A player response is named ``player_<id>.<time>.json`` and a catalogue page
``catalogue_<page>.<time>.json``. The retrieval time is formatted as ``2026.4.28.063000``, or
``2026.4.28`` for midnight. Each file produces one row with ``file_name``, ``player_id``,
``retrieval_date`` and ``body``. Files with any other name get a null ``retrieval_date``, so the
ingest jobs quarantine them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from formcast.sources.files import to_absolute_path
from formcast.sources.listing import list_files, with_content

# Each parsed micro-batch is cached on the executors, so a large backlog is split into batches.
MAX_BATCH_BYTES = 16 << 30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_HIDDEN_PATH_PATTERN = r"/[._]|\._COPYING_(/|\z)"
_FILE_NAME_PATTERN = (
    r"\A(player|catalogue)_([0-9]+)\.([0-9]{4})\.([0-9][0-9]?)\.([0-9][0-9]?)"
    r"(?:\.([0-2][0-9])([0-5][0-9])([0-5][0-9]))?\.json\z"
)


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that accepts files of any age; Spark's default skips those a week late."""
    return spark.readStream.option("maxFileAge", "36500d")


def parse_file_names(files_df: DataFrame) -> DataFrame:
    """Parse ``player_id`` and ``retrieval_date`` from ``file_name``, keeping it and ``body``."""
    response_type, number, *timestamp_parts = (
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, n) for n in range(1, 9)
    )
    number = number.try_cast("long")
    timestamp = F.try_make_timestamp_ntz(
        *(F.zeroifnull(part.try_cast("int")) for part in timestamp_parts)
    )
    return files_df.select(
        "file_name",
        F.when((response_type == "player") & timestamp.isNotNull(), number).alias(
            "player_id"
        ),
        F.when(number.isNotNull(), timestamp).alias("retrieval_date"),
        "body",
    )


def _to_responses(files_df: DataFrame) -> DataFrame:
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    return parse_file_names(
        files_df.select(file_name, F.col("content").cast("string").alias("body"))
    )


def read_listed_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the files under ``folder`` listed by :func:`~formcast.sources.listing.list_files`."""
    return _to_responses(with_content(listing_df, folder))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """List and read all files currently under ``folder``, using the executors."""
    return read_listed_files(list_files(spark, folder), folder)


def filter_unwatched_files(listing_df: DataFrame) -> DataFrame:
    """Return the listed files that the stream skips: empty files and those with a hidden path."""
    return listing_df.filter(
        (F.col("size") == 0) | F.col("path").rlike(_HIDDEN_PATH_PATTERN)
    )


def watch_files(
    spark: SparkSession, folder: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream existing and new files under ``folder``.

    See :func:`filter_unwatched_files` for the files that are skipped.
    """
    reader = stream_reader(spark).option("maxBytesPerTrigger", batch_bytes)
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder, recursiveFileLookup=True)
    )
    relative_path = F.substr("path", F.lit(len(to_absolute_path(spark, folder)) + 1))
    return _to_responses(files_df.filter(~relative_path.rlike(_HIDDEN_PATH_PATTERN)))


def filter_catalogue_files(files_df: DataFrame) -> DataFrame:
    """Return the files whose names start with ``catalogue_``."""
    return files_df.filter(F.col("file_name").startswith("catalogue_")).drop(
        "player_id"
    )


def filter_player_files(files_df: DataFrame, max_id: int | None = None) -> DataFrame:
    """Return all non-catalogue files, including those with invalid names.

    If ``max_id`` is given, files with a higher player id are excluded.
    """
    player_files_df = files_df.filter(~F.col("file_name").startswith("catalogue_"))
    return (
        player_files_df
        if max_id is None
        else player_files_df.filter(f"nvl(player_id <= {max_id:d}, true)")
    )

"""Read and write CSV with a header so that every value round-trips unchanged.

An output is a folder of standard CSV part files. The parts have fixed names, so rewriting an output
overwrites them in place and never has to delete a file.
"""

import csv
import uuid
from collections.abc import Iterable
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from formcast.operators.ranking import paginate
from formcast.sources import files
from formcast.sources.scratch import temporary_folder
from formcast.sources.tables import create_local_dataframe
from formcast.sources.task_files import copy_files

# Quotes are doubled as in RFC 4180, so backslashes stay literal. An explicit line separator stops
# the parser from normalising line breaks inside values. Timestamps are ISO 8601 in UTC.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STATE_FILE = "_STATE"
_REPLACING = b"replacing\n"
_COMPLETE = b"complete\n"

# Cap the records per part file, since a file with multiline values is not splittable.
_PART_RECORDS = 100_000

# Outputs up to this size are copied on the driver to avoid the overhead of a Spark job.
_SMALL_OUTPUT_BYTES = 32 << 20


def _stage_part_files(df: DataFrame, staging: str, name: str) -> list[str]:
    df.write.options(**_DIALECT, maxRecordsPerFile=_PART_RECORDS).csv(
        f"{staging}/{name}"
    )
    return [
        f"/{name}/{part}" for part in files.names(df.sparkSession, f"{staging}/{name}")
    ]


def _copy_staged_files(
    spark: SparkSession, staging: str, path: str, names: Iterable[tuple[str, str]]
) -> None:
    if files.size(spark, staging) <= _SMALL_OUTPUT_BYTES:
        for part, target in names:
            files.copy(spark, staging + part, path + target)
        return
    source_uri = files.to_qualified_uri(spark, staging)
    target_uri = files.to_qualified_uri(spark, path)
    copy_partition = partial(copy_files, source_uri=source_uri, target_uri=target_uri)
    paths_df = create_local_dataframe(spark, names, "path string, target string")
    paths_df.mapInArrow(copy_partition, paths_df.schema).write.format("noop").mode(
        "append"
    ).save()


def write_csv(df: DataFrame, path: str, index: str | None = None) -> None:
    """Overwrite the CSV output at ``path`` with ``df``.

    Nulls are written as empty fields and empty strings as ``""``. The ``index`` column is written
    first, with an empty header.

    The data is fully staged in the scratch folder and then copied into place, by the executors
    unless it is small. A job that fails during staging leaves the previous output intact. Leftover
    part files are truncated to their header. ``_STATE`` reads ``complete`` except during the copy;
    if the copy is interrupted, :func:`read_csv` rejects the output until it is rewritten.
    Raises ``FileExistsError`` if the folder contains files but is not a previous CSV output.
    """
    spark = df.sparkSession
    state_path = f"{path}/{_STATE_FILE}"
    existing_files = files.names(spark, path)
    if existing_files and not files.exists(spark, state_path):
        raise FileExistsError(f"{path} holds files that are no CSV output")
    if index is not None:
        df = df.select(F.col(index).alias(""), "*").drop(index)
    with temporary_folder(spark) as staging:
        parts = _stage_part_files(df, staging, "rows")
        n_parts = max(
            len(parts), sum(name.startswith("part-") for name in existing_files)
        )
        header_only_part = (
            _stage_part_files(df.limit(0), staging, "header")[0]
            if n_parts > len(parts)
            else None
        )
        targets = (f"/part-{number:06d}.csv" for number in range(n_parts))
        files.write_bytes(spark, state_path, _REPLACING)
        _copy_staged_files(
            spark,
            staging,
            path,
            zip_longest(parts, targets, fillvalue=header_only_part),
        )
        files.write_bytes(spark, state_path, _COMPLETE)


def _has_multiline_records(lines_df: DataFrame) -> bool:
    """Return whether any record spans multiple lines, i.e. any line has an odd number of quotes."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return not lines_df.filter(quote_count % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    index: str | None = None,
    index_type: DataType = LongType(),
    first: int | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a CSV file or folder, failing on a mismatched header or a malformed value.

    Without a ``schema``, types are inferred. If ``index`` is given, the first column gets that name
    regardless of its header, and the schema describes the remaining columns. ``first`` limits the
    result to that many records, ordered by file name and line.

    Large files are split across tasks unless a value contains a line break. Detecting this takes a
    quick scan; pass ``multi_line`` to skip it.
    """
    state_path = f"{path}/{_STATE_FILE}"
    if (
        files.exists(spark, state_path)
        and files.read_bytes(spark, state_path) != _COMPLETE
    ):
        raise OSError(f"{path} is being replaced, or its replacement was cut short")
    lines_df = spark.read.text(path, lineSep="\n")
    header = next((line.value for line in lines_df.take(1)), "")
    if multi_line is None:
        # Without multiLine, Spark would skip whitespace-only values in a single-column file.
        multi_line = "," not in header or _has_multiline_records(lines_df)

    # Empty fields are null regardless of this marker. The default would also read ``""`` as null.
    null_marker = uuid.uuid4().hex
    if schema is not None and index is not None and header:
        index_header = (
            null_marker if header.startswith(",") else next(csv.reader([header]))[0]
        )
        schema = StructType([StructField(index_header, index_type), *schema])
    df = spark.read.options(**_DIALECT).csv(
        path,
        schema,
        inferSchema=schema is None,
        enforceSchema=schema is None,
        multiLine=multi_line,
        lineSep="\r\n" if header.endswith("\r") else "\n",
        nullValue=null_marker,
        mode="FAILFAST",
    )
    column_names = df.columns if index is None else [index, *df.columns[1:]]
    if first is not None:
        position_sql = "_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()"
        positioned_df = df.selectExpr(
            "struct(*) AS record", f"struct({position_sql}) AS place"
        )
        df = paginate(positioned_df, ["place"], 0, first).select("record.*")
    return df.toDF(*column_names)

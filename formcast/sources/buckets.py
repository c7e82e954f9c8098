"""Bucketed Parquet folders that can be joined on the bucket key without a shuffle.

Spark only reads bucketing metadata from its catalog, so a folder is registered as an external table
just long enough to write it or plan its scan. Dropping the table leaves the files intact.
"""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formcast.session import sql_settings
from formcast.sources.files import to_absolute_path

# Discover partitions from the file system, since the table is dropped before the scan runs.
_PARTITION_DISCOVERY_CONF = {"spark.sql.hive.manageFilesourcePartitions": "false"}
_LOCK = threading.Lock()


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"formcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets hashed on ``key``, optionally partitioned by other columns."""

    key: str
    count: int
    partition_by: Sequence[str] = ()

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket key into one partition per bucket."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a new ``folder``, one file per bucket and partition."""
        spark = df.sparkSession
        writer = self.align(df).write.format("parquet").bucketBy(self.count, self.key)
        with _temporary_table_name(spark) as table_name:
            writer.partitionBy(*self.partition_by).saveAsTable(
                table_name, path=to_absolute_path(spark, folder)
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a folder written by :meth:`write`, exposing its bucketing to the optimiser."""
        location = (
            to_absolute_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        with _LOCK, sql_settings(
            spark, _PARTITION_DISCOVERY_CONF
        ), _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {partition_clause}"
                f" CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)

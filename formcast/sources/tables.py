"""Input table readers and helpers for moving small datasets between Spark and Python."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formcast.schemas import INPUT_TABLES


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table with its declared schema, or with a narrower ``schema`` if given."""
    return spark.read.schema(schema or INPUT_TABLES[name]).parquet(
        table_path(folder, name)
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is expensive to parse so that it uses all cores.

    Text compresses well, so even a few input splits can take a long time to parse. The shuffle is
    skipped if there is already at least one partition per core.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def read_fetches(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of raw responses, partitioned across all cores."""
    return repartition_across_cores(read_table(spark, folder, name))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising rather than truncating if they exceed ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows

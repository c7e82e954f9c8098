"""Data cleaning and schema alignment for downstream operators."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from formcast.functions.scalars import nan_to_null


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column. The source uses NaN for missing ratings."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({name: nan_to_null(name) for name in double_cols})


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_cols = set(df.columns)
    cast_exprs = [
        f"CAST({f'`{field.name}`' if field.name in existing_cols else 'NULL'}"
        f" AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return df.selectExpr(*cast_exprs)

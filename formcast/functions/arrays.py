"""Column expressions for arrays nested in documents. A null array is treated as empty."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from formcast.functions.scalars import add_present


def array_length(array_col: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("long")


def array_sum(array_col: Column | str, data_type: str = "long") -> Column:
    """Return the sum of an array's non-null elements, or null if there are none."""
    return F.aggregate(array_col, F.lit(None).cast(data_type), add_present)


def array_first(array_col: Column | str) -> Column:
    """Return the first element of an array, or null if it is empty."""
    return F.try_element_at(array_col, F.lit(1))


def array_last(array_col: Column | str) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return F.try_element_at(array_col, F.lit(-1))


def select_struct_fields(array_col: str, names: Iterable[str]) -> Column:
    """Select the named fields from an array of structs.

    Spark does not prune nested fields through an aggregate or ``explode``. Apply this before
    either operation so that the scan reads only the named fields.
    """
    columns = [F.col(array_col)[name].alias(name) for name in dict.fromkeys(names)]
    return F.arrays_zip(*columns).alias(array_col)

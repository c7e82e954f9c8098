"""DataFrame union helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates.

    Unions form a balanced tree, since chaining them would reanalyse the growing plan at each step.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))

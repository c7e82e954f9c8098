"""Impute, scale and assemble model inputs using statistics from the training rows only."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.ml.base import FoldEstimator, StoredModel
from formcast.ml.folds import Fold, any_training
from formcast.schemas import MODEL_INPUTS

_WORD_BITS = 63


class ColumnProfile(NamedTuple):
    """The mean, minimum, maximum and count of a column's non-null training values."""

    mean: float
    low: float
    high: float
    count: int


FoldProfiles = dict[Fold, dict[str, ColumnProfile]]


def profiles(
    df: DataFrame,
    folds: Sequence[Fold],
    columns: Sequence[str],
    known: FoldProfiles | None = None,
) -> FoldProfiles:
    """Compute per-fold profiles of the columns that have at least one non-null training value.

    Rows are aggregated once, grouped by the set of folds that train on them, and the partial
    aggregates are then merged per fold. If ``known`` supplies precomputed profiles for at least
    these folds and columns, no data is scanned.
    """
    if known is not None:
        return {
            fold: {c: known[fold][c] for c in columns if c in known[fold]}
            for fold in folds
        }
    values_sql = ", ".join(f"double(`{name}`)" for name in columns)
    # Fold membership is a grouping key for every value, and a bitmask is cheaper than a string.
    fold_masks = {
        f"folds_{word}": " | ".join(
            f"if({f.train}, {1 << bit}L, 0L)" for bit, f in enumerate(chunk)
        )
        for word, chunk in enumerate(batched(folds, _WORD_BITS))
    }
    mask_exprs = [f"{mask_sql} AS {name}" for name, mask_sql in fold_masks.items()]
    stats_df = (
        any_training(df, folds)
        .selectExpr(*mask_exprs, f"posexplode(array({values_sql})) AS (place, value)")
        .dropna()
        .groupBy("place", *fold_masks)
        .agg(F.sum("value"), F.min("value"), F.max("value"), F.count("*"))
    )
    partials = {fold: defaultdict(list) for fold in folds}
    for col_idx, *masks, total, low, high, count in sorted(stats_df.collect()):
        for fold_idx, fold in enumerate(folds):
            word, bit = divmod(fold_idx, _WORD_BITS)
            if masks[word] >> bit & 1:
                partials[fold][columns[col_idx]].append((total, low, high, count))
    return {
        fold: {name: _merge_profiles(parts) for name, parts in partials[fold].items()}
        for fold in folds
    }


def _merge_profiles(parts: Sequence[Sequence[float]]) -> ColumnProfile:
    sums, lows, highs, counts = zip(*parts, strict=True)
    low = min(lows)
    high = max(highs)
    count = sum(counts)
    # Clamp the mean: rounding can shift it for a constant column, and scaling would amplify that.
    return ColumnProfile(min(max(math.fsum(sums) / count, low), high), low, high, count)


def fill_null_sql(name: str, value: float) -> str:
    """Return a SQL expression that casts a column to double and replaces nulls with ``value``."""
    return f"coalesce(double(`{name}`), {value!r}D)"


class InputScaler(FoldEstimator):
    """Imputes nulls with the training mean and min-max scales the training range to [0, 1]."""

    def __init__(self, inputs: Sequence[str] = MODEL_INPUTS):
        super().__init__()
        self.inputs = list(inputs)

    def fit_folds(self, rows: DataFrame, folds: Sequence[Fold]) -> dict[Fold, Model]:
        stats = profiles(rows, folds, self.inputs)
        return {
            fold: InputScalerModel(inputs=self.inputs, profiles=stats[fold])
            for fold in folds
        }


class InputScalerModel(StoredModel):
    """Scales input columns in place, without clipping. Columns with no training values become null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_exprs = dict.fromkeys(self.learned["inputs"], "double(NULL)")
        for name, (mean, low, high, _) in self.learned["profiles"].items():
            scaled_exprs[name] = (
                f"({fill_null_sql(name, mean)} - {low!r}D) / {(high - low) or 1.0!r}D"
            )
        return dataset.withColumns(
            {name: F.expr(expr) for name, expr in scaled_exprs.items()}
        )


class InputVectorAssembler(StoredModel):
    """Adds a ``features`` vector built from ``fills``, the (column name, null fill value) pairs."""

    @property
    def names(self) -> list[str]:
        """The input column names, in feature vector order."""
        return [name for name, _ in self.learned["fills"]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values_sql = ", ".join(
            fill_null_sql(name, value) for name, value in self.learned["fills"]
        )
        return dataset.withColumn(
            "features", array_to_vector(F.expr(f"array({values_sql})"))
        )

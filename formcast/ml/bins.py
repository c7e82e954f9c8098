"""Feature binning that lets MLlib's trees learn which side of a split nulls go to.

MLlib does not support missing values, so an input with nulls in training is included twice: once
with null below all its bins and once with null above them. Both copies use the same bins, so each
threshold is evaluated with nulls on either side, and the copy a split uses determines the side.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.ml.base import StoredModel
from formcast.ml.histograms import BINS, BinEdges, BatchAggregator, measured

# Number of training rows sampled to fit the bins, matching MLlib's own sample size.
SAMPLE_ROWS = 10_000

# Rounding tolerance: values at most this far above a threshold are treated as equal to it.
TOLERANCE = 1e-9

# Sentinel threshold beyond every value, for splits that only separate nulls from non-nulls.
NO_THRESHOLD = 1e30

# Sentinel bin for nulls, far enough out that a midpoint split separates it from every real bin.
_NULL_BIN = 1000

# SQL binary search for the number of sorted ``cuts`` below a ``value``.
_STRIDES = ", ".join(str(BINS >> shift) for shift in range(1, BINS.bit_length()))
_BINARY_SEARCH = f"""if(value IS NULL, NULL, aggregate(
    array({_STRIDES}), 0, (n, stride) -> if(value > cuts[n + stride - 1], n + stride, n)
))"""


class Split(NamedTuple):
    """A tree split. Values up to ``threshold`` go left, as do nulls if ``null_left`` is set."""

    feature: str
    threshold: float
    null_left: bool


class BinnedInputs(StoredModel):
    """Adds a binned ``features`` vector from each input's ``cuts`` and the ``nullable`` list."""

    @property
    def copies(self) -> list[tuple[str, bool]]:
        """The input name at each vector index, and whether its nulls sort first."""
        nulls_first = [(name, True) for name in self.learned["cuts"]]
        return nulls_first + [(name, False) for name in self.learned["nullable"]]

    def split(self, feature_index: int, bin_threshold: float) -> Split:
        """Convert ``features[feature_index] <= bin_threshold`` to a split on the original input."""
        name, null_left = self.copies[feature_index]
        thresholds = [-NO_THRESHOLD, *self.learned["cuts"][name], NO_THRESHOLD]
        n_left_bins = min(max(math.floor(bin_threshold) + 1, 0), len(thresholds) - 1)
        return Split(name, thresholds[n_left_bins], null_left)

    @property
    def bounds(self) -> dict[str, np.ndarray]:
        """The inclusive upper bound of every bin except the last, for each input."""
        return {
            name: np.array(
                [*(cut + TOLERANCE for cut in edges), *[NO_THRESHOLD] * BINS][
                    : BINS - 1
                ]
            )
            for name, edges in self.learned["cuts"].items()
        }

    @property
    def coding(self) -> BinEdges:
        """The :attr:`bounds` in the format executors expect, with nulls encoded separately."""
        return {name: (bounds, None) for name, bounds in self.bounds.items()}

    def coded(self, split: Split) -> tuple[int, int, bool]:
        """Encode a split as (input index, last bin code that goes left, whether nulls go left)."""
        cuts = self.learned["cuts"]
        last_code = bisect_right(cuts[split.feature], split.threshold)
        last_code = BINS if split.threshold == NO_THRESHOLD else last_code
        return list(cuts).index(split.feature), last_code, split.null_left

    def totals(
        self, df: DataFrame, aggregator: BatchAggregator, *columns: str
    ) -> list[float]:
        """Sum ``aggregator`` over the inputs and extra ``columns``; empty if there are no rows."""
        names = dict.fromkeys([*self.learned["cuts"], *columns])
        values_df = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in names))
        aggregate = partial(measured, self.coding, aggregator)
        sums_df = (
            values_df.mapInArrow(aggregate, "place long, total double")
            .groupBy("place")
            .sum("total")
        )
        return [total for _, total in sorted(sums_df.collect())]

    def with_bins(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as an array of short integers, a quarter of the vector's size."""
        cuts = self.learned["cuts"]
        values_sql = ", ".join(f"double(`{name}`)" for name in cuts)
        padded = [
            [cut + TOLERANCE for cut in edges] + [NO_THRESHOLD] * BINS
            for edges in cuts.values()
        ]
        # Pass the cuts as JSON so the query plan has one literal instead of a thousand expressions.
        cuts_sql = f"from_json('{json.dumps([edges[:BINS] for edges in padded])}', 'array<array<double>>')"
        bins = F.expr(
            f"zip_with(array({values_sql}), {cuts_sql}, (value, cuts) -> {_BINARY_SEARCH})"
        )
        index_by_name = {name: index for index, name in enumerate(cuts)}
        features_sql = ", ".join(
            f"nvl(features[{index_by_name[name]}], {-_NULL_BIN if null_left else _NULL_BIN})"
            for name, null_left in self.copies
        )
        features = F.expr(f"cast(array({features_sql}) AS array<short>)")
        return df.withColumn("features", bins).withColumn("features", features)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_bins(dataset).withColumn(
            "features", array_to_vector("features")
        )


def _cuts(sample: np.ndarray) -> list[float]:
    """Return the upper bound of every bin except the last. Frequent values get their own bin."""
    values, counts = np.unique(
        sample[np.abs(sample) < NO_THRESHOLD].round(10), return_counts=True
    )
    if len(values) <= BINS:
        return values[:-1].tolist() or [0.0]
    cum_counts = np.cumsum(counts)
    n_binned = 0
    ends = []
    for remaining_bins in range(BINS, 1, -1):
        end = (
            np.searchsorted(
                cum_counts,
                n_binned + (cum_counts[-1] - n_binned) / remaining_bins,
                side="right",
            )
            - 1
        )
        end = max(end, ends[-1] + 1 if ends else 0)
        if end == len(values) - 1:
            break
        ends.append(end)
        n_binned = cum_counts[end]
    return values[ends].tolist()


def _sampling_hash(inputs: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64("id", "gameweek", *inputs), F.lit(1 << 62))


def is_sample_candidate(n_rows: int, inputs: Sequence[str]) -> Column:
    """Return a predicate that prefilters ``n_rows`` rows for :func:`sample_inputs`."""
    return _sampling_hash(inputs) <= int((1 << 62) * min(1.1 * SAMPLE_ROWS / n_rows, 1))


def sample_inputs(train_df: DataFrame, n_rows: int, inputs: Sequence[str]) -> pa.Table:
    """Sample the inputs as doubles. Sampling is hash-based, so it depends only on the data."""
    candidates_df = train_df.filter(is_sample_candidate(n_rows, inputs))
    cast_exprs = [f"double(`{name}`) AS `{name}`" for name in inputs]
    return (
        candidates_df.orderBy(_sampling_hash(inputs))
        .limit(SAMPLE_ROWS)
        .selectExpr(*cast_exprs)
        .toArrow()
    )


def fit_bins(
    sample: pa.Table, n_rows: int, non_null_counts: Mapping[str, int]
) -> BinnedInputs:
    """Fit approximately equal-frequency bins for each input in ``non_null_counts``."""
    return BinnedInputs(
        cuts={name: _cuts(sample[name].to_numpy()) for name in non_null_counts},
        nullable=[
            name for name in non_null_counts if 0 < non_null_counts[name] < n_rows
        ],
    )


def midpoint_cuts(sample: np.ndarray, n_rows: int) -> np.ndarray:
    """Return midpoint cuts for approximately equal-frequency bins, as in MLlib's forests.

    If ``sample`` is smaller than expected for ``n_rows``, the shortfall is treated as zeros.
    """
    expected_size = min(SAMPLE_ROWS / n_rows, 1) * n_rows
    n_bins = min(BINS, n_rows)
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > TOLERANCE:
        index = values.searchsorted(0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    cut_indices = []
    target_count = expected_size / n_bins
    for index, (cum_count, next_cum_count) in enumerate(
        pairwise(counts.cumsum().tolist())
    ):
        if abs(cum_count - target_count) < abs(next_cum_count - target_count):
            cut_indices.append(index)
            target_count += expected_size / n_bins
    return midpoints[cut_indices]

"""Executor-side computations for the linear models, applied to one Arrow batch at a time.

This module is pickled by value, so executors need numpy and Arrow but not this package.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per design matrix chunk: 13 MB for 800 terms. Avoid powers of two, which would map the same
# row of every term to the same few CPU cache sets and cause conflict misses.
_CHUNK_ROWS = 2000

# Terms per band, sized so that a band stays in the CPU cache while all its sums are computed.
_BAND_TERMS = 24

# Rows to buffer before grouping by null pattern: 20 MB for 40 inputs.
_GATHERED_ROWS = 60_000

# Minimum group size for sharing moments across folds. Smaller groups are cheaper to sum per fold.
_SHARED_ROWS = 400

# Values per serialised slice of a statistic. Slicing lets many tasks merge statistics in parallel.
_PIECE_SIZE = 4096

# Partial statistics are merged by addition unless listed here.
MERGE_RULES = {"low": np.minimum, "high": np.maximum}

Statistics = dict[str, np.ndarray]

# Takes a (terms, rows) matrix, which it may modify in place, and the targets of those rows.
Summariser = Callable[[np.ndarray, np.ndarray], Statistics]


class DesignSpec(NamedTuple):
    """Specification of a linear model's design matrix.

    The *factors* are the constant 1, then the inputs in ``fills`` with their null fill values,
    then the one-hot ``indicators`` of (column, level). Each term is the product of two factors.
    """

    fills: Sequence[tuple[str, float]]
    indicators: Sequence[tuple[str, int]]
    terms: Sequence[tuple[int, int]]

    def names(self) -> list[str]:
        """Return the term names; an interaction joins its factors alphabetically with ``*``."""
        factors = [None, *(name for name, _ in self.fills)]
        factors += [f"{column}_{level}" for column, level in self.indicators]
        return ["*".join(sorted(factors[i] for i in term if i)) for term in self.terms]

    def typical(self) -> np.ndarray:
        """Approximate the term means by evaluating the terms at the fill values."""
        factors = [
            1.0,
            *(value for _, value in self.fills),
            *(0.0 for _ in self.indicators),
        ]
        return self._products(np.array(factors))

    def centre(self) -> np.ndarray:
        """Return the centring vector for the :func:`moments` of the terms and the target."""
        return np.append(self.typical(), 0.0)

    def gap_scales(self, null_inputs: Container[str]) -> np.ndarray:
        """Return the product of the fill values of ``null_inputs`` for each term and the target."""
        scales = (value if name in null_inputs else 1.0 for name, value in self.fills)
        return np.append(
            self._products(np.array([1.0, *scales, *(1.0 for _ in self.indicators)])), 1
        )

    def chunks(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield consecutive row slices of the batch, each with its (terms, rows) design matrix.

        The matrices reuse one buffer, so each is valid only until the next iteration.
        """
        factors = np.ones((1 + len(self.fills) + len(self.indicators), len(batch)))
        for index, (name, fill_value) in enumerate(self.fills, 1):
            values = batch[name].to_numpy(zero_copy_only=False)
            factors[index] = np.where(np.isnan(values), fill_value, values)
        for index, (name, level) in enumerate(self.indicators, 1 + len(self.fills)):
            factors[index] = batch[name].to_numpy() == level
        term_runs = self._series()
        buffer = np.empty((len(self.terms), min(len(batch), _CHUNK_ROWS)))
        for start in range(0, len(batch), _CHUNK_ROWS):
            row_slice = slice(start, start + _CHUNK_ROWS)
            products = buffer[:, : len(batch) - start]
            for term_slice, left, right in term_runs:
                np.multiply(
                    factors[left, row_slice],
                    factors[right, row_slice],
                    out=products[term_slice],
                )
            yield row_slice, products

    def _series(self) -> list[tuple[slice, int, slice]]:
        """Group the terms into contiguous runs of (term slice, left factor, right factor slice)."""
        left, right = np.array(self.terms, dtype=int).reshape(-1, 2).T
        is_run_start = (np.diff(left, prepend=-1) != 0) | (
            np.diff(right, prepend=-1) != 1
        )
        return [
            (slice(start, end), left[start], slice(right[start], right[end - 1] + 1))
            for start, end in pairwise([*np.flatnonzero(is_run_start), len(left)])
        ]

    def _products(self, factors: np.ndarray) -> np.ndarray:
        left, right = np.array(self.terms, dtype=int).reshape(-1, 2).T
        products = factors[left]
        products *= factors[right]
        return products


def moments(
    centre: np.ndarray, all_pairs: bool, terms: np.ndarray, target: np.ndarray
) -> Statistics:
    """Compute bounds, sums and cross-products of the terms, with the target as the last entry.

    Subtracting a ``centre`` near the means avoids catastrophic cancellation in the variances.
    """
    centred_target = target - centre[-1]

    def summarise_band(values: np.ndarray, start: int) -> np.ndarray:
        bounds = values.min(axis=1), values.max(axis=1)
        values -= centre[start : start + len(values), None]
        squares = np.einsum("ij,ij->i", values, values)
        return np.array([*bounds, values.sum(axis=1), squares, values @ centred_target])

    bands = [
        summarise_band(terms[i : i + _BAND_TERMS], i)
        for i in range(0, len(terms), _BAND_TERMS)
    ]
    by_term = np.hstack([*bands, summarise_band(np.array([target]), len(terms))])
    stats = dict(
        zip(("low", "high", "sums", "squares", "with_target"), by_term, strict=True)
    )
    stats["count"] = np.array([float(len(target))])
    if all_pairs:
        stats["pairs"] = pairs = np.empty((len(centre), len(centre)))
        np.matmul(terms, terms.T, out=pairs[:-1, :-1])
        pairs[-1] = pairs[:, -1] = stats["with_target"]
    return stats


def left_out_errors(
    means: np.ndarray,
    axes: np.ndarray,
    gains: np.ndarray,
    weights: np.ndarray,
    count: int,
    terms: np.ndarray,
    target: np.ndarray,
) -> Statistics:
    """Compute the sum of squared leave-one-out errors for each penalty.

    A row's error is its ordinary residual divided by one minus its leverage, so no refit is
    needed. ``gains`` and ``weights`` have one row per penalty. Leverages use the precision of
    ``axes``, and ``slopes`` gives the errors' sensitivity to a relative change in all leverages.
    """
    terms -= means[:-1, None]
    projected = axes @ terms.astype(axes.dtype, copy=False)
    leverage = 1 / count + (
        gains.astype(axes.dtype) @ np.square(projected, out=projected)
    ).astype(float)
    errors = np.square((target - means[-1] - weights @ terms) / (1 - leverage))
    slopes = 2 * errors * leverage / np.abs(1 - leverage)
    return {"errors": errors.sum(axis=1), "slopes": slopes.sum(axis=1)}


def _merge_statistics(total: Statistics, other: Statistics) -> None:
    for name, value in other.items():
        if total.setdefault(name, value) is not value:
            MERGE_RULES.get(name, np.add)(total[name], value, out=total[name])


def _accumulate_statistics(
    total: Statistics, design: DesignSpec, summarise: Summariser, rows: pa.RecordBatch
) -> None:
    target = rows["target"].to_numpy(zero_copy_only=False)
    for row_slice, terms in design.chunks(rows):
        _merge_statistics(total, summarise(terms, target[row_slice]))


def _serialise_fold_statistics(
    totals: Sequence[Statistics],
) -> Iterator[pa.RecordBatch]:
    return serialise_statistics(
        {
            (fold, name): stats[name]
            for fold, stats in enumerate(totals)
            for name in stats
        }
    )


def summarise_partition(
    work: Sequence[tuple[DesignSpec, Summariser]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's statistics for every fold, via :func:`serialise_statistics`.

    The flag ``fold_<n>`` marks the rows that belong to the n-th item of ``work``.
    """
    totals = [{} for _ in work]
    for batch in batches:
        for fold, (design, summarise) in enumerate(work):
            _accumulate_statistics(
                totals[fold], design, summarise, batch.filter(batch[f"fold_{fold}"])
            )
    yield from _serialise_fold_statistics(totals)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _GATHERED_ROWS:
            combined, buffer = pa.concat_batches(buffer), []
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _group_by_folds_and_nulls(
    batch: pa.RecordBatch, folds: Sequence[int], inputs: Sequence[str]
) -> Iterator[tuple[np.ndarray, list[int], set[str]]]:
    """Group rows by fold membership and null pattern, skipping groups below ``_SHARED_ROWS``.

    Yields the row indices, training folds and null inputs of each group.
    """
    flags = [batch[f"fold_{fold}"].fill_null(False) for fold in folds]
    flags += [batch[name].is_null(nan_is_null=True) for name in inputs]
    flags = np.array([flag.to_numpy(zero_copy_only=False) for flag in flags])
    keys = np.packbits(flags, axis=0)
    order = np.lexsort(keys)
    for indices in np.split(
        order, np.flatnonzero(np.diff(keys[:, order]).any(axis=0)) + 1
    ):
        if len(indices) >= _SHARED_ROWS:
            fold_mask, null_mask = np.split(flags[:, indices[0]], [len(folds)])
            yield indices, list(compress(folds, fold_mask)), set(
                compress(inputs, null_mask)
            )


def _rescale_moments(
    stats: Statistics, scales: np.ndarray, shifts: np.ndarray
) -> Statistics:
    """Adjust :func:`moments` for values times ``scales``, with ``shifts`` added after centring."""
    bounds = (scales * stats["low"], scales * stats["high"])
    scaled_sums = scales * stats["sums"]
    sums = scaled_sums + stats["count"] * shifts
    rescaled = {
        "low": np.minimum(*bounds),
        "high": np.maximum(*bounds),
        "count": stats["count"].copy(),
        "sums": sums,
        "squares": scales * scales * stats["squares"] + shifts * (scaled_sums + sums),
        "with_target": scales * stats["with_target"] + shifts * sums[-1],
    }
    if "pairs" in stats:
        rescaled["pairs"] = stats["pairs"] * scales
        rescaled["pairs"] *= scales[:, None]
        rescaled["pairs"] += np.stack([scaled_sums, shifts], 1) @ np.stack(
            [shifts, sums]
        )
    return rescaled


def partition_moments(
    designs: Sequence[DesignSpec], all_pairs: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute :func:`moments` like :func:`summarise_partition`, sharing work across folds.

    Folds with the same terms differ only in their null fill values. Within a null pattern these
    are constant factors, so the rows are summed once with nulls set to 1, then rescaled per fold.
    """
    totals = [{} for _ in designs]
    centres = [design.centre() for design in designs]
    folds_by_terms = defaultdict(list)
    for fold, design in enumerate(designs):
        folds_by_terms[
            tuple(name for name, _ in design.fills), tuple(design.names())
        ].append(fold)

    def accumulate_shared(
        rows: pa.RecordBatch, folds: Sequence[int], null_inputs: set[str]
    ) -> None:
        fills = [
            (name, 1.0 if name in null_inputs else fill)
            for name, fill in designs[folds[0]].fills
        ]
        shared_design = designs[folds[0]]._replace(fills=fills)
        stats = {}
        centre = shared_design.centre()
        _accumulate_statistics(
            stats, shared_design, partial(moments, centre, all_pairs), rows
        )
        for fold in folds:
            scales = designs[fold].gap_scales(null_inputs)
            _merge_statistics(
                totals[fold],
                _rescale_moments(stats, scales, scales * centre - centres[fold]),
            )

    for batch in _coalesce_batches(batches):
        for (inputs, _), folds in folds_by_terms.items():
            unshared_mask = np.ones(len(batch), bool)
            for indices, train_folds, null_inputs in (
                _group_by_folds_and_nulls(batch, folds, inputs) if folds[1:] else ()
            ):
                if len(train_folds) > 1:
                    accumulate_shared(batch.take(indices), train_folds, null_inputs)
                    unshared_mask[indices] = False
            remaining = batch if unshared_mask.all() else batch.filter(unshared_mask)
            for fold in folds:
                summarise = partial(moments, centres[fold], all_pairs)
                _accumulate_statistics(
                    totals[fold],
                    designs[fold],
                    summarise,
                    remaining.filter(remaining[f"fold_{fold}"]),
                )
    yield from _serialise_fold_statistics(totals)


def serialise_statistics(
    totals: Mapping[tuple[int, str], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Serialise statistics keyed by (index, name) to rows; matrices keep their upper triangle."""
    for (fold, name), total in totals.items():
        values = total[np.triu_indices_from(total)] if total.ndim == 2 else total
        starts = range(0, len(values), _PIECE_SIZE)
        yield pa.record_batch(
            {
                "fold": [fold] * len(starts),
                "statistic": [name] * len(starts),
                "start": starts,
                "values": pa.ListArray.from_arrays([*starts, len(values)], values),
            }
        )


def make_predictor(
    design: DesignSpec, weights: np.ndarray, intercept: float
) -> Callable:
    """Return a function that computes the linear prediction for each row of a struct array."""

    def predict(rows: pa.Array) -> pa.Array:
        predictions = np.empty(len(rows))
        for row_slice, terms in design.chunks(pa.RecordBatch.from_struct_array(rows)):
            predictions[row_slice] = intercept + weights @ terms
        return pa.array(predictions)

    return predict


class ScaledDesign(NamedTuple):
    """A design of the constant 1, then the terms and target as ``(value - means) * scales``."""

    design: DesignSpec
    means: np.ndarray
    scales: np.ndarray

    def chunks(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield consecutive chunks of the batch, each with its scaled (values, rows) matrix."""
        target = batch["target"].to_numpy()
        for row_slice, terms in self.design.chunks(batch):
            values = (
                np.vstack([terms, target[row_slice]]) - self.means[:, None]
            ) * self.scales[:, None]
            yield batch[row_slice], np.vstack([np.ones(values.shape[1]), values])


def _sums_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows["sums"].flatten().to_numpy().reshape(len(rows), -1).T


def level_sums(
    scaled: ScaledDesign, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial ``sums`` of the scaled rows per ``level``; the first entry is the row count."""
    for rows, values in (chunk for batch in batches for chunk in scaled.chunks(batch)):
        levels, level_indices = np.unique(rows["level"].to_numpy(), return_inverse=True)
        sums = np.zeros((len(levels), len(values)))
        np.add.at(sums, level_indices, values.T)
        sums_column = pa.ListArray.from_arrays(
            range(0, sums.size + 1, len(values)), sums.ravel()
        )
        yield pa.record_batch({"level": levels, "sums": sums_column})


def level_products(
    penalties: Sequence[float], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the part of the scaled cross-product matrix explained by the levels, per penalty."""
    totals = {}
    for sums in map(_sums_matrix, filter(len, batches)):
        for index, penalty in enumerate(penalties):
            explained = sums / (sums[0] + penalty) @ sums.T
            totals[index, "pairs"] = totals.get((index, "pairs"), 0) + explained
    yield from serialise_statistics(totals)


def level_errors(
    scaled: ScaledDesign,
    penalties: Sequence[float],
    inverses: Sequence[np.ndarray],
    solutions: Sequence[np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute errors like :func:`left_out_errors`, for rows that include their level's ``sums``."""
    errors = np.zeros(len(penalties))
    for rows, values in (chunk for batch in batches for chunk in scaled.chunks(batch)):
        errors += _row_errors(
            values, _sums_matrix(rows), penalties, inverses, solutions
        ).sum(axis=1)
    yield from serialise_statistics({(0, "errors"): errors})


def _row_errors(
    values: np.ndarray,
    sums: np.ndarray,
    penalties: Sequence[float],
    inverses: Sequence[np.ndarray],
    solutions: Sequence[np.ndarray],
) -> np.ndarray:
    errors = []
    for penalty, inverse, solution in zip(penalties, inverses, solutions, strict=True):
        level_leverage = 1 / (sums[0] + penalty)
        centred = values - sums * level_leverage
        leverage = level_leverage + np.einsum(
            "ij,ij->j", inverse @ centred[:-1], centred[:-1]
        )
        errors.append(
            np.square((centred[-1] - solution @ centred[:-1]) / (1 - leverage))
        )
    return np.array(errors)


def _rebatch_by_level(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``level`` into small batches without splitting a level."""
    carryover = []
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            rows = pa.concat_batches([*carryover, batch[start : start + _CHUNK_ROWS]])
            levels = rows["level"].to_numpy()
            end = levels.searchsorted(levels[-1])
            yield rows[:end]
            carryover = [rows[end:]]
    yield from carryover


def _iter_fold_levels(
    scalings: Sequence[ScaledDesign], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield (fold index, scaled values, levels, level offsets, level sums) per batch and fold."""
    for batch in _rebatch_by_level(batches):
        for fold, scaled in enumerate(scalings):
            if len(rows := batch.filter(batch[f"fold_{fold}"])):
                values = np.hstack([matrix for _, matrix in scaled.chunks(rows)])
                levels, starts = np.unique(rows["level"].to_numpy(), return_index=True)
                yield fold, values, levels, starts, np.add.reduceat(
                    values, starts, axis=1
                )


def sorted_level_products(
    scalings: Sequence[ScaledDesign],
    penalties: Sequence[float],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute :func:`level_products` for all folds from rows partitioned and sorted by level."""
    totals = {}
    for fold, *_, sums in _iter_fold_levels(scalings, batches):
        for index, penalty in enumerate(penalties):
            key = fold, f"pairs_{index}"
            totals[key] = totals.get(key, 0) + sums / (sums[0] + penalty) @ sums.T
    yield from serialise_statistics(totals)


def sorted_level_trials(
    scalings: Sequence[ScaledDesign],
    penalties: Sequence[float],
    solved: Sequence[tuple[Sequence[np.ndarray], Sequence[np.ndarray]]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each penalty's ``effects`` and leave-one-out ``errors`` by fold and level.

    Rows must be partitioned and sorted by level.
    """
    for fold, values, levels, starts, sums in _iter_fold_levels(scalings, batches):
        inverses, solutions = solved[fold]
        sums_by_row = np.repeat(sums, sums[0].astype(int), axis=1)
        errors = _row_errors(values, sums_by_row, penalties, inverses, solutions)
        residual_sums = sums[-1] - np.array(solutions) @ sums[:-1]
        stats = {
            "effects": residual_sums / np.add.outer(penalties, sums[0]),
            "errors": np.add.reduceat(errors, starts, axis=1),
        }
        offsets = np.arange(len(levels) + 1, dtype=np.int32) * len(penalties)
        columns = {
            name: pa.ListArray.from_arrays(offsets, stat.T.ravel())
            for name, stat in stats.items()
        }
        yield pa.record_batch(
            {"fold": np.full(len(levels), fold), "level": levels} | columns
        )

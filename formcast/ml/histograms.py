"""Executor-side histogram computation for the tree models, one block of binned rows at a time.

Sums are fixed-point integers, so they are exact and independent of how the rows are partitioned.
This module is pickled by value, so the executors need only numpy and Arrow.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32

# A bin code is 0 for null and the 1-based bin index otherwise. A larger-than-expected sample can
# give a random forest one extra bin.
CODES = BINS + 2

# A double can exactly represent the sum of BLOCK_ROWS integers of UNIT_BITS bits each.
BLOCK_ROWS, UNIT_BITS = 1 << 16, 37

# Minimum rows per node at which aggregating two features at once is worth the larger table.
_PAIRED_ROWS = 2000

# Maximum rows per block when each fold's rows are matched with their bootstrap counts.
DRAWN_ROWS = BLOCK_ROWS // 2

# Mask of the low bits needed to hold one tree's total bootstrap count for such a block.
_DRAWS_MASK = 256 * DRAWN_ROWS - 1

PACKED = "fold int, block int, codes binary, target binary"
DRAWS = "block int, draws binary"


class Tree(NamedTuple):
    """A regression tree in which node 1 is the root and node n has children 2n and 2n + 1.

    Each split is a tuple of (feature index, highest bin code that goes left, whether nulls go left).
    """

    splits: dict[int, tuple[int, int, bool]]
    values: dict[int, float]
    gains: dict[int, float]

    def route(self, codes: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Return the leaf node IDs and, for each row, the index of its leaf in that list."""
        leaves = [1]
        row_leaves = np.zeros(codes.shape[1], np.min_scalar_type(len(self.splits)))
        for node, (feature_idx, threshold, null_left) in self.splits.items():
            goes_right = codes[feature_idx] > threshold
            if not null_left:
                goes_right |= codes[feature_idx] == 0
            leaf_idx = leaves.index(node)
            goes_right &= row_leaves == leaf_idx
            row_leaves += goes_right.view(np.uint8) * row_leaves.dtype.type(
                len(leaves) - leaf_idx
            )
            leaves[leaf_idx] = 2 * node
            leaves.append(2 * node + 1)
        return leaves, row_leaves

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        leaves, row_leaves = self.route(codes)
        return np.array([self.values[node] for node in leaves]).take(
            row_leaves, mode="wrap"
        )


class RowBlock(NamedTuple):
    """A block of one fold's rows: ``codes`` per feature, ``residuals`` and ``draws`` per model."""

    fold: int
    codes: np.ndarray
    residuals: Mapping[int, np.ndarray]
    draws: np.ndarray | None = None


class HistogramRequest(NamedTuple):
    """A request for histograms of ``nodes`` in ``tree``, on the residuals after ``earlier`` trees.

    All nodes must be leaves except the root, which must come first if included. The root's counts
    are 0 unless ``with_counts`` is set.
    """

    earlier: Sequence[Tree]
    tree: Tree
    nodes: Sequence[int]
    unit: float
    with_counts: bool


# Maps each feature to its bin edges and its optional null fill value.
BinEdges = Mapping[str, tuple[np.ndarray, float | None]]
HistogramRequests = Mapping[int, Mapping[int, HistogramRequest]]
Histograms = dict[tuple[int, int], np.ndarray]

# Aggregates a batch of rows and their bin codes into a fixed-length array of sums.
BatchAggregator = Callable[[np.ndarray, pa.RecordBatch], np.ndarray]


def _bin_column(
    column: pa.Array, cuts: np.ndarray, fill_value: float | None
) -> np.ndarray:
    if fill_value is not None:
        column = column.fill_null(fill_value)
    values = column.to_numpy(zero_copy_only=False)
    codes = np.full(len(values), len(cuts) + 1, np.uint8)
    for edge in cuts:
        codes -= (values <= edge).view(np.uint8)
    if column.null_count:
        codes[column.is_null().to_numpy(zero_copy_only=False)] = 0
    return codes


def bin_inputs(cuts: BinEdges, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Bin the double columns of ``rows`` and return the codes, indexed by feature and row."""
    return np.stack(
        [_bin_column(rows[name], *bin_spec) for name, bin_spec in cuts.items()]
    )


def encode(
    cuts: Sequence[BinEdges], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row once per ``fold`` that trains on it, with one ``codes`` byte per feature."""
    for batch in batches:
        for fold, edges in enumerate(cuts):
            rows = batch.filter(batch[f"fold_{fold}"])
            if not len(rows):
                continue
            codes = np.stack(
                [
                    _bin_column(rows["inputs"].field(name), *edges[name])
                    for name in edges
                ],
                1,
            )
            buffers = [None, pa.py_buffer(codes)]
            codes = pa.Array.from_buffers(
                pa.binary(len(edges)), len(rows), buffers
            ).cast(pa.binary())
            columns = {"fold": np.full(len(rows), fold, np.int32), "codes": codes}
            yield pa.record_batch(
                columns | {name: rows[name] for name in ("target", "key")}
            )


def _get_data_buffer(values: pa.BinaryArray) -> pa.Buffer:
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    return data.slice(start, end - start)


def _packed(fold: int, block: int, rows: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "fold": pa.array([fold], pa.int32()),
            "block": pa.array([block], pa.int32()),
            "codes": [_get_data_buffer(rows["codes"].combine_chunks()).to_pybytes()],
            "target": [rows["target"].to_numpy().tobytes()],
        }
    )


def pack(size: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack encoded single-fold batches into ``PACKED`` blocks of up to ``size`` consecutive rows."""
    pending = defaultdict(list)
    block_ids = defaultdict(int)
    for batch in filter(len, batches):
        fold = batch["fold"][0].as_py()
        rows = pa.Table.from_batches([*pending[fold], batch])
        while len(rows) >= size:
            yield _packed(fold, block_ids[fold], rows[:size])
            rows, block_ids[fold] = rows[size:], block_ids[fold] + 1
        pending[fold] = rows.to_batches() if len(rows) else []
    for fold, remaining in pending.items():
        if remaining:
            yield _packed(fold, block_ids[fold], pa.Table.from_batches(remaining))


def pack_draws(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Downcast 32-bit ``draws`` to bytes and pack them in order into ``DRAWS`` blocks of ``size``."""
    buffer, block_ids = bytearray(), count()

    def flush_block() -> pa.RecordBatch:
        draws = bytes(buffer[:size])
        del buffer[:size]
        return pa.record_batch(
            {"block": pa.array([next(block_ids)], pa.int32()), "draws": [draws]}
        )

    for batch in filter(len, batches):
        buffer += (
            np.frombuffer(_get_data_buffer(batch["draws"]), ">i4")
            .astype(np.uint8)
            .tobytes()
        )
        while len(buffer) >= size:
            yield flush_block()
    if buffer:
        yield flush_block()


def _unpack_block(
    packed: Sequence, models: Iterable[int], draws: np.ndarray | None = None
) -> RowBlock:
    target = np.frombuffer(b"".join(row.target for row in packed))
    codes = np.frombuffer(b"".join(row.codes for row in packed), np.uint8)
    codes_by_feature = codes.reshape(len(target), -1).T.copy()
    return RowBlock(
        packed[0].fold, codes_by_feature, dict.fromkeys(models, target), draws
    )


def merged_blocks(
    models: Sequence[Iterable[int]], packed: Iterable
) -> Iterator[list[RowBlock]]:
    """Merge packed rows into larger blocks per fold, with each model's residuals set to the target."""
    pending = defaultdict(list)
    for row in packed:
        if (
            sum(len(block.target) for block in (row, *pending[row.fold]))
            > 8 * BLOCK_ROWS
        ):
            yield [_unpack_block(pending.pop(row.fold), models[row.fold])]
        pending[row.fold].append(row)
    yield from (
        [_unpack_block(remaining, models[fold])] for fold, remaining in pending.items()
    )


def drawn_blocks(trees: int, rows: Iterable) -> Iterator[list[RowBlock]]:
    """Unpack the blocks of each ``slot`` and attach their bootstrap counts.

    The first row of a slot holds the counts shared by the folds that follow it. Each block needs
    its own histogram tables for every tree, so small blocks of the same fold are merged.
    """
    small_blocks = defaultdict(list)

    def merge_small_blocks(fold: int) -> list[RowBlock]:
        packed, draws = zip(*small_blocks.pop(fold), strict=True)
        return [_unpack_block(packed, range(trees), np.hstack(draws))]

    for _, (draws_row, *packed) in groupby(rows, lambda row: row.slot):
        draws, large_blocks = (
            np.frombuffer(draws_row.draws, np.uint8).reshape(-1, trees).T.copy(),
            [],
        )
        for block in packed:
            if (n_rows := len(block.target) // 8) > DRAWN_ROWS // 2:
                large_blocks.append(_unpack_block([block], range(trees), draws))
                continue
            small_blocks[block.fold].append((block, draws[:, :n_rows].copy()))
            if (
                sum(part.shape[1] for _, part in small_blocks[block.fold])
                > DRAWN_ROWS // 2
            ):
                yield merge_small_blocks(block.fold)
        yield large_blocks
    yield from map(merge_small_blocks, list(small_blocks))


def _compute_residuals(
    block: RowBlock, model: int, request: HistogramRequest
) -> np.ndarray:
    residuals = block.residuals[model]
    for tree in request.earlier:
        residuals = residuals - tree.predict(block.codes)
    return residuals


def advanced(requests: HistogramRequests, blocks: list[RowBlock]) -> list[RowBlock]:
    """Return the requested folds' blocks with residuals updated by each model's earlier trees."""

    def update_residuals(block: RowBlock) -> dict[int, np.ndarray]:
        return {
            model: _compute_residuals(block, model, req)
            for model, req in requests[block.fold].items()
        }

    return [
        block._replace(residuals=update_residuals(block))
        for block in blocks
        if block.fold in requests
    ]


def _cell_sums(cells: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    if weights.dtype != complex:
        return np.bincount(cells, weights, size)
    sums = np.zeros(size, complex)
    np.add.at(sums, cells, weights)
    return sums


class _BinCounter:
    """Sums a block's row weights by bin code. One instance can be reused across models."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes

    @cached_property
    def pairs(self) -> np.ndarray:
        """Joint bin codes of feature pairs, computed lazily as small, deep nodes never need them."""
        half = len(self.codes) // 2
        pairs = self.codes[:half] * np.uint16(CODES)
        pairs += self.codes[half : 2 * half]
        return pairs

    def totals(
        self,
        weights: Sequence,
        rows: np.ndarray | None,
        node_indices: np.ndarray | None,
        n_nodes: int,
    ) -> np.ndarray:
        """Return sums indexed by weight, node, feature and bin code, over ``rows`` (all if None).

        A complex weight packs two weights: the real part first, then the imaginary part.
        """

        def sum_by_bin(cells: np.ndarray, n_bins: int) -> np.ndarray:
            tables = np.empty(
                (len(weights), n_nodes, len(cells), n_bins), weights[0].dtype
            )
            offsets = None if node_indices is None else node_indices * n_bins
            for i, bins in enumerate(cells):
                bins = bins if rows is None else bins.take(rows, mode="wrap")
                bins = bins.astype(np.intp) if offsets is None else offsets + bins
                for table, weight in zip(tables, weights, strict=True):
                    table[:, i] = _cell_sums(bins, weight, n_nodes * n_bins).reshape(
                        -1, n_bins
                    )
            return tables

        if len(weights[0]) < _PAIRED_ROWS * n_nodes:
            sums = sum_by_bin(self.codes, CODES)
        else:
            n_pairs = len(self.pairs)
            ones = np.ones(CODES, weights[0].dtype)
            joint = sum_by_bin(self.pairs, CODES * CODES)
            joint = joint.reshape(len(weights), n_nodes, n_pairs, CODES, CODES)
            marginals = [
                joint @ ones,
                ones @ joint,
                sum_by_bin(self.codes[2 * n_pairs :], CODES),
            ]
            sums = np.concatenate(marginals, 2)
        if sums.dtype == complex:
            sums = np.concatenate([sums.real, sums.imag])
        return sums.astype(np.int64)

    def histogram(
        self, residuals: np.ndarray, draws: np.ndarray | None, *where
    ) -> np.ndarray:
        """Return :meth:`totals` of counts and quantised ``residuals``, weighted by any ``draws``."""
        if draws is None:
            # Pack the count and the sum into one complex number to compute both in a single pass.
            return self.totals([1 + 1j * residuals], *where)
        if np.bitwise_or.reduce(residuals.astype(np.int64)) & _DRAWS_MASK:
            return self.totals([draws.astype(float), residuals * draws], *where)
        # Quantised integer targets leave the low bits unused, so the same sum can hold the count.
        (combined,) = self.totals([(residuals + 1) * draws], *where)
        return np.stack([combined & _DRAWS_MASK, combined & ~_DRAWS_MASK])


def _assign_rows_to_nodes(
    codes: np.ndarray, tree: Tree, nodes: Sequence[int], draws: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the indices of in-bag rows in ``nodes`` and their node indices (None for one node)."""
    leaves, row_leaves = tree.route(codes)
    in_nodes = np.zeros(len(row_leaves), bool)
    leaf_to_node = np.zeros(len(leaves), np.intp)
    for node_idx, leaf_idx in enumerate(map(leaves.index, nodes)):
        in_nodes |= row_leaves == leaf_idx
        leaf_to_node[leaf_idx] = node_idx
    rows = np.flatnonzero(in_nodes if draws is None else in_nodes & (draws > 0))
    return rows, leaf_to_node.take(row_leaves.take(rows)) if len(nodes) > 1 else None


def _compute_histogram(
    block: RowBlock, counter: _BinCounter, model: int, request: HistogramRequest
) -> np.ndarray:
    """Compute the block's row counts and residual sums by node, feature and bin code."""
    residuals = _compute_residuals(block, model, request)
    histograms = []
    draws = None if block.draws is None else block.draws[model, : len(residuals)]
    if request.nodes[0] == 1:
        quantised = np.rint(residuals / request.unit)
        if request.with_counts:
            histograms.append(counter.histogram(quantised, draws, None, None, 1))
        else:
            (sums,) = counter.totals([quantised], None, None, 1)
            histograms.append(np.stack([np.zeros_like(sums), sums]))
    if nodes := [node for node in request.nodes if node != 1]:
        rows, node_indices = _assign_rows_to_nodes(
            block.codes, request.tree, nodes, draws
        )
        quantised = np.rint(residuals.take(rows) / request.unit)
        row_draws = None if draws is None else draws.take(rows)
        histograms.append(
            counter.histogram(quantised, row_draws, rows, node_indices, len(nodes))
        )
    return np.concatenate(histograms, 1)


def add(totals: Histograms, more: Histograms) -> Histograms:
    """Add the histograms in ``more`` to ``totals`` in place and return ``totals``."""
    for key, histogram in more.items():
        totals[key] = totals[key] + histogram if key in totals else histogram
    return totals


def summarise(
    requests: HistogramRequests, partition: Iterable[list[RowBlock]]
) -> Iterator[Histograms]:
    """Compute one partition's histograms, keyed by fold and model."""
    totals = {}
    for block in (block for blocks in partition for block in blocks):
        counter = _BinCounter(block.codes)
        for model, request in requests.get(block.fold, {}).items():
            add(
                totals,
                {
                    (block.fold, model): _compute_histogram(
                        block, counter, model, request
                    )
                },
            )
    yield totals


def count_leaf_rows(
    trees: Sequence[Tree], codes: np.ndarray, _rows: pa.RecordBatch
) -> np.ndarray:
    """Count the rows in each leaf, ordered by tree and then by ascending node ID."""
    counts = []
    for tree in trees:
        leaves, row_leaves = tree.route(codes)
        counts += [
            np.count_nonzero(row_leaves == leaf_idx)
            for leaf_idx in np.argsort(leaves).tolist()
        ]
    return np.array(counts, float)


def squared_errors(
    trees: Sequence[Tree], codes: np.ndarray, rows: pa.RecordBatch
) -> np.ndarray:
    """Return the sum of squared ``target`` residuals after each successive tree."""
    residuals, errors = rows["target"].to_numpy(), []
    for tree in trees:
        residuals = residuals - tree.predict(codes)
        errors.append(np.square(residuals).sum())
    return np.array(errors)


def measured(
    cuts: BinEdges, measure: BatchAggregator, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum ``measure`` over a partition's batches, yielding a ``total`` per index (``place``)."""
    totals = sum(
        measure(bin_inputs(cuts, batch), batch) for batch in filter(len, batches)
    )
    if np.ndim(totals):
        yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})

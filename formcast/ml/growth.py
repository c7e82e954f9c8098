"""Train squared-error trees for multiple models and folds in shared passes over the data.

Each pass adds one level to every unfinished tree. Tasks aggregate their rows into histograms, whose
size depends only on the nodes and inputs, and splits are chosen from the merged totals. Only the
smaller of two siblings is aggregated; the other is derived by subtraction from their parent.

A boosted tree changes the residuals only slightly, so the next tree's root split can be predicted
and the root pass speculatively aggregates the level below as well. That result is used only if the
actual root histogram gives exactly the same split, so speculation never changes the trees.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

from formcast.ml import histograms
from formcast.ml.histograms import CODES, UNIT_BITS, HistogramRequest, Tree

# Tasks reapply pending trees on every pass. Update the cached residuals once a model's pending
# trees total this many splits, which one deep tree does alone. A tree with no splits counts as one.
_RESIDUAL_UPDATE_SPLITS = 24

# Each residual update extends the RDD lineage, so checkpoint after this many to truncate it.
_UPDATES_PER_CHECKPOINT = 40

# Above this many tasks, use treeReduce to merge histograms on the executors before collecting.
_MAX_COLLECT_TASKS = 48

# Blocks are already bytes. A serialised storage level would decompress them on every pass.
_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


def _find_best_split(
    histogram: np.ndarray,
) -> tuple[tuple[int, int, bool], float, np.ndarray] | None:
    """Return the best split, its gain and its left child's count and sum, or None if no gain.

    Ties prefer nulls on the left, then the first input, then the lowest bin code.
    """
    cumulative = histogram.cumsum(2)
    left = np.stack([cumulative, cumulative - histogram[:, :, :1]], 1)
    right = cumulative[:, None, :, -1:] - left
    mean_diff = left[1] / left[0].clip(min=1) - right[1] / right[0].clip(min=1)
    weights = left[0].astype(float) * right[0] / max(cumulative[0, 0, -1], 1)
    gains = np.where(np.abs(mean_diff) > 1, weights * np.square(mean_diff), 0)
    null_side, feature, last_code = best = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best] == 0:
        return None
    return (
        (int(feature), int(last_code), not null_side),
        float(gains[best]),
        left[:, null_side, feature, last_code],
    )


class BoostingState:
    """Training state of a boosted ensemble, with each tree fitted to the preceding residuals.

    The first tree has weight 1 and the rest have weight ``rate``. ``max_abs_target`` bounds the
    magnitude of the ``n_rows`` targets. ``sample`` holds the bin codes of sampled rows, by input,
    and is used to predict root splits.
    """

    def __init__(
        self,
        length: int,
        depth: int,
        rate: float,
        n_rows: int,
        max_abs_target: float,
        sample: np.ndarray | None = None,
    ):
        if not math.isfinite(max_abs_target):
            raise ValueError("Targets must be finite")
        self.length = length
        self.depth = depth
        self.rate = rate
        bits = min(UNIT_BITS, 62 - n_rows.bit_length())
        self.unit = math.ldexp(1, math.frexp(max_abs_target)[1] - bits)
        self.trees: list[Tree] = []
        self.unapplied: list[Tree] = []
        self._sample = sample
        self._root = None
        self._guess = None
        self._begin_tree()

    @property
    def weights(self) -> list[float]:
        """The weight of each tree in the ensemble."""
        return [1.0] + [self.rate] * (len(self.trees) - 1)

    @property
    def backlog(self) -> int:
        """The cost of applying the ``unapplied`` trees, measured in splits."""
        return sum(max(len(tree.splits), 1) for tree in self.unapplied)

    def _begin_tree(self) -> None:
        self._tree, self._parents = Tree({}, {}, {}), {1: None}

    def request(self) -> HistogramRequest:
        """Build the next level's request. Root counts never change, so they are requested once."""
        tree, nodes = self._guess or (self._tree, list(self._parents))
        return HistogramRequest(
            self.unapplied, tree, nodes, self.unit, self._root is None
        )

    def extend(self, totals: np.ndarray) -> None:
        """Add a level from the last :meth:`request`'s totals, or two if speculation succeeded."""
        tree, speculation, self._guess = self._tree, self._guess, None
        self._add_level(totals)
        if speculation and speculation[0].splits == tree.splits:
            self._add_level(totals[:, 1:])

    def _foresee(self, last_tree: Tree) -> tuple[Tree, list[int]] | None:
        """Predict the next root split; return a stump and the IDs of its root and smaller child."""
        counts, sums = self._root
        predictions = last_tree.predict(self._sample) / self.unit
        sample_counts, prediction_sums = (
            np.array([np.bincount(codes, weights, CODES) for codes in self._sample])
            for weights in (None, predictions)
        )
        if not (
            best := _find_best_split(
                np.stack(
                    [
                        counts,
                        sums - counts * prediction_sums / sample_counts.clip(min=1),
                    ]
                )
            )
        ):
            return None
        split, _, (n_left, _) = best
        return Tree({1: split}, {}, {}), [1, 2 if 2 * n_left <= counts[0].sum() else 3]

    def _add_level(self, totals: np.ndarray) -> None:
        tree, node_histograms = self._tree, {}
        if not tree.splits:
            counts = totals[0, 0] if self._root is None else self._root[0]
            self._root = np.stack([counts, totals[1, 0]])
            totals = self._root[:, None]
        for index, (node, parent_histogram) in enumerate(self._parents.items()):
            node_histograms[node] = totals[:, index]
            if parent_histogram is not None:
                node_histograms[node ^ 1] = parent_histogram - node_histograms[node]
        self._parents = {}
        for node, histogram in node_histograms.items():
            self._split(node, histogram)
        if not self._parents:
            self.trees.append(tree)
            weight = self.weights[-1]
            values = {node: weight * value for node, value in tree.values.items()}
            self.unapplied = [*self.unapplied, Tree(tree.splits, values, {})]
            self._begin_tree()
            # Skip speculation after the first tree: at full weight it moves the residuals too much.
            if self._sample is not None and self.depth > 1 and len(self.trees) > 1:
                self._guess = self._foresee(self.unapplied[-1])

    def _split(self, node: int, histogram: np.ndarray) -> None:
        tree, totals = self._tree, {node: histogram[:, 0].sum(1)}
        if best := self.depth and _find_best_split(histogram):
            tree.splits[node], gain, left = best
            tree.gains[node] = gain * self.unit**2
            totals |= {2 * node: left, 2 * node + 1: totals[node] - left}
            if node.bit_length() < self.depth:
                self._parents[min(totals, key=lambda node_id: totals[node_id][0])] = (
                    histogram
                )
        for node_id, (n_rows, residual_sum) in totals.items():
            tree.values[node_id] = (
                float(residual_sum / n_rows * self.unit) if n_rows else math.nan
            )


def _build_histogram_requests(
    states: Mapping[tuple[int, int], BoostingState],
) -> histograms.HistogramRequests:
    requests = defaultdict(dict)
    for (fold, model), state in states.items():
        requests[fold][model] = state.request()
    return dict(requests)


def grow(blocks: RDD, states_by_fold: Sequence[Sequence[BoostingState]]) -> None:
    """Train every fold's ensembles to completion on ``blocks``, an RDD of lists of their blocks."""
    states = {
        (fold, model): state
        for fold, fold_states in enumerate(states_by_fold)
        for model, state in enumerate(fold_states)
    }
    cached_rdds = [blocks.persist(_STORAGE)]
    n_updates = 0
    try:
        while True:
            active = {
                key: state
                for key, state in states.items()
                if len(state.trees) < state.length
            }
            if not active:
                return
            if (
                max(state.backlog for state in active.values())
                >= _RESIDUAL_UPDATE_SPLITS
            ):
                blocks = blocks.map(
                    partial(histograms.advanced, _build_histogram_requests(active))
                )
                cached_rdds.append(blocks.persist(_STORAGE))
                n_updates += 1
                if n_updates % _UPDATES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                for state in active.values():
                    state.unapplied = []
            partials = blocks.mapPartitions(
                partial(histograms.summarise, _build_histogram_requests(active))
            )
            reduce_on_driver = partials.getNumPartitions() <= _MAX_COLLECT_TASKS
            totals = (partials.reduce if reduce_on_driver else partials.treeReduce)(
                histograms.add
            )
            for key, state in active.items():
                state.extend(totals[key])
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()

"""Train gradient-boosted trees and random forests on the feature table, producing MLlib models.

MLlib's built-in training runs a Spark job for every level of every tree of every fold. Here, boosted
models and large forests share passes over the data across folds. Sampling depends only on the data,
so the same rows produce the same trees on any cluster.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.ml import mllib
from formcast.ml.base import FoldEstimator, StoredModel
from formcast.ml.bins import (
    SAMPLE_ROWS,
    BinnedInputs,
    fit_bins,
    is_sample_candidate,
    midpoint_cuts,
    sample_inputs,
)
from formcast.ml.blocks import (
    build_bootstrap_blocks,
    repartition_deterministically,
    build_training_blocks,
)
from formcast.ml.folds import ALL_ROWS, Fold, any_training
from formcast.ml.growth import BoostingState, grow
from formcast.ml.histograms import BINS, BinEdges, bin_inputs, squared_errors
from formcast.ml.inputs import (
    InputVectorAssembler,
    ColumnProfile,
    FoldProfiles,
    fill_null_sql,
    profiles,
)
from formcast.ml.nodes import coded_trees
from formcast.schemas import MODEL_INPUTS
from formcast.session import MAX_CONCURRENT_JOBS, run_together
from formcast.sources.scratch import ensure_checkpoint_dir, temporary_tables

SEED = 7

# Number of rows that saturates one core.
MAX_TASK_ROWS = 1_000_000

# Forests use up to this many small partitions. These grow to MAX_TASK_ROWS before more are added.
_SMALL_PARTITIONS = 64

_NO_ROWS_MESSAGE = "There are no training rows"


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits the executors have capacity for. One large fit can saturate them."""
    capacity = spark.sparkContext.defaultParallelism * MAX_TASK_ROWS
    return max(1, min(MAX_CONCURRENT_JOBS, capacity // max(n_rows, 1)))


class TrainingSet(NamedTuple):
    """Training ``rows``, their fitted ``bins``, and the trees ``grown`` on them by each estimator.

    ``largest`` is the maximum absolute target. ``sample`` holds the bin indices of the rows used to
    fit the bins.
    """

    bins: BinnedInputs
    rows: DataFrame
    n_rows: int
    largest: float
    sample: np.ndarray
    grown: dict["BoostedTrees", BoostingState]


def _collect_fold_stats(
    rows: DataFrame, folds: Sequence[Fold], inputs: Sequence[str]
) -> dict[Fold, tuple[int, dict[str, int], float]]:
    """Return each fold's training row count, non-null input counts and maximum absolute target."""
    flags_sql = ", ".join(f"if({fold.train}, 'y', 'n')" for fold in folds)
    counts_sql = ", ".join(f"count(`{name}`)" for name in ("target", *inputs))
    grouped = any_training(rows, folds).groupBy(F.expr(f"concat({flags_sql})"))
    groups = grouped.agg(
        F.expr(f"array({counts_sql})"), F.expr("double(max(abs(target)))")
    ).collect()
    stats = {}
    for index, fold in enumerate(folds):
        if not (
            summaries := [summary for flags, *summary in groups if flags[index] == "y"]
        ):
            raise ValueError(_NO_ROWS_MESSAGE)
        counts, max_abs_targets = zip(*summaries, strict=True)
        n_rows, *non_null_counts = np.sum(counts, axis=0).tolist()
        stats[fold] = (
            n_rows,
            dict(zip(inputs, non_null_counts, strict=True)),
            max(max_abs_targets),
        )
    return stats


class BoostedTrees(Estimator):
    """Gradient-boosted regression trees with learning rate ``rate``.

    The first tree is the initial estimate and has weight 1. Each split learns a default direction
    for nulls. If an input has no nulls in training, nulls follow the branch for low values.
    """

    # Minimum rows to justify the overhead of a task, since every tree level is a separate stage.
    min_task_rows = 16_000

    def __init__(
        self,
        trees: int,
        depth: int,
        rate: float = 0.1,
        inputs: Sequence[str] = MODEL_INPUTS,
    ):
        super().__init__()
        self.trees = trees
        self.depth = depth
        self.rate = rate
        self.inputs = tuple(inputs)

    def begins(self, other: "BoostedTrees") -> bool:
        """Return whether this ensemble is a prefix of ``other``."""
        same_params = (other.depth, other.rate, other.inputs) == (
            self.depth,
            self.rate,
            self.inputs,
        )
        return same_params and other.trees >= self.trees

    def prepare(self, train: DataFrame) -> TrainingSet:
        """Build the training set for :meth:`grow`, reusable by any model with the same inputs."""
        return self.prepare_folds(train, [ALL_ROWS])[ALL_ROWS]

    def prepare_folds(
        self, rows: DataFrame, folds: Sequence[Fold]
    ) -> dict[Fold, TrainingSet]:
        """Build each fold's training set as in :meth:`prepare`, using two passes in total."""
        spark, rows = rows.sparkSession, rows.dropna(subset="target")
        inputs = list(dict.fromkeys(self.inputs))
        stats = _collect_fold_stats(rows, folds, inputs)

        def prepare_fold(candidates: DataFrame, fold: Fold) -> TrainingSet:
            n_rows, non_null_counts, max_abs_target = stats[fold]
            sample = sample_inputs(candidates.filter(fold.train), n_rows, inputs)
            bins = fit_bins(sample, n_rows, non_null_counts)
            binned = bin_inputs(bins.coding, sample)
            return TrainingSet(
                bins, rows.filter(fold.train), n_rows, max_abs_target, binned, {}
            )

        filters = [
            F.expr(fold.train) & is_sample_candidate(stats[fold][0], inputs)
            for fold in folds
        ]
        with temporary_tables(spark) as materialise_temp:
            candidates = (
                materialise_temp(rows.filter(reduce(or_, filters)))
                if len(folds) > 1
                else rows
            )
            prepared = run_together(
                spark, [partial(prepare_fold, candidates, fold) for fold in folds]
            )
        return dict(zip(folds, prepared, strict=True))

    def grow(self, training_set: TrainingSet) -> PipelineModel:
        """Return a fitted pipeline of the binning stage and an MLlib GBT model.

        Reuses any trees already trained by :func:`grow_boosted_trees`.
        """
        if self not in training_set.grown:
            grow_boosted_trees(
                training_set.rows, {ALL_ROWS: training_set}, {ALL_ROWS: [self]}
            )
        spark = training_set.rows.sparkSession
        input_copies = training_set.bins.copies

        def to_mllib_split(
            input_index: int, split_bin: int, null_left: bool
        ) -> tuple[int, float]:
            return (
                input_copies.index((input_copies[input_index][0], null_left)),
                split_bin - 0.5,
            )

        # MLlib applies stepSize to the squared-error gradient, which is twice the residual.
        params = {
            "maxDepth": self.depth,
            "maxBins": BINS + 1,
            "stepSize": self.rate / 2,
        }
        state = training_set.grown[self]
        model = mllib.build_gbt_model(
            spark,
            state.trees,
            state.weights,
            to_mllib_split,
            len(input_copies),
            **params,
        )
        return PipelineModel([training_set.bins, model])

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return self.grow(self.prepare(dataset))


def grow_boosted_trees(
    rows: DataFrame,
    training_sets: Mapping[Fold, TrainingSet],
    estimators: Mapping[Fold, Iterable[BoostedTrees]],
) -> None:
    """Train each fold's estimators on ``rows`` and store the trees in ``training_sets`` in place."""
    ensure_checkpoint_dir(rows.sparkSession)
    train = rows.dropna(subset="target")
    bin_edges = {}
    states = []
    for fold, (bins, _, n_rows, max_abs_target, sample, _) in training_sets.items():
        bin_edges[fold], stats = bins.coding, (n_rows, max_abs_target, sample)
        fold_estimators = estimators[fold]
        states.append(
            {
                est: BoostingState(est.trees, est.depth, est.rate, *stats)
                for est in fold_estimators
            }
        )
    model_ids = [range(len(s)) for s in states]
    total_rows = sum(t.n_rows for t in training_sets.values())
    blocks = build_training_blocks(
        train, bin_edges, model_ids, total_rows, BoostedTrees.min_task_rows
    )
    grow(blocks, [list(fold_states.values()) for fold_states in states])
    for training_set, fold_states in zip(training_sets.values(), states, strict=True):
        training_set.grown.update(fold_states)


class Forest(FoldEstimator):
    """Random forest that averages trees fitted on bootstrap samples, trying all inputs per split.

    Nulls are imputed with the training mean. Small folds are trained directly by MLlib. Large folds
    share passes over the data, using MLlib's thresholds and samples. In those folds, ties between
    splits go to the first candidate.
    """

    # Each stage grows one level of every tree, so even a small task has substantial work.
    min_task_rows = 8_000

    # Folds with at most this many rows are fitted separately, since sharing passes saves no time.
    max_separate_rows = 100_000

    def __init__(
        self, trees: int = 100, depth: int = 3, inputs: Sequence[str] = MODEL_INPUTS
    ):
        super().__init__()
        self.trees = trees
        self.depth = depth
        self.inputs = tuple(inputs)

    def fit_folds(
        self, rows: DataFrame, folds: Sequence[Fold], known: FoldProfiles | None = None
    ) -> dict[Fold, Model]:
        spark, rows = rows.sparkSession, rows.filter(ALL_ROWS.train)
        stats = profiles(rows, folds, ["target", *self.inputs], known)
        if not all(stats.values()):
            raise ValueError(_NO_ROWS_MESSAGE)
        small_folds = [
            fold
            for fold in stats
            if stats[fold]["target"].count <= self.max_separate_rows
        ]
        jobs = [
            partial(self._fit_alone, rows.filter(fold.train), stats.pop(fold))
            for fold in small_folds
        ]
        models = dict(zip(small_folds, run_together(spark, jobs), strict=True))
        return models | (self._fit_together(rows, stats) if stats else {})

    def _fit_alone(
        self, train: DataFrame, stats: dict[str, ColumnProfile]
    ) -> PipelineModel:
        regressor = mllib.RandomForestRegressor(
            labelCol="target",
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy="all",
            seed=SEED,
        )
        means = {name: _round_mean(profile.mean) for name, profile in stats.items()}
        # Centre the target: with very few rows, a tree may get an empty sample and predict 0.
        target_mean = means.pop("target")
        assembler = InputVectorAssembler(fills=list(means.items()))
        centred = assembler.transform(
            train.withColumn("target", F.col("target") - target_mean)
        )
        rows = repartition_deterministically(
            centred, self._part_count(stats["target"].count)
        )
        ensure_checkpoint_dir(rows.sparkSession)
        forest = regressor.fit(rows.select("features", "target").checkpoint())
        return PipelineModel([assembler, forest, PredictionOffset(amount=target_mean)])

    def _fit_together(
        self, rows: DataFrame, stats: Mapping[Fold, dict[str, ColumnProfile]]
    ) -> dict[Fold, Model]:
        spark, folds = rows.sparkSession, list(stats)
        target_profiles = {fold: stats[fold].pop("target") for fold in folds}
        fills = {
            fold: [(n, _round_mean(p.mean)) for n, p in stats[fold].items()]
            for fold in folds
        }
        bin_edges = self._cuts(
            rows, fills, {fold: p.count for fold, p in target_profiles.items()}
        )
        state_args = [
            (p.count, max(abs(p.low), abs(p.high))) for p in target_profiles.values()
        ]
        states = [
            [BoostingState(1, self.depth, 1, *args) for _ in range(self.trees)]
            for args in state_args
        ]
        n_partitions = [self._part_count(p.count) for p in target_profiles.values()]
        with temporary_tables(spark) as materialise_temp:
            grow(
                build_bootstrap_blocks(
                    rows, bin_edges, n_partitions, self.trees, SEED, materialise_temp
                ),
                states,
            )
        return {
            fold: self._model(
                spark,
                fills[fold],
                bin_edges[fold],
                fold_states,
                _round_mean(target_profiles[fold].mean),
            )
            for fold, fold_states in zip(folds, states, strict=True)
        }

    def _part_count(self, n_rows: int) -> int:
        min_partitions = min(math.ceil(n_rows / self.min_task_rows), _SMALL_PARTITIONS)
        return max(min_partitions, math.ceil(n_rows / MAX_TASK_ROWS))

    def _cuts(
        self,
        rows: DataFrame,
        fills: Mapping[Fold, list],
        row_counts: Mapping[Fold, int],
    ) -> dict[Fold, BinEdges]:
        """Compute each input's split thresholds per fold.

        Samples the row keys first, then fetches the sampled rows in one pass.
        """
        spark = rows.sparkSession
        hashed = rows.withColumn("_mark", F.xxhash64("id", "gameweek"))

        def sample_keys(fold: Fold) -> pa.Table:
            keys = hashed.filter(fold.train).select("id", "gameweek", "_mark")
            hashes = repartition_deterministically(
                keys, self._part_count(row_counts[fold])
            ).select("_mark")
            return mllib.sample_rows_for_splits(
                hashes, SAMPLE_ROWS / row_counts[fold], SEED
            ).toArrow()

        def compute_edges(source: DataFrame, fold: Fold) -> BinEdges:
            values = F.array(*(F.expr(fill_null_sql(*fill)) for fill in fills[fold]))
            sample = source.filter(fold.train).select("_mark", values.alias("values"))
            if fold in key_samples:
                fold_keys = F.broadcast(spark.createDataFrame(key_samples[fold]))
                sample = sample.groupBy("_mark").agg(F.min("values").alias("values"))
                sample = sample.join(fold_keys, "_mark")
            flat = (
                sample.select("values").toArrow()["values"].combine_chunks().flatten()
            )
            columns = zip(
                fills[fold],
                flat.to_numpy().reshape(-1, len(fills[fold])).T,
                strict=True,
            )
            return {
                name: (midpoint_cuts(col, row_counts[fold]), fill)
                for (name, fill), col in columns
            }

        large_folds = [
            fold for fold, n_rows in row_counts.items() if n_rows > SAMPLE_ROWS
        ]
        key_samples = dict(
            zip(
                large_folds,
                run_together(
                    spark, [partial(sample_keys, fold) for fold in large_folds]
                ),
            )
        )
        with temporary_tables(spark) as materialise_temp:
            sources = dict.fromkeys(row_counts, hashed)
            if key_samples:
                sampled_keys = F.broadcast(
                    spark.createDataFrame(pa.concat_tables(key_samples.values()))
                )
                sources |= dict.fromkeys(
                    key_samples,
                    materialise_temp(hashed.join(sampled_keys, "_mark", "left_semi")),
                )
            bin_edges = run_together(
                spark,
                [partial(compute_edges, sources[fold], fold) for fold in row_counts],
            )
        return dict(zip(row_counts, bin_edges, strict=True))

    def _model(
        self,
        spark: SparkSession,
        fills: list,
        bin_edges: BinEdges,
        states: list[BoostingState],
        target_mean: float,
    ) -> PipelineModel:
        def to_mllib_split(
            input_index: int, split_bin: int, _null_left: bool
        ) -> tuple[int, float]:
            thresholds, _ = bin_edges[fills[input_index][0]]
            return input_index, float(thresholds[split_bin - 1])

        trees = [
            tree._replace(
                values={
                    node: value - target_mean for node, value in tree.values.items()
                }
            )
            for (tree,) in (state.trees for state in states)
        ]
        params = {"maxDepth": self.depth, "featureSubsetStrategy": "all", "seed": SEED}
        forest = mllib.build_forest_model(
            spark, trees, to_mllib_split, len(fills), **params
        )
        return PipelineModel(
            [
                InputVectorAssembler(fills=fills),
                forest,
                PredictionOffset(amount=target_mean),
            ]
        )


def _round_mean(mean: float) -> float:
    """Round to 10 significant digits, since a mean's trailing digits vary with partitioning."""
    return float(f"{mean:.10g}")


class PredictionOffset(StoredModel):
    """Adds a fixed ``amount`` to the prediction."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "prediction", F.col("prediction") + self.learned["amount"]
        )


def truncate_boosted_model(
    spark: SparkSession, model: PipelineModel, n_trees: int
) -> PipelineModel:
    """Return a boosted model truncated to its first ``n_trees`` trees."""
    bins, gbt_model = model.stages
    return PipelineModel([bins, gbt_model.first(spark, n_trees)])


def error_curve(model: PipelineModel, rows: DataFrame) -> list[float | None]:
    """Return a boosted model's RMSE on ``rows`` after each boosting iteration."""
    trees, n_rows = coded_trees(model), rows.count()
    if n_rows == 0:
        return [None] * len(trees)
    errors = model.stages[0].totals(rows, partial(squared_errors, trees), "target")
    return [math.sqrt(error / n_rows) for error in errors]

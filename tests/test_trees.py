"""Check the learning rate, null handling and reproducibility of the tree models."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from formcast.ml.folds import backtest_fold
from formcast.ml.training import fit_models, walk_forward
from formcast.ml.trees import BoostedTrees, Forest, error_curve
from tests.comparing import assert_same_table, collect_sorted_rows

FOLD = backtest_fold(20)


@pytest.fixture(scope="module")
def grid(spark):
    """Return rows whose target is 8 higher where ``a`` is null and 2 higher where ``b`` is 1."""
    df = spark.range(40).selectExpr(
        "id", "1 gameweek", "if(id < 20, -5, NULL) a", "id % 2 b"
    )
    return df.selectExpr("*", "double(if(a IS NULL, 8, 0) + 2 * b) AS target")


def validate_nodes_and_predict(nodes, train):
    """Validate each tree node against the training rows that reach it and return predictions."""

    def score_split(residuals, *masks):
        return sum(
            residuals[mask].sum() ** 2 / mask.sum() for mask in masks if mask.any()
        )

    predictions = np.zeros(len(train))
    for tree_id, tree_nodes in nodes.sort_values("node").groupby("tree"):
        residuals, node_masks = train.target.to_numpy() - predictions, {
            1: np.ones(len(train), bool)
        }
        for node in tree_nodes.itertuples():
            in_node = node_masks.pop(node.node)
            assert node.entries == in_node.sum() > 0
            if node.feature is None:
                learning_rate = 1 if tree_id == 1 else 0.1
                assert node.value == pytest.approx(
                    learning_rate * residuals[in_node].mean(), abs=1e-9, rel=0
                )
                predictions[in_node] += node.value
                continue
            values = train[node.feature].to_numpy(float)
            left = np.where(
                np.isnan(values), node.null_left, values <= node.threshold + 1e-9
            )
            split, nulls_flipped = (
                (in_node & s, in_node & ~s) for s in (left, left ^ np.isnan(values))
            )
            assert (
                score_split(residuals, *nulls_flipped)
                <= score_split(residuals, *split) + 1e-9
            )
            node_masks[2 * node.node], node_masks[2 * node.node + 1] = split
        assert not node_masks
    return predictions


def test_truncated_ensemble_matches_separate_fit(features):
    short = BoostedTrees(trees=3, depth=2)
    long = BoostedTrees(trees=6, depth=2)
    joint_df = walk_forward(features, {"short": short, "long": long}, [FOLD])
    separate_df = walk_forward(features, {"short": short}, [FOLD])
    assert_same_table(joint_df.filter("model = 'short'"), separate_df)
    assert collect_sorted_rows(
        joint_df.filter("model = 'long'"), "prediction"
    ) != collect_sorted_rows(separate_df, "prediction")


def test_fits_are_independent_of_partitioning_and_test_targets(features):
    models = {"boosted": BoostedTrees(trees=3, depth=2), "forest": Forest(trees=5)}
    target = F.expr(f"if(gameweek < {FOLD.gameweek}, target, 9 * target)")
    altered_df = features.withColumn("target", target).repartition(7)
    first_run, second_run = (
        walk_forward(df, models, [FOLD]) for df in (features, altered_df)
    )
    assert_same_table(first_run.drop("target"), second_run.drop("target"))


def test_large_fits_are_independent_of_parallelism_and_other_folds(spark, monkeypatch):
    df = spark.range(66_000).selectExpr(
        "id", "id % 21 gameweek", "sin(id) a", "cos(3 * id) b"
    )
    df = df.selectExpr(
        "*", "round(4 * a * b + tan(id) % 3) AS target", "90 AS target_minutes"
    )
    assert df.filter(FOLD.train).count() > BoostedTrees.min_task_rows
    models = {
        "boosted": BoostedTrees(3, 2, inputs="ab"),
        "forest": Forest(4, inputs="ab"),
    }
    runs = []
    for cores, folds in ((1, [FOLD]), (6, [backtest_fold(19), FOLD])):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        scored_df = walk_forward(df.repartition(cores), models, folds)
        runs.append(scored_df.filter(F.col("fold") == FOLD.gameweek))
    assert_same_table(*runs)


def test_forest_has_expected_size_and_predicts_within_target_range(features):
    (fit,) = fit_models(features, {"rf": Forest()}, [FOLD])
    forest = fit.model.stages[1]
    assert forest.getNumTrees == 100 and forest.totalNumNodes <= 100 * 15
    low, high = (
        features.filter(FOLD.train).agg(F.min("target"), F.max("target")).first()
    )
    assert (
        fit.model.transform(features)
        .filter(~F.col("prediction").between(low, high))
        .isEmpty()
    )

"""Tests that forests trained in passes shared across folds match per-fold MLlib forests."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from formcast.ml.folds import backtest_folds
from formcast.ml.histograms import CODES, RowBlock, HistogramRequest, Tree, summarise
from formcast.ml.mllib import compute_bootstrap_counts
from formcast.ml.trees import SEED, Forest
from tests.test_tree_passes import assert_same_predictions


def test_forest_matches_mllib_for_every_fold(spark, monkeypatch):
    monkeypatch.setattr(Forest, "max_separate_rows", 0)
    feature_exprs = "if(id % 7 = 0, NULL, sin(id)) a", "cos(3 * id) b", "id % 5 c"
    df = spark.range(21_000).selectExpr(
        "id", "id % 21 gameweek", "90 target_minutes", *feature_exprs
    )
    df = df.selectExpr("*", "4 * nvl(a, 0.6) * b + b + c / 4 + sin(9 * id) AS target")
    regressor = RandomForestRegressor(
        labelCol="target", predictionCol="expected", seed=SEED
    )
    regressor.setParams(numTrees=5, maxDepth=3, featureSubsetStrategy="all")
    for fold, model in (
        Forest(5, inputs="abc").fit_folds(df, backtest_folds([4, 20])).items()
    ):
        train_df = df.filter(fold.train)
        train_df = train_df.repartition(
            math.ceil(train_df.count() / Forest.min_task_rows), "id", "gameweek"
        )
        prepared_df = model.stages[0].transform(
            train_df.sortWithinPartitions("id", "gameweek")
        )
        assert_same_predictions(
            regressor.fit(prepared_df).transform(model.transform(df))
        )


@pytest.mark.parametrize("trees", [2, 5, 100])
def test_bootstrap_counts_for_all_trees_are_packed_per_row(spark, trees):
    rows = compute_bootstrap_counts(spark.range(0, 60_000, 1, 3), trees, SEED).collect()
    bootstrap_counts = np.array([np.frombuffer(row.draws, ">i4") for row in rows])
    assert bootstrap_counts.shape == (60_000, trees)
    assert [bootstrap_counts.mean(), bootstrap_counts.var()] == pytest.approx(
        [1, 1], abs=0.02
    )


@pytest.mark.parametrize(("step", "sweeps"), [(1, 1), (0.1, 2)])
def test_integer_targets_are_counted_and_summed_in_one_pass(monkeypatch, step, sweeps):
    rng = np.random.default_rng(1)
    unit = 2.0**-32
    bincount = np.bincount
    calls = []
    bin_codes = rng.integers(0, CODES, (2, 9000), np.uint8)
    target = rng.integers(-9, 20, 9000) * float(step)
    bootstrap_counts = rng.poisson(1, (1, 9000)).astype(np.uint8)
    request = HistogramRequest([], Tree({1: (0, 20, True)}, {}, {}), [2], unit, True)
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or bincount(*args)
    )
    (histograms,) = summarise(
        {0: {0: request}}, [[RowBlock(0, bin_codes, {0: target}, bootstrap_counts)]]
    )
    node_counts = bootstrap_counts[0] * (bin_codes[0] <= 20)
    weights = node_counts, node_counts * np.rint(target / unit)
    expected = [
        [[bincount(feature_codes, weight, CODES) for feature_codes in bin_codes]]
        for weight in weights
    ]
    np.testing.assert_array_equal(histograms[0, 0], expected)
    assert len(calls) == sweeps

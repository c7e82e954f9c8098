"""Check that trees trained with shared data passes match those trained individually by MLlib."""

import numpy as np
import pytest
from pyspark.ml import regression
from pyspark.sql import functions as F

from formcast.ml import histograms
from formcast.ml.folds import backtest_folds
from formcast.ml.growth import BoostingState
from formcast.ml.histograms import CODES, RowBlock, HistogramRequest, Tree, summarise
from formcast.ml.training import fit_models
from formcast.ml.trees import BoostedTrees
from formcast.sources.scratch import materialise


@pytest.fixture(scope="module")
def rows(spark):
    inputs = "if(id % 7 = 0, NULL, sin(id)) a", "cos(3 * id) b", "id % 5 c"
    df = spark.range(21_000).selectExpr(
        "id", "id % 21 gameweek", "90 target_minutes", *inputs
    )
    return materialise(
        df.selectExpr("*", "4 * nvl(a, 0.6) * b + b + c / 4 + sin(9 * id) target")
    )


def assert_same_predictions(scored_df):
    pdf = scored_df.select("prediction", "expected").toArrow().to_pandas()
    np.testing.assert_allclose(pdf.prediction, pdf.expected, atol=1e-7, rtol=0)


def test_boosted_trees_match_mllib(rows):
    fit = fit_models(
        rows, {"trees": BoostedTrees(10, 2, inputs="abc")}, backtest_folds([9, 20])
    )[1]
    bins, _ = fit.model.stages
    regressor = regression.GBTRegressor(
        labelCol="target", predictionCol="expected", maxBins=33
    )
    regressor.setParams(maxIter=10, maxDepth=2, stepSize=0.05)
    mllib_model = regressor.fit(bins.transform(rows.where(fit.fold.train)))
    assert_same_predictions(mllib_model.transform(fit.model.transform(rows)))


def test_boosting_shares_spark_jobs_across_folds(spark, rows):
    sc = spark.sparkContext
    folds = backtest_folds([2, 3, 4, 5])
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        fit_models(rows, {"trees": BoostedTrees(12, 2, inputs="abc")}, folds)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 24 <= len(sc.statusTracker().getJobIdsForGroup("boosting")) < 3 * 24


@pytest.mark.parametrize("depth", [2, 4])
def test_speculative_splits_reduce_passes_without_changing_trees(depth):
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 33, (5, 20_000), np.uint8)
    target = (
        np.sin(codes[0] / 5) * codes[1] / 8 + codes[2] / 9 + rng.normal(size=20_000)
    )

    def grow_trees(sample):
        state = BoostingState(40, depth, 0.1, len(target), np.abs(target).max(), sample)
        passes = 0
        while len(state.trees) < state.length:
            (totals,) = summarise(
                {0: {0: state.request()}}, [[RowBlock(0, codes, {0: target})]]
            )
            state.extend(totals[0, 0])
            passes += 1
        return state.trees, passes

    baseline, large_sample, tiny_sample = map(
        grow_trees, (None, codes[:, :2000], codes[:, :3])
    )
    assert baseline[0] == large_sample[0] == tiny_sample[0]
    assert (
        baseline[1] == 40 * depth
        and large_sample[1] <= baseline[1] - 30
        and large_sample[1] < tiny_sample[1]
    )


def test_input_scans_do_not_increase_with_fold_count(spark, rows):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(values):
        rows_read.add(len(values))
        return values

    instrumented_df = rows.withColumn("b", F.arrow_udf(count_reads, "double")("b"))
    estimator = BoostedTrees(1, 1, inputs="abc")
    folds = backtest_folds([8, 15, 19, 20])
    fits = fit_models(instrumented_df, {"trees": estimator}, folds)
    assert rows_read.value <= 4 * rows.count()
    for fit in fits:
        expected = estimator.prepare(rows.where(fit.fold.train))
        assert fit.model.stages[0].learned == expected.bins.learned


def test_deep_tree_is_applied_to_residuals_only_once(rows, monkeypatch):
    extend = BoostingState.extend
    unapplied_counts = []

    def extend_spy(state, totals):
        unapplied_counts.append(len(state.unapplied))
        extend(state, totals)

    monkeypatch.setattr(BoostingState, "extend", extend_spy)
    model = BoostedTrees(3, 6, inputs="abc").fit(rows)
    assert model.stages[1].getNumTrees == 3 and set(unapplied_counts) == {0}


@pytest.mark.parametrize(("n_rows", "sweeps"), [(900, 3), (60_000, 2)])
def test_residuals_are_counted_and_summed_exactly_in_one_pass(
    monkeypatch, n_rows, sweeps
):
    rng = np.random.default_rng(5)
    unit = 2.0**-32
    calls = []
    codes = rng.integers(0, CODES, (3, n_rows), np.uint8)
    target = rng.uniform(-9, 30, n_rows)
    cell_sums = histograms._cell_sums
    request = HistogramRequest([], Tree({1: (0, 20, True)}, {}, {}), [2, 3], unit, True)
    monkeypatch.setattr(
        histograms, "_cell_sums", lambda *a: calls.append(1) or cell_sums(*a)
    )
    (actual,) = summarise({0: {0: request}}, [[RowBlock(0, codes, {0: target})]])
    child_masks = codes[0] <= 20, codes[0] > 20
    expected = [
        [
            [np.bincount(feature, mask * weight, CODES) for feature in codes]
            for mask in child_masks
        ]
        for weight in (1.0, np.rint(target / unit))
    ]
    np.testing.assert_array_equal(actual[0, 0], expected)
    assert len(calls) == sweeps

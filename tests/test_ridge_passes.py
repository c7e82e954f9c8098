"""Check that optimisations for large linear models reduce work without changing the fit."""

import tracemalloc
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest

from formcast.ml import batches, ridge, terms
from formcast.ml.batches import DesignSpec
from formcast.ml.folds import backtest_folds
from formcast.ml.ridge import Ridge
from formcast.ml.training import fit_models


@pytest.mark.parametrize(
    ("penalties", "precisions"),
    [((0.1, 1, 10), ["float32"]), ((1, 1 + 1e-7), ["float32", "float64"])],
)
def test_only_close_penalties_need_float64_leverages(
    spark, monkeypatch, penalties, precisions
):
    df = spark.range(3000).selectExpr(
        "if(id % 7 = 0, NULL, sin(id)) a", "cos(3 * id) b", "id"
    )
    df = df.selectExpr("*", "4 * nvl(a, 0.6) * b + b + sin(9 * id) AS target")
    estimator = Ridge(products=True, inputs="ab", penalties=penalties)
    expected = estimator.fit(df)
    summarise = terms.summarise
    used_dtypes = []

    def summarise_spy(input_df, fold_tasks):
        used_dtypes.extend(
            summary_fn.args[1].dtype.name for _, summary_fn in fold_tasks.values()
        )
        return summarise(input_df, fold_tasks)

    monkeypatch.setattr(terms, "summarise", summarise_spy)
    monkeypatch.setattr(ridge, "_WIDE_TERMS", 5)
    monkeypatch.setattr(ridge, "_MANY_ROWS", 3000)
    model = estimator.fit(df)
    assert used_dtypes == precisions and model.penalty == expected.penalty
    assert model.left_out_errors == pytest.approx(expected.left_out_errors, rel=1e-8)
    np.testing.assert_allclose(
        model.learned["weights"], expected.learned["weights"], atol=1e-12
    )


def test_folds_with_different_imputed_values_aggregate_shared_rows_once(monkeypatch):
    rng = np.random.default_rng(3)
    n_rows = 30_000
    moments = batches.moments
    row_counts = []
    gameweeks = rng.integers(0, 4, n_rows)
    null_rates = {"a": 0.4, "b": 0.2, "c": 0.004}
    columns = {
        name: pa.array(rng.normal(50, 3, n_rows), mask=rng.random(n_rows) < null_rate)
        for name, null_rate in null_rates.items()
    }
    columns |= {"kind": rng.integers(0, 3, n_rows), "target": rng.normal(size=n_rows)}
    batch = pa.record_batch(
        columns | {f"fold_{fold}": gameweeks <= fold for fold in range(4)}
    )
    products = list(combinations_with_replacement(range(5), 2))[1:]
    designs = [
        DesignSpec(
            [("a", fill), ("b", 49 + fill), ("c", 50.0)], [("kind", 1)], products
        )
        for fill in (-2.0, 0.0, 0.5, 51.0)
    ]

    def index_statistics(record_batches):
        records = pa.Table.from_batches(record_batches).to_pylist()
        return {
            (record["fold"], record["statistic"]): record["values"]
            for record in records
        }

    fold_tasks = [
        (design, partial(moments, design.centre(), True)) for design in designs
    ]
    expected = index_statistics(batches.summarise_partition(fold_tasks, [batch]))
    monkeypatch.setattr(
        batches, "moments", lambda *a: row_counts.append(len(a[-1])) or moments(*a)
    )
    actual = index_statistics(
        batches.partition_moments(designs, True, [batch[:7000], batch[7000:]])
    )
    assert actual.keys() == expected.keys() and n_rows < sum(row_counts) < 1.02 * n_rows
    for (fold, name), values in actual.items():
        tolerance = 0 if name in ("low", "high", "count") else 1e-9
        np.testing.assert_allclose(values, expected[fold, name], rtol=tolerance)


def test_moments_are_computed_without_copying_terms():
    values = np.random.default_rng(4).normal(5, 1, (101, 2000))
    centre = values[:, 0].copy()
    inputs = values.copy()
    tracemalloc.start()
    try:
        actual = batches.moments(centre, True, inputs[:-1], inputs[-1])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    centred = values - centre[:, None]
    np.testing.assert_allclose(actual["pairs"], centred @ centred.T, atol=1e-8)
    np.testing.assert_allclose(actual["sums"], centred.sum(axis=1))
    np.testing.assert_array_equal(
        [actual["low"], actual["high"]], [values.min(1), values.max(1)]
    )
    assert peak_bytes < values.nbytes / 4


def test_ridge_models_share_two_passes_and_match_separate_fits(spark, monkeypatch):
    numeric = "if(id % 7 = 0, NULL, sin(id)) a", "cos(3 * id) b", "id % 11 c"
    categorical = "id % 3 team_code", "id % 4 target_team", "id % 2 element_type"
    df = spark.range(0, 900, 1, 2).selectExpr(
        "id", "id % 5 gameweek", *numeric, *categorical
    )
    df = df.selectExpr(
        "*", "90 target_minutes", "nvl(a, 0.6) * b + b + sin(9 * id) target"
    )
    models = {
        "selected": Ridge(products=True, keep=4, inputs="abc"),
        "linear": Ridge(one_hot=True, inputs="abc"),
        "products": Ridge(products=True, inputs="abc"),
    }
    add_up, passes = terms.add_up, []
    monkeypatch.setattr(
        terms, "add_up", lambda *args: passes.append(1) or add_up(*args)
    )
    folds = backtest_folds([2, 4])
    fits = fit_models(df, models, folds)
    assert len(passes) == 2 and len(fits) == 6
    separate_fits = {
        name: estimator.fit_folds(df, folds) for name, estimator in models.items()
    }
    for name, _, fold, model in fits:
        expected = separate_fits[name][fold]
        assert model.penalty == expected.penalty
        assert model.left_out_errors == pytest.approx(
            expected.left_out_errors, rel=1e-10
        )
        assert model.coefficients == pytest.approx(expected.coefficients, abs=1e-10)

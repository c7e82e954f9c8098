"""Check that boosted model reports match its scores without building per-row feature vectors."""

import numpy as np
import pytest

from formcast.ml.bins import BinnedInputs
from formcast.ml.trees import BoostedTrees, error_curve


@pytest.fixture(scope="module")
def rows(spark):
    edge_cases = (
        "CASE id % 11 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN 1e40 END"
    )
    inputs = f"if(id % 11 < 3, {edge_cases}, sin(id)) a", "nullif(id % 5, 2) b"
    df = spark.range(2000).selectExpr("id", "1 gameweek", *inputs)
    return df.selectExpr("*", "id % 11 % 4 + if(b IS NULL, 5, sin(id)) AS target")


@pytest.fixture(scope="module")
def model(rows):
    return BoostedTrees(trees=4, depth=3, inputs="ab").fit(rows.filter("id < 900"))


def test_error_curve_matches_mllib(rows, model, monkeypatch):
    bins, gbt_model = model.stages
    expected = np.sqrt(gbt_model.evaluateEachIteration(bins.transform(rows), "squared"))
    monkeypatch.setattr(BinnedInputs, "with_bins", None)
    assert error_curve(model, rows) == pytest.approx(list(expected), rel=1e-12)

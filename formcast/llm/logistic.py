"""Logistic regression on sparse features, fitted by MLlib and applied as a column expression."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formcast.llm.convergence import check_converged
from formcast.sources.scratch import cached

_FEATURES_PER_TASK = 1_000_000

# MLlib applies its own stopping criteria to scaled features, so give it a tighter tolerance.
_STOP_MARGIN = 0.1


class LinearModel(NamedTuple):
    """A linear model with one weight per feature index and an intercept."""

    weights: np.ndarray
    intercept: float

    def margin(self, features: Column, value: Column) -> Column:
        """Return the log odds of a row that has ``value`` at each index in ``features``."""
        # The optimiser folds this string literal into a constant array, which is far cheaper to
        # serialise and plan than one expression per weight.
        weights_csv = F.lit(
            ",".join(f"{weight:.9g}" for weight in self.weights.tolist())
        )
        weights = F.split(weights_csv, ",").cast("array<double>")
        return F.aggregate(
            features,
            F.lit(0.0),
            lambda acc, index: acc + weights[index],
            lambda acc: self.intercept + value * acc,
        )

    def probability(self, features: Column, value: Column) -> Column:
        """Return the predicted probability of label 1."""
        return 0.5 + 0.5 * F.tanh(0.5 * self.margin(features, value))


def _to_sparse_rows(examples: DataFrame, width: int) -> DataFrame:
    """Encode examples as distinct ``indices`` and ``values``, with the intercept at ``width``."""
    indices = F.expr(f"sort_array(array_append(features, {width}))")
    ends = F.expr(
        "filter(sequence(1, size(numbers)), n -> NOT get(numbers, n) <=> numbers[n - 1])"
    )
    value_sql = (
        f"if(numbers[n - 1] = {width}, 1D, value * (n - nvl(get(ends, run - 1), 0)))"
    )
    runs = examples.withColumn("numbers", indices).withColumn("ends", ends)
    return runs.selectExpr(
        "transform(ends, n -> numbers[n - 1]) AS indices",
        f"transform(ends, (n, run) -> {value_sql}) AS values",
        "double(label) AS label",
        "double(weight) AS weight",
    )


def _expand_soft_labels(rows: DataFrame, size: int) -> DataFrame:
    """Split soft labels into weighted positive and negative rows, as MLlib needs binary labels."""
    sparse = F.expr(
        f"struct(struct(0 AS type, {size} AS size, indices, values) AS vector)"
    )
    # A JSON round trip is the only way to build a sparse vector without a Python worker.
    vector = F.from_json(F.to_json(sparse), StructType().add("vector", VectorUDT()))[
        "vector"
    ]
    stack_sql = (
        "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
    )
    return (
        rows.withColumn("features", vector)
        .selectExpr("features", stack_sql)
        .filter("weight > 0")
    )


def _max_abs_gradient(examples: DataFrame, model: LinearModel, penalty: float) -> float:
    """Return the largest absolute partial derivative of the regularised loss at ``model``."""
    error = model.probability(F.col("features"), F.col("value")) - F.col("label")
    scored = examples.select(
        "features", "value", (F.col("weight") * error).alias("slope")
    )
    exploded = scored.withColumn("number", F.explode(F.array_append("features", -1)))
    sums = exploded.groupBy("number").agg(
        F.expr("sum(slope * if(number = -1, 1, value))")
    )
    gradient = penalty * np.append(model.weights, model.intercept)
    for index, derivative in sums.collect():
        gradient[index] += derivative
    return np.abs(gradient).max()


def fit_logistic(
    examples: DataFrame,
    width: int,
    penalty: float,
    passes: int = 200,
    tolerance: float = 0.01,
) -> LinearModel:
    """Fit a model minimising log loss plus ``penalty / 2`` times its squared weights and intercept.

    Each example has ``features``, an array of indices below ``width``; a ``value`` shared by those
    features; a hard or soft ``label`` in [0, 1]; and a ``weight``. Warns if any gradient component
    still exceeds ``tolerance`` in magnitude after at most ``passes`` iterations. Empty input yields
    a model that always predicts 0.5.
    """
    with cached(examples):
        n_features, total = examples.agg(
            F.sum(F.size("features") + 1), F.sum("weight")
        ).first()
        if not total:
            return LinearModel(np.zeros(width), 0.0)
        # MLlib assigns zero weight to constant features, including our intercept. An all-zero dummy
        # row gives them non-zero variance and only adds a constant to the loss.
        dummy_row = examples.sparkSession.range(1, numPartitions=1)
        dummy_row = dummy_row.select(
            F.array(), F.array(), F.lit(0.5), F.lit(float(total))
        )
        rows = _expand_soft_labels(
            _to_sparse_rows(examples, width).union(dummy_row), width + 1
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=penalty / (2 * total),
            tol=_STOP_MARGIN * tolerance / (2 * total),
            maxIter=passes,
            fitIntercept=False,
            standardization=False,
        )
        fitted = regression.fit(
            rows.repartition(math.ceil(n_features / _FEATURES_PER_TASK))
        )
        coefficients = fitted.coefficients.toArray()
        model = LinearModel(coefficients[:-1], float(coefficients[-1]))
        max_gradient = _max_abs_gradient(examples, model, penalty)
    check_converged("The steepest slope of the log loss", max_gradient, tolerance)
    return model

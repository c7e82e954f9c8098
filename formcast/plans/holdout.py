"""Evaluate deep boosted trees and ridge regression on a single held-out gameweek."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.ml.folds import Fold, holdout_fold, filter_usable_folds
from formcast.ml.importances import importances, top_features
from formcast.ml.metrics import fold_scores
from formcast.ml.registry import ModelRegistry
from formcast.ml.ridge import Ridge
from formcast.ml.training import fit_models, predictions
from formcast.ml.trees import BoostedTrees
from formcast.operators.ranking import top_per_group
from formcast.session import run_together
from formcast.sources.store import Store


@dataclass(frozen=True)
class HoldoutReport:
    """Holdout results, with one field per table written under ``holdout`` in the store."""

    predictions: DataFrame
    scores: DataFrame
    top_features: DataFrame
    top_scorers: DataFrame


def holdout_models() -> ModelRegistry:
    """Return a registry with a high-capacity boosted tree model and a ridge regression model."""
    return ModelRegistry(
        {"trees": BoostedTrees(trees=32, depth=8, rate=0.2), "ridge": Ridge()}
    )


def report_holdout(
    store: Store,
    features: DataFrame,
    models: Mapping[str, Estimator],
    fold: Fold | None = None,
    top_n: int = 10,
) -> HoldoutReport:
    """Publish each model's error, most important features and predictions for the top scorers."""
    fitted_models = fit_models(
        features, models, filter_usable_folds(features, [fold or holdout_fold()])
    )

    def publish(name: str, df: DataFrame) -> DataFrame:
        return store.write_table(f"holdout/{name}", df)

    scored = publish(
        "predictions", predictions(features, fitted_models, keep=["web_name"])
    )
    top_scorers = top_per_group(
        scored.dropna(subset="target"), "model", [F.desc("target"), "id"], top_n
    )
    derived_tables = {
        "scores": fold_scores(scored),
        "top_features": top_features(
            importances(store.spark, fitted_models), top_n, absolute=True
        ),
        "top_scorers": top_scorers,
    }
    published_tables = run_together(
        store.spark, [partial(publish, *table) for table in derived_tables.items()]
    )
    return HoldoutReport(
        scored, **dict(zip(derived_tables, published_tables, strict=True))
    )

"""Model inspection queries: priors, tuning, coefficients, tree splits and learning curves."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.ml import trees
from formcast.ml.folds import (
    LAST_BACKTEST_WEEK,
    backtest_fold,
    backtest_folds,
    labelled_condition,
    filter_usable_folds,
)
from formcast.ml.importances import importances, top_features
from formcast.ml.nodes import NODES, node_table
from formcast.ml.registry import BOOSTED_MODELS, player_models, standard_models
from formcast.ml.shrinkage import PRIOR_KEYS, compute_prior_means
from formcast.ml.training import Fit, fit_models
from formcast.operators.documents import SCORING_FIELDS, gameweek_entries
from formcast.operators.unions import union_all
from formcast.queries.inputs import (
    load_latest_documents,
    materialise_feature_rows,
    materialise_rate_rows,
)
from formcast.session import run_together
from formcast.sources.store import Store
from formcast.sources.tables import create_local_dataframe, read_table


def _fit_last_fold(
    features: DataFrame, names: Sequence[str], min_train: int = 1
) -> list[Fit]:
    folds = filter_usable_folds(
        features, [backtest_fold(LAST_BACKTEST_WEEK)], min_train, min_test=0
    )
    registry = {**standard_models(), **player_models()}
    return fit_models(features, {name: registry[name] for name in names}, folds)


def group_prior_means(spark: SparkSession, tables: str) -> DataFrame:
    """Return the shrinkage priors: each fold's mean target overall, by club and by position."""
    documents = load_latest_documents(spark, tables, SCORING_FIELDS)
    entries = gameweek_entries(documents, read_table(spark, tables, "players"))
    return compute_prior_means(entries, backtest_folds())


def shrinkage_weight_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the training error per candidate prior weight for the last fold's shrinkage models."""
    model_names = [f"bayes_{prior}_prior" for prior in PRIOR_KEYS]
    trials = [
        (fit.estimator.prior, step, weight, error, weight == fit.model.weight)
        for fit in _fit_last_fold(
            materialise_rate_rows(spark, tables, labelled_condition()), model_names
        )
        for step, (weight, error) in enumerate(fit.model.training_errors.items())
    ]
    schema = "prior string, step int, k double, sse double, chosen boolean"
    return create_local_dataframe(spark, trials, schema)


def ridge_penalty_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the leave-one-out error per candidate penalty for the last fold's linear model."""
    trials = [
        (penalty, error, penalty == fit.model.penalty)
        for fit in _fit_last_fold(
            materialise_feature_rows(spark, tables, labelled_condition()),
            ["linear"],
            min_train=2,
        )
        for penalty, error in fit.model.left_out_errors.items()
    ]
    return create_local_dataframe(
        spark, trials, "alpha double, loo_mse double, chosen boolean"
    )


def ridge_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Export the coefficient of each scaled feature in the last fold's linear model."""
    coefficient_dfs = [
        fit.model.coefficient_table(spark).withColumn("alpha", F.lit(fit.model.penalty))
        for fit in _fit_last_fold(
            materialise_feature_rows(spark, tables), ["linear"], min_train=2
        )
    ]
    empty_df = create_local_dataframe(
        spark, [], "feature string, coefficient double, alpha double"
    )
    coefficients = union_all([empty_df, *coefficient_dfs])
    Store.scratch(spark).export("coefficients", coefficients)
    return coefficients


def player_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each player's points per match not explained by form, club and position.

    Players without a labelled match have no row, and those without one before the last fold get 0.
    """
    features = materialise_feature_rows(spark, tables, labelled_condition())
    effects = [
        fit.model.table.toDF("id", "effect").withColumn(
            "alpha", F.lit(fit.model.penalty)
        )
        for fit in _fit_last_fold(features, ["linear_players"], min_train=2)
    ]
    return union_all(
        [
            create_local_dataframe(spark, [], "id long, effect double, alpha double"),
            *effects,
        ]
    )


def tree_split_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Export the split count per feature for each of the last fold's boosted models."""
    fits = _fit_last_fold(
        materialise_feature_rows(spark, tables, labelled_condition()), BOOSTED_MODELS
    )
    counts = importances(spark, fits).selectExpr(
        "model", "feature", "bigint(importance) AS splits"
    )
    Store.scratch(spark).export("split_counts", counts)
    return counts


def boosted_tree_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Return all nodes of the last fold's boosted models, with the default direction for nulls."""
    features = materialise_feature_rows(spark, tables, labelled_condition())

    def describe_nodes(fit: Fit) -> DataFrame:
        nodes = node_table(fit.model, features.filter(fit.fold.train))
        return nodes.withColumn("model", F.lit(fit.name))

    fits = _fit_last_fold(features, BOOSTED_MODELS)
    empty_df = create_local_dataframe(spark, [], f"model string, {NODES}")
    return union_all(
        [empty_df, *run_together(spark, [partial(describe_nodes, fit) for fit in fits])]
    )


def top_model_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five features by split count or coefficient for the last fold's models."""
    fits = _fit_last_fold(
        materialise_feature_rows(spark, tables), [*BOOSTED_MODELS, "linear"]
    )
    return top_features(importances(spark, fits)).drop("fold")


def boosting_error_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return the training and test RMSE per iteration for the last fold's boosted models."""
    features = materialise_feature_rows(spark, tables, labelled_condition())

    def compute_curve(fit: Fit) -> list[tuple]:
        train_rmse = trees.error_curve(fit.model, features.filter(fit.fold.train))
        test_rmse = trees.error_curve(fit.model, features.filter(fit.fold.test))
        return [
            (fit.name, n, *errors)
            for n, errors in enumerate(zip(train_rmse, test_rmse, strict=True), 1)
        ]

    fits = _fit_last_fold(features, BOOSTED_MODELS)
    curves = run_together(spark, [partial(compute_curve, fit) for fit in fits])
    schema = "model string, trees int, train_rmse double, test_rmse double"
    return create_local_dataframe(spark, chain.from_iterable(curves), schema)

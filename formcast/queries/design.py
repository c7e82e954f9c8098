"""Queries for model inputs: folds, one-hot indicators, scaled features and selected terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.ml import categories, terms
from formcast.ml.folds import (
    LAST_BACKTEST_WEEK,
    backtest_fold,
    backtest_folds,
    compute_fold_sizes,
    filter_usable_folds,
)
from formcast.ml.inputs import InputScaler
from formcast.operators.documents import SCORING_FIELDS, gameweek_entries
from formcast.plans.features import FIXTURE_FIELDS, fixture_entries
from formcast.queries.inputs import (
    load_latest_documents,
    load_feature_sources,
    materialise_feature_rows,
)
from formcast.schemas import MODEL_INPUTS
from formcast.sources.scratch import materialise
from formcast.sources.store import Store


def backtest_split_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each backtest fold's size and the baseline error of predicting its training mean."""
    entries = gameweek_entries(load_latest_documents(spark, tables, SCORING_FIELDS))
    return compute_fold_sizes(entries, backtest_folds())


def _load_entry_categories(spark: SparkSession, tables: str) -> DataFrame:
    entries = fixture_entries(*load_feature_sources(spark, tables, FIXTURE_FIELDS))
    return entries.select("id", "gameweek", *categories.CATEGORIES.values())


def category_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the opponents, clubs and positions that are one-hot encoded for the linear model."""
    return categories.levels(_load_entry_categories(spark, tables))


def one_hot_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Save the one-hot vocabulary and return the three active indices of each entry."""
    entries = materialise(_load_entry_categories(spark, tables))
    vocabulary = Store.scratch(spark).write_table(
        "vocabulary", categories.vocabulary(entries)
    )
    return categories.encode(entries, vocabulary).drop(*categories.CATEGORIES.values())


def scaled_design_matrix(
    spark: SparkSession, tables: str, gameweek: int = LAST_BACKTEST_WEEK
) -> DataFrame:
    """Return one fold's inputs, mean-imputed and min-max scaled using training statistics."""
    fold = backtest_fold(gameweek)
    features = materialise_feature_rows(
        spark, tables, f"({fold.train}) OR ({fold.test})"
    )
    scaler = InputScaler().fit(features.filter(fold.train))
    features_with_split = features.selectExpr(
        "*", "gameweek AS week", f"if({fold.test}, 'test', 'train') AS split"
    )
    return scaler.transform(features_with_split).select(
        "id", "week", "split", "target", *MODEL_INPUTS
    )


def select_best_terms(
    spark: SparkSession,
    tables: str,
    gameweek: int = LAST_BACKTEST_WEEK,
    count: int = terms.STRONGEST_TERMS,
) -> DataFrame:
    """Select the inputs and pairwise products most predictive of one fold's training targets."""
    fold = backtest_fold(gameweek)
    train = materialise_feature_rows(spark, tables, fold.train)
    scores = terms.score_terms(train, filter_usable_folds(train, [fold], min_test=0))
    return scores.filter(F.col("rank") <= count).drop("fold")

"""Tests for models with high-cardinality categories or many terms."""

import pytest
from pyspark.sql import functions as F

from formcast.ml.folds import backtest_fold
from formcast.ml.registry import standard_models
from formcast.ml.ridge import Ridge, SparseRidgeModel
from formcast.ml.shrinkage import Shrinkage
from formcast.operators.cleaning import conform_to_schema
from formcast.schemas import FEATURES
from tests.comparing import assert_same_table, collect_sorted_rows


def test_priors_for_20000_teams_are_fitted_saved_and_applied_as_table(spark, store):
    df = spark.range(40_000).selectExpr(
        "id div 2 AS team_code",
        "double(id) AS target",
        "0D AS appearances_sum_all",
        "0D AS total_points_mean_all",
    )
    store.save_model("clubs", 1, Shrinkage("team").fit(df))
    model = store.load_model("clubs", 1)
    assert len(repr(model.learned)) < 2000 and model.priors.count() == 20_000
    predictions_df = model.transform(
        df.withColumn("team_code", F.expr("nullif(team_code + 1, 5)"))
    )
    expected = F.expr("if(team_code < 20000, 2 * team_code + 0.5, 19999.5)")
    assert predictions_df.filter(F.col("prediction") == expected).count() == 40_000


def test_ridge_enforces_max_terms_and_small_model_scores_in_jvm(features, capsys):
    input_cols = ["minutes", "total_points", "was_home"]
    with pytest.raises(ValueError, match="has 9 terms; raise max_terms"):
        Ridge(products=True, inputs=input_cols, max_terms=8).fit(features)
    model = Ridge(products=True, inputs=input_cols, max_terms=9).fit(features)
    model.transform(features).explain()
    assert len(model.coefficients) == 9 and "Python" not in capsys.readouterr().out


def test_sparse_one_hot_model_matches_dense_model(spark, features):
    fold = backtest_fold(20)
    df = features.withColumn(
        "team_code", F.expr("if(gameweek > 30, -5, nullif(id % 47, 3))")
    )
    dense, sparse = (
        Ridge(one_hot=True, dense_levels=max_levels).fit_folds(df, [fold])[fold]
        for max_levels in (999, 9)
    )
    assert isinstance(sparse, SparseRidgeModel) and not isinstance(
        dense, SparseRidgeModel
    )
    assert sparse.left_out_errors == pytest.approx(dense.left_out_errors, rel=1e-9)
    assert_same_table(sparse.coefficient_table(spark), dense.coefficient_table(spark))
    unseen_teams_df = df.withColumn("team_code", F.expr("team_code + 40"))
    assert_same_table(
        sparse.transform(unseen_teams_df), dense.transform(unseen_teams_df)
    )


def test_sparse_model_fitted_on_single_row_predicts_its_target(features):
    single_row_df = (
        features.filter("target IS NOT NULL").orderBy("id", "gameweek").limit(1)
    )
    predictions_df = (
        Ridge(one_hot=True, dense_levels=0).fit(single_row_df).transform(features)
    )
    assert collect_sorted_rows(
        predictions_df.select("prediction").distinct()
    ) == collect_sorted_rows(single_row_df, "target")


def test_standard_linear_model_fits_saves_and_scores_5000_teams(spark, store):
    team_expr = "if(id % 3 = 0, 0, id % 5000) AS team_code"
    df = spark.range(60_000).selectExpr(team_expr, "id % 91 AS minutes")
    df = conform_to_schema(
        df.withColumn("target", F.expr("team_code % 7 + minutes / 30")), FEATURES
    )
    store.save_model("linear", 1, standard_models()["linear"].fit(df))
    model = store.load_model("linear", 1)
    assert len(repr(model.learned)) < 2000 and model.penalty == 0.1
    assert model.coefficient_table(spark).filter("feature LIKE 'team%'").count() == 5000
    assert (
        model.transform(df).filter("abs(prediction - target) < 0.05").count() == 60_000
    )


def test_player_effects_fit_without_join_and_match_one_hot_effects(spark, monkeypatch):
    columns = (
        "id div 21 AS id",
        "id % 21 gameweek",
        "id % 91 minutes",
        "90 target_minutes",
    )
    df = spark.range(6300, numPartitions=1).selectExpr(
        *columns, "sin(id) + id div 900 AS target"
    )
    df = conform_to_schema(df, FEATURES)
    folds = [backtest_fold(9), backtest_fold(20)]
    team_estimator = Ridge(one_hot=True, inputs=["minutes"], dense_levels=9)
    team_models = team_estimator.fit_folds(
        df.withColumn("team_code", F.col("id")), folds
    )
    monkeypatch.setattr(type(df), "join", None)
    for fold, model in (
        Ridge(per_player=True, inputs=["minutes"]).fit_folds(df, folds).items()
    ):
        assert model.left_out_errors == pytest.approx(
            team_models[fold].left_out_errors, rel=1e-9
        )
        expected = dict(collect_sorted_rows(team_models[fold].table))
        assert dict(collect_sorted_rows(model.table)) == pytest.approx(
            expected, abs=1e-7
        )

"""Tests that models fitted together compute their input means and bounds in a single pass."""

from formcast.ml import inputs
from formcast.ml.folds import backtest_folds
from formcast.ml.ridge import Ridge
from formcast.ml.training import walk_forward
from formcast.ml.trees import Forest
from tests.comparing import assert_same_table


def test_models_share_profiles_and_match_individually_fitted_models(spark, monkeypatch):
    feature_exprs = "if(id % 7 = 0, NULL, sin(id)) a", "cos(3 * id) b", "double(NULL) c"
    df = spark.range(200).selectExpr(
        "id", "id % 5 gameweek", "90 target_minutes", *feature_exprs
    )
    df = df.selectExpr("*", "nvl(a, 0.6) + b + sin(9 * id) AS target")
    models = {
        "all": Ridge(inputs="cba"),
        "one": Ridge(inputs="a"),
        "rf": Forest(2, inputs="abc"),
    }
    (fold,), original_any_training, scans = backtest_folds([4]), inputs.any_training, []
    monkeypatch.setattr(
        inputs,
        "any_training",
        lambda *args: scans.append(1) or original_any_training(*args),
    )
    predictions_df = walk_forward(df, models, [fold])
    assert len(scans) == 1
    for name, estimator in models.items():
        expected_df = estimator.fit(df.filter(fold.train)).transform(
            df.filter(fold.test)
        )
        actual_df = predictions_df.filter(f"model = '{name}'")
        assert_same_table(
            actual_df.select("id", "prediction"), expected_df.select("id", "prediction")
        )


def test_profiles_are_computed_per_fold_for_many_folds(spark):
    df = spark.range(70).selectExpr("id gameweek", "1 target", "90 target_minutes")
    profiles_by_fold = inputs.profiles(df, backtest_folds(range(1, 67)), ["gameweek"])
    expected = [((week - 1) / 2, 0, week - 1, week) for week in range(1, 67)]
    assert [profiles["gameweek"] for profiles in profiles_by_fold.values()] == expected

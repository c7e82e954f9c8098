"""Tests for the forecast, validation, holdout and weekly jobs, using a few fast models."""

import pytest
from pyspark.sql import functions as F

from formcast.cli import all_queries, main
from formcast.ml.baselines import LastPointsBaseline
from formcast.ml.folds import holdout_fold
from formcast.ml.registry import ModelRegistry, standard_models
from formcast.ml.trees import BoostedTrees
from formcast.plans.holdout import report_holdout
from tests.comparing import collect_sorted_rows


def register_small_models():
    models = standard_models().only("linear", "simple_mean", "bayes_team_prior")
    return models.register("short", BoostedTrees(2, 2)).register(
        "long", BoostedTrees(4, 2)
    )


def test_holdout_reports_rankings_and_excludes_test_week_from_training(store, features):
    def get_train_week_range(fold):
        return (
            features.filter(fold.train)
            .agg(F.min("gameweek"), F.max("gameweek"))
            .first()
        )

    assert get_train_week_range(holdout_fold()) == (10, 36)
    assert get_train_week_range(holdout_fold(include_test_week=True)) == (10, 37)
    report = report_holdout(
        store, features, register_small_models().only("linear", "short")
    )
    top_scorers_df = (
        features.filter("gameweek = 37").orderBy(F.desc("target"), "id").limit(10)
    )
    assert collect_sorted_rows(report.top_scorers, "id", "target") == sorted(
        collect_sorted_rows(top_scorers_df, "id", "target") * 2
    )
    top_features = collect_sorted_rows(
        report.top_features, "model", "rank", "importance"
    )
    magnitudes = [abs(value) for model, _, value in top_features if model == "linear"]
    split_counts = [value for model, _, value in top_features if model == "short"]
    assert len(magnitudes) == 10 and magnitudes == sorted(magnitudes, reverse=True)
    assert sum(split_counts) == 6 and split_counts == sorted(split_counts, reverse=True)


@pytest.mark.parametrize(
    "name", ["linear", "LINEAR", "prediction", "../up", "it's", ""]
)
def test_rejects_invalid_or_duplicate_model_names(name):
    with pytest.raises(ValueError, match="taken|must consist"):
        standard_models().register(name, LastPointsBaseline())


def test_rejects_unknown_models():
    with pytest.raises(ValueError, match="Unknown models"):
        ModelRegistry().only("linear")


def test_cli_lists_queries_and_passes_parameters(spark, awkward_tables, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    with pytest.raises(ValueError, match="shoe_size"):
        main(
            [
                "query",
                "explore_range",
                "--tables",
                awkward_tables,
                "--set",
                "x=shoe_size",
            ]
        )
    main(["query", "history_page", "--tables", awkward_tables, "--set", "offset=777"])
    assert " 777|" in capsys.readouterr().out

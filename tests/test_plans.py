"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest

from formcast.operators.documents import get_latest_documents
from formcast.plans.features import build_features
from formcast.queries import exploration, snapshots
from formcast.queries.inputs import load_feature_sources
from formcast.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_features_run_in_jvm_and_shuffle_by_player_once(spark, season_tables, plan):
    plan_text = plan(build_features(*load_feature_sources(spark, season_tables)))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan_text)
    assert len(re.findall(r"hashpartitioning\((player_)?id#", plan_text)) == 1
    assert "goals_scored" not in plan_text and "player_data" not in plan_text


def test_features_sort_player_entries_once(spark, awkward_tables, plan):
    plan_text = plan(build_features(*load_feature_sources(spark, awkward_tables)))
    assert len(re.findall(r"Arguments: \[id#\w+ ASC NULLS FIRST, ", plan_text)) == 1


def test_latest_documents_uses_partial_aggregation_before_shuffle(
    spark, season_tables, plan
):
    plan_text = plan(
        get_latest_documents(
            read_table(spark, season_tables, "player_data"), ["minutes"]
        )
    )
    assert "partial_max_by" in plan_text and "Window" not in plan_text
    assert "history:array<struct<round:bigint,minutes:bigint>>" in plan_text


@pytest.mark.parametrize(
    "query",
    [
        exploration.explore_range,
        exploration.range_leaderboard,
        snapshots.compact_match_history,
    ],
)
def test_queries_do_not_force_broadcast_joins(
    spark, season_tables, plan, nothing_is_small, query
):
    assert not re.search("Broadcast|Cartesian", plan(query(spark, season_tables)))

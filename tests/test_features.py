"""Tests that the feature table matches hand-computed values and has no look-ahead leakage."""

import pytest
from pyspark.sql import functions as F

from formcast import session
from formcast.operators import group_rates
from formcast.operators.group_rates import TEAM_KEYS
from formcast.plans.features import (
    FEATURE_TABLE,
    TOTALS_EXPORT,
    build_features,
    publish_features,
)
from formcast.queries.inputs import load_feature_sources
from formcast.schemas import FEATURES, MODEL_INPUTS
from formcast.sources.tables import create_local_dataframe
from tests.comparing import assert_same_table, collect_sorted_rows
from tests.league import make_document, make_match_entry, table


def approx_column(rows, column):
    return pytest.approx([row[column] for row in rows], abs=1e-6)


def test_features_for_late_joining_player_with_double_gameweek(spark, store):
    match_stats = [
        (3, 90, 6),
        (4, 0, 0),
        (6, 60, 2),
        (7, 61, -1),
        (7, 90, 9),
        (8, 30, 1),
    ]
    next_fixtures = [
        {"opponent": 12, "is_home": True},
        {"opponent": 13, "is_home": False},
    ]
    teams = [
        {"id": 1, "code": 2, "next_event_fixture": next_fixtures},
        {"id": 2, "code": 1},
    ]
    publish_features(
        store,
        table(
            spark,
            "player_data",
            [
                make_document(
                    1, 7, 0, [make_match_entry(*entry) for entry in match_stats]
                )
            ],
        ),
        table(spark, "players", [{"id": 7, "team_code": 2, "element_type": 4}]),
        table(spark, "teams", teams),
    )
    features_df = store.read_table(FEATURE_TABLE)
    assert (
        features_df.schema == FEATURES
        and len(FEATURES) == 42
        and len(MODEL_INPUTS) == 38
    )
    rows = features_df.orderBy("gameweek").collect()
    expected = {
        "gameweek": [3, 4, 5, 6, 7, 8],
        "total_points_mean_all": [3, 3, 2.666667, 1.75, 3.2, 2.833333],
        "total_points_mean3": [None, None, 0, -1.416667, 0.133333, 0.166667],
        "total_points_mean10": [None] * 6,
        "total_points_std10": [None] * 4 + [4.207137, 3.962323],
        "total_points_ewma": [3, -0.10393, -0.090213, -0.162655, 0.082172, -0.000337],
        "bayes_global": [3.483871, 3.483871, 3.447917, 3.340909, 3.464706, 3.404762],
        "target": [0, 2, -1, 9, 1, None],
        "target_team": [None] * 5 + [12],
        "target_home": [None] * 5 + [1],
    }
    assert expected == {column: approx_column(rows, column) for column in expected}
    assert (
        spark.read.csv(store.path(f"exports/{TOTALS_EXPORT}"), header=True).count() == 6
    )


def test_computes_prior_recent_and_carried_team_rates(spark):
    totals = [(1, 1, 10, 2), (1, 2, 6, 2), (1, 3, 8, 4), (1, 4, 16, 2), (1, 5, 100, 1)]
    totals += [(3, 1, 0, 0), (3, 2, 2, 2), (3, 3, 4, 2), (3, 9, 5, 1)]
    schema = "team_code long, gameweek long, total_points long, appearances long"
    rates_df = group_rates.with_form_rates(
        create_local_dataframe(spark, totals, schema), TEAM_KEYS
    )
    rows = sorted(group_rates.with_carried_rate(rates_df, TEAM_KEYS).collect())
    expected = {
        "prior_rate": [None, 5, 4, 3, 4, None, None, 1, 1.5],
        "recent_rate": [None, None, None, 3, 3.75, None, None, None, 1.5],
        "carried_rate": [None, 5, 4, 3, 4, None, 4, 3.5, 3.285714],
    }
    assert expected == {column: approx_column(rows, column) for column in expected}


def test_future_points_do_not_leak_into_earlier_features(
    spark, awkward_tables, features
):
    documents_df, players_df, teams_df = load_feature_sources(spark, awkward_tables)
    first_round = F.array_min("history.round")
    modified_history = F.transform(
        "history",
        lambda entry, index: F.when(
            first_round + index > 20,
            entry.withField("total_points", F.lit(99).cast("long")),
        ).otherwise(entry),
    )
    documents_df = documents_df.withColumn("history", modified_history).repartition(5)
    modified_df, original_df = (
        df.filter("gameweek <= 20").select("id", *MODEL_INPUTS)
        for df in (build_features(documents_df, players_df, teams_df), features)
    )
    assert_same_table(modified_df, original_df)


def test_duplicate_team_codes_do_not_cause_join_fanout(spark):
    teams = [
        {"id": n, "code": 2, "next_event_fixture": [{"opponent": n}]} for n in (1, 5)
    ]
    features_df = build_features(
        table(
            spark, "player_data", [make_document(1, 7, 0, [make_match_entry(1, 90, 2)])]
        ),
        table(spark, "players", [{"id": 7, "team_code": 2}]),
        table(spark, "teams", teams),
    )
    assert collect_sorted_rows(features_df, "id", "target_team") == [(7, 5.0)]


def test_ewma_stays_finite_for_very_long_history(spark):
    documents_df = table(
        spark,
        "player_data",
        [make_document(1, 7, 0, [make_match_entry(1, 90, 4)] * 12_000)],
    )
    features_df = build_features(
        documents_df, table(spark, "players", []), table(spark, "teams", [])
    )
    smoothed_df = features_df.selectExpr(
        "round(total_points_ewma + total_points_mean_all, 9) AS points"
    )
    assert collect_sorted_rows(smoothed_df.groupBy("points").count()) == [(4.0, 12_000)]


def test_partition_count_scales_with_entry_count(
    spark, awkward_tables, features, monkeypatch
):
    monkeypatch.setattr(session, "TASK_ROWS", features.count() // 12)
    repartitioned_df = build_features(*load_feature_sources(spark, awkward_tables))
    assert repartitioned_df.rdd.getNumPartitions() >= 12
    assert_same_table(repartitioned_df, features)

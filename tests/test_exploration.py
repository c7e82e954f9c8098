"""Tests for explorer parameters, chart statistics edge cases, and approximate queries."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.operators import statistics
from formcast.plans import explorer
from formcast.queries import exploration
from formcast.queries.inputs_sql import MATCHES_CTE
from formcast.schemas import MATCH_METRICS, PLAYER_METRICS
from formcast.sources.tables import create_local_dataframe
from tests.comparing import collect_sorted_rows, run_sql
from tests.league import day, make_document, make_match_entry, table

TABLE_FIXTURES = ["awkward_tables", "empty_tables", "season_tables"]


@pytest.fixture(scope="module")
def snapshots(spark):
    player = {
        "id": 1,
        "first_name": "Ann",
        "second_name": "Lee",
        "minutes": 11,
        "in_dreamteam": True,
    }
    elements = [{**player, "form": float("nan")}, {"id": 2, "minutes": 10}]
    rows = [{"snapshot_id": 1, "retrieval_date": day(0), "elements": elements}]
    return table(spark, "player_details", rows)


@pytest.fixture(scope="module")
def log(spark):
    ratings = [(1, 9.0), (2, 1.5), (2, float("nan")), (3, 2.0), (None, 9.0), (4, 9.0)]
    history = [
        make_match_entry(gameweek, 90, 0, was_home=True, threat=threat)
        for gameweek, threat in ratings
    ]
    return table(
        spark,
        "player_data",
        [make_document(1, 1, 0, history), make_document(2, 3, 0, None)],
    )


def test_catalogue_points_accepts_custom_metrics_and_min_minutes(snapshots):
    assert len(PLAYER_METRICS) == 42
    points_df = explorer.catalogue_points(
        snapshots, "in_dreamteam", "form", min_minutes=10
    )
    assert collect_sorted_rows(points_df) == [(1, "Ann Lee", 1.0, None, 1)]
    assert explorer.catalogue_points(snapshots, "minutes", "minutes", 0).count() == 2


def test_range_points_accepts_custom_metrics_and_gameweek_range(log, snapshots):
    assert len(MATCH_METRICS) == 52
    points_df = explorer.range_points(
        log, snapshots, "was_home", "threat", start=2, end=3
    )
    assert collect_sorted_rows(points_df) == [
        (1, "Ann Lee", 3.0, 3.5, 2),
        (3, None, None, None, 2),
    ]


@pytest.mark.parametrize(
    "metric", ["web_name", "kickoff_time", "kickoff_time_formatted", "Bonus"]
)
def test_rejects_text_and_unknown_fields_as_metrics(log, snapshots, metric):
    with pytest.raises(ValueError, match=metric):
        explorer.catalogue_points(snapshots, y=metric)
    with pytest.raises(ValueError, match=metric):
        explorer.range_points(log, snapshots, x=metric)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0, 1 - 1e-10, 2, None], [(1, 0.0, 1.0, 1), (2, 1.0, 2.0, 2)]),
        ([3, 3], [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 2)]),
        ([None], []),
    ],
)
def test_histogram_bin_edges(spark, values, expected):
    df = create_local_dataframe(spark, zip(values), "x double")
    assert collect_sorted_rows(statistics.histogram(df, F.col("x"), bins=2)) == expected


def test_fit_lines_handles_constant_x_or_y(spark):
    increasing_col = F.col("id")
    constant_col = F.lit(0.1)
    lines_df = statistics.fit_lines(
        spark.range(50),
        {
            "level": (increasing_col, constant_col),
            "wall": (constant_col, increasing_col),
        },
    )
    horizontal, vertical = collect_sorted_rows(lines_df)
    assert horizontal == pytest.approx(("level", 50, 0, 0.1, 1))
    assert vertical == ("wall", 50, None, None, None)


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_approx_players_per_range_is_close_to_exact_counts(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    played_df = run_sql(
        tables_dir, "SELECT * FROM match_history WHERE minutes > 0"
    ).to_pandas()
    estimates = collect_sorted_rows(
        exploration.approx_players_per_range(spark, tables_dir)
    )
    assert [row[:2] for row in estimates] == [
        (s, e) for s in range(1, 39) for e in range(s, 39)
    ]
    for start, end, estimate in estimates:
        exact_count = played_df.element[
            played_df["round"].between(start, end)
        ].nunique()
        assert abs(estimate - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def test_approx_distinct_is_accurate_for_high_cardinality_keys(spark):
    df = spark.range(900_000).selectExpr("id div 2 AS key", "1 + id % 3 AS period")
    estimates_df = statistics.approx_distinct_per_range(
        df, "key", "period", range(1, 5)
    )
    for start, end, estimate in collect_sorted_rows(estimates_df):
        exact_count = [0, 300_000, 450_000, 450_000][min(end, 3) - start + 1]
        assert estimate == pytest.approx(exact_count, rel=0.03)


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_quintile_rank_error_is_within_one_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    played_df = run_sql(
        tables_dir, f"WITH {MATCHES_CTE} SELECT * FROM matches WHERE minutes > 0"
    ).to_pandas()
    quintiles = collect_sorted_rows(
        exploration.approx_metric_quintiles(spark, tables_dir)
    )
    assert len(quintiles) == (16 if len(played_df) else 0)
    for metric, percentile, entry_count, value in quintiles:
        values = played_df[metric].dropna().to_numpy()
        assert entry_count == len(values) and value in values
        assert np.sum(values < value) <= (percentile + 1) * entry_count / 100 + 1
        assert np.sum(values <= value) >= (percentile - 1) * entry_count / 100 - 1

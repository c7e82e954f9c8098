"""Check queries against hand-calculated results for a small synthetic league."""

import pytest

from formcast.queries import design, exploration, ingest, inspection, snapshots
from tests.comparing import collect_sorted_rows
from tests.league import (
    day,
    make_document,
    make_match_entry,
    make_catalogue_fetch,
    make_player_fetch,
    write_tables,
)

COUNT_COLUMNS = [
    "dribbles",
    "tackled",
    "errors_leading_to_goal",
    "errors_leading_to_goal_attempt",
]


def make_match_row(element, pos, retrieval_day, outcome, counts, rating=1.0):
    key = {"element": element, "pos": pos, "retrieval_date": day(retrieval_day)}
    return make_match_entry(
        *outcome,
        **key,
        **dict(zip(COUNT_COLUMNS, counts, strict=True)),
        ict_index=rating
    )


def make_player_row(*values):
    return dict(
        zip(["id", "minutes", "squad_number", "assists", "goals_scored"], values)
    )


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    revised_match = make_match_row(1, 0, 1, (10, 60, 2), (3, 0, 1, 0))
    first_snapshot = [
        make_player_row(1, 90, 7, 9, 9),
        make_player_row(1, 90, 7, 0, 1),
        make_player_row(2, 90, 7, 2, 5),
    ]
    first_snapshot += [
        make_player_row(3, 0, 7, 5, 5),
        make_player_row(4, 1, 8, 1, 1),
        make_player_row(5, 9, 8, None, 1),
    ]
    latest_snapshot = [
        make_player_row(1, 30),
        make_player_row(2, 61),
        make_player_row(3, None),
        make_player_row(None, 999),
    ]
    player_fetch = make_player_fetch(
        1, 1, 0, [{"round": None, "extra": {"deep": 1}}, {"round": 2}, 5]
    )
    outcomes = {
        1: [(34, 90, 2), (35, 90, 4), (36, 90, 6), (37, 90, 1)],
        2: [(35, 30, 8), (36, 90, 2)],
    }
    histories = {
        player_id: [
            make_match_entry(*outcome, opponent_team=outcome[0] - 30)
            for outcome in player_outcomes
        ]
        for player_id, player_outcomes in outcomes.items()
    }
    histories |= {3: [], 4: [make_match_entry(None, 90, 1)]}
    league = {
        "match_history": [
            make_match_row(1, 0, 0, (10, 90, 99), (9, 9, 9, 9)),
            *[revised_match, revised_match],
            make_match_row(1, 1, 0, (10, 30, 5), (None, 9, 0, 2), rating=float("nan")),
            make_match_row(2, 0, 0, (37, 10, 0), (1, 1, 3, 0), rating=0.0),
            make_match_row(3, 0, 0, (38, 0, -1), (2, 2, 7, None)),
            make_match_row(4, 0, 0, (12, 90, None), (9, None, 2, 2)),
        ],
        "player_details": [
            {"snapshot_id": 2, "retrieval_date": day(0), "elements": first_snapshot},
            {"snapshot_id": 1, "retrieval_date": day(1), "elements": latest_snapshot},
        ],
        "player_fetches": [
            player_fetch,
            player_fetch,
            make_player_fetch(2, 1, 0, '{"history": [{"cut": 1}'),
        ],
        "catalogue_fetches": [
            make_catalogue_fetch(
                1, 0, {"elements": [{"id": 1, "ID": 1}, {}], "teams": [{"x": 1}]}
            )
        ],
        "player_data": [
            make_document(player_id, player_id, 0, history)
            for player_id, history in histories.items()
        ],
        "players": [{"id": 1, "team_code": 40, "element_type": 2}, {"id": 9}],
        "teams": [{"id": 1, "code": 40, "next_event_fixture": [{"opponent": 3}]}],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), league)


def test_per_minute_leaders(spark, tables):
    assert collect_sorted_rows(exploration.per_minute_leaders(spark, tables)) == [
        ("dribbles", 1, 2, 1, 10, 0.1),
        ("dribbles", 2, 4, 9, 90, 0.1),
        ("dribbles", 3, 1, 3, 90, 1 / 30),
        ("dribbles", 4, 3, 2, 0, None),
        ("tackled", 1, 1, 9, 90, 0.1),
        ("tackled", 2, 2, 1, 10, 0.1),
        ("tackled", 3, 3, 2, 0, None),
        ("tackled", 4, 4, None, 90, None),
    ]


def test_error_leaders(spark, tables):
    assert collect_sorted_rows(exploration.error_leaders(spark, tables)) == [
        (1, 4, 4),
        (2, 1, 3),
        (3, 2, 3),
    ]


def test_points_by_round_matrix(spark, tables):
    rows = collect_sorted_rows(exploration.points_by_round_matrix(spark, tables))
    non_null_cells = [
        {i: cell for i, cell in enumerate(row) if cell is not None} for row in rows
    ]
    assert non_null_cells == [{0: 1, 10: 7}, {0: 2, 37: 0}, {0: 3, 38: -1}, {0: 4}]


def test_panel_complete_rows(spark, tables):
    expected = [(1, 10, 90, 7, 3, 1), (2, 37, 10, 0, 1, 0)]
    assert collect_sorted_rows(snapshots.panel_complete_rows(spark, tables)) == expected


def test_minutes_threshold_counts(spark, tables):
    expected = [
        (0, 2),
        (30, 1),
        (60, 1),
        *((minutes, 0) for minutes in range(90, 3421, 30)),
    ]
    assert (
        collect_sorted_rows(exploration.minutes_threshold_counts(spark, tables))
        == expected
    )


def test_squad_number_pair_summary(spark, tables):
    squad_number_7, squad_number_8 = collect_sorted_rows(
        exploration.squad_number_pair_summary(spark, tables)
    )
    assert squad_number_7 == pytest.approx((7, 2, 1, 3, 2, 8, 4, 1))
    assert squad_number_8 == (8, 1, 1, 1, None, None, None, None)


def test_document_field_counts(spark, tables):
    assert collect_sorted_rows(ingest.document_field_counts(spark, tables)) == [
        ("elements", "ID", 1, 1),
        ("elements", "id", 1, 1),
        ("history", "extra", 1, 1),
        ("history", "round", 2, 0),
    ]


def test_one_hot_categories(spark, tables):
    # Indicators 0-4 are opponents 3, 5, 6, 7, 999; 5-6 are teams 40, 999; 7-8 are positions 2, 999.
    assert collect_sorted_rows(design.one_hot_categories(spark, tables)) == [
        (1, 34, 1, 5, 7, 9),
        (1, 35, 2, 5, 7, 9),
        (1, 36, 3, 5, 7, 9),
        (1, 37, 0, 5, 7, 9),
        (2, 35, 2, 6, 8, 9),
        (2, 36, 4, 6, 8, 9),
    ]


def test_scaled_design_matrix(spark, tables):
    inputs = ["minutes", "total_points", "gameweek", "team_code", "total_points_mean3"]
    assert collect_sorted_rows(
        design.scaled_design_matrix(spark, tables), "id", "week", "split", *inputs
    ) == [
        (1, 34, "train", 1, 0, 0, 0, None),
        (1, 35, "train", 1, 1 / 3, 1, 0, None),
        (1, 36, "test", 1, 2 / 3, 2, 0, None),
        (2, 35, "train", 0, 1, 1, 0, None),
    ]


def test_shrinkage_weight_search(spark, tables):
    # (appearances, rate, target): (1, 1, 4) and (2, 2, 6) for team 40, and (1, 4, 2) with no team.
    trials_df = inspection.shrinkage_weight_search(spark, tables)
    sse_by_prior = dict(
        collect_sorted_rows(trials_df.filter("step = 0"), "prior", "sse")
    )
    assert sse_by_prior["global"] == pytest.approx(
        (41 / 11 - 4) ** 2 + (44 / 12 - 6) ** 2 + 4
    )
    assert sse_by_prior["team"] == pytest.approx(
        (51 / 11 - 4) ** 2 + (54 / 12 - 6) ** 2 + 4
    )
    assert collect_sorted_rows(
        trials_df.filter("chosen AND prior = 'global'"), "step"
    ) == [(19,)]


def test_priors_average_training_targets_above_minutes_threshold(spark, tmp_path):
    history = [
        make_match_entry(10, 90, 9),
        make_match_entry(11, 90, 2),
        make_match_entry(12, 60, 50),
        make_match_entry(13, 61, 7),
    ]
    documents = [
        make_document(1, 1, 0, history),
        make_document(
            2, 2, 0, [make_match_entry(11, 0, 0), make_match_entry(12, 90, 5)]
        ),
    ]
    league = {"player_data": documents, "players": [{"id": 1, "team_code": 8}]}
    means_df = inspection.group_prior_means(
        spark, write_tables(tmp_path, league)
    ).filter("fold < 20")
    assert collect_sorted_rows(
        means_df, "fold", "prior", "group_key", "train_rows", "mean_target"
    ) == [
        (12, "global", 0, 2, 3.5),
        (12, "team", 8, 1, 2),
        (16, "global", 0, 3, 14 / 3),
        (16, "team", 8, 2, 4.5),
    ]


def test_pass_ranking_orders_by_attempts_and_excludes_null_completion_rates(
    spark, tmp_path
):
    passes = [
        (1, 10, 5),
        (1, 10, None),
        (2, 20, 20),
        (3, 0, 0),
        (4, 30, None),
        (5, 40, 10),
    ]
    rows = [
        make_match_row(player_id, pos, 0, (1, 90, 0), [0] * 4)
        | {"attempted_passes": attempted, "completed_passes": completed}
        for pos, (player_id, attempted, completed) in enumerate(passes)
    ]
    tables_dir = write_tables(tmp_path, {"match_history": rows})
    ranking_df = exploration.pass_completion_ranking(spark, tables_dir)
    assert collect_sorted_rows(ranking_df) == [
        (1, 2, 20, 0.25),
        (2, 3, 20, 1),
        (5, 1, 40, 0.25),
    ]

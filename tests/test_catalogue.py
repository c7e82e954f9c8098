"""Tests for catalogue snapshots and team fixture lists. All players are synthetic."""

import pytest

from formcast.operators.catalogue import join_catalogue_as_of
from formcast.queries import snapshots
from formcast.sources.tables import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.league import day, write_tables


def make_catalogue_entry(player_id, cost=None, **extra_fields):
    return {"id": player_id, "now_cost": cost, **extra_fields}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    snapshot_rows = [
        (
            9,
            0,
            [
                make_catalogue_entry(1, 99),
                make_catalogue_entry(1, 50),
                make_catalogue_entry(2),
                None,
                make_catalogue_entry(None, 7),
            ],
        ),
        (8, 0, [make_catalogue_entry(1, 98, minutes=1), make_catalogue_entry(3, 40)]),
        (1, 1, [make_catalogue_entry(1, 50, minutes=2), make_catalogue_entry(2)]),
        (2, 2, None),
        (3, 3, [make_catalogue_entry(1), make_catalogue_entry(3, 40)]),
        (4, 4, [make_catalogue_entry(1, 50)]),
    ]
    columns = "snapshot_id", "retrieval_date", "elements"
    log = [
        dict(zip(columns, (n, day(offset), entries), strict=True))
        for n, offset, entries in snapshot_rows
    ]
    fixtures = [{"opponent": 2, "is_home": False}, {"opponent": 3, "is_home": True}]
    teams = [
        {
            "id": 1,
            "code": 11,
            "current_event_fixture": fixtures,
            "next_event_fixture": fixtures[::-1],
        },
        {"id": 2, "code": 1, "current_event_fixture": [], "next_event_fixture": [None]},
    ]
    folder = tmp_path_factory.mktemp("catalogue")
    return write_tables(folder, {"player_details": log, "teams": teams})


def test_validity_periods_end_on_changes_not_gaps_and_support_as_of_join(spark, tables):
    history_df = snapshots.player_catalogue_history(spark, tables)
    assert collect_sorted_rows(
        history_df, "id", "valid_from", "valid_to", "now_cost", "runs"
    ) == [
        (1, day(0), day(3), 50, 2),
        (1, day(3), day(4), None, 1),
        (1, day(4), None, 50, 1),
        (2, day(0), None, None, 2),
        (3, day(0), None, 40, 2),
    ]
    lookup_rows = [(1, day(offset)) for offset in (-1, 0, 2.9, 3, 99)] + [(7, day(1))]
    lookups_df = create_local_dataframe(spark, lookup_rows, "id long, at timestamp_ntz")
    joined_rows = collect_sorted_rows(
        join_catalogue_as_of(lookups_df, history_df, "id", "at"), "id", "at", "now_cost"
    )
    assert [cost for _, _, cost in joined_rows] == [None, 50, 50, None, 50, None]


def test_first_catalogue_keeps_last_entry_per_player(spark, tables):
    players_df = snapshots.first_catalogue_players(spark, tables)
    assert collect_sorted_rows(players_df, "id", "snapshot_id", "now_cost") == [
        (1, 9, 50),
        (2, 9, None),
        (3, 8, 40),
    ]


def test_keeps_entire_snapshot_if_any_player_exceeds_one_minute(spark, tables):
    active_df = snapshots.catalogues_with_active_players(spark, tables)
    assert collect_sorted_rows(active_df) == [(1, day(1), 2, [1, 2])]


def test_fixture_lookup_uses_first_and_last_array_elements(spark, tables):
    fixtures_df = snapshots.team_fixture_lookup(spark, tables).drop("name")
    assert collect_sorted_rows(fixtures_df) == [
        (1, 11, 2, 3, 3, True),
        (2, 1, None, None, None, None),
    ]

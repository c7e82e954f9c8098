"""Tests that an incremental refresh recomputes only changed players and matches a full rebuild."""

import pytest

from formcast.operators.cleaning import conform_to_schema
from formcast.operators.form import MATCH_FIELDS
from formcast.plans import refresh
from formcast.plans.features import TOTALS_EXPORT, publish_features
from formcast.plans.refresh import (
    form_table,
    refresh_feature_table,
    refresh_form,
    refresh_form_with_changes,
)
from formcast.sources.store import STORED_DOCUMENT, Store
from formcast.sources.tables import read_table
from tests.comparing import assert_same_table, collect_sorted_rows
from tests.league import make_document, make_match_entry, table


@pytest.fixture
def rerun(monkeypatch):
    """Record the player IDs recomputed by each call to `_form_rows`."""
    calls, original_form_rows = [], refresh._form_rows

    def spy_form_rows(documents_df, max_history_length):
        calls.append(
            [
                player_id
                for (player_id,) in collect_sorted_rows(documents_df, "player_id")
            ]
        )
        return original_form_rows(documents_df, max_history_length)

    monkeypatch.setattr(refresh, "_form_rows", spy_form_rows)
    return calls


@pytest.fixture
def upsert(spark, store):
    def upsert_documents(*rows):
        store.documents.upsert(
            conform_to_schema(table(spark, "player_data", list(rows)), STORED_DOCUMENT)
        )

    return upsert_documents


def test_refresh_after_new_documents_and_transfer_matches_full_rebuild(
    spark, store, awkward_tables, rerun, upsert
):
    log_df, players_df, teams_df = (
        read_table(spark, awkward_tables, name)
        for name in ("player_data", "players", "teams")
    )
    store.documents.upsert(conform_to_schema(log_df, STORED_DOCUMENT))
    initial_df = refresh_feature_table(store, players_df, teams_df)
    extended_id, emptied_id, late_id = (
        player_id
        for (player_id,) in collect_sorted_rows(initial_df.select("id").distinct())[:3]
    )

    season_history = [make_match_entry(n, 90, n % 7) for n in range(1, 45)]
    upsert(
        make_document(9001, extended_id, 999, season_history),
        make_document(9002, emptied_id, 999, []),
        make_document(9003, late_id, -999, season_history),
    )
    players_df = players_df.withColumn(
        "team_code", players_df.team_code * (players_df.id % 2)
    )
    refreshed_df = refresh_feature_table(store, players_df, teams_df)
    assert rerun[1:] == [[extended_id, emptied_id]]

    rebuild_store = Store.scratch(spark)
    documents_df = store.read_documents(MATCH_FIELDS)
    assert_same_table(
        refreshed_df,
        publish_features(rebuild_store, documents_df, players_df, teams_df),
    )
    assert_same_table(
        *(
            output_store.read_export(TOTALS_EXPORT)
            for output_store in (store, rebuild_store)
        )
    )


def test_compaction_or_failure_does_not_recompute_unchanged_players(
    store, rerun, upsert, monkeypatch
):
    upsert(*(make_document(n, n, 0, [make_match_entry(1, 90, n)]) for n in range(5)))
    refresh_form(store)
    for retrieval_day in range(1, store.documents.max_change_sets + 2):
        upsert(
            make_document(
                10 + retrieval_day,
                3,
                retrieval_day,
                [make_match_entry(1, 90, 10 * retrieval_day)],
            )
        )
    assert store.documents.written_since(1).count() == 5

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("formcast.sources.store.touch", lambda *_: 1 / 0)
        refresh_form(store)
    refresh_form(store)
    assert rerun == [[0, 1, 2, 3, 4], [3]]
    points = collect_sorted_rows(
        form_table(store).read(), "player_id", "entries.total_points"
    )
    assert points == [(0, [0]), (1, [1]), (2, [2]), (3, [90]), (4, [4])]


def test_refresh_reports_extended_emptied_and_new_histories_but_ignores_late_documents(
    store, upsert
):
    upsert(*(make_document(n, n, 5, [make_match_entry(1, 90, 4)]) for n in range(4)))
    refresh_form(store)
    extended_history = [make_match_entry(1, 90, 4), make_match_entry(2, 90, 8)]
    updates = [
        (0, 6, extended_history),
        (1, 6, []),
        (2, 4, extended_history),
        (9, 0, extended_history),
    ]
    upsert(
        *(
            make_document(10 + player_id, player_id, retrieval_day, history)
            for player_id, retrieval_day, history in updates
        )
    )
    columns = "player_id", "matches_before", "matches", "latest_before", "latest"
    assert collect_sorted_rows(refresh_form_with_changes(store), *columns) == [
        (0, 1, 2, 2.0, 4.0),
        (1, 1, 0, 2.0, None),
        (9, 0, 2, None, 4.0),
    ]
    assert refresh_form_with_changes(store).isEmpty()

"""Check that streaming results match batch results across micro-batches, failures and restarts."""

import itertools
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from formcast.ml.shrinkage import RunningMeanModel
from formcast.plans.features import FEATURE_TABLE
from formcast.queries import streams_sql
from formcast.schemas import INPUT_TABLES, PLAYER_FETCH
from formcast.sources.keyed import KeyedTable
from formcast.sources.landing import watch_files
from formcast.sources.tables import read_table, table_path
from formcast.streaming import ingest
from formcast.streaming.feeds import replay_table, watch_folder
from formcast.streaming.forecast import LiveForecast
from formcast.streaming.totals import PlayerTotals, TeamTotals
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.league import (
    make_arrow_table,
    make_document,
    make_match_entry,
    make_player_fetch,
    table,
)


@pytest.fixture
def interrupted(spark, awkward_tables, monkeypatch):
    """Return a helper that streams a table, fails after the nth call to a writer, and restarts."""

    def run_with_restart(start_query, table_name, write_fn, stop_after):
        stream = replay_table(
            spark, table_path(awkward_tables, table_name), INPUT_TABLES[table_name]
        )
        call_counter = itertools.count(1)

        def write_and_inject_failure(*args):
            write_fn(*args)
            if next(call_counter) == stop_after:
                raise InterruptedError

        monkeypatch.setattr(
            f"{write_fn.__module__}.{write_fn.__qualname__}", write_and_inject_failure
        )
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            start_query(stream).awaitTermination()
        resumed_query = start_query(stream)
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]

    return run_with_restart


@pytest.mark.parametrize("stop_after", [3, 4])
def test_team_totals_recover_after_failure(
    spark, store, awkward_tables, interrupted, stop_after
):
    totals = TeamTotals(store, read_table(spark, awkward_tables, "players"))
    interrupted(totals.follow, "player_data", KeyedTable.upsert, stop_after)
    assert_same_table(
        totals.read(), run_sql(awkward_tables, streams_sql.STREAM_TEAM_TOTALS)
    )


@pytest.mark.parametrize("stop_after", [3, 4])
def test_player_totals_recover_after_failure(
    store, awkward_tables, interrupted, stop_after
):
    totals = PlayerTotals(store)
    interrupted(totals.follow, "match_history", KeyedTable.upsert, stop_after)
    assert_same_table(
        totals.read(), run_sql(awkward_tables, streams_sql.STREAM_PLAYER_TOTALS)
    )


def test_newer_document_retracts_previous_contributions(spark, store):
    def apply_document(team_code, doc_id, retrieval_day, history):
        totals = TeamTotals(
            store, table(spark, "players", [{"id": 1, "team_code": team_code}])
        )
        batch_df = table(
            spark, "player_data", [make_document(doc_id, 1, retrieval_day, history)]
        )
        totals.apply(batch_df, f"batch-{doc_id}")
        return collect_sorted_rows(totals.read())

    assert apply_document(
        5, 1, 1, [make_match_entry(1, 90, 4), make_match_entry(2, 0, 0)]
    ) == [(5, 1, 1, 1, 4), (5, 2, 1, 0, 0)]
    assert apply_document(5, 2, 2, [make_match_entry(1, 90, None)]) == [
        (5, 1, 1, 1, None)
    ]
    assert apply_document(5, 3, 0, [make_match_entry(1, 90, 7)]) == [(5, 1, 1, 1, None)]
    assert apply_document(6, 4, 3, [make_match_entry(1, 90, 2)]) == [(6, 1, 1, 1, 2)]


def test_features_are_rebuilt_only_after_new_files_arrive(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stored_df = table(
        spark, "player_data", [make_document(1, 1, 5, [make_match_entry(1, 90, 1)])]
    )
    catalogue = table(spark, "players", []), table(spark, "teams", [])

    def refresh():
        stream = watch_folder(spark, str(landing_dir), PLAYER_FETCH)
        features_df = ingest.refresh_features(store, stream, *catalogue, stored_df)
        return collect_sorted_rows(features_df, "id", "total_points")

    def write_fetches(filename, *fetches):
        pq.write_table(
            make_arrow_table("player_fetches", list(fetches)), landing_dir / filename
        )

    assert refresh() == [(1, 1)]
    write_fetches(
        "new.parquet", make_player_fetch(1, 1, 6, [make_match_entry(1, 90, 2)])
    )
    assert refresh() == [(1, 2)]
    files = set(Path(store.path(FEATURE_TABLE)).iterdir())
    assert refresh() == [(1, 2)]
    assert set(Path(store.path(FEATURE_TABLE)).iterdir()) == files
    write_fetches(
        "late.parquet",
        make_player_fetch(2, 1, 0, [make_match_entry(1, 90, 3)]),
        make_player_fetch(3, 2, 0, [make_match_entry(1, 90, 4)]),
    )
    os.utime(landing_dir / "late.parquet", (1e9, 1e9))
    assert refresh() == [(1, 2), (2, 4)]


def test_match_fixture_change_updates_features_without_new_document(
    spark, store, tmp_path
):
    (tmp_path / "landing").mkdir()
    stream = watch_folder(spark, str(tmp_path / "landing"), PLAYER_FETCH)
    stored_df = table(
        spark, "player_data", [make_document(1, 1, 5, [make_match_entry(1, 90, 1)])]
    )
    players_df = table(spark, "players", [{"id": 1, "team_code": 3}])
    for opponent in (5, 9, 5):
        team = {"id": 1, "code": 3, "next_event_fixture": [{"opponent": opponent}]}
        teams_df = table(spark, "teams", [team])
        features_df = ingest.refresh_features(
            store, stream, players_df, teams_df, stored_df
        )
        assert collect_sorted_rows(features_df, "target_team") == [(opponent,)]


def test_query_with_trigger_interval_stays_active(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = watch_folder(spark, str(landing_dir), PLAYER_FETCH)
    query = ingest.start_response_ingest(store, stream, interval="1 second")
    try:
        query.processAllAvailable()
        fetches_df = table(spark, "player_fetches", [make_player_fetch(1, 7, 0, [])])
        fetches_df.write.mode("append").parquet(str(landing_dir))
        query.processAllAvailable()
        assert query.isActive and collect_sorted_rows(
            store.documents.read(), "player_id"
        ) == [(7,)]
    finally:
        query.stop()


def test_response_files_are_scored_on_arrival(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    forecast = LiveForecast(store, RunningMeanModel())

    def write_and_score(filename, history, mtime):
        (landing_dir / filename).write_text(make_player_fetch(0, 0, 0, history)["body"])
        os.utime(landing_dir / filename, (mtime, mtime))
        forecast.follow(watch_files(spark, str(landing_dir))).awaitTermination()
        return collect_sorted_rows(forecast.read(), "player_id", "prediction")

    assert write_and_score(
        "player_7.2026.3.2.json", [make_match_entry(1, 90, 6)], 1.7e9
    ) == [(7, 3)]
    assert write_and_score(
        "player_7.2026.3.1.json", [make_match_entry(1, 90, 0)], 1.7e9
    ) == [(7, 3)]
    assert write_and_score("player_8.2026.3.1.json", [], 1e9) == [(7, 3), (8, None)]

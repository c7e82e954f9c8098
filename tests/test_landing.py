"""Tests that every landing file is either stored or quarantined. All test files are synthetic."""

import json
from datetime import datetime

import pytest
from formcast.sources.landing import filter_player_files, read_files
from formcast.sources.listing import list_files, with_content
from formcast.streaming.ingest import upsert_unwatched_files
from tests.comparing import collect_sorted_rows
from tests.league import make_match_entry, table

NOON = datetime(2026, 4, 3, 12, 0, 7)
MIDNIGHT = datetime(2026, 4, 3)
BAD_NAME_RESULT = (None, None, "bad_name", 0, None)


def history(*match_points):
    return json.dumps(
        {"history": [make_match_entry(1, 90, points) for points in match_points]},
        indent=1,
    )


# Maps each file path to its body and expected (player ID, timestamp, status, stored rows, points).
FILES = {
    "player_7.2026.4.3.120007.json": (history(2, 3), (7, NOON, "accepted", 1, 5)),
    "player_7.2026.04.03.120007.json": (history(9), (7, NOON, "accepted", 0, None)),
    "week2/player_8.2026.4.3.json": (history(), (8, MIDNIGHT, "accepted", 1, None)),
    "player_9.2026.4.3.json": ("", (9, MIDNIGHT, "empty", 0, None)),
    "player_651.2026.4.3.json": ("<html>", (651, MIDNIGHT, "not_object", 0, None)),
    "catalogue_1.2026.4.3.json": ("{}", (None, MIDNIGHT, "no_list", 0, None)),
    "catalogue_3.2026.4.3.json": ("", (None, MIDNIGHT, "empty", 0, None)),
    "catalogue_10.2026.4.3.json": (
        '{"elements": [{"id": 1, "total_points": 8}, {"id": 2, "total_points": 4}, {}]}',
        (None, MIDNIGHT, "accepted", 1, 4),
    ),
    "catalogue_2.2026.4.3.json": (
        '{"elements": [{"id": 1, "total_points": 3.0}], "teams": [{"id": 1}]}',
        (None, MIDNIGHT, "accepted", 2, None),
    ),
    "player_7.2026.2.30.json": (history(1), BAD_NAME_RESULT),
    "player_7.2026.4.9.240000.json": (history(1), BAD_NAME_RESULT),
    "player_7.2026.4.9.235960.json": (history(1), BAD_NAME_RESULT),
    "player_7.09-04-2026.json": (history(1), BAD_NAME_RESULT),
    "player_-7.2026.4.9.json": (history(1), BAD_NAME_RESULT),
    f"catalogue_{2**63}.2026.4.9.json": ('{"elements": []}', BAD_NAME_RESULT),
    "PLAYER_7.2026.4.9.json": (history(1), BAD_NAME_RESULT),
    "player_7.2026.4.9 (1) 100% é.json": (history(1), BAD_NAME_RESULT),
    "empty notes+%20.txt": ("", BAD_NAME_RESULT),
    ".player_7.2026.4.9.json": (history(1), BAD_NAME_RESULT),
    "week2/_player_4.2026.4.9.json": (history(1), BAD_NAME_RESULT),
    "week2/player_4.2026.4.9.json._COPYING_": (history(1), BAD_NAME_RESULT),
    "_late/player_5.2026.4.3.json": (history(6), (5, MIDNIGHT, "accepted", 1, 6)),
    "_day=1/player_6.2026.4.3.json": ("[]", (6, MIDNIGHT, "not_object", 0, None)),
    "week2/.a/b/player_3.2026.4.3.json": ("", (3, MIDNIGHT, "empty", 0, None)),
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "_hidden é" / "landing"
    for name, (body, _) in FILES.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(body)
    return landing_dir


def test_hidden_files_with_same_name_are_each_ingested_once_after_failure(
    store, tmp_path, monkeypatch
):
    def write_and_ingest(subdir):
        (tmp_path / "landing" / subdir).mkdir(parents=True)
        (tmp_path / "landing" / subdir / "_note").write_text(subdir)
        upsert_unwatched_files(store, str(tmp_path / "landing"))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("formcast.sources.store.touch", lambda *_: 1 / 0)
        write_and_ingest("monday")
    write_and_ingest("friday")
    assert collect_sorted_rows(store.quarantine.read(), "body") == [
        ("friday",),
        ("monday",),
    ]


def test_listing_returns_dataframe_and_content_is_read_lazily(spark, landing, capsys):
    listing_df = list_files(spark, str(landing))
    assert collect_sorted_rows(listing_df) == sorted(
        (f"/{name}", len(body)) for name, (body, _) in FILES.items()
    )
    read_files(spark, str(landing)).drop("body").explain()
    assert "Python" not in capsys.readouterr().out
    missing_file_df = with_content(listing_df.limit(1), str(landing / "elsewhere"))
    assert collect_sorted_rows(missing_file_df, "content") == [(None,)]


def test_max_id_excludes_only_higher_player_ids(spark, landing):
    files_df = read_files(spark, str(landing))
    excluded_df = filter_player_files(files_df).exceptAll(
        filter_player_files(files_df, max_id=650)
    )
    assert collect_sorted_rows(excluded_df, "player_id") == [(651,)]


def test_empty_directory_returns_no_files(spark, tmp_path):
    assert read_files(spark, str(tmp_path)).isEmpty()

"""Test that compaction preserves log rows, including under concurrent appends and failures."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from formcast.schemas import PLAYER_FETCH
from formcast.session import run_together, sql_settings
from formcast.sources import files
from formcast.sources.logs import AppendLog
from formcast.sources.tables import create_local_dataframe, table_path
from formcast.streaming import feeds, ingest
from tests.comparing import collect_sorted_rows
from tests.league import table

ROW_SCHEMA = StructType().add("id", "long").add("day", "string")


@pytest.fixture
def log(store):
    return store.log("log", ROW_SCHEMA, ["day"])


@pytest.fixture
def append(spark, log):
    return lambda load_id, *rows: log.append(
        create_local_dataframe(spark, rows, ROW_SCHEMA), load_id
    )


def test_compacts_to_one_file_per_partition_and_ignores_replayed_loads(
    spark, log, append
):
    rows = [(n // 2, f"day {n % 3}") for n in range(200)]
    run_together(spark, [partial(append, f"n{n}", row) for n, row in enumerate(rows)])
    log.compact()
    append("n0", (999, "day 0"))
    assert collect_sorted_rows(log.read()) == sorted(rows)
    assert (
        len(log.read().inputFiles()) == 3
        and len(log.loads()) == len(log.superseded()) == 200
    )


def test_rewrites_only_changed_partitions_and_skips_superseded_folders(log, append):
    append("a", (1, "quiet"), (2, "busy:/1"), (3, None))
    log.compact()
    (unchanged_file,) = (
        path for path in log.read().inputFiles() if "day=quiet" in path
    )
    for load_id in "bc":
        append(load_id, (2, "busy:/1"), (4, None))
        log.compact()
    assert len(log.superseded()) == 4
    for file in (
        file for folder in log.superseded() for file in Path(folder).rglob("*.parquet")
    ):
        file.write_text("spoilt on purpose, so that opening it fails")
    append("d", (5, "quiet"))
    assert unchanged_file in log.read().inputFiles()
    assert collect_sorted_rows(log.file_counts()) == [
        ("busy:/1", 1),
        ("quiet", 2),
        (None, 1),
    ]
    assert [row[0] for row in collect_sorted_rows(log.read())] == [
        1,
        2,
        2,
        2,
        3,
        4,
        4,
        5,
    ]


def test_splits_skewed_partition_of_identical_rows_across_files(spark, log, append):
    append("a", *[(7, "crowded")] * 1000, (1, "small"))
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        log.compact(rows_per_file=300)
    file_counts = dict(collect_sorted_rows(log.file_counts()))
    assert (
        2 <= file_counts["crowded"] <= 4
        and file_counts["small"] == 1
        and log.read().count() == 1001
    )


@pytest.mark.parametrize("last_step", ["write_bytes", "touch"])
def test_interrupted_compaction_leaves_log_unchanged(
    log, append, monkeypatch, last_step
):
    append("a", (1, "x"))
    log.compact()
    append("b", (2, "x"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, last_step, lambda *_: 1 / 0)
        log.compact()
    assert collect_sorted_rows(log.read()) == [
        (1, "x"),
        (2, "x"),
    ] and collect_sorted_rows(log.file_counts()) == [("x", 2)]
    log.compact()
    assert collect_sorted_rows(log.read()) == [
        (1, "x"),
        (2, "x"),
    ] and collect_sorted_rows(log.file_counts()) == [("x", 1)]


def test_preserves_load_appended_during_compaction(log, append, monkeypatch):
    append("a", (1, "x"))
    original_write = AppendLog._write_merged
    monkeypatch.setattr(
        AppendLog,
        "_write_merged",
        lambda *args: (append("b", (2, "x")), original_write(*args)),
    )
    log.compact()
    assert collect_sorted_rows(log.read()) == [(1, "x"), (2, "x")] and log.loads() == [
        "a",
        "b",
    ]


def test_handles_empty_logs_and_empty_loads(log, append):
    log.compact()
    append("nothing")
    log.compact()
    append("nothing", (1, "x"))
    assert (
        log.read().isEmpty()
        and log.file_counts().isEmpty()
        and log.loads() == ["nothing"]
    )


def test_streaming_ingest_triggers_compaction(
    spark, store, awkward_tables, monkeypatch
):
    monkeypatch.setattr(feeds, "LOADS_PER_COMPACTION", feeds.REPLAY_BATCHES)
    stream = feeds.replay_table(
        spark, table_path(awkward_tables, "player_fetches"), PLAYER_FETCH
    )
    ingest.start_response_log(store, stream).awaitTermination()
    assert {
        count for _, count in collect_sorted_rows(store.document_log.file_counts())
    } == {1}

"""Check upserts, appends, exports and outputs, including reruns and interrupted writes."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from formcast.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialise,
    ensure_checkpoint_dir,
    workspace,
)
from formcast.sources.tables import collect_at_most, create_local_dataframe
from tests.comparing import assert_same_table, collect_sorted_rows
from tests.league import NAMES

ROW_SCHEMA = "id long, time long, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, ROW_SCHEMA)


@pytest.fixture
def keyed(store):
    return store.keyed_table("keyed", StructType.fromDDL(ROW_SCHEMA), ["id"], ["time"])


def test_upsert_replaces_entire_rows_and_ignores_stale_updates(keyed, rows):
    assert keyed.read().isEmpty()
    keyed.upsert(rows((1, 5, "old"), (2, 5, "stays"), (3, 5, "stays")))
    keyed.upsert(
        rows((1, 6, "lost"), (1, 7, None), (1, 7, None), (2, 4, "late"), (4, 1, "new"))
    )
    assert collect_sorted_rows(keyed.read()) == [
        (1, 7, None),
        (2, 5, "stays"),
        (3, 5, "stays"),
        (4, 1, "new"),
    ]
    assert collect_sorted_rows(
        keyed.read(rows((2, 0, ""), (9, 0, "")).select("id"))
    ) == [(2, 5, "stays")]


def test_change_sets_are_compacted_at_limit(keyed, rows):
    keyed = replace(keyed, max_change_sets=2)
    for time in range(5):
        keyed.upsert(rows((0, time, "again"), (time + 1, time, "once")))
    assert collect_sorted_rows(keyed.read(), "id", "time") == [
        (0, 4),
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
    ]
    assert keyed.version() == 5
    assert len({Path(path).parent for path in keyed.read().inputFiles()}) == 2


def test_small_upserts_do_not_rewrite_large_base(spark, keyed, rows):
    keyed.upsert(
        spark.range(20_000).selectExpr("id", "5L AS time", "sha(string(id)) AS value")
    )
    base_files = set(keyed.read().inputFiles())
    for time in range(20):
        keyed.upsert(rows((time, time + 6 * (time > 2), "changed")))
    current_df = keyed.read()
    assert base_files < set(current_df.inputFiles())
    assert (
        len({Path(path).parent for path in current_df.inputFiles()})
        <= 1 + keyed.max_change_sets
    )
    assert spark.read.parquet(keyed.path).count() < 20_000 + 60
    assert current_df.count() == 20_000
    assert collect_sorted_rows(current_df.filter("value = 'changed'"), "id") == [
        (key,) for key in range(3, 20)
    ]


def test_key_lookup_prunes_other_buckets(keyed, rows):
    keyed = replace(keyed, buckets=4)
    keyed.upsert(rows(*[(key, 1, "old") for key in range(40)]))
    keyed.upsert(rows((7, 2, "new")))
    assert keyed.read().count() == 40
    (bucket_dir,) = Path(keyed.path).glob("version=*2-from-2*/key_bucket=*")
    for file in Path(keyed.path).glob("*/*/*.parquet"):
        if file.parent.name != bucket_dir.name:
            file.write_text("spoilt on purpose, so that opening it fails")
    assert collect_sorted_rows(keyed.read(rows((7, 0, "")).select("id"))) == [
        (7, 2, "new")
    ]


def test_write_without_success_marker_is_ignored(keyed, rows):
    keyed.upsert(rows((1, 1, "whole")))
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    writer = rows((1, 9, "half")).write.options(**no_marker_options)
    writer.parquet(f"{keyed.path}/version=0000000002-from-2.stopped")
    keyed.upsert(rows((2, 1, "whole")))
    assert collect_sorted_rows(keyed.read(), "value") == [("whole",), ("whole",)]


def test_append_is_idempotent_per_load_and_preserves_duplicates(store, rows):
    log = store.log("log", StructType.fromDDL(ROW_SCHEMA), ["time"])
    duplicates_df = rows((1, 1, "a"), (1, 1, "a"))
    with pytest.raises(PySparkException, match="stop"):
        log.append(
            duplicates_df.selectExpr(
                "id", "time", "string(raise_error('stop')) AS value"
            ),
            "monday",
        )
    log.append(rows(), "empty")
    for load_id in ("monday", "monday", "friday"):
        log.append(duplicates_df, load_id)
    assert collect_sorted_rows(log.read()) == [(1, 1, "a")] * 4


def test_failed_overwrite_preserves_previous_table(store, rows):
    with pytest.raises(FileNotFoundError):
        store.read_table("table")
    for value in ("first", "second"):
        store.write_table("table", rows((1, 1, value)))
    with pytest.raises(PySparkException, match="stop"):
        store.write_table(
            "table", rows((1, 1, "x")).selectExpr("string(raise_error('stop')) x")
        )
    assert collect_sorted_rows(store.read_table("table")) == [(1, 1, "second")]


def test_csv_round_trip_preserves_special_values(store, rows):
    texts = [*NAMES, *'",\n\r\\\t ', '""', '\\"', "\ufeffmark", "a\0b", "x" * 9999]
    original_df = rows(*[(i, None, text) for i, text in enumerate(texts)])
    original_df = original_df.selectExpr("*", "value AS again", "double('NaN') AS nan")
    store.export("texts", rows((99, 99, "replaced")))
    store.export("texts", original_df)
    assert_same_table(store.read_export("texts", original_df.schema), original_df)


def test_csv_writes_utc_timestamps_and_empty_fields_for_null_numbers(spark, store):
    timestamp = datetime(2025, 8, 2, 14, 30, 0, 7, tzinfo=UTC)
    store.export(
        "times",
        create_local_dataframe(spark, [(timestamp, None)], "at timestamp, x double"),
    )
    text_df = spark.read.text(store.path("exports/times"), wholetext=True)
    assert collect_sorted_rows(text_df) == [("at,x\n2025-08-02T14:30:00.000007Z,\n",)]


def test_empty_rerun_overwrites_only_its_prediction_partition(store, rows):
    assert store.read_predictions(ROW_SCHEMA).isEmpty()
    for model, gameweek in [("a", 1), ("a", 2), ("007", 1)]:
        store.write_predictions(model, gameweek, rows((1, 1, "x")))
    store.write_predictions("a", 1, rows())
    assert collect_sorted_rows(
        store.read_predictions(ROW_SCHEMA), "model", "gameweek"
    ) == [("007", 1), ("a", 2)]


@pytest.mark.parametrize("name", ["", "..", "a/../..", "/etc", "a/"])
def test_write_rejects_store_root_and_unsafe_paths(store, rows, name):
    with pytest.raises(ValueError, match="inside the store"):
        store.write_table(name, rows())


def test_materialise_writes_to_configured_checkpoint_dir(spark, rows):
    files = materialise(rows((1, 1, "x"))).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_workspace_cleans_up_its_tables_and_restores_session_config(spark, rows):
    existing_df = materialise(rows((1, 1, "x")))
    original_conf = spark.conf.getAll
    original_paths = set(Path(ensure_checkpoint_dir(spark)).iterdir())
    with pytest.raises(InterruptedError), workspace(spark) as checkpoint:
        assert collect_sorted_rows(checkpoint(existing_df)) == [(1, 1, "x")]
        raise InterruptedError
    assert (
        set(Path(ensure_checkpoint_dir(spark)).iterdir()) == original_paths
        and spark.conf.getAll == original_conf
    )


def test_cluster_requires_explicit_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")

"""Tests that keyed tables merge change sets per bucket and match a dict-based reference."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from formcast.operators.cleaning import conform_to_schema
from formcast.session import sql_settings
from formcast.sources import keyed
from formcast.sources.store import STORED_DOCUMENT, Store
from formcast.sources.tables import create_local_dataframe, read_table
from tests.comparing import collect_sorted_rows

ROW_SCHEMA = (
    StructType()
    .add("kind", "string")
    .add("id", "long")
    .add("time", "long")
    .add("day", "string")
)


@pytest.fixture(autouse=True)
def several_buckets(monkeypatch):
    monkeypatch.setattr(keyed, "_LEAST_BUCKET_BYTES", 1)


def find_scans_with_ancestors(node, ancestors=()):
    """Yield the text of each scan in a physical plan with the names of its ancestor nodes."""
    children = [node.children().apply(n) for n in range(node.children().size())]
    if not children:
        yield node.toString(), ancestors
    for child in children:
        yield from find_scans_with_ancestors(child, (*ancestors, node.nodeName()))


def test_documents_base_table_is_read_without_shuffle_or_sort(
    spark, store, awkward_tables
):
    log_df = conform_to_schema(
        read_table(spark, awkward_tables, "player_data"), STORED_DOCUMENT
    )
    for batch_id in range(3):
        store.documents.upsert(log_df.filter(f"pmod(doc_id, 3) = {batch_id}"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
    }
    with sql_settings(spark, settings):
        current_df = store.read_documents(["minutes"])
        scans = list(
            find_scans_with_ancestors(current_df._jdf.queryExecution().executedPlan())
        )
    base_scans = [
        (scan, ancestors) for scan, ancestors in scans if "Bucketed: true" in scan
    ]
    assert (
        len(base_scans) == 2 and sum("history" in scan for scan, _ in base_scans) == 1
    )
    assert not any(
        re.search("Exchange|Sort", " ".join(ancestors)) for _, ancestors in base_scans
    )
    single_batch_table = Store.scratch(spark).documents
    single_batch_table.upsert(log_df)
    assert collect_sorted_rows(current_df, "doc_id") == collect_sorted_rows(
        single_batch_table.read(), "doc_id"
    )
    assert spark.catalog.listTables() == []


def test_random_upserts_with_null_keys_ties_and_compaction_match_dict(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/it's a 100% store")
    table = store.keyed_table(
        "table", ROW_SCHEMA, ["kind", "id"], ["time"], partition_by=["day"]
    )
    table = replace(table, max_change_sets=3)
    rng = random.Random(6)
    expected = {}
    for batch_id in range(6):
        keys = [
            (rng.choice(["a", "", None]), rng.choice([None, *range(9)]))
            for _ in range(25)
        ]
        times = [rng.choice([None, *range(4)]) for _ in keys]
        rows = [
            (*key, time, f"00{time}") for key, time in zip(keys, times, strict=True)
        ]
        with sql_settings(spark, {"spark.sql.shuffle.partitions": str(3 + batch_id)}):
            table.upsert(create_local_dataframe(spark, rows, ROW_SCHEMA))
        for row in rows:
            candidates = row, expected.get(row[:2], row)
            expected[row[:2]] = max(
                candidates, key=lambda record: -1 if record[2] is None else record[2]
            )
        assert sorted(collect_sorted_rows(table.read()), key=repr) == sorted(
            expected.values(), key=repr
        )


def test_written_since_reads_only_files_from_later_versions(spark, store):
    table = store.keyed_table("table", ROW_SCHEMA, ["id"], ["time"])
    for time, ids in enumerate([range(9), [1, 2], [2, 3]]):
        table.upsert(
            create_local_dataframe(spark, [("a", n, time, "") for n in ids], ROW_SCHEMA)
        )
    changes_df = table.written_since(1)
    assert collect_sorted_rows(changes_df, "id", "time") == [(1, 1), (2, 2), (3, 2)]
    assert not any("-from-1" in path for path in changes_df.inputFiles())
    assert table.written_since(3).isEmpty() and table.written_since(0).count() == 9


def test_bucket_count_scales_with_upsert_row_count(spark, store):
    table = replace(
        store.keyed_table("table", ROW_SCHEMA, ["id"], ["time"]), task_rows=10
    )
    log_df = spark.range(200).selectExpr(
        "'a' kind", "nullif(id % 50, 7) id", "id time", "'' day"
    )
    table.upsert(log_df.filter("time < 170"))
    assert int(re.search(r"-in-(\d+)-buckets", table.read().inputFiles()[0])[1]) >= 17
    table.upsert(log_df.filter("time >= 160"))
    assert collect_sorted_rows(table.read(), "time") == [
        (time,) for time in range(150, 200)
    ]

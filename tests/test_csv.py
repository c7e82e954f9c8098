"""Tests for CSV output compatibility, overwrites on rerun, and reading external CSV files."""

import duckdb
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType
from formcast.session import sql_settings
from formcast.sources import csv
from formcast.sources.csv import read_csv, write_csv
from formcast.sources.tables import create_local_dataframe
from tests.comparing import assert_same_table, collect_sorted_rows
from tests.league import NAMES

ROW_SCHEMA = StructType().add("id", "long").add("name", "string")


def make_numbered_rows(spark, count, name_expr, parts=1):
    return spark.range(count, numPartitions=parts).selectExpr(
        "id", f"{name_expr} AS name"
    )


@pytest.mark.parametrize("small_bytes", [0, 1 << 20], ids=["by executors", "directly"])
def test_overwrite_exposes_only_latest_rows_without_deleting_files(
    spark, tmp_path, monkeypatch, small_bytes
):
    output = tmp_path / "a b%20" / "out.csv"
    write_csv(make_numbered_rows(spark, 40, "'old'", parts=4), str(output))
    original_files = set(output.iterdir())
    monkeypatch.setattr(csv, "_SMALL_OUTPUT_BYTES", small_bytes)
    write_csv(make_numbered_rows(spark, 2, "'new'"), str(output))
    assert set(output.iterdir()) == original_files
    assert collect_sorted_rows(spark.read.csv(str(output), header=True)) == [
        ("0", "new"),
        ("1", "new"),
    ]
    assert duckdb.read_csv(f"{output}/*.csv").fetchall() == [(0, "new"), (1, "new")]
    write_csv(make_numbered_rows(spark, 0, "'none'"), str(output))
    assert [part.read_text() for part in output.glob("*.csv")] == ["id,name\n"] * 4


def test_failed_job_preserves_output_and_interrupted_copy_is_detected(
    spark, tmp_path, monkeypatch
):
    output = str(tmp_path / "out.csv")
    write_csv(make_numbered_rows(spark, 1, "'old'"), output)
    with pytest.raises(PySparkException, match="stop"):
        write_csv(make_numbered_rows(spark, 1, "string(raise_error('stop'))"), output)
    assert collect_sorted_rows(read_csv(spark, output, ROW_SCHEMA)) == [(0, "old")]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(csv.files, "copy", lambda *_: 1 / 0)
        write_csv(make_numbered_rows(spark, 1, "'new'"), output)
    with pytest.raises(OSError, match="cut short"):
        read_csv(spark, output, ROW_SCHEMA)
    write_csv(make_numbered_rows(spark, 1, "'new'"), output)
    assert collect_sorted_rows(read_csv(spark, output, ROW_SCHEMA)) == [(0, "new")]


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "part-000000.csv").write_text("mine")
    with pytest.raises(FileExistsError):
        write_csv(make_numbered_rows(spark, 1, "'new'"), str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["mine"]


@pytest.mark.parametrize("breaks", [False, True])
def test_file_is_splittable_unless_values_are_multiline(spark, tmp_path, breaks):
    names = [
        *(name for name in NAMES if breaks or "\n" not in (name or "")),
        "a\rb",
        '"',
        " ",
    ]
    df = create_local_dataframe(
        spark, [(n, names[n % len(names)]) for n in range(3000)], ROW_SCHEMA
    )
    write_csv(df.coalesce(1), f"{tmp_path}/out")
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        loaded_df = read_csv(spark, f"{tmp_path}/out", ROW_SCHEMA)
        assert (loaded_df.rdd.getNumPartitions() > 3) != breaks
        assert_same_table(loaded_df, df)
        limited_df = read_csv(spark, f"{tmp_path}/out", ROW_SCHEMA, first=1700)
        assert_same_table(limited_df, df.where("id < 1700"))


@pytest.mark.parametrize(("label", "ending"), [(None, "\n"), ("the key", "\r\n")])
def test_reads_pandas_csv_with_index_and_row_limit(spark, tmp_path, label, ending):
    path = str(tmp_path / "in.csv")
    pandas_df = pd.DataFrame(
        {"id": [7, 8, 9], "name": ["a", None, "c"]}, index=[5, 3, 1]
    )
    pandas_df.to_csv(path, index_label=label, lineterminator=ending)
    for schema in (ROW_SCHEMA, None):
        loaded_df = read_csv(spark, path, schema, index="row", first=2)
        assert loaded_df.columns == ["row", "id", "name"]
        assert collect_sorted_rows(loaded_df) == [(3, 8, None), (5, 7, "a")]
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, path, StructType.fromDDL("key long, name string"), index="row"
        ).collect()


def test_large_multiline_partition_is_split_into_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv, "_PART_RECORDS", 10)
    df = make_numbered_rows(spark, 35, "concat('a', char(10), id)")
    path = tmp_path / "out"
    write_csv(df, str(path))
    assert [len(pd.read_csv(part)) for part in sorted(path.glob("part-*"))] == [
        10,
        10,
        10,
        5,
    ]
    assert_same_table(read_csv(spark, str(path), ROW_SCHEMA), df)

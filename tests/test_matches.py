"""Tests for deduplicating full match rows to their latest version."""

from formcast.operators import matches
from tests.comparing import assert_same_table


def test_partition_count_scales_with_download_count(spark, monkeypatch):
    monkeypatch.setattr(matches, "_WHOLE_ROWS_PER_TASK", 10)
    columns = (
        "id % 20 element",
        "id % 3 pos",
        "id retrieval_date",
        "nullif(id % 7, 0) minutes",
    )
    downloads_df = spark.range(150).selectExpr(*columns)
    latest_df = matches.get_latest_matches(downloads_df)
    assert latest_df.rdd.getNumPartitions() >= 15
    assert_same_table(latest_df, downloads_df.filter("retrieval_date >= 90"))

"""Tests that ranking and pagination match an in-memory sort."""

import pytest
from pyspark.sql import functions as F

from formcast.operators.documents import diff_successive_documents
from formcast.operators.ranking import (
    range_partition_rows,
    paginate,
    top,
    top_per_group,
    with_rank,
)
from tests.comparing import collect_sorted_rows

SIZE = 120_000


@pytest.fixture(scope="module")
def scores(spark):
    """Return a skewed DataFrame in which a third of the rows have the same score."""
    return spark.range(SIZE).selectExpr(
        "id", "if(id % 3 = 0, 500, id * 7919 % 1000) AS score"
    )


@pytest.fixture(scope="module")
def order(spark):
    return [F.desc("score"), "id"]


@pytest.fixture(scope="module")
def sorted_ids():
    return sorted(
        range(SIZE), key=lambda n: (-(500 if n % 3 == 0 else n * 7919 % 1000), n)
    )


def test_all_rows_are_ranked(scores, order, sorted_ids):
    assert collect_sorted_rows(with_rank(scores, order), "rank", "id") == list(
        enumerate(sorted_ids, 1)
    )


def test_tied_scores_are_split_across_partitions(scores, order):
    tied_df = range_partition_rows(scores, order).filter("score = 500")
    assert tied_df.select("_slice").distinct().count() > 1


def test_top(scores, order, sorted_ids):
    assert collect_sorted_rows(top(scores, order, 3), "rank", "id") == list(
        enumerate(sorted_ids[:3], 1)
    )


def test_top_per_group(scores):
    top_df = top_per_group(scores.filter("score = 500 OR id = 1"), "score", ["id"], 2)
    assert collect_sorted_rows(top_df) == [(500, 1, 0), (500, 2, 3), (919, 1, 1)]


@pytest.mark.parametrize("offset", [0, 400, 110_000, SIZE - 2, SIZE])
def test_paginate(scores, order, sorted_ids, offset):
    expected = list(enumerate(sorted_ids))[offset : offset + 5]
    assert (
        collect_sorted_rows(paginate(scores, order, offset, 5), "row_index", "id")
        == expected
    )


def test_document_diffs_span_partitions_for_skewed_player(spark):
    log_df = spark.range(SIZE).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 0, id) AS player_id",
        "timestamp_ntz'2026-03-01' AS retrieval_date",
        "array(named_struct('total_points', id div 4)) AS history",
    )
    expected = [
        (n, None, 1, 0) if n % 2 or n == 0 else (n, n - 2, 0, int(n % 4 == 0))
        for n in range(SIZE)
    ]
    assert (
        collect_sorted_rows(diff_successive_documents(log_df).drop("player_id"))
        == expected
    )

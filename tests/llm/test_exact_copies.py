import random
import re
from collections import defaultdict

from formcast.llm.exact_copies import with_exact_duplicates
from formcast.session import sql_settings
from tests.llm.corpus import collect_and_check_columns, documents

MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def remove_whitespace(text):
    return re.sub(r"[ \t-\r]", "", text or "")


def assert_duplicate_groups(actual, input_rows):
    groups = defaultdict(list)
    for doc_id, text in input_rows:
        groups[remove_whitespace(text)].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    assert len(actual) == len(input_rows)
    assert len({row.identity for row in actual}) == len(groups)
    for row in actual:
        group = groups[remove_whitespace(row.text)]
        neg_length, *_, keep_id = min(group, key=lambda member: member[:3])
        is_kept = (row.doc_id, len(row.text or "")) == (keep_id, -neg_length)
        assert (row.keep_id, row.group_size, row.kept) == (keep_id, len(group), is_kept)


def test_group_ids_are_correct_and_independent_of_hot_block_partitioning(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab \n", k=rng.randint(0, 14))) for _ in range(400)]
    rows = list(enumerate(texts + ["abab abab a"] * 300))
    with sql_settings(spark, MANY_TASKS_CONF):
        partitioned_rows = collect_and_check_columns(
            with_exact_duplicates(documents(spark, rows), block_size=2)
        )
    assert_duplicate_groups(partitioned_rows, rows)
    coalesced_rows = with_exact_duplicates(
        documents(spark, rows[::-1]), block_size=2
    ).collect()
    assert sorted(partitioned_rows) == sorted(coalesced_rows)


def test_groups_edge_case_rows(spark):
    long_text = "ü0123456789" * 20_000
    rows = [
        *[(1, None), (2, ""), (3, " \t\r\n\v\f")],
        *[(5, "a b"), (4, "ab "), (6, "A b"), (7, "a\xa0b"), (None, " ab")],
        *[
            (8, long_text),
            (9, long_text + " "),
            (10, long_text[:-1] + "x"),
            (11, long_text[:-1]),
        ],
        *[
            (12, "x" * 2000),
            (12, "x" * 2000),
            (12, "y" * 2000),
            (None, "alone"),
            (None, "a lone"),
        ],
    ]
    actual = collect_and_check_columns(with_exact_duplicates(documents(spark, rows)))
    assert_duplicate_groups(actual, rows)
    assert {row.keep_id for row in actual if row.doc_id in (1, 5, 8)} == {3, 4, 9}


def test_empty_input_returns_no_rows(spark):
    assert collect_and_check_columns(with_exact_duplicates(documents(spark, []))) == []

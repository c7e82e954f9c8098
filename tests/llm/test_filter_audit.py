"""Test counts from merged posting lists against sequential filtering. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formcast.llm.filter_audit import audit_filters, build_posting_lists
from formcast.llm.filter_rules import standard_filters, compute_text_metrics
from formcast.llm.postings import difference, union
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents

ID_SETS = st.sets(st.integers(-5, 60) | st.integers())


@given(st.lists(ID_SETS, max_size=6))
def test_union_matches_set_union(id_sets):
    assert union([sorted(ids) for ids in id_sets]) == sorted(set().union(*id_sets))


@given(ID_SETS, ID_SETS)
def test_difference_matches_set_difference(ids, excluded_ids):
    assert difference(sorted(ids), sorted(excluded_ids)) == sorted(ids - excluded_ids)


def test_galloping_search_skips_long_runs():
    class AccessCountingList(list):
        looks = 0

        def __getitem__(self, index):
            self.looks += 1
            return super().__getitem__(index)

    ids = AccessCountingList(range(100_000))
    assert (
        len(difference(ids, [70_000])) == 99_999
        and len(union([ids, [70_000]])) == 100_000
    )
    assert ids.looks < 100


def reference_audit(rows, names):
    """Compute the expected audit from (group key, failed filters, is marked) rows."""
    result = []
    for group_key in {row[0] for row in rows}:
        group_rows, steps, shapley = (
            [row[1:] for row in rows if row[0] == group_key],
            [],
            Counter(),
        )
        for order in permutations(names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed = [
                    is_marked for failed, is_marked in remaining if name in failed
                ]
                remaining = [row for row in remaining if name not in row[0]]
                failing = [failed for failed, _ in group_rows if name in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count(name),
                )
                steps.append(
                    (name, (group_key, list(order), step, *counts, sum(removed)))
                )
                shapley[name] += len(removed)
        result += [(*row, shapley[name]) for name, row in steps]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Generate documents whose text consists of the names of the filters they fail."""
    rng = random.Random(3)
    random_rows = [
        (
            rng.choice([None, 7, rng.getrandbits(63), -i]),
            "".join(name for name in "wxy" if rng.random() < 0.4)
            or rng.choice(["", None]),
            rng.choice(["hot", "hot", "hot", "small", "", None]),
            rng.choice([True, False, None]),
        )
        for i in range(400)
    ]
    return [*random_rows, *random_rows[:20], (1, "", "clean", True)]


FILTERS = "wxyz"


def make_filter_conditions():
    return {name: F.col("text").contains(name) for name in FILTERS}


def table(spark, rows):
    return documents(spark, rows, "source string, marked boolean").withColumn(
        "part", F.lit(1)
    )


@pytest.mark.parametrize("length", [7, 10_000])
def test_audit_matches_sequential_filtering_for_all_orders(spark, rows, length):
    losses = {"lost": F.col("marked")}
    audit_df = audit_filters(
        table(spark, rows), make_filter_conditions(), losses, range_documents=length
    )
    reference_rows = [
        (source or "", text or "", bool(is_marked))
        for _, text, source, is_marked in rows
    ]
    assert collect_sorted_rows(audit_df) == reference_audit(reference_rows, FILTERS)


def test_selected_orders_match_full_audit(spark, rows):
    all_rows = collect_sorted_rows(
        audit_filters(table(spark, rows), make_filter_conditions())
    )
    selected_rows = collect_sorted_rows(
        audit_filters(table(spark, rows), make_filter_conditions(), orders=["ywzx"])
    )
    assert selected_rows == [row for row in all_rows if row[1] == list("ywzx")]
    with pytest.raises(ValueError, match="once"):
        audit_filters(table(spark, rows), make_filter_conditions(), orders=["ww"])


def test_skewed_group_is_split_into_sorted_ranges_indexing_failed_documents(spark):
    docs_df = spark.range(3000).selectExpr("id * 7 % 3000 AS doc_id", "'hot' AS source")
    postings_df = build_posting_lists(
        docs_df, [F.expr("doc_id % 5 = 0")], range_documents=100
    )
    ranges = postings_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(len(row.doc_ids) for row in ranges) <= 100
    assert [row.doc_ids[n] for row in ranges for n in row.failing[0]] == list(
        range(0, 3000, 5)
    )


def test_empty_input_returns_no_rows(spark):
    metrics_df = compute_text_metrics(table(spark, []))
    assert audit_filters(metrics_df, standard_filters(), part="part").collect() == []


def test_standard_filters_at_boundary_values(spark):
    def make_text(n_distinct, n_words):
        return "\v".join(f"w{n % n_distinct}" for n in range(n_words))

    texts = [
        make_text(49, 49),
        make_text(50, 50),
        make_text(65, 100),
        make_text(64, 100),
        None,
        "",
        " \r\n",
    ]
    texts += [
        "A" + "é" * 19,
        "A" + "É" * 18,
        "a A a\xa0a",
        "a|b",
        make_text(9, 300_000),
        "a|b",
    ]
    rows = [(n, text, f"s{n % 2}", None) for n, text in enumerate(texts)]
    rows += [rows[0], rows[-1], (None, texts[1], None, None)]

    def get_expected_flags(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
        return (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            text in [earlier or "" for earlier in texts[: doc_id or 0]],
        )

    flags_df = compute_text_metrics(table(spark, rows)).select(
        "doc_id", *standard_filters().values()
    )
    assert Counter(map(tuple, flags_df.collect())) == Counter(
        (r[0], *get_expected_flags(*r[:2])) for r in rows
    )

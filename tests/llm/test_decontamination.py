import random
import re

import pytest

from formcast.llm import shared_arrays
from formcast.llm.decontamination import with_contamination
from formcast.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    collect_and_check_columns,
    documents,
    get_executed_plan,
    generate_prose,
)


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, ngram_size):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        length = min(ngram_size, len(item_words))
        ngrams = [
            item_words[n : n + length]
            for n in range(len(item_words) - length + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@pytest.mark.parametrize("automaton_text_bytes", [10**6, 150])
def test_hits_match_brute_force_ngram_search(spark, automaton_text_bytes):
    rng = random.Random(5)

    def generate_text(length):
        separators = [" ", ", ", "_", "\n"]
        return "".join(
            rng.choice("abcAéÉ") + rng.choice(separators) for _ in range(length)
        )

    items = [(n, generate_text(rng.randint(3, 9))) for n in range(25)]
    items += [
        (3, generate_text(5)),
        (None, "b b b"),
        (30, None),
        (31, " ?! "),
        items[0],
    ]
    rows = [(n, generate_text(rng.randint(0, 120))) for n in range(60)] + [
        (None, None),
        (7, ""),
    ]
    actual = with_contamination(
        documents(spark, rows + rows[:2]),
        benchmark(spark, items),
        window=4,
        automaton_text_bytes=automaton_text_bytes,
    )
    actual = collect_and_check_columns(actual)
    assert len(actual) == len(rows) + 2 and {row.contaminated for row in actual} == {
        True,
        False,
    }
    for row in actual:
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_contamination(
            row.text, items, 4
        )
        assert row.contaminated == (row.n_hit > 0 and 20 * row.n_hit >= row.n_words)


def test_passage_offsets_refer_to_original_text(spark):
    schema = "item_id string, q string, a string"
    items_df = create_local_dataframe(
        spark, [("q1", "Who wrote it?", "Zoë did")], schema
    )
    rows = [
        (1, "😀 so... WHO -- wrote\nit! Maybe (zoë, DID)? whowrote it"),
        (2, "pad " * 300_000 + "Zoë did"),
        (3, "pad " * 38 + "Zoë did"),
        (4, "pad " * 39 + "Zoë did"),
    ]
    result_df = with_contamination(documents(spark, rows), items_df, ["q", "a"])
    actual = sorted(result_df.collect())
    passages = [
        [row.text[span.start : span.end] for span in row.passages] for row in actual
    ]
    assert passages == [["WHO -- wrote\nit", "zoë, DID"], *[["Zoë did"]] * 3]
    assert [row.contaminated for row in actual] == [True, False, True, False]
    assert "Exchange" not in get_executed_plan(result_df)


def test_empty_tables(spark):
    (row,) = with_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
    empty_df = with_contamination(documents(spark, []), benchmark(spark, [(1, "a")]))
    assert collect_and_check_columns(empty_df) == []


def test_ngrams_do_not_cross_document_boundaries(spark):
    rows = [
        (1, "so red"),
        (2, None),
        (3, "fox ran"),
        (4, "red"),
        (5, "fox"),
        (6, "Red fox"),
    ]
    single_partition_df = documents(spark, rows).coalesce(1)
    result_df = with_contamination(
        single_partition_df, benchmark(spark, [(1, "red fox")])
    )
    assert [row.doc_id for row in result_df.collect() if row.n_hit] == [6]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30], ids=["mapped", "broadcast"])
def test_large_benchmark_uses_single_scan_without_join(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(shared_arrays, "_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    items = [(n, generate_prose(rng, 40)) for n in range(9000)]
    rows = [
        (1, f"{generate_prose(rng, 90)} {items[4321][1]}"),
        (2, generate_prose(rng, 500)),
    ]
    result_df = with_contamination(documents(spark, rows), benchmark(spark, items))
    assert sum(len(text) for _, text in items) > 2_000_000
    actual = [(row.n_hit, row.item_ids) for row in sorted(result_df.collect())]
    assert actual == [(40, ["4321"]), (0, [])]
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Join" not in get_executed_plan(result_df)

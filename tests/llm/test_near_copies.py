import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.llm import near_copies
from formcast.llm.bitmaps import parity_bitmap
from formcast.llm.bloom import MAX_FILTER_BYTES, bloom_might_contain
from formcast.llm.components import connected_components
from formcast.llm.frequencies import MAX_FAN_OUT, build_butterfly_network
from formcast.llm.near_copies import drop_near_duplicates, near_duplicate_components
from formcast.llm.shingles import BLOCK_BYTES, block_number, shingle_profiles
from formcast.session import sql_settings
from formcast.sources.scratch import materialise, workspace
from formcast.sources.tables import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import collect_and_check_columns, documents, generate_words


def brute_force_clusters(rows, width=5, percent=75):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(min(len(words), max(len(words) - width + 1, 1)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    valid_docs = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
        if doc_id is not None and shingles
    ]
    for (left, a), (right, b) in itertools.combinations(valid_docs, 2):
        overlap = len(a & b)
        if 100 * overlap >= percent * (len(a) + len(b) - overlap):
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                node: min_id if old_id == max_id else old_id
                for node, old_id in component_ids.items()
            }
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def generate_near_duplicates(rng, count):
    """Generate texts by randomly editing earlier ones, so many pairs are near the similarity threshold."""
    footer = generate_words(rng, 15)
    texts = [generate_words(rng, rng.randint(20, 90)) + footer for _ in range(8)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 3)] = generate_words(
                rng, rng.randint(0, 3)
            )
        texts.append(words)
    return list(zip(rng.sample(range(1000, 9000), count), map(" ".join, texts)))


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " \n"), (4, None)],
    *[(5, "Two words"), (6, "two\tWORDS "), (7, "École"), (8, "école")],
    *[
        (9, make_numbered_words(0, 8)),
        (10, make_numbered_words(0, 7)),
        (11, make_numbered_words(4, 9)),
    ],
    *[(12, make_numbered_words(100, 204)), (13, make_numbered_words(100, 178))],
    *[
        (None, "two words"),
        (-(2**40), make_numbered_words(1000, 60_000)),
        (2**40, make_numbered_words(1200, 60_100)),
    ],
    *[(20, "one text"), (21, "one text"), (21, "another text"), (22, "another text")],
    *[(23, "said twice"), (23, "said twice")],
]


def test_components_match_brute_force_clustering(spark):
    rows = generate_near_duplicates(random.Random(1), 250) + EDGE_CASE_ROWS
    actual = collect_sorted_rows(
        near_duplicate_components(documents(spark, rows), block_bytes=60_000)
    )
    assert sorted(actual, key=repr) == sorted(brute_force_clusters(rows), key=repr)
    component_ids = {doc_id: component_id for doc_id, _, component_id in actual}
    assert [component_ids[n] for n in (2, 4, 6, 8, 10, 13, 22, None)] == [
        2,
        4,
        5,
        8,
        9,
        13,
        20,
        None,
    ]


def test_second_pass_alone_finds_all_edges(spark, monkeypatch):
    empty_pairs_df = create_local_dataframe(spark, [], "left long, right long")
    monkeypatch.setattr(near_copies, "_central_pairs", lambda *_: empty_pairs_df)
    monkeypatch.setattr(near_copies, "_LANE_GROUPS", 2)
    rows = generate_near_duplicates(random.Random(2), 120)
    result_df = near_duplicate_components(
        documents(spark, rows), width=3, percent=85, lane_members=1
    )
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_clusters(rows, width=3, percent=85)
    )


def test_salts_large_group_and_prunes_candidate_pairs(spark):
    """Group 0 has 60 similar sets. In group 100, only the leader is similar to them."""
    hashes = np.random.default_rng(1).bit_generator.random_raw((66, 200)).view(np.int64)
    overlaps = {
        **dict.fromkeys([*range(60), 100], 190),
        **dict.fromkeys(range(101, 105), 130),
    }
    rows = []
    for (node, overlap), node_hashes in zip(overlaps.items(), hashes[1:], strict=True):
        bitmap = parity_bitmap(np.append(hashes[0, :overlap], node_hashes[overlap:]))
        rows.append(
            (node, node // 100 * 100, node // 100 * 100, 200, 200, bitmap.tolist())
        )
    schema = "node long, leader long, component long, size long, n_shared int, bitmap array<long>"
    members_df = near_copies._with_salt_count(
        create_local_dataframe(spark, rows, schema), 10, materialise
    )
    assert collect_sorted_rows(members_df.select("leader", "n_lanes").distinct()) == [
        (0, 6),
        (100, 1),
    ]

    group_struct = F.struct("leader", "component", "n_lanes")
    group_pairs_df = materialise(
        members_df.agg(
            F.min(group_struct).alias("first"), F.max(group_struct).alias("second")
        )
    )
    pairs_df = near_copies._candidate_member_pairs(group_pairs_df, members_df, 75)
    assert collect_sorted_rows(pairs_df, "left", "right") == [
        (node, 100) for node in range(60)
    ]


@pytest.mark.parametrize("hot", ["id", "null id", "text"])
def test_blocks_are_balanced_with_skewed_id_or_text(spark, hot):
    ids = {"id": [7] * 2000, "null id": [None] * 2000, "text": range(2000)}[hot]
    rows = [
        (doc_id, "one text" if hot == "text" else f"text {n}")
        for n, doc_id in enumerate(ids)
    ]
    sizes = [
        size
        for _, size in documents(spark, rows)
        .groupBy(block_number(20))
        .count()
        .collect()
    ]
    assert len(sizes) == 20 and max(sizes) < 150


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(3).sample(range(500), 100)
    edges_df = create_local_dataframe(
        spark, itertools.pairwise(nodes), "left long, right long"
    )
    with workspace(spark) as checkpoint:
        actual = collect_sorted_rows(connected_components(edges_df, checkpoint))
    assert actual == [(node, min(nodes)) for node in sorted(nodes)[1:]]


def test_three_level_aggregation_matches_single_level_profiles(spark):
    rows = generate_near_duplicates(random.Random(7), 150)
    block_bytes = sum(len(text.encode()) + 64 for _, text in rows) // 64 + 1
    single_level, multi_level = (
        sorted(
            shingle_profiles(
                documents(spark, rows), 5, 75, block_bytes, fan_out
            ).collect()
        )
        for fan_out in (64, 5)
    )
    assert build_butterfly_network(64, 5) == (4, 3)
    assert multi_level == single_level and any(row.shared for row in multi_level)


@pytest.mark.parametrize("terabytes", [0.001, 1, 100])
def test_block_fan_out_is_bounded_regardless_of_corpus_size(terabytes):
    n_blocks = int(terabytes * 2**40 / BLOCK_BYTES)
    network = build_butterfly_network(n_blocks)
    random_hashes = np.random.default_rng(0).bit_generator.random_raw
    counters = np.unique(network.counters(random_hashes(600_000)))
    rows = network.send(n_blocks - 1, counters, np.full(len(counters), 2))
    assert len(rows) <= MAX_FAN_OUT and network.radix**network.levels >= n_blocks
    assert (network.lookup(rows)(counters) == 2).all()


@pytest.mark.parametrize("filter_bytes", [8, MAX_FILTER_BYTES])
def test_keeps_one_complete_row_per_component(spark, filter_bytes):
    duplicate_id_rows = [
        (None, "two words"),
        (None, "no id either"),
        (1, "a second text"),
        (1, None),
    ]
    duplicate_text_rows = [(1000 + n, "one text") for n in range(200)]
    docs_df = documents(spark, EDGE_CASE_ROWS + duplicate_id_rows + duplicate_text_rows)
    deduped_rows = collect_and_check_columns(
        drop_near_duplicates(docs_df, filter_bytes=filter_bytes)
    )
    expected = [None, None, -(2**40), 1, 1, 2, 3, 4, 5, 7, 8, 9, 11, 12, 13, 20, 23]
    assert sorted((row.doc_id for row in deduped_rows), key=repr) == sorted(
        expected, key=repr
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10).select(F.nullif("id", F.lit(0)))
    probe_df = spark.range(100_000).select(F.nullif("id", F.lit(0)).alias("id"))
    matched_df = probe_df.filter(bloom_might_contain(F.col("id"), keys_df))
    assert keys_df.exceptAll(matched_df).isEmpty() and matched_df.count() < 11_000


def shuffled_texts(node):
    children = (node.children().apply(n) for n in range(node.children().size()))
    shuffles_text = (
        node.nodeName() == "Exchange" and "text#" in node.output().toString()
    )
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value() if shuffles_text else 0
    )
    return records_written + sum(map(shuffled_texts, children))


def test_most_texts_bypass_final_join(spark):
    docs_df = materialise(
        spark.range(5000).selectExpr("id AS doc_id", "sha(string(id % 4500)) text")
    )
    deduped_df = drop_near_duplicates(docs_df)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with sql_settings(spark, settings):
        assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(4500))
        assert (
            500 <= shuffled_texts(deduped_df._jdf.queryExecution().executedPlan()) < 600
        )


def test_empty_input_returns_no_rows(spark):
    result_df = near_duplicate_components(documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id"]
        and result_df.isEmpty()
    )


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError):
        near_duplicate_components(documents(spark, []), percent=0)

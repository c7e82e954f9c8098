import hashlib
from collections import Counter

import pytest
import xxhash

from formcast.llm.sharding import (
    TABLE_SIZE,
    build_lookup_table,
    with_shard,
    write_shards,
)
from tests.llm.corpus import collect_and_check_columns, documents, get_executed_plan


def test_lookup_table_is_balanced_and_order_independent():
    table = build_lookup_table(range(64))
    assert set(Counter(table).values()) == {1024, 1025}
    assert table == build_lookup_table([*reversed(range(64)), 3])


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(20))
    after = build_lookup_table(set(range(20)) - {7})
    n_reassigned = sum(old != new for old, new in zip(before, after) if old != 7)
    assert 7 not in after and n_reassigned < 0.01 * TABLE_SIZE


@pytest.mark.parametrize(
    "shards, size", [([], 7), (range(3), 9), (range(8), 7), ([1], 15_485_863)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_sharded_rows_match_lookup_table_and_round_trip(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(2000)]
    rows += [(None, None), (None, ""), (5, "text 5"), (-(2**62), "long " * 300_000)]
    sharded_df = with_shard(documents(spark, rows), range(4), table_size=101)
    assert "Exchange hashpartitioning" not in get_executed_plan(sharded_df)
    actual = collect_and_check_columns(sharded_df)
    table = build_lookup_table(range(4), 101)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(row.shard == table[row.slot] for row in actual)
    assert len({(row.doc_id, row.shard) for row in actual}) == 2002
    assert all(
        400 < size < 600 for size in Counter(row.shard for row in actual).values()
    )

    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert Counter(written_df.collect()) == Counter(actual)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4


def test_shard_assignment_matches_reference_maglev_hashing(spark):
    def build_preference_list(shard):
        digest = hashlib.sha256(f"shard {shard}".encode()).hexdigest()
        offset = int(digest[:32], 16)
        stride = int(digest[32:], 16) % 52 + 1
        return [slot % 53 for slot in range(offset, offset + 53 * stride, stride)]

    shards = [2, 5, 11]
    free_slots = set(range(53))
    shard_by_slot = {}
    for step in range(53):
        shard = shards[step % len(shards)]
        free_slots.remove(
            slot := min(free_slots, key=build_preference_list(shard).index)
        )
        shard_by_slot[slot] = shard
    sharded_df = with_shard(
        documents(spark, [(n, "") for n in range(-9, 400)]), shards, table_size=53
    )
    for row in sharded_df.collect():
        id_hash = int.from_bytes(
            xxhash.xxh64_digest(str(row.doc_id).encode(), seed=42), signed=True
        )
        assert row.shard == shard_by_slot[id_hash % 53]


def test_empty_input_returns_no_rows(spark, tmp_path):
    sharded_df = with_shard(documents(spark, []), range(4), table_size=101)
    assert (
        collect_and_check_columns(write_shards(sharded_df, str(tmp_path / "shards")))
        == []
    )

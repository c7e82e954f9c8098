"""Assign documents to shards using a consistent-hashing lookup table.

The table follows Eisenbud et al., "Maglev" (2016). Each shard derives a slot preference list from
its id, and the shards claim their next free slot in round-robin order. Slot counts therefore differ
by at most one, and adding or removing a shard reassigns few of the other shards' slots.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.columns import unique_column_name
from formcast.sources.tables import create_local_dataframe

TABLE_SIZE = 65_537

# The table is broadcast. This limit (about 16 MB) allows 100 slots per shard for 10,000 shards.
MAX_TABLE_SIZE = 1_000_003


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Yield slots in the shard's preference order; any stride covers all if ``size`` is prime."""
    digest = hashlib.sha256(f"shard {shard}".encode()).digest()
    offset = int.from_bytes(digest[:16])
    stride = int.from_bytes(digest[16:]) % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Map each of ``size`` slots to a shard, independent of the order of ``shards``."""
    preferences = {
        shard: _slot_permutation(shard, size) for shard in sorted(set(shards))
    }
    if not (0 < len(preferences) <= size <= MAX_TABLE_SIZE and _is_prime(size)):
        raise ValueError(
            f"Need a shard, and a prime size from their number to {MAX_TABLE_SIZE}"
        )
    table = [None] * size
    for shard in itertools.islice(itertools.cycle(preferences), size):
        table[next(slot for slot in preferences[shard] if table[slot] is None)] = shard
    return table


def with_shard(
    documents: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that the ``key`` column hashes to and the ``shard`` that owns it.

    Each row needs one hash and one lookup, with no shuffle. Rows with the same key, including
    null, go to the same shard. The text is not used unless it is the key. Empty input gives empty
    output, and only existing ``slot`` and ``shard`` columns are overwritten.
    """
    slot_col = unique_column_name(documents, "slot")
    shard_col = unique_column_name(documents, "owner")
    entries = enumerate(build_lookup_table(shards, table_size))
    lookup = create_local_dataframe(
        documents.sparkSession, entries, f"{slot_col} int, {shard_col} int"
    )
    slot_expr = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(table_size)).cast(
        "int"
    )
    sharded = documents.withColumn(slot_col, slot_expr).join(
        F.broadcast(lookup), slot_col
    )
    return sharded.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(shard_col)}
    ).drop(slot_col, shard_col)


def repartition_by_shard(sharded: DataFrame) -> DataFrame:
    """Repartition by shard and sort by slot; large shards are split across several tasks."""
    return sharded.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write :func:`with_shard` output to a new ``path``, partitioned by shard, and read it back."""
    repartition_by_shard(sharded).write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)

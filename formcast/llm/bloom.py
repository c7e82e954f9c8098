"""A size-bounded Bloom filter for pruning most non-matching rows before a join."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BYTES = 64 << 20

# Four keys per 64-bit word and four bits set per key give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def _word_index_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    key_hash, mask = F.xxhash64(key), F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words, mask


def bloom_might_contain(
    key: Column, keys_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Test ``key`` against a Bloom filter built from the single column of ``keys_df``.

    There are no false negatives, even for null keys, and false positives are rare. Both columns
    must have the same type. The false positive rate rises beyond ``max_bytes / 2`` keys.
    """
    n_words = max(min(math.ceil(keys_df.count() / _KEYS_PER_WORD), max_bytes // 8), 1)
    word_index, mask = _word_index_and_mask(keys_df[0], n_words)
    word_indices, word_values = (
        keys_df.groupBy(word_index).agg(F.bit_or(mask)).toArrow().columns
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[word_indices.to_numpy()] = word_values.to_numpy()
    broadcast_bitset = keys_df.sparkSession.sparkContext.broadcast(bitset)

    def might_contain(indices: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            masks.to_numpy() & ~broadcast_bitset.value[indices.to_numpy()] == 0
        )

    return F.arrow_udf(might_contain, "boolean")(*_word_index_and_mask(key, n_words))

"""Compute each document's word shingles, sorted by ascending document frequency.

Sorting needs the document frequency of every shingle in the corpus, which is too large to broadcast
and expensive to shuffle row by row. Instead, documents are hash-partitioned into *blocks* of a few
megabytes, and each block looks up its shingles through :mod:`~formcast.llm.frequencies`.
An overestimated frequency adds work but never causes a missed match.
"""

import math
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.bitmaps import parity_bitmap
from formcast.llm.columns import whole_text
from formcast.llm.frequencies import (
    MAX_FAN_OUT,
    MESSAGE_SCHEMA,
    ButterflyNetwork,
    build_butterfly_network,
)
from formcast.llm.words import (
    GOLDEN_GAMMA,
    WHITESPACE_TRANSLATION,
    chunks,
    distinct_per_text,
    encode_utf8,
    mix64,
    lengths_to_offsets,
    split_words,
)

BLOCK_BYTES = 4 << 20

_PROFILE_SCHEMA = (
    "doc_id long, size long, set_key binary, group_key binary, shared array<long>,"
    " bitmap array<long>"
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets."""
    words = split_words(encode_utf8(texts), WHITESPACE_TRANSLATION)
    n_words = words.counts()
    # Zero-pad after each text so that one with fewer than `width` words still yields a shingle.
    padding = width - 1
    padded = np.zeros(len(words.starts) + padding * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.starts)) + padding * words.owners()] = words.hashes()
    windows = np.zeros(len(padded) - padding, np.uint64)
    for position in range(width):
        windows = windows * GOLDEN_GAMMA + padded[position : position + len(windows)]
    counts = np.minimum(n_words, np.maximum(n_words - padding, 1))
    offsets = lengths_to_offsets(counts)
    shifts = words.offsets[:-1] + padding * np.arange(len(texts)) - offsets[:-1]
    hashes = mix64(windows[np.arange(offsets[-1]) + np.repeat(shifts, counts)])
    return distinct_per_text(hashes, offsets)[:2]


def _count_block_shingles(
    block: pa.Table, width: int, network: ButterflyNetwork
) -> pa.Table:
    texts = block["text"].combine_chunks()
    counters = [
        network.counters(shingle_sets(texts[chunk], width)[0])
        for chunk in chunks(texts)
    ]
    histogram = np.unique(np.concatenate(counters), return_counts=True)
    return network.send(block["block"][0].as_py(), *histogram)


def _digest(size: int, shingles: np.ndarray) -> bytes:
    return blake2b(size.to_bytes(8) + shingles.tobytes(), digest_size=16).digest()


def _profile_block(
    block: pa.Table,
    totals: pa.Table,
    width: int,
    network: ButterflyNetwork,
    percent: int,
) -> pa.Table:
    lookup_frequencies = network.lookup(totals)
    texts = block["text"].combine_chunks()
    profiles = []
    for chunk in chunks(texts):
        shingles, offsets = shingle_sets(texts[chunk], width)
        frequencies = lookup_frequencies(network.counters(shingles))
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            size = end - start
            n_shared = np.count_nonzero(frequencies[start:end])
            min_overlap = -(-percent * size // 100)
            if n_shared == 0 or n_shared < min_overlap:
                profiles.append((size, None, None, None, None))
                continue
            order = np.argsort(frequencies[start:end], kind="stable")[size - n_shared :]
            doc_shingles = shingles[start:end].view(np.int64)
            shared = doc_shingles[order]
            keys = _digest(size, doc_shingles), _digest(
                size, shared[: n_shared - min_overlap + 1]
            )
            profiles.append((size, *keys, shared, parity_bitmap(shared)))
    types = (
        pa.int64(),
        pa.binary(),
        pa.binary(),
        pa.list_(pa.int64()),
        pa.list_(pa.int64()),
    )
    columns = map(pa.array, zip(*profiles, strict=True), types)
    names = ["doc_id", "size", "set_key", "group_key", "shared", "bitmap"]
    return pa.table([block["doc_id"], *columns], names)


def block_number(n_blocks: int) -> Column:
    """Assign a block by hashing both id and text, so duplicates of either do not cause skew."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")


def shingle_profiles(
    documents: DataFrame,
    width: int,
    percent: int,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Build document profiles for a prefix-filter join with a similarity threshold of ``percent``.

    ``size`` is the number of distinct shingles, and ``shared`` lists those also found in other
    documents, rarest first. Shingles unique to the document sort before these, but cannot match and
    are omitted. ``bitmap`` is the parity bitmap of ``shared``. ``set_key`` is equal for identical
    sets, and ``group_key`` for sets with the same size and prefix. These four columns are null if
    the document shares too few shingles to match any other.
    """
    texts = documents.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    n_bytes = (
        texts.agg(F.sum(F.octet_length("text") + F.lit(64).cast("long"))).first()[0]
        or 0
    )
    cores = documents.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / block_bytes), cores)
    blocks = texts.withColumn("block", block_number(n_blocks)).groupBy("block")

    network = build_butterfly_network(n_blocks, max_fan_out)
    count_shingles = partial(_count_block_shingles, width=width, network=network)
    build_profiles = partial(
        _profile_block, width=width, network=network, percent=percent
    )
    totals = network.answers(
        blocks.applyInArrow(lambda block: count_shingles(block), MESSAGE_SCHEMA)
    )
    cogrouped = blocks.cogroup(totals.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda block, block_totals: build_profiles(block, block_totals), _PROFILE_SCHEMA
    )

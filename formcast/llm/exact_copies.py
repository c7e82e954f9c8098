"""Exact duplicate detection using ranks instead of hashes, so distinct texts can never collide.

This is the doubling algorithm of Karp, Miller and Rosenberg (1972). Texts are split into fixed-size
blocks, and each distinct block is identified by its dense rank in sorted order (the ``name``
column). Adjacent ranks are then paired and ranked again, until each text is reduced to one rank.
Two texts are equal if and only if they finish at the same level with the same rank.

No record is larger than a block, and rows are range-partitioned by block *and* document, so a
heavily duplicated block is spread across tasks instead of causing skew.
"""

import hashlib
import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.columns import left_join_lookup, row_key, whole_text
from formcast.llm.words import (
    WHITESPACE,
    chunks,
    encode_utf8,
    lengths_to_offsets,
    chunked_text_udf,
)
from formcast.session import sql_settings
from formcast.sources.scratch import Materializer, materialise, workspace
from formcast.sources.tables import create_local_dataframe

BLOCK_SIZE = 512

# Range partitioning samples entire blocks to choose its bounds, so keep the sample small.
_RANGE_SAMPLING_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20"
}

# Each row is block ``place`` of ``n_pieces`` in a text shared by ``n_rows`` rows with the same id.
_TEXT_KEY_COLUMNS = ["doc_id", "variant", "n_chars"]
_BLOCK_SCHEMA = (
    "doc_id long, variant long, n_chars long, n_rows long, n_pieces long, place long"
)
_RANKED_BLOCK_SCHEMA = f"{_BLOCK_SCHEMA}, task long, rank long, edge binary"


def _remove_whitespace(texts: pa.Array) -> list[bytes]:
    return [text.translate(None, WHITESPACE) for text in encode_utf8(texts)]


def sha256_without_whitespace(text: Column) -> Column:
    """Return the SHA-256 hex digest of a non-null ``text`` with ASCII whitespace removed."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(data).hexdigest() for data in _remove_whitespace(texts)],
            pa.string(),
        )

    return chunked_text_udf(hash_texts, "string")(text)


def _cut(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Remove whitespace and split texts into one row per block; an empty text gives one empty block."""
    for rows in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        blocks = [
            [
                text[start : start + block_size]
                for start in range(0, len(text) or 1, block_size)
            ]
            for text in _remove_whitespace(rows["text"])
        ]
        counts = np.array([len(text_blocks) for text_blocks in blocks], np.int64)
        row_indices = np.repeat(np.arange(len(rows)), counts)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(row_indices),
                "variant": rows["variant"].take(row_indices),
                "n_chars": pc.utf8_length(rows["text"])
                .cast(pa.int64())
                .take(row_indices),
                "n_rows": np.ones(len(row_indices), np.int64),
                "n_pieces": counts[row_indices],
                "place": np.arange(len(row_indices))
                - lengths_to_offsets(counts)[row_indices],
                "content": pa.array(itertools.chain.from_iterable(blocks), pa.binary()),
            }
        )


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``content`` with its zero-based dense rank within a sorted partition.

    The first and last rows keep their content in ``edge`` for comparison across partitions.
    """
    partition_id = TaskContext.get().partitionId()
    rank = -1
    previous = None
    for batch, next_batch in itertools.pairwise(
        itertools.chain(filter(len, batches), [None])
    ):
        contents = batch["content"]
        differs = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        ranks = rank + np.cumsum(np.append(contents[0].as_py() != previous, differs))
        boundaries = [None] * len(batch)
        if previous is None:
            boundaries[0] = contents[0].as_py()
        rank, previous = ranks[-1], contents[-1].as_py()
        if next_batch is None:
            boundaries[-1] = previous
        yield (
            batch.drop_columns("content")
            .append_column("task", pa.array(np.full(len(batch), partition_id)))
            .append_column("rank", pa.array(ranks))
            .append_column("edge", pa.array(boundaries, pa.binary()))
        )


def _rank_blocks(blocks: DataFrame, materializer: Materializer) -> DataFrame:
    """Add a ``name`` column holding the global dense rank of each block's content."""
    partitioned = blocks.repartitionByRange("content", "doc_id", "place")
    ordered = partitioned.sortWithinPartitions("content")
    ranked = materializer(ordered.mapInArrow(_rank, _RANKED_BLOCK_SCHEMA))
    boundaries = (
        ranked.filter(F.col("edge").isNotNull())
        .select("task", "rank", "edge")
        .collect()
    )
    offsets, global_rank, previous = {}, -1, None
    for partition_id, rank, content in sorted(boundaries):
        global_rank = (
            offsets.setdefault(partition_id, global_rank + (content != previous)) + rank
        )
        previous = content
    offsets_df = create_local_dataframe(
        blocks.sparkSession, offsets.items(), "task long, first_name long"
    )
    return ranked.join(F.broadcast(offsets_df), "task").withColumn(
        "name", F.expr("first_name + rank")
    )


def _pair_adjacent_blocks(ranked: DataFrame) -> DataFrame:
    """Build the next level's blocks from pairs of adjacent ranks; a text's last rank may be unpaired."""
    is_even = F.col("place") % 2 == 0
    ranks = F.max(F.when(is_even, F.col("name"))), F.max(
        F.when(~is_even, F.col("name"))
    )
    pair_keys = F.expr("(n_pieces + 1) div 2 AS n_pieces"), F.expr(
        "place div 2 AS place"
    )
    pairs = ranked.groupBy(*_TEXT_KEY_COLUMNS, *pair_keys).agg(
        F.sum(F.when(is_even, F.col("n_rows"))).alias("n_rows"),
        F.concat_ws(",", *map(F.hex, ranks)).cast("binary").alias("content"),
    )
    return pairs.select(*_TEXT_KEY_COLUMNS, "n_rows", "n_pieces", "place", "content")


def _compute_content_ids(
    documents: DataFrame, block_size: int, materializer: Materializer
) -> DataFrame:
    """Return the ``level`` and ``name`` at which each (id, text) pair is reduced to a single block."""
    key_columns = [value.alias(name) for name, value in row_key().items()]
    texts = documents.select(*key_columns, whole_text().alias("text"))
    blocks = texts.mapInArrow(
        partial(_cut, block_size=block_size), f"{_BLOCK_SCHEMA}, content binary"
    )
    levels = [_rank_blocks(blocks, materializer)]
    max_blocks = levels[0].agg(F.max("n_pieces")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _rank_blocks(
                _pair_adjacent_blocks(levels[-1].filter("n_pieces > 1")), materializer
            )
        )
    final_ranks = (
        ranked.filter("n_pieces = 1").select(
            *_TEXT_KEY_COLUMNS, "n_rows", F.lit(level).alias("level"), "name"
        )
        for level, ranked in enumerate(levels)
    )
    texts = reduce(DataFrame.union, final_ranks).groupBy(
        *_TEXT_KEY_COLUMNS, "level", "name"
    )
    return materializer(texts.agg(F.sum("n_rows").alias("n_rows")))


def with_exact_duplicates(
    documents: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Flag exact duplicates by adding ``identity``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group.
    ``identity`` is a (level, name) struct that is unique to each group and independent of input
    partitioning. Each group keeps the row with the most code points, breaking ties by smallest
    ``doc_id`` with nulls last. Repeated rows all count towards ``group_size``. They are
    indistinguishable, so either all or none of them are ``kept``.

    Doubling the text length adds only one level. Empty input gives empty output. Existing columns
    are preserved unless they share a name with an output column.
    """
    if block_size < 1:
        raise ValueError("A block needs at least one byte")
    spark = documents.sparkSession
    with workspace(spark) as materializer, sql_settings(spark, _RANGE_SAMPLING_CONF):
        content_ids = _compute_content_ids(documents, block_size, materializer)
        sort_key = F.struct(
            -F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "variant"
        )
        groups = content_ids.groupBy("level", "name").agg(
            F.min(sort_key).alias("best"), F.sum("n_rows").alias("group_size")
        )
        dedup_results = content_ids.join(
            materializer(groups), ["level", "name"]
        ).select(
            "doc_id",
            "variant",
            F.struct("level", "name").alias("identity"),
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            F.expr("doc_id <=> best.doc_id AND variant = best.variant AS kept"),
        )
        return left_join_lookup(documents, materialise(dedup_results), **row_key())

"""Measure how many documents each filter removes from a corpus, for any ordering of the filters.

The documents in each *part* (a source, for example) are sorted by id and split into *ranges*. Each
range holds one sorted posting list of failing documents per filter. At any step, a filter removes
its posting list minus the union of the earlier filters' lists. This depends only on the set of
earlier filters, not their order, so k filters need 2^k unions per range instead of k! runs. Tasks
emit only counts, and a larger part simply produces more ranges.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.llm.columns import whole_text
from formcast.llm.postings import difference, union
from formcast.sources.tables import create_local_dataframe

RANGE_DOCUMENTS = 10_000

_POSTING_LISTS_SCHEMA = "part string, doc_ids array<long>, failing array<array<int>>, marked array<array<int>>"
_COUNT_COLUMNS = ("kept", "removed", "redundant")
_RESERVED_COLUMNS = (
    *_COUNT_COLUMNS,
    "part",
    "filter_order",
    "step",
    "unique_fails",
    "shapley",
)


def _flagged_row_indices(flags: pa.Array) -> list[np.ndarray]:
    """Return the row indices where each flag is set. All rows must have the same number of flags."""
    matrix = flags.flatten().to_numpy(zero_copy_only=False).reshape(len(flags), -1)
    return [np.flatnonzero(column).astype(np.int32) for column in matrix.T]


def _split_into_ranges(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    postings_type = pa.list_(pa.list_(pa.int32()))
    for batch in filter(len, batches):
        part_ends = pc.run_end_encode(batch["part"]).run_ends.to_pylist()
        ranges = [
            batch[start : min(start + length, part_end)]
            for part_start, part_end in pairwise([0, *part_ends])
            for start in range(part_start, part_end, length)
        ]
        yield pa.record_batch(
            {
                "part": [rows["part"][0].as_py() for rows in ranges],
                "doc_ids": pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, ranges)], dtype=np.int32), batch["doc_id"]
                ),
                "failing": pa.array(
                    [_flagged_row_indices(rows["failing"]) for rows in ranges],
                    postings_type,
                ),
                "marked": pa.array(
                    [_flagged_row_indices(rows["marked"]) for rows in ranges],
                    postings_type,
                ),
            }
        )


def build_posting_lists(
    documents: DataFrame,
    filters: Iterable[Column],
    loss_conditions: Iterable[Column] = (),
    part: str = "source",
    range_documents: int = RANGE_DOCUMENTS,
) -> DataFrame:
    """Return one row per range of up to ``range_documents`` consecutive ``doc_ids`` in a ``part``.

    ``failing`` holds one posting list per condition in ``filters``, and ``marked`` one per condition
    in ``loss_conditions``. The lists store indices into ``doc_ids``, so rows with duplicate or null
    ids remain distinct.
    """

    def build_flags(conditions: Iterable[Column]) -> Column:
        return F.array(*(condition.eqNullSafe(True) for condition in conditions)).cast(
            "array<boolean>"
        )

    columns = (
        whole_text(part),
        F.col("doc_id").cast("long"),
        build_flags(filters),
        build_flags(loss_conditions),
    )
    rows = documents.select(*columns).toDF("part", "doc_id", "failing", "marked")
    ordered = rows.repartitionByRange("part", "doc_id").sortWithinPartitions(
        "part", "doc_id"
    )
    return ordered.mapInArrow(
        partial(_split_into_ranges, length=range_documents), _POSTING_LISTS_SCHEMA
    )


def _count_filter_outcomes(
    n_docs: int, failing: list[list[int]], marked: list[list[int]]
) -> Iterator[tuple]:
    """Yield each filter's counts for every subset of earlier filters, encoded as a bitmask."""
    for earlier_mask in range(2 ** len(failing) - 1):
        already_removed = union(
            [ids for index, ids in enumerate(failing) if earlier_mask >> index & 1]
        )
        for index, ids in enumerate(failing):
            if not earlier_mask >> index & 1:
                removed = difference(ids, already_removed)
                n_kept = n_docs - len(already_removed) - len(removed)
                n_redundant = len(ids) - len(removed)
                loss_counts = (
                    len(removed) - len(difference(removed, marked_ids))
                    for marked_ids in marked
                )
                yield earlier_mask, index, n_kept, len(
                    removed
                ), n_redundant, *loss_counts


def _audit_ranges(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, n_docs, failing, marked in zip(*batch.columns, strict=True):
            counts = list(
                _count_filter_outcomes(n_docs.as_py(), failing.as_py(), marked.as_py())
            )
            yield pa.record_batch(
                [pa.repeat(part, len(counts)), *np.array(counts).T], names
            )


def _build_filter_steps(
    spark: SparkSession, names: list[str], orders: Iterable[Sequence[str]]
) -> DataFrame:
    """Return one row per step of each ordering, with its filter index and a bitmask of earlier filters."""
    steps = []
    for order in orders:
        if len(set(order) & set(names)) < len(order):
            raise ValueError(f"An order may name each of {names} once: {list(order)}")
        indices = [names.index(name) for name in order]
        for position, index in enumerate(indices):
            steps.append(
                (
                    list(order),
                    position + 1,
                    sum(1 << n for n in indices[:position]),
                    index,
                )
            )
    schema = "filter_order array<string>, step int, earlier long, number long"
    return create_local_dataframe(spark, steps, schema)


def audit_filters(
    documents: DataFrame,
    filters: Mapping[str, Column],
    losses: Mapping[str, Column] | None = None,
    part: str = "source",
    orders: Iterable[Sequence[str]] | None = None,
    range_documents: int = RANGE_DOCUMENTS,
) -> DataFrame:
    """Count documents per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps names to failure conditions, which are applied in each of ``orders`` (all
    permutations by default). ``kept`` counts the documents remaining after the step and ``removed``
    those it drops. ``redundant`` counts those that fail the step's filter but were already removed,
    and ``unique_fails`` those that fail only this filter. Each entry in ``losses`` adds a column
    counting the removed documents that match its condition. ``shapley`` is the number of documents
    the step's filter removes, summed over all permutations.

    A null condition is treated as false and a null part as an empty string. Every row counts as a
    document, including duplicates and rows with null ids. Empty input gives empty output. Only
    ``doc_id``, the part column and columns used by the conditions are read. The input is scanned
    twice, so materialise expensive conditions first.
    """
    losses, k = losses or {}, len(filters)
    if not filters or range_documents < 1 or set(losses) & set(_RESERVED_COLUMNS):
        raise ValueError(
            f"Need a filter, room in a range, and losses not named like {_RESERVED_COLUMNS}"
        )
    names = list(filters)
    steps = _build_filter_steps(
        documents.sparkSession, names, permutations(names) if orders is None else orders
    )
    postings = build_posting_lists(
        documents, filters.values(), losses.values(), part, range_documents
    )

    loss_aliases = {f"lost{index}": name for index, name in enumerate(losses)}
    numeric_columns = ["earlier", "number", *_COUNT_COLUMNS, *loss_aliases]
    range_counts = postings.select(
        "part", F.size("doc_ids"), "failing", "marked"
    ).mapInArrow(
        partial(_audit_ranges, names=["part", *numeric_columns]),
        ", ".join(["part string", *(f"{name} long" for name in numeric_columns)]),
    )
    sums = (F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, *loss_aliases))
    totals = range_counts.groupBy("part", "earlier", "number").agg(*sums)

    # Number of permutations in which exactly a given set of n filters precedes this one.
    shapley_weights = F.lit(
        [math.factorial(n) * math.factorial(k - 1 - n) for n in range(k)]
    )
    removed = F.col("removed")
    n_earlier = F.bit_count("earlier")
    filter_window = Window.partitionBy("part", "number")
    filter_metrics = {
        "unique_fails": F.max_by(removed, n_earlier).over(filter_window),
        "shapley": F.sum(removed * shapley_weights[n_earlier]).over(filter_window),
    }
    columns = [
        *_COUNT_COLUMNS,
        "unique_fails",
        *(F.col(name).alias(alias) for name, alias in loss_aliases.items()),
    ]
    audit = totals.withColumns(filter_metrics).join(steps, ["earlier", "number"])
    return audit.select("part", "filter_order", "step", *columns, "shapley")

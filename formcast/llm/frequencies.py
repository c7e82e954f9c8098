"""Compute corpus-wide hash frequencies and return them to the blocks that contain each hash.

Hashes are partitioned into roughly as many *buckets* as there are blocks. Each block sends its
counts to the buckets as rows of arrays. Each bucket sums them and replies with the totals for
hashes that occur more than once. An all-to-all exchange would make the row count quadratic in
corpus size, so rows are routed through a butterfly network instead. Each *node* exchanges rows with
at most ``radix`` nodes in each adjacent level and handles about one block's worth of counts.

Level 0 nodes are the blocks and last-level nodes are the buckets. At intermediate levels, the
leading digits of a node id identify a range of buckets and the rest a range of blocks. Counts are
partially aggregated at every level, so even a hot key costs each node at most ``radix`` entries.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from formcast.llm.words import lengths_to_offsets

MAX_FAN_OUT = 2048

# ``lows`` holds the low-order bucket digits not implied by the receiver; empty at the last level.
MESSAGE_SCHEMA = (
    "sender int, receiver int, lows array<int>, keys array<int>, counts array<int>"
)

_MAX_COUNT = np.iinfo(np.int32).max


def _flatten_column(rows: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy()


def _build_messages(
    senders, receivers, offsets: np.ndarray, lows, keys, counts
) -> pa.Table:
    def to_list_array(values: np.ndarray) -> pa.Array:
        bounds = offsets if len(values) else np.zeros_like(offsets)
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), values.astype(np.int32)
        )

    endpoints = (
        nodes.astype(np.int32) for nodes in np.broadcast_arrays(senders, receivers)
    )
    names = ["sender", "receiver", "lows", "keys", "counts"]
    return pa.table(
        [*endpoints, *map(to_list_array, (lows, keys, counts))], names
    ).filter(np.diff(offsets) > 0)


class ButterflyNetwork(NamedTuple):
    """Butterfly network that aggregates counts across up to ``radix ** levels`` blocks."""

    radix: int
    levels: int

    def _span(self, level: int) -> int:
        """Return the number of buckets covered by a node at ``level``."""
        return self.radix ** (self.levels - level)

    def counters(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to counter ids, with the bucket in the upper 32 bits and the key in the lower 32.

        Two hashes may collide on a counter, in which case both frequencies are overestimated.
        """
        bucket = ((hashes >> 32) * np.uint64(self._span(0))) >> 32
        return (bucket << 32 | hashes & 0xFFFFFFFF).view(np.int64)

    def send(
        self, node: int, counters: np.ndarray, counts: np.ndarray, level: int = 1
    ) -> pa.Table:
        """Build a node's messages to ``level``. ``counters`` must be sorted and distinct."""
        span = self._span(level)
        origin = node % self._span(level - 1) // self.radix
        highs, lows = np.divmod(counters >> 32, span)
        run_starts = np.flatnonzero(np.diff(highs, prepend=-1))
        receivers = highs[run_starts] * span + origin
        offsets = np.append(run_starts, len(counters))
        return _build_messages(
            node, receivers, offsets, lows if span > 1 else lows[:0], counters, counts
        )

    def _counters_in(self, rows: pa.Table, level: int) -> np.ndarray:
        span = self._span(level)
        lengths = pc.list_value_length(rows["keys"]).to_numpy()
        buckets = np.repeat(
            rows["receiver"].to_numpy().astype(np.int64) // span * span, lengths
        )
        buckets += _flatten_column(rows, "lows") if span > 1 else 0
        return buckets << 32 | _flatten_column(rows, "keys").view(np.uint32)

    def lookup(
        self, replies: pa.Table, level: int = 1
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a counter-to-total lookup function from a node's ``replies``; singletons map to 0."""
        known_counters = pa.array(self._counters_in(replies, level))
        totals = np.append(_flatten_column(replies, "counts"), 0)
        return lambda counters: totals[
            pc.index_in(counters, known_counters).fill_null(-1).to_numpy()
        ]

    def answers(self, messages: DataFrame, level: int = 1) -> DataFrame:
        """Reply to the ``messages`` sent to ``level`` with global totals, keeping only those above 1."""

        def sum_counts(rows: pa.Table) -> tuple[np.ndarray, ...]:
            counters, inverse = np.unique(
                self._counters_in(rows, level), return_inverse=True
            )
            sums = np.minimum(
                np.bincount(inverse, _flatten_column(rows, "counts")), _MAX_COUNT
            )
            return counters, sums, inverse

        def build_replies(rows: pa.Table, totals: np.ndarray) -> pa.Table:
            lows = _flatten_column(rows, "lows")
            keys = _flatten_column(rows, "keys")
            repeated = np.flatnonzero(totals > 1)
            lengths = pc.list_value_length(rows["keys"]).to_numpy()
            endpoints = rows["sender"].to_numpy(), rows["receiver"].to_numpy()
            entries = (
                values[repeated] if len(values) else values
                for values in (lows, keys, totals)
            )
            return _build_messages(
                *endpoints,
                np.searchsorted(repeated, lengths_to_offsets(lengths)),
                *entries
            )

        def reply_with_totals(rows: pa.Table) -> pa.Table:
            _, sums, inverse = sum_counts(rows)
            return build_replies(rows, sums[inverse])

        def forward_counts(rows: pa.Table) -> pa.Table:
            return self.send(
                rows["receiver"][0].as_py(), *sum_counts(rows)[:2], level + 1
            )

        def relay_replies(rows: pa.Table, replies: pa.Table) -> pa.Table:
            return build_replies(
                rows, self.lookup(replies, level + 1)(self._counters_in(rows, level))
            )

        nodes = messages.groupBy("receiver")
        if level == self.levels:
            return nodes.applyInArrow(reply_with_totals, MESSAGE_SCHEMA)
        downstream_replies = self.answers(
            nodes.applyInArrow(forward_counts, MESSAGE_SCHEMA), level + 1
        )
        return nodes.cogroup(downstream_replies.groupBy("sender")).applyInArrow(
            relay_replies, MESSAGE_SCHEMA
        )


def build_butterfly_network(
    n_blocks: int, max_fan_out: int = MAX_FAN_OUT
) -> ButterflyNetwork:
    """Build the network with the fewest levels that supports ``n_blocks`` within ``max_fan_out``."""
    levels = max(math.ceil(math.log(n_blocks, max_fan_out)), 1)
    radix = round(n_blocks ** (1 / levels))
    return ButterflyNetwork(radix + (radix**levels < n_blocks), levels)

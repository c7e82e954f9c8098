"""Union and difference of posting lists (sorted, distinct ids) using galloping search.

Instead of advancing one id at a time, a merge finds the end of each run by exponential search
(Bentley and Yao, 1976) and copies or skips the whole run. The number of comparisons therefore
scales with how often the lists interleave rather than with their lengths.
"""

import heapq
from bisect import bisect_left
from collections.abc import Sequence


def galloping_search(ids: list[int], target: int, start: int) -> int:
    """Return the first index from ``start`` whose id is at least ``target``, or ``len(ids)``."""
    probe, stride = start, 1
    while probe < len(ids) and ids[probe] < target:
        start = probe + 1
        probe = probe + stride
        stride = 2 * stride
    return bisect_left(ids, target, start, min(probe, len(ids)))


def union(lists: Sequence[list[int]]) -> list[int]:
    """Return the sorted union of ``lists`` using a k-way merge that copies whole runs."""
    heap = sorted(
        (ids[0], list_index, 0) for list_index, ids in enumerate(lists) if ids
    )
    merged = []
    while heap:
        head, list_index, start = heapq.heappop(heap)
        ids = lists[list_index]
        end = galloping_search(ids, heap[0][0], start + 1) if heap else len(ids)
        is_duplicate = bool(merged) and merged[-1] == head
        merged += ids[start + is_duplicate : end]
        if end < len(ids):
            heapq.heappush(heap, (ids[end], list_index, end))
    return merged


def difference(ids: list[int], excluded: list[int]) -> list[int]:
    """Return the ``ids`` that are not in ``excluded``."""
    remaining, start, pos = [], 0, 0
    while start < len(ids) and (
        pos := galloping_search(excluded, ids[start], pos)
    ) < len(excluded):
        end = galloping_search(ids, excluded[pos], start)
        remaining += ids[start:end]
        start = end + (end < len(ids) and ids[end] == excluded[pos])
    return remaining + ids[start:]

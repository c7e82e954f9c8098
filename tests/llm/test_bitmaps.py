"""Test that bitmaps give a lower bound on symmetric difference size that is tight for similar sets."""

import numpy as np
from pyspark.sql import functions as F

from formcast.llm.bitmaps import symmetric_difference_lower_bound, parity_bitmap
from formcast.sources.tables import create_local_dataframe
from tests.comparing import collect_sorted_rows


def bounds(spark, cases):
    """Return the lower bound for a random set pair of each (shared, left-only, right-only) size."""
    random_hashes = np.random.default_rng(4).bit_generator.random_raw
    rows = []
    for pair_id, counts in enumerate(cases):
        shared, *sides = (random_hashes(count).view(np.int64) for count in counts)
        rows.append(
            (
                pair_id,
                *(
                    parity_bitmap(np.append(shared, exclusive)).tolist()
                    for exclusive in sides
                ),
            )
        )
    pairs_df = create_local_dataframe(
        spark, rows, "number int, left array<long>, right array<long>"
    )
    bounds_df = pairs_df.select(
        "number", symmetric_difference_lower_bound(F.col("left"), F.col("right"))
    )
    return [bound for _, bound in collect_sorted_rows(bounds_df)]


def test_lower_bound_holds_across_bitmap_widths(spark):
    sizes = (0, 1, 2, 31, 32, 500)
    cases = [
        (shared, left, right) for shared in sizes for left in sizes for right in sizes
    ]
    for (_, left, right), bound in zip(cases, bounds(spark, cases), strict=True):
        assert bound <= left + right and (left + right - bound) % 2 == 0


def test_lower_bound_is_tight_for_similar_sets(spark):
    cases = [(800, 100, 100), (1000, 0, 200), (1000, 200, 0)]
    assert all(170 <= bound <= 200 for bound in bounds(spark, cases))

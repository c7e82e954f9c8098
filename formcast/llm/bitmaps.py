"""Compact bitmaps that give an upper bound on the overlap between two sets of hashes.

Each hash flips one bit in its set's bitmap. A shared hash flips the same bit in both bitmaps, so
each differing bit implies at least one hash in the symmetric difference. The overlap is never
underestimated; see Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up exact set similarity joins
with bitwise operations" (2020).
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build a parity bitmap of distinct ``hashes``, with two to four bits per hash.

    The bitmap is an array of 64-bit words whose length is a power of two.
    """
    n_bits = 64 << (len(hashes) // 32).bit_length()
    flip_counts = np.bincount(hashes & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts & 1).view(np.int64)


def _folded_hamming_distance(narrow: Column, wide: Column) -> Column:
    """Return the Hamming distance after XOR-folding ``wide`` to the width of ``narrow``.

    Folding is equivalent to building the bitmap at the smaller width.
    """

    def word_distance(word: Column, index: Column) -> Column:
        wide_indices = F.sequence(index, F.size(wide) - 1, F.size(narrow))
        return F.bit_count(
            F.aggregate(wide_indices, word, lambda acc, i: acc.bitwiseXOR(wide[i]))
        )

    return F.aggregate(
        F.transform(narrow, word_distance), F.lit(0), lambda acc, x: acc + x
    )


def symmetric_difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the size of two sets' symmetric difference, given their bitmaps."""
    left_is_narrow = F.size(left) <= F.size(right)
    return F.when(left_is_narrow, _folded_hamming_distance(left, right)).otherwise(
        _folded_hamming_distance(right, left)
    )

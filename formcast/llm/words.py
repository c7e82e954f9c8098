"""Vectorised word tokenisation of text batches within a task, without a Python object per word."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the input text, so chunk it to bound memory use.
_CHUNK_BYTES = 1 << 20

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lower-cases A to Z and maps ``separators`` to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_TRANSLATION = build_translation_table(WHITESPACE)
ALPHANUMERIC_TRANSLATION = build_translation_table(ASCII_NON_ALPHANUMERIC)


def chunks(texts: pa.Array, n_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return one or more consecutive slices of about ``n_bytes`` each, never splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = (np.flatnonzero(np.diff(end_offsets // n_bytes)) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def chunked_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of non-null texts and other columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk_slice] for column in columns))
            for chunk_slice in chunks(columns[0])
        )
        return pa.concat_arrays(list(results))

    return F.arrow_udf(apply_in_chunks, return_type)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """The words of a batch of texts, stored as offsets into one byte buffer.

    ``data`` holds the translated texts, each padded with spaces; text ``t`` begins at
    ``origins[t]``. Word ``w`` is ``data[starts[w]:ends[w]]``, and the words of text ``t`` have
    indices in ``range(offsets[t], offsets[t + 1])``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        buffers = (
            lengths_to_offsets(self.ends - self.starts),
            self.data[self.data != ord(" ")],
        )
        return pa.LargeStringArray.from_buffers(
            len(self.starts), *map(pa.py_buffer, buffers)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).astype(np.uint64)
            return mix64(
                (uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, self.ends)
        n_tail_blocks = (self.ends - self.starts - 1) // 8
        long_word_indices = np.flatnonzero(n_tail_blocks)
        tail_offsets = lengths_to_offsets(n_tail_blocks[long_word_indices])[:-1]
        word_indices = np.repeat(long_word_indices, n_tail_blocks[long_word_indices])
        block_indices = np.arange(1, len(word_indices) + 1) - np.repeat(
            tail_offsets, n_tail_blocks[long_word_indices]
        )
        tail_hashes = hash_blocks(
            self.starts[word_indices] + 8 * block_indices, self.ends[word_indices]
        )
        hashes[long_word_indices] += np.add.reduceat(tail_hashes, tail_offsets)
        return hashes


def split_words(texts: list[bytes], translation_table: bytes) -> Words:
    """Split ``texts`` into words using a table from :func:`build_translation_table`."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
    )
    is_word_byte = data != ord(" ")
    starts = np.flatnonzero(is_word_byte[1:] > is_word_byte[:-1]) + 1
    ends = np.flatnonzero(is_word_byte[1:] < is_word_byte[:-1]) + 1
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate ``values`` per text, returning sorted values, offsets and occurrence counts."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.searchsorted(run_starts, offsets),
        np.diff(run_starts),
    )

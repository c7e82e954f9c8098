"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark are normalised identically: ASCII letters are lowercased, and text is split
on non-alphanumeric ASCII characters. The automaton consumes one word at a time and indexes every
word n-gram in the benchmark, so one scan of a document finds all matches without a shuffle.
"""

import math
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.automaton import UNKNOWN_SYMBOL, Automaton, build_automaton
from formcast.llm.columns import (
    left_join_lookup,
    row_key,
    unique_column_name,
    whole_text,
    with_struct_fields,
)
from formcast.llm.shared_arrays import share
from formcast.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    encode_utf8,
    ranges,
    split_words,
    chunked_text_udf,
)
from formcast.sources.scratch import materialise

# N-grams overlap, so an automaton takes about 35 times the size of its source text per executor.
AUTOMATON_TEXT_BYTES = 64_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_PASSAGE_FIELDS = ("first_word", "end_word", "start", "end")
_PASSAGES = f"array<struct<{', '.join(f'{name}: long' for name in _PASSAGE_FIELDS)}>>"
_SCAN_RESULT_SCHEMA = (
    f"struct<n_words: long, passages: {_PASSAGES}, item_ids: array<string>>"
)


class _NgramIndex(NamedTuple):
    """Benchmark n-grams, indexed by an ``automaton`` whose symbols are ``vocabulary`` indices.

    N-gram ``n`` has terminal state ``states[n]`` and belongs to item ``item_ids[owners[n]]``.
    ``states`` is sorted.
    """

    vocabulary: pa.Array
    automaton: Automaton
    states: np.ndarray
    owners: np.ndarray
    item_ids: pa.Array

    def ids_at(self, states: np.ndarray) -> set[str]:
        """Return the IDs of items with an n-gram that ends in one of ``states``."""
        starts, ends = np.searchsorted(
            self.states, np.unique(states) + np.array([[0], [1]])
        )
        item_indices = np.unique(self.owners[ranges(starts, ends - starts)])
        return set(self.item_ids.take(item_indices).drop_null().to_pylist())


def _build_ngram_arrays(items: pa.Table, window: int) -> dict:
    """Build the arrays backing the :class:`_NgramIndex` and automaton for ``items``."""
    words = split_words(encode_utf8(items["text"]), ALPHANUMERIC_TRANSLATION)
    encoded_words = pc.dictionary_encode(words.strings())
    n_words = words.counts()
    n_ngrams = np.minimum(n_words, np.maximum(n_words - window + 1, 1))
    item_indices = np.repeat(np.arange(len(items), dtype=np.int32), n_ngrams)
    starts = ranges(words.offsets[:-1], n_ngrams)
    lengths = np.minimum(n_words, window)[item_indices]
    automaton, states = build_automaton(
        encoded_words.indices.to_numpy(), starts, lengths
    )
    order = np.argsort(states)
    return automaton._asdict() | {
        "vocabulary": encoded_words.dictionary,
        "states": states[order].astype(np.int64),
        "owners": item_indices[order],
        "item_ids": items["item_id"].combine_chunks(),
    }


def _load_ngram_index(arrays: dict[str, pa.Array]) -> _NgramIndex:
    automaton = Automaton(*(arrays[name].to_numpy() for name in Automaton._fields))
    states = arrays["states"].to_numpy()
    item_indices = arrays["owners"].to_numpy()
    return _NgramIndex(
        arrays["vocabulary"], automaton, states, item_indices, arrays["item_ids"]
    )


def _merge_passages(
    text: bytes, match_spans: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word spans and add their code point offsets in ``text``."""
    merged_spans = []
    for start, end in sorted(match_spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    char_spans = (
        [word.span() for word in _WORD.finditer(text.decode())] if merged_spans else []
    )
    return [
        (start, end, char_spans[start][0], char_spans[end - 1][1])
        for start, end in merged_spans
    ]


def _scan(
    texts: list[bytes], index: _NgramIndex, previous_results: list[dict | None]
) -> list[tuple]:
    """Find n-gram matches in each text and merge them with the results of previous scans."""
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    symbols = (
        pc.index_in(words.strings(), index.vocabulary)
        .fill_null(UNKNOWN_SYMBOL)
        .to_numpy()
    )
    # Insert a sentinel after each text so that matches cannot cross document boundaries.
    matches = index.automaton.matches(
        np.insert(symbols, words.offsets[1:], UNKNOWN_SYMBOL)
    )
    text_offsets = words.offsets[:-1] + np.arange(len(texts))
    matches_by_text = np.split(
        matches, np.searchsorted(matches[:, 0], text_offsets[1:])
    )
    results = []
    for i, n_words in enumerate(words.counts().tolist()):
        match_spans, item_ids = [], set()
        if len(text_matches := matches_by_text[i]):
            match_spans = (text_matches[:, :2] - text_offsets[i]).tolist()
            item_ids = index.ids_at(text_matches[:, 2])
        if previous := previous_results[i]:
            match_spans += [
                [span["first_word"], span["end_word"]] for span in previous["passages"]
            ]
            item_ids.update(previous["item_ids"])
        results.append(
            (n_words, _merge_passages(texts[i], match_spans), sorted(item_ids))
        )
    return results


def _scan_for_contamination(load_arrays: Callable, previous_result: Column) -> Column:
    def scan_batch(texts: pa.Array, previous: pa.Array) -> pa.Array:
        return pa.array(
            _scan(
                encode_utf8(texts),
                _load_ngram_index(load_arrays()),
                previous.to_pylist(),
            ),
            previous.type,
        )

    return chunked_text_udf(scan_batch, _SCAN_RESULT_SCHEMA)(
        whole_text(), previous_result
    )


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 13,
    percent: int = 5,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``passages`` and ``contaminated`` to ``documents``.

    ``benchmark`` has an ``item_id`` and ``text_columns``, such as a question and an answer. Each
    text is split into n-grams of ``window`` words. A shorter text yields a single n-gram, and a
    text that is null or has no words yields none. ``n_hit`` counts the document's words covered by
    a matching n-gram. A document is ``contaminated`` if ``n_hit`` is positive and at least
    ``percent`` percent of ``n_words``. ``passages`` holds the contiguous matched spans, as
    half-open ranges of word and code point offsets in the original text. ``item_ids`` holds sorted,
    distinct strings; items with a null ID still match but are not listed.

    Each row is evaluated independently on its full text; null or empty text has no words. Empty
    input produces empty output, and an empty benchmark matches nothing. Existing columns are
    overwritten only if they share a name with an output column.

    A benchmark larger than ``automaton_text_bytes`` is hash-partitioned into chunks of about that
    size. Each chunk requires one scan of the documents, and only results for documents with matches
    are materialised between scans. The size limit does not affect the output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = F.explode(F.array(*map(whole_text, text_columns))).alias("text")
    items_df = (
        benchmark.select(F.col("item_id").cast("string"), texts)
        .filter("text != ''")
        .distinct()
    )
    n_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_chunks = math.ceil(n_bytes / automaton_text_bytes)

    def build_shared_index(chunk_id: int) -> Callable:
        chunk_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_id
        )
        return share(
            documents.sparkSession, _build_ngram_arrays(chunk_df.toArrow(), window)
        )

    temp_name = unique_column_name(documents, "findings")
    scan_result = F.col(temp_name)
    key_cols = [expr.alias(field) for field, expr in row_key().items()]
    annotated_df = documents.withColumn(
        temp_name, F.lit(None).cast(_SCAN_RESULT_SCHEMA)
    )
    for load_arrays in map(build_shared_index, range(1, n_chunks)):
        # Filter inside an array, because a row filter would evaluate the scan UDF twice.
        matched_results = F.filter(
            F.array(_scan_for_contamination(load_arrays, scan_result)),
            lambda x: F.size(x.passages) > 0,
        )
        matches_df = materialise(
            annotated_df.select(
                *key_cols, F.explode(matched_results).alias(temp_name)
            ).distinct()
        )
        annotated_df = left_join_lookup(documents, matches_df, **row_key())
    scanned_df = annotated_df.withColumn(
        temp_name, _scan_for_contamination(build_shared_index(0), scan_result)
    )

    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(
        scan_result["passages"],
        zero,
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    output_struct = F.struct(
        scan_result["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        scan_result["item_ids"].alias("item_ids"),
        scan_result["passages"].alias("passages"),
        ((n_hit > 0) & (100 * n_hit >= percent * scan_result["n_words"])).alias(
            "contaminated"
        ),
    )
    return with_struct_fields(scanned_df, output_struct).drop(temp_name)

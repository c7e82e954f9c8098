"""Detect personal data (PII) by bootstrapping from known formats to unknown ones.

The method follows Agichtein and Gravano, "Snowball" (2000). E-mail and IP addresses, card numbers
and phone numbers are the *seeds*. The words before a seed, such as "reach me at", are a *pattern*.
Patterns and the *instances* that follow them form a bipartite graph in which trust propagates both
ways: a pattern is confident if most of its instances are trusted, and any identifier-like value
that follows a confident pattern becomes trusted. That value is then tagged wherever it occurs.

Long random strings are *hints*. They may be secrets, so they raise pattern confidence as seeds do,
but they are only tagged if they follow a confident pattern somewhere in the corpus.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.columns import left_join_lookup, row_key, whole_text
from formcast.llm.identifiers import (
    CONTEXT_TRANSLATION,
    KNOWN_FORMATS,
    LEARNED_KIND,
    MENTIONS_SCHEMA,
    hash_context_patterns,
    find_mentions,
)
from formcast.llm.words import chunks, encode_utf8, split_words, chunked_text_udf
from formcast.sources.scratch import Materializer, materialise, workspace

KINDS = (*KNOWN_FORMATS, LEARNED_KIND)

# Penalty for an untrusted identifier-like value after a pattern; an ordinary word counts as 1.
_CONFIDENCE_SMOOTHING = 0.25

# Keys and access tokens: 32 or more lower-case alphanumerics with at least one letter and digit.
KEY_FORMAT = r"(?<![a-z0-9])(?=[a-z]*+[0-9])(?=[0-9]*+[a-z])[a-z0-9]{32}"

# A bitset prefilter avoids counting every phrase in the corpus. It is sized in 64-bit words, with
# a few hundred bits per pattern, and is capped at 128 MB.
_BITSET_WORDS_PER_PATTERN = 8
_MAX_BITSET_WORDS = 1 << 24

# Common words occasionally precede a seed. Sampling this fraction of the corpus rules out most.
PILOT_FRACTION = 0.005


class PersonalDataResult(NamedTuple):
    """The ``documents`` with their ``spans``, and the confident ``patterns`` that were learned."""

    documents: DataFrame
    patterns: DataFrame


def _count_patterns(
    batches: Iterator[pa.RecordBatch], sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][chunk] for batch in batches for chunk in chunks(batch["text"])
    ):
        patterns = hash_context_patterns(
            split_words(encode_utf8(texts), CONTEXT_TRANSLATION)
        ).ravel()
        in_bitset = (
            sieve.value[patterns >> 6 & len(sieve.value) - 1] >> (patterns & 63) & 1
        )
        pattern_counts = np.unique(patterns[in_bitset.astype(bool)], return_counts=True)
        yield pa.record_batch(list(pattern_counts), ["pattern", "n"])


def _count_occurrences(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count how often each of the ``patterns`` is followed by a word in ``documents``.

    There may be too many patterns to broadcast, so a bounded bitset is broadcast instead. It has no
    false negatives, but the result includes some false positives, more as the bitset fills up.
    """
    target_words = patterns.count() * _BITSET_WORDS_PER_PATTERN
    n_words = min(1 << target_words.bit_length(), _MAX_BITSET_WORDS)
    by_word = patterns.groupBy(F.shiftright("pattern", 6).bitwiseAND(n_words - 1))
    indices, masks = (
        by_word.agg(F.expr("bit_or(shiftleft(1L, int(pattern & 63)))"))
        .toArrow()
        .columns
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[indices.to_numpy()] = masks.to_numpy()
    count = partial(
        _count_patterns, sieve=documents.sparkSession.sparkContext.broadcast(bitset)
    )
    counts = documents.select(whole_text().alias("text")).mapInArrow(
        count, "pattern long, n long"
    )
    return counts.groupBy("pattern").agg(F.sum("n").alias("n_occurrences"))


def _pattern_confidence(trust: Column) -> Column:
    """Return a pattern's smoothed precision from the total ``trust`` of its distinct instances."""
    n_negatives = F.col("n_occurrences") - F.col("n_mentions")
    return trust / (
        trust + _CONFIDENCE_SMOOTHING * (F.col("n_instances") - trust) + n_negatives + 1
    )


def _select_candidate_patterns(
    documents: DataFrame,
    patterns: DataFrame,
    min_confidence: float,
    pilot_share: float,
    keep: Materializer,
) -> DataFrame:
    """Return the ``patterns`` that could reach ``min_confidence``, with total ``n_occurrences``.

    More occurrences can only lower confidence, so any pattern rejected on a pilot sample would also
    be rejected on the full corpus. This avoids a full count of the most frequent patterns.
    """
    upper_bound = _pattern_confidence(F.col("n_instances"))
    pilot = patterns.join(
        _count_occurrences(documents.sample(pilot_share, seed=0), patterns), "pattern"
    )
    rejected = pilot.filter(
        F.when(F.col("n_occurrences") > F.col("n_mentions"), upper_bound)
        < min_confidence
    )
    patterns = keep(patterns.join(rejected.select("pattern"), "pattern", "left_anti"))
    return keep(
        patterns.join(_count_occurrences(documents, patterns), "pattern").filter(
            upper_bound >= min_confidence
        )
    )


def _bootstrap_patterns(
    edges: DataFrame,
    patterns: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    max_steps: int,
    keep: Materializer,
) -> DataFrame:
    """Propagate trust until no values are added or ``max_steps``; return the confident patterns."""
    trusted = seeds
    for _ in range(max_steps):
        support = (
            edges.join(trusted, "value")
            .groupBy("pattern")
            .agg(F.sum("trust").alias("trust"))
        )
        confidence = _pattern_confidence(F.col("trust"))
        scored = patterns.join(support, "pattern").withColumn("confidence", confidence)
        confident = keep(scored.filter(F.col("confidence") >= min_confidence))
        inferred = edges.join(confident, "pattern").select("value", "confidence")
        previous = trusted
        trusted = keep(
            seeds.union(inferred).groupBy("value").agg(F.max("trust").alias("trust"))
        )
        if trusted.count() == previous.count():
            break
    return confident


def _collect_sorted_spans(mentions: DataFrame) -> DataFrame:
    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    spans = F.collect_set(
        F.struct(kind_order, F.struct("kind", "start", "end").alias("span"))
    )
    return mentions.groupBy(*row_key()).agg(F.sort_array(spans)["span"].alias("spans"))


def find_personal_data(
    documents: DataFrame,
    min_confidence: float = 0.7,
    min_instances: int = 3,
    max_steps: int = 5,
    known: DataFrame | None = None,
    pilot_share: float = PILOT_FRACTION,
    hint_format: str | None = KEY_FORMAT,
) -> PersonalDataResult:
    """Add ``spans`` to ``documents``: a ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted in ``KINDS`` order, then by start; null or empty text has none. Every valid
    match of a known format yields a span, so different formats may overlap. Learned spans never do.

    A pattern needs ``min_instances`` distinct values and a confidence of at least
    ``min_confidence`` across the corpus; duplicate documents add no evidence. Trust propagates at
    most ``max_steps`` patterns from a seed and decays with each hop. ``known`` may supply extra
    seeds, such as customer numbers, in a ``value`` column; case and nulls are ignored.
    Identifier-like values matching the Java regex ``hint_format`` are hints; None disables hints.
    ``pilot_share`` is the fraction of documents sampled in an extra pass to prune patterns early;
    it never changes the result.

    Texts are read in full. Each row gets the spans of its own text, even if its ``doc_id`` is null
    or duplicated. Empty input gives empty output, and only the ``spans`` column is overwritten.
    """
    if max_steps < 1:
        raise ValueError("Bootstrapping needs at least one step")
    key_cols = [value.alias(name) for name, value in row_key().items()]
    mention_cols = F.inline(
        chunked_text_udf(find_mentions, MENTIONS_SCHEMA)(whole_text())
    )
    with workspace(documents.sparkSession) as keep:
        mentions = keep(
            documents.select(*key_cols, "text").select(*row_key(), mention_cols)
        )
        seeds = mentions.filter(F.col("kind") != LEARNED_KIND).select("value")
        if known is not None:
            seeds = seeds.union(known.select(F.lower(F.col("value").cast("string"))))
        contexts = mentions.select("value", F.inline("contexts"))
        edges = keep(contexts.groupBy("pattern", "phrase", "value").count())
        patterns = edges.groupBy("pattern", "phrase").agg(
            F.count("*").alias("n_instances"), F.sum("count").alias("n_mentions")
        )
        patterns = keep(patterns.filter(F.col("n_instances") >= min_instances))
        patterns = _select_candidate_patterns(
            documents, patterns, min_confidence, pilot_share, keep
        )

        edges = keep(
            edges.join(patterns, "pattern", "left_semi").select("pattern", "value")
        )
        hints = mentions.filter(F.rlike("value", F.lit(hint_format))).select("value")
        initial_trust = keep(
            seeds.union(hints).distinct().withColumn("trust", F.lit(1.0))
        )
        confident = _bootstrap_patterns(
            edges, patterns, initial_trust, min_confidence, max_steps, keep
        )
        inferred = edges.join(confident, "pattern").select("value")
        pii_values = keep(seeds.union(inferred).distinct())
        spans = materialise(
            _collect_sorted_spans(mentions.join(pii_values, "value", "left_semi"))
        )
        learned = materialise(confident.select("phrase", "confidence", "n_instances"))
    joined = left_join_lookup(documents, spans, **row_key())
    return PersonalDataResult(
        joined.withColumn("spans", F.coalesce("spans", F.array())), learned
    )


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        parts, position = [], 0
        for span in sorted(text_spans or [], key=lambda span: span["start"]):
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        results.append("".join([*parts, text[position:]]))
    return pa.array(results, pa.string())


def redacted_text() -> Column:
    """Replace ``spans`` in ``text`` with placeholders such as ``[EMAIL]``, merging overlaps."""
    return chunked_text_udf(_redact, "string")(whole_text(), "spans")

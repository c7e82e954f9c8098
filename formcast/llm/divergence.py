"""Pairwise vocabulary divergence between a language's sources, and each source's distinctive terms.

A *group* is the documents of one source in one language. Each group assigns every term in the
language's vocabulary a smoothed relative frequency (its *share*) in parts per billion. The group's
*baseline* is the share of a term it never uses. The distance between two groups is the triangular
discrimination of their shares, computed in exact integer arithmetic.

A language's distances form a sparse matrix product, computed row by row as in Gustavson, "Two Fast
Algorithms for Sparse Matrices" (1978). Each group looks up its terms in an inverted index and adds
the matches to a dense accumulator with one slot per peer, so pairs of postings are never
materialised as rows. Terms missing from either or both groups are accounted for by the baselines.

The product is partitioned into *tiles*, each covering one bucket of terms (a *slab*) and two
buckets of sources (*panels*). Slabs split even the largest source, so tile size is independent of
corpus size and skew.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.columns import whole_text
from formcast.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    build_translation_table,
    chunks,
    encode_utf8,
    lengths_to_offsets,
    ranges,
    split_words,
)
from formcast.sources.scratch import Materializer, materialise, workspace

SHARE_UNITS = 1_000_000_000

PANEL_SOURCES = 512
SLAB_POSTINGS = 250_000

_GROUP = ["lang", "source"]
_LETTER_WORDS = build_translation_table(ASCII_NON_ALPHANUMERIC + string.digits.encode())

# Number of (document, term) pairs a task buffers before emitting partial aggregates.
_PENDING_COUNTS = 1_000_000

_COUNTS = "lang string, source string, term string, uses long, n_docs long"
_PAIRS = "lang string, source string, item string, value long"


def _merge_term_counts(
    pending: list[pa.Table], groups: Iterable[tuple[str, str]]
) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(pending).group_by(["group", "term"], use_threads=False)
    sums = grouped.aggregate([("uses", "sum"), ("uses", "count")])
    keys = (
        pa.array(names, pa.string()).take(sums["group"])
        for names in zip(*groups, strict=True)
    )
    columns = [*keys, sums["term"], sums["uses_sum"], sums["uses_count"]]
    return pa.table(columns, [*_GROUP, "term", "uses", "n_docs"]).to_batches(1 << 16)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term and document frequencies for each group and term."""
    groups, pending = {}, []
    for rows in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        keys = zip(*(rows[name].to_pylist() for name in _GROUP), strict=True)
        group_ids = np.array(
            [groups.setdefault(key, len(groups)) for key in keys], np.int32
        )
        words = split_words(encode_utf8(rows["text"]), _LETTER_WORDS)
        encoded = pc.dictionary_encode(words.strings())
        pairs, counts = np.unique(
            words.owners() << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        terms = encoded.dictionary.cast(pa.string()).take(pairs & 0xFFFFFFFF)
        pending.append(
            pa.table({"group": group_ids[pairs >> 32], "term": terms, "uses": counts})
        )
        if sum(map(len, pending)) + len(groups) >= _PENDING_COUNTS:
            yield from _merge_term_counts(pending, groups)
            groups, pending = {}, []
    if groups:
        yield from _merge_term_counts(pending, groups)


def _chi_square_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class _SourceBlock(NamedTuple):
    """One panel's postings in a slab: group ``members[n]`` has share ``shares[n]`` for ``terms[n]``."""

    sources: pa.Array
    baselines: np.ndarray
    members: np.ndarray
    terms: np.ndarray
    shares: np.ndarray

    def rows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(baseline, terms, shares)`` for each group."""
        ends = np.cumsum(np.bincount(self.members, minlength=len(self.sources)))
        postings = np.split(np.argsort(self.members), ends)[:-1]
        for baseline, indices in zip(self.baselines, postings, strict=True):
            yield baseline, self.terms[indices], self.shares[indices]

    def unshared(self, peer_baselines: np.ndarray) -> np.ndarray:
        """Return the distance each group's terms contribute per peer, assuming no terms in common."""
        contributions = np.zeros((len(self.sources), len(peer_baselines)), np.int64)
        for row, (baseline, _, shares) in zip(contributions, self.rows(), strict=True):
            distinct_shares, counts = np.unique(shares, return_counts=True)
            row += counts @ _chi_square_distance(
                distinct_shares[:, None], peer_baselines
            )
            row -= len(shares) * _chi_square_distance(baseline, peer_baselines)
        return contributions


def _build_source_block(rows: pa.Table) -> _SourceBlock:
    baselines = rows.filter(rows["term"].is_null())
    postings = rows.filter(rows["term"].is_valid())
    sources = baselines["source"].combine_chunks()
    source_indices = pc.index_in(postings["source"], sources)
    columns = baselines["share"], source_indices, postings["term"], postings["share"]
    return _SourceBlock(sources, *(column.to_numpy() for column in columns))


def _partial_distances(
    groups: _SourceBlock, peers: _SourceBlock, n_terms: int, n_unused: int
) -> np.ndarray:
    """Compute one slab's partial distances, treating ``n_unused`` terms as absent from both sides."""
    term_order = np.argsort(peers.terms)
    sorted_peers = peers.members[term_order]
    sorted_shares = peers.shares[term_order]
    lengths = np.bincount(peers.terms, minlength=n_terms)
    starts = lengths_to_offsets(lengths)

    distances = n_unused * _chi_square_distance(
        groups.baselines[:, None], peers.baselines
    )
    distances += groups.unshared(peers.baselines) + peers.unshared(groups.baselines).T
    for accumulator, (baseline, terms, shares) in zip(
        distances, groups.rows(), strict=True
    ):
        matches = ranges(starts[terms], lengths[terms])
        peer_ids = sorted_peers[matches]
        peer_shares = sorted_shares[matches]
        group_shares = np.repeat(shares, lengths[terms])
        peer_baselines = peers.baselines[peer_ids]
        # Correct for common terms, which each side has counted as missing from the other.
        correction = _chi_square_distance(
            group_shares, peer_baselines
        ) + _chi_square_distance(baseline, peer_shares)
        correction -= _chi_square_distance(baseline, peer_baselines)
        np.add.at(
            accumulator,
            peer_ids,
            _chi_square_distance(group_shares, peer_shares) - correction,
        )
    return distances


def _tile_distances(tile: pa.Table) -> pa.Table:
    encoded = pc.dictionary_encode(tile["term"].combine_chunks())
    tile = tile.drop_columns("term").append_column("term", encoded.indices)
    low, high = tile["low"][0], tile["high"][0]
    groups, peers = (
        _build_source_block(tile.filter(pc.equal(tile["panel"], panel)))
        for panel in (low, high)
    )
    n_unused = tile["n_terms"][0].as_py() if tile["slab"][0].as_py() == 0 else 0
    distances = _partial_distances(groups, peers, len(encoded.dictionary), n_unused)

    group_ids, peer_ids = np.indices(distances.shape).reshape(2, -1)
    source_pairs = groups.sources.take(group_ids), peers.sources.take(peer_ids)
    lang = pa.repeat(tile["lang"][0], distances.size)
    names = [*_GROUP, "item", "value"]
    directions = [source_pairs] if low == high else [source_pairs, source_pairs[::-1]]
    return pa.concat_tables(
        pa.table([lang, *pairs, distances.ravel()], names) for pairs in directions
    )


def _pairwise_distances(
    postings: DataFrame,
    groups: DataFrame,
    panel_sources: int,
    slab_postings: int,
    keep: Materializer,
) -> DataFrame:
    """Compute the distance for every ordered pair of distinct groups within a language."""
    max_panel_postings = F.least(
        F.sum("n_postings"), F.max("n_postings") * panel_sources
    )
    tiling = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / panel_sources).alias("n_panels"),
        F.greatest(F.ceil(max_panel_postings / slab_postings), F.lit(1)).alias(
            "n_slabs"
        ),
    )
    tiling = keep(tiling)
    columns = [*_GROUP, "n_terms", "n_panels", "share"]
    term_rows = postings.join(tiling, "lang").select(
        *columns, "term", F.pmod(F.xxhash64("term"), "n_slabs").alias("slab")
    )
    # Replicate each group's baseline to every slab as a row with a null term.
    baseline_rows = groups.join(tiling, "lang").select(
        *columns, F.lit(None), F.explode(F.expr("sequence(0, n_slabs - 1)"))
    )
    bucketed = term_rows.union(baseline_rows).withColumn(
        "panel", F.pmod(F.xxhash64("source"), "n_panels")
    )
    replicated = bucketed.withColumn(
        "other", F.explode(F.expr("sequence(0, n_panels - 1)"))
    )
    panel_keys = {
        "low": F.least("panel", "other"),
        "high": F.greatest("panel", "other"),
    }
    tiles = (
        replicated.withColumns(panel_keys)
        .drop("other", "n_panels")
        .groupBy("lang", "slab", *panel_keys)
    )
    partial_distances = tiles.applyInArrow(_tile_distances, _PAIRS).filter(
        "source != item"
    )
    return partial_distances.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))


def _share(uses: str, total: str, smoothing: int) -> Column:
    """Compute the smoothed share, using decimals to avoid overflow above nine billion occurrences."""
    scaled = f"{SHARE_UNITS} * cast({uses} + {smoothing} AS decimal(20))"
    return F.expr(f"1 + {scaled} div greatest({total} + {smoothing} * n_terms, 1)")


def _rank_within_group(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *_GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    documents: DataFrame,
    least_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    panel_sources: int = PANEL_SOURCES,
    slab_postings: int = SLAB_POSTINGS,
) -> DataFrame:
    """Rank each group's distances to other sources and its most distinctive terms.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary
    is the V terms that occur in at least ``least_documents`` of its documents. Given N occurrences
    of vocabulary terms in total, a term with n occurrences has the share
    ``p = 1 + 10**9 * (n + smoothing) // (N + smoothing * V)``, and its distance from a share q is
    ``(p - q)**2 // (p + q)``.

    Rows with part ``pair`` list every other source in the language, with that distance summed over
    the vocabulary. Rows with part ``term`` list the ``top_terms`` terms that occur in the group with
    a higher share than in the language overall. Rows are ranked by descending value, with ties
    broken by item in UTF-8 byte order.

    A null text, language or source is treated as an empty string. Texts are not truncated and rows
    are not deduplicated. A group with no terms still gets ``pair`` rows, whose values are all 0 if
    the vocabulary is empty. Empty input gives empty output, and no other columns are read.
    ``panel_sources`` and ``slab_postings`` control task size and do not affect the result.
    """
    if smoothing < 0 or min(panel_sources, slab_postings) < 1:
        raise ValueError("Smoothing must not be negative, and tiles must have room")
    texts = documents.select(
        *(whole_text(name).alias(name) for name in (*_GROUP, "text"))
    )
    with workspace(documents.sparkSession) as keep:
        sums = F.sum("uses").alias("uses"), F.sum("n_docs").alias("n_docs")
        counts = keep(
            texts.mapInArrow(_count_terms, _COUNTS).groupBy(*_GROUP, "term").agg(*sums)
        )
        vocabulary = (
            counts.groupBy("lang", "term")
            .agg(*sums)
            .filter(F.col("n_docs") >= least_documents)
        )
        vocabulary = keep(
            vocabulary.select("lang", "term", F.col("uses").alias("lang_uses"))
        )
        postings = keep(counts.drop("n_docs").join(vocabulary, ["lang", "term"]))

        lang_aggs = F.count("*").alias("n_terms"), F.sum("lang_uses").alias(
            "lang_total"
        )
        group_aggs = F.count("*").alias("n_postings"), F.sum("uses").alias("total")
        groups = texts.select(_GROUP).distinct()
        groups = groups.join(vocabulary.groupBy("lang").agg(*lang_aggs), "lang", "left")
        groups = groups.join(postings.groupBy(_GROUP).agg(*group_aggs), _GROUP, "left")
        groups = keep(groups.fillna(0))
        postings = postings.join(groups, _GROUP).withColumns(
            {
                "share": _share("uses", "total", smoothing),
                "usual": _share("lang_uses", "lang_total", smoothing),
            }
        )

        baselines = groups.withColumn("share", _share("0", "total", smoothing))
        pairs = _pairwise_distances(
            postings, baselines, panel_sources, slab_postings, keep
        )
        distance = "(share - usual) * (share - usual) div (share + usual) AS value"
        overrepresented = postings.filter("share > usual").selectExpr(
            *_GROUP, "term AS item", distance
        )
        terms = _rank_within_group(overrepresented, "term").filter(
            F.col("rank") <= top_terms
        )
        return materialise(_rank_within_group(pairs, "pair").union(terms))

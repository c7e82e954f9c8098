"""Test tiled row accumulation against a dense reference implementation. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from formcast.llm import divergence
from formcast.llm.divergence import audit_sources
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_words


def reference_audit(rows, min_doc_freq, smoothing=2, top_terms=10):
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(counts, vocab):
        total = sum(counts[term] + smoothing for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab}

    def compute_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    result = []
    for (lang, source), source_counts in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_doc_freq]
        peers = {
            peer: counts
            for (language, peer), counts in term_counts.items()
            if language == lang
        }
        p, q = compute_distribution(source_counts, vocab), compute_distribution(
            sum(peers.values(), Counter()), vocab
        )
        peer_dists = {
            peer: compute_distribution(counts, vocab)
            for peer, counts in peers.items()
            if peer != source
        }
        pairs = {
            peer: sum(compute_divergence(p[t], dist[t]) for t in vocab)
            for peer, dist in peer_dists.items()
        }
        terms = {
            t: compute_divergence(p[t], q[t])
            for t in vocab
            if source_counts[t] and p[t] > q[t]
        }
        for kind, scores, limit in (("pair", pairs, None), ("term", terms, top_terms)):
            ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                :limit
            ]
            result += [
                (lang, source, kind, item, scores[item], rank)
                for rank, item in enumerate(ranked, 1)
            ]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = generate_words(rng, 150)
    sources = ["hot"] * 5 + ["a", "b", "c", "é", "z", "", None]
    random_rows = []
    for doc_id in range(240):
        start = 8 * sources.index(source := rng.choice(sources))
        text = " ".join(rng.choices(words[start : start + 60], k=rng.randint(0, 40)))
        random_rows.append(
            (doc_id, text.title(), rng.choice(["en", "de", None]), source)
        )
    return [
        *random_rows,
        *random_rows[:3] * 3,
        (None, None, "en", "silent"),
        (300, "12 ... 34", "en", "digits"),
        (301, "one2three_ÄB äb " * 100_000, "en", "long"),
        *[
            (302, "one ÄB three", "en", name)
            for name in ("twin1", "twin2")
            for _ in range(2)
        ],
        (303, "nothing is kept", "rare", "a"),
        (304, "", "rare", "b"),
        *[(305, "all alone", "single", "a")] * 3,
    ]


def run_audit(spark, rows, **options):
    return collect_sorted_rows(
        audit_sources(documents(spark, rows, "lang string, source string"), **options)
    )


@pytest.mark.parametrize("tiles", [{}, {"panel_sources": 3, "slab_postings": 40}])
def test_matches_dense_reference_regardless_of_tiling(spark, rows, tiles):
    actual = run_audit(spark, rows, least_documents=3, **tiles)
    assert actual == reference_audit(rows, 3)
    assert ("rare", "a", "pair", "b", 0, 1) in actual
    assert ("en", "twin1", "pair", "twin2", 0) in [row[:-1] for row in actual]


def test_merges_partial_counts_and_applies_custom_parameters(spark, rows, monkeypatch):
    monkeypatch.setattr(divergence, "_PENDING_COUNTS", 1)
    actual = run_audit(spark, rows, least_documents=1, smoothing=1, top_terms=2)
    assert actual == reference_audit(rows, 1, smoothing=1, top_terms=2)


def test_share_is_exact_when_product_exceeds_64_bits(spark):
    term_count, total = 3 * 10**12 + 1, 17 * 10**12
    df = (
        spark.range(1)
        .select(*(F.lit(n) for n in (term_count, total, 7)))
        .toDF("n", "total", "n_terms")
    )
    share = df.select(divergence._share("n", "total", 2)).first()[0]
    assert share == 1 + 10**9 * (term_count + 2) // (total + 14)


def test_empty_input_returns_no_rows(spark):
    assert run_audit(spark, []) == []

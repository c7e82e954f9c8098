"""Tests for URL rules and classification. All URLs defined here are synthetic."""

import math
import re
from urllib.parse import urlsplit

import numpy as np
import pytest

from formcast.llm import queries
from formcast.llm.convergence import ConvergenceWarning
from formcast.llm.logistic import LinearModel, fit_logistic
from formcast.llm.urls import fit_url_model, with_url_verdicts
from formcast.sources.tables import create_local_dataframe
from tests.llm.corpus import collect_and_check_columns, documents, get_executed_plan

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "a.org/x": "allow",
    "org/xyz": "block",
}
ALLOW_ALL = LinearModel(np.zeros(8), -1.0)


def pages(spark, urls):
    return documents(spark, [(None, url) for url in urls]).withColumnRenamed(
        "text", "url"
    )


def test_logistic_regression_matches_newton_method_optimum(spark):
    rng = np.random.default_rng(13)
    feature_mask = rng.random((60, 5)) < 0.4
    values = rng.uniform(0.5, 1, 60)
    targets = rng.random(60)
    weights = rng.integers(1, 4, 60)
    rows = zip(
        [np.flatnonzero(row).tolist() for row in feature_mask], values, targets, weights
    )
    schema = "features array<int>, value double, label double, weight long"
    examples = create_local_dataframe(spark, rows, schema)
    model = fit_logistic(examples, width=5, penalty=0.5)
    design = np.column_stack([feature_mask * values[:, None], np.ones(60)])
    coefs = np.zeros(6)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (weights * probs * (1 - probs)) @ design + 0.5 * np.eye(6)
        coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - targets)) + 0.5 * coefs
        )
    assert [*model.weights, model.intercept] == pytest.approx(coefs, abs=0.01)
    with pytest.warns(ConvergenceWarning, match="log loss"):
        fit_logistic(examples, width=5, penalty=0.5, passes=2)


def test_fits_repeated_and_constant_features_with_single_class_labels(spark):
    schema = "features array<int>, value double, label double, weight long"
    model = fit_logistic(
        create_local_dataframe(spark, [([2, 0, 2], 0.5, 1.0, 4)], schema), 3, penalty=1
    )
    residual = 4 / (1 + math.exp(model.weights @ [0.5, 0, 1] + model.intercept))
    assert [*model.weights, model.intercept] == pytest.approx(
        [residual / 2, 0, residual, residual], abs=0.01
    )


def test_parses_host_and_path_and_applies_rules(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/A?b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.net?to=http://b.net/": ("a.net", "", None, "allow"),
        "://É.a.org/xyz\n1#/": ("É.a.org", "/xyz\n1", "org/xyz", "block"),
        "x://a.org/"
        + "x" * 200_000: ("a.org", "/" + "x" * 200_000, "a.org/x", "allow"),
    }
    verdicts_df = with_url_verdicts(
        pages(spark, [*expected, None]).repartition(2), ALLOW_ALL, RULES
    )
    rows = collect_and_check_columns(verdicts_df)
    assert len(rows) == len(expected) + 1
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert "Python" not in get_executed_plan(verdicts_df)


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    names = "north south river hill green old".split()
    examples = [(f"http://{name}-casino.example/news", True) for name in names]
    examples += [(f"http://{name}.example/buy-pills", True) for name in names]
    examples += [(f"http://{name}-museum.example/news", False) for name in names]
    examples += [(f"http://{name}.example/our-books", False) for name in names]
    examples += [(None, True), ("http://x.example/", None), examples[0]]
    model = fit_url_model(
        create_local_dataframe(spark, examples, "url string, blocked boolean"),
        width=2048,
    )
    expected = {
        "https://Casino_lake.example/about": "block",
        "https://lake.example/pills/buy": "block",
        "https://museum_lake.example/about": "allow",
        "https://lake.example/books/our": "allow",
    }
    verdicts_df = with_url_verdicts(pages(spark, expected), model, {})
    assert dict(verdicts_df.select("url", "verdict").collect()) == expected


def test_scores_match_reference_ngram_scoring(spark):
    model = LinearModel(np.random.default_rng(21).normal(size=97), 0.3)
    urls = ["http://Cheap-Pills.example/buy__NOW/é.html?x=1", "http://a/", "no url"]
    for row in with_url_verdicts(pages(spark, urls), model, {}).collect():
        parts = {
            column: re.sub("[-_./]+", ".", f".{row[column].lower()}.")
            for column in ("host", "path")
        }
        ngrams = [
            (name, text[start : start + length])
            for name, text in parts.items()
            for length in (3, 4, 5)
            for start in range(len(text) - length + 1)
        ]
        hashes = create_local_dataframe(
            spark, ngrams, "part string, gram string"
        ).selectExpr("hash(*)")
        total = sum(
            model.weights[ngram_hash % 97] for (ngram_hash,) in hashes.collect()
        )
        margin = 0.3 + total / math.sqrt(3 * (len(row.host + row.path) + 1))
        assert row.block_score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_url_verdicts_use_matching_rule_or_fall_back_to_model(spark, season_tables):
    examples = [("http://casino.example/", True), ("http://library.example/", False)]
    labelled_df = create_local_dataframe(spark, examples, "url string, blocked boolean")
    rules = {"net/": "block", "example.net/en/": "allow"}
    verdicts_df = queries.url_verdicts(spark, season_tables, labelled_df, rules)
    row_by_id = {row.page_id: row for row in verdicts_df.collect()}
    pages_df = queries.read_corpus_table(spark, season_tables, "pages").select(
        "page_id", "url"
    )
    assert len(row_by_id) == pages_df.count()
    for page_id, url in pages_df.collect():
        row, (_, host, path, *_) = row_by_id[page_id], urlsplit(url)
        rule = max(
            (pattern for pattern in rules if f".{pattern}" in f".{host}{path}"),
            key=len,
            default=None,
        )
        assert (row.host, row.path, row.rule) == (host.lower(), path, rule)
        assert row.verdict == rules.get(
            rule, "block" if row.block_score > 0.5 else "allow"
        )


def test_handles_empty_tables(spark):
    model = fit_url_model(
        create_local_dataframe(spark, [], "url string, blocked boolean"), width=8
    )
    row = with_url_verdicts(pages(spark, ["http://a.example/"]), model, RULES).first()
    assert (row.block_score, row.verdict) == (0.5, "allow")
    assert (
        collect_and_check_columns(with_url_verdicts(pages(spark, []), model, RULES))
        == []
    )

import random

import numpy as np
import pytest

from formcast.llm.boosting import fit_boosted_trees
from formcast.llm.quality import fit_quality_model, quality_score, text_statistics
from tests.llm.corpus import (
    collect_and_check_columns,
    documents,
    generate_words,
    labels,
    generate_prose,
)


def generate_spam(rng):
    """Generate synthetic spam: all caps, one repeated word, or symbol-separated words."""
    words = generate_words(rng, rng.randint(30, 200))
    return rng.choice(
        ["!! ".join(words).upper(), f"{words[0]} " * len(words), " $$$ ".join(words)]
    )


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    rng = np.random.default_rng(8)
    features = rng.normal(size=(3000, 4))
    targets = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    model = fit_boosted_trees(features[:2000], targets[:2000].astype(float))
    probs = model.probabilities(features[2000:])
    assert ((probs > 0.5) == targets[2000:]).mean() > 0.98

    def predict_tree(row, split_features, thresholds, leaves, node=0):
        while node < len(split_features):
            node = 2 * node + (2 if row[split_features[node]] > thresholds[node] else 1)
        return leaves[node - len(split_features)]

    for row, prob in zip(features[2000:2020], probs):
        margin = model.base + sum(predict_tree(row, *tree) for tree in zip(*model[1:]))
        assert prob == pytest.approx(1 / (1 + np.exp(-margin)))


def test_each_stump_uses_optimal_split():
    rng = np.random.default_rng(20)
    features = rng.normal(size=(120, 2)).round(1)
    targets = (features @ [1, 0.7] + rng.normal(size=120) > 0.4).astype(float)
    model = fit_boosted_trees(features, targets, n_trees=6, depth=1)
    margins = np.full(120, model.base)
    for (column,), (threshold,), leaves in zip(*model[1:]):
        probs = 1 / (1 + np.exp(-margins))

        def sum_by_side(right, gradients=probs - targets, hessians=probs * (1 - probs)):
            return [
                (gradients[side].sum(), hessians[side].sum() + 1)
                for side in (~right, right)
            ]

        splits = [
            values > cutoff for values in features.T for cutoff in np.unique(values)
        ]
        best_split = max(
            splits, key=lambda right: sum(g * g / h for g, h in sum_by_side(right))
        )
        assert list(features[:, column] > threshold) == list(best_split)
        assert leaves == pytest.approx(
            [-0.2 * g / h for g, h in sum_by_side(best_split)]
        )
        margins += leaves[best_split.astype(int)]


def test_text_statistics_are_independent_of_adjacent_texts():
    stats = text_statistics([b"go", b"Go go on.\nGo go on.\n#1", b"", b"go"])
    expected = {
        "n_words": 7,
        "stutter_share": 2 / 7,
        "repeated_word_share": 4 / 7,
        "top_word_share": 3 / 7,
        "repeated_line_share": 1 / 3,
        "closed_line_share": 2 / 3,
        "upper_case_share": 2 / 22,
        "symbol_share": 1 / 22,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[2] for values in stats.values())


def test_scores_unseen_documents_and_edge_cases(spark):
    rng = random.Random(9)
    rows = [
        (
            n,
            (
                generate_spam(rng)
                if n % 4 == 0
                else generate_prose(rng, rng.randint(20, 200))
            ),
        )
        for n in range(400)
    ]
    edge_cases = [
        (None, None),
        (500, ""),
        (500, None),
        (1, rows[1][1]),
        (501, "BUY NOW!! " * 150_000),
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 1),
        (300, None),
        (0, 0),
        (999, 1),
    ]
    corpus = documents(spark, rows + edge_cases)
    model = fit_quality_model(corpus, labels(spark, label_rows), max_training_rows=200)
    scored_rows = collect_and_check_columns(
        corpus.withColumn("score", quality_score(model))
    )
    assert len(scored_rows) == 405 and all(0 <= row.score <= 1 for row in scored_rows)
    score_by_id = {row.doc_id: row.score for row in scored_rows}
    assert all((score_by_id[n] >= 0.5) == (n % 4 > 0) for n in range(300, 400))
    assert score_by_id[None] == score_by_id[500] and score_by_id[501] < 0.5
    refitted_model = fit_quality_model(
        corpus.repartition(3), labels(spark, label_rows[::-1]), 200
    )
    assert np.array_equal(model.leaves, refitted_model.leaves)


def test_score_defaults_to_half_without_labels_or_documents(spark):
    corpus = documents(spark, [(1, "a text")])
    empty_df = documents(spark, [])
    for train_df, label_rows in ((corpus, []), (empty_df, [(1, 0)])):
        score = quality_score(fit_quality_model(train_df, labels(spark, label_rows)))
        assert (
            corpus.select(score).first()[0] == 0.5 and empty_df.select(score).isEmpty()
        )

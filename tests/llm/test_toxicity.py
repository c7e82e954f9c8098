import math
import random

import numpy as np
import pyarrow as pa
import pytest

from formcast.llm import label_model, toxicity
from formcast.llm.convergence import ConvergenceWarning
from formcast.llm.label_model import NO_PARENT, fit_label_model, fit_on_vote_counts
from formcast.llm.toxicity import fit_toxicity_model
from formcast.llm.voters import Lexicon, LabellingFunctions
from formcast.sources.scratch import materialise
from formcast.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    collect_and_check_columns,
    documents,
    labels,
    generate_prose,
)

# The abusive text in these tests is synthetic, and the second list uses a fictional language.
INSULTS = ["idiot", "loser", "scum", "clown", "pathetic", "vermin"]
FOREIGN_INSULTS = [f"zxorg{ending}" for ending in ("a", "en", "ix", "ul", "ot")]


def test_label_model_recovers_precisions_and_voter_correlation_without_labels():
    rng = np.random.default_rng(10)
    targets = rng.random(50_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.3, 0.02], [0.7, 0.6, 0.4, 0.3, 0.5]])
    votes = rng.random((len(targets), 5)) < rates[targets.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 1] ^ (rng.random(len(targets)) < 0.01)]
    ).astype(int)
    combinations, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(combinations, counts, np.full(len(counts), np.nan))
    edges = {
        frozenset(edge) for edge in enumerate(model.parents) if NO_PARENT not in edge
    }
    assert frozenset((1, 5)) in edges
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.precisions == pytest.approx(
        targets @ votes / votes.sum(axis=0), abs=0.05
    )
    correlated, independent = model.posteriors(
        np.array([[0, 1, 0, 0, 0, 1], [1, 0, 1, 0, 0, 0]])
    )
    assert correlated < 0.5 < independent


def reference_posteriors(votes, soft_labels, parents):
    """Compute posteriors row by row for one expectation-maximisation step."""

    def joint_probability(row, weights):
        prob = (sum(weights) + 0.25) / (len(votes) + 0.5)
        for voter, parent in enumerate(parents):
            masked_weights = weights * (
                True if parent == NO_PARENT else votes[:, parent] == row[parent]
            )
            prob *= (masked_weights[votes[:, voter] == row[voter]].sum() + 0.25) / (
                masked_weights.sum() + 0.5
            )
        return prob

    return [
        1
        / (
            1
            + joint_probability(row, 1 - soft_labels)
            / joint_probability(row, soft_labels)
        )
        for row in votes
    ]


def test_local_and_distributed_posteriors_match_reference(spark, monkeypatch):
    rng = np.random.default_rng(15)
    targets = rng.random(300) < 0.3
    votes = (rng.random((300, 60)) < np.where(targets, 0.12, 0.02)[:, None]).astype(int)
    votes[:, 1] = votes[:, 0]
    gold_labels = np.where(np.arange(300) < 40, targets, np.nan)
    rows = [
        (np.flatnonzero(row), 1, None if math.isnan(y) else y)
        for row, y in zip(votes, gold_labels)
    ]
    vote_counts_df = create_local_dataframe(
        spark, rows, "votes array<int>, n long, label double"
    )
    soft_labels = np.where(
        np.isnan(gold_labels), 1 - 0.25 ** votes.sum(axis=1), gold_labels
    )
    for max_local_votes in (math.inf, 0):
        monkeypatch.setattr(label_model, "_LOCAL_VOTES", max_local_votes)
        with pytest.warns(ConvergenceWarning):
            first, second = (
                fit_on_vote_counts(vote_counts_df, 60, max_steps=steps)
                for steps in (1, 2)
            )
        updated = np.where(
            np.isnan(gold_labels),
            reference_posteriors(votes, soft_labels, first.parents),
            gold_labels,
        )
        expected = reference_posteriors(votes, updated, second.parents)
        assert (
            second.posteriors(votes) == pytest.approx(expected)
            and second.parents[1] == 0
        )


def test_supports_seventy_lexicons(spark):
    rng = random.Random(16)
    voters = LabellingFunctions(
        {f"list{n}": Lexicon([f"slur{n}", f"slur{n + 1}"]) for n in range(70)}
    )
    rows = [(n, generate_prose(rng, 30)) for n in range(300)]
    rows += [
        (300 + n, " ".join(f"slur{rng.randrange(71)}" for _ in range(9)))
        for n in range(90)
    ]
    model = fit_toxicity_model(documents(spark, rows), voters=voters)
    assert (
        len(model.label_model.parents) == 75
        and model.label_model.precisions[:70].min() > 0.9
    )
    score_by_id = scores(documents(spark, rows), model)
    assert all((score >= 0.3) == (n >= 300) for n, score in score_by_id.items())


def test_training_keeps_near_duplicates_but_counts_shared_text_once(spark):
    rng = random.Random(17)
    footer = generate_prose(rng, 60)
    repeated_text = f"{generate_prose(rng, 900)} innocent"
    rows = [
        (f"comment {n} {'kind' if n % 5 else 'grubnik'} {footer}", n % 5)
        for n in range(1000)
    ]
    rows += [(f"{repeated_text} copy{n}", 0) for n in range(30)] + rows[:1] * 9
    corpus = documents(spark, [(n, text) for n, (text, _) in enumerate(rows)])
    labels_df = labels(
        spark, [(n, int(not clean)) for n, (_, clean) in enumerate(rows)]
    )
    examples = toxicity._sample_training_examples(
        corpus, labels_df, 20_000, materialise
    )
    assert examples.selectExpr("count(*)", "sum(label)").first() == (1030, 230)
    assert [
        term for term in toxicity._find_toxic_terms(examples) if "*" not in term
    ] == ["grubnik"]


def test_finds_all_5000_toxic_terms(spark):
    rng = random.Random(18)
    terms = [f"x{n}" for n in range(5000)]
    rows = [
        (n, " ".join(rng.sample(terms, 5000)) if n < 8 else generate_prose(rng, 9))
        for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n < 8)) for n in range(200)])
    examples = toxicity._sample_training_examples(
        documents(spark, rows), labels_df, 20_000, materialise
    )
    assert set(terms) <= set(toxicity._find_toxic_terms(examples))


def test_labelling_functions_match_words_stems_and_patterns():
    voters = LabellingFunctions()
    texts = [
        "IDIOTS, all of them",
        "Shut up, loser!",
        "a closer look at trashy art",
        "",
    ]
    texts = pa.array([*texts, "scum, scum", "scum, scum" + " and so on" * 400])
    matches = [
        [voters.names()[n] for n in indices]
        for indices in voters.signs(texts).to_pylist()
    ]
    assert matches[:4] == [["stupidity"], ["worthlessness", "dismissal"], [], []]
    assert matches[4:] == [["filth", "sustained_abuse"], ["filth"]]


def scores(corpus, model):
    rows = collect_and_check_columns(corpus.withColumn("score", model.score()))
    assert len(rows) == corpus.count() and all(0 <= row.score <= 1 for row in rows)
    return {row.doc_id: row.score for row in rows}


def test_labels_extend_model_to_language_without_labelling_functions(spark):
    rng = random.Random(11)
    insults = {0: INSULTS, 1: FOREIGN_INSULTS}
    suffixes = [
        " ".join(rng.sample(insults[n % 10], 3)) if n % 10 in insults else ""
        for n in range(600)
    ]
    rows = [
        (n, f"{generate_prose(rng, 60)} {suffix}") for n, suffix in enumerate(suffixes)
    ]
    long_text = generate_prose(rng, 60_000)
    edge_cases = [
        (None, None),
        (700, ""),
        (700, ""),
        (701, long_text),
        (702, f"{long_text} Idiot! Scum!"),
    ]
    label_rows = [(n, int(n % 10 < 2)) for n in range(250)] + [
        (None, 1),
        (300, None),
        (0, 1),
    ]
    corpus = documents(spark, rows + edge_cases + [(703, "Zxorgas, zxorgum!")])
    score_by_id = scores(corpus, fit_toxicity_model(corpus, labels(spark, label_rows)))
    assert all((score_by_id[n] >= 0.3) == (n % 10 < 2) for n in range(250, 600))
    assert score_by_id[None] == score_by_id[700] < 0.3 and score_by_id[
        701
    ] < 0.3 <= min(score_by_id[702], score_by_id[703])


def test_classifier_learns_cooccurring_term_without_labels(spark):
    rng = random.Random(12)
    rows = [(n, generate_prose(rng, 40)) for n in range(300)]
    for n in range(300, 360):
        rows.append(
            (n, " ".join([generate_prose(rng, 40), "grubnik", *rng.sample(INSULTS, 3)]))
        )
    model = fit_toxicity_model(documents(spark, rows))
    score_by_id = scores(
        documents(spark, [(1, "what a grubnik"), (2, "what a day")]), model
    )
    assert score_by_id[2] < 0.3 <= score_by_id[1]


def test_score_defaults_to_half_without_documents(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, [(1, 1)]))
    assert scores(documents(spark, [(1, "a text")]), model) == {1: 0.5}
    assert scores(documents(spark, []), model) == {}

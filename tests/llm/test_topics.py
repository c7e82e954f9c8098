"""Test that topics cluster documents by theme rather than language. All texts are synthetic."""

import itertools
import random
from collections import Counter

import pytest

from formcast.llm.convergence import ConvergenceWarning
from formcast.llm.topics import with_topic
from tests.comparing import assert_same_table
from tests.llm.corpus import (
    collect_and_check_columns,
    documents,
    generate_words,
    get_executed_plan,
)


@pytest.fixture(scope="module")
def themed(spark):
    """Build a corpus of three themes in two languages, with a 3:1 ratio of language to theme words."""
    rng = random.Random(5)
    theme_words = {
        name: [w + name for w in generate_words(rng, 40)]
        for name in ("law", "sea", "art")
    }
    lang_words = {
        lang: [w + lang for w in generate_words(rng, 120)] for lang in ("en", "de")
    }
    rows = [
        (
            n,
            " ".join(
                rng.sample(theme_words[theme], 25) + rng.sample(lang_words[lang], 75)
            ),
            lang,
            theme,
        )
        for n, (lang, theme, _) in enumerate(
            itertools.product(lang_words, theme_words, range(60))
        )
    ]
    return documents(spark, rows, "lang string, theme string")


def test_topics_group_by_theme_regardless_of_language_or_partitioning(themed):
    topics_df = with_topic(themed, n_topics=5)
    rows = collect_and_check_columns(topics_df)
    assert len(rows) == 360 and topics_df.columns == [*themed.columns, "topic"]
    assert set(
        Counter(topic for topic, _ in {(r.topic, r.theme) for r in rows}).values()
    ) == {1}
    for topic, _ in Counter(row.topic for row in rows).most_common(3):
        assert {row.lang for row in rows if row.topic == topic} == {"en", "de"}
    assert "Python" not in get_executed_plan(topics_df)
    repartitioned_df = with_topic(themed.repartition(7), n_topics=5, keep_text=False)
    assert "text" not in repartitioned_df.columns
    assert_same_table(
        repartitioned_df.select("doc_id", "topic"), topics_df.select("doc_id", "topic")
    )


def test_warns_when_not_converged_within_max_steps(themed):
    with pytest.warns(ConvergenceWarning, match="topics"):
        with_topic(themed, max_steps=1)


def test_assigns_topics_to_edge_case_rows(spark):
    texts = [
        None,
        "",
        "a 12 !",
        "Harbour TIDES",
        "tides harbour",
        "so " * 300_000 + "harbour tides",
    ]
    rows = [(n or None, text, None) for n, text in enumerate([*texts, "court ruling"])]
    rows += [rows[3], (9, "alone", "fr")]
    actual = collect_and_check_columns(
        with_topic(documents(spark, rows, "lang string"))
    )
    topics = {row.doc_id: row.topic for row in actual}
    assert len(actual) == len(rows)
    assert (
        topics[None]
        == topics[1]
        == topics[2]
        != topics[3]
        == topics[4]
        == topics[5]
        != topics[6]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_columns(with_topic(documents(spark, [], "lang string"))) == []
    )

"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm.identifiers import LEARNED_KIND, find_mentions
from formcast.llm.personal_data import PILOT_FRACTION, find_personal_data, redacted_text
from formcast.sources.tables import create_local_dataframe
from tests.llm.corpus import collect_and_check_columns, documents


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + n % 2)) for n, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def plain_spans(text):
    formats = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


TEXT_FRAGMENTS = [*"aé😀٣@._ -+(01", "256", "10.0.0.1", "x@y.z"]
TEXT_FRAGMENTS += ["4111 1111-1111 1111", "+1 (555) 010-0199"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_known_formats_match_reference_regexes(text):
    (mentions,) = find_mentions(pa.array([text])).to_pylist()
    spans = [
        (mention["kind"], mention["start"], mention["end"]) for mention in mentions
    ]
    assert [span for span in spans if span[0] != LEARNED_KIND] == plain_spans(text)


def test_finds_mentions_in_sliced_arrow_array():
    texts = pa.array(["an opening text", "mail a@b.example", "plain", "host 10.0.0.1"])
    assert find_mentions(texts[1:]).to_pylist() == find_mentions(texts).to_pylist()[1:]


def test_finds_email_after_long_repeated_prefix():
    texts = [
        fragment * 200_000 + " a@b.example"
        for fragment in ("a", "7", "1.", "+1", "a@", "1 ")
    ]
    for mentions in find_mentions(pa.array(texts)).to_pylist():
        assert [
            mention["value"] for mention in mentions if mention["kind"] == "email"
        ] == ["a@b.example"]


@pytest.mark.parametrize("pilot_share", [PILOT_FRACTION, 0.5, 1.0])
def test_confidence_propagates_from_seeds_through_patterns_to_new_identifiers(
    spark, pilot_share
):
    handles = [f"KD-{4100 + n}" for n in range(9)]
    texts = [f"Please reach me at user{n}@mail.example today" for n in range(30)]
    texts += [f"Or reach me at {handle}." for handle in handles]
    texts += [f"Ünit badge: {handle}" for handle in [*handles, "ZZ/77/2019"]]
    texts += ["They found zz/77/2019 written on a wall"]
    non_pii_texts = ["We met at noon, at home, at last"] * 20 + [
        "Look at ISO-9001",
        "See part AB-123456",
    ]
    texts += (
        [f"the 10.0.0.{n}" for n in range(4)]
        + ["the end of the day"] * 3
        + non_pii_texts
    )
    texts += ["the B-52000 flew"] + ["only here 10.1.1.1"] * 30 + ["only here XY-12345"]
    result = find_personal_data(
        documents(spark, enumerate(texts)), pilot_share=pilot_share
    )
    learned_values = [
        row.text[span.start : span.end]
        for row in collect_and_check_columns(result.documents)
        for span in row.spans
        if span.kind == LEARNED_KIND
    ]
    assert sorted(learned_values) == sorted(
        [*handles, *handles, "ZZ/77/2019", "zz/77/2019"]
    )
    phrases = {row.phrase for row in result.patterns.collect()}
    assert {"reach me at", "badge"} <= phrases and not {
        "at",
        "the",
        "only here",
    } & phrases


def test_learns_similar_identifiers_from_provided_seeds(spark):
    texts = [f"Patient number PT-{7100 + n} was seen" for n in range(8)] + [
        "Take road B-27001"
    ]
    seed_rows = [(f"Pt-{7100 + n}",) for n in range(5)] * 2 + [(None,), ("unseen-1",)]
    seeds_df = create_local_dataframe(spark, seed_rows, "value string")
    result_df = find_personal_data(
        documents(spark, enumerate(texts)), known=seeds_df
    ).documents
    spans = [row.spans for row in result_df.orderBy("doc_id").collect()]
    assert spans == [[(LEARNED_KIND, 15, 22)]] * 8 + [[]]


def test_random_keys_seed_patterns_and_are_flagged_only_in_context(spark):
    keys = [hashlib.sha1(bytes([n])).hexdigest() for n in range(9)]
    texts = [f'The secret = "{key}"' for key in [*keys[:8], "hunter-2000"]] + [
        f"At {keys[8]}"
    ]
    result_df = find_personal_data(
        documents(spark, enumerate(texts))
    ).documents.orderBy("doc_id")
    flagged_values = [
        row.text[span.start : span.end]
        for row in result_df.collect()
        for span in row.spans
    ]
    assert flagged_values == [*keys[:8], "hunter-2000"]


def reference_confidences(texts, min_confidence=0.7):
    """Score patterns by graph propagation, assuming tokens are plain words or values with a digit."""
    next_words = defaultdict(list)
    for words in map(str.split, texts):
        for pos, word in enumerate(words):
            for start in range(max(pos - 3, 0), pos):
                next_words[" ".join(words[start:pos])].append(word)
    seeds = {word: 1.0 for text in texts for word in text.split() if "@" in word}
    scores = seeds
    while True:
        confidences, next_scores = {}, dict(seeds)
        for phrase, words in next_words.items():
            values = {word for word in words if not word.isalpha()}
            support = sum(scores.get(v, 0) for v in values)
            n_plain_words = sum(map(str.isalpha, words))
            confidence = support / (
                support + 0.25 * (len(values) - support) + n_plain_words + 1
            )
            if len(values) >= 3 and confidence >= min_confidence:
                confidences[phrase] = confidence
                next_scores |= {
                    value: max(confidence, next_scores.get(value, 0))
                    for value in values
                }
        if len(next_scores) == len(scores):
            return confidences
        scores = next_scores


def test_confidences_match_reference_implementation(spark):
    rng = random.Random(19)
    emails = [f"u{n}@mail.example" for n in range(60)]
    codes = [f"kd-{n}000" for n in range(30)]
    tokens_by_phrase = {
        "write to": emails + codes[:12] + ["nobody"],
        "member": codes[:15],
        "badge": codes[5:20],
        "go to": codes + ["bed", "town"] * 9,
    }
    texts = [
        f"{rng.choice(['so', 'now'])} {phrase} {rng.choice(tokens)}"
        for phrase, tokens in tokens_by_phrase.items()
        for _ in range(150)
    ]
    patterns_df = find_personal_data(documents(spark, enumerate(texts))).patterns
    expected = reference_confidences(texts)
    assert dict(patterns_df.select("phrase", "confidence").collect()) == pytest.approx(
        expected
    )
    assert "badge" in expected and "go to" not in expected


def test_redacts_edge_case_rows(spark):
    rows = [
        (1, None, ""),
        (2, "", ""),
        (None, "😀 a@b.example", "😀 [EMAIL]"),
        (3, "call +1 555 010 0199 or 10.0.0.1", "call [PHONE] or [IP]"),
        (3, "call +1 555 010 0199 or 10.0.0.1", "call [PHONE] or [IP]"),
        (3, "same id, root@10.0.0.1!", "same id, [EMAIL]!"),
        (4, "wörd " * 250_000 + "4111111111111111", "wörd " * 250_000 + "[CARD]"),
    ]
    annotated_df = find_personal_data(
        documents(spark, rows, "expected string")
    ).documents
    actual = collect_and_check_columns(
        annotated_df.withColumn("redacted", redacted_text())
    )
    assert len(actual) == len(rows) and all(
        row.redacted == row.expected for row in actual
    )
    spans = {row.text: row.spans for row in actual}
    assert spans[None] == [] and spans[rows[3][1]] == [("ip", 24, 32), ("phone", 5, 20)]


def test_empty_input_returns_no_rows(spark):
    result = find_personal_data(documents(spark, []))
    assert (
        collect_and_check_columns(result.documents) == [] and result.patterns.isEmpty()
    )


def test_spans_are_correct_across_chunks_of_large_batch(spark):
    texts = [
        f"{'wörd ' * (4000 + n)}user{n}@mail.example 10.0.0.{n}" for n in range(150)
    ]
    texts[::7] = ["nothing to find"] * len(texts[::7])
    result_df = find_personal_data(
        documents(spark, enumerate(texts)).coalesce(1)
    ).documents
    assert [row.spans for row in result_df.orderBy("doc_id").collect()] == [
        *map(plain_spans, texts)
    ]

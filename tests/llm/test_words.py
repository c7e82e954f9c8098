import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm.shingles import shingle_sets
from formcast.llm.voters import LabellingFunctions
from formcast.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WHITESPACE_TRANSLATION,
    chunks,
    split_words,
)

TEXTS = st.lists(st.text("abAB1 \t\n.é\0\xa0😀", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_tokenization(texts):
    encoded = [text.encode() for text in texts]
    for translation, pattern in (
        (WHITESPACE_TRANSLATION, rb"\S+"),
        (ALPHANUMERIC_TRANSLATION, rb"[a-z0-9\x80-\xff]+"),
    ):
        expected = [re.findall(pattern, text.lower()) for text in encoded]
        flat_words = [word.decode() for doc_words in expected for word in doc_words]
        words = split_words(encoded, translation)
        assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
        assert words.strings().to_pylist() == flat_words
        hashes = words.hashes().tolist()
        assert (
            len(set(zip(flat_words, hashes, strict=True)))
            == len(set(flat_words))
            == len(set(hashes))
        )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = [b"a" * n + b"b" + b"a" * (40 - n) for n in range(41)] + [
        b"a" * n for n in (8, 16)
    ]
    assert len(
        set(split_words(variants, WHITESPACE_TRANSLATION).hashes().tolist())
    ) == len(variants)


def test_short_texts_produce_one_shingle_distinct_from_longer_texts():
    texts = pa.array(["a b", "A  b", "a b c d e", "", "a a a a a a a", "b a"])
    shingles, offsets = shingle_sets(texts, 5)
    assert np.diff(offsets).tolist() == [1, 1, 1, 0, 1, 1]
    assert shingles[0] == shingles[1] and len(set(shingles.tolist())) == 4


def test_chunks_cover_all_texts_once():
    texts = pa.array(["x" * 700_000, "", "y" * 3_000_000, "z"])
    assert [text for chunk in chunks(texts) for text in texts[chunk]] == list(texts)
    assert len(list(chunks(texts))) > 1


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_sliced_and_unsliced_arrow_arrays_give_same_results(prefix, texts):
    # Add a synthetic insult so that at least one labelling function matches.
    texts = [*texts, "Shut up, clown"]
    sliced = pa.array([*prefix, *texts])[len(prefix) :]
    unsliced = pa.array(texts)
    assert LabellingFunctions().signs(
        sliced, ["ab", "b"]
    ) == LabellingFunctions().signs(unsliced, ["ab", "b"])
    assert all(map(np.array_equal, shingle_sets(sliced, 2), shingle_sets(unsliced, 2)))

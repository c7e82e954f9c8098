import math
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from formcast.llm import token_counts
from formcast.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_token_count,
)
from formcast.sources.tables import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import collect_and_check_columns, documents, generate_prose

TEXTS = [
    None,
    "",
    "Hello, wörld!\n\n  It's 2024 😀",
    "<|endoftext|>",
    generate_prose(random.Random(6), 9000),
]
ROWS = [*enumerate(TEXTS), (None, "no id"), (2, TEXTS[2])]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_byte_level_token_counter():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_tiktoken_and_json_token_counts_match_reference(spark, name):
    actual = collect_and_check_columns(
        with_token_count(documents(spark, ROWS), get_tokenizer_path(name))
    )
    count_tokens = make_byte_level_token_counter()
    assert len(actual) == len(ROWS) and all(
        row.n_tokens == count_tokens(row.text) for row in actual
    )


def test_sentencepiece_token_counts_match_reference(spark):
    path = get_tokenizer_path("piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    for row in with_token_count(documents(spark, ROWS), path).collect():
        assert row.n_tokens == len(encode(row.text or ""))


def test_token_count_is_exact_for_long_whitespace_run(spark):
    text = "It's" + " " * 1_100_000 + "over"
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    counts_df = with_token_count(documents(spark, [(1, text)]), tokenizer_path)
    assert counts_df.first().n_tokens == make_byte_level_token_counter()(text)


def test_histogram_statistics_match_raw_lengths(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "_BAND_LENGTHS", 16)
    rng = random.Random(7)
    raw_lengths = [None, 0, 2**33] + [rng.randint(1, 150) for _ in range(197)]
    lengths = sorted(length or 0 for length in raw_lengths)
    counts_df = create_local_dataframe(
        spark, zip(raw_lengths, raw_lengths), "n_tokens long, n_docs long"
    )
    histogram = length_histogram(counts_df)
    for row in histogram.collect():
        assert row.n_docs == lengths.count(row.n_tokens)
        assert row.docs_at_least == sum(length >= row.n_tokens for length in lengths)
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert (row.total_docs, row.total_tokens) == (200, sum(lengths))

    quantiles = [0, 0.001, 0.25, 0.5, 0.99, 1]
    expected = [(q, lengths[max(math.ceil(q * 200), 1) - 1]) for q in quantiles]
    assert collect_sorted_rows(length_quantiles(histogram, quantiles)) == expected

    limits = [0, 1, 64, 151, 2**33, 2**34]
    excesses = [
        [length - limit for length in lengths if length > limit] for limit in limits
    ]
    expected = [
        (n, len(excess), sum(excess), sum(lengths) - sum(excess))
        for n, excess in zip(limits, excesses)
    ]
    assert collect_sorted_rows(truncated_totals(histogram, limits)) == expected


def test_empty_input_returns_no_rows(spark):
    counts_df = with_token_count(
        documents(spark, []), get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    histogram = length_histogram(counts_df)
    assert histogram.isEmpty() and truncated_totals(histogram, [8]).isEmpty()

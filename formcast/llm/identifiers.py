"""Detect PII within a task: known formats, candidate identifiers and their preceding context.

All patterns are ASCII and match against UTF-8 bytes. They take linear time, even on very long runs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from formcast.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    GOLDEN_GAMMA,
    Words,
    build_translation_table,
    encode_utf8,
    mix64,
    split_words,
)

CONTEXT_WORDS = 3
LEARNED_KIND = "identifier"

_MIN_IDENTIFIER_LENGTH = 6

# Punctuation that occurs inside identifiers is not a delimiter, so "id=AB-12" is two words.
CONTEXT_TRANSLATION = build_translation_table(
    ASCII_NON_ALPHANUMERIC.translate(None, b"@._%+/-")
)


def _extract_digits(value: bytes) -> list[int]:
    return [byte - ord("0") for byte in value if byte in b"0123456789"]


def _is_ipv4_address(value: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in value.split(b".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: bytes) -> bool:
    digits = _extract_digits(value)
    luhn = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn % 10 == 0


def _is_phone_number(value: bytes) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


# Regex and validator for each known format. The lookbehinds only skip positions that cannot
# match once a match from the start of the same run has failed.
KNOWN_FORMATS = {
    "email": (
        rb"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        bool,
    ),
    "ip": (rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": (rb"[0-9](?:[ -]?[0-9]++)+", _is_card_number),
    "phone": (rb"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}

# One or more consecutive words containing a digit or "@": "AB-1234", "@someone", "555 0100 22".
_CANDIDATE_WORD_PATTERN = rb"[A-Za-z._%+/-]*+[0-9@][\w@.%+/-]*+"
_CANDIDATE_PATTERN = (
    rb"(?<![\w@.%+/-])"
    + _CANDIDATE_WORD_PATTERN
    + rb"(?:(?<!\.) "
    + _CANDIDATE_WORD_PATTERN
    + rb")*+"
)

MENTIONS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, value: string,"
    " contexts: array<struct<pattern: long, phrase: string>>>>"
)
_CONTEXT_TYPE = pa.struct({"pattern": pa.int64(), "phrase": pa.string()})
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_MENTION_TYPE = pa.struct(
    {**_SPAN_FIELDS, "value": pa.string(), "contexts": pa.list_(_CONTEXT_TYPE)}
)


def _find_byte_spans(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield byte spans for each known format, then for candidate identifiers outside those spans."""
    masked = bytearray(text)
    for kind, (pattern, is_valid) in KNOWN_FORMATS.items():
        for match in regex.finditer(pattern, text):
            if is_valid(match[0]):
                masked[match.start() : match.end()] = b"\n" * len(match[0])
                yield kind, *match.span()
    for match in regex.finditer(_CANDIDATE_PATTERN, bytes(masked)):
        if (length := len(match[0].rstrip(b"._%+/-"))) >= _MIN_IDENTIFIER_LENGTH:
            yield LEARNED_KIND, match.start(), match.start() + length


def hash_context_patterns(words: Words) -> np.ndarray:
    """Hash the ``n + 1`` words preceding each word into row ``n``, using 0 if its text has too few."""
    hashes = words.hashes()
    n_preceding = np.arange(len(hashes)) - words.offsets[words.owners()]
    patterns, running_hash = [], np.zeros_like(hashes)
    for distance in range(1, CONTEXT_WORDS + 1):
        running_hash = running_hash * GOLDEN_GAMMA + np.roll(hashes, distance)
        patterns.append(np.where(n_preceding >= distance, mix64(running_hash), 0))
    return np.array(patterns).view(np.int64)


def _find_mentions(text: bytes) -> list[tuple]:
    if not (spans := list(_find_byte_spans(text))):
        return []
    words = split_words([text], CONTEXT_TRANSLATION)
    patterns = hash_context_patterns(words)
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    mentions = []
    for kind, start, end in spans:
        word_index = (
            np.searchsorted(words.starts, words.origins[0] + start, side="right") - 1
        )
        # A match that starts mid-word gets no context, as it does not directly follow the earlier words.
        context_hashes = (
            patterns[:, word_index]
            if words.starts[word_index] == words.origins[0] + start
            else []
        )
        contexts = []
        for distance, pattern in enumerate(filter(None, context_hashes), 1):
            phrase = words.data[
                words.starts[word_index - distance] : words.ends[word_index - 1]
            ].tobytes()
            contexts.append((pattern, b" ".join(phrase.split()).decode()))
        code_point_span = [start, end] - np.searchsorted(
            continuation_offsets, [start, end]
        )
        mentions.append(
            (kind, *code_point_span, text[start:end].lower().decode(), contexts)
        )
    return mentions


def find_mentions(texts: pa.Array) -> pa.Array:
    """Return each text's mentions as ``MENTIONS_SCHEMA``: code point spans, lowercased values and contexts."""
    pairs = zip(
        encode_utf8(texts),
        pc.match_substring_regex(texts, "[0-9@]").to_pylist(),
        strict=True,
    )
    mentions = [_find_mentions(text) if may_match else [] for text, may_match in pairs]
    return pa.array(mentions, pa.list_(_MENTION_TYPE))

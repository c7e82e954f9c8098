"""Cheap, noisy labelling functions for toxicity. Each reads a full text and fires or abstains.

A *term* is a lower-case word, or a stem such as ``idio*`` that matches any word with that prefix.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formcast.llm.words import ALPHANUMERIC_TRANSLATION, encode_utf8, split_words

STEM_LENGTHS = (4, 5, 6, 7)


class Lexicon(NamedTuple):
    """Fires when both the count and the fraction of words matching ``terms`` meet the thresholds."""

    terms: Sequence[str]
    least_hits: int = 1
    least_share: float = 0.0


# Common abusive terms in English, by category.
_ABUSE_TERMS = {
    "stupidity": (
        "idiot*",
        "stupi*",
        "moron*",
        "imbec*",
        "cretin*",
        "dumbass",
        "dimwit",
    ),
    "worthlessness": (
        "loser",
        "losers",
        "worthless",
        "pathetic",
        "lowlife",
        "deadbeat",
    ),
    "filth": ("scum*", "trash", "vermin", "disgusting", "filthy", "vile"),
    "ridicule": ("clown", "clowns", "buffoon*", "jerk", "freak", "creep"),
    "profanity": ("fuck*", "shit*", "asshol*", "bastard*", "bitch*"),
}

ABUSE_LEXICONS = {kind: Lexicon(terms) for kind, terms in _ABUSE_TERMS.items()} | {
    "sustained_abuse": Lexicon(
        sum(_ABUSE_TERMS.values(), ()), least_hits=2, least_share=0.002
    )
}

# RE2 patterns for hostile phrases, matched against lower-case text.
ABUSE_PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such an?|nothing but|an? (?:complete|total|utter)) ",
    "dismissal": r"\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you)\b",
    "threat": r"\b(?:(?:kill|hurt|destroy) (?:you|yourself)|drop dead|hope you die)\b",
    "hatred": r"\bi (?:hate|despise) (?:you|them|people like)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[i1]d[i1]0t)",
}


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: word ``w`` is ``names[codes[w]]`` and is in text ``owners[w]``."""

    names: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    def found(self, id_by_code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map words to IDs and return the distinct (text index, ID) pairs, skipping negative IDs."""
        word_indices = np.flatnonzero((id_by_code >= 0)[self.codes])
        packed_pairs = pc.unique(
            self.owners[word_indices] << 32 | id_by_code[self.codes[word_indices]]
        ).to_numpy()
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

    def matches(self, terms: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield each dictionary entry's index in ``terms``, or -1 if it has no match.

        One array is yielded for whole-word matches, followed by one per stem length.
        """
        for length in (None, *STEM_LENGTHS):
            if length is None:
                keys, value_set = self.names, terms
            else:
                keys = pc.utf8_slice_codeunits(self.names, 0, length)
                value_set = [
                    term[:length] if term[length:] == "*" else None for term in terms
                ]
            yield pc.index_in(keys, pa.array(value_set, keys.type)).fill_null(
                -1
            ).to_numpy()


def dictionary_encode_words(lowercase_texts: pa.Array) -> EncodedWords:
    """Split lower-case texts on non-alphanumeric ASCII and dictionary-encode the words."""
    words = split_words(encode_utf8(lowercase_texts), ALPHANUMERIC_TRANSLATION)
    encoded = pc.dictionary_encode(words.strings())
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), words.owners())


class LabellingFunctions(NamedTuple):
    """A set of labelling functions, made up of named ``lexicons`` and named regex ``patterns``."""

    lexicons: Mapping[str, Lexicon] = ABUSE_LEXICONS
    patterns: Mapping[str, str] = ABUSE_PATTERNS

    def names(self) -> list[str]:
        """Return the labelling function names in index order."""
        return [*self.lexicons, *self.patterns]

    def signs(self, texts: pa.Array, vocabulary: Sequence[str] = ()) -> pa.Array:
        """Return each text's sorted feature indices: the functions that fire and the terms present.

        The ``vocabulary`` terms are indexed after the labelling functions.
        """
        term_to_id = {term: index for index, term in enumerate(vocabulary)}
        lexicon_term_ids = [
            [term_to_id.setdefault(term, len(term_to_id)) for term in lexicon.terms]
            for lexicon in self.lexicons.values()
        ]
        term_in_lexicon = np.zeros((len(term_to_id) + 1, len(lexicon_term_ids)), bool)
        for voter_idx, term_ids in enumerate(lexicon_term_ids):
            term_in_lexicon[term_ids, voter_idx] = True
        lowercase_texts = pc.utf8_lower(texts)
        words = dictionary_encode_words(lowercase_texts)
        features = [set() for _ in range(len(texts))]
        word_in_lexicon = np.zeros((len(words.names), len(lexicon_term_ids)), bool)
        for matched_ids in words.matches(list(term_to_id)):
            word_in_lexicon |= term_in_lexicon[matched_ids]
            vocabulary_ids = np.where(matched_ids < len(vocabulary), matched_ids, -1)
            for text_idx, term_id in zip(*words.found(vocabulary_ids), strict=True):
                features[text_idx].add(
                    len(self.lexicons) + len(self.patterns) + term_id
                )

        hit_indices = np.flatnonzero(word_in_lexicon.any(axis=1)[words.codes])
        text_indices = words.owners[hit_indices]
        hit_matrix = word_in_lexicon[words.codes[hit_indices]]
        n_words = np.bincount(words.owners, minlength=len(texts))
        votes = []
        for voter_idx, lexicon in enumerate(self.lexicons.values()):
            hits = np.bincount(text_indices, hit_matrix[:, voter_idx], len(texts))
            votes.append(
                hits >= np.maximum(lexicon.least_hits, lexicon.least_share * n_words)
            )
        votes += [
            pc.match_substring_regex(lowercase_texts, pattern)
            for pattern in self.patterns.values()
        ]
        for voter_idx, text_idx in np.argwhere(
            np.reshape(votes, (len(votes), len(texts)))
        ):
            features[text_idx].add(voter_idx)
        return pa.array(map(sorted, features), pa.list_(pa.int32()))

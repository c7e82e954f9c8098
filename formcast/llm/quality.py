"""A text quality classifier: gradient-boosted trees over language-agnostic features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from formcast.llm.boosting import BoostedTrees, fit_boosted_trees
from formcast.llm.columns import whole_text
from formcast.llm.samples import sample_by_hash, sample_labelled_texts
from formcast.llm.words import (
    GOLDEN_GAMMA,
    WHITESPACE_TRANSLATION,
    WHITESPACE,
    distinct_per_text,
    encode_utf8,
    split_words,
    chunked_text_udf,
)

MAX_TRAINING_ROWS = 30_000

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "letter": string.ascii_letters.encode() + bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "space": WHITESPACE,
    "prose_mark": _PROSE_PUNCTUATION.encode(),
    "exclamation": b"!?",
    "symbol": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ).encode(),
}


def _byte_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    counts = np.reshape(counts, (len(texts), 256))
    sizes = counts.sum(axis=1)
    divisor = np.maximum(sizes, 1)
    probabilities = counts / divisor[:, None]
    entropy = -(probabilities * np.log2(np.where(counts, probabilities, 1))).sum(axis=1)
    return {"n_bytes": sizes, "byte_entropy": entropy.round(9)} | {
        f"{name}_share": counts[:, list(byte_values)].sum(axis=1) / divisor
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _word_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = split_words(texts, WHITESPACE_TRANSLATION)
    counts = words.counts()
    text_indices = words.owners()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    divisor = np.maximum(counts, 1)
    prev_hashes = np.where(np.diff(text_indices, prepend=-1), 0, np.roll(hashes, 1))
    _, unigram_offsets, term_counts = distinct_per_text(hashes, words.offsets)
    bigram_offsets = distinct_per_text(
        prev_hashes * GOLDEN_GAMMA + hashes, words.offsets
    )[1]
    max_term_counts = np.maximum.reduceat(
        np.append(term_counts, 0), unigram_offsets[:-1]
    )

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / divisor

    return {
        "n_words": counts,
        "word_length": mean_per_text(lengths),
        "short_word_share": mean_per_text(lengths <= 3),
        "long_word_share": mean_per_text(lengths >= 20),
        "stutter_share": mean_per_text(hashes == prev_hashes),
        "repeated_word_share": (counts - np.diff(unigram_offsets)) / divisor,
        "repeated_pair_share": (counts - np.diff(bigram_offsets)) / divisor,
        "top_word_share": np.where(counts, max_term_counts - 1, 0) / divisor,
    }


def _line_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    stats = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        if lines := [line for line in map(bytes.strip, text.splitlines()) if line]:
            n_punctuated = sum(line[-1] in b'.!?"' for line in lines)
            stats[row] = np.divide(
                [len(text), len(lines) - len(set(lines)), n_punctuated], len(lines)
            )
    names = "line_length", "repeated_line_share", "closed_line_share"
    return dict(zip(names, stats.T, strict=True))


def text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute the named classifier features for UTF-8 ``texts``; all are 0 for an empty text."""
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(encode_utf8(texts)).values()))


def _feature_arrays(texts: pa.Array) -> pa.Array:
    return pa.array(list(_feature_matrix(texts)), pa.list_(pa.float64()))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> BoostedTrees:
    """Fit boosted trees that predict binary ``labels`` (``doc_id``, ``label``) from text alone.

    Features are computed on the executors for at most ``max_training_rows`` labelled documents, so
    no text is collected to the driver. Null labels and ids are ignored, and conflicting labels are
    averaged. Duplicate rows count once, and other columns are not read. If there are no labelled
    documents, every text scores 0.5.
    """
    features = chunked_text_udf(_feature_arrays, "array<double>")("text").alias(
        "statistics"
    )
    examples = sample_labelled_texts(documents, labels, max_training_rows)
    examples = examples.select("doc_id", "label", features).distinct()
    sample = sample_by_hash(examples, "doc_id", max_training_rows).toArrow()
    values = pc.list_flatten(sample["statistics"]).to_numpy()
    feature_matrix = values.reshape(len(sample), len(text_statistics([])))
    return fit_boosted_trees(feature_matrix, sample["label"].to_numpy())


def quality_score(model: BoostedTrees, text_col: str = "text") -> Column:
    """Return the probability that the full text is high quality; null is scored as empty text."""
    score_udf = chunked_text_udf(
        lambda texts: pa.array(model.probabilities(_feature_matrix(texts))), "double"
    )
    return score_udf(whole_text(text_col))

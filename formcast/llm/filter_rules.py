"""Five common web corpus quality filters, expressed as conditions on exact per-document metrics."""

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.columns import whole_text
from formcast.llm.words import encode_utf8, chunked_text_udf
from formcast.sources.scratch import materialise, workspace

SYMBOLS = b"#$%&*|"

_UPPERCASE = string.ascii_uppercase.encode()
_COUNT_FIELDS = ("n_words", "n_distinct", "n_capitals", "n_symbols", "n_chars")
_METRICS_TYPE = pa.struct(
    [*((name, pa.int64()) for name in _COUNT_FIELDS), ("digest", pa.binary())]
)


def _measure_text(text: bytes) -> tuple:
    words = text.split()
    char_counts = (
        len(text) - len(text.translate(None, chars)) for chars in (_UPPERCASE, SYMBOLS)
    )
    return (
        len(words),
        len(set(words)),
        *char_counts,
        len(text.decode()),
        hashlib.sha256(text).digest(),
    )


def _measure_texts(texts: pa.Array) -> pa.Array:
    return pa.array(map(_measure_text, encode_utf8(texts)), _METRICS_TYPE)


def compute_text_metrics(documents: DataFrame, part: str = "source") -> DataFrame:
    """Return a materialised table with each row's ``doc_id``, ``part`` and metrics for its full text.

    ``n_words`` counts words delimited by ASCII whitespace and ``n_distinct`` the distinct ones
    (case-sensitive). ``n_capitals`` counts A-Z, ``n_symbols`` the characters in ``SYMBOLS`` and
    ``n_chars`` all code points. ``is_copy`` is true if a row with a smaller id, in any part, has the
    same SHA-256 text digest. Rows with null ids and repeats of the original row are not flagged.

    Null texts and parts are treated as empty strings. Empty input gives empty output, and no other
    columns are read. Digests are shuffled instead of texts, and the join key includes ``doc_id``, so
    heavily duplicated texts do not cause skew.
    """
    fields = ", ".join([*(f"{name}: long" for name in _COUNT_FIELDS), "digest: binary"])
    metrics = chunked_text_udf(_measure_texts, f"struct<{fields}>")(whole_text())
    rows = documents.select(F.col("doc_id").cast("long"), whole_text(part), metrics)
    with workspace(documents.sparkSession) as materializer:
        rows = materializer(
            rows.toDF("doc_id", "part", "measures").select(
                "doc_id", "part", "measures.*"
            )
        )
        originals = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        flagged = rows.join(
            originals.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left"
        )
        is_copy = F.expr("doc_id IS NOT NULL AND first IS NULL AS is_copy")
        return materialise(flagged.select("doc_id", "part", *_COUNT_FIELDS, is_copy))


def standard_filters(
    min_words: int = 50, min_distinct_percent: int = 65, max_uppercase_percent: int = 5
) -> dict[str, Column]:
    """Return each filter's failure condition over the output of :func:`compute_text_metrics`."""
    return {
        "short": F.col("n_words") < min_words,
        "repetitive": 100 * F.col("n_distinct")
        < min_distinct_percent * F.col("n_words"),
        "shouting": 100 * F.col("n_capitals")
        > max_uppercase_percent * F.col("n_chars"),
        "symbols": F.col("n_symbols") > 0,
        "copy": F.col("is_copy"),
    }

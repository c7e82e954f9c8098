"""Exact token statistics for a corpus, computed from a histogram of document token counts.

The corpus is tokenised once. The histogram has at most about sqrt(2 * tokens) rows, and its suffix
sums give totals, quantiles and truncation statistics for any context limit without another scan.
"""

import base64
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.columns import whole_text
from formcast.sources.scratch import materialise

# Pre-tokenisation regex that byte-level BPE rank files expect to be applied before merging.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# tiktoken's regex splitter overflows its stack on a run of a million similar characters.
_LONGEST_DIRECT_TEXT = 500_000

_BAND_LENGTHS = 4096

TokenCounter = Callable[[str], int]


def _load_tiktoken_counter(vocabulary: bytes) -> TokenCounter:
    import regex
    import tiktoken

    entries = map(bytes.split, vocabulary.strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    def build_encoder(pattern: str) -> Callable[[str], list[int]]:
        options = {"pat_str": pattern, "mergeable_ranks": ranks, "special_tokens": {}}
        return tiktoken.Encoding("ranks", **options).encode_ordinary

    encode = build_encoder(RANK_FILE_PATTERN)

    def count_tokens(text: str) -> int:
        if len(text) <= _LONGEST_DIRECT_TEXT:
            return len(encode(text))
        encode_unsplit = build_encoder("(?s).+")
        piece_counts = Counter(
            match[0] for match in regex.finditer(RANK_FILE_PATTERN, text)
        )
        return sum(
            count * len(encode_unsplit(piece)) for piece, count in piece_counts.items()
        )

    return count_tokens


def _load_tokenizers_counter(vocabulary: bytes) -> TokenCounter:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(vocabulary: bytes) -> TokenCounter:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


# Each loader imports its library lazily, so only the one in use needs to be installed.
_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_tokenizers_counter,
    ".model": _load_sentencepiece_counter,
}


def with_token_count(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, or 0 for null or empty text.

    ``tokenizer_file`` is a ``.tiktoken`` rank file, a tokenizers ``.json`` or a sentencepiece
    ``.model``. It is read on the driver and broadcast, so executors do not need access to it. No
    special tokens are added, and any that appear in the input are encoded as ordinary text. Rows
    are counted independently, and empty input gives empty output. An existing ``n_tokens`` column
    is overwritten; other columns are unchanged.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"A tokenizer file must end in one of {', '.join(_LOADERS)}: {path}"
        )
    load_counter = _LOADERS[path.suffix]
    vocabulary = documents.sparkSession.sparkContext.broadcast(path.read_bytes())

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = load_counter(vocabulary.value)
        for texts in batches:
            yield pa.array([count_tokens(text.as_py()) for text in texts], pa.int64())

    return documents.withColumn(
        "n_tokens", F.arrow_udf(count_batch_tokens, "long")(whole_text())
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add cumulative document and token counts at or above each length, plus corpus totals.

    Lengths are bucketed into bands, so the unpartitioned window only sorts one row per band.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    banded = counts.withColumn("band", F.expr(f"n_tokens div {_BAND_LENGTHS}"))
    bands = banded.groupBy("band").agg(
        F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens")
    )
    running_window = Window.orderBy(F.desc("band"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands = bands.select(
        "band",
        (F.sum("docs").over(running_window) - F.col("docs")).alias("docs_above"),
        (F.sum("tokens").over(running_window) - F.col("tokens")).alias("tokens_above"),
        F.sum("docs").over(full_window).alias("total_docs"),
        F.sum("tokens").over(full_window).alias("total_tokens"),
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    return banded.join(bands, "band").select(
        "n_tokens",
        "n_docs",
        (F.col("docs_above") + F.sum("n_docs").over(band_window)).alias(
            "docs_at_least"
        ),
        (F.col("tokens_above") + F.sum(tokens).over(band_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )


def _truncated_token_count(limit: Column) -> Column:
    """Count the tokens lost by truncating documents of at least this row's length to ``limit``.

    Only valid when ``limit <= n_tokens``.
    """
    return F.col("tokens_at_least") - limit * F.col("docs_at_least")


def length_histogram(documents: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, treating null as 0. Counts are materialised once.

    ``n_docs`` is the number of documents of this length, including duplicates. ``docs_at_least``
    and ``tokens_at_least`` cover documents of at least this length; ``total_docs`` and
    ``total_tokens`` cover the whole corpus. ``quantile`` is the fraction of documents of at most
    this length, and ``truncated_tokens`` is the number of tokens remaining if every document is
    truncated to it.
    """
    length = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    suffix_sums = _with_suffix_sums(
        materialise(documents.groupBy(length).agg(F.count("*").alias("n_docs")))
    )
    derived_columns = {
        "quantile": F.expr("(total_docs - docs_at_least + n_docs) / total_docs"),
        "truncated_tokens": F.col("total_tokens")
        - _truncated_token_count(F.col("n_tokens")),
    }
    return suffix_sums.withColumns(derived_columns)


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each ``share`` (0 to 1) of the documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"Shares must be from 0 to 1: {list(probabilities)}")
    requested_quantiles = F.explode(
        F.lit([float(p) for p in probabilities]).cast("array<double>")
    )
    candidates = histogram.withColumn("share", requested_quantiles).filter(
        "quantile >= share"
    )
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``cut_docs``, ``cut_tokens`` and ``kept_tokens`` for each ``context_limit``."""
    if not all(limit >= 0 for limit in limits):
        raise ValueError(f"Context limits must not be negative: {list(limits)}")
    limit = F.col("context_limit")

    def first_above_limit(value: Column) -> Column:
        over_limit_length = F.when(F.col("n_tokens") > limit, F.col("n_tokens"))
        return F.coalesce(
            F.min_by(F.when(over_limit_length.isNotNull(), value), over_limit_length),
            F.lit(0),
        )

    requested_limits = F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
    cut_tokens = first_above_limit(_truncated_token_count(limit))
    return (
        histogram.withColumn("context_limit", requested_limits)
        .groupBy("context_limit")
        .agg(
            first_above_limit(F.col("docs_at_least")).alias("cut_docs"),
            cut_tokens.alias("cut_tokens"),
            (F.max("total_tokens") - cut_tokens).alias("kept_tokens"),
        )
    )

"""Predefined corpus queries. Each takes a SparkSession and the directory of the input tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from formcast.llm.columns import whole_text
from formcast.llm.decontamination import with_contamination
from formcast.llm.divergence import audit_sources
from formcast.llm.exact_copies import sha256_without_whitespace, with_exact_duplicates
from formcast.llm.filter_audit import audit_filters
from formcast.llm.filter_rules import standard_filters, compute_text_metrics
from formcast.llm.identifiers import KNOWN_FORMATS
from formcast.llm.mixing import TemperatureTarget, with_mixture, word_count
from formcast.llm.near_copies import near_duplicate_components
from formcast.llm.personal_data import find_personal_data
from formcast.llm.quality import fit_quality_model, quality_score
from formcast.llm.samples import in_fold
from formcast.llm.sharding import with_shard, write_shards
from formcast.llm.token_archive import write_token_archive
from formcast.llm.token_counts import length_histogram, with_token_count
from formcast.llm.topics import with_topic
from formcast.llm.toxicity import fit_toxicity_model
from formcast.llm.urls import fit_url_model, with_url_verdicts
from formcast.sources.scratch import materialise, new_scratch_path
from formcast.sources.tables import repartition_across_cores, table_path

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
SHARDS = range(64)
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
ARCHIVE_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Sample half of all tokens, downweighting large sources, languages and topics.
MIXTURE_FRACTION = 0.5
MIXTURE_TARGETS = {
    "topic": TemperatureTarget(0.9),
    "lang": TemperatureTarget(0.7),
    "source": TemperatureTarget(0.3),
}


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_labels(spark: SparkSession, tables_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the ``labels`` table."""
    return read_corpus_table(spark, tables_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_across_cores(read_corpus_table(spark, tables_dir, "documents"))


def _tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _build_predictions(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def with_topic_and_tokens(documents: DataFrame) -> DataFrame:
    """Return ``documents`` with ``topic`` and numeric ``n_tokens`` columns, dropping ``text``.

    Missing topics are inferred, and a missing or non-numeric ``n_tokens`` becomes the word count.
    """
    column_types = {field.name: field.dataType for field in documents.schema}
    if not isinstance(column_types.get("n_tokens"), NumericType):
        documents = documents.withColumn("n_tokens", word_count())
    return (
        documents.drop("text")
        if "topic" in column_types
        else with_topic(documents, keep_text=False)
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a balanced mixture."""
    documents = with_topic_and_tokens(read_corpus_table(spark, tables_dir, "documents"))
    metadata = documents.select("doc_id", *MIXTURE_TARGETS, "n_tokens")
    return with_mixture(
        materialise(metadata), MIXTURE_TARGETS, fraction=MIXTURE_FRACTION
    )


def url_verdicts(
    spark: SparkSession,
    tables_dir: str,
    labelled_urls: DataFrame,
    rules: Mapping[str, str],
) -> DataFrame:
    """Allow or block each page using ``rules`` or a model trained on ``labelled_urls``."""
    pages = read_corpus_table(spark, tables_dir, "pages")
    classified = with_url_verdicts(pages, fit_url_model(labelled_urls), rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    benchmark = read_corpus_table(spark, tables_dir, "benchmark")
    return with_contamination(_read_documents(spark, tables_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_length_histogram(
    spark: SparkSession, tables_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Build a histogram of token counts, with totals, quantiles and retention per context limit.

    The ``tokenizer`` file defaults to ``TOKENIZER_FILE`` in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer = tokenizer or _tokenizer_path(TOKENIZER_FILE)
    return length_histogram(
        with_token_count(_read_documents(spark, tables_dir), tokenizer)
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = _read_documents(spark, tables_dir)
    held_out = in_fold(4, 2)
    model = fit_toxicity_model(
        documents, read_labels(spark, tables_dir, "toxic").filter(~held_out)
    )
    return _build_predictions(documents, held_out, model.score(), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    documents = _read_documents(spark, tables_dir)
    held_out = in_fold(3, 1)
    model = fit_quality_model(
        documents, read_labels(spark, tables_dir, "quality").filter(~held_out)
    )
    return _build_predictions(
        documents, held_out, quality_score(model), QUALITY_THRESHOLD
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest for the known formats."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_personal_data(_read_documents(spark, tables_dir)).documents.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_FORMATS
        ),
        F.sha2(format_spans(filter_spans(*KNOWN_FORMATS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    digest = sha256_without_whitespace(whole_text()).alias("text_sha256")
    grouped = with_exact_duplicates(
        _read_documents(spark, tables_dir).withColumn("text_sha256", digest)
    )
    return grouped.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each document's connected component at Jaccard similarity >= 0.75 on 5-word shingles."""
    return near_duplicate_components(read_corpus_table(spark, tables_dir, "documents"))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as 64 shards in shared scratch storage and read back the assignments."""
    sharded = with_shard(read_corpus_table(spark, tables_dir, "documents"), SHARDS)
    n_bytes = F.octet_length(whole_text()).cast("long").alias("n_bytes")
    written = write_shards(sharded, new_scratch_path(spark, "shards"))
    return written.select("doc_id", "slot", "shard", n_bytes)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and top ten distinctive terms."""
    return audit_sources(_read_documents(spark, tables_dir))


def archived_token_ids(
    spark: SparkSession, tables_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Write a token archive to shared scratch storage and summarise each stored document.

    The ``tokenizer`` file defaults to ``ARCHIVE_TOKENIZER_FILE`` in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or _tokenizer_path(ARCHIVE_TOKENIZER_FILE)
    documents = read_corpus_table(spark, tables_dir, "documents")
    archive_dir = new_scratch_path(spark, "tokens")
    stored = write_token_archive(
        documents, archive_dir, tokenizer, END_OF_DOCUMENT
    ).read()
    return stored.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit what the five standard filters (A to E) remove per source under every ordering."""
    label_flags = (
        read_corpus_table(spark, tables_dir, "labels")
        .groupBy("doc_id")
        .agg(F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic"))
    )
    audit = audit_filters(
        compute_text_metrics(_read_documents(spark, tables_dir)).join(
            label_flags, "doc_id", "left"
        ),
        dict(zip("ABCDE", standard_filters().values(), strict=True)),
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
        part="part",
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", ""))

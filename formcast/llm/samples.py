"""Size-limited samples of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.columns import whole_text


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the ``doc_id`` string's CRC-32 modulo ``n_folds`` is ``fold``; null for null ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key``, independent of input order.

    The rows are counted first to derive a hash threshold. Prefiltering on it means that only about
    twice the requested number of rows reach the final top-k task.
    """
    key_hash = F.xxhash64(key)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    candidates = (
        df if fraction >= 1 else df.filter(key_hash < int((2 * fraction - 1) * 2**63))
    )
    return candidates.orderBy(key_hash, key).limit(max_rows)


def mean_label_per_document(labels: DataFrame) -> DataFrame:
    """Average ``label`` per ``doc_id``, ignoring nulls and labels outside [0, 1]."""
    label = F.col("label").cast("double")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.between(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.avg(label).alias("label"))


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a sample of at most ``max_rows`` labelled ids.

    Only ids and labels are shuffled. The sample is broadcast to avoid shuffling the text.
    """
    matched_labels = mean_label_per_document(labels).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = sample_by_hash(matched_labels, "doc_id", max_rows)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.withColumn("text", whole_text())

"""Coarse topics for corpora that come without any, learned by clustering all their documents.

A document's distinct words are hashed into a few buckets. Its *profile* is the share of its words
in each bucket, less that bucket's share in the whole language; without that, the clusters would be
the languages. MLlib's k-means then groups the profiles by their angle. No Python worker is needed.
"""

import math
import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.columns import left_join_lookup, unique_column_name, whole_text
from formcast.llm.convergence import ConvergenceWarning
from formcast.sources.scratch import materialise

# Shorter words are mostly those that every topic has.
_WORD = r"\p{L}{4,}"

# Profiles are short integers, in which this many units are all words of a document.
_SHARE_UNITS = 30_000

_PROFILES_PER_TASK = 50_000
_SEED = 7

# A centre has settled once the cosine of its last move is this close to 1.
_TOLERANCE = 1e-3


def _with_hashed_word_counts(
    documents: DataFrame, counts: str, width: int
) -> DataFrame:
    words = unique_column_name(documents, "words")
    found = F.regexp_extract_all(F.lower(whole_text()), F.lit(_WORD), 0)
    hashing = HashingTF(numFeatures=width, inputCol=words, outputCol=counts)
    return hashing.transform(documents.withColumn(words, F.array_distinct(found))).drop(
        words
    )


def _language_shares(rows: DataFrame, counts: str, language: str) -> DataFrame:
    """Each ``language``, and the share of its words in every bucket."""
    # MLlib sums by running means, whose last digits depend on the order of the rows.
    sums = rows.select(language, counts).toDF("language", "counts").groupBy("language")
    sums = sums.agg(vector_to_array(Summarizer.sum(F.col("counts"))).alias("sums"))
    total = "greatest(aggregate(sums, 0D, (total, n) -> total + round(n)), 1)"
    return sums.selectExpr(
        "language", f"transform(sums, own -> round(own) / {total}) AS shares"
    )


def _with_profile(
    rows: DataFrame, counts: str, language: str, profile: str
) -> DataFrame:
    """Replace ``counts`` by ``profile``, whose last entry of 1 always gives it a direction."""
    shares = unique_column_name(rows, "shares")
    usual = unique_column_name(rows, "usual")
    of_language = materialise(_language_shares(rows, counts, language)).toDF(
        "language", usual
    )
    rows = left_join_lookup(rows, of_language, language=F.col(language))
    rows = Normalizer(p=1.0, inputCol=counts, outputCol=shares).transform(rows)
    excess = F.zip_with(
        vector_to_array(F.col(shares)), usual, lambda a, b: (a - b) * _SHARE_UNITS
    )
    entries = F.array_append(excess, 1.0).cast("array<short>")
    return rows.withColumn(profile, entries).drop(counts, shares, usual)


def _fit_kmeans(
    profiles: DataFrame, n_rows: int, n_topics: int, max_steps: int
) -> KMeansModel:
    """Fit on the distinct ``profiles``, in a layout that depends on nothing but the rows."""
    (profile,) = profiles.columns
    dealt = profiles.distinct().repartition(
        math.ceil(n_rows / _PROFILES_PER_TASK), profile
    )
    vectors = dealt.sortWithinPartitions(profile).checkpoint()
    clustering = KMeans(
        featuresCol=profile,
        k=n_topics,
        distanceMeasure="cosine",
        maxIter=max_steps,
        tol=_TOLERANCE,
        seed=_SEED,
    )
    model = clustering.fit(vectors.withColumn(profile, array_to_vector(F.col(profile))))
    if model.summary.numIter == max_steps:
        warnings.warn(
            f"The topics took all of their {max_steps} steps",
            ConvergenceWarning,
            stacklevel=3,
        )
    return model


def with_topic(
    documents: DataFrame,
    n_topics: int = 8,
    language: str = "lang",
    width: int = 128,
    max_steps: int = 100,
    keep_text: bool = True,
) -> DataFrame:
    """Add a ``topic``: the number, below ``n_topics``, of the cluster that each text falls into.

    Words are runs of four or more letters, in any case, hashed into ``width`` buckets. Texts of one
    ``language`` and topic have words in common. Across languages, a topic means the same only as
    far as they share words. The same rows give the same topics on any cluster.

    Every text is read whole and once. The rows are then written to the shared folder, with their
    ``text`` only if ``keep_text``; texts are not shuffled while the languages are few.

    A null text is empty, a null language is a language, and the wordless texts of a language share
    a topic. Copies count once in the clustering, so that they cannot claim a centre by their
    number. A tie goes to the lower topic. No rows give none, and only ``topic`` is replaced.
    """
    if n_topics < 2 or min(width, max_steps) < 1:
        raise ValueError("Clustering needs two topics, a bucket and a step")
    counts, profile, cluster = (
        unique_column_name(documents, s) for s in ("counts", "profile", "cluster")
    )
    rows = _with_hashed_word_counts(documents, counts, width)
    rows = materialise(rows if keep_text else rows.drop("text"))
    if (n_rows := rows.count()) == 0:
        return rows.drop(counts).withColumn("topic", F.lit(0))
    rows = _with_profile(rows, counts, language, profile)
    model = _fit_kmeans(
        rows.select(profile), n_rows, n_topics, max_steps
    ).setPredictionCol(cluster)
    rows = model.transform(rows.withColumn(profile, array_to_vector(F.col(profile))))
    return rows.withColumn("topic", F.col(cluster)).drop(profile, cluster)

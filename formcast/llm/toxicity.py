"""A toxicity classifier trained by weak supervision (Ratner et al., "Data Programming", 2016).

1. Labelling functions (lexicons and regex patterns) vote on every document. Any labelled documents
   are used to induce more lexicons, covering languages that the supplied functions do not.
2. Vote combinations are counted across the corpus. From these counts, a generative label model
   estimates the accuracy of each labelling function and the dependencies between them.
3. Its posteriors provide soft labels for a sample of the corpus. A logistic regression is trained
   on these using the votes and term features, including terms that no labelling function covers.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.columns import whole_text
from formcast.llm.label_model import LabelModel, fit_on_vote_counts, vote_matrix
from formcast.llm.logistic import LinearModel, fit_logistic
from formcast.llm.samples import (
    sample_by_hash,
    mean_label_per_document,
    sample_labelled_texts,
)
from formcast.llm.shingles import shingle_sets
from formcast.llm.voters import (
    STEM_LENGTHS,
    Lexicon,
    LabellingFunctions,
    dictionary_encode_words,
)
from formcast.llm.words import chunks, chunked_text_udf
from formcast.sources.scratch import Materializer, workspace

MAX_TRAINING_ROWS = 20_000

# A term is selected if it occurs mostly in toxic documents and its log-likelihood ratio against
# the base rate is at least _MIN_SUPPORT.
_MIN_SUPPORT = 10
_MIN_PRECISION = 0.6
_HIGH_PRECISION = 0.9

# Each induced term list gives three lexicons with increasingly strict (least_hits, least_share).
_LEXICON_THRESHOLDS = {"any": (1, 0.0), "some": (2, 0.0015), "many": (2, 0.004)}

_PENALTY = 0.1

_DUPLICATE_GROUP_COLUMNS = ["family", "relatives"]


def _extract_features(
    voters: LabellingFunctions, vocabulary: list[str], text_col: str = "text"
) -> Column:
    features_udf = chunked_text_udf(
        partial(voters.signs, vocabulary=vocabulary), "array<int>"
    )
    return features_udf(whole_text(text_col))


class ToxicityModel(NamedTuple):
    """A ``classifier`` over ``voters`` and ``vocabulary``, with the label model used to train it."""

    voters: LabellingFunctions
    label_model: LabelModel
    vocabulary: list[str]
    classifier: LinearModel

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text in ``text_col`` is toxic.

        Term features are binary, so long texts do not dilute them. Null or empty text scores the
        same as any other text with no active features.
        """
        return self.classifier.probability(
            _extract_features(self.voters, self.vocabulary, text_col), F.lit(1.0)
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's document count and label sum per word and near-duplicate group."""
    for chunk in (
        batch[chunk_slice] for batch in batches for chunk_slice in chunks(batch["text"])
    ):
        words = dictionary_encode_words(pc.utf8_lower(chunk["text"]))
        text_indices, word_ids = words.found(np.arange(len(words.names)))
        occurrences = pa.table(
            chunk.select([*_DUPLICATE_GROUP_COLUMNS, "label"]).take(text_indices)
        ).append_column("n", [word_ids])
        grouped = occurrences.group_by(
            [*_DUPLICATE_GROUP_COLUMNS, "n"], use_threads=False
        )
        sums = grouped.aggregate([("label", "count"), ("label", "sum")])
        word = words.names.cast(pa.string()).take(sums["n"])
        columns = [
            *sums.select(_DUPLICATE_GROUP_COLUMNS).columns,
            word,
            sums["label_count"],
            sums["label_sum"],
        ]
        yield from pa.table(
            columns, [*_DUPLICATE_GROUP_COLUMNS, "word", "n", "toxic"]
        ).to_batches()


def _find_toxic_terms(examples: DataFrame) -> dict[str, float]:
    """Return every term that predicts toxicity in ``examples``, mapped to its precision.

    Near-duplicates are not independent evidence for the words they share. A word found in most
    texts of a near-duplicate group therefore counts once for the group, with those texts' mean
    label. Any other word counts once per text.
    """
    base_rate = examples.agg(
        F.expr("(coalesce(sum(label), 0) + 0.5) / (count(*) + 1)")
    ).first()[0]
    schema = "family long, relatives long, word string, n long, toxic double"
    sum_exprs = F.sum("n").alias("n"), F.round(F.sum("toxic"), 6).alias("toxic")
    counts = examples.mapInArrow(_count_words, schema).repartition("word")
    counts = counts.groupBy("word", *_DUPLICATE_GROUP_COLUMNS).agg(*sum_exprs)
    duplication_factor = F.expr("if(relatives > 1 AND 2 * n > relatives, n, 1)")
    counts = counts.withColumns(
        {name: F.col(name) / duplication_factor for name in ("n", "toxic")}
    )
    stems = (
        F.expr(f"if(length(word) < {n}, NULL, left(word, {n}) || '*')")
        for n in STEM_LENGTHS
    )
    terms = (
        counts.groupBy("word")
        .agg(*sum_exprs)
        .withColumn("term", F.explode(F.array("word", *stems)))
    )
    term_stats = (
        terms.dropna()
        .groupBy("term")
        .agg(*sum_exprs)
        .withColumn("precision", F.expr("toxic / n"))
    )
    log_likelihood_ratio = F.expr(
        f"toxic * ln(precision / {base_rate}) + nvl((n - toxic) * ln((1 - precision) / {1 - base_rate}), 0)"
    )
    candidates = term_stats.filter(
        (F.col("precision") >= _MIN_PRECISION) & (log_likelihood_ratio >= _MIN_SUPPORT)
    )
    ranked_terms = candidates.filter(F.col("precision") > base_rate).orderBy(
        log_likelihood_ratio.desc(), "term"
    )
    return dict(ranked_terms.select("term", "precision").collect())


def _induce_lexicons(examples: DataFrame) -> dict[str, Lexicon]:
    """Build lexicons of toxic words, high-precision toxic words and toxic stems."""
    precision_by_term = _find_toxic_terms(examples)
    words = [term for term in precision_by_term if not term.endswith("*")]
    terms_by_kind = {
        "words": words,
        "sure_words": [
            word for word in words if precision_by_term[word] >= _HIGH_PRECISION
        ],
        "stems": [term for term in precision_by_term if term.endswith("*")],
    }
    return {
        f"{level}_induced_{kind}": Lexicon(terms, *thresholds)
        for kind, terms in terms_by_kind.items()
        for level, thresholds in _LEXICON_THRESHOLDS.items()
        if terms
    }


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, width=5)
    minhashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
    return pa.array(np.where(np.diff(offsets), minhashes, 0))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, materialise: Materializer
) -> DataFrame:
    """Sample distinct labelled texts and group near-duplicates by MinHash.

    ``family`` is the group ID and ``relatives`` its size. Texts with no near-duplicate get ID 0.
    """
    sample = sample_labelled_texts(documents, labels, max_rows)
    hashed = sample.withColumn(
        "sketch", chunked_text_udf(_compute_minhashes, "long")("text")
    )
    texts = materialise(
        hashed.groupBy("sketch", "text").agg(F.avg("label").alias("label"))
    )
    duplicate_groups = (
        texts.groupBy("sketch")
        .count()
        .filter("count > 1")
        .toDF(*_DUPLICATE_GROUP_COLUMNS)
    )
    joined = texts.join(
        materialise(duplicate_groups), F.expr("sketch = family"), "left"
    )
    return joined.fillna({"family": 0, "relatives": 1}).drop("sketch")


def _posterior(model: LabelModel) -> Column:
    def compute_posteriors(votes: pa.Array) -> pa.Array:
        return pa.array(model.posteriors(vote_matrix(votes, len(model.parents))))

    return F.arrow_udf(compute_posteriors, "double")("votes")


def _build_training_rows(examples: DataFrame, n_voters: int) -> DataFrame:
    """Build weighted training rows, using each example once with its votes and once without.

    The votes predict the posteriors so well that the term features would otherwise get no weight.
    """
    feature_sets = F.array("signs", F.filter("signs", lambda index: index >= n_voters))
    grouped = examples.withColumn("features", F.explode(feature_sets)).groupBy(
        "features"
    )
    return grouped.agg(
        F.lit(1.0).alias("value"),
        F.avg("label").alias("label"),
        F.count("*").alias("weight"),
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: LabellingFunctions | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train on ``documents``, with optional 0/1 ``labels`` (``doc_id``, ``label``) for a subset.

    Lexicon induction and classifier training each use at most ``max_training_rows`` labelled
    documents; the label model uses the whole corpus. There is no limit on the number of labelling
    functions, and every predictive term found in the samples is used.

    Null labels and IDs are ignored. If no labelling function fires and no label is 1, every text
    scores near 0; with no documents, every text scores 0.5. The samples merge exact duplicate texts
    using their mean label, and every distinct text is used for training. Other columns are not read.
    """
    voters = voters or LabellingFunctions()
    if labels is None:
        labels = documents.select("doc_id", F.lit(None).alias("label")).limit(0)
    with workspace(documents.sparkSession) as materialise:
        induced_lexicons = _induce_lexicons(
            _sample_training_examples(documents, labels, max_training_rows, materialise)
        )
        voters = voters._replace(lexicons={**voters.lexicons, **induced_lexicons})
        n_voters = len(voters.names())
        if n_voters == 0:
            raise ValueError("No voter is given, and none could be induced")

        votes = documents.select("doc_id", _extract_features(voters, []).alias("votes"))
        votes = materialise(
            votes.join(mean_label_per_document(labels), "doc_id", "left")
        )
        grouped_votes = votes.groupBy("votes", F.round("label").alias("label"))
        label_model = fit_on_vote_counts(
            materialise(grouped_votes.agg(F.count("*").alias("n"))), n_voters
        )

        sample = sample_by_hash(
            votes.dropna(subset="doc_id"), "doc_id", max_training_rows
        )
        soft_labels = materialise(
            sample.withColumn("label", F.coalesce("label", _posterior(label_model)))
        )
        examples = _sample_training_examples(
            documents, soft_labels, max_training_rows, materialise
        )
        vocabulary = list(_find_toxic_terms(examples))
        features = examples.select(
            _extract_features(voters, vocabulary).alias("signs"), "label"
        )
        training_rows = materialise(_build_training_rows(features, n_voters))
        classifier = fit_logistic(training_rows, n_voters + len(vocabulary), _PENALTY)
    return ToxicityModel(voters, label_model, vocabulary, classifier)

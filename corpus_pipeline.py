"""Build training shards from raw documents: filter, deduplicate, decontaminate, sample and shard.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory,
which contains ``labels`` and ``benchmark``. Every stage except the last returns a subset of its
input rows unchanged, including any extra columns. Text is never truncated, and null text is treated
as empty. The second stage removes duplicate rows. Empty input produces empty output.

``python corpus_pipeline.py TABLES OUTPUT`` runs all stages and writes one directory per shard.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.columns import filter_by_annotation
from formcast.llm.decontamination import with_contamination
from formcast.llm.mixing import with_mixture
from formcast.llm.near_copies import drop_near_duplicates
from formcast.llm.quality import fit_quality_model, quality_score
from formcast.llm.queries import (
    QUALITY_THRESHOLD,
    MIXTURE_FRACTION,
    MIXTURE_TARGETS,
    SHARDS,
    read_corpus_table,
    read_labels,
    with_topic_and_tokens,
)
from formcast.llm.sharding import repartition_by_shard, with_shard, write_shards
from formcast.session import start_session
from formcast.sources.scratch import materialise, workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the labels; keep all if none exist."""
    model = fit_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    return docs.filter(quality_score(model) >= QUALITY_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster; texts with no words never match."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    annotate_contamination = partial(with_contamination, benchmark=benchmark)
    return filter_by_annotation(docs, annotate_contamination, ~F.col("contaminated"))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the target source, language and topic proportions.

    A missing ``topic`` defaults to a learned topic, and a missing ``n_tokens`` to the word count.
    """

    def annotate_mixture(df: DataFrame) -> DataFrame:
        return with_mixture(
            with_topic_and_tokens(df), MIXTURE_TARGETS, fraction=MIXTURE_FRACTION
        )

    return filter_by_annotation(docs, annotate_mixture, F.col("sampled"))


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``slot`` and a ``shard``, then repartition by shard."""
    return repartition_by_shard(with_shard(docs, SHARDS))


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("mixing", draw_mixture),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on ``documents``, writing each result to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as materializer:
        for _, stage in upstream_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(start_session(), options.tables), options.output)

"""Deduplicate flat match rows, aggregate them by player, and build the player-by-round panel."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators.cleaning import replace_nans_with_null
from formcast.operators.latest import get_latest_records
from formcast.operators.timeline import Timeline
from formcast.schemas import SEASON_ROUNDS
from formcast.session import compute_num_partitions

MATCH_KEY = ("element", "pos")
MATCH_RECENCY = ("retrieval_date",)
MATCH_TIMELINE = Timeline(*MATCH_KEY)

# A full match row takes about 1 KB of memory during deduplication, many times its size on disk.
_WHOLE_ROWS_PER_TASK = 100_000


def get_latest_matches(
    downloads: DataFrame, names: Iterable[str] | None = None
) -> DataFrame:
    """Return the latest record per player and match, optionally pruned to the named fields."""
    if names is not None:
        downloads = downloads.select(*MATCH_KEY, *MATCH_RECENCY, *dict.fromkeys(names))
    elif (num_rows := downloads.count()) > _WHOLE_ROWS_PER_TASK:
        num_partitions = compute_num_partitions(
            downloads.sparkSession, num_rows, _WHOLE_ROWS_PER_TASK
        )
        downloads = downloads.repartition(num_partitions, *MATCH_KEY)
    return replace_nans_with_null(
        get_latest_records(downloads, MATCH_KEY, MATCH_RECENCY)
    )


def download_counts(downloads: DataFrame) -> DataFrame:
    """Count the distinct ``downloads`` and total rows (``copies``) per player and match."""
    return downloads.groupBy(*MATCH_KEY).agg(
        F.count_distinct("retrieval_date").alias("downloads"),
        F.count("*").alias("copies"),
    )


def player_totals(matches: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Count ``matches`` and sum each metric per player; a sum is null if all its values are."""
    sums = [F.sum(name).alias(name) for name in metrics]
    return matches.groupBy("element").agg(F.count("*").alias("matches"), *sums)


def pivot_by_round(
    matches: DataFrame, metric: str, rounds: Iterable[int] = SEASON_ROUNDS
) -> DataFrame:
    """Pivot to one row per player, summing ``metric`` into a ``round_<n>`` column per round."""
    rounds = list(rounds)
    # A numeric pivot keeps Spark's two-phase aggregation, which is linear in the number of rows.
    pivoted_df = matches.groupBy("element").pivot("round", rounds).sum(metric)
    return pivoted_df.toDF("element", *[f"round_{number}" for number in rounds])


def unpivot_metrics(matches: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot round totals to long format: one non-null ``value`` per player, round and ``metric``."""
    sums = [F.sum(name).cast("double").alias(name) for name in metrics]
    wide_df = matches.dropna(subset="round").groupBy("element", "round").agg(*sums)
    long_df = wide_df.unpivot(["element", "round"], list(metrics), "metric", "value")
    return long_df.dropna(subset="value")


def pivot_complete_rows(
    long_df: DataFrame, metrics: Sequence[str], start: int, end: int
) -> DataFrame:
    """Pivot rounds ``start`` through ``end`` to one column per metric, dropping incomplete rows."""
    metric_cols = [
        F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name)
        for name in metrics
    ]
    in_range_df = long_df.filter(F.col("round").between(start, end))
    return in_range_df.groupBy("element", "round").agg(*metric_cols).dropna()

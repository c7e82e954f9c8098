"""Scatter plot data: a name and two selected metrics for each player."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions.arrays import array_sum
from formcast.functions.scalars import full_name, nan_to_null
from formcast.operators.catalogue import latest_catalogue
from formcast.operators.documents import LOG_RECENCY
from formcast.operators.latest import get_latest_records
from formcast.operators.ranking import top
from formcast.schemas import MATCH_ENTRY, MATCH_METRICS, PLAYER_METRICS, SEASON_ROUNDS

_NAMES = ["first_name", "second_name"]

# From zero minutes to 38 full matches, in 30-minute steps.
MINUTES_THRESHOLDS = range(0, 3421, 30)


def _validate_metrics(requested: Sequence[str], supported: Sequence[str]) -> None:
    if unknown := [name for name in requested if name not in supported]:
        raise ValueError(f"Unknown metrics {unknown}; choose from {sorted(supported)}")


def _points(players: DataFrame, x: str, y: str, counted: DataFrame) -> DataFrame:
    return players.select(
        "id",
        full_name().alias("name"),
        nan_to_null(F.col(x).cast("double")).alias("x"),
        nan_to_null(F.col(y).cast("double")).alias("y"),
        counted.agg(F.count("*")).scalar().alias("selected"),
    )


def catalogue_points(
    snapshots: DataFrame,
    x: str = "total_points",
    y: str = "now_cost",
    min_minutes: float = 900,
) -> DataFrame:
    """Return two metrics from the latest catalogue for players with more than ``min_minutes``."""
    _validate_metrics([x, y], PLAYER_METRICS)
    catalogue = latest_catalogue(snapshots, [*_NAMES, "minutes", x, y])
    eligible_players = catalogue.filter(F.col("minutes") > min_minutes)
    return _points(eligible_players, x, y, counted=eligible_players)


def range_totals(
    log: DataFrame, metrics: dict[str, str], start: int, end: int
) -> DataFrame:
    """Sum match metrics per player (``id``) over rounds ``start`` to ``end``.

    ``metrics`` maps output columns to match fields. Documents are summed before deduplicating to
    the latest, so only a few totals per player are shuffled instead of the full history.
    """
    _validate_metrics(list(metrics.values()), MATCH_METRICS)

    def sum_metric(metric: str):
        is_double = MATCH_ENTRY[metric].dataType.typeName() == "double"
        values_in_range = F.zip_with(
            "history.round",
            f"history.{metric}",
            lambda round_number, value: F.when(
                round_number.between(start, end),
                nan_to_null(value) if is_double else value.cast("long"),
            ),
        )
        return array_sum(values_in_range, "double" if is_double else "long")

    sum_cols = [sum_metric(metric).alias(name) for name, metric in metrics.items()]
    document_totals = log.select(
        F.col("player_id").alias("id"), *LOG_RECENCY, *sum_cols
    )
    return get_latest_records(document_totals, ["id"], LOG_RECENCY).drop(*LOG_RECENCY)


def range_points(
    log: DataFrame,
    snapshots: DataFrame,
    x: str = "goals_scored",
    y: str = "assists",
    start: int = SEASON_ROUNDS[0],
    end: int = SEASON_ROUNDS[-1],
) -> DataFrame:
    """Return each player's totals of two match metrics over an inclusive range of rounds."""
    totals = range_totals(log, {"x": x, "y": y}, start, end)
    totals_with_names = totals.join(latest_catalogue(snapshots, _NAMES), "id", "left")
    return _points(totals_with_names, "x", "y", counted=totals)


def range_leaders(
    log: DataFrame,
    players: DataFrame,
    metric: str,
    start: int,
    end: int,
    top_n: int = 5,
) -> DataFrame:
    """Return the top players, with names, by a match metric's total over a range of rounds."""
    totals = range_totals(log, {"total": metric}, start, end).dropna(subset="total")
    leaders = top(totals, [F.desc("total"), "id"], top_n)
    # Semi-join to the few leaders first to avoid shuffling the catalogue for the outer join.
    names = players.join(leaders, "id", "left_semi").select(
        "id", full_name().alias("name")
    )
    return leaders.join(names, "id", "left").select("rank", "id", "name", "total")

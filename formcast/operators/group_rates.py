"""Per-gameweek totals and scoring rates for teams and their position groups.

Entries are pre-aggregated, so the windows process one row per group and gameweek regardless of
how many players a team has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formcast.functions.scalars import add_present, appearance_flag, shrink_to_prior
from formcast.operators.timeline import earlier
from formcast.sources.scratch import materialise

TEAM_KEYS = ("team_code",)
TEAM_POSITION_KEYS = ("team_code", "element_type")
TOTAL_COLUMNS = ("entries", "appearances", "total_points", "minutes")
RECENT_GAMEWEEKS = 3

# Prior mean points for a player with no history, and the prior's weight in appearances.
PRIOR_POINTS = 3.5
PRIOR_WEIGHT = 30


def gameweek_totals(entries: DataFrame) -> DataFrame:
    """Aggregate totals by team, position and gameweek, keeping groups with null keys."""
    return entries.groupBy(*TEAM_POSITION_KEYS, "gameweek").agg(
        F.count("*").alias("entries"),
        F.sum(appearance_flag()).alias("appearances"),
        F.sum("total_points").alias("total_points"),
        F.sum("minutes").alias("minutes"),
    )


def group_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`gameweek_totals` to ``keys`` and gameweek, dropping groups with a null key."""
    valid_df = totals.dropna(subset=list(keys))
    if tuple(keys) == TEAM_POSITION_KEYS:
        return valid_df
    return valid_df.groupBy(*keys, "gameweek").agg(
        *[F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    )


def _points_per_appearance(window: WindowSpec) -> Column:
    return F.try_divide(
        F.sum("total_points").over(window), F.sum("appearances").over(window)
    )


def with_form_rates(
    totals: DataFrame, keys: Sequence[str], lookback: int = RECENT_GAMEWEEKS
) -> DataFrame:
    """Add each group's points per appearance before each gameweek.

    ``prior_rate`` covers all of the group's preceding rows. ``recent_rate`` covers the previous
    ``lookback`` rows and is null until that many exist.
    """
    group_window = Window.partitionBy(*keys).orderBy("gameweek")
    recent_window = group_window.rowsBetween(-lookback, -1)
    return totals.withColumns(
        {
            "prior_rate": _points_per_appearance(earlier(group_window)),
            "recent_rate": F.when(
                F.count("*").over(recent_window) == lookback,
                _points_per_appearance(recent_window),
            ),
        }
    )


def with_carried_rate(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the legacy ``carried_rate``, whose running sums do not reset between groups.

    Each group starts from the totals of all groups with lower keys, excluding their last gameweeks.
    This mixes teams and leaks future data, so use it only for comparison with legacy results. The
    unpartitioned window processes just one row per group.
    """
    preceding_window = earlier(Window.partitionBy(*keys).orderBy("gameweek"))
    running_totals = totals.withColumns(
        {
            "_points": F.sum("total_points").over(preceding_window),
            "_games": F.sum("appearances").over(preceding_window),
        }
    )
    cross_group_window = earlier(Window.orderBy(*keys))
    group_offsets = running_totals.groupBy(*keys).agg(
        F.sum(F.max_by("_points", "gameweek"))
        .over(cross_group_window)
        .alias("_old_points"),
        F.sum(F.max_by("_games", "gameweek"))
        .over(cross_group_window)
        .alias("_old_games"),
    )
    rate = F.try_divide(
        add_present(F.col("_points"), F.col("_old_points")),
        F.col("_games") + F.coalesce("_old_games", F.lit(0)),
    )
    return running_totals.join(group_offsets, list(keys)).select(
        *totals.columns, rate.alias("carried_rate")
    )


def with_group_rates(
    entries: DataFrame, totals: DataFrame, carry_across_groups: bool = False
) -> DataFrame:
    """Join the season-to-date and recent rates of each entry's team and position group.

    ``totals`` is the output of :func:`gameweek_totals`. Pass it as a materialised table so that
    Spark knows its size and can broadcast the rates instead of shuffling the entries by team.
    """
    for keys, prefix in (
        (TEAM_KEYS, "total_points_team"),
        (TEAM_POSITION_KEYS, "total_points_team_pos"),
    ):
        rates = with_form_rates(group_totals(totals, keys), keys)
        if carry_across_groups:
            carried_rates = materialise(with_carried_rate(rates, keys))
            rates = carried_rates.withColumn("prior_rate", F.col("carried_rate"))
        rates = rates.select(
            *keys,
            "gameweek",
            F.col("prior_rate").alias(f"{prefix}_mean"),
            F.col("recent_rate").alias(f"{prefix}_last3"),
        )
        entries = entries.join(rates, [*keys, "gameweek"], "left")
    return entries


def shrunk_rate(
    rate_col: str, prior: float = PRIOR_POINTS, prior_weight: float = PRIOR_WEIGHT
) -> Column:
    """Shrink a rate towards a fixed prior; fewer player appearances mean stronger shrinkage."""
    return shrink_to_prior(
        F.coalesce(rate_col, F.lit(prior)),
        F.col("appearances_sum_all"),
        prior,
        prior_weight,
    )


def with_shrunk_estimates(entries: DataFrame) -> DataFrame:
    """Add the player's shrunk rate, and the shrunk team and position rates as deltas from it."""
    player_rate = shrunk_rate("total_points_mean_all")
    return entries.withColumns(
        {
            "bayes_global": player_rate,
            "bayes_team": shrunk_rate("total_points_team_mean") - player_rate,
            "bayes_team_pos": shrunk_rate("total_points_team_pos_mean") - player_rate,
        }
    )

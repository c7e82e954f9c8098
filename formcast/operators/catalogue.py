"""Transformations for player catalogue snapshots and team fixtures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.arrays import array_first, select_struct_fields, array_last
from formcast.operators.latest import get_latest_records


def _deduplicate_listings(
    snapshots: DataFrame, names: Sequence[str], *group_cols: str
) -> DataFrame:
    """Explode the snapshots and keep the latest listing per player and ``group_cols``."""
    entries = snapshots.select(
        *group_cols, "snapshot_id", select_struct_fields("elements", ["id", *names])
    ).select(
        *group_cols,
        "snapshot_id",
        F.posexplode("elements").alias("entry_index", "entry"),
    )
    listings = entries.select(
        *group_cols, "snapshot_id", "entry_index", "entry.*"
    ).dropna(subset="id")
    return get_latest_records(
        listings, ["id", *group_cols], ["snapshot_id", "entry_index"]
    ).drop("entry_index")


def _players_of_run(
    snapshots: DataFrame, date_agg: Column, names: Sequence[str]
) -> DataFrame:
    return _deduplicate_listings(
        snapshots.filter(F.col("retrieval_date") == snapshots.agg(date_agg).scalar()),
        names,
    )


def first_catalogue(snapshots: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the named fields of each player's last listing in the earliest download."""
    return _players_of_run(snapshots, F.min("retrieval_date"), names)


def latest_catalogue(snapshots: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the named fields of each player's last listing in the latest download."""
    return _players_of_run(snapshots, F.max("retrieval_date"), names)


def catalogue_periods(snapshots: DataFrame, names: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history of the named fields per player, using null-safe comparison.

    Each period covers ``[valid_from, valid_to)``; the current period has a null ``valid_to``.
    ``runs`` counts the downloads that list the player during the period. Downloads that omit the
    player are ignored. Listings are deduplicated per player and download before windowing.
    """
    player_window = Window.partitionBy("id").orderBy("retrieval_date")
    unbounded_window = player_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_fields = F.struct(*names)
    helper_cols = {
        "_starts": ~tracked_fields.eqNullSafe(
            F.lag(tracked_fields).over(player_window)
        ),
        "_runs_left": F.count("*").over(unbounded_window)
        - F.row_number().over(player_window)
        + 1,
    }
    period_starts = (
        _deduplicate_listings(snapshots, names, "retrieval_date")
        .withColumns(helper_cols)
        .filter("_starts")
    )
    return period_starts.select(
        "id",
        F.col("retrieval_date").alias("valid_from"),
        F.lead("retrieval_date").over(player_window).alias("valid_to"),
        *names,
        (
            F.col("_runs_left") - F.lead("_runs_left", default=0).over(player_window)
        ).alias("runs"),
    )


def join_catalogue_as_of(
    df: DataFrame, periods: DataFrame, player_col: str, time_col: str
) -> DataFrame:
    """Join each row to the :func:`catalogue_periods` record valid for its player at ``time_col``.

    The joined fields are null before the player's first listing, to avoid leaking future data.
    """
    period_cols = ["id", "valid_from", "valid_to"]
    lookup_df = periods.withColumn("_period", F.struct(*period_cols)).drop(
        *period_cols, "runs"
    )
    period, as_of = F.col("_period"), F.col(time_col)
    in_period = (period["valid_from"] <= as_of) & F.coalesce(
        as_of < period["valid_to"], F.lit(True)
    )
    return df.join(
        lookup_df, (F.col(player_col) == period["id"]) & in_period, "left"
    ).drop("_period")


def snapshots_with_any_above(
    snapshots: DataFrame, metric: str, threshold: float
) -> DataFrame:
    """Return the snapshots in which any player's ``metric`` exceeds ``threshold``."""
    return snapshots.filter(
        F.exists(F.col("elements")[metric], lambda value: value > threshold)
    )


def team_fixtures(teams: DataFrame) -> DataFrame:
    """Return each team's first and last opponent this round, and its next opponent and venue."""
    next_fixture = array_first("next_event_fixture")
    return teams.select(
        "id",
        "code",
        "name",
        array_first("current_event_fixture")["opponent"].alias("first_opponent"),
        array_last("current_event_fixture")["opponent"].alias("last_opponent"),
        next_fixture["opponent"].alias("next_opponent"),
        next_fixture["is_home"].alias("next_is_home"),
    )


def with_next_fixture(
    entries: DataFrame, teams: DataFrame, last_gameweek: Column
) -> DataFrame:
    """Set ``target_team`` and ``target_home`` for the last gameweek from the team fixtures.

    The next match has not been played yet, so it is missing from the player history. If several
    teams share a code, the one with the highest id is used.
    """
    fixtures = team_fixtures(teams).select(
        F.col("code").alias("team_code"), "id", "next_opponent", "next_is_home"
    )
    fixtures = get_latest_records(fixtures, ["team_code"], ["id"]).drop("id")
    is_last_gameweek = F.col("gameweek") == last_gameweek
    updates = {
        target: F.when(
            is_last_gameweek, F.col(source).cast(entries.schema[target].dataType)
        ).otherwise(F.col(target))
        for target, source in (
            ("target_team", "next_opponent"),
            ("target_home", "next_is_home"),
        )
    }
    return (
        entries.join(fixtures, "team_code", "left")
        .withColumns(updates)
        .select(entries.columns)
    )

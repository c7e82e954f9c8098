"""The feature table: one row per player and gameweek, with the data available after that match."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators import form
from formcast.operators.catalogue import with_next_fixture
from formcast.operators.cleaning import conform_to_schema
from formcast.operators.documents import (
    ENTRY_TIMELINE,
    gameweek_entries,
    overall_last_gameweek,
    select_history_fields,
)
from formcast.operators.group_rates import (
    TEAM_POSITION_KEYS,
    gameweek_totals,
    group_totals,
    with_group_rates,
    with_shrunk_estimates,
)
from formcast.schemas import FEATURES
from formcast.session import run_together, compute_num_partitions, wide_steps_apart
from formcast.sources.scratch import Materializer, materialise, workspace
from formcast.sources.store import Store

FEATURE_TABLE = "features"
TOTALS_EXPORT = "team_position_totals"
FIXTURE_FIELDS = ("opponent_team", "was_home")


def scoring_rates(documents: DataFrame, players: DataFrame | None = None) -> DataFrame:
    """Return labelled entries with the running points rate, as needed by the shrinkage models."""
    entries = form.with_base_columns(gameweek_entries(documents, players))
    return form.with_running_rates(
        entries, ENTRY_TIMELINE, ["total_points", "appearances"]
    )


def fixture_entries(
    documents: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return entries with the next opponent and venue, including fixtures not yet played."""
    documents = materialise(documents)
    entries = gameweek_entries(documents, players)
    return with_next_fixture(entries, teams, overall_last_gameweek(documents))


def season_totals(documents: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate the documents into totals per club, position and gameweek."""
    return gameweek_totals(gameweek_entries(documents, players))


def with_player_form(entries: DataFrame, max_entries: int) -> DataFrame:
    """Add player-level features, assuming at most ``max_entries`` entries per player.

    Recent form is expressed as the difference from the season-to-date rate.
    """
    timeline = replace(ENTRY_TIMELINE, longest=max_entries)
    df = form.with_weighted_form(form.with_base_columns(entries), timeline)
    df = form.with_rolling_form(form.with_running_rates(df, timeline), timeline)
    suffixes = [*(f"mean{span}" for span in form.SPANS), "ewma"]
    return df.withColumns(
        {
            f"{metric}_{suffix}": F.expr(f"{metric}_{suffix} - {metric}_mean_all")
            for suffix in suffixes
            for metric in form.FORM_METRICS
        }
    )


def materialise_sources(
    documents: DataFrame, players: DataFrame, materializer: Materializer = materialise
) -> tuple[DataFrame, DataFrame]:
    """Materialise the documents and their :func:`season_totals`, and return both.

    Deduplicating documents from a log is expensive, and both the totals and the features read them.
    They are repartitioned by player, with the partition count based on the exploded entry count.
    """
    documents = materializer(documents.select("player_id", "history"))
    totals = materializer(season_totals(documents, players))
    n_entries = totals.agg(F.sum("entries")).first()[0] or 0
    return (
        documents.repartition(
            compute_num_partitions(totals.sparkSession, n_entries), "player_id"
        ),
        totals,
    )


def get_gameweek_range(totals: DataFrame) -> range:
    """Return the range from the first to the last gameweek in the materialised ``totals``."""
    first, last = totals.agg(F.min("gameweek"), F.max("gameweek")).first()
    return range(0) if last is None else range(first, last + 1)


def _with_club_features(
    player_form: DataFrame,
    totals: DataFrame,
    teams: DataFrame,
    gameweeks: range,
    carry_across_groups: bool = False,
) -> DataFrame:
    """Enrich player form with next fixtures and group rates from the materialised ``totals``."""
    player_form = with_next_fixture(player_form, teams, F.lit(gameweeks.stop - 1))
    return conform_to_schema(
        with_shrunk_estimates(
            with_group_rates(player_form, totals, carry_across_groups)
        ),
        FEATURES,
    )


def build_features(
    documents: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    carry_across_groups: bool = False,
) -> DataFrame:
    """Build the 42 feature columns from one document per player.

    Set ``carry_across_groups`` to reproduce the legacy club rates.
    """
    documents, totals = materialise_sources(
        select_history_fields(documents, form.MATCH_FIELDS), players
    )
    gameweeks = get_gameweek_range(totals)
    player_form = with_player_form(
        gameweek_entries(documents, players), gameweeks.stop - gameweeks.start
    )
    return _with_club_features(
        player_form, totals, teams, gameweeks, carry_across_groups
    )


def sort_by_gameweek(features: DataFrame) -> DataFrame:
    """Sort within partitions so that a fold's scan can skip the data pages of other gameweeks."""
    return features.sortWithinPartitions("gameweek")


def publish_with_club_features(
    store: Store,
    player_form: DataFrame,
    totals: DataFrame,
    teams: DataFrame,
    gameweeks: range,
) -> DataFrame:
    """Publish the feature table from ``player_form`` and export the materialised ``totals``."""

    def write_features() -> DataFrame:
        features = _with_club_features(player_form, totals, teams, gameweeks)
        with wide_steps_apart(store.spark):
            return store.write_table(FEATURE_TABLE, sort_by_gameweek(features))

    def export_totals() -> None:
        store.export(TOTALS_EXPORT, group_totals(totals, TEAM_POSITION_KEYS))

    return run_together(store.spark, [write_features, export_totals])[0]


def publish_features(
    store: Store, documents: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Overwrite the store's feature table and export the totals per club and position."""
    with workspace(store.spark) as materializer:
        documents = select_history_fields(documents, form.MATCH_FIELDS)
        documents, totals = materialise_sources(documents, players, materializer)
        gameweeks = get_gameweek_range(totals)
        player_form = with_player_form(
            gameweek_entries(documents, players), gameweeks.stop - gameweeks.start
        )
        return publish_with_club_features(store, player_form, totals, teams, gameweeks)

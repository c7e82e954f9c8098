"""Queries that compact, flatten, inspect and export the stored snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.arrays import array_length
from formcast.functions.scalars import to_utc_timestamp_ntz
from formcast.operators import catalogue, documents, matches
from formcast.operators.form import MATCH_FIELDS
from formcast.operators.latest import get_latest_records
from formcast.operators.ranking import paginate
from formcast.queries.inputs import load_latest_documents
from formcast.schemas import MATCH_ROW, PLAYER
from formcast.sources.store import Store
from formcast.sources.tables import read_table


def latest_player_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Write each player's latest document to a table and return a summary with version counts."""
    log = read_table(spark, tables, "player_data")
    latest_docs = get_latest_records(
        log, ["player_id"], documents.LOG_RECENCY, F.count("*").alias("versions")
    )
    written = Store.scratch(spark).write_table("latest_documents", latest_docs)
    return written.select(
        "player_id",
        "doc_id",
        "retrieval_date",
        *documents.history_summary(),
        "versions"
    )


def compact_match_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write the latest row per player and match and return a summary with download counts."""
    match_history = read_table(spark, tables, "match_history")
    written = Store.scratch(spark).write_table(
        "matches", matches.get_latest_matches(match_history)
    )
    join_keys = list(matches.MATCH_KEY)
    summary = written.select(
        *join_keys, "retrieval_date", "round", "minutes", "total_points"
    )
    return summary.join(matches.download_counts(match_history), join_keys)


def flatten_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write the history entries of the latest documents as a flat table of matches."""
    latest_docs = documents.get_latest_documents(
        read_table(spark, tables, "player_data")
    )
    written = Store.scratch(spark).write_table(
        "match_entries", documents.flatten(latest_docs)
    )
    fixture_cols = ["round", "fixture", "kickoff_time", "opponent_team", "was_home"]
    return written.select(
        "player_id", "pos", *fixture_cols, "minutes", "total_points", "ict_index"
    )


def snapshot_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Count the matches added or rescored in each document since the player's previous one."""
    return documents.diff_successive_documents(read_table(spark, tables, "player_data"))


def history_page(
    spark: SparkSession, tables: str, offset: int = 400, count: int = 40
) -> DataFrame:
    """Return one page of history entries, ordered by player and gameweek."""
    entries = documents.gameweek_entries(
        load_latest_documents(spark, tables, MATCH_FIELDS)
    )
    return paginate(
        entries.select("id", "gameweek", *MATCH_FIELDS),
        ["id", "gameweek"],
        offset,
        count,
    )


def first_catalogue_players(spark: SparkSession, tables: str) -> DataFrame:
    """Return the players from the earliest catalogue download."""
    fields = [
        "web_name",
        "team_code",
        "element_type",
        "minutes",
        "total_points",
        "now_cost",
    ]
    return catalogue.first_catalogue(
        read_table(spark, tables, "player_details"), fields
    )


def player_catalogue_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write the SCD Type 2 history of each player's club, position and price."""
    snapshots = read_table(spark, tables, "player_details")
    periods = catalogue.catalogue_periods(
        snapshots, ["team_code", "element_type", "now_cost"]
    )
    return Store.scratch(spark).write_table("catalogue_periods", periods)


def catalogue_as_of_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Join each current match entry to the player's club, position and price as of kickoff.

    Retrieval times are treated as UTC. All three attributes are null if the entry has no kickoff
    time or the player has no earlier catalogue record.
    """
    fields = ["kickoff_time", "total_points"]
    entries = documents.flatten(load_latest_documents(spark, tables, fields))
    timestamped = entries.select(
        "player_id", "pos", *fields, to_utc_timestamp_ntz("kickoff_time").alias("clock")
    )
    periods = player_catalogue_history(spark, tables)
    return catalogue.join_catalogue_as_of(
        timestamped, periods, "player_id", "clock"
    ).drop("clock")


def catalogues_with_active_players(spark: SparkSession, tables: str) -> DataFrame:
    """Return catalogue snapshots where any player has ``minutes > 1``, with all player ids."""
    snapshots = read_table(spark, tables, "player_details")
    return catalogue.snapshots_with_any_above(snapshots, "minutes", 1).select(
        "snapshot_id",
        "retrieval_date",
        array_length("elements.id").alias("entries"),
        F.col("elements.id").alias("player_ids"),
    )


def team_fixture_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each club's opponents in the current round, and its next opponent and venue."""
    return catalogue.team_fixtures(read_table(spark, tables, "teams"))


def players_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Export the players to CSV and read them back, preserving names and numeric values."""
    store = Store.scratch(spark)
    store.export("players", read_table(spark, tables, "players"))
    identity_cols = [
        "id",
        "team_code",
        "web_name",
        "first_name",
        "second_name",
        "element_type",
    ]
    stat_cols = ["minutes", "total_points", "now_cost", "form", "in_dreamteam"]
    return store.read_export("players", PLAYER).select(*identity_cols, *stat_cols)


def history_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Export the latest match rows to CSV and read them back with their original types."""
    store = Store.scratch(spark)
    store.export(
        "matches",
        matches.get_latest_matches(read_table(spark, tables, "match_history")),
    )
    stat_cols = ["minutes", "total_points", "transfers_balance", "ict_index"]
    return store.read_export("matches", MATCH_ROW).select(
        *matches.MATCH_KEY, "round", "kickoff_time", "was_home", *stat_cols
    )


def panel_complete_rows(
    spark: SparkSession, tables: str, start: int = 10, end: int = 37
) -> DataFrame:
    """Write a player/round/metric panel and return complete rows for the given range of rounds."""
    metrics = ["minutes", "total_points", "dribbles", "ict_index"]
    match_history = read_table(spark, tables, "match_history")
    unpivoted = matches.unpivot_metrics(
        matches.get_latest_matches(match_history, ["round", *metrics]), metrics
    )
    panel = Store.scratch(spark).write_table("panel", unpivoted)
    return matches.pivot_complete_rows(panel, metrics, start, end)

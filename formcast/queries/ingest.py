"""Queries that ingest landed responses into a store and summarise the resulting tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from formcast.functions.arrays import array_sum, array_length
from formcast.functions.json import read_member
from formcast.functions.scalars import calendar_parts, nan_to_null
from formcast.operators.documents import history_summary
from formcast.operators.responses import (
    check_catalogue_pages,
    check_player_responses,
    field_counts,
)
from formcast.plans import ingest
from formcast.session import run_together
from formcast.sources.store import Store
from formcast.sources.tables import read_fetches, read_table

_LOAD = "initial"


def _upsert_action() -> Column:
    """Return each row's upsert action. The ``stored`` column flags keys that already existed."""
    return (
        F.when(F.col("fetch_id").isNull(), "kept")
        .when(F.col("stored"), "replaced")
        .otherwise("inserted")
        .alias("action")
    )


def ingest_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert each collection in the landed catalogue pages by id and return the action per row."""
    store = Store.scratch(spark)
    players = read_table(spark, tables, "players")
    teams = read_table(spark, tables, "teams")
    fetches = read_fetches(spark, tables, "catalogue_fetches")
    ingest.upsert_collections(
        store, fetches, _LOAD, {"elements": players, "teams": teams}
    )
    existing_keys = players.selectExpr(
        "'elements' AS collection", "id", "true AS stored"
    ).unionByName(teams.selectExpr("'teams' AS collection", "id", "true AS stored"))
    name = F.when(
        F.col("collection") == "elements",
        read_member("entry", "web_name", StringType()),
    ).otherwise(read_member("entry", "name", StringType()))
    return (
        store.collections.read()
        .select("collection", "id", "fetch_id", name.alias("name"))
        .join(existing_keys, ["collection", "id"], "left")
        .select("collection", "id", "fetch_id", _upsert_action(), "name")
    )


def ingest_player_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the landed player responses as whole documents and summarise each stored document."""
    store = Store.scratch(spark)
    log = read_table(spark, tables, "player_data")
    ingest.upsert_documents(
        store, read_fetches(spark, tables, "player_fetches"), _LOAD, log
    )
    ict_total = array_sum(F.transform("history.ict_index", nan_to_null), "double")
    documents = store.documents.read().select(
        "player_id",
        "fetch_id",
        "retrieval_date",
        *history_summary(),
        ict_total.alias("ict_index")
    )
    existing_keys = log.select("player_id", F.lit(True).alias("stored")).distinct()
    return documents.join(existing_keys, "player_id", "left").select(
        "player_id",
        _upsert_action(),
        "retrieval_date",
        "matches",
        "total_points",
        "ict_index",
    )


def upsert_player_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Return the typed players table after upserting whole rows from the landed pages."""
    store = Store.scratch(spark)
    players = read_table(spark, tables, "players")
    ingest.upsert_players(
        store, read_fetches(spark, tables, "catalogue_fetches"), _LOAD, players
    )
    identity_cols = ["id", "team_code", "web_name", "element_type", "squad_number"]
    stat_cols = [
        "minutes",
        "total_points",
        "now_cost",
        "form",
        "selected_by_percent",
        "in_dreamteam",
    ]
    return store.players.read().select(*identity_cols, *stat_cols)


def append_player_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Append valid player responses to the document log and return the log's daily counts."""
    store = Store.scratch(spark)
    log = read_table(spark, tables, "player_data")
    ingest.append_documents(
        store, read_fetches(spark, tables, "player_fetches"), _LOAD, log
    )
    return (
        store.document_log.read()
        .groupBy(*calendar_parts("retrieval_day"))
        .agg(
            F.count("*").alias("documents"),
            F.count("fetch_id").alias("appended"),
            F.count_distinct("player_id").alias("players"),
            F.sum(array_length("history.round")).alias("entries"),
        )
    )


def append_catalogue_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Append valid catalogue pages to the catalogue log and aggregate it by retrieval date."""
    store = Store.scratch(spark)
    log = read_table(spark, tables, "player_details")
    ingest.append_catalogues(
        store, read_fetches(spark, tables, "catalogue_fetches"), _LOAD, log
    )
    return (
        store.catalogue_log.read()
        .groupBy("retrieval_date")
        .agg(
            F.count("*").alias("snapshots"),
            F.count("fetch_id").alias("appended"),
            F.sum(array_length("elements.total_points")).alias("element_entries"),
            F.sum(array_length("teams.id")).alias("team_entries"),
            F.sum(array_sum("elements.total_points")).alias("total_points"),
        )
    )


def rejected_fetches(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine invalid player and catalogue responses and return the fetches to retry."""
    store = Store.scratch(spark)
    responses = check_player_responses(read_fetches(spark, tables, "player_fetches"))
    pages = check_catalogue_pages(read_fetches(spark, tables, "catalogue_fetches"))
    writes = [
        lambda: ingest.quarantine(store, responses, ingest.PLAYER_SOURCE, _LOAD),
        lambda: ingest.quarantine(store, pages, ingest.CATALOGUE_SOURCE, _LOAD),
    ]
    run_together(spark, writes)
    return ingest.unusable_fetches(store)


def document_field_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the fields present in match and catalogue entries to detect schema drift."""
    history_counts = field_counts(
        read_fetches(spark, tables, "player_fetches"), "history"
    )
    element_counts = field_counts(
        read_fetches(spark, tables, "catalogue_fetches"), "elements"
    )
    return history_counts.unionByName(element_counts)

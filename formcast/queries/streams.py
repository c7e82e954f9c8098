"""Streaming queries that each replay a full input table in micro-batches until it is consumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from formcast.functions.arrays import array_length
from formcast.functions.json import read_member
from formcast.ml.folds import labelled_condition
from formcast.ml.registry import standard_models
from formcast.operators.cleaning import conform_to_schema
from formcast.operators.documents import SCORING_FIELDS, history_summary
from formcast.plans.features import scoring_rates
from formcast.plans.forecast import latest_gameweek
from formcast.plans.refresh import refresh_form, refresh_form_with_changes
from formcast.queries.inputs import load_latest_documents
from formcast.schemas import INPUT_TABLES
from formcast.sources.scratch import materialise
from formcast.sources.store import STORED_DOCUMENT, Store
from formcast.sources.tables import read_table, table_path
from formcast.streaming import ingest
from formcast.streaming.feeds import replay_table
from formcast.streaming.forecast import LiveForecast
from formcast.streaming.totals import SCORING_DOCUMENT, PlayerTotals, TeamTotals


def _replay_input_table(
    spark: SparkSession, tables: str, name: str, columns: StructType | None = None
) -> DataFrame:
    return replay_table(spark, table_path(tables, name), columns or INPUT_TABLES[name])


def incremental_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert streamed player responses and rebuild the feature table from the store."""
    features_df = ingest.refresh_features(
        Store.scratch(spark),
        _replay_input_table(spark, tables, "player_fetches"),
        read_table(spark, tables, "players"),
        read_table(spark, tables, "teams"),
        stored=read_table(spark, tables, "player_data"),
    )
    rate_columns = ["total_points_mean_all", "total_points_team_mean"]
    return features_df.select("id", "gameweek", "total_points", "target", *rate_columns)


def refreshed_players(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest responses into an up-to-date store and return the players whose form is recomputed.

    Each row has the player's match count and latest points rate, before and after the refresh.
    """
    store = Store.scratch(spark)
    store.documents.upsert(
        conform_to_schema(read_table(spark, tables, "player_data"), STORED_DOCUMENT)
    )
    refresh_form(store)
    ingest.start_response_ingest(
        store, _replay_input_table(spark, tables, "player_fetches")
    ).awaitTermination()
    return refresh_form_with_changes(store).select(
        "player_id", "fetch_id", "matches_before", "matches", "latest_before", "latest"
    )


def stream_document_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the document log and upsert the latest document for each player."""
    store = Store.scratch(spark)
    ingest.start_document_ingest(
        store, _replay_input_table(spark, tables, "player_data")
    ).awaitTermination()
    documents_df = store.documents.read()
    return documents_df.select(
        "player_id", "doc_id", "retrieval_date", *history_summary()
    )


def stream_catalogue_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Stream catalogue pages and upsert the latest entry for each collection and id."""
    store = Store.scratch(spark)
    ingest.start_catalogue_ingest(
        store, _replay_input_table(spark, tables, "catalogue_fetches")
    ).awaitTermination()
    points = read_member("entry", "total_points", LongType()).alias("total_points")
    return store.collections.read().select(
        "collection", "id", "fetch_id", "retrieval_date", points
    )


def stream_snapshot_log(spark: SparkSession, tables: str) -> DataFrame:
    """Append streamed player responses to the document log and aggregate it by day and player."""
    store = Store.scratch(spark)
    ingest.start_response_log(
        store, _replay_input_table(spark, tables, "player_fetches")
    ).awaitTermination()
    return (
        store.document_log.read()
        .groupBy("retrieval_day", "player_id")
        .agg(
            F.count("*").alias("documents"),
            F.sum(array_length("history.round")).alias("entries"),
            F.max("retrieval_date").alias("last_retrieval"),
        )
    )


def stream_player_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain player totals from a stream of match rows that includes duplicates and updates."""
    totals = PlayerTotals(Store.scratch(spark))
    totals.follow(
        _replay_input_table(spark, tables, "match_history", totals.input_schema)
    ).awaitTermination()
    return totals.read()


def stream_team_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain team totals per gameweek as streamed documents supersede older ones."""
    totals = TeamTotals(Store.scratch(spark), read_table(spark, tables, "players"))
    totals.follow(
        _replay_input_table(spark, tables, "player_data", SCORING_DOCUMENT)
    ).awaitTermination()
    return totals.read()


def stream_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save the global-prior model once, then score streamed player responses."""
    store = Store.scratch(spark)
    model_name = "bayes_global_prior"
    rates_df = materialise(
        scoring_rates(load_latest_documents(spark, tables, SCORING_FIELDS))
    )
    gameweek = latest_gameweek(rates_df) or 0
    store.save_model(
        model_name,
        gameweek,
        standard_models()[model_name].fit(rates_df.filter(labelled_condition())),
    )
    forecast = LiveForecast(store, store.load_model(model_name, gameweek))
    forecast.follow(
        _replay_input_table(spark, tables, "player_fetches")
    ).awaitTermination()
    return forecast.read().select("player_id", "fetch_id", "prediction")

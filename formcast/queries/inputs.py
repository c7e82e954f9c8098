"""Input loaders shared by the query modules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formcast.operators.documents import SCORING_FIELDS, get_latest_documents
from formcast.operators.form import MATCH_FIELDS
from formcast.plans.features import build_features, sort_by_gameweek, scoring_rates
from formcast.schemas import PLAYER_DOCUMENT, with_history_fields
from formcast.session import wide_steps_apart
from formcast.sources.scratch import materialise
from formcast.sources.tables import read_table

_RATE_COLUMNS = (
    "id gameweek team_code element_type appearances_sum_all total_points_mean_all"
    " target target_minutes"
).split()


def load_latest_documents(
    spark: SparkSession, tables: str, names: Sequence[str]
) -> DataFrame:
    """Load each player's latest document, with history entries pruned to the named fields."""
    schema = with_history_fields(PLAYER_DOCUMENT, names)
    return get_latest_documents(read_table(spark, tables, "player_data", schema))


def load_feature_sources(
    spark: SparkSession, tables: str, names: Sequence[str] = MATCH_FIELDS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the documents, players and teams used to build features."""
    players = read_table(spark, tables, "players")
    teams = read_table(spark, tables, "teams")
    return load_latest_documents(spark, tables, names), players, teams


def materialise_feature_rows(
    spark: SparkSession, tables: str, condition: str = "true"
) -> DataFrame:
    """Materialise the feature rows matching ``condition`` for reuse across training passes."""
    features = build_features(*load_feature_sources(spark, tables))
    with wide_steps_apart(spark):
        return materialise(sort_by_gameweek(features.filter(condition)))


def materialise_rate_rows(
    spark: SparkSession, tables: str, condition: str = "true"
) -> DataFrame:
    """Like :func:`materialise_feature_rows`, with only the columns the shrinkage models read."""
    documents = load_latest_documents(spark, tables, SCORING_FIELDS)
    rates = scoring_rates(documents, read_table(spark, tables, "players"))
    return materialise(sort_by_gameweek(rates.filter(condition).select(_RATE_COLUMNS)))

"""Schema definitions for the input tables and their nested structs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def fields(data_type: DataType, names: str) -> list[StructField]:
    """Build nullable fields of one type from whitespace-separated names."""
    return [StructField(name, data_type) for name in names.split()]


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def _get_metric_columns(schema: StructType) -> tuple[str, ...]:
    return tuple(
        f.name for f in schema if isinstance(f.dataType, (NumericType, BooleanType))
    )


# One player's statistics for one match, as published by the game.
MATCH_ENTRY = StructType(
    fields(LongType(), "element id fixture round opponent_team")
    + fields(BooleanType(), "was_home")
    + fields(TimestampType(), "kickoff_time")
    + fields(StringType(), "kickoff_time_formatted")
    + fields(
        LongType(),
        """
        minutes total_points team_h_score team_a_score goals_scored assists clean_sheets
        goals_conceded own_goals penalties_conceded penalties_missed penalties_saved yellow_cards
        red_cards saves winning_goals bonus bps ea_index
        value selected transfers_in transfers_out transfers_balance loaned_in loaned_out
        attempted_passes completed_passes key_passes open_play_crosses big_chances_created
        big_chances_missed clearances_blocks_interceptions recoveries tackles tackled dribbles
        fouls offside target_missed errors_leading_to_goal errors_leading_to_goal_attempt
        """,
    )
    + fields(DoubleType(), "influence creativity threat ict_index")
)

# A player record in the game's catalogue.
PLAYER = StructType(
    fields(LongType(), "id team_code")
    + fields(StringType(), "web_name first_name second_name")
    + fields(
        LongType(),
        """
        element_type team squad_number minutes total_points event_points now_cost goals_scored
        assists clean_sheets goals_conceded own_goals penalties_saved penalties_missed yellow_cards
        red_cards saves bonus bps ea_index dreamteam_count transfers_in transfers_out
        transfers_in_event transfers_out_event cost_change_event cost_change_event_fall
        cost_change_start cost_change_start_fall chance_of_playing_this_round
        chance_of_playing_next_round
        """,
    )
    + fields(
        DoubleType(),
        """
        creativity influence threat form value_form value_season points_per_game
        selected_by_percent ep_this ep_next
        """,
    )
    + fields(BooleanType(), "in_dreamteam")
)

FIXTURE = StructType(fields(LongType(), "opponent") + fields(BooleanType(), "is_home"))

# ``id`` is the join key for opponents and ``code`` is the join key for players. Their values
# overlap, so they must never be joined to each other.
TEAM = StructType(
    fields(LongType(), "id code")
    + fields(StringType(), "name")
    + fields(ArrayType(FIXTURE), "current_event_fixture next_event_fixture")
)

RETRIEVAL_DATE = fields(TimestampNTZType(), "retrieval_date")
HISTORY = fields(ArrayType(MATCH_ENTRY), "history")
CATALOGUE_LISTS = fields(ArrayType(PLAYER), "elements") + fields(
    ArrayType(TEAM), "teams"
)

PLAYER_DOCUMENT = StructType(
    fields(LongType(), "doc_id player_id") + RETRIEVAL_DATE + HISTORY
)
MATCH_ROW = StructType(
    fields(LongType(), "element")
    + fields(IntegerType(), "pos")
    + RETRIEVAL_DATE
    + [field for field in MATCH_ENTRY if field.name != "element"]
)
CATALOGUE_SNAPSHOT = StructType(
    fields(LongType(), "snapshot_id") + RETRIEVAL_DATE + CATALOGUE_LISTS
)
PLAYER_FETCH = StructType(
    fields(LongType(), "fetch_id player_id")
    + RETRIEVAL_DATE
    + fields(StringType(), "body")
)
CATALOGUE_FETCH = StructType(
    fields(LongType(), "fetch_id") + RETRIEVAL_DATE + fields(StringType(), "body")
)

INPUT_TABLES = {
    "player_data": PLAYER_DOCUMENT,
    "match_history": MATCH_ROW,
    "players": PLAYER,
    "teams": TEAM,
    "player_details": CATALOGUE_SNAPSHOT,
    "player_fetches": PLAYER_FETCH,
    "catalogue_fetches": CATALOGUE_FETCH,
}


def with_history_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Prune the history entries of a document schema to ``round`` and the named fields."""
    history = fields(
        ArrayType(select_fields(MATCH_ENTRY, ["round", *names])), "history"
    )
    return StructType([field for field in schema if field.name != "history"] + history)


MATCH_METRICS = _get_metric_columns(MATCH_ENTRY)
PLAYER_METRICS = tuple(
    name for name in _get_metric_columns(PLAYER) if name not in ("id", "team_code")
)

SEASON_ROUNDS = range(1, 39)

# The feature table, keyed by ``id`` and ``gameweek``.
FEATURES = StructType(
    fields(DoubleType(), "minutes total_points was_home opponent_team appearances")
    + fields(LongType(), "id team_code")
    + fields(StringType(), "web_name")
    + fields(LongType(), "element_type")
    + fields(DoubleType(), "target target_minutes target_home target_team")
    + fields(LongType(), "gameweek")
    + fields(
        DoubleType(),
        """
        total_points_mean3 minutes_mean3 appearances_mean3
        total_points_mean5 minutes_mean5 appearances_mean5
        total_points_mean10 minutes_mean10 appearances_mean10
        total_points_std10
        total_points_ewma minutes_ewma appearances_ewma
        total_points_mean_all minutes_mean_all appearances_mean_all
        minutes_sum_all total_points_sum_all was_home_sum_all opponent_team_sum_all
        appearances_sum_all
        total_points_team_mean total_points_team_last3
        total_points_team_pos_mean total_points_team_pos_last3
        bayes_global bayes_team bayes_team_pos
        """,
    )
)

# Model inputs exclude player identifiers and the outcome of the match being predicted.
MODEL_INPUTS = tuple(
    name
    for name in FEATURES.names
    if name not in ("id", "web_name", "target", "target_minutes")
)

"""Deduplicate player documents and flatten their match history.

History entries are numbered by *gameweek*, which starts at the document's minimum round and
increases by one per entry. Gameweeks therefore count matches, and diverge from rounds when a
player misses a round or plays twice in one.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.arrays import array_sum, array_length, select_struct_fields
from formcast.operators.cleaning import replace_nans_with_null
from formcast.operators.latest import get_latest_records
from formcast.operators.ranking import range_partition_rows
from formcast.operators.timeline import Timeline, with_segmented_window

LOG_RECENCY = ("retrieval_date", "doc_id")

# Maps fields of the next match to label columns on the current row.
TARGETS = {
    "total_points": "target",
    "minutes": "target_minutes",
    "was_home": "target_home",
    "opponent_team": "target_team",
}
SCORING_FIELDS = ("minutes", "total_points")
PLAYER_DETAILS = ("team_code", "web_name", "element_type")

# A player's entries are exploded from a single row, so they always fit in one task.
ENTRY_TIMELINE = Timeline("id", "gameweek", span=math.inf)


def entry_fields(documents: DataFrame) -> list[str]:
    """Return the field names of the structs in the ``history`` array."""
    return documents.schema["history"].dataType.elementType.names


def select_history_fields(documents: DataFrame, names: Sequence[str]) -> DataFrame:
    """Prune history entries to ``round`` and ``names`` to avoid reading other fields."""
    if set(entry_fields(documents)) == {"round", *names}:
        return documents
    return documents.withColumn(
        "history", select_struct_fields("history", ["round", *names])
    )


def get_latest_documents(
    document_log: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Return each player's latest document, optionally pruning history to ``round`` and ``names``."""
    if names is not None:
        document_log = select_history_fields(document_log, names)
    return get_latest_records(document_log, ["player_id"], LOG_RECENCY)


def history_summary() -> list[Column]:
    """Return expressions for a document's number of ``matches`` and its ``total_points``."""
    return [
        array_length("history.total_points").alias("matches"),
        array_sum("history.total_points").alias("total_points"),
    ]


def first_gameweek() -> Column:
    """Return the gameweek of a document's first entry, or null if no entry has a round."""
    return F.array_min("history.round")


def last_gameweek() -> Column:
    """Return the gameweek of a document's last entry, or null if no entry has a round."""
    return first_gameweek() + F.array_size("history") - 1


def overall_last_gameweek(documents: DataFrame) -> Column:
    """Return the maximum gameweek across all documents as a scalar subquery."""
    return documents.agg(F.max(last_gameweek())).scalar()


def flatten(documents: DataFrame) -> DataFrame:
    """Explode ``history`` into one row per entry, with ``player_id`` and a zero-based ``pos``."""
    entries = documents.select(
        "player_id", F.posexplode("history").alias("pos", "entry")
    )
    return replace_nans_with_null(entries.select("player_id", "pos", "entry.*"))


def gameweek_entries(
    documents: DataFrame, players: DataFrame | None = None
) -> DataFrame:
    """Return one row per player (``id``) and ``gameweek``, labelled with the next match's outcome.

    If ``players`` is given, add the player's current team, name and position (null if unmatched).
    The join runs before the explode, while there is still only one row per document.
    """
    documents = documents.select(F.col("player_id").alias("id"), "history")
    detail_cols = () if players is None else PLAYER_DETAILS
    if players is not None:
        documents = documents.join(players.select("id", *detail_cols), "id", "left")
    names = entry_fields(documents)
    next_entries = F.slice("history", 2, F.array_size("history"))
    pairs = F.arrays_zip(F.col("history").alias("this"), next_entries.alias("next"))
    entries = documents.withColumn("first", first_gameweek()).select(
        "id",
        *detail_cols,
        "first",
        F.posexplode(F.when(F.col("first").isNotNull(), pairs)).alias("pos", "pair"),
    )
    return entries.select(
        "id",
        (F.col("first") + F.col("pos")).alias("gameweek"),
        *detail_cols,
        *[f"pair.this.{name}" for name in names if name != "id"],
        *[
            F.col(f"pair.next.{name}").alias(label)
            for name, label in TARGETS.items()
            if name in names
        ],
    )


def diff_successive_documents(document_log: DataFrame) -> DataFrame:
    """Count the entries added and revised in each document since the player's previous one.

    The log is sorted and range-partitioned evenly to avoid skew, so the documents of a frequently
    polled player are distributed across tasks.
    """
    sort_cols = ["player_id", *LOG_RECENCY]
    points_df = document_log.select(
        *sort_cols, F.col("history.total_points").alias("points")
    )

    def lag_document(window):
        previous = F.lag(F.struct("player_id", "doc_id", "points")).over(window)
        return {
            "previous": F.when(previous["player_id"] == F.col("player_id"), previous)
        }

    lagged_df = with_segmented_window(
        range_partition_rows(points_df, sort_cols),
        [],
        "_slice",
        sort_cols,
        lag_document,
        behind=1,
    )
    prev_points = F.col("previous.points")
    revisions = F.filter(
        "points",
        lambda x, i: (i < array_length(prev_points))
        & ~x.eqNullSafe(F.get(prev_points, i)),
    )
    return lagged_df.select(
        "doc_id",
        "player_id",
        F.col("previous.doc_id").alias("previous_doc_id"),
        (array_length("points") - array_length(prev_points)).alias("added"),
        array_length(revisions).alias("revised"),
    )

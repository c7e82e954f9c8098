"""Incremental aggregates that stay correct when newer rows replace older ones.

A streaming aggregation cannot retract the contribution of a replaced row. These jobs keep the
current rows in a narrow state table, and each batch reads only the affected players' buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from formcast.functions.scalars import appearance_flag
from formcast.operators.cleaning import replace_nans_with_null
from formcast.operators.documents import (
    LOG_RECENCY,
    SCORING_FIELDS,
    first_gameweek,
    get_latest_documents,
)
from formcast.operators.latest import get_latest_records
from formcast.operators.matches import MATCH_KEY, MATCH_RECENCY, player_totals
from formcast.schemas import (
    MATCH_ROW,
    PLAYER_DOCUMENT,
    fields,
    select_fields,
    with_history_fields,
)
from formcast.sources.keyed import KeyedTable
from formcast.sources.scratch import cached
from formcast.sources.store import Store
from formcast.streaming.feeds import start_job

EXPLORER_METRICS = ("minutes", "total_points", "goals_scored", "assists")

STATE_BUCKETS = 16

SCORING_DOCUMENT = with_history_fields(PLAYER_DOCUMENT, SCORING_FIELDS)


class PlayerTotals:
    """Maintains each player's match count and ``metrics`` sums from a stream of flat match rows."""

    def __init__(
        self,
        store: Store,
        metrics: Sequence[str] = EXPLORER_METRICS,
        buckets: int = STATE_BUCKETS,
    ):
        self._store, self._metrics = store, metrics
        self.input_schema = select_fields(
            MATCH_ROW, [*MATCH_KEY, *MATCH_RECENCY, *metrics]
        )
        self._matches = store.keyed_table(
            "player_totals/matches",
            self.input_schema,
            MATCH_KEY,
            MATCH_RECENCY,
            buckets=buckets,
        )
        totals_fields = (
            fields(LongType(), "element matches")
            + select_fields(MATCH_ROW, metrics).fields
        )
        self._totals = _totals_table(
            store, "player_totals/totals", totals_fields, ["element"]
        )

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that updates the totals."""
        return start_job(self._store, "player_totals", stream_df, self.apply, interval)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Upsert a batch and recompute the affected players' totals from their current matches."""
        self._matches.upsert(batch_df)
        matches_df = replace_nans_with_null(
            self._matches.read(batch_df.select("element").distinct())
        )
        self._totals.upsert(
            player_totals(matches_df, self._metrics).withColumn("load", F.lit(load_id))
        )

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self._totals.read().drop("load")


class TeamTotals:
    """Maintains each team's entries, appearances and points per gameweek from a document stream.

    A document is attributed to the player's team in ``players`` at processing time, and is
    retracted from that same team when a newer document replaces it.
    """

    _KEYS = ("team_code", "gameweek")
    _SUMS = ("entries", "appearances", "scores", "total_points")

    def __init__(self, store: Store, players: DataFrame, buckets: int = STATE_BUCKETS):
        self._store = store
        self._clubs = players.select(F.col("id").alias("player_id"), "team_code")
        state_schema = StructType(
            SCORING_DOCUMENT.fields + fields(LongType(), "team_code")
        )
        self._counted = store.keyed_table(
            "team_totals/counted",
            state_schema,
            ["player_id"],
            LOG_RECENCY,
            buckets=buckets,
        )
        totals_fields = fields(LongType(), " ".join(self._KEYS + self._SUMS))
        self._totals = _totals_table(
            store, "team_totals/totals", totals_fields, self._KEYS
        )

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that updates the totals."""
        return start_job(self._store, "team_totals", stream_df, self.apply, interval)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Apply a batch by adding its players' latest documents and retracting their previous ones.

        The totals are written first and tagged with ``load_id``. A retried batch that finds its ID
        there skips the totals and only repeats the state table upsert.
        """
        incoming_df = get_latest_documents(batch_df, SCORING_FIELDS).join(
            self._clubs, "player_id", "left"
        )
        with cached(incoming_df.select(self._counted.schema.names)) as incoming_df:
            totals_df = self._totals.read()
            if totals_df.filter(F.col("load") == load_id).isEmpty():
                previous_df = self._counted.read(incoming_df.select("player_id"))
                latest_df = get_latest_records(
                    previous_df.unionByName(incoming_df), ["player_id"], LOG_RECENCY
                )
                deltas_df = self._contributions(latest_df, 1).unionByName(
                    self._contributions(previous_df, -1)
                )
                grouped = deltas_df.unionByName(totals_df.drop("load")).groupBy(
                    *self._KEYS
                )
                sum_exprs = [F.sum(name).alias(name) for name in self._SUMS]
                self._totals.upsert(
                    grouped.agg(*sum_exprs).withColumn("load", F.lit(load_id))
                )
            self._counted.upsert(incoming_df)

    def read(self) -> DataFrame:
        """Read the current totals for every team and gameweek with at least one entry."""
        points = F.when(F.col("scores") > 0, F.col("total_points")).alias(
            "total_points"
        )
        totals_df = self._totals.read().filter(F.col("entries") > 0)
        return totals_df.select(*self._KEYS, "entries", "appearances", points)

    @staticmethod
    def _contributions(documents_df: DataFrame, sign: int) -> DataFrame:
        """Return each entry's signed contribution; ``scores`` counts non-null points values."""
        valid_df = documents_df.select(
            "team_code", first_gameweek().alias("first"), "history"
        ).dropna()
        entries_df = valid_df.select(
            "team_code", "first", F.posexplode("history").alias("pos", "entry")
        )
        points = F.col("entry.total_points")
        return entries_df.select(
            "team_code",
            (F.col("first") + F.col("pos")).alias("gameweek"),
            F.lit(sign).alias("entries"),
            (appearance_flag("entry.minutes") * sign).alias("appearances"),
            (points.isNotNull().cast("int") * sign).alias("scores"),
            (points * sign).alias("total_points"),
        )


def _totals_table(
    store: Store, name: str, totals_fields: list, keys: Sequence[str]
) -> KeyedTable:
    """Return a totals table with rows versioned by ``load``; load IDs increase monotonically."""
    schema = StructType(totals_fields + fields(StringType(), "load"))
    return store.keyed_table(name, schema, keys, ["load"])

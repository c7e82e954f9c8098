"""Streaming inference on player responses with a previously saved model."""

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructType

from formcast.operators.cleaning import conform_to_schema
from formcast.operators.documents import SCORING_FIELDS
from formcast.operators.form import with_final_rate
from formcast.operators.responses import parse_player_responses
from formcast.plans.ingest import PLAYER_SOURCE, route
from formcast.schemas import MATCH_ENTRY, fields, select_fields
from formcast.sources.store import LINEAGE_FIELDS, RESPONSE_RECENCY, Store
from formcast.streaming.feeds import start_job

_PREDICTION_SCHEMA = StructType(
    fields(LongType(), "player_id")
    + LINEAGE_FIELDS
    + fields(DoubleType(), "prediction")
)


class LiveForecast:
    """Maintains each player's next-match prediction from their latest valid response.

    The model must depend only on the player's own appearances and points rate, as the running
    mean and global-prior models do.
    """

    def __init__(self, store: Store, model: Model):
        self._store, self._model = store, model
        self._latest = store.keyed_table(
            "live_predictions", _PREDICTION_SCHEMA, ["player_id"], RESPONSE_RECENCY
        )

    def follow(
        self, fetches_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that updates the predictions."""
        return start_job(
            self._store, "live_predictions", fetches_df, self.apply, interval
        )

    def apply(self, fetches_df: DataFrame, load_id: str) -> None:
        """Score each response in a batch as of its last entry, and quarantine invalid responses."""

        def score_and_upsert(documents_df: DataFrame) -> None:
            predictions_df = self._model.transform(with_final_rate(documents_df))
            self._latest.upsert(conform_to_schema(predictions_df, _PREDICTION_SCHEMA))

        parsed_df = parse_player_responses(
            fetches_df, select_fields(MATCH_ENTRY, SCORING_FIELDS)
        )
        route(self._store, parsed_df, PLAYER_SOURCE, load_id, score_and_upsert)

    def read(self) -> DataFrame:
        """Read the current predictions."""
        return self._latest.read()

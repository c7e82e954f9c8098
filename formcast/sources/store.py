"""The store: a single root folder for all job state and published outputs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from formcast.schemas import (
    CATALOGUE_LISTS,
    HISTORY,
    PLAYER,
    RETRIEVAL_DATE,
    fields,
    with_history_fields,
)
from formcast.sources.csv import read_csv, write_csv
from formcast.sources.files import (
    exists,
    list_completed_folders,
    iter_paths_descending,
    touch,
)
from formcast.sources.folders import VersionStore, validate_name
from formcast.sources.keyed import KeyedTable
from formcast.sources.logs import AppendLog
from formcast.sources.scratch import new_scratch_path
from formcast.sources.tables import create_local_dataframe

_LOG = logging.getLogger(__name__)

# An ingested response has a ``fetch_id`` or a ``file_name``; a row imported from an earlier table
# has neither. Nulls sort first, so a response takes precedence when the timestamps tie.
RESPONSE_RECENCY = ("retrieval_date", "fetch_id", "file_name")
DOCUMENT_RECENCY = (*RESPONSE_RECENCY, "doc_id")
ENTRY_RECENCY = (*RESPONSE_RECENCY, "entry_index")

# About 150 MB uncompressed per task for full-season documents.
DOCUMENTS_PER_TASK = 8000

LINEAGE_FIELDS = (
    RETRIEVAL_DATE + fields(LongType(), "fetch_id") + fields(StringType(), "file_name")
)
_ENTRY_LINEAGE_FIELDS = LINEAGE_FIELDS + fields(IntegerType(), "entry_index")
STORED_DOCUMENT = StructType(
    fields(LongType(), "player_id doc_id") + LINEAGE_FIELDS + HISTORY
)
STORED_ENTRY = StructType(
    fields(StringType(), "shelf collection")
    + fields(LongType(), "id")
    + fields(StringType(), "entry")
    + _ENTRY_LINEAGE_FIELDS
)
STORED_PLAYER = StructType(PLAYER.fields + _ENTRY_LINEAGE_FIELDS)
LOGGED_DOCUMENT = StructType(
    STORED_DOCUMENT.fields + fields(DateType(), "retrieval_day")
)
LOGGED_CATALOGUE = StructType(
    fields(LongType(), "snapshot_id")
    + LINEAGE_FIELDS
    + CATALOGUE_LISTS
    + fields(StringType(), "body")
    + fields(DateType(), "retrieval_day")
)
REJECTED_RECORD = StructType(
    fields(StringType(), "source")
    + fields(LongType(), "player_id")
    + LINEAGE_FIELDS
    + fields(StringType(), "reason collection")
    + fields(IntegerType(), "entry_index")
    + fields(StringType(), "body")
)


@dataclass(frozen=True)
class Store:
    """Access to the tables, logs, exports, models and predictions under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        """Resolve ``name`` to a path, rejecting the root itself and anything outside it."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a place inside the store")
        return f"{self.root}/{name}"

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        recency: Sequence[str],
        partition_by: Sequence[str] = (),
        buckets: int | None = None,
    ) -> KeyedTable:
        """Return a keyed table that supports upserts."""
        return KeyedTable(
            spark=self.spark,
            path=self.path(name),
            schema=schema,
            keys=keys,
            recency=recency,
            partition_by=partition_by,
            buckets=buckets,
        )

    def log(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> AppendLog:
        """Return an append-only table."""
        return AppendLog(
            spark=self.spark,
            path=self.path(name),
            schema=schema,
            partition_by=partition_by,
        )

    def table_per_player(self, name: str, schema: StructType) -> KeyedTable:
        """Return a keyed table with one large row for each player's latest document."""
        table = self.keyed_table(name, schema, ["player_id"], DOCUMENT_RECENCY)
        return replace(table, task_rows=DOCUMENTS_PER_TASK)

    @property
    def documents(self) -> KeyedTable:
        """The latest document for each player."""
        return self.table_per_player("documents", STORED_DOCUMENT)

    @property
    def collections(self) -> KeyedTable:
        """The latest entry for each catalogue collection and ID, as JSON with all its fields."""
        keys = ["collection", "id"]
        return self.keyed_table(
            "collections", STORED_ENTRY, keys, ENTRY_RECENCY, ["shelf"]
        )

    @property
    def players(self) -> KeyedTable:
        """The latest catalogue entry for each player, in typed columns."""
        return self.keyed_table("players", STORED_PLAYER, ["id"], ENTRY_RECENCY)

    @property
    def document_log(self) -> AppendLog:
        """The append-only log of all player documents received."""
        return self.log("document_log", LOGGED_DOCUMENT, ["retrieval_day"])

    @property
    def catalogue_log(self) -> AppendLog:
        """The append-only log of all catalogue pages received."""
        return self.log("catalogue_log", LOGGED_CATALOGUE, ["retrieval_day"])

    @property
    def quarantine(self) -> AppendLog:
        """Rejected responses and catalogue entries, with the rejection reason."""
        return self.log("quarantine", REJECTED_RECORD)

    def compact_logs(self, least_loads: int = 1) -> None:
        """Compact each log that has at least ``least_loads`` uncompacted loads."""
        for log in (self.document_log, self.catalogue_log, self.quarantine):
            log.compact(least_loads=least_loads)

    def documents_with(self, names: Sequence[str]) -> KeyedTable:
        """Return the documents table for reading, with history pruned to ``round`` and ``names``."""
        return replace(
            self.documents, schema=with_history_fields(STORED_DOCUMENT, names)
        )

    def read_documents(self, names: Sequence[str]) -> DataFrame:
        """Read the current documents with the pruned schema of :meth:`documents_with`."""
        return self.documents_with(names).read()

    def _published(self, name: str) -> VersionStore:
        return VersionStore(self.spark, self.path(name))

    def location(self, name: str) -> str:
        """Return the current version's folder for a published table, model or prediction."""
        return self._published(name).current()

    def version(self, name: str) -> int:
        """Return the number of times ``name`` has been published."""
        return self._published(name).number()

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a Parquet table, replacing the previous version, and read it back."""
        folder = self._published(name).add(df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(folder)

    def read_table(self, name: str) -> DataFrame:
        """Read a table published by :meth:`write_table`."""
        return self.spark.read.parquet(self.location(name))

    def export(self, name: str, df: DataFrame) -> None:
        """Publish ``df`` as CSV under ``exports``, replacing the previous export."""
        write_csv(df, self.path(f"exports/{name}"))

    def read_export(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a CSV export published by :meth:`export`."""
        return read_csv(self.spark, self.path(f"exports/{name}"), schema)

    def write_predictions(self, model_name: str, gameweek: int, df: DataFrame) -> None:
        """Overwrite only the partition for this model and gameweek, even if ``df`` is empty."""
        self.write_table(
            f"predictions/{_output_partition_path(model_name, gameweek)}",
            df.drop("model", "gameweek"),
        )

    def read_predictions(self, columns_ddl: str) -> DataFrame:
        """Read all current predictions: ``model``, ``gameweek`` and the columns in ``columns_ddl``.

        Filters on model or gameweek benefit from partition pruning.
        """
        schema = StructType.fromDDL(f"model string, gameweek bigint, {columns_ddl}")
        base_path = self.path("predictions")
        versions = list_completed_folders(self.spark, f"{base_path}/model=*/gameweek=*")
        latest_by_partition = {folder.rpartition("/")[0]: folder for folder in versions}
        if not latest_by_partition:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*latest_by_partition.values()).select(schema.names)

    def save_model(self, name: str, gameweek: int, model: Transformer) -> None:
        """Save a fitted model under its name and gameweek, replacing any previous version."""
        writer = model.write().session(self.spark)
        self._published(f"models/{_output_partition_path(name, gameweek)}").add(
            writer.save
        )

    def load_model(self, name: str, gameweek: int) -> Transformer:
        """Load a saved model, which can score without its training data."""
        folder = self.location(f"models/{_output_partition_path(name, gameweek)}")
        return DefaultParamsReader.loadParamsInstance(folder, self.spark)

    def _marker(self, step: str) -> str:
        return self.path(f"runs/{step}.done")

    def is_done(self, step: str) -> bool:
        """Return whether :meth:`run_once` has completed ``step`` in this store."""
        return exists(self.spark, self._marker(step))

    def last_done(self, prefix: str) -> str | None:
        """Return the greatest name among completed ``<prefix>/<name>`` steps, or ``None``."""
        marker = next(
            iter_paths_descending(self.spark, self._marker(f"{prefix}/*")), None
        )
        return marker and marker.rpartition("/")[2].removesuffix(".done")

    def run_once(self, step: str, step_fn: Callable[[], object]) -> None:
        """Run ``step_fn`` unless ``step`` has already completed in this store."""
        if self.is_done(step):
            _LOG.info("%s is done already", step)
            return
        _LOG.info("Starting %s", step)
        step_fn()
        touch(self.spark, self._marker(step))


def _output_partition_path(model_name: str, gameweek: int) -> str:
    return f"model={validate_name(model_name)}/gameweek={gameweek:d}"

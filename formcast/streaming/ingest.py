"""Streaming ingestion jobs.

Rows are deduplicated by retrieval time rather than arrival order, so these jobs need no watermark
and never drop data for being late. See :func:`~formcast.streaming.feeds.start_job` for ``interval``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from formcast.operators.cleaning import conform_to_schema
from formcast.plans.ingest import (
    append_documents,
    upsert_collections,
    upsert_documents,
    upsert_files,
)
from formcast.plans.refresh import refresh_feature_table
from formcast.sources.landing import (
    read_listed_files,
    filter_unwatched_files,
    watch_files,
)
from formcast.sources.listing import list_files
from formcast.sources.scratch import workspace
from formcast.sources.store import STORED_DOCUMENT, Store
from formcast.streaming.feeds import LOADS_PER_COMPACTION, start_job


def start_catalogue_ingest(
    store: Store, fetches_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of catalogue pages into the store's collections."""
    return start_job(
        store, "collections", fetches_df, partial(upsert_collections, store), interval
    )


def start_response_ingest(
    store: Store, fetches_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of player responses into the store's documents."""
    return start_job(
        store, "responses", fetches_df, partial(upsert_documents, store), interval
    )


def upsert_unwatched_files(store: Store, folder: str) -> None:
    """Ingest each file in ``folder`` that the streaming source skips, exactly once.

    New files are first recorded in a tracking log under a sequential sweep ID, so an interrupted
    sweep is retried with the same set of files.
    """
    file_log = store.log(
        "unwatched_files", StructType.fromDDL("sweep int, path string, size long")
    )

    def ingest_sweep(sweep_id: int) -> None:
        def upsert() -> None:
            files_df = file_log.read().filter(F.col("sweep") == sweep_id)
            upsert_files(
                store, read_listed_files(files_df, folder), f"sweep-{sweep_id}"
            )

        store.run_once(f"sweeps/{sweep_id}", upsert)

    if last_sweep_id := len(file_log.loads()):
        ingest_sweep(last_sweep_id)
    with workspace(store.spark) as materializer:
        unwatched_df = filter_unwatched_files(
            list_files(store.spark, folder, materializer)
        )
        new_files_df = unwatched_df.join(file_log.read(), "path", "left_anti")
        if new_files_df.isEmpty():
            return
        file_log.append(
            new_files_df.withColumn("sweep", F.lit(last_sweep_id + 1)),
            f"sweep-{last_sweep_id + 1}",
        )
    ingest_sweep(last_sweep_id + 1)
    file_log.compact(least_loads=LOADS_PER_COMPACTION)


def start_file_ingest(
    store: Store, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Stream response files from ``folder`` into the store's collections and documents.

    The folder is scanned for empty and hidden files at startup and with every batch.
    """

    def upsert_batch(files_df: DataFrame, load_id: str) -> None:
        upsert_files(store, files_df, load_id)
        upsert_unwatched_files(store, folder)

    upsert_unwatched_files(store, folder)
    return start_job(
        store, "files", watch_files(store.spark, folder), upsert_batch, interval
    )


def start_document_ingest(
    store: Store, log_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of already parsed documents into the store's documents."""

    def upsert_batch(documents_df: DataFrame, _load_id: str) -> None:
        store.documents.upsert(conform_to_schema(documents_df, STORED_DOCUMENT))

    return start_job(store, "documents", log_df, upsert_batch, interval)


def start_response_log(
    store: Store, fetches_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each valid row of a stream of player responses to the document log, exactly once."""
    return start_job(
        store, "document_log", fetches_df, partial(append_documents, store), interval
    )


def refresh_features(
    store: Store,
    fetches_df: DataFrame,
    players_df: DataFrame,
    teams_df: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Upsert the responses that arrived since the last call, and return up-to-date features.

    An empty store is first seeded with the ``stored`` documents. Features are refreshed after all
    batches finish, and form is recomputed only for players with a newer document.
    """
    if stored is not None and store.documents.version() == 0:
        store.documents.upsert(conform_to_schema(stored, STORED_DOCUMENT))
    start_response_ingest(store, fetches_df).awaitTermination()
    return refresh_feature_table(store, players_df, teams_df)

"""Refresh the feature table incrementally, without reprocessing every player's history.

A player's form depends only on that player's document. It is stored as one row per player, and the
window functions run only for players whose document has changed. A new document also affects the
rates of the whole club, but those are aggregated from the stored rows and joined at write time.
A catalogue change therefore does not recompute any player's form.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from formcast.functions.arrays import array_length
from formcast.operators.cleaning import conform_to_schema
from formcast.operators.documents import (
    PLAYER_DETAILS,
    SCORING_FIELDS,
    gameweek_entries,
)
from formcast.operators.form import MATCH_FIELDS
from formcast.operators.group_rates import gameweek_totals
from formcast.operators.latest import filter_newer_records
from formcast.operators.unions import union_all
from formcast.plans.features import (
    FEATURE_TABLE,
    publish_with_club_features,
    get_gameweek_range,
    with_player_form,
)
from formcast.schemas import FEATURES, select_fields
from formcast.session import compute_num_partitions
from formcast.sources.keyed import KeyedTable
from formcast.sources.scratch import workspace
from formcast.sources.store import (
    DOCUMENT_RECENCY,
    DOCUMENTS_PER_TASK,
    STORED_DOCUMENT,
    Store,
)

_FORM_STEPS = "refresh/form"

_DOCUMENT = select_fields(STORED_DOCUMENT, ["player_id", *DOCUMENT_RECENCY])
_OWN_FEATURES = [
    name
    for name in FEATURES.names[: FEATURES.names.index("total_points_team_mean")]
    if name not in ("id", *PLAYER_DETAILS)
]


def form_table(store: Store, names: list[str] = _OWN_FEATURES) -> KeyedTable:
    """Return the per-player table of gameweek features (``entries``) and document metadata."""
    schema = StructType(list(_DOCUMENT)).add(
        "entries", ArrayType(select_fields(FEATURES, names))
    )
    return store.table_per_player("player_form", schema)


def _form_rows(documents: DataFrame, longest: int) -> DataFrame:
    """Compute one form row per document, including empty ones so they overwrite stale form."""
    n_partitions = compute_num_partitions(
        documents.sparkSession, documents.count(), DOCUMENTS_PER_TASK
    )
    documents = documents.repartition(n_partitions, "player_id")
    player_form = with_player_form(gameweek_entries(documents), longest)
    entry_schema = select_fields(FEATURES, _OWN_FEATURES)
    conformed = conform_to_schema(
        player_form, StructType([FEATURES["id"], *entry_schema])
    )
    entries_by_player = conformed.groupBy("id").agg(
        F.collect_list(F.struct(*entry_schema.names))
    )
    return documents.drop("history").join(
        entries_by_player.toDF("player_id", "entries"), "player_id", "left"
    )


def refresh_form(store: Store) -> None:
    """Update :func:`form_table`, reading only the documents upserted since the last refresh."""
    processed_version = int(store.last_done(_FORM_STEPS) or 0)
    target_version = store.documents.version()

    def upsert_changed_players() -> None:
        form = form_table(store)
        new_documents = store.documents_with(MATCH_FIELDS).written_since(
            processed_version
        )
        with workspace(store.spark) as materializer:
            if form.version():
                new_documents = materializer(
                    filter_newer_records(
                        new_documents, form.read(), form.keys, form.recency, False
                    )
                )
            n_players, max_entries = new_documents.agg(
                F.count("*"), F.max(F.array_size("history"))
            ).first()
            if n_players:
                form.upsert(_form_rows(new_documents, max_entries or 0))

    store.run_once(f"{_FORM_STEPS}/{target_version:010d}", upsert_changed_players)


def refresh_form_with_changes(
    store: Store, feature: str = "total_points_mean_all"
) -> DataFrame:
    """Run :func:`refresh_form` and return one row per recomputed player.

    Each row identifies the new document and holds its ``matches`` and ``latest`` ``feature`` value,
    plus ``matches_before`` and ``latest_before``, which are 0 and null for a new player.
    """
    form = form_table(store, ["gameweek", feature])
    previous_form = form.read()
    previous_version = form.version()
    refresh_form(store)
    recomputed = filter_newer_records(
        form.written_since(previous_version),
        previous_form,
        form.keys,
        form.recency,
        False,
    )
    summary_cols = {
        "matches": array_length("entries"),
        "latest": F.array_max("entries")[feature],
    }
    previous_summary = previous_form.select(
        "player_id",
        *(col.alias(f"{name}_before") for name, col in summary_cols.items()),
    )
    changes = (
        recomputed.withColumns(summary_cols)
        .drop("entries")
        .join(previous_summary, "player_id", "left")
    )
    return changes.fillna({"matches_before": 0})


def _read_form_entries(store: Store, players: DataFrame, names: list[str]) -> DataFrame:
    form = (
        form_table(store, names)
        .read()
        .select(F.col("player_id").alias("id"), "entries")
    )
    enriched = form.join(players.select("id", *PLAYER_DETAILS), "id", "left")
    return enriched.select("id", *PLAYER_DETAILS, F.inline("entries"))


def _publish_feature_table(store: Store, players: DataFrame, teams: DataFrame) -> None:
    scores = _read_form_entries(store, players, ["gameweek", *SCORING_FIELDS])
    integer_scores = scores.withColumns(
        {name: F.col(name).cast("long") for name in SCORING_FIELDS}
    )
    with workspace(store.spark) as materializer:
        totals = materializer(gameweek_totals(integer_scores))
        player_form = _read_form_entries(store, players, _OWN_FEATURES)
        publish_with_club_features(
            store, player_form, totals, teams, get_gameweek_range(totals)
        )


def _fingerprint(*tables: DataFrame) -> int:
    """Compute a checksum of all values in ``tables`` that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28)").alias("hash")
    hashes = union_all(df.select(row_hash) for df in tables)
    return int(hashes.agg(F.sum("hash")).first()[0] or 0)


def refresh_feature_table(
    store: Store, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Refresh and return the store's feature table, with the same result as a full rebuild.

    The write is skipped if the table was built from the same form version, players and teams.
    """
    refresh_form(store)
    catalogue_hash = _fingerprint(players.select("id", *PLAYER_DETAILS), teams)
    input_key = f"{form_table(store).version()}_{catalogue_hash}"
    current_version = store.version(FEATURE_TABLE)
    if not store.is_done(f"refresh/features_{current_version}_of_{input_key}"):
        step = f"refresh/features_{current_version + 1}_of_{input_key}"
        store.run_once(step, partial(_publish_feature_table, store, players, teams))
    return store.read_table(FEATURE_TABLE)

"""Backfill weekly runs from the document log, using only the data available by each week's end.

A week starts on Friday, and every week with a download is a *run*. A document is valid from its own
week until the player's next download. Its entries are therefore computed once, and all runs and
priors are fitted in a single aggregation, regardless of the number of weeks.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from formcast.ml.folds import labelled_condition
from formcast.ml.shrinkage import (
    PRIOR_KEYS,
    PRIOR_WEIGHTS,
    blend_with_prior,
    aggregate_training_stats,
    evaluate_prior_weights,
)
from formcast.operators.documents import (
    LOG_RECENCY,
    SCORING_FIELDS,
    last_gameweek,
    select_history_fields,
)
from formcast.operators.latest import get_latest_records
from formcast.plans.features import scoring_rates
from formcast.schemas import fields
from formcast.sources.keyed import KeyedTable
from formcast.sources.logs import AppendLog
from formcast.sources.scratch import Materializer, workspace
from formcast.sources.store import Store

_REVISION_FIELDS = fields(DateType(), "run_date") + fields(StringType(), "revision")
_RUN_SCHEMA = StructType(_REVISION_FIELDS + fields(LongType(), "number"))
_PREDICTION_SCHEMA = StructType(
    _REVISION_FIELDS
    + fields(StringType(), "model")
    + fields(LongType(), "id gameweek")
    + fields(DoubleType(), "prediction")
    + fields(LongType(), "actual")
)


def _get_backfill_tables(store: Store) -> tuple[AppendLog, KeyedTable]:
    """Return the append-only prediction log and the table of each run's current revision."""
    return (
        store.log("backfill/predictions", _PREDICTION_SCHEMA, ["run_date", "model"]),
        store.keyed_table("backfill/runs", _RUN_SCHEMA, ["run_date"], ["number"]),
    )


def _get_weekly_documents(log: DataFrame) -> DataFrame:
    """Return each player's latest document per week, valid over [``since``, ``until``)."""
    week_start = F.date_sub(F.next_day(F.to_date("retrieval_date"), "Friday"), 7)
    documents = select_history_fields(log, SCORING_FIELDS).withColumn(
        "since", week_start
    )
    valid_until = F.lead("since").over(Window.partitionBy("player_id").orderBy("since"))
    return get_latest_records(
        documents, ["player_id", "since"], LOG_RECENCY
    ).withColumn("until", valid_until)


def _is_valid_at(date: Column) -> Column:
    return (F.col("since") <= date) & F.coalesce(date < F.col("until"), F.lit(True))


def _build_run_calendar(documents: DataFrame) -> Column:
    """Build an array of each weekly ``run_date`` and the ``last`` gameweek available to it."""
    run_dates = documents.agg(F.collect_set("since")).scalar()
    run_gameweeks = documents.withColumn("dates", run_dates).select(
        F.explode(F.filter("dates", _is_valid_at)).alias("run_date"),
        last_gameweek().alias("last"),
    )
    runs = run_gameweeks.groupBy("run_date").agg(F.max("last").alias("last"))
    runs_json = runs.agg(
        F.to_json(F.collect_list(F.struct("run_date", "last")))
    ).first()[0]
    return F.from_json(F.lit(runs_json), "array<struct<run_date: date, last: long>>")


def _build_labelled_entries(documents: DataFrame, players: DataFrame) -> DataFrame:
    """Build labelled entries with running rates, treating each document as a separate player."""
    group_cols = ["team_code", "element_type"]
    enriched = documents.join(
        players.selectExpr("id AS player_id", *group_cols), "player_id", "left"
    )
    document_key = F.struct(
        F.col("player_id").alias("id"), "since", "until", *group_cols
    ).alias("player_id")
    rates = scoring_rates(
        enriched.select(document_key, "history").repartition("player_id")
    )
    return rates.select("id.*", *rates.columns[1:])


def _explode_by_model(df: DataFrame) -> DataFrame:
    """Repeat each row per shrinkage model, adding its group ``key`` and a run/model ``fold``."""
    stack_args = ", ".join(
        f"'bayes_{prior}_prior', {key}" for prior, key in PRIOR_KEYS.items()
    )
    stacked = df.selectExpr(
        "*", f"stack({len(PRIOR_KEYS)}, {stack_args}) AS (model, key)"
    )
    return stacked.withColumn(
        "fold", F.concat_ws(" ", F.unix_date("run_date"), "model")
    )


def _compute_forecasts(
    documents: DataFrame, players: DataFrame, materializer: Materializer
) -> DataFrame:
    entries = materializer(_build_labelled_entries(documents, players))
    runs = F.inline(
        F.filter(_build_run_calendar(documents), lambda run: _is_valid_at(run.run_date))
    )
    train = (
        entries.filter(labelled_condition()).select("*", runs).filter("gameweek < last")
    )
    training_stats = materializer(aggregate_training_stats(_explode_by_model(train)))
    trials = evaluate_prior_weights(training_stats, PRIOR_WEIGHTS).groupBy(
        "fold", "overall"
    )
    best_weights = materializer(
        trials.agg(F.min(F.struct("error", "k"))["k"].alias("k"))
    )

    latest_entries = _explode_by_model(
        entries.select("*", runs).filter("gameweek = last")
    ).join(best_weights, "fold")
    priors = training_stats.filter("is_first").select("fold", "key", "prior")
    prediction = blend_with_prior(F.coalesce("prior", "overall"), F.col("k"))
    shrinkage = F.struct("model", prediction.alias("prediction"))
    baseline = F.expr(
        "struct('simple_mean' AS model, total_points_mean_all AS prediction)"
    )
    model_predictions = F.when(
        F.col("model") == "bayes_global_prior", F.array(baseline, shrinkage)
    )
    forecasts = latest_entries.join(priors, ["fold", "key"], "left").select(
        "run_date",
        "id",
        "gameweek",
        F.inline(model_predictions.otherwise(F.array(shrinkage))),
    )
    actuals = entries.filter("until IS NULL").selectExpr(
        "id", "gameweek - 1 AS gameweek", "bigint(total_points) AS actual"
    )
    return forecasts.join(actuals, ["id", "gameweek"], "left")


def backfill_forecasts(store: Store, log: DataFrame, players: DataFrame) -> None:
    """Write the forecasts that the running mean and shrinkage models would have made in each run.

    Each prediction includes the ``actual`` next score from the player's latest document. Runs
    without training data have no predictions. Runs not covered by ``log`` are left unchanged.
    """
    predictions, runs = _get_backfill_tables(store)
    revision = uuid.uuid4().hex
    revision_cols = {
        "revision": F.lit(revision),
        "number": F.lit(runs.version() + 1).cast("long"),
    }
    with workspace(store.spark) as materializer:
        documents = materializer(_get_weekly_documents(log))
        predictions.append(
            _compute_forecasts(documents, players, materializer).withColumns(
                revision_cols
            ),
            revision,
        )
        runs.upsert(
            documents.selectExpr("since AS run_date").withColumns(revision_cols)
        )


def read_backfill(store: Store) -> DataFrame:
    """Read the current predictions of all runs; filtering on run or model prunes partitions."""
    predictions, runs = _get_backfill_tables(store)
    current = predictions.read().join(
        runs.read(), ["run_date", "revision"], "left_semi"
    )
    return current.drop("revision")

"""Exploratory queries for a season: totals, leaderboards, rankings and chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.scalars import appearance_flag, log_shift
from formcast.ml.folds import labelled_condition
from formcast.operators import statistics
from formcast.operators.catalogue import first_catalogue, latest_catalogue
from formcast.operators.documents import SCORING_FIELDS, gameweek_entries
from formcast.operators.matches import get_latest_matches, player_totals, pivot_by_round
from formcast.operators.ranking import top, with_rank
from formcast.plans import explorer
from formcast.queries.inputs import load_latest_documents
from formcast.schemas import SEASON_ROUNDS
from formcast.sources.tables import read_table

_ERRORS = ["errors_leading_to_goal", "errors_leading_to_goal_attempt"]
_ALL_ERRORS = " + ".join(_ERRORS)
_PASSES = ["attempted_passes", "completed_passes"]
_DUELS = ["dribbles", "tackled", "clearances_blocks_interceptions"]


def explore_players(
    spark: SparkSession,
    tables: str,
    x: str = "total_points",
    y: str = "now_cost",
    min_minutes: int = 900,
) -> DataFrame:
    """Return the name and two catalogue metrics of each player with more than ``min_minutes``."""
    return explorer.catalogue_points(
        read_table(spark, tables, "player_details"), x, y, min_minutes
    )


def explore_range(
    spark: SparkSession,
    tables: str,
    x: str = "goals_scored",
    y: str = "assists",
    start: int = SEASON_ROUNDS[0],
    end: int = SEASON_ROUNDS[-1],
) -> DataFrame:
    """Return each player's name and totals of two match metrics over a range of rounds."""
    log = read_table(spark, tables, "player_data")
    return explorer.range_points(
        log, read_table(spark, tables, "player_details"), x, y, start, end
    )


def range_leaderboard(
    spark: SparkSession, tables: str, start: int = 5, end: int = 15
) -> DataFrame:
    """Return the top five players by points scored over a range of rounds."""
    log = read_table(spark, tables, "player_data")
    players = read_table(spark, tables, "players")
    leaders = explorer.range_leaders(log, players, "total_points", start, end)
    return leaders.withColumnRenamed("total", "total_points")


def minutes_threshold_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the players that :func:`explore_players` selects at each minutes threshold."""
    players = latest_catalogue(read_table(spark, tables, "player_details"), ["minutes"])
    return statistics.counts_above(players, "minutes", explorer.MINUTES_THRESHOLDS)


def approx_players_per_range(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct players who appeared in each range of rounds."""
    appearances = read_table(spark, tables, "match_history").filter(
        F.col("minutes") > 0
    )
    estimates = statistics.approx_distinct_per_range(
        appearances, "element", "round", SEASON_ROUNDS
    )
    return estimates.toDF("start_round", "end_round", "players")


def approx_metric_quintiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quintiles of selected match metrics, over rows with minutes played."""
    metrics = ["minutes", "total_points", "selected", "ict_index"]
    matches = get_latest_matches(read_table(spark, tables, "match_history"), metrics)
    return statistics.approx_percentiles(
        matches.filter("minutes > 0"), metrics, [20, 40, 60, 80]
    )


def _totals(spark: SparkSession, tables: str, metrics: list[str]) -> DataFrame:
    match_history = read_table(spark, tables, "match_history")
    return player_totals(get_latest_matches(match_history, metrics), metrics)


def player_season_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return each player's match count, appearances and metric totals for the season."""
    metrics = [
        "minutes",
        "total_points",
        "goals_scored",
        "assists",
        *_PASSES,
        *_DUELS,
        "ict_index",
    ]
    matches = get_latest_matches(read_table(spark, tables, "match_history"), metrics)
    return player_totals(
        matches.withColumn("appearances", appearance_flag()), ["appearances", *metrics]
    )


def points_by_round_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot points into a player-by-round matrix, with nulls where a player has no score."""
    match_history = read_table(spark, tables, "match_history")
    return pivot_by_round(
        get_latest_matches(match_history, ["round", "total_points"]), "total_points"
    )


def error_leaders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five players with the most errors leading to a goal or a goal attempt."""
    errors = _totals(spark, tables, _ERRORS).selectExpr(
        "element", f"{_ALL_ERRORS} AS errors"
    )
    return top(errors.dropna(), [F.desc("errors"), "element"], 5)


def per_minute_leaders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five players by times tackled and top eight by dribbles, both per minute."""
    metrics = ["tackled", "dribbles"]
    totals = _totals(spark, tables, ["minutes", *metrics])
    rates = totals.unpivot(
        ["element", "minutes"], metrics, "metric", "total"
    ).withColumn("rate", F.try_divide("total", "minutes"))

    def get_leaders(metric: str, top_n: int) -> DataFrame:
        ranked = top(
            rates.filter(F.col("metric") == metric), [F.desc("rate"), "element"], top_n
        )
        return ranked.select("metric", "rank", "element", "total", "minutes", "rate")

    return get_leaders("tackled", 5).unionByName(get_leaders("dribbles", 8))


def pass_completion_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank players by passes attempted and include their completion rate."""
    passes = _totals(spark, tables, _PASSES).select(
        "element",
        F.col("attempted_passes").alias("attempted"),
        F.try_divide("completed_passes", "attempted_passes").alias("completion"),
    )
    ranked = with_rank(passes.dropna(), [F.desc("attempted"), "element"])
    return ranked.select("element", "rank", "attempted", "completion")


def metric_fit_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear regression to the players' season totals for each of four metric pairs."""
    attempted, completed = map(F.col, _PASSES)
    pairs = {
        "errors": (F.col("clearances_blocks_interceptions"), F.expr(_ALL_ERRORS)),
        "tackled": (F.col("dribbles"), F.col("tackled")),
        "passes": (attempted, completed),
        "completion": (attempted, F.try_divide(completed, attempted)),
    }
    regressions = statistics.fit_lines(
        _totals(spark, tables, _ERRORS + _PASSES + _DUELS), pairs
    )
    return regressions.withColumnRenamed("points", "players")


def squad_number_pair_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise assists against goals by squad number for active players in the first catalogue."""
    columns = ["squad_number", "assists", "goals_scored"]
    players = first_catalogue(
        read_table(spark, tables, "player_details"), ["minutes", *columns]
    )
    return statistics.pair_summary(
        players.filter("minutes > 0"), *columns
    ).withColumnsRenamed(
        {
            "points": "players",
            "mean_goals_scored": "mean_goals",
            "var_goals_scored": "var_goals",
        }
    )


def log_target_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Return a histogram of ``ln(target + 3)`` for the training rows of gameweeks 10 to 35."""
    entries = gameweek_entries(load_latest_documents(spark, tables, SCORING_FIELDS))
    train = entries.filter(labelled_condition()).filter(
        F.col("gameweek").between(10, 35)
    )
    return statistics.histogram(train, log_shift(F.col("target")))

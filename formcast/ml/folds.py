"""Time-based splits of the feature table that keep test matches from leaking into training."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.schemas import MODEL_INPUTS

BACKTEST_WEEKS = range(12, 37, 4)
LAST_BACKTEST_WEEK = BACKTEST_WEEKS[-1]
HOLDOUT_WEEK = 37

# Models train on players who played most of a match, meaning more than this many minutes.
MIN_MINUTES = 60


@dataclass(frozen=True)
class Fold:
    """A train/test split, identified by its gameweek and defined by two SQL predicates."""

    gameweek: int
    train: str
    test: str


ALL_ROWS = Fold(0, train="target IS NOT NULL", test="false")


def labelled_condition(min_minutes: float = MIN_MINUTES) -> str:
    """Return a predicate for rows whose next match has a score and over ``min_minutes`` played."""
    return f"target IS NOT NULL AND target_minutes > {min_minutes}"


def backtest_fold(week: int, min_minutes: float = MIN_MINUTES) -> Fold:
    """Return a fold that trains on labelled rows before ``week`` and tests on those in it."""
    is_labelled = labelled_condition(min_minutes)
    return Fold(
        week,
        f"{is_labelled} AND gameweek < {week}",
        f"{is_labelled} AND gameweek = {week}",
    )


def backtest_folds(
    weeks: Iterable[int] = BACKTEST_WEEKS, min_minutes: float = MIN_MINUTES
) -> list[Fold]:
    """Return the folds for walk-forward validation over the season."""
    return [backtest_fold(week, min_minutes) for week in weeks]


def forecast_fold(week: int, min_minutes: float = MIN_MINUTES) -> Fold:
    """Return a fold that trains like a backtest but scores every row of ``week``.

    Test rows are not filtered by minutes because it is not yet known who will play.
    """
    return Fold(week, backtest_fold(week, min_minutes).train, f"gameweek = {week}")


def holdout_fold(
    week: int = HOLDOUT_WEEK, start_week: int = 10, include_test_week: bool = False
) -> Fold:
    """Return a fold that trains on complete rows from ``start_week`` and scores all of ``week``.

    No minutes filter is applied. ``include_test_week`` also trains on the scored rows, as legacy
    reports did.
    """
    end_week = week if include_test_week else week - 1
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in ("target", *MODEL_INPUTS)
    )
    return Fold(
        week,
        f"gameweek BETWEEN {start_week} AND {end_week} AND {is_complete}",
        f"gameweek = {week}",
    )


def explode_training_rows(rows: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Repeat each row for every ``fold`` that trains on it, so one aggregation covers all folds."""
    weeks_sql = ", ".join(f"if({fold.train}, {fold.gameweek}L, NULL)" for fold in folds)
    exploded_df = any_training(rows, folds).selectExpr(
        "*", f"explode(array({weeks_sql})) AS fold"
    )
    return exploded_df.dropna(subset="fold")


def any_training(rows: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Filter to rows in the training set of at least one fold."""
    return rows.filter(" OR ".join(f"({fold.train})" for fold in folds))


def compute_fold_sizes(rows: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Compute each fold's row counts, mean training target and test RMSE of that mean baseline."""
    summary_exprs = [f"""struct(
            {fold.gameweek}L AS fold,
            count_if({fold.train}) AS train_rows,
            count_if({fold.test}) AS test_rows,
            avg(if({fold.train}, target, NULL)) AS train_mean,
            avg(if({fold.test}, target, NULL)) AS test_mean,
            var_pop(if({fold.test}, target, NULL)) AS test_variance
        )""" for fold in folds]
    sizes_df = rows.agg(F.expr(f"array({', '.join(summary_exprs)}) AS folds")).select(
        F.inline("folds")
    )
    return sizes_df.selectExpr(
        "fold",
        "train_rows",
        "test_rows",
        "train_mean",
        "sqrt(test_variance + pow(test_mean - train_mean, 2)) AS baseline_rmse",
    )


def filter_usable_folds(
    rows: DataFrame, folds: Sequence[Fold], min_train: int = 1, min_test: int = 1
) -> list[Fold]:
    """Return the folds with at least ``min_train`` training rows and ``min_test`` test rows."""
    size_checks = [
        f"count_if({fold.train}) >= {min_train} AND count_if({fold.test}) >= {min_test}"
        for fold in folds
    ]
    usable_flags = rows.selectExpr(*size_checks).first() if folds else ()
    return [fold for fold, usable in zip(folds, usable_flags, strict=True) if usable]

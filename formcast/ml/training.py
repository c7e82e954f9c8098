"""Fit multiple models across folds and score each fold's test rows.

Every training pass of every model rescans the input, so it should be a materialised table.
"""

from collections import defaultdict
from collections.abc import Callable, Container, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from formcast.ml.base import FoldEstimator
from formcast.ml.folds import ALL_ROWS, Fold, backtest_folds, filter_usable_folds
from formcast.ml.inputs import FoldProfiles, profiles
from formcast.ml.ridge import Ridge, fit_ridges
from formcast.ml.trees import (
    BoostedTrees,
    Forest,
    grow_boosted_trees,
    truncate_boosted_model,
    max_concurrent_fits,
)
from formcast.operators.unions import union_all
from formcast.session import run_together, wide_steps_apart
from formcast.sources.folders import validate_name


class Fit(NamedTuple):
    """A named estimator and its fitted model for one fold."""

    name: str
    estimator: Estimator
    fold: Fold
    model: Model


FitCallback = Callable[[Mapping[tuple[str, Fold], Model]], None]


def fit_models(
    rows: DataFrame,
    estimators: Mapping[str, Estimator],
    folds: Sequence[Fold],
    completed: Container[tuple[str, int]] = (),
    on_fitted: Callable[[list[Fit]], None] | None = None,
) -> list[Fit]:
    """Fit every estimator on the training rows of every fold concurrently.

    Skips the (name, gameweek) pairs in ``completed``. ``on_fitted`` is called with fits as they
    finish, while others are still running. Boosted models share passes over the data, and a model
    that is a prefix of a longer one is obtained by truncation instead of retraining. Models that
    use mean imputation share the pass that computes the training means, and ridge regressions
    share their remaining passes too.
    """
    spark, fits = rows.sparkSession, {}

    def record_fits(models: Mapping[tuple[str, Fold], Model]) -> None:
        new_fits = [
            Fit(name, estimators[name], fold, model)
            for (name, fold), model in models.items()
        ]
        if on_fitted is not None:
            on_fitted(new_fits)
        fits.update(zip(models, new_fits, strict=True))

    boosted = defaultdict(lambda: defaultdict(dict))
    imputed = []
    jobs = []
    for name, estimator in estimators.items():
        pending = [fold for fold in folds if (name, fold.gameweek) not in completed]
        if type(estimator) is BoostedTrees:
            for fold in pending:
                boosted[estimator.inputs][fold][name] = estimator
        elif type(estimator) in (Forest, Ridge) and pending:
            imputed.append((name, estimator, pending))
        elif isinstance(estimator, FoldEstimator) and pending:
            jobs.append(
                partial(_fit_folds, rows, name, estimator, pending, record_fits)
            )
        else:
            jobs += [
                partial(_fit_folds, rows, name, estimator, [fold], record_fits)
                for fold in pending
            ]

    with wide_steps_apart(spark):
        jobs = _plan_imputed_fits(rows, imputed, folds, record_fits) + jobs
        # Boosting has the most sequential stages; other fits use the idle capacity between them.
        gbt_jobs = [
            partial(_fit_boosted_models, rows, group, record_fits)
            for group in boosted.values()
        ]
        run_together(
            spark,
            gbt_jobs + jobs,
            max_concurrent_fits(spark, rows.count() * len(folds)),
        )
    return [
        fits[name, fold]
        for name in estimators
        for fold in folds
        if (name, fold) in fits
    ]


def _plan_imputed_fits(
    rows: DataFrame,
    work: Sequence[tuple[str, Forest | Ridge, Sequence[Fold]]],
    folds: Sequence[Fold],
    deliver: FitCallback,
) -> list[Callable[[], None]]:
    """Compute the training means and return callables that fit the mean-imputing models."""
    if not work:
        return []
    columns = dict.fromkeys(c for _, est, _ in work for c in ("target", *est.inputs))
    fold_profiles = profiles(
        rows.filter(ALL_ROWS.train), list(dict.fromkeys(folds)), list(columns)
    )
    ridges = {name: (est, pending) for name, est, pending in work if type(est) is Ridge}
    forests = [
        (name, est, pending) for name, est, pending in work if name not in ridges
    ]
    jobs = [
        partial(_fit_folds, rows, *forest, deliver, fold_profiles) for forest in forests
    ]
    return (
        [partial(_fit_ridge_models, rows, ridges, deliver, fold_profiles), *jobs]
        if ridges
        else jobs
    )


def _fit_folds(
    rows: DataFrame,
    name: str,
    estimator: Estimator,
    folds: Sequence[Fold],
    deliver: FitCallback,
    known: FoldProfiles | None = None,
) -> None:
    if known is not None:
        models = estimator.fit_folds(rows, folds, known)
    elif isinstance(estimator, FoldEstimator):
        models = estimator.fit_folds(rows, folds)
    else:
        models = {fold: estimator.fit(rows.filter(fold.train)) for fold in folds}
    deliver({(name, fold): model for fold, model in models.items()})


def _fit_ridge_models(
    rows: DataFrame,
    work: Mapping[str, tuple[Ridge, Sequence[Fold]]],
    deliver: FitCallback,
    known: FoldProfiles,
) -> None:
    fitted = zip(work, fit_ridges(rows, list(work.values()), known), strict=True)
    deliver(
        {
            (name, fold): model
            for name, models in fitted
            for fold, model in models.items()
        }
    )


def _fit_boosted_models(
    rows: DataFrame,
    work: Mapping[Fold, Mapping[str, BoostedTrees]],
    deliver: FitCallback,
) -> None:
    spark = rows.sparkSession
    prefix_groups = {fold: defaultdict(list) for fold in work}
    for fold, estimators in work.items():
        for name, estimator in estimators.items():
            longest = max(
                filter(estimator.begins, estimators.values()), key=lambda est: est.trees
            )
            prefix_groups[fold][longest].append(name)

    def build_models(fold: Fold, longest: BoostedTrees) -> None:
        model = longest.grow(training_sets[fold])
        names = prefix_groups[fold][longest]
        deliver(
            {
                (name, fold): truncate_boosted_model(
                    spark, model, work[fold][name].trees
                )
                for name in names
            }
        )

    first_estimator = next(
        estimator for groups in prefix_groups.values() for estimator in groups
    )
    training_sets = first_estimator.prepare_folds(rows, list(work))
    grow_boosted_trees(rows, training_sets, prefix_groups)
    run_together(
        spark,
        [
            partial(build_models, fold, est)
            for fold in work
            for est in prefix_groups[fold]
        ],
    )


def predictions(
    rows: DataFrame, fits: Sequence[Fit], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one prediction per fit and test row.

    The output has ``model, fold, id``, then the ``keep`` columns, then ``target, prediction``.
    """
    by_fold = defaultdict(list)
    for fit in fits:
        by_fold[fit.fold].append(fit)
    scored = run_together(
        rows.sparkSession, [partial(_score_fold, rows, f) for f in by_fold.values()]
    )
    null_cols = [
        "string(NULL) AS model",
        "bigint(NULL) AS fold",
        "double(NULL) AS prediction",
    ]
    combined = union_all(scored or [rows.selectExpr("*", *null_cols).limit(0)])
    target = combined["target"].cast("double")
    return combined.select("model", "fold", "id", *keep, target, "prediction")


def _score_fold(rows: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    """Score a fold's test rows with all of its models in a single scan."""
    fold = fits[0].fold
    scored = rows.filter(fold.test)
    output_cols = set(rows.columns)
    stack_args = []
    for index, fit in enumerate(fits):
        prediction_col = f"_prediction_{index}"
        output_cols.add(prediction_col)
        stack_args.append(f"'{validate_name(fit.name)}', double({prediction_col})")
        scored = fit.model.transform(scored).withColumnRenamed(
            "prediction", prediction_col
        )
        if extra_cols := set(scored.columns) - output_cols:
            scored = scored.drop(*extra_cols)
    stack_sql = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (model, prediction)"
    )
    return scored.selectExpr("*", f"{fold.gameweek}L AS fold", stack_sql)


def walk_forward(
    rows: DataFrame,
    estimators: Mapping[str, Estimator],
    folds: Sequence[Fold] | None = None,
) -> DataFrame:
    """Run a backtest and return its :func:`predictions`. Skips folds with no training or test rows."""
    folds = filter_usable_folds(rows, backtest_folds() if folds is None else folds)
    return predictions(rows, fit_models(rows, estimators, folds))

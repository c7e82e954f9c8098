"""Ridge regression with the penalty selected by exact leave-one-out (LOO) cross-validation.

MLlib's regression can only be tuned by k-fold refits. Here one pass computes the terms' moments and
a second evaluates every penalty. Both passes are shared by all folds of the models fitted together.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.ml import batches, categories, terms
from formcast.ml.base import FoldEstimator, StoredModel, TableModel
from formcast.ml.batches import DesignSpec, Summariser
from formcast.ml.folds import Fold
from formcast.ml.inputs import FoldProfiles, fill_null_sql
from formcast.ml.sparse_ridge import fit_small_levels, fit_sparse
from formcast.schemas import MODEL_INPUTS
from formcast.session import run_together
from formcast.sources.scratch import workspace
from formcast.sources.tables import create_local_dataframe

PENALTIES = (0.1, 1.0, 10.0)

# Expressions with more terms are too long for Spark to compile well, so numpy is used instead.
_MAX_EXPRESSION_TERMS = 128

# With at least this many terms and rows, leverages dominate the cost and are much smaller than 1.
_WIDE_TERMS, _MANY_ROWS = 400, 10_000

# Assumed relative error bound for single-precision leverages: 1,000 times machine epsilon.
_LEVERAGE_MARGIN = 1000 * float(np.finfo(np.float32).eps)


class Ridge(FoldEstimator):
    """Least-squares regression with an L2 penalty and an unpenalised intercept.

    Nulls are imputed with the training mean, and every term is scaled by its training range.
    ``one_hot`` one-hot encodes the categorical features, ``products`` adds squares and pairwise
    interactions, and ``keep`` selects that many terms, those most correlated with the target.

    Fitting holds a few terms-by-terms matrices per fold, in each task and on the driver.
    ``max_terms`` limits that memory: exceeding it raises an error, and terms are never dropped to
    fit. Above ``dense_levels`` indicators, a model without ``products`` or ``keep`` uses a sparse
    fit for its highest-cardinality category. This gives the same model for any number of levels.

    ``per_player`` adds an indicator for every player and uses the player as the sparse category.
    """

    def __init__(
        self,
        one_hot: bool = False,
        products: bool = False,
        keep: int | None = None,
        penalties: Sequence[float] = PENALTIES,
        inputs: Sequence[str] = MODEL_INPUTS,
        max_terms: int = terms.MAX_TERMS,
        dense_levels: int = terms.DENSE_LEVELS,
        per_player: bool = False,
    ):
        super().__init__()
        if min(penalties) <= 0:
            raise ValueError("Penalties must be positive")
        self.one_hot = one_hot
        self.per_player = per_player
        self.products = products
        self.keep = keep
        self.penalties = [float(penalty) for penalty in penalties]
        self.inputs = inputs
        self.max_terms = max_terms
        self.dense_levels = (
            None if keep is not None or products or per_player else dense_levels
        )

    def fit_folds(
        self, rows: DataFrame, folds: Sequence[Fold], known: FoldProfiles | None = None
    ) -> dict[Fold, Model]:
        return fit_ridges(rows, [(self, folds)], known)[0]

    def plan(
        self, rows: DataFrame, folds: Sequence[Fold], known: FoldProfiles | None = None
    ) -> tuple[dict[Fold, DesignSpec], str | None]:
        """Return each fold's design before feature selection, and the sparse category, if any."""
        inputs, indicators, sparse_category = self.inputs, [], None
        if self.one_hot:
            inputs = [
                name for name in inputs if name not in categories.CATEGORIES.values()
            ]
            indicators, sparse_category = terms.collect_indicator_levels(
                rows, self.max_terms, self.dense_levels
            )
        if self.per_player:
            sparse_category = categories.PLAYER
        designs = terms.build_designs(
            rows, folds, inputs, indicators, self.products, self.max_terms, known
        )
        return designs, sparse_category


@dataclass(frozen=True)
class _ModelFold(Fold):
    """A fold tagged with a model index, to distinguish models fitted in a shared pass."""

    model: int

    @classmethod
    def of(cls, fold: Fold, model_idx: int) -> "_ModelFold":
        return cls(fold.gameweek, fold.train, fold.test, model_idx)


def fit_ridges(
    rows: DataFrame,
    fit_specs: Sequence[tuple[Ridge, Sequence[Fold]]],
    known: FoldProfiles | None = None,
) -> list[dict[Fold, Model]]:
    """Fit each estimator on its folds, sharing passes over ``rows`` across all estimators."""
    plans = [ridge.plan(rows, folds, known) for ridge, folds in fit_specs]
    all_designs = {
        _ModelFold.of(fold, model_idx): design
        for model_idx, (designs, _) in enumerate(plans)
        for fold, design in designs.items()
    }
    selected = _select_terms_with_moments(
        rows, all_designs, [ridge.keep for ridge, _ in fit_specs]
    )
    models, paths = {}, {}
    for model_idx, ((ridge, _), (_, sparse_category)) in enumerate(
        zip(fit_specs, plans, strict=True)
    ):
        problems = {
            key: (*selected[key], ridge.penalties)
            for key in all_designs
            if key.model == model_idx
        }
        if sparse_category:
            fit = _fit_player_models if ridge.per_player else _fit_sparse_models
            models |= fit(rows, sparse_category, problems)
        else:
            paths |= {key: _PenaltyPath(*problem) for key, problem in problems.items()}
    errors = _compute_loo_errors(rows, paths)
    models |= {key: path.best_model(errors.get(key)) for key, path in paths.items()}
    return [
        {fold: models[_ModelFold.of(fold, model_idx)] for fold in folds}
        for model_idx, (_, folds) in enumerate(fit_specs)
    ]


def _select_terms_with_moments(
    rows: DataFrame, designs: dict[_ModelFold, DesignSpec], keep: Sequence[int | None]
) -> dict[_ModelFold, tuple[DesignSpec, terms.Moments]]:
    """Select each model's top ``keep`` terms and return the resulting designs with their moments.

    If another model uses the same design without feature selection, its moments are reused.
    """
    full_designs = {
        key: design for key, design in designs.items() if keep[key.model] is None
    }
    moment_sources = {
        key: source
        for key, design in designs.items()
        for source in full_designs
        if key not in full_designs
        and source == _ModelFold.of(key, source.model)
        and full_designs[source] == design
    }
    to_aggregate = {
        key: design for key, design in designs.items() if key not in moment_sources
    }
    for model_idx, n_terms in enumerate(keep):
        model_designs = {
            key: design
            for key, design in to_aggregate.items()
            if key.model == model_idx
        }
        if model_designs and n_terms is not None:
            to_aggregate |= terms.select_top_terms(rows, model_designs, n_terms)
    moments = terms.moments(rows, to_aggregate, all_pairs=True)
    selected = {key: (design, moments[key]) for key, design in to_aggregate.items()}
    for key, source in moment_sources.items():
        selected[key] = moments[source].strongest(designs[key], keep[key.model])
    return selected


def _compute_loo_errors(
    rows: DataFrame, paths: dict[Fold, "_PenaltyPath"]
) -> dict[Fold, np.ndarray]:
    """Sum each fold's LOO error per penalty, skipping single-row folds, where LOO is undefined.

    Large fits compute only their leverages in single precision, which is twice as fast. If rounding
    error could change which penalty is selected, the fold is re-evaluated in double precision.
    """
    errors = {}
    pending = {
        fold: path.first_precision for fold, path in paths.items() if path.count > 1
    }
    while pending:
        requests = {
            fold: (paths[fold].design, paths[fold].left_out_errors(pending[fold]))
            for fold in pending
        }
        summaries = terms.summarise(rows, requests)
        errors |= {fold: summary["errors"] for fold, summary in summaries.items()}
        float32_folds = [fold for fold, dtype in pending.items() if dtype is np.float32]
        pending = {
            fold: np.float64
            for fold in float32_folds
            if not _has_clear_best_penalty(**summaries[fold])
        }
    return errors


def _has_clear_best_penalty(errors: np.ndarray, slopes: np.ndarray) -> bool:
    best_idx = errors.argmin()
    margins = _LEVERAGE_MARGIN * slopes
    other_lower_bounds = np.delete(errors - margins, best_idx)
    return bool(
        np.isfinite(margins).all()
        and (errors[best_idx] + margins[best_idx] < other_lower_bounds).all()
    )


def _build_model_params(
    design: DesignSpec,
    moments: terms.Moments,
    penalties: Sequence[float],
    errors: np.ndarray | None,
    weights: np.ndarray,
    intercept: float,
) -> dict:
    return {
        "design": design._asdict(),
        "weights": weights.tolist(),
        "intercept": float(intercept),
        "ranges": moments.ranges[:-1].tolist(),
        "penalty": penalties[0 if errors is None else errors.argmin()],
        "trials": (
            []
            if errors is None
            else [*zip(penalties, (errors / moments.count).tolist())]
        ),
    }


def _fit_player_models(
    rows: DataFrame, category: str, problems: dict
) -> dict[Fold, Model]:
    """Fit all folds in shared passes, for a category with few rows per level."""
    designs, moments, penalties = zip(*problems.values(), strict=True)
    by_fold = (
        dict(zip(problems, values, strict=True)) for values in (designs, moments)
    )
    fits = fit_small_levels(rows, category, *by_fold, penalties[0])
    return {
        fold: SparseRidgeModel(
            effects_df,
            category=category,
            **_build_model_params(*problems[fold], *solution),
        )
        for fold, (effects_df, *solution) in fits.items()
    }


def _fit_sparse_models(
    rows: DataFrame, category: str, problems: dict
) -> dict[Fold, Model]:
    """Fit the folds concurrently, each with an effect for every category level in ``rows``."""

    def fit_fold(fold: Fold, levels_df: DataFrame) -> Model:
        effects_df, *solution = fit_sparse(
            rows.filter(fold.train), category, levels_df, *problems[fold]
        )
        return SparseRidgeModel(
            effects_df,
            category=category,
            **_build_model_params(*problems[fold], *solution),
        )

    with workspace(rows.sparkSession) as materialise:
        all_levels_df = materialise(
            rows.select(categories.level(category).alias("level")).distinct()
        )
        models = run_together(
            rows.sparkSession,
            [partial(fit_fold, fold, all_levels_df) for fold in problems],
        )
    return dict(zip(problems, models, strict=True))


class _PenaltyPath:
    """One fold's regularisation path, from a single eigendecomposition of its scaled moments."""

    def __init__(
        self, design: DesignSpec, moments: terms.Moments, penalties: Sequence[float]
    ):
        self.design = design
        self.moments = moments
        self.penalties = penalties
        self.count = moments.count
        self.means = moments.means
        scale = moments.scales
        eigenvalues, eigenvectors = np.linalg.eigh(
            moments.pairs[:-1, :-1] * np.outer(scale, scale)
        )
        self.axes = eigenvectors.T * scale
        self.gains = 1 / np.add.outer(penalties, eigenvalues.clip(min=0))
        self.weights = (self.gains * (self.axes @ moments.with_target[:-1])) @ self.axes

    @property
    def first_precision(self) -> type:
        is_large = len(self.axes) >= _WIDE_TERMS and self.count >= _MANY_ROWS
        return np.float32 if is_large else np.float64

    def left_out_errors(self, dtype: type) -> Summariser:
        axes = self.axes.astype(dtype)
        return partial(
            batches.left_out_errors,
            self.means,
            axes,
            self.gains,
            self.weights,
            self.count,
        )

    def best_model(self, errors: np.ndarray | None) -> "RidgeModel":
        weights = self.weights[0 if errors is None else errors.argmin()]
        intercept = self.means[-1] - weights @ self.means[:-1]
        problem = self.design, self.moments, self.penalties
        return RidgeModel(**_build_model_params(*problem, errors, weights, intercept))


class RidgeModel(StoredModel):
    """A fitted :class:`Ridge`, including the fill values and category levels used for scoring."""

    @property
    def design(self) -> DesignSpec:
        """The design matrix specification that maps input rows to this model's terms."""
        return DesignSpec(**self.learned["design"])

    @property
    def penalty(self) -> float:
        """The penalty with the lowest leave-one-out error (the first, in case of a tie)."""
        return self.learned["penalty"]

    @property
    def left_out_errors(self) -> dict[float, float]:
        """The leave-one-out mean squared error for each candidate penalty."""
        return dict(self.learned["trials"])

    @property
    def coefficients(self) -> dict[str, float]:
        """The coefficient of each min-max scaled term, which is comparable across terms."""
        scaled = np.multiply(self.learned["weights"], self.learned["ranges"])
        return dict(zip(self.design.names(), scaled.tolist(), strict=True))

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of each ``feature`` and its scaled ``coefficient``."""
        return create_local_dataframe(
            spark, self.coefficients.items(), "feature string, coefficient double"
        )

    def _formula(self) -> str:
        design = self.design
        factors = ["1D", *(fill_null_sql(name, value) for name, value in design.fills)]
        factors += [
            f"double({categories.level_sql(name)} = {level}L)"
            for name, level in design.indicators
        ]
        weighted_terms = zip(self.learned["weights"], design.terms, strict=True)
        summands = [
            f"{weight!r}D * {factors[a]} * {factors[b]}"
            for weight, (a, b) in weighted_terms
        ]
        return " + ".join([f"{self.learned['intercept']!r}D", *summands])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if len(self.design.terms) <= _MAX_EXPRESSION_TERMS:
            return dataset.withColumn("prediction", F.expr(self._formula()))
        weights = np.array(self.learned["weights"])
        intercept = self.learned["intercept"]
        predict_udf = F.arrow_udf(
            batches.make_predictor(self.design, weights, intercept), "double"
        )
        factors = F.struct(*terms.factor_columns([self.design]))
        return dataset.withColumn("prediction", predict_udf(factors))


class SparseRidgeModel(TableModel, RidgeModel):
    """A fitted :class:`Ridge` whose ``table`` stores the ``effect`` of each category ``level``.

    These effects appear in :meth:`coefficient_table` but not in ``coefficients``. Unseen levels
    have an effect of zero.
    """

    table_name = "effects"

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        feature_name = F.concat_ws("_", F.lit(self.learned["category"]), "level")
        return (
            super()
            .coefficient_table(spark)
            .union(self.table.select(feature_name, "effect"))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        join_condition = categories.level(self.learned["category"]) == F.col("_level")
        effects_df = self.table.toDF("_level", "_effect")
        scored_df = super()._transform(dataset).join(effects_df, join_condition, "left")
        prediction = F.col("prediction") + F.zeroifnull("_effect")
        return scored_df.withColumn("prediction", prediction).drop(*effects_df.columns)

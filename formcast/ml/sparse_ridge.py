"""Ridge regression with a high-cardinality categorical feature, without one-hot encoding it.

Each row has one level, so the indicator block of the normal equations is diagonal and can be
eliminated level by level (via the Schur complement). This requires only the per-level sums of the
other terms. Both those sums and the level coefficients stay in DataFrames. The fit and its
leave-one-out errors exactly match those of a model with one dense column per level.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.ml import batches, categories, terms
from formcast.ml.batches import DesignSpec, ScaledDesign
from formcast.ml.folds import Fold, any_training
from formcast.session import compute_num_partitions
from formcast.sources.scratch import materialise, workspace


class SparseFit(NamedTuple):
    """The fit for the best penalty, with an ``effect`` per ``level`` and ``errors`` per penalty."""

    effects: DataFrame
    errors: np.ndarray | None
    weights: np.ndarray
    intercept: float


def _invert_symmetric(matrix: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvectors / eigenvalues @ eigenvectors.T


def _sum_by_level(rows: DataFrame, scaled: ScaledDesign) -> DataFrame:
    partials = rows.mapInArrow(
        partial(batches.level_sums, scaled), "level long, sums array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector("sums")))
    return partials.groupBy("level").agg(total.alias("sums"))


def _scale_design(design: DesignSpec, moments: terms.Moments) -> ScaledDesign:
    return ScaledDesign(design, moments.means, np.append(moments.scales, 1))


def _solve_reduced_system(
    moments: terms.Moments,
    penalties: Sequence[float],
    corrections: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the inverse and solution of the reduced (Schur complement) system for each penalty."""
    scales = np.append(moments.scales, 1)
    gram = np.pad(moments.pairs * np.outer(scales, scales), (1, 0))
    gram[0, 0] = moments.count
    penalty_mask = np.diag(np.arange(len(scales)) > 0)
    inverses, solutions = [], []
    for penalty, correction in zip(penalties, corrections, strict=True):
        reduced = gram - terms.symmetric_from_upper_triangle(correction, len(gram))
        inverses.append(_invert_symmetric(reduced[:-1, :-1] + penalty * penalty_mask))
        solutions.append(inverses[-1] @ reduced[:-1, -1])
    return inverses, solutions


def _unscale_coefficients(
    moments: terms.Moments, solution: np.ndarray
) -> tuple[np.ndarray, float]:
    weights = solution[1:] * moments.scales
    return weights, solution[0] + moments.means[-1] - weights @ moments.means[:-1]


def fit_sparse(
    train: DataFrame,
    category: str,
    known_levels: DataFrame,
    design: DesignSpec,
    moments: terms.Moments,
    penalties: Sequence[float],
) -> SparseFit:
    """Fit the terms of ``design`` and the levels of ``category`` using precomputed ``moments``.

    Any of the ``known_levels`` missing from the training data gets an effect of 0.
    """
    scaled = _scale_design(design, moments)
    rows = train.select(
        *terms.factor_columns([design]),
        F.expr("double(target) AS target"),
        categories.level(category).alias("level"),
    )

    with workspace(train.sparkSession) as materialise_temp:
        level_sums = materialise_temp(_sum_by_level(rows, scaled))
        stats = terms.add_up(level_sums, partial(batches.level_products, penalties))
        corrections = [stats[i]["pairs"] for i in range(len(penalties))]
        inverses, solutions = _solve_reduced_system(moments, penalties, corrections)

        errors = None
        if moments.count > 1:
            compute_errors = partial(
                batches.level_errors, scaled, penalties, inverses, solutions
            )
            errors = terms.add_up(rows.join(level_sums, "level"), compute_errors)[0][
                "errors"
            ]
        best_id = 0 if errors is None else int(errors.argmin())

        weighted_sums = F.zip_with(
            "sums", F.lit(np.append(-solutions[best_id], 1)), lambda a, b: a * b
        )
        effect = F.aggregate(weighted_sums, F.lit(0.0), lambda acc, x: acc + x)
        effect /= F.col("sums")[0] + penalties[best_id]
        effects = known_levels.join(
            level_sums.select("level", effect.alias("effect")), "level", "left"
        )
        effects = materialise(effects.fillna(0.0))
    return SparseFit(
        effects, errors, *_unscale_coefficients(moments, solutions[best_id])
    )


def fit_small_levels(
    rows: DataFrame,
    category: str,
    designs: Mapping[Fold, DesignSpec],
    moments: Mapping[Fold, terms.Moments],
    penalties: Sequence[float],
) -> dict[Fold, SparseFit]:
    """Fit the same model as :func:`fit_sparse` for all folds in two passes.

    Intended for categories with few rows per level, such as players. Rows are partitioned by level,
    so the per-level sums need not be materialised or joined back to every row.
    """
    spark = rows.sparkSession
    folds = list(designs)
    penalty_ids = range(len(penalties))
    level = categories.level(category).alias("level")
    train = any_training(rows, folds).select(
        *terms.factor_columns(designs.values()),
        F.expr("double(target) AS target"),
        level,
        *[
            F.expr(f"({fold.train}) AS fold_{index}")
            for index, fold in enumerate(folds)
        ],
    )
    train = train.repartition(compute_num_partitions(spark, train.count()), "level")
    train = train.sortWithinPartitions("level")
    scaled_designs = [_scale_design(designs[fold], moments[fold]) for fold in folds]
    stats = terms.add_up(
        train, partial(batches.sorted_level_products, scaled_designs, penalties)
    )
    solved_systems = [
        _solve_reduced_system(
            moments[fold], penalties, [stats[index][f"pairs_{i}"] for i in penalty_ids]
        )
        for index, fold in enumerate(folds)
    ]
    with workspace(spark) as materialise_temp:
        schema = "fold long, level long, effects array<double>, errors array<double>"
        run_trials = partial(
            batches.sorted_level_trials, scaled_designs, penalties, solved_systems
        )
        trials = materialise_temp(train.mapInArrow(run_trials, schema))
        error_sums = F.array(*(F.sum(F.col("errors")[i]) for i in penalty_ids))
        errors_by_fold = dict(trials.groupBy("fold").agg(error_sums).collect())
        # Leave-one-out error is undefined for a single training row.
        errors = [
            np.array(errors_by_fold[index]) if moments[fold].count > 1 else None
            for index, fold in enumerate(folds)
        ]
        best_ids = [
            0 if fold_errors is None else int(fold_errors.argmin())
            for fold_errors in errors
        ]
        effect_cols = [
            F.expr(
                f"nvl(max(if(fold = {index}, effects[{best_id}], NULL)), 0D) AS effect_{index}"
            )
            for index, best_id in enumerate(best_ids)
        ]
        all_levels = trials.unionByName(rows.select(level), allowMissingColumns=True)
        effects = materialise(all_levels.groupBy("level").agg(*effect_cols))
    return {
        fold: SparseFit(
            effects.selectExpr("level", f"effect_{index} AS effect"),
            errors[index],
            *_unscale_coefficients(
                moments[fold], solved_systems[index][1][best_ids[index]]
            ),
        )
        for index, fold in enumerate(folds)
    }

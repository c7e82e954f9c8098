"""Sample a corpus to target token proportions by iterative proportional fitting (raking).

A *margin* is a categorical column such as the source, and a *cell* is one combination of levels
across all margins. The corpus is aggregated to token counts per cell. Raking then rescales the cell
weights to match each margin in turn until they converge. A cell's weight, capped at 1, is the
sampling probability of its documents. Only DataFrame functions are used. Cells are never collected
to the driver and a level's cells need not fit in one task, so any number of sources is supported.
"""

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.columns import left_join_lookup
from formcast.llm.convergence import check_converged
from formcast.sources.scratch import Materializer, materialise, workspace

# Rake up to this many cells in a single task, which gives the same weights with fewer jobs.
_MAX_SINGLE_TASK_CELLS = 200_000
_SWEEPS_PER_CHECK = 5

# Conflicting targets make the weights diverge, so clamp them to keep them finite.
_LEAST_WEIGHT, _MOST_WEIGHT = 1e-30, 1e30


class TemperatureTarget(NamedTuple):
    """Target shares proportional to ``tokens ** exponent``: 0 is uniform, 1 keeps the input mix."""

    exponent: float


Target = Mapping[str | None, float] | TemperatureTarget


def word_count(text: str = "text") -> Column:
    """Count whitespace-separated words as a proxy for tokens. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _share(target: Target, level: Column) -> Column:
    if isinstance(target, TemperatureTarget):
        return F.pow("supply", F.lit(float(target.exponent)))
    if not all(0 <= share < math.inf for share in target.values()):
        raise ValueError(
            f"Target weights must be finite and not negative: {dict(target)}"
        )
    shares = (
        F.when(level.eqNullSafe(F.lit(name).cast("string")), float(share))
        for name, share in target.items()
    )
    return F.coalesce(*shares, F.lit(0.0))


def _allocate_token_budget(
    cells: DataFrame, level: str, target: Target, budget: float, keep: Materializer
) -> DataFrame:
    """Allocate the token budget across levels, redistributing any shortfall.

    Each level gets its share times a common rate, capped at its available tokens. Each iteration
    caps the exhausted levels and raises the rate for the rest, until no more levels are exhausted.
    """
    levels = (
        cells.groupBy(level).agg(F.sum("tokens").alias("supply")).filter("supply > 0")
    )
    levels = keep(
        levels.withColumn("share", _share(target, F.col(level))).filter("share > 0")
    )
    supply = F.col("supply")
    share = F.col("share")
    rate = 0.0
    while True:
        is_capped = supply <= share * rate
        sums = F.sum(F.when(is_capped, supply).otherwise(0.0)), F.sum(
            F.when(~is_capped, share)
        )
        capped_tokens, uncapped_shares = levels.agg(*sums).first()
        if not uncapped_shares or (budget - capped_tokens) / uncapped_shares <= rate * (
            1 + 1e-12
        ):
            return levels.select(
                level, F.least(supply, share * rate).alias(f"{level}_goal")
            )
        rate = (budget - capped_tokens) / uncapped_shares


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _level_sums() -> dict[str, Column]:
    """Return aggregates for a level's expected tokens, in total and from uncapped cells only."""
    expected = F.col("tokens") * _sampling_probability()
    return {
        "drawn": F.sum(expected),
        "growing": F.sum(F.when(F.col("weight") < 1, expected)),
    }


def _raked_weight(level: str, expected: Column, uncapped: Column) -> Column:
    """Rescale a cell's weight towards the token target of its level.

    Fully sampled cells cannot contribute more, so the uncapped cells make up any shortfall.
    """
    target = F.col(f"{level}_goal")
    factor = F.when(target > expected, 1 + F.try_divide(target - expected, uncapped))
    factor = F.coalesce(factor.otherwise(F.try_divide(target, expected)), F.lit(1.0))
    return F.greatest(
        F.least(F.col("weight") * factor, F.lit(_MOST_WEIGHT)), F.lit(_LEAST_WEIGHT)
    )


def _rake_single_task(
    cells: DataFrame, levels: Iterable[str], keep: Materializer
) -> DataFrame:
    """Run several raking sweeps on a single partition, in one job without a shuffle."""
    weights = [
        _raked_weight(
            level,
            *(agg.over(Window.partitionBy(level)) for agg in _level_sums().values()),
        )
        for level in levels
    ]
    cells = cells.coalesce(1)
    for weight in weights * _SWEEPS_PER_CHECK:
        cells = cells.withColumn("weight", weight)
    return keep(cells)


def _rake_distributed(
    cells: DataFrame, levels: Iterable[str], keep: Materializer
) -> DataFrame:
    """Run several raking sweeps at any scale by aggregating level totals and joining them back."""
    sums = [total.alias(name) for name, total in _level_sums().items()]
    for _ in range(_SWEEPS_PER_CHECK):
        for level in levels:
            joined = left_join_lookup(
                cells, keep(cells.groupBy(level).agg(*sums)), **{level: F.col(level)}
            )
            weight = _raked_weight(level, *map(F.col, _level_sums()))
            cells = joined.withColumn("weight", weight).select(cells.columns)
        cells = keep(cells)
    return cells


def _level_columns(targets: Mapping[str, Target]) -> dict[str, Column]:
    return {
        f"level{i}": F.col(margin).cast("string") for i, margin in enumerate(targets)
    }


def _calibrate_cells(
    documents: DataFrame,
    targets: Mapping[str, Target],
    tokens_col: str,
    fraction: float,
    max_sweeps: int,
    tolerance: float,
) -> DataFrame:
    """Compute the sampling ``probability`` of each cell that no target excludes."""
    levels = _level_columns(targets)
    count = F.col(tokens_col).cast("double")
    supply = F.sum(
        F.when((count > 0) & (count < math.inf), count).otherwise(0.0)
    ).alias("tokens")
    with workspace(documents.sparkSession) as keep:
        group_cols = (value.alias(name) for name, value in levels.items())
        cells = keep(documents.groupBy(*group_cols).agg(supply))
        n_cells, total = cells.agg(F.count("*"), F.sum("tokens")).first()
        for level, target in zip(levels, targets.values(), strict=True):
            if not isinstance(target, TemperatureTarget):
                cells = cells.filter(_share(target, F.col(level)) > 0)
        eligible = cells
        for level, target in zip(levels, targets.values(), strict=True):
            budgets = _allocate_token_budget(
                eligible, level, target, fraction * (total or 0.0), keep
            )
            cells = left_join_lookup(cells, budgets, **{level: F.col(level)})
        cells = keep(cells.withColumn("weight", F.lit(float(fraction))))

        rake = (
            _rake_single_task
            if n_cells <= _MAX_SINGLE_TASK_CELLS
            else _rake_distributed
        )
        for _ in range(math.ceil(max_sweeps / _SWEEPS_PER_CHECK)):
            cells = rake(
                cells.withColumn("before", _sampling_probability()), levels, keep
            )
            delta = (
                cells.agg(
                    F.max(F.abs(_sampling_probability() - F.col("before")))
                ).first()[0]
                or 0.0
            )
            if delta <= tolerance:
                break
        check_converged("The change of the raked probabilities", delta, tolerance)
        return materialise(
            cells.select(*levels, _sampling_probability().alias("probability"))
        )


def with_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target],
    tokens_col: str = "n_tokens",
    fraction: float = 0.5,
    seed: int = 0,
    max_sweeps: int = 100,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Add a sampling ``probability`` and a ``sampled`` flag to each document.

    In expectation the sample holds ``fraction`` of the tokens in ``tokens_col``, distributed over
    each column in ``targets`` by per-level weights or a :class:`TemperatureTarget`. Null is an
    ordinary level, and levels without a weight are never sampled. Sampling is without replacement,
    so a level too small for its share is included in full. If the margins conflict, the last one
    takes precedence. Warns with the remaining change if any probability has not converged to within
    ``tolerance`` after ``max_sweeps``.

    Null, negative and non-finite token counts are treated as 0; these documents are sampled at
    their cell's rate. The random draw depends only on ``doc_id`` and ``seed``, so it is
    reproducible, and rows in a cell with the same id (including null) get the same outcome. The
    text is not read. Empty input gives empty output, and only the result columns are overwritten.
    """
    if not targets or max_sweeps < 1 or not 0 < fraction <= 1:
        raise ValueError(
            "Mixing needs a target, a sweep, and a fraction above 0 and up to 1"
        )
    cells = _calibrate_cells(
        documents, targets, tokens_col, fraction, max_sweeps, tolerance
    )
    probability = F.coalesce("probability", F.lit(0.0))
    doc_hash = F.xxhash64(F.lit(f"mixture {seed}"), F.col("doc_id").cast("long"))
    sampled = F.shiftrightunsigned(doc_hash, 11) / 2**53 < probability
    weighted = left_join_lookup(documents, cells, **_level_columns(targets))
    return weighted.withColumns({"probability": probability, "sampled": sampled})

"""Linear model terms and their training statistics, computed for all folds at once.

Each partition reduces its rows to matrices whose size depends only on the number of terms. Spark
aggregates these in chunks, and only the totals are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.ml import batches, categories
from formcast.ml.batches import DesignSpec, Statistics, Summariser
from formcast.ml.folds import Fold, any_training
from formcast.ml.inputs import FoldProfiles, profiles
from formcast.schemas import MODEL_INPUTS
from formcast.sources.tables import collect_at_most, create_local_dataframe

STRONGEST_TERMS = 32

# Fitting holds one terms-by-terms matrix per fold, which takes 32 MB at this default.
MAX_TERMS = 2000

# Above this many levels, the highest-cardinality category uses a lookup table instead of terms.
DENSE_LEVELS = 256

# A squared correlation this close to 1 is a perfect fit within rounding error.
_PERFECT_FIT = 1 - 1e-12


@dataclass(frozen=True)
class Moments:
    """Statistics of a fold's terms and target. The target is last in each array.

    ``squares``, ``with_target`` and ``pairs`` are mean-centred sums of squares and cross-products.
    """

    count: int
    means: np.ndarray
    ranges: np.ndarray
    squares: np.ndarray
    with_target: np.ndarray
    pairs: np.ndarray | None

    @property
    def scales(self) -> np.ndarray:
        """Factors that scale each term to unit range. Constant terms get 0 and drop out of a fit."""
        ranges = self.ranges[:-1]
        return np.divide(1, ranges, out=np.zeros_like(ranges), where=ranges > 0)

    def ranked_terms(self) -> list[tuple[int, float]]:
        """Return each term's index and squared correlation with the target, highest first.

        Terms with an undefined correlation are omitted.
        """
        has_variance = (self.ranges > 0) & (self.squares > 0)
        indices = np.flatnonzero(has_variance[:-1] & has_variance[-1])
        r2 = self.with_target[indices] ** 2 / (self.squares[indices] * self.squares[-1])
        return sorted(zip(indices.tolist(), r2.tolist()), key=lambda term: -term[1])

    def strongest(self, design: DesignSpec, count: int) -> tuple[DesignSpec, "Moments"]:
        """Return the design and moments of the ``count`` terms most correlated with the target."""
        top_indices = sorted(index for index, _ in self.ranked_terms()[:count])
        cols = [*top_indices, -1]
        stats = (
            self.means[cols],
            self.ranges[cols],
            self.squares[cols],
            self.with_target[cols],
        )
        pairs = None if self.pairs is None else self.pairs[np.ix_(cols, cols)]
        reduced_design = design._replace(
            terms=[design.terms[index] for index in top_indices]
        )
        return reduced_design, Moments(self.count, *stats, pairs)


def collect_indicator_levels(
    rows: DataFrame, max_terms: int = MAX_TERMS, dense_levels: int | None = None
) -> tuple[list[tuple[str, int]], str | None]:
    """Collect the distinct (category, level) pairs in ``rows``, in indicator order.

    If there are more than ``dense_levels``, the highest-cardinality category is excluded and its
    name is returned separately.
    """
    levels = categories.levels(rows)
    sparse_category = None
    level_rows = (
        [] if dense_levels is None else levels.limit(dense_levels + 1).collect()
    )
    if dense_levels is not None and len(level_rows) > dense_levels:
        sparse_category = max(
            levels.groupBy("category").count().collect(), key=lambda row: row[::-1]
        )[0]
        levels = levels.where(F.col("category") != sparse_category)
    if dense_levels is None or sparse_category:
        level_rows = collect_at_most(
            levels, max_terms, "levels that need a term; raise max_terms"
        )
    order = list(categories.CATEGORIES)
    pairs = [(row.category, row.level) for row in level_rows]
    return (
        sorted(pairs, key=lambda pair: (order.index(pair[0]), pair[1])),
        sparse_category,
    )


def build_designs(
    rows: DataFrame,
    folds: Sequence[Fold],
    inputs: Sequence[str] = MODEL_INPUTS,
    indicators: Sequence[tuple[str, int]] = (),
    products: bool = False,
    max_terms: int = MAX_TERMS,
    known: FoldProfiles | None = None,
) -> dict[Fold, DesignSpec]:
    """Build each fold's design from the inputs that have non-null training values.

    Nulls are imputed with the training mean, and all folds share the same ``indicators``.
    ``products`` adds pairwise interactions and squares. Raises ``ValueError`` if a design has more
    than ``max_terms`` terms.
    """
    designs = {}
    for fold, stats in profiles(rows, folds, inputs, known).items():
        factors = range(1, 1 + len(stats) + len(indicators))
        terms = [(0, factor) for factor in factors]
        if products:
            terms += combinations_with_replacement(factors, 2)
        if len(terms) > max_terms:
            raise ValueError(
                f"The model has {len(terms)} terms; raise max_terms from {max_terms}"
            )
        designs[fold] = DesignSpec(
            [(name, p.mean) for name, p in stats.items()], indicators, terms
        )
    return designs


def factor_columns(designs: Iterable[DesignSpec]) -> list[Column]:
    """Return the columns required by ``designs``, cast to the expected types."""
    designs = list(designs)
    inputs = dict.fromkeys(name for design in designs for name, _ in design.fills)
    category_names = dict.fromkeys(
        name for design in designs for name, _ in design.indicators
    )
    return [F.expr(f"double(`{name}`) AS `{name}`") for name in inputs] + [
        categories.level(name).alias(name) for name in category_names
    ]


def summarise(
    rows: DataFrame, work: Mapping[Fold, tuple[DesignSpec, Summariser]]
) -> dict[Fold, Statistics]:
    """Apply each fold's summariser to the terms of its training rows, in one pass over ``rows``."""
    designs = {fold: design for fold, (design, _) in work.items()}
    return _summarise_by_fold(
        rows, designs, partial(batches.summarise_partition, list(work.values()))
    )


def _summarise_by_fold(
    rows: DataFrame, designs: Mapping[Fold, DesignSpec], summarise_partition: Callable
) -> dict[Fold, Statistics]:
    folds = list(designs)
    train = any_training(rows, folds).select(
        *factor_columns(designs.values()),
        F.expr("double(target) AS target"),
        *[
            F.expr(f"({fold.train}) AS fold_{index}")
            for index, fold in enumerate(folds)
        ],
    )
    stats = add_up(train, summarise_partition)
    if empty_folds := [
        fold.gameweek for index, fold in enumerate(folds) if index not in stats
    ]:
        raise ValueError(f"There are no training rows for folds {empty_folds}")
    return {fold: stats[index] for index, fold in enumerate(folds)}


def add_up(rows: DataFrame, summarise_partition: Callable) -> dict[int, Statistics]:
    """Summarise each partition, merge the partial statistics and collect the totals.

    ``summarise_partition`` must emit chunks in the format of
    :func:`~formcast.ml.batches.serialise_statistics`.
    """
    schema = "fold long, statistic string, start long, values array<double>"
    partials = rows.mapInArrow(summarise_partition, schema)
    # Chunk keys are unique within a partition, so a map-side combine would only enlarge the shuffle.
    chunk_keys = ["fold", "statistic", "start"]
    summary = Summarizer.metrics("sum", "min", "max").summary(array_to_vector("values"))
    merged = (
        partials.repartition(*chunk_keys).groupBy(*chunk_keys).agg(summary.alias("all"))
    )
    total_sql = "CASE statistic WHEN 'low' THEN all.min WHEN 'high' THEN all.max ELSE all.sum END"
    chunks = (
        merged.withColumn("all", vector_to_array(F.expr(total_sql)))
        .toArrow()
        .to_pandas()
    )
    statistics = defaultdict(dict)
    for (index, name), group in chunks.sort_values("start").groupby(
        ["fold", "statistic"]
    ):
        statistics[index][name] = np.concatenate(group["all"].to_list())
    return dict(statistics)


def symmetric_from_upper_triangle(packed_values: np.ndarray, width: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, packed in row-major order."""
    upper = np.zeros((width, width))
    upper[np.triu_indices(width)] = packed_values
    return upper + np.triu(upper, 1).T


def moments(
    rows: DataFrame, designs: Mapping[Fold, DesignSpec], all_pairs: bool = False
) -> dict[Fold, Moments]:
    """Compute the moments of each fold's terms. ``all_pairs`` adds all pairwise co-moments."""
    compute_moments = partial(
        batches.partition_moments, list(designs.values()), all_pairs
    )
    stats = _summarise_by_fold(rows, designs, compute_moments)
    return {
        fold: _to_central_moments(raw, designs[fold].centre())
        for fold, raw in stats.items()
    }


def _to_central_moments(raw: Statistics, centre: np.ndarray) -> Moments:
    """Convert sums computed about ``centre`` to moments about the actual means."""
    count, sums = round(raw["count"][0]), raw["sums"]
    offsets = sums / count
    pairs = None
    if "pairs" in raw:
        pairs = symmetric_from_upper_triangle(raw["pairs"], len(sums)) - np.outer(
            sums, offsets
        )
    return Moments(
        count=count,
        means=centre + offsets,
        ranges=raw["high"] - raw["low"],
        squares=raw["squares"] - sums * offsets,
        with_target=raw["with_target"] - sums * offsets[-1],
        pairs=pairs,
    )


def select_top_terms(
    rows: DataFrame, designs: Mapping[Fold, DesignSpec], count: int = STRONGEST_TERMS
) -> dict[Fold, DesignSpec]:
    """Reduce each design to the ``count`` terms most correlated with the training target."""
    fold_moments = moments(rows, designs)
    return {
        fold: fold_moments[fold].strongest(design, count)[0]
        for fold, design in designs.items()
    }


def score_terms(rows: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Rank all inputs and their pairwise products by their F statistic against the target.

    Terms without a finite score, such as constant terms, are omitted.
    """
    scores = []
    designs = build_designs(rows, folds, products=True) if folds else {}
    for fold, fold_moments in (moments(rows, designs) if folds else {}).items():
        names = designs[fold].names()
        finite_terms = [
            (index, r2)
            for index, r2 in fold_moments.ranked_terms()
            if r2 < _PERFECT_FIT
        ]
        scores += [
            (
                fold.gameweek,
                rank,
                names[index],
                (fold_moments.count - 2) * r2 / (1 - r2),
            )
            for rank, (index, r2) in enumerate(finite_terms, 1)
        ]
    schema = "fold bigint, rank int, term string, f_score double"
    return create_local_dataframe(rows.sparkSession, scores, schema)
